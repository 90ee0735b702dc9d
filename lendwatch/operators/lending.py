"""Disbursing approved proposals and merging customers who are registered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwatch.operators.credit import ts_lit
from lendwatch.operators.decisions import conformed
from lendwatch.sources import schemas
from lendwatch.sources.keys import assign_ids

#: The largest amount that an instalment's column holds.
_MOST = "9999999999.99"


def instalment_amount(principal: Column, monthly_pct: Column, count: Column) -> Column:
    """The level instalment that repays ``principal`` over ``count`` months, rounded half up to cents.

    Powers are taken through logarithms, which keeps all digits of a double at low rates.  The last of
    them are given up before rounding, so that an amount which lies exactly between two cents goes up.
    NULL if the amount is larger than its column holds.
    """
    p, r = principal.cast("double"), monthly_pct.cast("double") / 100
    level = F.when(r == 0, p / count).otherwise(p * r / -F.expm1(-count * F.log1p(r)))
    cents = F.floor(level * 100 * (1 + 4e-14) + 0.5)
    return F.when(level < 1e11, (cents.cast("decimal(20,0)") / 100).cast("decimal(20,2)"))


def new_contracts(prop: DataFrame, as_of) -> DataFrame:
    """An active contract for each approved proposal that can be disbursed, numbered in the order of the proposals.

    A proposal needs an amount and a number of instalments above 0 and a rate of 0 or more.
    """
    due = prop.filter("status = 'APPROVED' AND approved_amount > 0 AND installment_count > 0 AND interest_rate >= 0")
    due = due.select("proposal_id", F.col("approved_amount").alias("principal_amount"), "interest_rate", "installment_count")
    amount = instalment_amount(F.col("principal_amount"), F.col("interest_rate"), F.col("installment_count"))
    due = due.withColumn("installment_value", amount).filter(F.col("installment_value") <= F.lit(_MOST).cast("decimal(12,2)"))
    now = ts_lit(as_of)
    more = {
        "contract_number": F.concat(F.lit("CT-"), F.lpad(F.col("contract_id").cast("string"), 12, "0")),
        "first_due_date": F.add_months(now.cast("date"), 1),
        "status": F.lit("ACTIVE"),
        "disbursed_at": now,
        "created_at": now,
    }
    return conformed(assign_ids(due, None, "contract_id", "proposal_id", []).withColumns(more), schemas.CREDIT_CONTRACTS)


def instalments(contracts: DataFrame, as_of) -> DataFrame:
    """The pending instalments of each contract, a calendar month apart."""
    each = contracts.select("contract_id", F.col("installment_value").alias("amount"), F.explode(F.sequence(F.lit(1), "installment_count")).alias("installment_number"))
    day = ts_lit(as_of).cast("date")
    values = {"due_date": F.add_months(day, F.col("installment_number")), "status": F.lit("PENDING"), "days_overdue": F.lit(0), "created_at": ts_lit(as_of)}
    return conformed(assign_ids(each, None, "installment_id", "contract_id", ["installment_number"]).withColumns(values), schemas.INSTALLMENTS)


def disbursements(contracts: DataFrame, service: str) -> DataFrame:
    """The payment of each contract's principal."""
    values = {"transaction_id": F.col("contract_id"), "transaction_type": F.lit("DISBURSEMENT"), "amount": F.col("principal_amount"), "processed_by": F.lit(service)}
    return conformed(contracts.withColumns(values), schemas.CREDIT_TRANSACTIONS)


def set_disbursed(prop: DataFrame, contracts: DataFrame, as_of) -> DataFrame:
    """New proposals state: those with a contract are ``DISBURSED``."""
    j = prop.join(contracts.select("proposal_id", F.lit(True).alias("_paid")), "proposal_id", "left")
    values = {"status": F.when(F.col("_paid"), "DISBURSED").otherwise(F.col("status")), "updated_at": F.when(F.col("_paid"), ts_lit(as_of)).otherwise(F.col("updated_at"))}
    return conformed(j.withColumns(values), schemas.CREDIT_PROPOSALS)


def same_persons(cust: DataFrame) -> DataFrame:
    """(customer_id, tax_id, kept_id): which customer stays for each one.

    The tax id is the digits of ``cpf`` and NULL unless there are 11.  Of the customers who share one, that
    with the lowest id stays; without a tax id everyone stays.
    """
    digits = F.regexp_replace("cpf", "[^0-9]", "")
    ids = cust.select("customer_id", F.when(F.length(digits) == 11, digits).alias("tax_id"))
    first = ids.filter("tax_id IS NOT NULL").groupBy("tax_id").agg(F.min("customer_id").alias("_first"))
    return ids.join(first, "tax_id", "left").select("customer_id", "tax_id", F.coalesce("_first", "customer_id").alias("kept_id"))
