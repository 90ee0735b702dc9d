"""Credit tables of any size computed from a row index, for load tests and demonstrations.

Every value follows from the row's id alone, so each task makes its own rows and a lost one is made
again alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.operators.credit import ts_lit
from lendwatch.operators.decisions import conformed
from lendwatch.sources import schemas

_TYPES = ["PERSONAL", "PAYROLL", "VEHICLE", "HOME_EQUITY"]
#: Status by the last digit of the proposal id.
_STATUS = ["PENDING", "ANALYZING", "APPROVED", "REJECTED", "DISBURSED", "APPROVED", "APPROVED", "APPROVED", "APPROVED", "APPROVED"]


def _one_of(values: list[str], i: Column) -> Column:
    return F.array(*[F.lit(v) for v in values])[i.cast("int")]


def customer_values(customer_id: Column) -> dict[str, Column]:
    """Tax id, credit score and income of a generated customer."""
    return {
        "cpf": F.lpad(customer_id.cast("string"), 11, "0"),
        "credit_score": (300 + customer_id % 600).cast("int"),
        "monthly_income": (1500 + customer_id % 15000).cast("decimal(12,2)"),
    }


def generated_customers(spark: SparkSession, count: int, as_of) -> DataFrame:
    """Customers 1 to ``count``."""
    c = F.col("customer_id")
    values = customer_values(c) | {"full_name": F.concat(F.lit("Customer "), c.cast("string")), "created_at": ts_lit(as_of)}
    return conformed(spark.range(1, count + 1).toDF("customer_id").withColumns(values), schemas.CUSTOMERS)


def generated_proposals(spark: SparkSession, count: int, customers: int, as_of) -> DataFrame:
    """Proposals 1 to ``count``, dealt in turn to customers 1 to ``customers``; none without customers."""
    i = F.col("proposal_id")
    amount = (1000 + i % 50000).cast("decimal(12,2)")
    approved = (i % 10).isin(2, 4, 5, 6, 7, 8)
    values = {
        "customer_id": 1 + i % max(customers, 1),
        "requested_amount": amount,
        "approved_amount": F.when(approved, amount * F.lit("0.9").cast("decimal(2,1)")),
        "interest_rate": F.lit("2.5").cast("decimal(2,1)") + i % 5,
        "installment_count": 12 * (1 + i % 4),
        "status": _one_of(_STATUS, i % 10),
        "proposal_type": _one_of(_TYPES, i % 4),
        "created_at": F.timestamp_add("MINUTE", -(i % 43200), ts_lit(as_of)),
    }
    return conformed(spark.range(1, count + 1 if customers else 1).toDF("proposal_id").withColumns(values), schemas.CREDIT_PROPOSALS)
