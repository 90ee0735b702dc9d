"""Disbursement and customer consolidation on given extracts and on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from lendwatch.operators import lending as L
from lendwatch.plans import credit_jobs as J
from lendwatch.sources import schemas
from lendwatch.sources.tables import new_output_dir, read_table


def exact(principal, pct, count):
    r = Fraction(pct) / 100
    level = Fraction(principal) * r / (1 - (1 + r) ** -count) if r else Fraction(principal) / count
    return Decimal(int(level * 100 + Fraction(1, 2))) / 100


def test_instalments_equal_exact_fractions(spark):
    rng = random.Random(2)
    rows = [("100.50", "1.00", 1), ("0.01", "0.00", 2), ("0.05", "0.00", 2), ("9999999999.99", "0.01", 1), ("100.00", "999.99", 400)]
    rows += [(f"{rng.randrange(1, 10**8) / 100:.2f}", f"{rng.randrange(900) / 100:.2f}", rng.randrange(1, 120)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "p string, r string, n int")
    got = df.withColumn("a", L.instalment_amount(F.col("p").cast("decimal(12,2)"), F.col("r").cast("decimal(5,2)"), F.col("n"))).collect()
    assert [r for r in got if r.a != exact(r.p, r.r, r.n)] == []


def test_disbursement_fills_all_tables_once(spark, odd):
    prop = read_table(spark, odd, "credit_proposals")
    run = J.disburse(spark, prop)
    read = lambda name: spark.read.parquet(f"{run}/{name}.parquet")
    due = [r for r in prop.collect() if r.status == "APPROVED" and (r.approved_amount or 0) > 0 and (r.installment_count or 0) > 0 and r.interest_rate is not None and r.interest_rate >= 0]
    contracts = sorted(read("credit_contracts_appended").collect())
    assert due and [(r.contract_id, r.proposal_id) for r in contracts] == list(enumerate(sorted(r.proposal_id for r in due), 1))
    assert len({r.contract_number for r in contracts}) == len(contracts)
    parts = sorted((r.contract_id, r.installment_number, r.due_date) for r in read("installments_appended").collect())
    month = lambda k: dt.date(2027 + k // 12, 1 + k % 12, 1)
    assert parts == [(c.contract_id, k, month(k)) for c in contracts for k in range(1, c.installment_count + 1)]
    assert read("credit_transactions_appended").agg(F.sum("amount")).first()[0] == sum(r.approved_amount for r in due)
    after = read("credit_proposals")
    assert after.count() == prop.count() and after.exceptAll(prop).count() == len(due)
    assert L.new_contracts(after, J.AS_OF).count() == 0


def test_customers_with_one_tax_id_merge(spark):
    people = [(3, "000.000.070-13"), (1, "00000007013"), (2, " 00000007013 "), (4, "123"), (5, "123"), (6, None)]
    cust = spark.createDataFrame(people, "customer_id long, cpf string")
    cust = cust.select(*[(F.col(f.name) if f.name in cust.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.CUSTOMERS])
    owners = spark.createDataFrame([(10, 3), (11, 3), (12, 1), (13, 99), (14, 2)], "proposal_id long, customer_id long")
    prop = owners.select(*[(F.col(f.name) if f.name in owners.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.CREDIT_PROPOSALS])
    out = new_output_dir(spark, "test")
    got = sorted(map(tuple, J.consolidate(spark, cust, prop, out).collect()))
    tax = "00000007013"
    assert got == [(1, tax, 1, 0), (2, tax, 1, 1), (3, tax, 1, 2), (4, None, 4, 0), (5, None, 5, 0), (6, None, 6, 0)]
    cust, prop = (spark.read.parquet(f"{out}/{name}.parquet") for name in ("customers", "credit_proposals"))
    assert sorted((r.customer_id, r.cpf) for r in cust.collect()) == [(1, tax), (4, "123"), (5, "123"), (6, None)]
    assert sorted((r.proposal_id, r.customer_id) for r in prop.collect()) == [(10, 1), (11, 1), (12, 1), (13, 99), (14, 1)]
    again = J.consolidate(spark, cust, prop, new_output_dir(spark, "test")).collect()
    assert all(r.kept_id == r.customer_id and r.moved_proposals == 0 for r in again)
