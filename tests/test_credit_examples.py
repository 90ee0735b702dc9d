"""Credit reports over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from lendwatch.functions import exprs
from lendwatch.operators import credit, decisions, telemetry
from lendwatch.sources.keys import assign_ids

T = dt.datetime(2026, 12, 31, 12)
CUSTOMER = "customer_id long, full_name string, credit_score int"
PROPOSAL = "proposal_id long, customer_id long, requested_amount decimal(12,2), approved_amount decimal(12,2), status string, proposal_type string, created_at timestamp_ntz"


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([(1, "Ana", 820), (2, "Bia", 650), (3, "Caio", None)], CUSTOMER)


@pytest.fixture(scope="module")
def proposals(spark):
    rows = [
        (10, 1, D(50000), D(40000), "APPROVED", "HOME_EQUITY", T),
        (11, 1, D(100), None, "APPROVED", "PERSONAL", T),
        (12, 1, D(201), None, "REJECTED", "PERSONAL", None),
        (13, 2, D(45000), None, "PENDING", "PERSONAL", T - dt.timedelta(days=40)),
        (14, 9, D(7), D(7), "APPROVED", None, T),
    ]
    return spark.createDataFrame(rows, PROPOSAL)


@pytest.fixture(scope="module")
def analyses(spark):
    rows = [(1, 10, 700, "LOW", 10), (2, 10, 701, "HIGH", 15), (3, 13, None, None, None), (4, 11, 500, "LOW", 20)]
    return spark.createDataFrame(rows, "analysis_id long, proposal_id long, score int, risk_level string, processing_time_ms int")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_risk_distribution_counts_a_proposal_per_analysis(proposals, analyses):
    got = rows(credit.risk_distribution(proposals, analyses, "2027-01-01 00:00:00"), "proposal_type", "status", "proposal_count", "avg_risk_score", "total_approved")
    assert got == sorted([("HOME_EQUITY", "APPROVED", 2, 701, D("80000.00")), ("PERSONAL", "APPROVED", 1, 500, D("0.00")), (None, "APPROVED", 1, None, D("7.00"))], key=str)


def test_product_performance(proposals, analyses):
    got = rows(credit.product_performance(proposals, analyses), "proposal_type", "total_proposals", "approved_count", "approval_rate", "avg_requested", "avg_processing_ms")
    want = [("HOME_EQUITY", 2, 2, D("100.00"), D("50000.00"), 13), ("PERSONAL", 3, 1, D("33.33"), D("15100.33"), 20), (None, 1, 1, D("100.00"), D("7.00"), None)]
    assert got == sorted(want, key=str)


def test_history_catalogue_and_filters(spark, customers, proposals):
    assert rows(credit.customer_history(customers, proposals), "customer_id", "total_proposals", "approved_count", "last_proposal") == [
        (1, 3, 2, T),
        (2, 1, 0, T - dt.timedelta(days=40)),
        (3, 0, 0, None),
    ]
    products = spark.createDataFrame([("PERSONAL",), ("HOME_EQUITY",), ("CREDIT_CARD",)], "product string")
    assert rows(credit.catalog_performance(products, proposals), "product", "total", "approved", "approval_rate", "avg_requested", "avg_approved") == [
        ("CREDIT_CARD", 0, 0, D("0.00"), None, None),
        ("HOME_EQUITY", 1, 1, D("100.00"), 50000.0, 40000.0),
        ("PERSONAL", 3, 1, D("33.33"), 45301 / 3, None),
    ]
    assert rows(credit.filter_proposals(proposals, 100), "proposal_id") == [(10,)]
    assert rows(credit.filter_proposals(proposals, 99.99), "proposal_id") == [(10,), (11,)]


def test_daily_and_hourly_volume_count_from_a_day_before(spark):
    as_of = "2027-01-01 12:00:00"  # a day after T
    at = [(T, 10), (T - dt.timedelta(microseconds=1), 99), (T + dt.timedelta(hours=11), 20), (T + dt.timedelta(days=2), 40), (None, 99)]
    df = spark.createDataFrame([("PERSONAL", "PENDING", t, D(a)) for t, a in at], "proposal_type string, status string, created_at timestamp_ntz, requested_amount decimal(12,2)")
    assert rows(credit.daily_report(df, as_of), "proposal_type", "status", "total", "avg_amount") == [("PERSONAL", "PENDING", 3, 70 / 3)]
    assert rows(credit.hourly_volume(df, as_of), "hour", "total", "avg_amount") == [(12, 2, 25.0), (23, 1, 20.0)]


def test_running_history(proposals):
    got = rows(credit.proposal_running_history(proposals.filter("customer_id = 1"), partitions=3), "proposal_id", "running_total", "rn")
    assert got == [(10, D("50100.00"), 3), (11, D("50100.00"), 2), (12, D("50301.00"), 1)]


def test_top_pairs_order_by_amount_then_customer(spark, customers, proposals, analyses):
    many = spark.range(1000, 1300).select(F.col("id").alias("customer_id"), F.lit("x").alias("full_name"), F.lit(900).alias("credit_score"))
    got = rows(credit.top_customer_proposal_pairs(customers.unionByName(many), proposals, analyses), "rank", "customer_id", "proposal_id", "analysis_id")
    assert sorted(got) == [(1, 1, 10, 1), *[(i + 2, 1000 + i, 10, 1) for i in range(99)]]
    few = rows(credit.top_customer_proposal_pairs(customers, proposals, analyses), "rank", "customer_id", "proposal_id", "analysis_id")
    assert few == [(1, 1, 10, 1), (2, 1, 10, 2), (3, 1, 13, 3)]


def test_customer_stats_and_bands(customers, proposals):
    assert rows(credit.customer_proposal_stats(customers, proposals), "customer_id", "total_proposals", "last_proposal") == [(1, 3, T)]
    got = rows(credit.score_bands(customers, proposals), "band", "customers", "proposals", "approved")
    assert got == sorted([("600-699 (Médio)", 1, 1, 0), ("800+ (Muito Alto)", 2, 3, 2)], key=str)


def test_backfilled_analysis(spark):
    found = spark.createDataFrame([(550, "APPROVED"), (551, "PENDING")], "proposal_id long, status string")
    got = rows(decisions.backfill_analyses(found, "2027-01-01 00:00:00"), "proposal_id", "analysis_type", "score", "risk_level", "recommendation", "processing_time_ms")
    assert got == [(550, "FRAUD_CHECK", 550, "HIGH", "MANUAL_REVIEW", 600)]


def test_quotients_are_rounded_once(spark):
    one = spark.range(1)
    pct = lambda a, b: one.select(exprs.rounded_pct(F.lit(a), F.lit(b))).first()[0]
    assert (pct(101, 2_020_001), pct(1, 3), pct(1, 800), pct(-1, 800), pct(1, 0)) == (D("0.00"), D("33.33"), D("0.13"), D("-0.13"), None)
    cents = spark.range(2_000_001).select(F.when(F.col("id") < 1_000_000, 0.01).otherwise(0).cast("decimal(12,2)").alias("v"))
    assert cents.select(exprs.rounded_mean("v", 2, "decimal(14,2)")).first()[0] == D("0.00")


def test_buffer_objects_pair_without_regard_to_case_and_padding(spark):
    data = [("SQLServer:Buffer Manager  ", "Buffer cache hit ratio", 90), ("SQLSERVER:BUFFER MANAGER", "Buffer cache hit ratio base", 100)]
    df = spark.createDataFrame([("a", T, *x) for x in data], "instance string, snapshot_ts timestamp_ntz, object_name string, counter_name string, cntr_value long")
    assert [r.hit_ratio for r in telemetry.buffer_hit_ratio(df).collect()] == [90.0]


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_ids_of_a_million_rows_are_complete(spark, coalesce):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        new = spark.range(0, 1_000_000, 1, 12).select(
            F.col("id").alias("source_id"), F.lit(T).cast("timestamp_ntz").alias("created_at"), F.sha2(F.col("id").cast("string"), 256).alias("payload")
        )
        out = assign_ids(new, None, "new_id", "created_at", ["source_id"])
        found = out.agg(F.count("*"), F.count_distinct("new_id"), F.min("new_id"), F.max("new_id"), F.sum(F.abs(F.col("new_id") - 1 - F.col("source_id")))).first()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert tuple(found) == (1_000_000, 1_000_000, 1, 1_000_000, 0)
