"""Reports over sampled statements: against plain SQL, and on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from lendwatch.functions.windows import value_covering
from lendwatch.operators import samples as S
from lendwatch.plans import sample_reports as P
from lendwatch.sources import schemas
from tests.compare import assert_same

CASES = [
    (P.sample_traces, P.SAMPLE_TRACES_SQL, ["sample_id"]),
    (P.service_query_report, P.SERVICE_QUERY_REPORT_SQL, ["service", "wait_type"]),
    (P.tuning_impact, P.TUNING_IMPACT_SQL, ["instance", "query_text"]),
    (P.endpoint_database_time, P.ENDPOINT_DATABASE_TIME_SQL, ["service", "resource"]),
]
AT = dt.datetime(2026, 12, 31, 12, 0, 0)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sample_job_matches_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql, key)


def test_value_covering_equals_sorted_list(spark):
    rng = random.Random(5)
    values = {"busy": [rng.randrange(900) / 8 for _ in range(5000)], None: [3.5], "even": [7.0] * 400, "few": [2.0, 1.0], "none": [None]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double").repartition(7)
    for percent in (50, 95, 100):
        got = {r.k: r.v for r in value_covering(df, ["k"], "v", percent).collect()}
        assert got == {k: sorted(vs)[math.ceil(len(vs) * percent / 100) - 1] for k, vs in values.items() if vs != [None]}


def _samples(spark, *statements):
    rows = [(i, "srv", AT + dt.timedelta(minutes=i), s, 10.0 * i, None, None) for i, s in enumerate(statements)]
    return spark.createDataFrame(rows, schemas.QUERY_SAMPLES)


def test_each_sample_stays_once_with_its_own_span(spark):
    samples = _samples(
        spark,
        " /* ddps='api' , ddtid='7',ddsid='8' */\n SELECT 1",
        "/*ddtid='7',ddsid='9',traceparent='00-aa-bb-01'*/SELECT 2",  # the parent tag wins
        "/* no tags */ SELECT 3",
        "  SELECT 4 /*ddtid='7',ddsid='8'*/",  # not a leading comment
        "/*ddsid='8'*/SELECT 5",
        "/*ddtid='7'*/SELECT 6",
    )
    # The span of trace '4' would match the place where a sample without a trace id joins.
    spans = [("7", "8", "api", "GET /", 99.0), ("7", "8", "api", "GET /", 99.0), ("aa", "bb", "api", None, 5.0), ("7", "9", "api", "x", 1.0), ("4", "8", "api", "no", 1.0)]
    got = sorted(map(tuple, S.sample_traces(samples, spark.createDataFrame(spans, schemas.SPANS)).drop("instance", "duration_ms").collect()))
    assert got == [
        (0, "api", "7", "8", "SELECT 1", "GET /", 99.0),
        (1, None, "aa", "bb", "SELECT 2", None, 5.0),
        (2, None, None, None, "SELECT 3", None, None),
        (3, None, None, None, "  SELECT 4 /*ddtid='7',ddsid='8'*/", None, None),
        (4, None, None, "8", "SELECT 5", None, None),
        (5, None, "7", None, "SELECT 6", None, None),
    ]


def test_service_report_of_a_single_moment_has_no_rate(spark):
    one = S.service_query_report(_samples(spark, "SELECT 1")).collect()
    assert [tuple(r) for r in one] == [(None, None, 1, None, 0.0, 0.0, 0.0, 0.0, None)]
    assert S.service_query_report(spark.createDataFrame([], schemas.QUERY_SAMPLES)).count() == 0
