"""Jobs over sampled statements and application spans.

The ``*_SQL`` constants restate each report in plain SQL (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwatch.operators import samples as S
from lendwatch.operators.credit import ts_lit
from lendwatch.sources.tables import read_table, read_tables

#: When the tuning change took effect.
TUNED_AT = "2026-12-31 00:00:00"


def _tag_sql(key: str) -> str:
    pattern = f"'(?:^|,)\\s*{key}\\s*=\\s*''([^'']*)'''"
    return f"CASE WHEN regexp_matches(c, {pattern}) THEN regexp_extract(c, {pattern}, 1) END"


_COMMENT = r"'(?s)^\s*/\*(.*?)\*/(.*)$'"
_TAGGED = f"""
SELECT *, CASE WHEN parent IS NULL THEN {_tag_sql('ddtid')} ELSE split_part(parent, '-', 2) END AS trace_id,
       CASE WHEN parent IS NULL THEN {_tag_sql('ddsid')} ELSE split_part(parent, '-', 3) END AS span_id
FROM (SELECT *, {_tag_sql('ddps')} AS service, {_tag_sql('traceparent')} AS parent,
             CASE WHEN c IS NULL THEN statement ELSE regexp_replace(regexp_extract(statement, {_COMMENT}, 2), '^\\s+', '') END AS query_text
      FROM (SELECT *, CASE WHEN regexp_matches(statement, {_COMMENT}) THEN regexp_extract(statement, {_COMMENT}, 1) END AS c FROM query_samples))
"""

SAMPLE_TRACES_SQL = f"""
SELECT sample_id, instance, t.service, t.trace_id, t.span_id, query_text, t.duration_ms, s.resource, s.duration_ms AS span_ms
FROM ({_TAGGED}) t LEFT JOIN spans s ON s.trace_id = t.trace_id AND s.span_id = t.span_id
"""


def sample_traces(spark: SparkSession, base: str) -> DataFrame:
    """Every sampled statement with the application span that issued it."""
    return S.sample_traces(*read_tables(spark, base, "query_samples", "spans"))


SERVICE_QUERY_REPORT_SQL = f"""
WITH t AS ({_TAGGED}),
w AS (SELECT service, wait_type, coalesce(sum(wait_ms), 0) AS wait_ms FROM t GROUP BY ALL),
s AS (SELECT service, count(*) AS calls, avg(duration_ms) AS avg_ms, quantile_disc(duration_ms, 0.95) AS p95_ms, sum(duration_ms) AS total_ms FROM t GROUP BY ALL),
m AS (SELECT (epoch_us(max(sample_ts)) - epoch_us(min(sample_ts))) / 60e6 AS minutes FROM t)
SELECT w.service, wait_type, calls, calls / nullif(minutes, 0) AS calls_per_minute, avg_ms, p95_ms, total_ms, wait_ms, 100 * wait_ms / nullif(total_ms, 0) AS wait_pct
FROM w JOIN s ON s.service IS NOT DISTINCT FROM w.service, m
"""


def service_query_report(spark: SparkSession, base: str) -> DataFrame:
    """Per application service, its load on the database and each wait type's share of it."""
    return S.service_query_report(read_table(spark, base, "query_samples"))


TUNING_IMPACT_SQL = f"""
WITH t AS (SELECT instance, regexp_replace(query_text, '^\\s+', '') AS query_text, sample_ts >= TIMESTAMP '{TUNED_AT}' AS late, duration_ms FROM ({_TAGGED}))
SELECT *, 100 * (mean_ms_after - mean_ms_before) / nullif(mean_ms_before, 0) AS change_pct
FROM (SELECT instance, query_text, count(*) FILTER (NOT late) AS calls_before, count(*) FILTER (late) AS calls_after,
             avg(duration_ms) FILTER (NOT late) AS mean_ms_before, avg(duration_ms) FILTER (late) AS mean_ms_after,
             quantile_disc(duration_ms, 0.95) FILTER (NOT late) AS p95_ms_before, quantile_disc(duration_ms, 0.95) FILTER (late) AS p95_ms_after
      FROM t GROUP BY instance, query_text)
"""


def tuning_impact(spark: SparkSession, base: str) -> DataFrame:
    """Each statement's calls and durations per server before and after the tuning change."""
    return S.tuning_impact(read_table(spark, base, "query_samples"), ts_lit(TUNED_AT))


ENDPOINT_DATABASE_TIME_SQL = f"""
WITH q AS (SELECT trace_id, span_id, count(*) AS n, coalesce(sum(duration_ms), 0) AS db, coalesce(sum(wait_ms), 0) AS wait FROM ({_TAGGED}) GROUP BY ALL)
SELECT *, 100 * db_ms / nullif(app_ms, 0) AS db_pct
FROM (SELECT service, resource, count(*) AS spans, count(n) AS linked_spans, coalesce(sum(n), 0) AS statements,
             coalesce(sum(duration_ms) FILTER (n IS NOT NULL), 0) AS app_ms, coalesce(sum(db), 0) AS db_ms, coalesce(sum(wait), 0) AS wait_ms
      FROM spans LEFT JOIN q USING (trace_id, span_id) GROUP BY service, resource)
"""


def endpoint_database_time(spark: SparkSession, base: str) -> DataFrame:
    """Per application operation, how much of its time the database takes and how much of that is waiting."""
    return S.endpoint_database_time(*read_tables(spark, base, "query_samples", "spans"))
