"""Telemetry diagnostic jobs against reference SQL or a brute-force check."""

from __future__ import annotations

import pytest

from lendwatch.plans import telemetry_reports as P
from tests.compare import assert_same

CASES = [
    (P.top_statements_by_total, P.TOP_STATEMENTS_BY_TOTAL_SQL, ["instance", "snapshot_ts", "rank"]),
    (P.slow_statements_last_hour, P.SLOW_STATEMENTS_LAST_HOUR_SQL, ["instance", "snapshot_ts", "rank"]),
    (P.top_statements_by_mean, P.TOP_STATEMENTS_BY_MEAN_SQL, ["instance", "snapshot_ts", "rank"]),
    (P.top_statements_by_io, P.TOP_STATEMENTS_BY_IO_SQL, ["instance", "snapshot_ts", "rank"]),
    (P.scanning_plans, P.SCANNING_PLANS_SQL, None),
    (P.correlate_traces, P.CORRELATE_TRACES_SQL, ["batch_text"]),
    (P.running_requests, P.RUNNING_REQUESTS_SQL, None),
    (P.user_sessions, P.USER_SESSIONS_SQL, None),
    (P.sessions_by_status, P.SESSIONS_BY_STATUS_SQL, None),
    (P.connection_counts, P.CONNECTION_COUNTS_SQL, None),
    (P.health_snapshot, P.HEALTH_SNAPSHOT_SQL, None),
    (P.blocking_chains, P.BLOCKING_CHAINS_SQL, None),
    (P.top_waits, P.TOP_WAITS_SQL, ["instance", "snapshot_ts", "rank"]),
    (P.wait_metrics, P.WAIT_METRICS_SQL, ["instance", "snapshot_ts", "rank"]),
    (P.wait_share, P.WAIT_SHARE_SQL, ["instance", "snapshot_ts", "rank"]),
    (P.server_counters, P.SERVER_COUNTERS_SQL, None),
    (P.table_scan_stats, P.TABLE_SCAN_STATS_SQL, None),
    (P.most_scanned_tables, P.MOST_SCANNED_TABLES_SQL, ["instance", "snapshot_ts", "rank"]),
    (P.table_cache_hit, P.TABLE_CACHE_HIT_SQL, None),
    (P.overall_cache_hit, P.OVERALL_CACHE_HIT_SQL, None),
    (P.table_sizes, P.TABLE_SIZES_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_telemetry_job_matches_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql, key)


def _slice_units(text: str, start: int, n: int) -> str:
    data = text.encode("utf-16-le")
    units = [data[i : i + 2] for i in range(0, len(data), 2)][max(start, 0) : max(start, 0) + max(n, 0)]
    if units and 0xDC <= units[0][1] <= 0xDF:
        units = units[1:]
    if units and 0xD8 <= units[-1][1] <= 0xDB:
        units = units[:-1]
    return b"".join(units).decode("utf-16-le")


def _statement(r) -> str:
    text = r["batch_text"]
    if text is None:
        return None
    s, e = r["statement_start_offset"], r["statement_end_offset"]
    if e == -1:
        e = len(text.encode("utf-16-le"))
    return _slice_units(text, s // 2, (e - s) // 2 + 1)


def _top(rows, key, n):
    groups: dict = {}
    for r in rows:
        groups.setdefault((r["instance"], r["snapshot_ts"]), []).append(r)
    out = []
    for g, rs in groups.items():
        rs.sort(key=lambda r: (-key(r), r["plan_handle"], r["statement_start_offset"]))
        out += [(g, i + 1, r) for i, r in enumerate(rs[:n])]
    return out


def _tdiv(a, b):
    if b == 0:
        return None
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_statement_durations_brute_force(spark, request, which):
    from lendwatch.sources.tables import read_table

    base = request.getfixturevalue(which)
    rows = [r.asDict() for r in read_table(spark, base, "query_stats").collect()]
    want = sorted(
        (g[0], g[1], k, r["execution_count"], _tdiv(r["total_elapsed_time"], 1000),
         None if r["execution_count"] == 0 else _tdiv(_tdiv(r["total_elapsed_time"], r["execution_count"]), 1000),
         _statement(r))
        for g, k, r in _top(rows, lambda r: r["total_elapsed_time"], 10)
    )
    got = sorted(tuple(r) for r in P.statement_durations(spark, base).collect())
    assert got == want, [(a, b) for a, b in zip(got, want) if a != b][:3]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_statement_metrics_brute_force(spark, request, which):
    from lendwatch.sources.tables import read_table

    base = request.getfixturevalue(which)
    rows = [r.asDict() for r in read_table(spark, base, "query_stats").collect() if r["execution_count"] > 0]
    want = []
    for g, k, r in _top(rows, lambda r: _tdiv(r["total_elapsed_time"], r["execution_count"]), 20):
        text = _statement(r)
        if text is not None:
            text = _slice_units(text.lstrip(" ").replace("\r", " ").replace("\n", " "), 0, 100)
        want.append(
            (g[0], g[1], k, _tdiv(r["total_elapsed_time"], r["execution_count"]),
             _tdiv(r["total_worker_time"], r["execution_count"]), _tdiv(r["total_logical_reads"], r["execution_count"]),
             r["execution_count"], r["db_name"] or "unknown", text)
        )
    got = sorted(tuple(r) for r in P.statement_metrics(spark, base).collect())
    assert got == sorted(want)


ADDED = [
    (P.wait_deltas, P.WAIT_DELTAS_SQL),
    (P.statement_deltas, P.STATEMENT_DELTAS_SQL),
    (P.blocking_summary, P.BLOCKING_SUMMARY_SQL),
    (P.service_workload, P.SERVICE_WORKLOAD_SQL),
    (P.server_counter_rates, P.SERVER_COUNTER_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", ADDED, ids=[c[0].__name__ for c in ADDED])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_added_telemetry_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)
