"""Reports over the lists of server snapshots: against plain SQL, and on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lendwatch.operators import snapshots as S
from lendwatch.plans import snapshot_reports as P
from lendwatch.sources import schemas
from tests.compare import assert_same

CASES = [
    (P.missing_index_ranking, P.MISSING_INDEX_RANKING_SQL),
    (P.missing_index_metrics, P.MISSING_INDEX_METRICS_SQL),
    (P.unused_indexes, P.UNUSED_INDEXES_SQL),
    (P.fragmented_indexes, P.FRAGMENTED_INDEXES_SQL),
    (P.buffer_pool_usage, P.BUFFER_POOL_USAGE_SQL),
    (P.blocked_sessions, P.BLOCKED_SESSIONS_SQL),
    (P.statement_profile, P.STATEMENT_PROFILE_SQL),
    (P.active_backends, P.ACTIVE_BACKENDS_SQL),
    (P.database_load, P.DATABASE_LOAD_SQL),
]
AT = dt.datetime(2026, 12, 31, 12, 0, 0)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_snapshot_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)


def _snapshots(spark, schema, *rows):
    """Snapshots of servers s0, s1, … with the lists that each row names; the others are empty."""
    lists = [f.name for f in schema.fields[2:]]
    return spark.createDataFrame([(f"s{i}", AT, *[row.get(c, []) for c in lists]) for i, row in enumerate(rows)], schema)


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_index_suggestions_rank_within_their_database(spark):
    one = {
        "missing_index_groups": [(10, 100), (11, 101), (12, 102), (13, 103), (14, 104), (15, 999)],
        # 13 has no statistics, 15 no details
        "missing_index_group_stats": [(10, 5, 1, 2.0, 50.0), (11, 3, 3, 2.0, 50.0), (12, 1, 0, 1.0, 0.0), (14, 9, 9, 9.0, 99.9), (15, 1, 1, 1.0, 1.0)],
        "missing_index_details": [
            (100, 5, "lending", "Proposals", "[Status], [CreatedAt]", None, "[Amount]"),
            (101, 5, "lending", "Proposals", None, "[Score]", None),
            (102, 5, None, None, "[A]", None, None),
            (103, 5, "lending", "T", None, None, None),
            (104, 6, "shop", "Orders", "[Id]", None, None),
        ],
    }
    df = _snapshots(spark, schemas.MSSQL_SNAPSHOTS, one, {}, {"missing_index_groups": [(10, 100)]})
    assert _rows(S.missing_index_ranking(df), "instance", "database_id", "rank", "index_group_handle", "improvement", "index_name") == [
        ("s0", 5, 1, 10, 600.0, "CREATE INDEX IX_Proposals_Status]_CreatedAt]"),
        ("s0", 5, 2, 11, 600.0, "CREATE INDEX IX_Proposals_"),
        ("s0", 5, 3, 12, 0.0, None),
        ("s0", 6, 1, 14, 9.0 * 99.9 * 18, "CREATE INDEX IX_Orders_Id]"),
    ]
    assert _rows(S.missing_index_metrics(df, 2), "rank", "db_name", "table_name", "avg_user_impact", "user_seeks") == [
        (1, "shop", "Orders", 99, 9),
        (2, "lending", "Proposals", 50, 5),
    ]


def test_unused_and_fragmented_indexes(spark):
    catalog = [
        (1, 0, "orders", None, "HEAP", True),
        (1, 1, "orders", "ix_never", "NONCLUSTERED", True),
        (1, 2, "orders", "ix_written", "NONCLUSTERED", True),
        (1, 3, "orders", "ix_read", "NONCLUSTERED", True),
        (2, 1, "sys_t", "ix_system", "CLUSTERED", False),
    ]
    usage = [(1, 2, 0, 0, 0, 50), (1, 3, 0, 0, 1, 0), (9, 9, 0, 0, 0, 0)]
    physical = [(1, 0, 1, "HEAP", 10.1, 1001), (1, 1, 1, "I", 10.0, 5000), (1, 1, 2, "I", 90.0, 1000), (1, 1, 3, "I", 90.0, 1001), (9, 9, 1, "I", 90.0, 9999)]
    df = _snapshots(spark, schemas.MSSQL_SNAPSHOTS, {"index_catalog": catalog, "index_usage": usage, "index_physical": physical}, {"index_usage": usage})
    assert _rows(S.unused_indexes(df), "instance", "index_name", "user_seeks", "user_updates") == [
        ("s0", "ix_never", None, None),
        ("s0", "ix_written", 0, 50),
    ]
    assert _rows(S.fragmented_indexes(df), "index_name", "partition_number") == [("ix_never", 3), (None, 1)]


def test_every_pair_of_lock_and_waiting_task_counts(spark):
    key = ("0xA", 61, "KEY", "(1)", "X", "WAIT")
    locks = [key, key, ("0xB", 62, "PAGE", "", "S", "GRANT"), (None, 63, "KEY", "", "S", "WAIT")]
    tasks = [("t1", 61, None, "0xA", 55), ("t2", 61, "LCK", "0xA", 55), ("t3", 62, "LCK", "0xB", None), ("t4", 63, "LCK", None, 55)]
    df = _snapshots(spark, schemas.MSSQL_SNAPSHOTS, {"locks": locks, "waiting_tasks": tasks}, {"locks": locks})
    assert _rows(S.blocked_sessions(df), "instance", "blocked_session", "blocking_session", "resource_type") == [("s0", 61, 55, "KEY")] * 4


def test_buffer_pool_keeps_unnamed_databases_apart(spark):
    pages = [(1, 1, i) for i in range(3)] + [(32767, 1, 1), (8, 1, 1)]
    df = _snapshots(spark, schemas.MSSQL_SNAPSHOTS, {"buffer_pages": pages, "databases": [(1, "master"), (2, "idle")]}, {"databases": [(1, "master")]})
    assert _rows(S.buffer_pool_usage(df), "instance", "database_id", "db_name", "buffer_pool_kb") == [
        ("s0", 1, "master", 24),
        ("s0", 32767, "ResourceDB", 8),
        ("s0", 8, "ResourceDB", 8),
    ]


def test_postgres_statements_backends_and_indexes(spark):
    statements = [
        (7, "SELECT a", 10, 100, 123.456, 1.005, 0.125, 0, 0),
        (3, "SELECT a", 2, 2, 123.456, 2.5, 0.0, 3, 1),
        (4, None, 1, 1, 9.0, 9.0, 0.0, 1, 2),
        (5, "SELECT " + "é" * 200, 1, 1, 1.0, 1.0, 0.0, 1, 0),
    ]
    start = dt.datetime(2026, 12, 31, 11, 59, 59, 999999)
    activity = [
        (1, "db", "app", "active", "Lock", "tuple", "U" * 90, start, [2, 9], False),
        (2, "db", "app", "idle", None, None, "SELECT 1", start, [], False),
        (3, "db", "mon", "active", None, None, "SELECT 2", start, [], True),
        (4, None, None, None, "Activity", "WalWriterMain", None, None, [], False),
        (5, "db", "app", "idle in transaction", None, None, None, None, [], False),
    ]
    indexes = [("public", "T x", "t_pkey", 0, 8192), ("public", "T x", "T_PKEY", 0, 10_239), ("s", "t", "ix", 0, 5_000_000), ("s", "t", "used", 4, 1)]
    df = _snapshots(spark, schemas.PG_SNAPSHOTS, {"pg_statements": statements, "pg_activity": activity, "pg_indexes": indexes}, {})
    assert _rows(S.statement_profile(df, 3), "rank", "queryid", "avg_ms", "stddev_ms", "cache_hit_pct") == [
        (1, 3, Decimal("2.50"), Decimal("0.00"), Decimal("75.00")),
        (2, 7, Decimal("1.01"), Decimal("0.13"), None),
        (3, 4, Decimal("9.00"), Decimal("0.00"), Decimal("33.33")),
    ]
    assert _rows(S.active_backends(df), "pid", "blocked_by", "query", "duration_us") == [(1, [2, 9], "U" * 80, 1), (5, [], None, None)]
    assert _rows(S.unscanned_indexes(df), "table_name", "index_name", "size") == [
        ("public.T x", "T_PKEY", "10239 bytes"),
        ("s.t", "ix", "4883 kB"),
    ]
