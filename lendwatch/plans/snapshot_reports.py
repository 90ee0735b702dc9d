"""Jobs over stored server snapshots: indexes, memory, locks, backends and statement statistics.

Each job reads ``mssql_snapshots`` or ``pg_snapshots`` from ``base``, and of these only the lists that it
needs.  The ``*_SQL`` constants restate each report in plain SQL (DuckDB dialect) for the tests: they
unnest the lists and join them as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwatch.operators import snapshots as S
from lendwatch.sources.tables import read_table


def _unnested(name: str, table: str = "mssql_snapshots") -> str:
    return f"(SELECT instance, snapshot_ts, unnest({name}, recursive := true) FROM {table})"


_SUGGESTIONS = f"""
SELECT * FROM {_unnested('missing_index_groups')} g
JOIN {_unnested('missing_index_group_stats')} s ON s.instance = g.instance AND s.snapshot_ts = g.snapshot_ts AND s.group_handle = g.index_group_handle
JOIN {_unnested('missing_index_details')} d ON d.instance = g.instance AND d.snapshot_ts = g.snapshot_ts AND d.index_handle = g.index_handle
"""

MISSING_INDEX_RANKING_SQL = f"""
SELECT instance, snapshot_ts, database_id,
       CAST(row_number() OVER (PARTITION BY instance, snapshot_ts, database_id ORDER BY improvement DESC, index_group_handle) AS INTEGER) AS rank,
       index_group_handle, improvement,
       'CREATE INDEX IX_' || table_name || '_' || replace(replace(coalesce(equality_columns, ''), ', ', '_'), '[', '') AS index_name,
       equality_columns, inequality_columns, included_columns, user_seeks, user_scans, avg_total_user_cost, avg_user_impact
FROM (SELECT *, avg_total_user_cost * avg_user_impact * (user_seeks + user_scans) AS improvement FROM ({_SUGGESTIONS}))
"""


def missing_index_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Per server snapshot and database, every index suggestion by expected improvement."""
    return S.missing_index_ranking(read_table(spark, base, "mssql_snapshots"))


MISSING_INDEX_METRICS_SQL = f"""
SELECT instance, snapshot_ts, rank, coalesce(db_name, 'unknown') AS db_name, coalesce(table_name, 'unknown') AS table_name,
       CAST(trunc(avg_user_impact) AS BIGINT) AS avg_user_impact, user_seeks
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY instance, snapshot_ts ORDER BY avg_user_impact DESC, index_group_handle) AS INTEGER) AS rank
      FROM ({_SUGGESTIONS}) WHERE avg_user_impact > 0)
WHERE rank <= 10
"""


def missing_index_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per server snapshot, the ten index suggestions of highest impact."""
    return S.missing_index_metrics(read_table(spark, base, "mssql_snapshots"))


UNUSED_INDEXES_SQL = f"""
SELECT c.instance, c.snapshot_ts, c.object_id, c.index_id, table_name, index_name, type_desc, user_seeks, user_scans, user_lookups, user_updates
FROM {_unnested('index_catalog')} c
LEFT JOIN {_unnested('index_usage')} u ON u.instance = c.instance AND u.snapshot_ts = c.snapshot_ts AND u.object_id = c.object_id AND u.index_id = c.index_id
WHERE is_user_table AND type_desc <> 'HEAP' AND (u.object_id IS NULL OR (user_seeks = 0 AND user_scans = 0 AND user_lookups = 0))
"""


def unused_indexes(spark: SparkSession, base: str) -> DataFrame:
    """Per server snapshot, indexes on user tables that no query has read since the last restart."""
    return S.unused_indexes(read_table(spark, base, "mssql_snapshots"))


FRAGMENTED_INDEXES_SQL = f"""
SELECT p.instance, p.snapshot_ts, p.object_id, p.index_id, partition_number, table_name, index_name, index_type_desc, avg_fragmentation_in_percent, page_count
FROM {_unnested('index_physical')} p
JOIN {_unnested('index_catalog')} c ON c.instance = p.instance AND c.snapshot_ts = p.snapshot_ts AND c.object_id = p.object_id AND c.index_id = p.index_id
WHERE avg_fragmentation_in_percent > 10 AND page_count > 1000
"""


def fragmented_indexes(spark: SparkSession, base: str) -> DataFrame:
    """Per server snapshot, large index partitions whose fragmentation calls for a rebuild."""
    return S.fragmented_indexes(read_table(spark, base, "mssql_snapshots"))


BUFFER_POOL_USAGE_SQL = f"""
SELECT p.instance, p.snapshot_ts, p.database_id, CASE WHEN d.database_id IS NULL THEN 'ResourceDB' ELSE d.db_name END AS db_name, kb AS buffer_pool_kb
FROM (SELECT instance, snapshot_ts, database_id, 8 * count(*) AS kb FROM {_unnested('buffer_pages')} GROUP BY ALL) p
LEFT JOIN {_unnested('databases')} d ON d.instance = p.instance AND d.snapshot_ts = p.snapshot_ts AND d.database_id = p.database_id
"""


def buffer_pool_usage(spark: SparkSession, base: str) -> DataFrame:
    """Per server snapshot, the memory that each database's cached pages take."""
    return S.buffer_pool_usage(read_table(spark, base, "mssql_snapshots"))


BLOCKED_SESSIONS_SQL = f"""
SELECT l.instance, l.snapshot_ts, resource_type, request_session_id AS blocked_session, blocking_session_id AS blocking_session,
       resource_description, request_mode, request_status
FROM {_unnested('locks')} l
JOIN {_unnested('waiting_tasks')} t ON t.instance = l.instance AND t.snapshot_ts = l.snapshot_ts AND t.resource_address = l.lock_owner_address
WHERE blocking_session_id IS NOT NULL
"""


def blocked_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per server snapshot, who blocks whom on which lock."""
    return S.blocked_sessions(read_table(spark, base, "mssql_snapshots"))


def _half_up(c: str) -> str:
    return f"CAST(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(30,12)), 2) AS DECIMAL(20,2))"


STATEMENT_PROFILE_SQL = f"""
SELECT instance, snapshot_ts, rank, queryid, calls, {_half_up('total_exec_time')} AS total_ms, {_half_up('mean_exec_time')} AS avg_ms,
       {_half_up('stddev_exec_time')} AS stddev_ms, rows,
       CASE WHEN shared_blks_hit + shared_blks_read > 0 THEN CAST(((shared_blks_hit::HUGEINT * 20000 + shared_blks_hit + shared_blks_read)
            // (2 * (shared_blks_hit + shared_blks_read))) AS DECIMAL(38,0)) / 100 END AS cache_hit_pct,
       left(query, 100) AS query
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY instance, snapshot_ts ORDER BY total_exec_time DESC, queryid) AS INTEGER) AS rank
      FROM {_unnested('pg_statements', 'pg_snapshots')})
WHERE rank <= 20
"""


def statement_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per PostgreSQL snapshot, the twenty statements with the most total execution time."""
    return S.statement_profile(read_table(spark, base, "pg_snapshots"))


ACTIVE_BACKENDS_SQL = f"""
SELECT instance, snapshot_ts, pid, usename, blocked_by, wait_event_type, wait_event, state, left(query, 80) AS query,
       epoch_us(snapshot_ts) - epoch_us(query_start) AS duration_us
FROM (SELECT instance, snapshot_ts, e.* FROM (SELECT instance, snapshot_ts, unnest(pg_activity) AS e FROM pg_snapshots))
WHERE state <> 'idle' AND NOT is_collector
"""


def active_backends(spark: SparkSession, base: str) -> DataFrame:
    """Per PostgreSQL snapshot, the backends that are not idle and what they wait for."""
    return S.active_backends(read_table(spark, base, "pg_snapshots"))


def unscanned_indexes(spark: SparkSession, base: str) -> DataFrame:
    """Per PostgreSQL snapshot, indexes never scanned and not primary keys, with readable size."""
    return S.unscanned_indexes(read_table(spark, base, "pg_snapshots"))


DATABASE_LOAD_SQL = """
WITH a AS (
  SELECT 'sqlserver' AS platform, instance, snapshot_ts, coalesce(wait_type, 'CPU') AS wait FROM session_activity
  WHERE is_user_process AND request_status IS NOT NULL AND NOT is_collector
  UNION ALL
  SELECT 'postgresql', instance, snapshot_ts, coalesce(b.wait_event_type || ':' || b.wait_event, 'CPU')
  FROM (SELECT instance, snapshot_ts, unnest(pg_activity) AS b FROM pg_snapshots) WHERE b.state = 'active' AND NOT b.is_collector
), s AS (
  SELECT platform, instance, date_trunc('hour', snapshot_ts) AS hour_start, count(DISTINCT snapshot_ts) AS taken
  FROM (SELECT 'sqlserver' AS platform, instance, snapshot_ts FROM session_activity UNION ALL SELECT 'postgresql', instance, snapshot_ts FROM pg_snapshots)
  GROUP BY ALL
), n AS (SELECT platform, instance, date_trunc('hour', snapshot_ts) AS hour_start, wait, count(*) AS sessions FROM a GROUP BY ALL)
SELECT platform, instance, hour_start, wait, sessions, sessions / taken AS avg_active,
       100 * sessions / sum(sessions) OVER (PARTITION BY platform, instance, hour_start) AS load_pct
FROM n JOIN s USING (platform, instance, hour_start)
"""


def database_load(spark: SparkSession, base: str) -> DataFrame:
    """Per server and hour, how many sessions were active on average and what they waited for."""
    return S.database_load(read_table(spark, base, "session_activity"), read_table(spark, base, "pg_snapshots"))
