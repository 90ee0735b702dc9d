"""Database-workload diagnostic jobs over stored telemetry snapshots.

Each job reads one or two snapshot tables from ``base``.  The ``*_SQL``
constants restate each report in plain SQL (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwatch.operators import telemetry as T
from lendwatch.sources.tables import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _r2(expr: str, div: int) -> str:
    """``expr / div`` rounded half away from zero to 2 places, in integers (expr ≥ 0 or any sign)."""
    return (
        f"CAST(sign({expr}) * ((abs(CAST({expr} AS HUGEINT)) * 200 + {div}) // (2 * {div})) AS DECIMAL(38,0)) / 100"
    )


def _div(a: str, b: str) -> str:
    return f"CASE WHEN {b} = 0 THEN NULL ELSE {a} // {b} END"


_TIE = "plan_handle ASC, statement_start_offset ASC"

# ---------------------------------------------------------------- statements
TOP_STATEMENTS_BY_TOTAL_SQL = f"""
SELECT instance, snapshot_ts, rank, left(batch_text, 200) AS query_text, execution_count AS exec_count,
       CAST({_r2('total_elapsed_time', 1000000)} AS DECIMAL(10,2)) AS total_sec,
       CAST(CASE WHEN execution_count = 0 THEN NULL ELSE {_r2('(total_elapsed_time // execution_count)', 1000)} END AS DECIMAL(10,2)) AS avg_ms,
       CAST({_r2('max_elapsed_time', 1000)} AS DECIMAL(10,2)) AS max_ms, last_execution_time
FROM (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY instance, snapshot_ts ORDER BY total_elapsed_time DESC, {_TIE}) AS INTEGER) AS rank
      FROM query_stats) WHERE rank <= 10
"""


def top_statements_by_total(spark: SparkSession, base: str) -> DataFrame:
    """Per server snapshot, the ten statements with the highest total elapsed time."""
    return T.top_statements_by_total(_t(spark, base, "query_stats"), 10)


SLOW_STATEMENTS_LAST_HOUR_SQL = f"""
SELECT instance, snapshot_ts, rank, left(batch_text, 100) AS query_text,
       CAST({_r2('total_elapsed_time', 1000000)} AS DECIMAL(10,2)) AS total_sec, execution_count AS exec_count,
       CAST(CASE WHEN execution_count = 0 THEN NULL ELSE {_r2('(total_elapsed_time // execution_count)', 1000)} END AS DECIMAL(10,2)) AS avg_ms
FROM (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY instance, snapshot_ts ORDER BY total_elapsed_time DESC, {_TIE}) AS INTEGER) AS rank
      FROM query_stats WHERE last_execution_time > snapshot_ts - INTERVAL 1 HOUR) WHERE rank <= 3
"""


def slow_statements_last_hour(spark: SparkSession, base: str) -> DataFrame:
    """Monitor view: per server snapshot, the three slowest statements run in the last hour."""
    return T.slow_statements_last_hour(_t(spark, base, "query_stats"), 3)


def statement_durations(spark: SparkSession, base: str) -> DataFrame:
    """Per server snapshot, the ten statements with the highest total time, cut from their batch."""
    return T.statement_durations(_t(spark, base, "query_stats"), 10)


TOP_STATEMENTS_BY_MEAN_SQL = f"""
SELECT instance, snapshot_ts, rank, left(batch_text, 200) AS query_text, execution_count AS exec_count,
       CAST({_r2('m', 1000)} AS DECIMAL(10,2)) AS avg_ms, CAST({_r2('max_elapsed_time', 1000)} AS DECIMAL(10,2)) AS max_ms,
       last_execution_time
FROM (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY instance, snapshot_ts ORDER BY m DESC, {_TIE}) AS INTEGER) AS rank
      FROM (SELECT *, total_elapsed_time // execution_count AS m FROM query_stats WHERE execution_count > 5))
WHERE rank <= 10
"""


def top_statements_by_mean(spark: SparkSession, base: str) -> DataFrame:
    """Per server snapshot, the ten statements run more than five times with the highest mean time."""
    return T.top_statements_by_mean(_t(spark, base, "query_stats"), 10, 5)


TOP_STATEMENTS_BY_IO_SQL = f"""
SELECT instance, snapshot_ts, rank, left(batch_text, 200) AS query_text, execution_count,
       {_div('total_logical_reads', 'execution_count')} AS avg_logical_reads,
       {_div('total_physical_reads', 'execution_count')} AS avg_physical_reads,
       {_div('total_logical_writes', 'execution_count')} AS avg_logical_writes
FROM (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY instance, snapshot_ts ORDER BY total_logical_reads DESC, {_TIE}) AS INTEGER) AS rank
      FROM query_stats) WHERE rank <= 10
"""


def top_statements_by_io(spark: SparkSession, base: str) -> DataFrame:
    """Per server snapshot, the ten statements with the most logical reads."""
    return T.top_statements_by_io(_t(spark, base, "query_stats"), 10)


def statement_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per server snapshot, the twenty executed statements with the highest mean elapsed time."""
    return T.statement_metrics(_t(spark, base, "query_stats"), 20)


SCANNING_PLANS_SQL = f"""
SELECT instance, snapshot_ts, plan_handle, statement_start_offset, statement_end_offset, usecounts AS exec_count,
       CAST({_r2('size_in_bytes', 1024)} AS DECIMAL(10,2)) AS size_kb,
       total_elapsed_time / 1000000.0 AS total_sec, left(batch_text, 500) AS query_text
FROM query_stats WHERE lower(query_plan) LIKE '%tablescan%' OR lower(query_plan) LIKE '%indexscan%'
"""


def scanning_plans(spark: SparkSession, base: str) -> DataFrame:
    """Cached statements whose plan contains a table or index scan."""
    return T.scanning_plans(_t(spark, base, "query_stats"))


_C = r"'(?s)^\s*/\*(.*?)\*/(.*)$'"


def _tag_sql(key: str) -> str:
    p = f"'(?:^|,)\\s*{key}\\s*=\\s*''([^'']*)'''"
    return f"CASE WHEN regexp_matches(c, {p}) THEN regexp_extract(c, {p}, 1) END"


CORRELATE_TRACES_SQL = f"""
SELECT batch_text, {_tag_sql('dddbs')} AS db_service, {_tag_sql('dde')} AS environment, {_tag_sql('ddps')} AS service,
       {_tag_sql('ddpv')} AS version,
       COALESCE(split_part({_tag_sql('traceparent')}, '-', 2), {_tag_sql('ddtid')}) AS trace_id,
       COALESCE(split_part({_tag_sql('traceparent')}, '-', 3), {_tag_sql('ddsid')}) AS span_id,
       CASE WHEN c IS NULL THEN batch_text ELSE regexp_replace(rest, '^\\s+', '') END AS statement
FROM (
  SELECT batch_text,
         CASE WHEN regexp_matches(batch_text, {_C}) THEN regexp_extract(batch_text, {_C}, 1) END AS c,
         regexp_extract(batch_text, {_C}, 2) AS rest
  FROM (SELECT DISTINCT batch_text FROM query_stats)
)
"""


def correlate_traces(spark: SparkSession, base: str) -> DataFrame:
    """Trace tags of each distinct statement batch and the statement without its tag comment."""
    return T.correlate_traces(_t(spark, base, "query_stats"))


# ---------------------------------------------------------------- sessions
RUNNING_REQUESTS_SQL = """
SELECT instance, snapshot_ts, session_id, request_status, command, request_cpu_time,
       total_elapsed_time / 1000.0 AS elapsed_sec, wait_type, wait_time, blocking_session_id, left(sql_text, 500) AS query_text
FROM session_activity WHERE request_status IS NOT NULL AND NOT is_collector AND sql_text IS NOT NULL
"""


def running_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests running at each snapshot other than the collector's own."""
    return T.running_requests(_t(spark, base, "session_activity"))


USER_SESSIONS_SQL = """
SELECT instance, snapshot_ts, session_id, login_name, host_name, program_name, session_status, cpu_time, memory_usage,
       last_request_start_time, last_request_end_time
FROM session_activity WHERE is_user_process
"""


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """User sessions per snapshot with login, host, program, CPU, memory and request times."""
    return T.user_sessions(_t(spark, base, "session_activity"))


SESSIONS_BY_STATUS_SQL = """
SELECT instance, snapshot_ts, session_status, COUNT(*) AS session_count
FROM session_activity WHERE is_user_process GROUP BY ALL
"""


def sessions_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Number of user sessions per status at each snapshot."""
    return T.sessions_by_status(_t(spark, base, "session_activity"))


CONNECTION_COUNTS_SQL = """
SELECT instance, snapshot_ts, database_name, login_name, session_status, COUNT(*) AS connections
FROM session_activity GROUP BY ALL
"""


def connection_counts(spark: SparkSession, base: str) -> DataFrame:
    """Connections per database, login and state at each snapshot."""
    return T.connection_counts(_t(spark, base, "session_activity"))


HEALTH_SNAPSHOT_SQL = """
SELECT s.instance, s.snapshot_ts,
       COUNT(*) FILTER (WHERE is_user_process) AS user_connections,
       COUNT(*) FILTER (WHERE is_user_process AND open_transaction_count > 0) AS open_transactions,
       COUNT(*) FILTER (WHERE blocking_session_id > 0) AS blocked_requests,
       COUNT(*) FILTER (WHERE wait_type IS NOT NULL) AS waiting_tasks,
       COUNT(*) FILTER (WHERE upper(wait_type) LIKE 'LCK%') AS lock_waits,
       (SELECT MAX(cntr_value) FROM perf_counters c WHERE c.instance = s.instance AND c.snapshot_ts = s.snapshot_ts
          AND lower(rtrim(counter_name)) LIKE '%cpu%' AND cntr_type = 65792) AS cpu,
       (SELECT MAX(cntr_value) FROM perf_counters c WHERE c.instance = s.instance AND c.snapshot_ts = s.snapshot_ts
          AND lower(rtrim(counter_name)) = 'batch requests/sec') AS batch_requests,
       (SELECT MAX(cntr_value) FROM perf_counters c WHERE c.instance = s.instance AND c.snapshot_ts = s.snapshot_ts
          AND lower(rtrim(counter_name)) = 'number of deadlocks/sec' AND lower(rtrim(instance_name)) = '_total') AS deadlocks
FROM session_activity s GROUP BY s.instance, s.snapshot_ts
"""


def health_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """One health row per server snapshot from sessions and counters."""
    return T.health_snapshot(_t(spark, base, "session_activity"), _t(spark, base, "perf_counters"))


BLOCKING_CHAINS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT instance, snapshot_ts, session_id, blocking_session_id AS b FROM session_activity WHERE blocking_session_id > 0
), walk AS (
  SELECT instance, snapshot_ts, session_id AS start, b AS blocker, b AS cur, 1 AS depth,
         [session_id] AS visited, session_id = b AS cyc
  FROM e
  UNION ALL
  SELECT w.instance, w.snapshot_ts, w.start, w.blocker, e.b, w.depth + 1, list_append(w.visited, w.cur),
         list_contains(list_append(w.visited, w.cur), e.b)
  FROM walk w JOIN e ON e.instance = w.instance AND e.snapshot_ts = w.snapshot_ts AND e.session_id = w.cur
  WHERE NOT w.cyc
)
SELECT instance, snapshot_ts, start AS session_id, blocker AS blocker_id, cyc AS reaches_cycle,
       CASE WHEN cyc THEN NULL ELSE cur END AS root_blocker_id, CAST(CASE WHEN cyc THEN NULL ELSE depth END AS INTEGER) AS depth
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY instance, snapshot_ts, start ORDER BY depth DESC) AS rn FROM walk)
WHERE rn = 1
"""


def blocking_chains(spark: SparkSession, base: str) -> DataFrame:
    """Root blocker, depth and cycle flag of every blocked session in each snapshot."""
    return T.blocking_chains(_t(spark, base, "session_activity"))


# ---------------------------------------------------------------- waits
TOP_WAITS_SQL = """
SELECT instance, snapshot_ts, rank, wait_type, wait_time_ms / 1000.0 AS wait_time_sec, waiting_tasks_count,
       wait_time_ms // waiting_tasks_count AS avg_wait_ms
FROM (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY instance, snapshot_ts ORDER BY wait_time_ms DESC, wait_type) AS INTEGER) AS rank
      FROM wait_stats WHERE waiting_tasks_count > 0 AND upper(wait_type) NOT LIKE 'SLEEP%' AND upper(wait_type) NOT LIKE 'CLR%'
        AND upper(wait_type) NOT LIKE 'XE%' AND upper(wait_type) NOT LIKE 'BROKER%')
WHERE rank <= 20
"""


def top_waits(spark: SparkSession, base: str) -> DataFrame:
    """Per server snapshot, the twenty wait types with the most wait time, idle families excluded."""
    return T.top_waits(_t(spark, base, "wait_stats"), 20)


WAIT_METRICS_SQL = f"""
SELECT instance, snapshot_ts, rank, wait_type, wait_time_ms, waiting_tasks_count,
       COALESCE({_div('wait_time_ms', 'waiting_tasks_count')}, 0) AS avg_wait_ms
FROM (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY instance, snapshot_ts ORDER BY wait_time_ms DESC, wait_type) AS INTEGER) AS rank
      FROM wait_stats WHERE upper(wait_type) NOT IN ({', '.join("'" + w + "'" for w in T.COLLECTOR_IDLE_WAITS)}))
WHERE rank <= 20
"""


def wait_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per server snapshot, the twenty largest wait types after removing the collector's idle waits."""
    return T.wait_metrics(_t(spark, base, "wait_stats"), 20)


WAIT_SHARE_SQL = f"""
SELECT instance, snapshot_ts, rank, wait_type, wait_time_ms, pct
FROM (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY instance, snapshot_ts ORDER BY wait_time_ms DESC, wait_type) AS INTEGER) AS rank,
             CASE WHEN SUM(wait_time_ms) OVER (PARTITION BY instance, snapshot_ts) = 0 THEN NULL
                  ELSE wait_time_ms * 100.0 / SUM(wait_time_ms) OVER (PARTITION BY instance, snapshot_ts) END AS pct
      FROM wait_stats WHERE upper(wait_type) NOT IN ({', '.join("'" + w + "'" for w in T.SHARE_EXCLUDED_WAITS)}))
WHERE rank <= 10
"""


def wait_share(spark: SparkSession, base: str) -> DataFrame:
    """Per server snapshot, each wait type's share of total wait time; the top ten."""
    return T.wait_share(_t(spark, base, "wait_stats"), 10)


# ---------------------------------------------------------------- counters
SERVER_COUNTERS_SQL = """
SELECT instance, snapshot_ts,
       CASE WHEN lower(rtrim(counter_name)) LIKE '%cpu%' AND cntr_type = 65792 THEN 'CPU Usage %'
            WHEN lower(rtrim(counter_name)) = 'batch requests/sec' THEN 'Batch Requests/sec'
            WHEN lower(rtrim(counter_name)) = 'page life expectancy' THEN 'Page Life Expectancy'
            WHEN lower(rtrim(counter_name)) = 'buffer cache hit ratio' THEN 'Buffer Cache Hit Ratio' END AS metric,
       rtrim(object_name) AS object_name, rtrim(instance_name) AS instance_name, cntr_value AS value
FROM perf_counters
WHERE (lower(rtrim(counter_name)) LIKE '%cpu%' AND cntr_type = 65792)
   OR lower(rtrim(counter_name)) IN ('batch requests/sec', 'page life expectancy', 'buffer cache hit ratio')
"""


def server_counters(spark: SparkSession, base: str) -> DataFrame:
    """Labelled raw server counters per snapshot."""
    return T.server_counters(_t(spark, base, "perf_counters"))


def buffer_hit_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Buffer cache hit ratio per server snapshot from the ratio counter and its base."""
    return T.buffer_hit_ratio(_t(spark, base, "perf_counters"))


# ---------------------------------------------------------------- PostgreSQL tables
TABLE_SCAN_STATS_SQL = """
SELECT instance, snapshot_ts, schemaname || '.' || relname AS table_name, seq_scan, seq_tup_read, idx_scan, idx_tup_fetch,
       n_live_tup AS live_rows, n_dead_tup AS dead_rows,
       CAST(CASE WHEN n_live_tup = 0 THEN NULL ELSE
            CAST(sign(n_dead_tup) * ((abs(CAST(n_dead_tup AS HUGEINT)) * 20000 + n_live_tup) // (2 * n_live_tup)) AS DECIMAL(38,0)) / 100 END
            AS DECIMAL(20,2)) AS dead_pct,
       last_vacuum, last_autovacuum, last_analyze
FROM pg_tables
"""


def table_scan_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per PostgreSQL table snapshot: scans, live and dead rows, dead share and maintenance times."""
    return T.table_scan_stats(_t(spark, base, "pg_tables"))


MOST_SCANNED_TABLES_SQL = """
SELECT instance, snapshot_ts, rank, schemaname, relname, seq_scan, seq_tup_read, idx_scan, idx_tup_fetch, n_live_tup
FROM (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY instance, snapshot_ts ORDER BY seq_tup_read DESC, schemaname, relname) AS INTEGER) AS rank
      FROM pg_tables WHERE seq_scan > 0) WHERE rank <= 10
"""


def most_scanned_tables(spark: SparkSession, base: str) -> DataFrame:
    """Per PostgreSQL snapshot, the ten sequentially scanned tables that read the most rows."""
    return T.most_scanned_tables(_t(spark, base, "pg_tables"), 10)


TABLE_CACHE_HIT_SQL = """
SELECT instance, snapshot_ts, schemaname || '.' || relname AS table_name, heap_blks_read, heap_blks_hit,
       CAST(CAST((CAST(heap_blks_hit AS HUGEINT) * 20000 + (heap_blks_hit + heap_blks_read)) // (2 * (heap_blks_hit + heap_blks_read)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(5,2)) AS cache_hit_pct
FROM pg_tables WHERE heap_blks_read + heap_blks_hit > 0
"""


def table_cache_hit(spark: SparkSession, base: str) -> DataFrame:
    """Per PostgreSQL table snapshot with any block access: blocks read, hit and hit percent."""
    return T.table_cache_hit(_t(spark, base, "pg_tables"))


OVERALL_CACHE_HIT_SQL = """
SELECT instance, snapshot_ts,
       CASE WHEN SUM(heap_blks_hit + heap_blks_read) = 0 THEN NULL
            ELSE CAST(SUM(heap_blks_hit) AS DOUBLE) / CAST(SUM(heap_blks_hit + heap_blks_read) AS DOUBLE) END AS hit_ratio
FROM pg_tables GROUP BY instance, snapshot_ts
"""


def overall_cache_hit(spark: SparkSession, base: str) -> DataFrame:
    """Overall table cache hit ratio per PostgreSQL snapshot, as a fraction."""
    return T.overall_cache_hit(_t(spark, base, "pg_tables"))


def _size_sql(b: str) -> str:
    h0 = f"(({b}) // 512)"
    h1 = f"({h0} // 1024)"
    h2 = f"({h1} // 1024)"
    h3 = f"({h2} // 1024)"
    h4 = f"({h3} // 1024)"
    return (
        f"CASE WHEN ({b}) < 10240 THEN CAST({b} AS VARCHAR) || ' bytes' "
        f"WHEN {h0} < 20479 THEN CAST(({h0} + 1) // 2 AS VARCHAR) || ' kB' "
        f"WHEN {h1} < 20479 THEN CAST(({h1} + 1) // 2 AS VARCHAR) || ' MB' "
        f"WHEN {h2} < 20479 THEN CAST(({h2} + 1) // 2 AS VARCHAR) || ' GB' "
        f"WHEN {h3} < 20479 THEN CAST(({h3} + 1) // 2 AS VARCHAR) || ' TB' "
        f"ELSE CAST(({h4} + 1) // 2 AS VARCHAR) || ' PB' END"
    )


TABLE_SIZES_SQL = f"""
SELECT instance, snapshot_ts, schemaname || '.' || relname AS table_name, total_bytes,
       {_size_sql('total_bytes')} AS total_size, {_size_sql('table_bytes')} AS table_size,
       {_size_sql('total_bytes - table_bytes')} AS index_size, n_live_tup AS rows
FROM pg_tables
"""


def table_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Per PostgreSQL table snapshot: total, table and index size as readable text."""
    return T.table_sizes(_t(spark, base, "pg_tables"))


# ---------------------------------------------------------------- interval deltas and summaries
WAIT_DELTAS_SQL = """
SELECT instance, snapshot_ts, prev_snapshot_ts, wait_type,
       CASE WHEN wait_time_ms < pw THEN wait_time_ms ELSE wait_time_ms - pw END AS wait_time_ms,
       CASE WHEN waiting_tasks_count < pt THEN waiting_tasks_count ELSE waiting_tasks_count - pt END AS waiting_tasks,
       (epoch_us(snapshot_ts) - epoch_us(prev_snapshot_ts)) / 1e6 AS interval_sec,
       CASE WHEN epoch_us(snapshot_ts) = epoch_us(prev_snapshot_ts) THEN NULL ELSE
            CAST(CASE WHEN wait_time_ms < pw THEN wait_time_ms ELSE wait_time_ms - pw END AS DOUBLE)
            / ((epoch_us(snapshot_ts) - epoch_us(prev_snapshot_ts)) / 1e6) END AS wait_ms_per_sec,
       (wait_time_ms < pw OR waiting_tasks_count < pt) AS reset
FROM (SELECT *, LAG(snapshot_ts) OVER w AS prev_snapshot_ts, LAG(wait_time_ms) OVER w AS pw, LAG(waiting_tasks_count) OVER w AS pt
      FROM wait_stats WINDOW w AS (PARTITION BY instance, wait_type ORDER BY snapshot_ts))
WHERE prev_snapshot_ts IS NOT NULL
"""


def wait_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Wait time and tasks accrued per wait type between a server's consecutive snapshots."""
    return T.wait_deltas(_t(spark, base, "wait_stats"))


STATEMENT_DELTAS_SQL = """
SELECT instance, snapshot_ts, prev_snapshot_ts, plan_handle, statement_start_offset, statement_end_offset,
       CASE WHEN execution_count < pe THEN execution_count ELSE execution_count - pe END AS executions,
       (CASE WHEN total_elapsed_time < pt THEN total_elapsed_time ELSE total_elapsed_time - pt END) / 1000.0 AS elapsed_ms,
       CASE WHEN (CASE WHEN execution_count < pe THEN execution_count ELSE execution_count - pe END) = 0 THEN NULL ELSE
            ((CASE WHEN total_elapsed_time < pt THEN total_elapsed_time ELSE total_elapsed_time - pt END) / 1000.0)
            / (CASE WHEN execution_count < pe THEN execution_count ELSE execution_count - pe END) END AS avg_ms,
       (epoch_us(snapshot_ts) - epoch_us(prev_snapshot_ts)) / 1e6 AS interval_sec,
       (execution_count < pe OR total_elapsed_time < pt) AS reset
FROM (SELECT *, LAG(snapshot_ts) OVER w AS prev_snapshot_ts, LAG(execution_count) OVER w AS pe, LAG(total_elapsed_time) OVER w AS pt
      FROM query_stats
      WINDOW w AS (PARTITION BY instance, plan_handle, statement_start_offset, statement_end_offset ORDER BY snapshot_ts))
WHERE prev_snapshot_ts IS NOT NULL
"""


def statement_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Executions and elapsed time each cached statement accrued since its previous snapshot."""
    return T.statement_deltas(_t(spark, base, "query_stats"))


BLOCKING_SUMMARY_SQL = f"""
WITH c AS ({BLOCKING_CHAINS_SQL}),
per_root AS (SELECT instance, snapshot_ts, root_blocker_id, COUNT(*) AS held FROM c WHERE root_blocker_id IS NOT NULL GROUP BY ALL),
top AS (SELECT instance, snapshot_ts, root_blocker_id, held FROM (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY instance, snapshot_ts ORDER BY held DESC, root_blocker_id) AS rn FROM per_root)
        WHERE rn = 1)
SELECT g.instance, g.snapshot_ts, g.blocked_sessions, g.root_blockers, g.max_depth, g.sessions_in_cycles,
       top.root_blocker_id AS top_root_blocker, top.held AS top_root_blocked
FROM (SELECT instance, snapshot_ts, COUNT(*) AS blocked_sessions, COUNT(DISTINCT root_blocker_id) AS root_blockers,
             MAX(depth) AS max_depth, COUNT(*) FILTER (WHERE reaches_cycle) AS sessions_in_cycles
      FROM c GROUP BY instance, snapshot_ts) g
LEFT JOIN top ON top.instance = g.instance AND top.snapshot_ts = g.snapshot_ts
"""


def blocking_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot with blocking: blocked sessions, root blockers, deepest chain, cycles, worst root."""
    return T.blocking_summary(T.blocking_chains(_t(spark, base, "session_activity")))


SERVICE_WORKLOAD_SQL = f"""
SELECT instance, snapshot_ts, service, COUNT(*) AS statements, SUM(execution_count) AS executions,
       SUM(total_elapsed_time) / 1000.0 AS total_elapsed_ms,
       CASE WHEN SUM(execution_count) = 0 THEN NULL ELSE SUM(total_elapsed_time) / 1000.0 / SUM(execution_count) END AS avg_elapsed_ms,
       quantile_cont(CASE WHEN execution_count > 0 THEN total_elapsed_time / execution_count / 1000.0 END, 0.95) AS p95_statement_avg_ms
FROM (
  SELECT q.*, COALESCE(t.service, 'untagged') AS service
  FROM query_stats q LEFT JOIN ({CORRELATE_TRACES_SQL}) t ON t.batch_text = q.batch_text
)
GROUP BY instance, snapshot_ts, service
"""


def service_workload(spark: SparkSession, base: str) -> DataFrame:
    """Per server snapshot and application service: statements, executions, mean and p95 times."""
    return T.service_workload(_t(spark, base, "query_stats"))


SERVER_COUNTER_RATES_SQL = """
SELECT instance, snapshot_ts, prev_snapshot_ts, object_name, counter_name, instance_name,
       CASE WHEN cntr_value < pv THEN cntr_value ELSE cntr_value - pv END AS delta,
       (epoch_us(snapshot_ts) - epoch_us(prev_snapshot_ts)) / 1e6 AS interval_sec,
       CASE WHEN epoch_us(snapshot_ts) = epoch_us(prev_snapshot_ts) THEN NULL ELSE
            CAST(CASE WHEN cntr_value < pv THEN cntr_value ELSE cntr_value - pv END AS DOUBLE)
            / ((epoch_us(snapshot_ts) - epoch_us(prev_snapshot_ts)) / 1e6) END AS per_sec,
       cntr_value < pv AS reset
FROM (
  SELECT *, LAG(snapshot_ts) OVER w AS prev_snapshot_ts, LAG(cntr_value) OVER w AS pv
  FROM (SELECT instance, snapshot_ts, rtrim(object_name) AS object_name, rtrim(counter_name) AS counter_name,
               rtrim(instance_name) AS instance_name, cntr_value
        FROM perf_counters WHERE cntr_type = 272696576)
  WINDOW w AS (PARTITION BY instance, object_name, counter_name, instance_name ORDER BY snapshot_ts)
) WHERE prev_snapshot_ts IS NOT NULL
"""


def server_counter_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per-second rates of the cumulative server counters between consecutive snapshots."""
    return T.server_counter_rates(_t(spark, base, "perf_counters"))
