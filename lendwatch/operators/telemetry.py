"""Database-workload diagnostics over stored telemetry snapshots.

Every snapshot table carries ``instance`` and ``snapshot_ts``; all totals,
joins and top-k lists are scoped to one server snapshot, so work spreads
across the many (instance, snapshot) groups.  Per-snapshot top-k uses
``row_number() <= n``, which Spark pre-limits per task before the shuffle.
Counter and wait names are compared ignoring case and trailing blanks, as
the source server compares them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwatch.functions import exprs as X
from lendwatch.functions.windows import ordered_previous

SNAP = ["instance", "snapshot_ts"]

# Wait-type prefixes of idle waits left out of the wait ranking.
IDLE_WAIT_PREFIXES = ["SLEEP", "CLR", "XE", "BROKER"]

# Idle waits the metrics collector leaves out, by exact name.
COLLECTOR_IDLE_WAITS = [
    "SLEEP_TASK", "BROKER_TO_FLUSH", "BROKER_TASK_STOP", "CLR_AUTO_EVENT", "DISPATCHER_QUEUE_SEMAPHORE",
    "FT_IFTS_SCHEDULER_IDLE_WAIT", "HADR_WORK_QUEUE", "ONDEMAND_TASK_QUEUE", "REQUEST_FOR_DEADLOCK_SEARCH",
    "RESOURCE_QUEUE", "SERVER_IDLE_CHECK", "SLEEP_DBSTARTUP", "SLEEP_DBTASK", "SLEEP_MASTERDBREADY",
    "SLEEP_MASTERMDREADY", "SLEEP_MASTERUPGRADED", "SLEEP_MSDBSTARTUP", "SLEEP_SYSTEMTASK", "SLEEP_TEMPDBSTARTUP",
    "SNI_HTTP_ACCEPT", "SP_SERVER_DIAGNOSTICS_SLEEP", "SQLTRACE_BUFFER_FLUSH", "SQLTRACE_INCREMENTAL_FLUSH_SLEEP",
    "WAIT_XTP_OFFLINE_CKPT_NEW_LOG", "WAITFOR", "XE_DISPATCHER_WAIT", "XE_TIMER_EVENT", "BROKER_EVENTHANDLER",
    "CHECKPOINT_QUEUE", "DBMIRROR_EVENTS_QUEUE", "SQLTRACE_WAIT_ENTRIES", "WAIT_XTP_CKPT_CLOSE", "XE_DISPATCHER_JOIN",
]

# Waits left out of the wait-share report, by exact name.
SHARE_EXCLUDED_WAITS = [
    "CLR_SEMAPHORE", "LAZYWRITER_SLEEP", "RESOURCE_QUEUE", "SLEEP_TASK", "SLEEP_SYSTEMTASK",
    "SQLTRACE_BUFFER_FLUSH", "WAITFOR",
]

# Performance-counter types.
COUNTER_CURRENT_VALUE = 65792


def name_is(c: str | Column, name: str) -> Column:
    """Name equality ignoring case and trailing blanks."""
    return F.lower(F.rtrim(X.col(c))) == F.lit(name.lower())


def _statement_order() -> list[Column]:
    return [F.col("plan_handle").asc(), F.col("statement_start_offset").asc()]


def _sec2(micros: str | Column) -> Column:
    return X.exact_ratio(micros, F.lit(1_000_000), 2, "decimal(10,2)")


def _ms2(micros: str | Column) -> Column:
    return X.exact_ratio(micros, F.lit(1000), 2, "decimal(10,2)")


# ---------------------------------------------------------------- statements
def top_statements_by_total(stats: DataFrame, n: int = 10, within_hours: float | None = None, chars: int = 200) -> DataFrame:
    """Per snapshot, the ``n`` statements with the largest total elapsed time.

    ``within_hours`` keeps only statements last run after ``snapshot_ts −
    within_hours`` (the monitor view); ``chars`` is the text prefix length.
    """
    s = stats
    if within_hours is not None:
        s = s.filter(F.col("last_execution_time") > F.col("snapshot_ts") - F.expr(f"INTERVAL {int(within_hours * 3600)} SECONDS"))
    top = X.top_n_per_group(s, SNAP, [F.col("total_elapsed_time").desc()] + _statement_order(), n)
    return top.select(
        *SNAP,
        F.col("rank").cast("int"),
        F.left("batch_text", F.lit(chars)).alias("query_text"),
        F.col("execution_count").alias("exec_count"),
        _sec2("total_elapsed_time").alias("total_sec"),
        _ms2(X.int_div("total_elapsed_time", "execution_count")).alias("avg_ms"),
        _ms2("max_elapsed_time").alias("max_ms"),
        "last_execution_time",
    )


def slow_statements_last_hour(stats: DataFrame, n: int = 3) -> DataFrame:
    """Monitor view: top ``n`` statements by total time among those run in the last hour."""
    t = top_statements_by_total(stats, n, within_hours=1, chars=100)
    return t.select(*SNAP, "rank", "query_text", "total_sec", "exec_count", "avg_ms")


def with_statement_text(stats: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the statement cut from its batch by UTF-16 byte offsets (end −1 = to the end)."""
    s = F.col("statement_start_offset")
    e = F.when(F.col("statement_end_offset") == -1, F.col("_u16_units") * 2).otherwise(F.col("statement_end_offset"))
    units = F.call_function("div", (e - s), F.lit(2).cast("long")) + 1
    return X.with_utf16_slice(stats, out, "batch_text", F.call_function("div", s, F.lit(2).cast("long")), units)


def statement_durations(stats: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` statements by total time in whole milliseconds, with the statement text."""
    top = X.top_n_per_group(stats, SNAP, [F.col("total_elapsed_time").desc()] + _statement_order(), n)
    return with_statement_text(top, "query_text").select(
        *SNAP,
        F.col("rank").cast("int"),
        "execution_count",
        X.int_div("total_elapsed_time", F.lit(1000)).alias("total_ms"),
        X.int_div(X.int_div("total_elapsed_time", "execution_count"), F.lit(1000)).alias("avg_ms"),
        "query_text",
    )


def top_statements_by_mean(stats: DataFrame, n: int = 10, min_executions: int = 5) -> DataFrame:
    """Top ``n`` statements run more than ``min_executions`` times by integer mean elapsed time."""
    s = stats.filter(F.col("execution_count") > min_executions).withColumn(
        "_m", X.int_div("total_elapsed_time", "execution_count")
    )
    top = X.top_n_per_group(s, SNAP, [F.col("_m").desc()] + _statement_order(), n)
    return top.select(
        *SNAP,
        F.col("rank").cast("int"),
        F.left("batch_text", F.lit(200)).alias("query_text"),
        F.col("execution_count").alias("exec_count"),
        _ms2("_m").alias("avg_ms"),
        _ms2("max_elapsed_time").alias("max_ms"),
        "last_execution_time",
    )


def top_statements_by_io(stats: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` statements by total logical reads, with integer per-execution I/O."""
    top = X.top_n_per_group(stats, SNAP, [F.col("total_logical_reads").desc()] + _statement_order(), n)
    return top.select(
        *SNAP,
        F.col("rank").cast("int"),
        F.left("batch_text", F.lit(200)).alias("query_text"),
        "execution_count",
        X.int_div("total_logical_reads", "execution_count").alias("avg_logical_reads"),
        X.int_div("total_physical_reads", "execution_count").alias("avg_physical_reads"),
        X.int_div("total_logical_writes", "execution_count").alias("avg_logical_writes"),
    )


def statement_metrics(stats: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` executed statements by mean elapsed µs, as the metrics collector exports them.

    The statement text is cut from its batch, left-trimmed, CR and LF become
    spaces, and the first 100 UTF-16 code units are kept.
    """
    s = stats.filter(F.col("execution_count") > 0).withColumn(
        "_avg", X.int_div("total_elapsed_time", "execution_count")
    )
    top = X.top_n_per_group(s, SNAP, [F.col("_avg").desc()] + _statement_order(), n)
    top = with_statement_text(top, "_stmt").withColumn("_stmt", F.translate(F.ltrim("_stmt"), "\r\n", "  "))
    top = X.with_utf16_slice(top, "_text", "_stmt", F.lit(0), F.lit(100))
    return top.select(
        *SNAP,
        F.col("rank").cast("int"),
        F.col("_avg").alias("avg_elapsed_time_us"),
        X.int_div("total_worker_time", "execution_count").alias("avg_cpu_time_us"),
        X.int_div("total_logical_reads", "execution_count").alias("avg_logical_reads"),
        "execution_count",
        F.coalesce("db_name", F.lit("unknown")).alias("db_name"),
        F.col("_text").alias("query_text"),
    )


def scanning_plans(stats: DataFrame) -> DataFrame:
    """Cached statements whose plan holds a table or index scan (case-insensitive)."""
    plan = F.lower("query_plan")
    s = stats.filter(plan.contains("tablescan") | plan.contains("indexscan"))
    return s.select(
        *SNAP,
        "plan_handle",
        "statement_start_offset",
        "statement_end_offset",
        F.col("usecounts").alias("exec_count"),
        X.exact_ratio("size_in_bytes", F.lit(1024), 2, "decimal(10,2)").alias("size_kb"),
        (F.col("total_elapsed_time") / F.lit(1_000_000.0)).alias("total_sec"),
        F.left("batch_text", F.lit(500)).alias("query_text"),
    )


# Leading comment of a batch: optional white space, then /* ... */ (the first closing mark).
_COMMENT = r"(?s)^\s*/\*(.*?)\*/(.*)$"


def _tag(comment: Column, key: str) -> Column:
    pattern = rf"(?:^|,)\s*{key}\s*=\s*'([^']*)'"
    return F.when(comment.rlike(pattern), F.regexp_extract(comment, pattern, 1))


def trace_tags(batch_text: str | Column) -> dict[str, Column]:
    """Trace tags of a statement batch's leading comment, and the batch without it.

    A ``traceparent`` tag gives both ids in place of the tags of their own.
    """
    text = X.col(batch_text)
    has = text.rlike(_COMMENT)
    comment = F.when(has, F.regexp_extract(text, _COMMENT, 1))
    rest = F.regexp_extract(text, _COMMENT, 2)
    parent = F.split(_tag(comment, "traceparent"), "-")
    traced = parent.isNotNull()
    return {
        "db_service": _tag(comment, "dddbs"),
        "environment": _tag(comment, "dde"),
        "service": _tag(comment, "ddps"),
        "version": _tag(comment, "ddpv"),
        "trace_id": F.when(traced, F.get(parent, 1)).otherwise(_tag(comment, "ddtid")),
        "span_id": F.when(traced, F.get(parent, 2)).otherwise(_tag(comment, "ddsid")),
        "statement": F.when(has, F.regexp_replace(rest, r"^\s+", "")).otherwise(text),
    }


def correlate_traces(stats: DataFrame) -> DataFrame:
    """One row per distinct batch text with its trace tags and the statement without the comment."""
    batches = stats.select("batch_text").distinct()
    tags = trace_tags("batch_text")
    return batches.select("batch_text", *[v.alias(k) for k, v in tags.items()])


# ---------------------------------------------------------------- sessions and requests
def running_requests(sessions: DataFrame) -> DataFrame:
    """Requests running at each snapshot, other than the collector's own, with their text."""
    s = sessions.filter(
        F.col("request_status").isNotNull() & ~F.col("is_collector") & F.col("sql_text").isNotNull()
    )
    return s.select(
        *SNAP,
        "session_id",
        "request_status",
        "command",
        "request_cpu_time",
        (F.col("total_elapsed_time") / F.lit(1000.0)).alias("elapsed_sec"),
        "wait_type",
        "wait_time",
        "blocking_session_id",
        F.left("sql_text", F.lit(500)).alias("query_text"),
    )


def user_sessions(sessions: DataFrame) -> DataFrame:
    """User sessions per snapshot with login, host, program, CPU, memory and request times."""
    return sessions.filter(F.col("is_user_process")).select(
        *SNAP,
        "session_id",
        "login_name",
        "host_name",
        "program_name",
        "session_status",
        "cpu_time",
        "memory_usage",
        "last_request_start_time",
        "last_request_end_time",
    )


def sessions_by_status(sessions: DataFrame) -> DataFrame:
    """User-session count per exact status at each snapshot."""
    return (
        sessions.filter(F.col("is_user_process"))
        .groupBy(*SNAP, "session_status")
        .agg(F.count(F.lit(1)).alias("session_count"))
    )


def connection_counts(sessions: DataFrame) -> DataFrame:
    """Connections per database, login and state at each snapshot (NULLs form groups)."""
    return sessions.groupBy(*SNAP, "database_name", "login_name", "session_status").agg(
        F.count(F.lit(1)).alias("connections")
    )


def health_snapshot(sessions: DataFrame, counters: DataFrame) -> DataFrame:
    """One health row per server snapshot from sessions and performance counters.

    Session counts are one conditional aggregate per snapshot; the counter
    values are the largest matching raw value of the same snapshot.
    """
    wt = F.col("wait_type")
    s = sessions.groupBy(*SNAP).agg(
        F.count_if(F.col("is_user_process")).alias("user_connections"),
        F.count_if(F.col("is_user_process") & (F.col("open_transaction_count") > 0)).alias("open_transactions"),
        F.count_if(F.col("blocking_session_id") > 0).alias("blocked_requests"),
        F.count_if(wt.isNotNull()).alias("waiting_tasks"),
        F.count_if(F.upper(wt).startswith("LCK")).alias("lock_waits"),
    )
    name = F.lower(F.rtrim("counter_name"))
    c = counters.groupBy(*SNAP).agg(
        F.max(F.when(name.contains("cpu") & (F.col("cntr_type") == COUNTER_CURRENT_VALUE), F.col("cntr_value"))).alias("cpu"),
        F.max(F.when(name == "batch requests/sec", F.col("cntr_value"))).alias("batch_requests"),
        F.max(
            F.when((name == "number of deadlocks/sec") & (F.lower(F.rtrim("instance_name")) == "_total"), F.col("cntr_value"))
        ).alias("deadlocks"),
    )
    return s.join(c, SNAP, "left").select(
        *SNAP,
        *[F.col(k).cast("bigint").alias(k) for k in ["user_connections", "open_transactions", "blocked_requests", "waiting_tasks", "lock_waits"]],
        "cpu",
        "batch_requests",
        "deadlocks",
    )


def blocking_chains(sessions: DataFrame) -> DataFrame:
    """Root blocker, chain depth and cycle flag for every blocked session of each snapshot.

    Each blocked session has one edge to its blocker, so the edges form a
    functional graph per snapshot.  Pointer doubling walks all chains at
    once: after round k every unfinished session points 2^k steps ahead.  A
    path without a repeat has at most as many steps as the snapshot has
    edges, so ``ceil(log2(max edges)) + 1`` rounds settle every session; the
    ones still unfinished lead into a cycle.  Each round moves and checkpoints
    only the unfinished sessions, and the rounds end when there are none.
    """
    from lendwatch.sources.tables import shared_dir

    shared_dir(sessions.sparkSession)  # reliable checkpoints go to the shared folder
    edges = (
        sessions.filter(F.col("blocking_session_id") > 0)
        .select(*SNAP, "session_id", F.col("blocking_session_id").alias("blocker_id"))
        .dropDuplicates([*SNAP, "session_id"])
    )
    max_edges = edges.groupBy(*SNAP).count().agg(F.max("count")).first()[0] or 0

    has_edge = edges.select(*SNAP, F.col("session_id").alias("target"), F.lit(True).alias("_target_blocked"))
    start = (
        edges.select(*SNAP, "session_id", "blocker_id", F.col("blocker_id").alias("target"), F.lit(1).alias("steps"))
        .join(has_edge, [*SNAP, "target"], "left")
        .select(*SNAP, "session_id", "blocker_id", "target", "steps", F.col("_target_blocked").isNull().alias("done"))
        .checkpoint()
    )
    settled, moving = start.filter("done"), start.filter("NOT done")
    for _ in range(int(max_edges).bit_length() + 1):
        if moving.isEmpty():
            break
        ahead = settled.unionByName(moving).select(
            *SNAP,
            F.col("session_id").alias("target"),
            F.col("target").alias("_t2"),
            F.col("steps").alias("_s2"),
            F.col("done").alias("_d2"),
        )
        moved = (
            moving.join(ahead, [*SNAP, "target"])
            .select(
                *SNAP,
                "session_id",
                "blocker_id",
                F.col("_t2").alias("target"),
                (F.col("steps") + F.col("_s2")).alias("steps"),
                F.col("_d2").alias("done"),
            )
            .checkpoint()
        )
        settled, moving = settled.unionByName(moved.filter("done")), moved.filter("NOT done")
    return settled.unionByName(moving).select(
        *SNAP,
        "session_id",
        "blocker_id",
        (~F.col("done")).alias("reaches_cycle"),
        F.when(F.col("done"), F.col("target")).alias("root_blocker_id"),
        F.when(F.col("done"), F.col("steps")).cast("int").alias("depth"),
    )


# ---------------------------------------------------------------- waits
def top_waits(waits: DataFrame, n: int = 20) -> DataFrame:
    """Per snapshot, the ``n`` wait types with the most wait time, idle families excluded."""
    wt = F.upper("wait_type")
    idle = None
    for p in IDLE_WAIT_PREFIXES:
        cond = wt.startswith(p)
        idle = cond if idle is None else idle | cond
    w = waits.filter((F.col("waiting_tasks_count") > 0) & ~idle)
    top = X.top_n_per_group(w, SNAP, [F.col("wait_time_ms").desc(), F.col("wait_type").asc()], n)
    return top.select(
        *SNAP,
        F.col("rank").cast("int"),
        "wait_type",
        (F.col("wait_time_ms") / F.lit(1000.0)).alias("wait_time_sec"),
        "waiting_tasks_count",
        X.int_div("wait_time_ms", "waiting_tasks_count").alias("avg_wait_ms"),
    )


def _not_named(c: str, names: list[str]) -> Column:
    return ~F.upper(F.col(c)).isin([x.upper() for x in names])


def avg_wait_ms() -> Column:
    """Integer mean wait per task, 0 when no task waited."""
    return F.coalesce(X.int_div("wait_time_ms", "waiting_tasks_count"), F.lit(0).cast("long"))


def wait_metrics(waits: DataFrame, n: int = 20) -> DataFrame:
    """Per snapshot, the ``n`` largest wait types after removing the collector's idle waits."""
    w = waits.filter(_not_named("wait_type", COLLECTOR_IDLE_WAITS))
    top = X.top_n_per_group(w, SNAP, [F.col("wait_time_ms").desc(), F.col("wait_type").asc()], n)
    return top.select(
        *SNAP, F.col("rank").cast("int"), "wait_type", "wait_time_ms", "waiting_tasks_count", avg_wait_ms().alias("avg_wait_ms")
    )


def wait_share(waits: DataFrame, n: int = 10) -> DataFrame:
    """Per snapshot, each remaining wait type's percent of total wait time; the top ``n``.

    The share is taken of the total over all remaining rows, before the cut.
    The total is a combinable per-snapshot sum and the ranking limits each
    group before its shuffle, so only the top ``n`` rows meet the totals and
    no snapshot's rows are gathered in one task.
    """
    w = waits.filter(_not_named("wait_type", SHARE_EXCLUDED_WAITS))
    totals = w.groupBy(*SNAP).agg(F.sum("wait_time_ms").alias("_total"))
    top = X.top_n_per_group(w, SNAP, [F.col("wait_time_ms").desc(), F.col("wait_type").asc()], n)
    top = top.join(totals, [top[c].eqNullSafe(totals[c]) for c in SNAP], "left").select(
        *[top[c] for c in SNAP], "rank", "wait_type", "wait_time_ms", "_total"
    )
    pct = F.try_divide(F.col("wait_time_ms") * 100.0, F.col("_total").cast("double"))
    return top.select(*SNAP, F.col("rank").cast("int"), "wait_type", "wait_time_ms", pct.alias("pct"))


# ---------------------------------------------------------------- counters
def server_counters(counters: DataFrame) -> DataFrame:
    """Labelled raw counters: CPU, batch requests, page life expectancy, buffer cache hit ratio."""
    name = F.col("counter_name")
    label = (
        F.when(F.lower(F.rtrim(name)).contains("cpu") & (F.col("cntr_type") == COUNTER_CURRENT_VALUE), F.lit("CPU Usage %"))
        .when(name_is(name, "Batch Requests/sec"), F.lit("Batch Requests/sec"))
        .when(name_is(name, "Page life expectancy"), F.lit("Page Life Expectancy"))
        .when(name_is(name, "Buffer cache hit ratio"), F.lit("Buffer Cache Hit Ratio"))
    )
    return (
        counters.withColumn("metric", label)
        .filter(F.col("metric").isNotNull())
        .select(
            *SNAP,
            "metric",
            F.rtrim("object_name").alias("object_name"),
            F.rtrim("instance_name").alias("instance_name"),
            F.col("cntr_value").alias("value"),
        )
    )


def buffer_hit_ratio(counters: DataFrame) -> DataFrame:
    """100 × ratio counter ÷ its base counter, paired on the same Buffer Manager object."""
    named = F.lower(F.rtrim("object_name"))
    bm = counters.filter(named.contains("buffer manager")).withColumn("_object", named)
    ratio = bm.filter(name_is("counter_name", "Buffer cache hit ratio")).select(
        *SNAP, "_object", "object_name", F.col("cntr_value").alias("_ratio")
    )
    base = bm.filter(name_is("counter_name", "Buffer cache hit ratio base")).select(
        *SNAP, "_object", F.col("cntr_value").alias("_base")
    )
    return ratio.join(base, [*SNAP, "_object"], "inner").select(
        *SNAP,
        F.rtrim("object_name").alias("object_name"),
        F.try_divide(F.col("_ratio") * 100.0, F.col("_base").cast("double")).alias("hit_ratio"),
    )


# ---------------------------------------------------------------- PostgreSQL tables
def _table_name() -> Column:
    return F.concat(F.col("schemaname"), F.lit("."), F.col("relname"))


def table_scan_stats(pg_tables: DataFrame) -> DataFrame:
    """Per table snapshot: scans, live and dead rows, dead percent of live, maintenance times."""
    return pg_tables.select(
        *SNAP,
        _table_name().alias("table_name"),
        "seq_scan",
        "seq_tup_read",
        "idx_scan",
        "idx_tup_fetch",
        F.col("n_live_tup").alias("live_rows"),
        F.col("n_dead_tup").alias("dead_rows"),
        X.rounded_pct("n_dead_tup", "n_live_tup", "decimal(20,2)").alias("dead_pct"),
        "last_vacuum",
        "last_autovacuum",
        "last_analyze",
    )


def most_scanned_tables(pg_tables: DataFrame, n: int = 10) -> DataFrame:
    """Per snapshot, the ``n`` sequentially scanned tables that read the most rows."""
    t = pg_tables.filter(F.col("seq_scan") > 0)
    top = X.top_n_per_group(
        t, SNAP, [F.col("seq_tup_read").desc(), F.col("schemaname").asc(), F.col("relname").asc()], n
    )
    return top.select(
        *SNAP,
        F.col("rank").cast("int"),
        "schemaname",
        "relname",
        "seq_scan",
        "seq_tup_read",
        "idx_scan",
        "idx_tup_fetch",
        "n_live_tup",
    )


def table_cache_hit(pg_tables: DataFrame) -> DataFrame:
    """Hit percent per table snapshot with any block access."""
    t = pg_tables.filter((F.col("heap_blks_read") + F.col("heap_blks_hit")) > 0)
    return t.select(
        *SNAP,
        _table_name().alias("table_name"),
        "heap_blks_read",
        "heap_blks_hit",
        X.rounded_pct("heap_blks_hit", F.col("heap_blks_hit") + F.col("heap_blks_read")).alias("cache_hit_pct"),
    )


def overall_cache_hit(pg_tables: DataFrame) -> DataFrame:
    """Σ hit ÷ Σ (hit + read) per snapshot as a 0–1 fraction; NULL with no block access."""
    g = pg_tables.groupBy(*SNAP).agg(
        F.sum("heap_blks_hit").alias("_h"), F.sum(F.col("heap_blks_hit") + F.col("heap_blks_read")).alias("_d")
    )
    return g.select(*SNAP, F.try_divide(F.col("_h").cast("double"), F.col("_d").cast("double")).alias("hit_ratio"))


def table_sizes(pg_tables: DataFrame) -> DataFrame:
    """Total, table and index size as readable text, with live rows."""
    return pg_tables.select(
        *SNAP,
        _table_name().alias("table_name"),
        "total_bytes",
        X.readable_size("total_bytes").alias("total_size"),
        X.readable_size("table_bytes").alias("table_size"),
        X.readable_size(F.col("total_bytes") - F.col("table_bytes")).alias("index_size"),
        F.col("n_live_tup").alias("rows"),
    )


# ---------------------------------------------------------------- interval deltas and summaries
def counter_deltas(
    df: DataFrame,
    key: list[str],
    counters: list[str],
    partitions: int | None = None,
) -> DataFrame:
    """Per-interval increase of cumulative counters between a key's consecutive snapshots.

    For each row with an earlier snapshot of the same ``instance`` and
    ``key``, each counter's delta is ``current − previous``; when a counter
    dropped (the server restarted or the entry was evicted and re-created) the
    delta is the current value, the increase since the reset.  A key's first
    snapshot has no earlier value and gives no row.  Adds
    ``prev_snapshot_ts``, ``interval_sec``, ``reset`` and ``<counter>_delta``.
    The previous snapshot comes from ``ordered_previous``, which spreads the
    long history of a server with few counters over several tasks.
    """
    out = ordered_previous(
        df.select("instance", "snapshot_ts", *key, *counters),
        ["instance", *key],
        "snapshot_ts",
        counters,
        partitions=partitions,
    ).withColumnRenamed("_prev_snapshot_ts", "prev_snapshot_ts")
    out = out.filter(F.col("prev_snapshot_ts").isNotNull())
    dropped = None
    for c in counters:
        d = F.col(c) < F.col(f"_prev_{c}")
        dropped = d if dropped is None else dropped | d
    cols = [
        "instance",
        "snapshot_ts",
        "prev_snapshot_ts",
        *key,
        (F.timestamp_diff("MICROSECOND", F.col("prev_snapshot_ts"), F.col("snapshot_ts")) / F.lit(1_000_000.0)).alias("interval_sec"),
        F.coalesce(dropped, F.lit(False)).alias("reset"),
    ]
    for c in counters:
        cols.append(
            F.when(F.col(c) < F.col(f"_prev_{c}"), F.col(c)).otherwise(F.col(c) - F.col(f"_prev_{c}")).alias(f"{c}_delta")
        )
    return out.select(*cols)


def wait_deltas(waits: DataFrame) -> DataFrame:
    """Wait time and waiting tasks accrued per wait type between consecutive snapshots."""
    d = counter_deltas(waits, ["wait_type"], ["wait_time_ms", "waiting_tasks_count"])
    return d.select(
        "instance",
        "snapshot_ts",
        "prev_snapshot_ts",
        "wait_type",
        F.col("wait_time_ms_delta").alias("wait_time_ms"),
        F.col("waiting_tasks_count_delta").alias("waiting_tasks"),
        "interval_sec",
        F.try_divide(F.col("wait_time_ms_delta").cast("double"), F.col("interval_sec")).alias("wait_ms_per_sec"),
        "reset",
    )


_STATEMENT_KEY = ["plan_handle", "statement_start_offset", "statement_end_offset"]


def statement_deltas(stats: DataFrame) -> DataFrame:
    """Executions and elapsed time each cached statement accrued since its previous snapshot."""
    d = counter_deltas(stats, _STATEMENT_KEY, ["execution_count", "total_elapsed_time"])
    return d.select(
        "instance",
        "snapshot_ts",
        "prev_snapshot_ts",
        *_STATEMENT_KEY,
        F.col("execution_count_delta").alias("executions"),
        (F.col("total_elapsed_time_delta") / F.lit(1000.0)).alias("elapsed_ms"),
        F.try_divide(F.col("total_elapsed_time_delta") / F.lit(1000.0), F.col("execution_count_delta").cast("double")).alias(
            "avg_ms"
        ),
        "interval_sec",
        "reset",
    )


def blocking_summary(chains: DataFrame) -> DataFrame:
    """Per snapshot with blocking: blocked sessions, root blockers, deepest chain, sessions in cycles,
    and the root blocker holding up the most sessions (ties: lower session id)."""
    per_root = (
        chains.filter(F.col("root_blocker_id").isNotNull())
        .groupBy(*SNAP, "root_blocker_id")
        .agg(F.count(F.lit(1)).alias("_held"))
    )
    top_root = per_root.groupBy(*SNAP).agg(
        F.max(F.struct(F.col("_held"), (-F.col("root_blocker_id")).alias("_neg"))).alias("_top")
    )
    g = chains.groupBy(*SNAP).agg(
        F.count(F.lit(1)).alias("blocked_sessions"),
        F.count_distinct("root_blocker_id").alias("root_blockers"),
        F.max("depth").alias("max_depth"),
        F.count_if(F.col("reaches_cycle")).alias("sessions_in_cycles"),
    )
    return g.join(top_root, SNAP, "left").select(
        *SNAP,
        "blocked_sessions",
        "root_blockers",
        "max_depth",
        "sessions_in_cycles",
        (-F.col("_top._neg")).alias("top_root_blocker"),
        F.col("_top._held").alias("top_root_blocked"),
    )


def service_workload(stats: DataFrame) -> DataFrame:
    """Per server snapshot and application service (from the statements' trace tags).

    Statements without a service tag form the ``untagged`` group.  Gives the
    cached statements, executions, total and mean elapsed ms per execution,
    and the 95th percentile of the statements' own mean elapsed ms.
    """
    service = F.coalesce(trace_tags("batch_text")["service"], F.lit("untagged"))
    s = stats.select(
        *SNAP,
        service.alias("service"),
        "execution_count",
        "total_elapsed_time",
        F.when(F.col("execution_count") > 0, F.col("total_elapsed_time") / F.col("execution_count") / F.lit(1000.0)).alias(
            "_stmt_avg_ms"
        ),
    )
    g = s.groupBy(*SNAP, "service").agg(
        F.count(F.lit(1)).alias("statements"),
        F.sum("execution_count").alias("executions"),
        (F.sum("total_elapsed_time") / F.lit(1000.0)).alias("total_elapsed_ms"),
        F.percentile("_stmt_avg_ms", 0.95).alias("p95_statement_avg_ms"),
    )
    return g.select(
        *SNAP,
        "service",
        "statements",
        "executions",
        "total_elapsed_ms",
        F.try_divide(F.col("total_elapsed_ms"), F.col("executions").cast("double")).alias("avg_elapsed_ms"),
        "p95_statement_avg_ms",
    )


# Performance-counter type of cumulative counts (shown per second by the server's tools).
COUNTER_CUMULATIVE = 272696576


def server_counter_rates(counters: DataFrame) -> DataFrame:
    """True per-second rates of the cumulative server counters between consecutive snapshots.

    Counters of the cumulative type are raw running counts even when named
    ``…/sec``; the rate is their delta over the interval, with a drop (a
    restart) counting from zero.  Names have trailing blanks removed.
    """
    c = counters.filter(F.col("cntr_type") == COUNTER_CUMULATIVE).select(
        *SNAP,
        F.rtrim("object_name").alias("object_name"),
        F.rtrim("counter_name").alias("counter_name"),
        F.rtrim("instance_name").alias("instance_name"),
        "cntr_value",
    )
    d = counter_deltas(c, ["object_name", "counter_name", "instance_name"], ["cntr_value"])
    return d.select(
        "instance",
        "snapshot_ts",
        "prev_snapshot_ts",
        "object_name",
        "counter_name",
        "instance_name",
        F.col("cntr_value_delta").alias("delta"),
        "interval_sec",
        F.try_divide(F.col("cntr_value_delta").cast("double"), F.col("interval_sec")).alias("per_sec"),
        "reset",
    )
