"""Reports over server snapshots that hold their findings as lists of entries.

One row is one snapshot of one server, and each of its lists is what one system view showed at that
moment.  Entries of two lists meet inside their row: one list becomes a map by key, and the entries of
the other look their partners up in it, so nothing is shuffled and servers never mix.  A lookup walks
its map; the lists that are looked up hold the indexes, suggestions or databases of one server.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.functions import exprs as X
from lendwatch.operators.telemetry import SNAP


def _by_key(entries: str, *key: str) -> Column:
    """List column ``entries`` as a map from the values of ``key``, which no two entries share."""
    return F.map_from_entries(F.transform(entries, lambda e: F.struct(_key(e, *key), e)))


def _key(entry: Column | None, *names: str) -> Column:
    """The key of an entry, or of a row that holds the fields as columns."""
    return F.struct(*[(F.col(n) if entry is None else entry[n]).alias(n) for n in names])


def _once(**columns: Column) -> Column:
    """Columns that are worked out once per snapshot.

    They pass through a generator, which Catalyst does not move expressions across.  Otherwise it would
    build a map again for every entry that is looked up in it.
    """
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def _first(entries: Column, n: int) -> Column:
    """The ``n`` smallest of a list of structs, compared field by field."""
    return F.slice(F.array_sort(entries), 1, n)


# ---------------------------------------------------------------- SQL Server: indexes
def _index_suggestions(snapshots: DataFrame) -> DataFrame:
    """Per snapshot, the list ``found`` of suggested indexes (g) with their statistics (s) and details (d).

    A suggestion without statistics or without details is left out.
    """
    maps = snapshots.select(
        *SNAP,
        F.col("missing_index_groups").alias("groups"),
        _once(stats=_by_key("missing_index_group_stats", "group_handle"), details=_by_key("missing_index_details", "index_handle")),
    )
    group = lambda g: F.struct(g["index_group_handle"].alias("group_handle"))
    whole = F.filter(
        "groups", lambda g: F.map_contains_key("stats", group(g)) & F.map_contains_key("details", _key(g, "index_handle"))
    )
    found = F.transform(
        whole,
        lambda g: F.struct(
            g.alias("g"), F.element_at("stats", group(g)).alias("s"), F.element_at("details", _key(g, "index_handle")).alias("d")
        ),
    )
    return maps.select(*SNAP, _once(found=found))


def missing_index_ranking(snapshots: DataFrame) -> DataFrame:
    """Index suggestions of each snapshot and database, ranked by the improvement expected of them.

    The improvement is cost × impact × (seeks + scans); equal ones rank by ``index_group_handle``.  The
    suggested name joins the table and its equality columns and is NULL for a table that is gone.
    """

    def ranked(x: Column) -> Column:
        s, d = x["s"], x["d"]
        gain = (s["avg_total_user_cost"] * s["avg_user_impact"]) * (s["user_seeks"] + s["user_scans"])
        return F.struct(
            d["database_id"].alias("database_id"), (-gain).alias("order"), x["g"]["index_group_handle"].alias("handle"), gain.alias("improvement"), s.alias("s"), d.alias("d")
        )

    ordered = _index_suggestions(snapshots).select(*SNAP, _once(ordered=F.array_sort(F.transform("found", ranked))))
    rows = ordered.select(*SNAP, F.col("ordered.database_id").alias("databases"), F.posexplode("ordered").alias("pos", "x"))
    columns = F.replace(F.replace(F.coalesce("x.d.equality_columns", F.lit("")), F.lit(", "), F.lit("_")), F.lit("["), F.lit(""))
    return rows.select(
        *SNAP,
        "x.database_id",
        (F.col("pos") + 2 - F.array_position("databases", F.col("x.database_id"))).cast("int").alias("rank"),
        F.col("x.handle").alias("index_group_handle"),
        "x.improvement",
        F.concat(F.lit("CREATE INDEX IX_"), "x.d.table_name", F.lit("_"), columns).alias("index_name"),
        *[f"x.d.{c}" for c in ("equality_columns", "inequality_columns", "included_columns")],
        *[f"x.s.{c}" for c in ("user_seeks", "user_scans", "avg_total_user_cost", "avg_user_impact")],
    )


def missing_index_metrics(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` index suggestions of each snapshot with the highest impact above zero, as the collector exports them."""
    useful = F.filter("found", lambda x: x["s"]["avg_user_impact"] > 0)
    by_impact = F.transform(useful, lambda x: F.struct(-x["s"]["avg_user_impact"], x["g"]["index_group_handle"], x.alias("x")))
    top = _index_suggestions(snapshots).select(*SNAP, F.posexplode(_first(by_impact, n)).alias("pos", "e"))
    return top.select(
        *SNAP,
        (F.col("pos") + 1).alias("rank"),
        F.coalesce("e.x.d.db_name", F.lit("unknown")).alias("db_name"),
        F.coalesce("e.x.d.table_name", F.lit("unknown")).alias("table_name"),
        F.col("e.x.s.avg_user_impact").cast("bigint").alias("avg_user_impact"),
        "e.x.s.user_seeks",
    )


def unused_indexes(snapshots: DataFrame) -> DataFrame:
    """Indexes of user tables that nothing has read since the restart, with what their upkeep costs.

    An index is unused without a usage entry (its counters are then NULL) or with one that counts no seek,
    scan or lookup.  Heaps are not indexes.
    """
    candidates = F.filter("index_catalog", lambda i: i["is_user_table"] & (i["type_desc"] != "HEAP"))
    maps = snapshots.select(*SNAP, candidates.alias("candidates"), _once(usage=_by_key("index_usage", "object_id", "index_id")))
    rows = maps.select(*SNAP, "usage", F.inline("candidates"))
    used = rows.withColumn("u", F.try_element_at("usage", _key(None, "object_id", "index_id")))
    reads = F.col("u.user_seeks") + F.col("u.user_scans") + F.col("u.user_lookups")
    return used.filter(F.coalesce(reads, F.lit(0)) == 0).select(
        *SNAP,
        "object_id",
        "index_id",
        "table_name",
        "index_name",
        "type_desc",
        *[f"u.{c}" for c in ("user_seeks", "user_scans", "user_lookups", "user_updates")],
    )


def fragmented_indexes(snapshots: DataFrame, min_pct: float = 10, min_pages: int = 1000) -> DataFrame:
    """Index partitions fragmented above ``min_pct`` percent with more than ``min_pages`` pages.

    Each partition is judged alone.  Those of an index that has left the catalogue are left out.
    """
    worn = F.filter("index_physical", lambda p: (p["avg_fragmentation_in_percent"] > min_pct) & (p["page_count"] > min_pages))
    maps = snapshots.select(*SNAP, worn.alias("worn"), _once(catalog=_by_key("index_catalog", "object_id", "index_id")))
    rows = maps.select(*SNAP, "catalog", F.inline("worn"))
    named = rows.withColumn("i", F.try_element_at("catalog", _key(None, "object_id", "index_id")))
    return named.filter("i IS NOT NULL").select(
        *SNAP,
        "object_id",
        "index_id",
        "partition_number",
        "i.table_name",
        "i.index_name",
        "index_type_desc",
        "avg_fragmentation_in_percent",
        "page_count",
    )


# ---------------------------------------------------------------- SQL Server: memory and locks
def buffer_pool_usage(snapshots: DataFrame) -> DataFrame:
    """Kilobytes of cached pages per snapshot and database; one without a name entry is ``ResourceDB``.

    The list of pages may be long.  Its pages are counted per task before the few counts are shuffled.
    """
    pages = snapshots.select(*SNAP, F.explode("buffer_pages.database_id").alias("database_id"))
    counts = pages.groupBy(*SNAP, "database_id").agg((F.count(F.lit(1)) * 8).alias("buffer_pool_kb"))
    names = snapshots.select(*SNAP, F.inline("databases")).withColumn("known", F.lit(True))
    name = F.when(F.col("known"), F.col("db_name")).otherwise(F.lit("ResourceDB"))
    return counts.join(names, [*SNAP, "database_id"], "left").select(*SNAP, "database_id", name.alias("db_name"), "buffer_pool_kb")


def blocked_sessions(snapshots: DataFrame) -> DataFrame:
    """Who blocks whom on which lock: each lock request with each task that waits for its owner.

    Tasks without a known blocker do not count.  An owner with two locks or two waiting tasks gives a row
    for every pair, also where the rows are equal.
    """
    waiting = F.filter("waiting_tasks", lambda t: t["resource_address"].isNotNull() & t["blocking_session_id"].isNotNull())
    locks = snapshots.select(*SNAP, "locks", _once(waiting=waiting)).select(*SNAP, "waiting", F.inline("locks"))
    blockers = F.filter("waiting", lambda t: t["resource_address"] == F.col("lock_owner_address"))
    return locks.withColumn("task", F.explode(blockers)).select(
        *SNAP,
        "resource_type",
        F.col("request_session_id").alias("blocked_session"),
        F.col("task.blocking_session_id").alias("blocking_session"),
        "resource_description",
        "request_mode",
        "request_status",
    )


# ---------------------------------------------------------------- PostgreSQL
def statement_profile(snapshots: DataFrame, n: int = 20, chars: int = 100) -> DataFrame:
    """The ``n`` statements of each snapshot with the most execution time, equal ones by lower ``queryid``.

    The cache hit percentage is NULL for a statement that touched no blocks.
    """
    by_time = F.transform("pg_statements", lambda s: F.struct(-s["total_exec_time"], s["queryid"], s.alias("s")))
    top = snapshots.select(*SNAP, F.posexplode(_first(by_time, n)).alias("pos", "e")).select(*SNAP, "pos", "e.s.*")
    ms = lambda c: F.col(c).cast("decimal(20,2)")
    return top.select(
        *SNAP,
        (F.col("pos") + 1).alias("rank"),
        "queryid",
        "calls",
        ms("total_exec_time").alias("total_ms"),
        ms("mean_exec_time").alias("avg_ms"),
        ms("stddev_exec_time").alias("stddev_ms"),
        "rows",
        X.rounded_pct("shared_blks_hit", F.col("shared_blks_hit") + F.col("shared_blks_read")).alias("cache_hit_pct"),
        F.left("query", F.lit(chars)).alias("query"),
    )


def active_backends(snapshots: DataFrame, chars: int = 80) -> DataFrame:
    """Backends other than the collector whose state is known and not ``idle``, with their query's age in microseconds."""
    busy = F.filter("pg_activity", lambda b: (b["state"] != "idle") & ~b["is_collector"])
    return snapshots.select(*SNAP, F.inline(busy)).select(
        *SNAP,
        "pid",
        "usename",
        "blocked_by",
        "wait_event_type",
        "wait_event",
        "state",
        F.left("query", F.lit(chars)).alias("query"),
        F.timestamp_diff("MICROSECOND", F.col("query_start"), F.col("snapshot_ts")).alias("duration_us"),
    )


def unscanned_indexes(snapshots: DataFrame) -> DataFrame:
    """Indexes that no query has scanned, other than primary keys (``pkey`` in the name), with readable size."""
    unused = F.filter("pg_indexes", lambda i: (i["idx_scan"] == 0) & ~i["indexrelname"].contains("pkey"))
    return snapshots.select(*SNAP, F.inline(unused)).select(
        *SNAP,
        F.concat("schemaname", F.lit("."), "relname").alias("table_name"),
        F.col("indexrelname").alias("index_name"),
        F.col("idx_scan").alias("scans"),
        "index_bytes",
        X.readable_size("index_bytes").alias("size"),
    )


# ---------------------------------------------------------------- both platforms
def _hourly_load(active: DataFrame, snapshots: DataFrame, platform: str) -> DataFrame:
    """Load per instance, hour and wait from the ``active`` sessions (instance, snapshot_ts, wait) of all ``snapshots``."""
    hour = F.timestamp_add("HOUR", F.hour("snapshot_ts"), F.col("snapshot_ts").cast("date").cast("timestamp_ntz")).alias("hour_start")
    counts = active.groupBy("instance", hour, "wait").agg(F.count(F.lit(1)).alias("sessions"))
    taken = snapshots.groupBy("instance", hour).agg(F.count_distinct("snapshot_ts").alias("_taken"))
    whole = F.sum("sessions").over(Window.partitionBy("instance", "hour_start"))
    return counts.join(taken, ["instance", "hour_start"]).select(
        F.lit(platform).alias("platform"),
        "instance",
        "hour_start",
        "wait",
        "sessions",
        (F.col("sessions") / F.col("_taken")).alias("avg_active"),
        (100 * F.col("sessions") / whole).alias("load_pct"),
    )


def database_load(sessions: DataFrame, pg_snapshots: DataFrame) -> DataFrame:
    """Average active sessions per server and hour by what they waited for, with each wait's share of the load.

    ``sessions`` are those of SQL Server, one per row.  Sessions that wait for nothing use the ``CPU``.  The
    average counts all snapshots of the hour, also those without active sessions.
    """
    working = sessions.filter("is_user_process AND request_status IS NOT NULL AND NOT is_collector")
    sqlserver = working.select(*SNAP, F.coalesce("wait_type", F.lit("CPU")).alias("wait"))
    busy = F.filter("pg_activity", lambda b: (b["state"] == "active") & ~b["is_collector"])
    backends = pg_snapshots.select(*SNAP, F.inline(busy))
    event = F.concat("wait_event_type", F.lit(":"), "wait_event")
    postgresql = backends.select(*SNAP, F.coalesce(event, F.lit("CPU")).alias("wait"))
    return _hourly_load(sqlserver, sessions, "sqlserver").unionByName(_hourly_load(postgresql, pg_snapshots, "postgresql"))
