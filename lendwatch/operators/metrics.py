"""Metric time-series operators over labelled samples.

Samples are ``(metric, labels, ts, value)`` rows where ``labels`` is a JSON
object of label names to values.  A series is a metric plus its label set,
whatever the entry order, identified here by the canonical label text
(entries sorted by key as ``key=value``, comma-joined).

Range and instant evaluation never joins samples against a step table: each
sample is expanded only to the evaluation steps it can serve (a handful),
and the per-(series, step) result is an ordinary grouped aggregate with
map-side combining.  Counter rates collect the few samples of one
(series, step) window into a sorted array and evaluate them with SQL
higher-order functions, so everything stays in the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwatch.functions import exprs as X
from lendwatch.operators.credit import ts_lit

# Stat-panel thresholds: per metric, the base colour then (step, colour) pairs in rising order.
PANEL_THRESHOLDS = {
    "sqlserver_processes_blocked": ("green", [(1, "yellow"), (5, "red")]),
    "sqlserver_deadlock_rate_per_s": ("green", [(0.1, "red")]),
    "sqlserver_page_life_expectancy_seconds": ("red", [(300, "yellow"), (600, "green")]),
    "sqlserver_sessions_open_transactions": ("green", [(10, "yellow"), (50, "red")]),
    "sqlserver_memory_grants_pending_count": ("green", [(1, "red")]),
}

# Alert rules: (rule, metric, comparison, threshold).
ALERT_RULES = [
    ("buffer_cache_low", "sqlserver_page_buffer_cache_hit_ratio_percent", "<", 90.0),
    ("page_life_low", "sqlserver_page_life_expectancy_seconds", "<", 300.0),
    ("lock_waits_high", "sqlserver_lock_wait_rate_per_second", ">", 100.0),
    ("slow_query", "sqlserver_query_avg_elapsed_time_us", ">", 1_000_000.0),
]


def _micros_since(ts: Column, origin: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", origin, ts)


def _as_ts(value) -> Column:
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return ts_lit(value)


def with_series(samples: DataFrame) -> DataFrame:
    """Add ``series_labels``: the canonical label text of each sample."""
    return samples.withColumn("series_labels", X.canonical_labels("labels"))


def _steps_served(samples: DataFrame, start, end, step_s: int, window_s: int) -> DataFrame:
    """Expand each sample to the steps ``t`` with ``t − window < ts ≤ t`` on the step grid.

    Adds ``k`` (step index) and ``step_ts``.  A sample serves at most
    ``ceil(window / step)`` steps.
    """
    origin = _as_ts(start)
    step_us = step_s * 1_000_000
    d = _micros_since(F.col("ts"), origin).cast("double")
    last_k = int((dt.datetime.fromisoformat(str(end)) - dt.datetime.fromisoformat(str(start))).total_seconds() // step_s)
    k_lo = F.greatest(F.ceil(d / step_us), F.lit(0)).cast("long")
    k_hi = F.least(F.ceil((d + window_s * 1_000_000) / step_us) - 1, F.lit(last_k)).cast("long")
    expanded = samples.filter(k_lo <= k_hi).withColumn("k", F.explode(F.sequence(k_lo, k_hi)))
    return expanded.withColumn("step_ts", F.timestamp_add("SECOND", F.col("k") * step_s, origin))


def select_series(
    samples: DataFrame,
    metric: str | list[str],
    start,
    end,
    step_s: int = 60,
    lookback_s: int = 300,
    matchers: dict[str, str] | None = None,
) -> DataFrame:
    """Instant vectors at each step: every series' latest non-null sample within the lookback.

    Returns ``metric, labels, step_ts, value`` (``labels`` canonical).  If two
    samples share the latest time the larger value wins.  ``matchers`` keeps
    series whose labels equal the given values.
    """
    metrics = [metric] if isinstance(metric, str) else list(metric)
    s = samples.filter(F.col("metric").isin(metrics) & F.col("value").isNotNull())
    if matchers:
        m = F.from_json("labels", "map<string,string>")
        for k, v in matchers.items():
            s = s.filter(m.getItem(k) == F.lit(v))
    s = with_series(s).select("metric", "series_labels", "ts", "value")
    e = _steps_served(s, start, end, step_s, lookback_s)
    g = e.groupBy("metric", "series_labels", "step_ts").agg(F.max(F.struct("ts", "value")).alias("_latest"))
    return g.select("metric", F.col("series_labels").alias("labels"), "step_ts", F.col("_latest.value").alias("value"))


def aggregate_series(series: DataFrame, fn: str) -> DataFrame:
    """``sum`` or ``min`` (also ``max``, ``avg``, ``count``) across series at each step, labels dropped."""
    agg = {"sum": F.sum, "min": F.min, "max": F.max, "avg": F.avg, "count": F.count}[fn]
    return series.groupBy("step_ts").agg(agg("value").cast("double").alias("value"))


def aggregate_series_by_metric(series: DataFrame, exprs: dict[str, tuple[str, str]]) -> DataFrame:
    """Several cross-series aggregates at each step in one grouped pass.

    ``exprs`` maps a metric to ``(function, expression name)``; the result has
    ``expr, step_ts, value`` with one row per expression and step that has a value.
    """
    fns = {"sum": F.sum, "min": F.min, "max": F.max, "avg": F.avg, "count": F.count}
    used = sorted({fn for fn, _ in exprs.values()})
    g = series.groupBy("metric", "step_ts").agg(*[fns[f]("value").cast("double").alias(f"_{f}") for f in used])
    name = None
    value = None
    for metric, (fn, label) in exprs.items():
        hit = F.col("metric") == metric
        name = F.when(hit, F.lit(label)) if name is None else name.when(hit, F.lit(label))
        value = F.when(hit, F.col(f"_{fn}")) if value is None else value.when(hit, F.col(f"_{fn}"))
    return g.filter(F.col("metric").isin(list(exprs))).select(name.alias("expr"), "step_ts", value.alias("value"))


def _rate_of(arr: Column, t_end_s: Column, range_s: float) -> Column:
    """Extrapolated per-second increase of a counter from its time-sorted samples.

    ``arr`` holds structs ``(us, value)`` sorted by time; ``t_end_s`` is the
    range end in seconds on the same clock.  A drop is a counter reset: the
    value before it is added back.  Each end is extended toward the range
    edge by its gap, or by half the mean spacing when the gap is at least
    1.1 spacings, and the start never past the counter's zero point.
    """
    n = F.size(arr)

    def v(i: Column) -> Column:
        return F.element_at(arr, i)["value"]

    def secs(i: Column) -> Column:
        return F.element_at(arr, i)["us"] / F.lit(1_000_000.0)

    resets = F.aggregate(
        F.sequence(F.lit(2), n),
        F.lit(0.0),
        lambda acc, i: acc + F.when(v(i) < v(i - 1), v(i - 1)).otherwise(F.lit(0.0)),
    )
    v1, vn = v(F.lit(1)), v(n)
    t1, tn = secs(F.lit(1)), secs(n)
    increase = vn - v1 + resets
    span = tn - t1
    avg_gap = span / (n - 1)
    ds0 = t1 - (t_end_s - F.lit(float(range_s)))
    de = t_end_s - tn
    ds = F.when((increase > 0) & (v1 >= 0), F.least(ds0, span * v1 / increase)).otherwise(ds0)
    ext = (
        span
        + F.when(ds < avg_gap * 1.1, ds).otherwise(avg_gap / 2)
        + F.when(de < avg_gap * 1.1, de).otherwise(avg_gap / 2)
    )
    return F.when((n >= 2) & (span > 0), increase * ext / span / F.lit(float(range_s)))


def counter_rate(
    samples: DataFrame,
    start,
    end,
    step_s: int = 60,
    range_s: int = 60,
    metric: str | list[str] | None = None,
) -> DataFrame:
    """Per-second rate of counter series over the trailing range ``(t − range, t]`` at each step.

    Counters are the ``…_total`` metrics unless ``metric`` names them.
    Exact repeated samples count once.  Returns ``metric, labels, step_ts, rate``.
    """
    if metric is None:
        s = samples.filter(F.col("metric").endswith("_total"))
    else:
        s = samples.filter(F.col("metric").isin([metric] if isinstance(metric, str) else list(metric)))
    s = with_series(s.filter(F.col("value").isNotNull()))
    origin = _as_ts(start)
    s = s.withColumn("us", _micros_since(F.col("ts"), origin))
    e = _steps_served(s, start, end, step_s, range_s)
    g = e.groupBy("metric", "series_labels", "step_ts", "k").agg(
        # The raw label text keeps a sample written with another entry order apart from an exact copy.
        F.array_sort(F.collect_set(F.struct("us", "value", "labels"))).alias("_arr"),
        F.min("us").alias("_first_us"),
        F.max("us").alias("_last_us"),
    )
    # A rate needs two samples at different times; the span test is cheap and
    # keeps the filter off the sample array.
    g = g.filter(F.col("_last_us") > F.col("_first_us"))
    t_end = (F.col("k") * step_s).cast("double")
    rate = _rate_of(F.col("_arr"), t_end, range_s)
    return g.select("metric", F.col("series_labels").alias("labels"), "step_ts", rate.alias("rate"))


def topk_series(series: DataFrame, k: int = 10, value: str = "value") -> DataFrame:
    """The ``k`` largest series at each step (ties: lower label text), keeping labels."""
    top = X.top_n_per_group(series, ["step_ts"], [F.col(value).desc(), F.col("labels").asc()], k)
    return top.select("step_ts", F.col("rank").cast("int"), "labels", value)


def reduce_series(samples: DataFrame) -> DataFrame:
    """Per series over the whole range: last non-null value (larger on a tie) and maximum."""
    s = with_series(samples)
    g = s.groupBy("metric", "series_labels").agg(
        F.max(F.when(F.col("value").isNotNull(), F.struct("ts", "value"))).alias("_last"),
        F.max("value").alias("max_value"),
    )
    return g.select(
        "metric",
        F.col("series_labels").alias("labels"),
        F.col("_last.ts").alias("last_ts"),
        F.col("_last.value").alias("last_value"),
        "max_value",
    )


def threshold_state(metric: Column, value: Column, thresholds: dict = PANEL_THRESHOLDS) -> Column:
    """Colour of the highest threshold step ``value`` reaches (a value equal to a step reaches it)."""
    out = None
    for name, (base, steps) in thresholds.items():
        state = F.lit(base)
        for bound, colour in steps:
            state = F.when(value >= F.lit(float(bound)), F.lit(colour)).otherwise(state)
        out = F.when(metric == name, state) if out is None else out.when(metric == name, state)
    return out


def classify_thresholds(samples: DataFrame, thresholds: dict = PANEL_THRESHOLDS) -> DataFrame:
    """State of each stat-panel series from its last non-null value."""
    r = reduce_series(samples.filter(F.col("metric").isin(list(thresholds))))
    r = r.filter(F.col("last_value").isNotNull())
    return r.select(
        "metric", "labels", F.col("last_value").alias("value"), threshold_state(F.col("metric"), F.col("last_value"), thresholds).alias("state")
    )


def alerts(samples: DataFrame, rules: list = ALERT_RULES) -> DataFrame:
    """One row per sample and rule it breaches; NULL values never breach, repeats appear once."""
    ops = {"<": lambda a, b: a < b, ">": lambda a, b: a > b, "<=": lambda a, b: a <= b, ">=": lambda a, b: a >= b}
    metrics = sorted({r[1] for r in rules})
    s = samples.filter(F.col("metric").isin(metrics) & F.col("value").isNotNull())
    hits = F.filter(
        F.array(*[F.when((F.col("metric") == m) & ops[op](F.col("value"), F.lit(thr)), F.lit(rule)) for rule, m, op, thr in rules]),
        lambda x: x.isNotNull(),
    )
    out = s.select(F.explode(hits).alias("rule"), "metric", X.canonical_labels("labels").alias("labels"), "ts", "value")
    return out.dropDuplicates(["rule", "metric", "labels", "ts", "value"])


def rows_to_metrics(df: DataFrame, specs: list[tuple[str, Column, list[str]]], ts_col: str = "snapshot_ts") -> DataFrame:
    """One sample per row and spec ``(metric_name, value, attribute_columns)``.

    Labels are a map from attribute column to its value as text, without null values.  They stay a map
    until a report writes them, so values may hold any characters.
    """
    structs = []
    for name, value, attrs in specs:
        labels = F.create_map(*[x for a in attrs for x in (F.lit(a), F.col(a).cast("string"))])
        labels = F.map_filter(labels, lambda _, v: v.isNotNull())
        structs.append(F.struct(F.lit(name).alias("metric"), labels.alias("labels"), value.cast("double").alias("value")))
    return df.select(F.col(ts_col).alias("ts"), F.explode(F.array(*structs)).alias("m")).select(
        "m.metric", "m.labels", "ts", "m.value"
    )


def wait_stats_to_metrics(waits: DataFrame) -> DataFrame:
    """The collector's wait-statistics metrics: wait time, waiting tasks and mean wait per row."""
    from lendwatch.operators.telemetry import avg_wait_ms

    attrs = ["instance", "wait_type"]
    return rows_to_metrics(
        waits,
        [
            ("sqlserver.wait_stats.wait_time_ms", F.col("wait_time_ms"), attrs),
            ("sqlserver.wait_stats.waiting_tasks_count", F.col("waiting_tasks_count"), attrs),
            ("sqlserver.wait_stats.avg_wait_ms", avg_wait_ms(), attrs),
        ],
    )


def with_labels(samples: DataFrame, added: dict[str, Column]) -> DataFrame:
    """``samples`` with those of the ``added`` labels that they lack; null ones are left out."""
    new = F.create_map(*[x for name, value in added.items() for x in (F.lit(name), value.cast("string"))])
    new = F.map_filter(new, lambda k, v: v.isNotNull() & ~F.array_contains(F.map_keys("labels"), k))
    return samples.withColumn("labels", F.map_concat("labels", new))


def merge_metrics(
    feeds: list[DataFrame],
    resources: DataFrame | None = None,
    families: list[str] | None = None,
) -> DataFrame:
    """Union metric feeds whose labels are maps; dots in metric names become underscores.

    With ``families``, only metrics named like one of them, alone or continued by an underscore, stay.
    ``resources`` maps ``instance`` to ``host`` and ``env`` labels for samples without them; it is a
    per-server dimension and joined on the ``instance`` label.
    """
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    out = out.withColumn("metric", F.translate("metric", ".", "_"))
    if families is not None:
        names = "|".join(x.replace(".", "_") for x in families)
        out = out.filter(F.col("metric").rlike(rf"\A(?:{names})(?:_|\z)"))
    if resources is not None:
        out = out.withColumn("instance", F.col("labels")["instance"]).join(resources, "instance", "left")
        out = with_labels(out, {"host": F.col("host"), "env": F.col("env")})
    return out.select("metric", "labels", "ts", "value")


def collector_metrics(
    stats: DataFrame,
    sessions: DataFrame,
    waits: DataFrame,
    counters: DataFrame | None = None,
    pages: DataFrame | None = None,
    databases: DataFrame | None = None,
    missing_index: tuple[DataFrame, DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """The metric feed the database collector exports, from the snapshot reports.

    Each report row becomes one sample per mapped value column, with a map of labels that holds
    ``instance`` and the mapping's attribute columns: the top statements by
    mean time (four metrics), user sessions by status, blocked requests,
    open transactions and the top waits (three metrics); buffer-pool usage
    and missing-index impact when their snapshot tables are given.
    """
    from lendwatch.operators import telemetry as T

    feeds = []
    sm = T.statement_metrics(stats, 20)
    stmt = ["instance", "db_name", "query_text"]
    feeds.append(rows_to_metrics(sm, [
        ("sqlserver.query.avg_elapsed_time_us", F.col("avg_elapsed_time_us"), stmt),
        ("sqlserver.query.avg_cpu_time_us", F.col("avg_cpu_time_us"), stmt),
        ("sqlserver.query.avg_logical_reads", F.col("avg_logical_reads"), stmt),
        ("sqlserver.query.execution_count", F.col("execution_count"), stmt),
    ]))
    by_status = T.sessions_by_status(sessions).withColumnRenamed("session_status", "status")
    feeds.append(rows_to_metrics(by_status, [("sqlserver.sessions.count", F.col("session_count"), ["instance", "status"])]))
    health = T.health_snapshot(sessions, counters if counters is not None else sessions.sparkSession.createDataFrame(
        [], "instance string, snapshot_ts timestamp_ntz, object_name string, counter_name string, instance_name string, cntr_type long, cntr_value long"
    ))
    feeds.append(rows_to_metrics(health, [
        ("sqlserver.sessions.blocked_requests", F.col("blocked_requests"), ["instance"]),
        ("sqlserver.sessions.open_transactions", F.col("open_transactions"), ["instance"]),
    ]))
    wm = T.wait_metrics(waits, 20)
    wt = ["instance", "wait_type"]
    feeds.append(rows_to_metrics(wm, [
        ("sqlserver.wait_stats.wait_time_ms", F.col("wait_time_ms"), wt),
        ("sqlserver.wait_stats.waiting_tasks_count", F.col("waiting_tasks_count"), wt),
        ("sqlserver.wait_stats.avg_wait_ms", F.col("avg_wait_ms"), wt),
    ]))
    if pages is not None and databases is not None:
        bp = T.buffer_pool_usage(pages, databases)
        feeds.append(rows_to_metrics(bp, [("sqlserver.buffer_pool.usage_kb", F.col("buffer_pool_kb"), ["instance", "db_name"])]))
    if missing_index is not None:
        mi = T.missing_index_metrics(*missing_index)
        feeds.append(rows_to_metrics(mi, [("sqlserver.index.missing.avg_user_impact", F.col("avg_user_impact"), ["instance", "db_name", "table_name"])]))
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out
