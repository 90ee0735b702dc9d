"""Reports over sampled statement executions and the application spans that issued them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwatch.functions.windows import value_covering
from lendwatch.operators.telemetry import trace_tags
from lendwatch.sources.tables import new_output_dir, write_and_reload


def _or_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0.0))


def _pct(part: str, whole: str) -> Column:
    return F.try_divide(100 * F.col(part), F.col(whole))


def _same(left: DataFrame, right: DataFrame, *names: str) -> Column:
    """Equality of the named columns, where NULL equals NULL."""
    out = F.lit(True)
    for n in names:
        out = out & left[n].eqNullSafe(right[n])
    return out


def sample_traces(samples: DataFrame, spans: DataFrame) -> DataFrame:
    """Each sampled statement with its trace tags and the span that issued it, if there is one.

    Samples without a trace id match no span.  They join under their own id in place of it, which spreads
    them over all tasks.  Of spans that repeat both ids, the one with the smallest values is taken.
    """
    tags = trace_tags("statement")
    tagged = samples.select(
        "sample_id",
        "instance",
        *[tags[c].alias(c) for c in ("service", "trace_id", "span_id")],
        tags["statement"].alias("query_text"),
        "duration_ms",
    ).withColumn("_trace", F.coalesce("trace_id", F.col("sample_id").cast("string")))
    one = spans.groupBy(F.col("trace_id").alias("_trace"), "span_id").agg(F.min(F.struct("resource", "duration_ms")).alias("span"))
    span = F.when(F.col("trace_id").isNotNull(), F.col("span"))
    return tagged.join(one, ["_trace", "span_id"], "left").select(
        "sample_id",
        "instance",
        "service",
        "trace_id",
        "span_id",
        "query_text",
        "duration_ms",
        span["resource"].alias("resource"),
        span["duration_ms"].alias("span_ms"),
    )


def service_query_report(samples: DataFrame) -> DataFrame:
    """Load of each application service on the database, with a row per wait type of its samples.

    Calls, calls per minute, mean, 95th percentile and total duration are those of the whole service.  The
    minutes are those between the first and the last sample of all.  Samples without a service, and those
    without a wait, form groups of their own.  The parsed services are written once, since the totals and
    the percentiles both start from them.
    """
    parsed = samples.select(trace_tags("statement")["service"].alias("service"), "sample_ts", "wait_type", "duration_ms", "wait_ms")
    s = write_and_reload(parsed, new_output_dir(samples.sparkSession, "service_samples"))
    waits = s.groupBy("service", "wait_type").agg(_or_zero(F.sum("wait_ms")).alias("wait_ms"))
    ends = s.agg(F.timestamp_diff("MICROSECOND", F.min("sample_ts"), F.max("sample_ts")) / F.lit(60e6)).scalar()
    totals = s.groupBy("service").agg(
        F.count(F.lit(1)).alias("calls"), F.avg("duration_ms").alias("avg_ms"), F.sum("duration_ms").alias("total_ms")
    )
    slow = value_covering(s, ["service"], "duration_ms", 95).withColumnRenamed("duration_ms", "p95_ms")
    whole = totals.join(slow, _same(totals, slow, "service"), "left").drop(slow["service"])
    return waits.join(whole, _same(waits, whole, "service")).select(
        waits["service"],
        "wait_type",
        "calls",
        F.try_divide(F.col("calls"), ends).alias("calls_per_minute"),
        "avg_ms",
        "p95_ms",
        "total_ms",
        "wait_ms",
        _pct("wait_ms", "total_ms").alias("wait_pct"),
    )


def tuning_impact(samples: DataFrame, changed_at: Column) -> DataFrame:
    """Calls, mean and 95th-percentile duration of each statement and server before and from ``changed_at``.

    Statements are told apart by their text without the leading comment, whose trace ids change with every
    call.  A side without samples has no durations.  A negative change means faster.
    """
    text = F.regexp_replace(trace_tags("statement")["statement"], r"^\s+", "")
    parsed = samples.select("instance", text.alias("query_text"), (F.col("sample_ts") >= changed_at).alias("after"), "duration_ms")
    s = write_and_reload(parsed, new_output_dir(samples.sparkSession, "tuning_samples"))
    key = ["instance", "query_text"]
    side = lambda after, c: F.when(F.col("after") == after, F.col(c))
    means = s.groupBy(*key).agg(
        *[F.count_if(F.col("after") == a).alias(f"calls_{n}") for n, a in (("before", False), ("after", True))],
        *[F.avg(side(a, "duration_ms")).alias(f"mean_ms_{n}") for n, a in (("before", False), ("after", True))],
    )
    slow = value_covering(s, [*key, "after"], "duration_ms", 95)
    slow = slow.groupBy(*key).agg(
        F.max(side(False, "duration_ms")).alias("p95_ms_before"), F.max(side(True, "duration_ms")).alias("p95_ms_after")
    )
    return means.join(slow, _same(means, slow, *key), "left").select(
        *[means[c] for c in means.columns],
        "p95_ms_before",
        "p95_ms_after",
        F.try_divide(100 * (F.col("mean_ms_after") - F.col("mean_ms_before")), F.col("mean_ms_before")).alias("change_pct"),
    )


def endpoint_database_time(samples: DataFrame, spans: DataFrame) -> DataFrame:
    """Time that each service and resource spends in the database, by its spans' sampled statements.

    Statements are added up per span before the join, so a span counts once however many it has.
    """
    tags = trace_tags("statement")
    per_span = (
        samples.select(tags["trace_id"].alias("trace_id"), tags["span_id"].alias("span_id"), "duration_ms", "wait_ms")
        .filter("trace_id IS NOT NULL AND span_id IS NOT NULL")
        .groupBy("trace_id", "span_id")
        .agg(F.count(F.lit(1)).alias("n"), _or_zero(F.sum("duration_ms")).alias("db"), _or_zero(F.sum("wait_ms")).alias("wait"))
    )
    linked = spans.join(per_span, ["trace_id", "span_id"], "left")
    sums = linked.groupBy("service", "resource").agg(
        F.count(F.lit(1)).alias("spans"),
        F.count("n").alias("linked_spans"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("statements"),
        _or_zero(F.sum(F.when(F.col("n").isNotNull(), F.col("duration_ms")))).alias("app_ms"),
        _or_zero(F.sum("db")).alias("db_ms"),
        _or_zero(F.sum("wait")).alias("wait_ms"),
    )
    return sums.withColumn("db_pct", _pct("db_ms", "app_ms"))
