"""Ordered per-key windows that stay balanced when one key holds most rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.  Here all rows are range
partitioned on the full order (key, time, tie-break) and written once to the shared folder with the
number of their partition, so a busy key, or many rows that share one time, spread over tasks.
Windows run per key and partition.  A key that reaches over a partition's edge takes sums, counts and
the last value of its earlier partitions from a summary.  Each edge is crossed by one key at most, so
the summary has fewer than two rows per partition and is broadcast under that bound.

Keys are compared as ``struct(key)``, so a NULL key is a group of its own like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.sources.tables import new_output_dir, write_and_reload

# Order position of a NULL time: after every real time.
_NULL_TIME = 2**63 - 1


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def _sum_present(*parts: Column) -> Column:
    """Sum of the non-NULL parts; NULL when every part is NULL (as SQL ``SUM`` over no values)."""
    none = F.lit(True)
    for p in parts:
        none = none & p.isNull()
    total = F.lit(0)
    for p in parts:
        total = total + F.coalesce(p, F.lit(0))
    return F.when(none, F.lit(None)).otherwise(total)


def _spread(df: DataFrame, keys: list[str], ts: str, order: list[str], partitions: int | None) -> DataFrame:
    """The rows with _key, _tk (the time as a number, NULL last) and _b, their partition in the full order."""
    tagged = df.withColumn("_key", F.struct(*[F.col(k) for k in keys])).withColumn(
        "_tk", F.coalesce(_micros(F.col(ts)), F.lit(_NULL_TIME).cast("long"))
    )
    full = [F.col("_key").asc(), F.col("_tk").asc(), *[F.col(c).asc() for c in order]]
    spread = tagged.repartitionByRange(partitions, *full) if partitions else tagged.repartitionByRange(*full)
    return write_and_reload(spread.withColumn("_b", F.spark_partition_id()), new_output_dir(df.sparkSession, "ordered"))


def _crossing(summary: DataFrame) -> DataFrame:
    """Rows of a summary per _key and _b whose key is in more than one partition."""
    return summary.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("_key"))).filter("_n > 1").drop("_n")


def ordered_running(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: list[str],
    value: str,
    *,
    peers_share_total: bool,
    partitions: int | None = None,
    total_type: str = "decimal(22,2)",
) -> DataFrame:
    """Add running totals, positions and previous values per ``key``.

    Rows are ordered by ``ts`` ascending with NULL times after every time,
    then by the ``tiebreak`` columns ascending.  Adds:

    - ``running_total``: sum of ``value`` up to and including the row.  With
      ``peers_share_total`` rows with equal ``ts`` (NULLs included) share one
      total (a RANGE frame); otherwise each row includes rows before it in
      the full order (a ROWS frame).
    - ``pos``: 1-based position in that order; ``key_rows``: rows of the key.
    - ``prev_value``: ``value`` of the row just before in that order.

    ``partitions`` fixes the number of ranges; without it the session decides.
    """
    rows = _spread(df, [key], ts, tiebreak, partitions)
    part = ["_key", "_b"]
    order = [F.col("_tk").asc()] + [F.col(c).asc() for c in tiebreak]
    w_rows = Window.partitionBy(*part).orderBy(*order)
    if peers_share_total:
        w_total = Window.partitionBy(*part).orderBy("_tk").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w_total = w_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (
        rows.withColumn("_lrun", F.sum(value).over(w_total))
        .withColumn("_lpos", F.row_number().over(w_rows))
        .withColumn("_lprev", F.lag(value).over(w_rows))
        .withColumn("_lcnt", F.count(F.lit(1)).over(Window.partitionBy(*part)))
    )

    # Per time first, so that a shared time is combined before the shuffle.
    sort_key = F.struct(F.col("_tk"), *[F.col(c) for c in tiebreak])
    per_time = rows.groupBy(*part, "_tk").agg(
        F.count(F.lit(1)).alias("_c"), F.sum(value).alias("_s"), F.max_by(F.struct(F.col(value).alias("v")), sort_key).alias("_l")
    )
    summary = _crossing(
        per_time.groupBy(*part).agg(
            F.sum("_c").alias("_bcnt"),
            F.sum("_s").alias("_bsum"),
            F.max_by("_l", "_tk").alias("_blast"),
            F.min("_tk").alias("_bfirst"),
            F.max("_tk").alias("_btail"),
            F.min_by(F.struct(F.col("_s").alias("v")), F.col("_tk"))["v"].alias("_bfirstsum"),
        )
    )
    w_b = Window.partitionBy("_key").orderBy("_b")
    before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    # What partitions from this one on add to the time that they begin with.
    onward = Window.partitionBy("_key", "_bfirst").orderBy(F.col("_b").desc())
    offsets = summary.withColumn("_onward", F.sum("_bfirstsum").over(onward)).select(
        *part,
        "_btail",
        F.sum("_bsum").over(before).alias("_osum"),
        F.coalesce(F.sum("_bcnt").over(before), F.lit(0)).alias("_ocnt"),
        F.sum("_bcnt").over(Window.partitionBy("_key")).alias("_kcnt"),
        F.lag("_blast").over(w_b)["v"].alias("_oprev"),
        F.when(F.lead("_bfirst").over(w_b) == F.col("_btail"), F.lead("_onward").over(w_b)).alias("_spill"),
    )
    out = local.join(F.broadcast(offsets), part, "left")
    peers = F.when(F.col("_tk") == F.col("_btail"), F.col("_spill")) if peers_share_total else F.lit(None)
    return out.select(
        *df.columns,
        _sum_present(F.col("_osum"), F.col("_lrun"), peers).cast(total_type).alias("running_total"),
        (F.coalesce(F.col("_ocnt"), F.lit(0)) + F.col("_lpos")).cast("long").alias("pos"),
        F.coalesce(F.col("_kcnt"), F.col("_lcnt")).cast("long").alias("key_rows"),
        F.when(F.col("_lpos") == 1, F.col("_oprev")).otherwise(F.col("_lprev")).alias("prev_value"),
    )


def ordered_previous(
    df: DataFrame, keys: list[str], ts: str, cols: list[str], prefix: str = "_prev_", *, partitions: int | None = None
) -> DataFrame:
    """Add, per ``keys``, the ``ts`` and ``cols`` of the row just before in ``ts`` order.

    Adds ``<prefix><ts>`` and ``<prefix><c>`` for each column of ``cols``
    (NULL on a key's first row).  NULL times order after every time; rows
    with equal times order by ``cols``.
    """
    rows = _spread(df, keys, ts, cols, partitions)
    carried = [ts] + [c for c in cols if c != ts]
    part = ["_key", "_b"]
    w_rows = Window.partitionBy(*part).orderBy(F.col("_tk").asc(), *[F.col(c).asc() for c in cols])
    local = rows.select(
        *df.columns, *part, F.row_number().over(w_rows).alias("_lpos"), *[F.lag(c).over(w_rows).alias(f"_l_{c}") for c in carried]
    )
    row = F.struct(*[F.col(c).alias(c) for c in carried])
    last = rows.groupBy(*part).agg(F.max_by(row, F.struct(F.col("_tk"), *[F.col(c) for c in cols])).alias("_blast"))
    offsets = _crossing(last).select(*part, F.lag("_blast").over(Window.partitionBy("_key").orderBy("_b")).alias("_oprev"))
    out = local.join(F.broadcast(offsets), part, "left")
    first = F.col("_lpos") == 1
    return out.select(
        *df.columns,
        *[F.when(first, F.col("_oprev")[c]).otherwise(F.col(f"_l_{c}")).alias(f"{prefix}{c}") for c in carried],
    )


def value_covering(df: DataFrame, keys: list[str], value: str, percent: int) -> DataFrame:
    """``keys`` and ``value``: per key, the smallest value that at least ``percent`` % of its values do not exceed.

    This is exact at any size.  Equal values are counted before they are ordered; of the ordered counts,
    only the one partition per key that holds the sought place is looked through.  NULL values do not
    count, and a key without others has no row.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(F.struct(*keys).alias("_key"), value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = counts.repartitionByRange("_key", value).withColumn("_b", F.spark_partition_id())
    rows = write_and_reload(ordered, new_output_dir(df.sparkSession, "ordered"))
    parts = rows.groupBy("_key", "_b").agg(F.sum("_n").alias("_in"))
    upto = F.sum("_in").over(Window.partitionBy("_key").orderBy("_b"))
    total = F.sum("_in").over(Window.partitionBy("_key"))
    # The place sought among the values of the partition; above _in if it lies in a later one, below 1 if in an earlier one.
    places = parts.select("_key", "_b", "_in", (F.call_function("div", total * percent + 99, F.lit(100)) - upto + F.col("_in")).alias("_place"))
    near = rows.join(places.filter("_place BETWEEN 1 AND _in").drop("_in"), ["_key", "_b"])
    covered = F.sum("_n").over(Window.partitionBy("_key").orderBy(value))
    found = near.withColumn("_covered", covered).filter("_covered >= _place")
    return found.groupBy("_key").agg(F.min(value).alias(value)).select("_key.*", value)
