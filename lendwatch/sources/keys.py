"""Key maintenance for append-only Parquet tables: new consecutive ids and insert-if-absent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.sources.tables import new_output_dir, write_and_reload

# monotonically_increasing_id puts the partition index above the low 33 bits.
_ROW_BITS = 33


def max_id(existing: DataFrame | None, id_col: str) -> Column:
    """The largest ``id_col`` of ``existing`` as a scalar column (0 when empty or absent)."""
    if existing is None:
        return F.lit(0).cast("long")
    return F.coalesce(existing.agg(F.max(id_col)).scalar(), F.lit(0)).cast("long")


def assign_ids(
    new: DataFrame,
    existing: DataFrame | None,
    id_col: str,
    order_ts: str,
    order_tiebreak: list[str],
) -> DataFrame:
    """Give ``new`` rows consecutive ids above the largest existing id.

    Rows are numbered in (``order_ts`` with NULLs last, then the tie-break
    columns) order.  Instead of one global window, the rows are range
    partitioned and sorted on that full order, so rows sharing one time (a
    batch stamped with a single ``as_of``) still spread over all partitions
    by their tie-break.  Each row's place within its sorted partition comes
    from ``monotonically_increasing_id``; a partition's offset is the count of
    rows in the partitions before it, from a table with one row per
    partition (broadcast: its size is the partition count).  The sorted rows
    are written once and both read from there: a second sort would sample
    other partition bounds, and its counts would not fit the rows.
    """
    order = [F.col(order_ts).asc_nulls_last()] + [F.col(c).asc() for c in order_tiebreak]
    sorted_rows = (
        new.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    ranked = write_and_reload(sorted_rows, new_output_dir(new.sparkSession, "ids"))
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    numbered = ranked.join(F.broadcast(offsets), "_part", "inner")
    base = max_id(existing, id_col)
    return numbered.withColumn(id_col, base + F.col("_off") + F.col("_row") + 1).drop("_part", "_row", "_off")


def insert_if_absent(target: DataFrame, new: DataFrame, key: str, order_col: str) -> DataFrame:
    """``ON CONFLICT DO NOTHING``: rows of ``new`` whose ``key`` is not in ``target``.

    Within ``new`` the row with the lowest ``order_col`` per key wins.  The
    lowest value per key is found with a combinable aggregate, so a key
    repeated on a large share of rows never lands in one task.  Returns only
    the accepted rows; append them to ``target``.  Applying the same batch
    again accepts nothing.
    """
    first = new.groupBy(key).agg(F.min(order_col).alias(order_col))
    winners = new.join(first, [key, order_col], "left_semi")
    accepted = winners.join(target.select(key).filter(F.col(key).isNotNull()), key, "left_anti")
    return accepted.select(*new.columns)
