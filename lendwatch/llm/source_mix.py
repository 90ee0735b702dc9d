"""Mixing sources to target weights by entropy balancing.

Every document gets a rate between 0 and ``cap``: how often the mix takes it.  Of all rates whose
words add up to each source's target, the chosen ones are closest to one copy each in relative
entropy.  They are exponential tilts ``cap e^(k s) / (cap - 1 + e^(k s))`` of a document's size s,
with one multiplier k per source, which solves the convex dual problem by Newton's method.  Each
step sums over a table of how many documents of each size the source has.  A hash of the doc_id rounds
the rates to whole copies; single copies more or less of any documents then close the remaining gap.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.llm.tables import left_join_small, read_corpus, stored

_STEPS = 60
_CLOSE = 1e-6


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab and line breaks; 0 for null."""
    return F.coalesce(F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda x: x != "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, cap: float) -> DataFrame:
    """(source, source_size, target): a share of all words by weight, no source above ``cap`` times its own.

    ``sizes`` has source and size.  Sources in order of their code points, null last, take the
    ``weights`` in turn.  What a source cannot give is shared among the others by weight.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    # A source is full at the level cap * size / weight; below it, it gets the level times its weight.
    ranked = totals.withColumn("weight", weight).withColumn("full", cap * F.col("source_size") / F.col("weight"))
    before = Window.orderBy("full", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(F.col("full").desc(), F.col("source").desc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    wanted = share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    spent = F.coalesce(F.sum(cap * F.col("source_size")).over(before), F.lit(0.0))
    level = ranked.withColumn("level", (F.lit(float(wanted)) - spent) / F.sum("weight").over(after))
    found = level.filter("level <= full").agg(F.min_by("level", "full")).first()[0]
    target = cap * F.col("source_size")
    if found is not None:
        target = F.least(target, F.lit(found) * F.col("weight"))
    return ranked.select("source", "source_size", target.cast("double").alias("target"))


def _rate(size: Column, k: Column, cap: float) -> Column:
    """The tilted rate; written so that no exponent overflows."""
    return cap / (1 + (cap - 1) * F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), k * size))))


def _multiplier(size: np.ndarray, count: np.ndarray, target: float, cap: float) -> float:
    """The k with which the rates' words of one source meet its target, by how many documents have each size."""
    words = size * count
    k, low, high = 0.0, -1e6, 1e6
    for _ in range(_STEPS):
        rate = cap / (1 + (cap - 1) * np.exp(-np.clip(k * size, -700, 700)))
        gap = float(words @ rate) - target
        if abs(gap) <= _CLOSE * words.sum():
            break
        low, high = (k, high) if gap < 0 else (low, k)
        slope = float((words * size) @ (rate * (1 - rate / cap)))
        newton = k - gap / slope if slope > 0 else low
        # Outside the known bounds a step goes halfway on a scale that also reaches very small multipliers.
        k = newton if low < newton < high else float(np.sinh((np.arcsinh(low * 1e6) + np.arcsinh(high * 1e6)) / 2) / 1e6)
    return k


def balance(sizes: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """``targets`` with k: the multipliers with which the rates' words meet the targets.

    All steps for a source run in one task, which holds a row for each different size of its documents.
    """

    def solve(table: pa.Table) -> pa.Table:
        size, count = (table[x].to_numpy().astype(np.float64) for x in ("size", "count"))
        k = _multiplier(size, count, table["target"][0].as_py(), cap)
        return table.slice(0, 1).select(names).append_column("k", pa.array([k]))

    names = targets.columns
    tables = sizes.groupBy(F.col("source").alias("of"), "size").count()
    rows = tables.join(targets, F.col("of").eqNullSafe(F.col("source"))).select(*names, "size", "count")
    return rows.groupBy("source").applyInArrow(solve, targets.withColumn("k", F.lit(0.0)).schema)


def _changes(rows: DataFrame) -> DataFrame:
    """(row, change): single copies more or less that bring each source as close to its target as its sizes allow.

    From the largest size down, as many documents of a size change as fit into what is left of the gap.
    Which ones follows from their ``order``.
    """

    def close(sizes: pd.DataFrame) -> pd.DataFrame:
        sizes = sizes.sort_values("size", ascending=False)
        left, take = abs(float(sizes["gap"].iloc[0])), []
        for size, n in zip(sizes["size"].tolist(), sizes["n"].tolist()):
            take.append(min(n, int(left // size)))
            left -= take[-1] * size
        if take[-1] < n and 2 * left > size:
            take[-1] += 1
        change = 1 if sizes["gap"].iloc[0] > 0 else -1
        return pd.DataFrame({"class": sizes["class"], "n": sizes["n"], "take": take, "change": change}).query("take > 0")

    gaps = rows.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    free = left_join_small(rows, gaps, "source", "gaps").filter("size > 0 AND ((gap > 0 AND copies < most) OR (gap < 0 AND copies > 0))")
    free = free.withColumn("class", F.xxhash64("source", "size"))
    sizes = free.groupBy("source", "size", "class").agg(F.first("gap").alias("gap"), F.count("row").alias("n"))
    plan = sizes.groupBy("source").applyInPandas(close, "class long, n long, take long, change long")
    chosen = left_join_small(free.select("row", "class", "order"), plan, "class", "plan").filter("take IS NOT NULL")
    chosen = stored(chosen.withColumn("slot", F.xxhash64("class", F.shiftrightunsigned("order", 48))), "free")

    # Where only some documents of a size change, all of the lower slots do, and the first ones of the slot at the edge.
    some = chosen.filter("take < n")
    slots = some.groupBy("class", "slot").agg(F.first(F.shiftrightunsigned("order", 48)).alias("at"), F.count("row").alias("held"))
    until = F.sum("held").over(Window.partitionBy("class").orderBy("at"))
    slots = slots.select("slot", until.alias("until"), "held")
    placed = left_join_small(some, slots, "slot", "slots").filter("until - held < take")
    edge = placed.filter("until > take").withColumn("place", F.row_number().over(Window.partitionBy("class").orderBy("order", "row")))
    parts = chosen.filter("take = n"), placed.filter("until <= take"), edge.filter("place <= take - (until - held)")
    return parts[0].select("row", "change").unionByName(parts[1].select("row", "change")).unionByName(parts[2].select("row", "change"))


def _mixed(sized: DataFrame, weights: list[float], share: float, cap: float) -> DataFrame:
    """``sized`` (row, doc_id, source, size) with source_size, target, copies and taken."""
    found = balance(sized, source_targets(sized, weights, share, cap), cap)
    keyed = sized.withColumn("order", F.xxhash64("doc_id", "source", "size"))
    # Rows that share their doc_id and size, or have no doc_id, are rounded each by itself.
    repeated = keyed.groupBy("order").agg(F.count("row").alias("uses")).filter("uses > 1")
    keyed = left_join_small(keyed, repeated, "order", "repeated")
    keyed = keyed.withColumn("order", F.when(F.col("uses") > 1, F.xxhash64("order", "row")).otherwise(F.col("order")))
    place = F.col("order").bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52)
    most = F.lit(int(cap)).cast("long")
    copies = F.when(F.col("size") == 0, 1).otherwise(F.least(most, F.floor(_rate(F.col("size"), F.col("k"), cap) + place)))
    rows = left_join_small(keyed, found, "source", "multipliers").select(
        "row", "doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"), "order", most.alias("most")
    )
    rows = stored(rows, "rounded")
    final = F.col("copies") + F.coalesce("change", F.lit(0))
    return rows.join(_changes(rows), "row", "left").select(
        "row", "doc_id", "source", "size", "source_size", "target", final.alias("copies"), (final * F.col("size")).alias("taken")
    )


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.0, cap: float = 2.0) -> DataFrame:
    """How often a mix takes each row of ``docs`` (doc_id, text, source): one row of the result per row.

    The mix has ``share`` times the words of ``docs``, divided among the sources by ``weights`` (see
    ``source_targets``).  Returns doc_id, source, size (words), source_size, target (words of the
    source), copies (at most ``cap``, which is over 1) and taken (copies times size).  Null and empty
    texts have no words; the mix takes them once.  Equal input gives equal copies; among rows that
    repeat a doc_id, or have none, they also depend on the order of the rows.  Other columns are ignored.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.monotonically_increasing_id().alias("row"))
    return _mixed(stored(sized, "sizes"), weights, share, cap).drop("row")


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.0, cap: float = 2.0) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    sized = stored(rows.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.col("_row").alias("row")), "sizes")
    times = _mixed(sized, weights, share, cap).select(F.col("row").alias("_row"), F.col("copies").alias("_copies")).filter("_copies > 0")
    return rows.join(times, "_row").withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A mix of half as many words again as the documents have, with source weights 5, 2 and 1 in turn."""
    return mix_sources(read_corpus(spark, sf_dir, "documents"), [5, 2, 1], share=1.5, cap=2.0)
