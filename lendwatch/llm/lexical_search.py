"""Ranked search of texts by the terms they share with a query, weighted by rarity and term frequency.

Each document folds the impacts of its terms into a sketch: a term's hash picks a coordinate, and a
coordinate keeps the largest impact that falls on it.  Looking a query's terms up in the sketch can only
overstate its score.  So all documents of a batch are bounded for all queries at once, and a query
computes true scores by descending bound until no bound reaches its k-th best score.

Terms are longest runs of letters, digits and characters beyond ASCII; A-Z count as a-z.  They are
compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.llm.arrow import small_batches
from lendwatch.llm.shingles import byte_values, text_words
from lendwatch.llm.tables import read_corpus, stored

_TERMS = byte_values([b for b in range(128) if not chr(b).isalnum()])
#: Length normalisation in percent, and the scale of impacts and weights.
_LENGTH_SHARE, _SCALE = 75, 1000
#: Queries are searched in blocks of about so many items and distinct terms, which each task holds.
_BLOCK_ITEMS, _BLOCK_TERMS = 500, 200_000
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Queries:
    """A block of queries: the terms of query i are ``terms[bounds[i] : bounds[i + 1]]``, each with its count."""

    items: list
    bounds: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _text_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return text_words(batch["text"], _TERMS)


def _item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, n): how often each item of ``items`` (item_id, text) holds a term."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            terms, bounds = _text_terms(batch)
            owner = np.repeat(np.arange(len(batch)), np.diff(bounds))
            yield pa.record_batch({"item_id": batch["item_id"].take(pa.array(owner)), "term": _signed(terms)})

    one = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    return one.mapInArrow(split, "item_id long, term long").groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("n"))


def _query_blocks(items: DataFrame) -> Iterator[Queries]:
    terms = stored(_item_terms(items), "query-terms")
    size = terms.agg(F.count(F.lit(1)).alias("terms"), F.count_distinct(F.struct("item_id")).alias("items")).first()
    blocks = max(-(-size.terms // _BLOCK_TERMS), -(-size.items // _BLOCK_ITEMS))
    for block in range(blocks):
        own = terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        rows = own.groupBy("item_id").agg(F.collect_list(F.struct("term", "n")).alias("terms")).collect()
        if rows:
            yield Queries(
                [r.item_id for r in rows],
                np.cumsum([0, *(len(r.terms) for r in rows)]),
                np.array([t.term for r in rows for t in r.terms], np.int64).view(np.uint64),
                np.array([t.n for r in rows for t in r.terms], np.int64),
            )


def _corpus_counts(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, their terms with repeats, and the documents that hold each of the ascending ``terms``."""
    low = (1 << 20) - 1
    maybe = np.zeros(low + 1, bool)
    maybe[terms & np.uint64(low)] = True
    shared = docs.sparkSession.sparkContext.broadcast((terms, maybe))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, maybe = shared.value
        found, filled, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in small_batches(batches):
            words, bounds = _text_terms(batch)
            sizes = np.diff(bounds)
            filled, total = filled + int((sizes > 0).sum()), total + len(words)
            near = np.flatnonzero(maybe[words & np.uint64(low)])
            place = np.minimum(np.searchsorted(terms, words[near]), len(terms) - 1)
            hit = terms[place] == words[near]
            owner = np.searchsorted(bounds, near[hit], "right")
            found += np.bincount(np.unique(owner * len(terms) + place[hit]) % len(terms), minlength=len(terms))
        held = np.flatnonzero(found)
        yield pa.record_batch({"i": pa.array([*held, -1, -2], pa.int64()), "n": pa.array([*found[held], filled, total], pa.int64())})

    sums = dict(docs.select("text").mapInArrow(count, "i long, n long").groupBy("i").agg(F.sum("n")).collect())
    return sums.get(-1, 0), sums.get(-2, 0), np.array([sums.get(i, 0) for i in range(len(terms))], np.int64)


def search(items: DataFrame, docs: DataFrame, k: int = 10, width: int = 4096) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` best documents of ``docs`` (doc_id, text) for each item (item_id, text).

    A document's sketch has ``width`` coordinates; the result does not depend on it.

    Only scores above 0 count; equal ones rank by doc_id.  Items that share an item_id, or have none, are
    one item with all of their terms.  Rows that share a doc_id are documents of their own, and one without
    a doc_id counts in the statistics but is not returned.  Null texts have no terms.  Tables without rows
    give none, and other columns are ignored.
    """
    spark = docs.sparkSession
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for queries in _query_blocks(items):
        terms, place = np.unique(queries.terms, return_inverse=True)
        filled, total, held = _corpus_counts(docs, terms)
        rarity = [math.floor(_SCALE * math.log((2 * filled + 2) / (2 * int(df) + 1))) for df in held]
        weights = np.array(rarity, np.int64)[place] * queries.counts
        found = _best_of_tasks(docs, queries, weights, filled, total, k, width)
        order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        ranked = ranked.unionByName(stored(best.select("item_id", "rank", "doc_id", "score"), "ranked"))
    return ranked


def _best_of_tasks(docs: DataFrame, queries: Queries, weights: np.ndarray, filled: int, total: int, k: int, width: int) -> DataFrame:
    """(item_id, doc_id, score): each query's ``k`` best documents of every task."""
    # A query's weight per coordinate, for the coordinates that any query looks up.
    used, column = np.unique(queries.terms % np.uint64(width), return_inverse=True)
    lookup = np.zeros((len(used), len(queries.items)))
    np.add.at(lookup, (column, np.repeat(np.arange(len(queries.items)), np.diff(queries.bounds))), weights)
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights, used.astype(np.int64), lookup))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, used, lookup = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries.items]  # (-score, doc_id), ascending
        least = np.ones(len(best))  # the score that a document must reach
        for batch in small_batches(batches, most=_BATCH_BYTES):
            batch = batch.filter(batch["doc_id"].is_valid())
            if not len(batch):
                continue
            ids = batch["doc_id"].to_numpy()
            starts, terms, impacts = _impacts(*_text_terms(batch), filled, total)
            owner = np.repeat(np.arange(len(ids)), np.diff(starts))
            sketch = np.zeros(len(ids) * width)
            np.maximum.at(sketch, owner * width + (terms % np.uint64(width)).astype(np.int64), impacts)
            bounds = (sketch.reshape(len(ids), width)[:, used] @ lookup).T
            for q in np.flatnonzero((bounds >= least[:, None]).any(axis=1)):
                span = slice(queries.bounds[q], queries.bounds[q + 1])
                wanted, weight, kept = queries.terms[span], weights[span], best[q]
                near = np.flatnonzero(bounds[q] >= least[q])
                for d in near[np.lexsort((ids[near], -bounds[q][near]))]:
                    if bounds[q][d] < least[q]:
                        break
                    own = terms[starts[d] : starts[d + 1]]
                    at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                    score = int((weight * impacts[starts[d] : starts[d + 1]][at])[own[at] == wanted].sum())
                    if score > 0 and (len(kept) < k or (-score, ids[d]) < kept[-1]):
                        kept.append((-score, int(ids[d])))
                        kept.sort()
                        del kept[k:]
                        if len(kept) == k:
                            least[q] = -kept[-1][0]
        rows = [(item, doc, -score) for item, found in zip(queries.items, best) for score, doc in found]
        yield pa.record_batch({c: pa.array([r[i] for r in rows], pa.int64()) for i, c in enumerate(("item_id", "doc_id", "score"))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, "item_id long, doc_id long, score long")


def _impacts(words: np.ndarray, bounds: np.ndarray, filled: int, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each document's distinct terms begin and end, these terms in ascending order, and their impacts."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((words, owner))
    words = words[order]
    first = np.ones(len(words), bool)
    first[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    heads = np.flatnonzero(first)
    times = np.diff(np.append(heads, len(words)))
    share = (_LENGTH_SHARE * sizes * filled) // max(total, 1) + 100 - _LENGTH_SHARE
    impacts = (_SCALE**3 * times) // (_SCALE * times + 8 * share[owner[heads]])
    return np.searchsorted(owner[heads], np.arange(len(sizes) + 1)), words[heads], impacts


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_corpus(spark, sf_dir, "benchmark"), read_corpus(spark, sf_dir, "documents"))
