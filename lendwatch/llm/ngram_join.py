"""Documents linked by the Jaccard similarity of their word shingles, by a grouped prefix join.

Two sets with a similarity of at least t share an element among the first ``n - ceil(t n) + 1``
elements of each, in any one order of all elements.  Here rare elements come first, by hashed
counts over the whole corpus, so passages that many documents share stay out of these prefixes.
The smaller set of the two has the first shared element sooner, among its first
``n - ceil(2 t / (1 + t) n) + 1`` elements: the entries there are called early.

1. Documents with equal sets become one node; nodes of equal size and prefix become one group.
2. Groups that share a prefix element are candidates.  Only elements found in two nodes or more
   are expanded to the members of their groups, and only entries that the size of some early entry suits.
3. Members are compared by their whole sets.  The question is which documents hang together, so a
   large bunch of near copies is first compared with one member per shared element: the one with the
   fewest rare elements before it, which is the closest to what they all were copied from.  Then all
   pairs that are not yet connected are compared.  No link between different components is left out,
   and no bunch is written out as all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.arrow import small_batches
from lendwatch.llm.components import connected_components
from lendwatch.llm.shingles import mix, text_shingles
from lendwatch.llm.sketches import hashed_counts, membership
from lendwatch.llm.tables import read_corpus, stored

def _sorted_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    hashes, ends = text_shingles(texts, k)
    for at, stop in zip(ends[:-1], ends[1:]):
        yield np.unique(hashes[at:stop])


def _parities(s: np.ndarray) -> bytes:
    """A bit for each hash bucket: whether the set has an odd number of elements in it.

    Shared elements cancel out, so two signatures differ in no more bits than the sets do in elements.
    There are about as many buckets as half the elements, a power of two and 64 at least.
    """
    size = max(64, 1 << (len(s) // 2).bit_length())
    odd = np.bincount((s >> np.uint64(40)).astype(np.int64) & (size - 1), minlength=size) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def _differing(one: bytes, two: bytes) -> int:
    """Bits in which two signatures differ, the longer one folded to the length of the other."""
    x, y = (int.from_bytes(z, "little") for z in (one, two))
    most, least = max(len(one), len(two)), min(len(one), len(two))
    x, y = (x, y) if len(one) == most else (y, x)
    while most > least:
        most //= 2
        x = (x >> (8 * most)) ^ (x & ((1 << (8 * most)) - 1))
    return (x ^ y).bit_count()


def _prefixes(docs: DataFrame, k: int, percent: int, bits: int) -> DataFrame:
    """Per row: size, two fingerprints and signature of the set, and its prefix with rare elements first."""
    counts = hashed_counts(docs.select("text"), lambda b: text_shingles(b["text"], k)[0], bits, "text")
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    mask = np.uint64((1 << bits) - 1)

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, first, second, found, signs = [], [], [], [], []
            for s in _sorted_sets(batch["text"], k):
                n = len(s)
                sizes.append(n)
                signs.append(_parities(s))
                first.append(int(s.sum(dtype=np.uint64)))
                second.append(int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)))
                rare = np.argsort(shared.value[s & mask], kind="stable")
                found.append(s[rare[: n - -(-percent * n // 100) + 1]].view(np.int64))
            ends = np.cumsum([0, *map(len, found)])
            values = np.concatenate([np.empty(0, np.int64), *found])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n": pa.array(sizes, pa.int64()),
                    "f1": pa.array(np.array(first, np.uint64).view(np.int64)),
                    "f2": pa.array(np.array(second, np.uint64).view(np.int64)),
                    "prefix": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)),
                    "signature": pa.array(signs, pa.binary()),
                }
            )

    rows = docs.mapInArrow(prefix, "doc_id long, n long, f1 long, f2 long, prefix array<long>, signature binary")
    return rows.withColumns({"p1": F.xxhash64("prefix"), "p2": F.hash("prefix")})


def _whole_sets(docs: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """(node, shingles) for ``nodes``: a fixed-size membership table spares the other texts."""
    wanted = membership(nodes)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            named = batch.filter(batch["doc_id"].is_valid())
            rows = named.filter(pa.array(wanted(named["doc_id"].to_numpy(zero_copy_only=False))))
            found = list(_sorted_sets(rows["text"], k))
            ends = np.cumsum([0, *map(len, found)])
            values = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            yield pa.record_batch({"node": rows["doc_id"], "shingles": lists})

    return docs.mapInArrow(shingles, "node long, shingles array<long>")


def _early(percent: int, place: Column, n: Column) -> Column:
    """Whether the first element that two similar sets share can be at ``place`` in the smaller one, of size ``n``."""
    return (100 + percent) * (n - place) >= 2 * percent * n


def _suited(percent: int, place: Column, n: Column, low: Column, high: Column) -> Column:
    """Whether a set with its first shared element at ``place`` can be similar to one with ``low`` to ``high`` elements."""
    return (100 * high >= percent * n) & ((100 + percent) * (n - place) >= percent * (n + low))


def _alike(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) without most of those whose sets differ too much, by the signatures of ``signed``."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = ((100 - percent) * (batch["na"].to_numpy() + batch["nb"].to_numpy())).tolist()
            signs = zip(batch["ga"].to_pylist(), batch["gb"].to_pylist())
            kept = [(100 + percent) * _differing(one, two) <= limit for (one, two), limit in zip(signs, most)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    one, two = (signed.select(F.col("node").alias(x), F.col("n").alias(f"n{x}"), F.col("signature").alias(f"g{x}")) for x in "ab")
    return pairs.join(one, "a").join(two, "b").mapInArrow(near, "a long, b long").distinct()


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    similar = 100 * both >= percent * (F.size("sa") + F.size("sb") - both)
    return pairs.join(one, "a").join(two, "b").filter(similar).select("a", "b")


def similar_documents(docs: DataFrame, k: int = 5, percent: int = 80, bits: int = 23) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Two documents link when their sets of ``k``-word shingles have ``100 * intersection >= percent *
    union``; component_id is the smallest doc_id that links lead to.  ``2**bits`` counters order the
    shingles by frequency.  Documents with an empty set (no words, or null text) link with nothing.
    A row without a doc_id keeps its size and has a null component.  Rows that repeat a doc_id with
    other text are one document that links by any of its texts.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(_prefixes(docs, k, percent, bits), "prefixes")
    key, group = ["n", "f1", "f2"], ["n", "p1", "p2"]
    usable = rows.filter("n > 0 AND doc_id IS NOT NULL")
    same = stored(usable.groupBy(*key).agg(F.min("doc_id").alias("node"), F.first("p1").alias("p1"), F.first("p2").alias("p2")), "nodes")

    # The index has one entry per group of nodes with the same size and prefix; only elements that
    # two nodes or more have are expanded to the members of their groups.
    groups = stored(same.groupBy(*group).agg(F.min("node").alias("lead"), F.count("node").alias("members")), "groups")
    leads = usable.join(groups.drop("n"), (usable["doc_id"] == groups["lead"]) & (usable["p1"] == groups["p1"]) & (usable["p2"] == groups["p2"]))
    entries = leads.select("lead", "n", "members", F.posexplode("prefix").alias("place", "element"))
    common = entries.groupBy("element").agg(F.sum("members").alias("holders")).filter("holders > 1").select("element")
    kept = stored(entries.drop("members").join(common, "element"), "entries")
    early = kept.filter(_early(percent, F.col("place"), F.col("n"))).groupBy("element").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    suited = kept.join(early, "element").filter(_suited(percent, *map(F.col, ("place", "n", "low", "high")))).drop("low", "high")
    members = same.join(groups.drop("members"), group).select("node", "lead", "n")
    buckets = stored(suited.join(members, ["lead", "n"]).select("element", "place", "n", "node").distinct(), "buckets")

    labels = _joined(docs, buckets, usable.select(F.col("doc_id").alias("node"), "n", "signature"), k, percent)
    final = same.join(labels, "node", "left").select(*key, F.coalesce("label", "node").alias("linked"))
    known = F.col("doc_id").isNotNull()
    return rows.drop("prefix", "signature").join(final, key, "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(known, F.coalesce("linked", "doc_id")).alias("component_id"),
    )


def _joined(docs: DataFrame, buckets: DataFrame, signed: DataFrame, k: int, percent: int) -> DataFrame:
    """(node, label) for the nodes of ``buckets``, where linked nodes have the same label."""
    labels = stored(buckets.select("node").distinct().withColumn("label", F.col("node")), "labels")
    for candidates in (_with_closest, _apart):
        now = buckets.join(labels, "node")
        apart = now.groupBy("element").agg(F.min("label").alias("l"), F.max("label").alias("h")).filter("l < h").select("element")
        now = stored(now.join(apart, "element"), "apart")
        pairs = stored(_alike(candidates(now, percent).distinct(), signed, percent), "pairs")
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        links = _linked(pairs, stored(_whole_sets(docs, ends, k), "sets"), percent)
        to = labels.select(F.col("node").alias("a"), F.col("label").alias("la"))
        other = labels.select(F.col("node").alias("b"), F.col("label").alias("lb"))
        moved = connected_components(links.join(to, "a").join(other, "b").select(F.col("la").alias("a"), F.col("lb").alias("b")))
        moved = moved.select(F.col("vertex").alias("label"), "component")
        labels = stored(labels.join(moved, "label", "left").select("node", F.coalesce("component", "label").alias("label")), "labels")
    return labels


def _may_link(percent: int) -> Column:
    """Whether entries x and y of an element can be the first element that two similar sets share."""
    n, m, p, q = map(F.col, ("x.n", "y.n", "x.place", "y.place"))
    return (F.col("x.label") != F.col("y.label")) & _suited(percent, p, n, m, m) & _suited(percent, q, m, n, n)


def _with_closest(now: DataFrame, percent: int) -> DataFrame:
    """Each node with one member of each of its elements' buckets, that with the fewest rarer elements."""
    first = now.groupBy("element").agg(F.min(F.struct("place", "node", "n", "label")).alias("m")).select("element", "m.*")
    met = now.alias("x").join(first.alias("y"), (F.col("x.element") == F.col("y.element")) & _may_link(percent))
    return met.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def _apart(now: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes that share an element, have different labels and may be linked; the smaller set comes first."""
    order = F.struct("x.n", "x.node") < F.struct("y.n", "y.node")
    smaller = now.filter(_early(percent, F.col("place"), F.col("n")))
    met = smaller.alias("x").join(now.alias("y"), (F.col("x.element") == F.col("y.element")) & order & _may_link(percent))
    return met.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def ngram_jaccard_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents whose 3-word shingles agree in at least nine tenths."""
    return similar_documents(read_corpus(spark, sf_dir, "documents"), k=3, percent=90)
