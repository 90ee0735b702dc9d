"""Quality by the perplexity of an interpolated modified Kneser-Ney model of trusted text.

The model predicts each word from the one before it.  What it leaves to pairs that trusted text does
not repeat goes to single words, by how many different words each of them follows there.  What these
leave to unknown words goes to their spelling: each byte of a word is predicted from the two before
it.  Bytes fall into 128 classes: ASCII as it is, the others by their low bits.  How a word begins
also depends on how the one before ends, as with capitals after a full stop.

The vocabulary of words and pairs covers every trusted document and grows with the corpus.  It is
counted, weighted and joined in shards, by 48-bit hashes: with 100 million words about 20 of them share one.  Pairs that occur once are counted but not
kept: what they add to the counts of their words follows from how often these occur.  A document's
score is a sum over its words and pairs: spelling and the most frequent of these are tables of fixed
size that every task can hold, and what the others add comes from a join of the documents' rare words
and pairs with the vocabulary.  All shuffles carry packed arrays, one for each batch of texts and shard.
A document is rejected if its perplexity is above a high quantile of the trusted documents of its
language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lendwatch.llm.arrow import small_batches
from lendwatch.llm.shingles import mix
from lendwatch.llm.sketches import membership
from lendwatch.llm.tables import left_join_small, read_corpus, stored

_CLASSES = 128
_CLASS = np.where(np.arange(256) < 128, np.arange(256), np.arange(256) & 31).astype(np.int32)
#: The class of a delete character, which texts hardly have, stands for the gap between two words.
_SPACE, _GAP = 32, 127
#: Bytes of average text that are added to each document, so that a short one needs strong evidence.
_PRIOR_BYTES = 100
#: Words and pairs that every task holds; the documents' others are joined with the vocabulary.
_FREQUENT = 1 << 20
#: Bytes of text whose words and pairs are packed together.
_PACKED_TEXT = 16 << 20
#: Stands before the first word of a text and after its last one.
_EDGE = b""


class _Ids(dict):
    """The 48-bit hash of each word that is looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = int.from_bytes(blake2b(word, digest_size=6).digest(), "little")
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _pair_ids(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """48-bit hashes of pairs of words, as by ``_PAIR_ID``."""
    return before ^ ((after << 1) & 0xFFFFFFFFFFFF | (after >> 47))


_PAIR_ID = "before ^ (shiftleft(after, 1) & 281474976710655L | shiftright(after, 47))"


def _known_ids(rows: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test, for use in tasks, of which hashes are in column ``id``: true for all of them and for few others.

    Its table has ``2**26`` bits, so the share of others that pass is about the number of rows divided by that.
    """
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(id, 20) & 63 AS int))")
    found = rows.groupBy(F.expr("id & 1048575").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << 20, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    table = rows.sparkSession.sparkContext.broadcast(bits)
    return lambda ids: (table.value[ids & 1048575] >> (ids >> 20 & 63) & 1).astype(bool)


def _words(text: bytes) -> list[bytes]:
    """The words of a text after an edge, which also follows the last of them; none for a text without words."""
    words = text.split()
    return [_EDGE, *words] if words else []


def _spelling(words: list[bytes]) -> np.ndarray:
    """Numbers of the class trigrams that spell ``words``, ``len(word) + 2`` for each."""
    c = _CLASS[np.frombuffer(b"  " + b"  ".join(words) + b"  ", np.uint8)]
    return (c[:-2] * _CLASSES + c[1:-1]) * _CLASSES + c[2:]


def _gaps(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each word but the first: numbers of the trigrams last byte before, gap, first byte, and space, space, first byte."""
    c = _CLASS[np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)]
    at = np.flatnonzero(c == _SPACE)[1:-1]
    return (c[at - 1] * _CLASSES + _GAP) * _CLASSES + c[at + 1], (_SPACE * _CLASSES + _SPACE) * _CLASSES + c[at + 1]


def _raw(texts: pa.Array) -> Iterator[bytes]:
    return (x.as_buffer().to_pybytes() if x.is_valid else b"" for x in texts.cast(pa.binary()))


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents labelled as good and not as toxic; a membership table spares the shuffle of most others."""
    good = labels.filter("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    known = membership(good)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch.filter(batch["doc_id"].is_valid())
            yield named.filter(pa.array(known(named["doc_id"].to_numpy(zero_copy_only=False))))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(likely, rows.schema).join(good.hint("merge"), "doc_id", "left_semi")


def _half(ids: pa.Array) -> np.ndarray:
    """0 or 1 for each doc_id, by a hash."""
    return (mix(ids.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)) & np.uint64(1)).astype(np.int64)


def _squeezed(raw: bytes) -> bytes:
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _expanded(raw: pa.Buffer) -> bytes:
    return pa.decompress(raw[8:], int.from_bytes(raw[:8], "little"), "zstd", asbytes=True)


def _packed(columns: list[np.ndarray]) -> bytes:
    """64-bit columns of equal length, compressed: the lowest byte of each number, then the next ones."""
    return _squeezed(b"".join(x.view(np.uint8).reshape(-1, 8).T.tobytes() for x in columns))


def _unpacked(pack: pa.Scalar, columns: int) -> np.ndarray:
    """The ``columns`` that ``_packed`` has put into ``pack``, as the rows of an array."""
    planes = np.frombuffer(_expanded(pack.as_buffer()), np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def _all_unpacked(packs: pa.ChunkedArray, columns: int) -> np.ndarray:
    return np.concatenate([np.empty((columns, 0), np.int64), *[_unpacked(x, columns) for x in packs if x.is_valid]], axis=1)


def _bits(x: np.ndarray) -> np.ndarray:
    """Numbers of single precision as integers, for a pack."""
    return x.astype(np.float32).view(np.uint32).astype(np.int64)


def _from_bits(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint32).view(np.float32)


def _dealt(shard: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that has rows, and the places of these rows in their order."""
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(shards + 1))
    for i in np.flatnonzero(np.diff(ends)).tolist():
        yield i, order[ends[i] : ends[i + 1]]


def _filled(values: dict[str, pa.Array], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    """``values`` among the columns of ``types``, of which the others are null."""
    rows = len(next(iter(values.values())))
    return pa.RecordBatch.from_arrays([values[k] if k in values else pa.nulls(rows, t) for k, t in types.items()], names=list(types))


def _together(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """All rows with the same ``key`` together, from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(batch)]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                if held and held[0][key][0].as_py() != keys[start]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def vocabulary(texts: DataFrame) -> DataFrame:
    """(word binary, gap int, before long, after long, n0, n1): what occurs how often in either half of the documents (doc_id, text).

    Rows with ``before`` count pairs of words by their hashes, if they occur more than once; rows with a
    word have its hash in ``after``; the others count the trigrams ``gap`` around the gaps between words.
    """
    # Several shards for each partition even out what the partitions get.
    shards = 4 * _partitions(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most=_PACKED_TEXT):
            found, ids = (Counter(), Counter()), _Ids()
            befores, afters, halves = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for half, text in zip(_half(batch["doc_id"]), _raw(batch["text"])):
                words = _words(text)
                found[half].update(words)
                found[half].update(_gaps(words[1:])[0].tolist())
                befores.append(ids.of(words))
                afters.append(np.roll(befores[-1], -1))
                halves.append(np.full(len(words), half))
            before, after, half = map(np.concatenate, (befores, afters, halves))
            pairs, first, place = np.unique(_pair_ids(before, after), return_index=True, return_inverse=True)
            numbers = [np.bincount(place[half == i], minlength=len(first)) for i in (0, 1)]
            # Pairs with the same first word stand together, which compresses well.
            order = np.argsort(before[first], kind="stable")
            columns = [x[order] for x in (before[first], after[first], *numbers)]
            packs = [(i, None, _packed([x[at] for x in columns])) for i, at in _dealt(pairs[order] % shards, shards)]
            words = sorted(x for x in {**found[0], **found[1]} if isinstance(x, bytes))
            numbers = [np.array([n[x] for x in words], np.int64) for n in found]
            packs += [(i, _squeezed(b" ".join([words[j] for j in at])), _packed([n[at] for n in numbers])) for i, at in _dealt(ids.of(words) % shards, shards)]
            gaps = [x for x in {**found[0], **found[1]} if isinstance(x, int)]
            none = [None] * len(packs)
            yield pa.record_batch(
                {
                    "_shard": pa.array([x % shards for x in gaps] + [i for i, _, _ in packs], pa.int32()),
                    "gap": pa.array(gaps + none, pa.int32()),
                    "n0": pa.array([found[0][x] for x in gaps] + none, pa.int64()),
                    "n1": pa.array([found[1][x] for x in gaps] + none, pa.int64()),
                    "words": pa.array([None] * len(gaps) + [x for _, x, _ in packs], pa.binary()),
                    "numbers": pa.array([None] * len(gaps) + [x for _, _, x in packs], pa.binary()),
                }
            )

    names = ["word", "gap", "before", "after", "n0", "n1"]

    def rows_of(**columns: pa.Array) -> list[pa.RecordBatch]:
        size, types = len(columns["n0"]), [pa.binary(), pa.int32(), *[pa.int64()] * 4]
        return pa.table([columns.get(k, pa.nulls(size, t)) for k, t in zip(names, types)], names=names).to_batches(10_000)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _together(batches, "_shard"):
            gaps = table.filter(table["gap"].is_valid()).group_by("gap").aggregate([("n0", "sum"), ("n1", "sum")])
            yield from rows_of(gap=gaps["gap"], n0=gaps["n0_sum"], n1=gaps["n1_sum"])
            named = table.filter(table["words"].is_valid())
            words = pa.chunked_array([pa.array(_expanded(x.as_buffer()).split(b" "), pa.binary()) for x in named["words"]], pa.binary())
            n0, n1 = _all_unpacked(named["numbers"], 2)
            words = pa.table({"word": words, "n0": n0, "n1": n1}).group_by("word").aggregate([("n0", "sum"), ("n1", "sum")])
            yield from rows_of(word=words["word"], after=pa.array(_Ids().of(words["word"].to_pylist())), n0=words["n0_sum"], n1=words["n1_sum"])
            before, after, n0, n1 = _all_unpacked(table.filter(table["words"].is_null())["numbers"], 4)
            pairs = _pair_ids(before, after)
            order = np.argsort(pairs)
            starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
            n0, n1 = (np.add.reduceat(n[order], starts) if len(starts) else n for n in (n0, n1))
            more = n0 + n1 > 1
            first = order[starts][more]
            yield from rows_of(before=pa.array(before[first]), after=pa.array(after[first]), n0=pa.array(n0[more]), n1=pa.array(n1[more]))

    rows = texts.mapInArrow(count, "_shard int, gap int, n0 long, n1 long, words binary, numbers binary")
    dealt = rows.repartition("_shard").sortWithinPartitions("_shard")
    return dealt.mapInArrow(add, "word binary, gap int, before long, after long, n0 long, n1 long")


def _counts(words: DataFrame) -> DataFrame:
    """(half, a, b, c, n): how often each trigram of classes occurs in the words of either half."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, _CLASSES**3), np.int64)
        for batch in small_batches(batches, "word"):
            named, gaps = batch.filter(batch["word"].is_valid()), batch.filter(batch["gap"].is_valid())
            words = named["word"].to_pylist()
            grams, sizes = _spelling(words) if words else np.empty(0, np.int64), np.array([len(w) + 2 for w in words], np.int64)
            for half in (0, 1):
                np.add.at(total[half], grams, np.repeat(named[f"n{half}"].to_numpy(), sizes))
                np.add.at(total[half], gaps["gap"].to_numpy(), gaps[f"n{half}"].to_numpy())
        seen = np.flatnonzero(total)
        half, a, b, c = np.unravel_index(seen, (2, *(_CLASSES,) * 3))
        columns = {k: pa.array(v, pa.int32()) for k, v in (("half", half), ("a", a), ("b", b), ("c", c))}
        yield pa.record_batch(columns | {"n": pa.array(total.ravel()[seen])})

    found = words.filter("before IS NULL").mapInArrow(count, "half int, a int, b int, c int, n long")
    return found.groupBy("half", "a", "b", "c").agg(F.sum("n").alias("n"))


def _amounts(found: list[int]) -> list[float]:
    """What modified Kneser-Ney takes from a count of one, two, and three or more, by how many counts are 1, 2, 3 and 4."""
    n = [max(1, x) for x in found]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]


def _smoothed(counts: np.ndarray, lower: np.ndarray | float) -> np.ndarray:
    """Probabilities of the last class after the others; each context leaves a share to the ``lower`` ones of shorter contexts."""
    taken = np.array([0.0, *_amounts([int(np.count_nonzero(counts == i)) for i in (1, 2, 3, 4)])])[np.minimum(counts, 3)]
    total = counts.sum(axis=-1, keepdims=True)
    share = np.where(total > 0, taken.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1.0)
    return (counts - taken) / np.maximum(total, 1) + share * lower


def _fitted(grams: pa.Table) -> pa.Table:
    """The model of one text by its counted trigrams: one row with model, logs (single precision) and average."""
    three = np.zeros((_CLASSES,) * 3, np.int64)
    np.add.at(three, tuple(grams[k].to_numpy() for k in "abc"), grams["n"].to_numpy())
    two = np.count_nonzero(three, axis=0)
    logs = np.log(_smoothed(three, _smoothed(two, _smoothed(np.count_nonzero(two, axis=0), 1 / _CLASSES))))
    average = float(-(three * logs).sum() / max(1, three.sum()))
    return pa.table({"model": grams["model"][:1], "logs": pa.array([logs.astype(np.float32).tobytes()], pa.binary()), "average": [average]})


def train(counts: DataFrame) -> list[tuple[np.ndarray, float]]:
    """Models of the first half, the second half and the whole of the counted text (half, a, b, c, n).

    A model holds the natural logarithm of the probability of each trigram's last class, by the
    trigram's number, and the average information per byte of its text.  One task fits a model, whose
    tables have a fixed size; without text, all classes are equally likely.
    """
    both = counts.withColumn("model", F.explode(F.array("half", F.lit(2))))
    fitted = both.groupBy("model").applyInArrow(_fitted, "model int, logs binary, average double").toArrow()
    found = {m.as_py(): (np.frombuffer(x.as_buffer(), np.float32), y.as_py()) for m, x, y in zip(*fitted.columns)}
    return [found.get(i) or (np.full(_CLASSES**3, -np.log(_CLASSES), np.float32), 0.0) for i in range(3)]


def _frequencies(rows: DataFrame, counts: list[str]) -> list[tuple[int, list[int]]]:
    """For each of the columns ``counts``: its sum, and how many rows have 1, 2, 3, 4, and more than 2."""
    tests = ("= 1", "= 2", "= 3", "= 4", "> 2")
    stats = [x for n in counts for x in (F.expr(f"coalesce(sum({n}), 0)"), *[F.expr(f"count_if({n} {t})") for t in tests])]
    found = list(rows.agg(*[x.alias(f"s{i}") for i, x in enumerate(stats)]).first())
    return [(found[i], found[i + 1 : i + 6]) for i in range(0, len(found), 6)]


def _weighted(counts: DataFrame, spelling: Broadcast) -> tuple[DataFrame, list[float]]:
    """(id, n, w0, w1, w2), and for each model the logarithm of the share that it leaves to spelling.

    A weight is what a word or a pair adds to the logarithm of a text's probability by spelling alone.
    That of a word has two parts: what knowing it adds, and the share that it leaves, as the word
    before, to pairs that trusted text does not have.  Pairs seen once count for how many words a word
    follows, but leave their whole share to single words, so only repeated pairs have weights.
    """
    pairs = counts.filter("before IS NOT NULL").selectExpr("before", "after", "n0", "n1", "n0 + n1 AS n2")
    words = counts.filter("word IS NOT NULL").selectExpr("after", "word", "n0", "n1", "n0 + n1 AS n2")
    taken = []
    for i, ((total, _), (kept, found)) in enumerate(zip(_frequencies(words, ["n0", "n1", "n2"]), _frequencies(pairs, ["n0", "n1", "n2"]))):
        # Each word of a text begins one pair, so the words that repeated pairs leave begin the others.
        amounts = [0.0, 1.0, *_amounts([found[0] + total - kept, *found[1:4]])[1:]]
        taken.append(F.element_at(F.array(*map(F.lit, amounts)), (F.least(f"n{i}", F.lit(3)) + 1).cast("int")))
    # A pair that occurs once gives its word a count of one; repeated pairs give less than their number.
    befores = pairs.groupBy(F.col("before").alias("after")).agg(*[F.sum(F.col(f"n{i}") - taken[i]).alias(f"left{i}") for i in range(3)])
    follows = pairs.groupBy("after").agg(*[F.sum(F.greatest(F.col(f"n{i}") - 1, F.lit(0))).alias(f"again{i}") for i in range(3)])
    sums = [x for i in range(3) for x in (f"n{i} - coalesce(again{i}, 0) AS c{i}", f"n{i} AS t{i}", f"n{i} - coalesce(left{i}, 0D) AS d{i}")]
    words = stored(words.join(follows, "after", "left").join(befores, "after", "left").selectExpr("after", "word", "n2 AS n", *sums), "known")
    totals, amounts, left = [], [], []
    for total, found in _frequencies(words, ["c0", "c1", "c2"]):
        totals.append(max(1, total))
        amounts.append(np.array([0.0, *_amounts(found[:4])]))
        left.append(float(amounts[-1][1:] @ [found[0], found[1], found[4]]) / total if total else 1.0)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "word"):
            if not len(batch):
                continue
            names = batch["word"].to_pylist()
            grams, starts = _spelling(names), np.cumsum([0, *[len(w) + 2 for w in names[:-1]]])
            columns = {"id": batch["after"], "n": batch["n"]}
            for model in range(3):
                n, total, kept = (batch[f"{x}{model}"].to_numpy() for x in "ctd")
                spelled = np.add.reduceat(spelling.value[model][grams].astype(np.float64), starts)
                own = (n - amounts[model][np.minimum(n, 3)]) / totals[model]
                known = np.log(np.maximum(own, 1e-300)) - np.log(left[model]) - spelled
                added = np.where(n > 0, np.logaddexp(0, known), 0.0)
                share = np.where(total > 0, np.log(np.maximum(kept, 1e-300) / np.maximum(total, 1)), 0.0)
                values = {"w": added + share, "p": added + spelled + np.log(left[model]), "d": kept}
                columns |= {f"{k}{model}": pa.array(x.astype(np.float32)) for k, x in values.items()}
            yield pa.record_batch(columns)

    schema = "id long, n long, " + ", ".join(f"w{i} float, p{i} float, d{i} float" for i in range(3))
    known = stored(words.mapInArrow(weigh, schema), "weights")
    first = known.select(F.col("id").alias("before"), "d0", "d1", "d2")
    second = known.select(F.col("id").alias("after"), "p0", "p1", "p2")
    own = [F.when(F.col(f"n{i}") > 0, (F.col(f"n{i}") - taken[i]) / F.col(f"d{i}")).alias(f"r{i}") for i in range(3)]
    shares = pairs.join(first, "before").select(F.expr(_PAIR_ID).alias("id"), "after", F.col("n2").alias("n"), *own)
    gains = [F.when(F.col(f"r{i}") > 0, F.log1p(F.col(f"r{i}") * F.exp(-F.col(f"p{i}")))).otherwise(0.0).cast("float").alias(f"w{i}") for i in range(3)]
    joined = shares.join(second, "after").select("id", "n", *gains)
    return known.select("id", "n", "w0", "w1", "w2").unionByName(stored(joined, "pairs")), np.log(left).tolist()


def _frequent(weighted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The most frequent rows of ``weighted``, up to ``_FREQUENT`` of them, and the others."""
    # Frequencies that differ by less than a hundredth may count as one, so there are a few thousand at most.
    level = F.floor(F.log2("n") * 64)
    least, held = 1 << 20, 0
    for row in sorted(weighted.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row[1]
        if held > _FREQUENT:
            break
        least = row[0]
    return weighted.filter(level >= least), weighted.filter(level < least)


def _shared_models(counts: DataFrame) -> tuple[Broadcast, float]:
    """The three models for all tasks, and the average information per byte of the whole text; the driver keeps no copy."""
    trained = train(counts)
    return counts.sparkSession.sparkContext.broadcast([model for model, _ in trained]), trained[2][1]


def _shared_weights(top: DataFrame) -> Broadcast:
    """The ids of ``top`` in order and their weights, a row for each model, for all tasks; the driver keeps no copy."""
    rows = top.select("id", "w0", "w1", "w2").toArrow().sort_by("id")
    # A last row without weight ends every search.
    ends = np.append(rows["id"].to_numpy(), np.iinfo(np.int64).max)
    weights = np.vstack([np.append(rows[x].to_numpy(), np.float32(0)) for x in ("w0", "w1", "w2")])
    return top.sparkSession.sparkContext.broadcast((ends, weights))


def _scored(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``docs`` without text, with text_key, perplexity, and unseen: the perplexity by the other half of the trusted documents."""
    spelling, average = _shared_models(stored(_counts(words), "counts"))
    weighted, left = _weighted(words, spelling)
    top, others = _frequent(weighted)
    frequent = _shared_weights(top)
    known = _known_ids(others)
    shards = _partitions(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, weights = frequent.value
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(small_batches(batches, "_text", _PACKED_TEXT), first):
            size, whole, unseen, rare, times, ids = [], [], [], [np.empty(0, np.int64)], [np.empty(0, np.int64)], _Ids()
            others = 1 - _half(batch["_id"])
            for other, text in zip(others.tolist(), _raw(batch["_text"])):
                words = _words(text)
                grams = _spelling(words) if words else np.empty(0, np.int64)
                after, alone = _gaps(words[1:])
                own = ids.of(words)
                found, often = np.unique(np.concatenate([own, _pair_ids(own, np.roll(own, -1))]), return_counts=True)
                at = np.searchsorted(places, found)
                held = places[at] == found
                for out, model in ((whole, 2), (unseen, other)):
                    table = spelling.value[model]
                    spelled = float(table[grams].sum(dtype=np.float64) + (table[after] - table[alone]).sum(dtype=np.float64))
                    out.append(spelled + len(words) * left[model] + float(weights[model, at[held]].astype(np.float64) @ often[held]))
                size.append(len(grams))
                more = np.flatnonzero(~held)
                more = more[known(found[more])]
                rare.append(found[more])
                times.append(often[more])
            rows = {"_size": pa.array(size, pa.int64()), "_whole": pa.array(whole, pa.float64()), "_unseen": pa.array(unseen, pa.float64())}
            rows |= {"_batch": pa.array(np.full(len(batch), number)), "_place": pa.array(np.arange(len(batch)))}
            rows |= {"_shard": pa.array((np.arange(len(batch)) % shards).astype(np.int32)), "_pack": pa.nulls(len(batch), pa.binary())}
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *rows.values()], names=names)
            found, often = np.concatenate(rare), np.concatenate(times)
            owner = np.repeat(np.arange(len(batch)), [len(x) for x in rare[1:]])
            packs = {i: _packed([found[at], often[at], np.diff(owner[at], prepend=0) * 2 + others[owner[at]]]) for i, at in _dealt(found % shards, shards)}
            asked = {"_batch": pa.array([number] * len(packs), pa.int64()), "_shard": pa.array(list(packs), pa.int32()), "_pack": pa.array(list(packs.values()), pa.binary())}
            yield _filled(asked, dict(zip(names, [x.type for x in (*batch.columns[:-2], *rows.values())])))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, *added = (batch[x].to_numpy() for x in ("id", "w0", "w1", "w2"))
            columns = [found, *map(_bits, added)]
            packs = {i: _packed([x[at] for x in columns]) for i, at in _dealt(found % shards, shards)}
            yield pa.record_batch({"_shard": pa.array(list(packs), pa.int32()), "_weights": pa.array(list(packs.values()), pa.binary())})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _together(batches, "_shard"):
            yield from table.filter(table["_size"].is_valid()).select(names[:-2] + ["_pack"]).to_batches()
            found, *added = _all_unpacked(table["_weights"], 4)
            if not len(found):
                continue
            order = np.argsort(found)
            found, added = found[order], np.vstack([_from_bits(x[order]) for x in added])
            asked = table.filter(table["_pack"].is_valid())
            sums = []
            for question in asked["_pack"]:
                ids, times, steps = _unpacked(question, 3)
                owner, at = np.cumsum(steps >> 1), np.minimum(np.searchsorted(found, ids), len(found) - 1)
                hit = found[at] == ids
                owner, other, times, at = owner[hit], steps[hit] & 1, times[hit], at[hit]
                places, place = np.unique(owner, return_inverse=True)
                whole, unseen = (np.bincount(place, added[model, at] * times, len(places)) for model in (2, other))
                sums.append(_packed([np.diff(places, prepend=0), _bits(whole), _bits(unseen)]))
            if sums:
                values = {"_batch": asked["_batch"].combine_chunks(), "_pack": pa.array(sums, pa.binary())}
                yield _filled(values, {k: table.schema.field(k).type for k in names[:-2] + ["_pack"]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _together(batches, "_batch"):
            rows = table.filter(table["_size"].is_valid())
            place = rows["_place"].to_numpy()
            sums = np.zeros((2, len(place)))
            for one in table["_pack"]:
                if one.is_valid:
                    steps, *more = _unpacked(one, 3)
                    sums[:, np.cumsum(steps)] += np.vstack([_from_bits(x) for x in more])
            for k, more in zip(("_whole", "_unseen"), sums):
                rows = rows.set_column(rows.column_names.index(k), k, pa.array(rows[k].to_numpy() + more[place]))
            yield from rows.select(names[:-4]).to_batches()

    kept = docs.drop("text", "text_key")
    added = {"_size": "long", "_whole": "double", "_unseen": "double"}
    names = [*kept.columns, "text_key", *added, "_batch", "_place", "_shard", "_pack"]
    source = docs.select(*kept.columns, _text_key().alias("text_key"), F.col("doc_id").cast("long").alias("_id"), F.col("text").alias("_text"))

    def schema(more: dict[str, str]) -> StructType:
        empty = source.drop("_id", "_text").withColumns({k: F.lit(None).cast(t) for k, t in (added | more).items()})
        return StructType([StructField(f.name, f.dataType) for f in empty.schema])

    numbered = {"_batch": "long", "_place": "long"}
    asked = source.mapInArrow(score, schema(numbered | {"_shard": "int", "_pack": "binary"}))
    packed = others.select("id", "w0", "w1", "w2").mapInArrow(pack, "_shard int, _weights binary")
    dealt = asked.unionByName(packed, allowMissingColumns=True).repartition("_shard").sortWithinPartitions("_shard")
    answers = dealt.mapInArrow(answer, schema(numbered | {"_pack": "binary"})).repartition("_batch").sortWithinPartitions("_batch")

    def perplexity(known: str) -> Column:
        return F.when(F.col("_size") > 0, F.exp((_PRIOR_BYTES * average - F.col(known)) / (F.col("_size") + _PRIOR_BYTES)))

    return answers.mapInArrow(add, schema({})).select(*kept.columns, "text_key", perplexity("_whole").alias("perplexity"), perplexity("_unseen").alias("unseen"))


def _text_key() -> Column:
    return F.xxhash64("text", F.lit(0), "lang")


def _judged(docs: DataFrame, labels: DataFrame, quantile: float) -> DataFrame:
    rows = docs.drop("perplexity", "perplexity_limit", "keep", "unseen")
    words = stored(vocabulary(trusted_documents(rows, labels)), "words")
    scored = stored(_scored(rows, words), "perplexities")
    good = labels.filter("quality = 1 AND coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    known = stored(scored.select("doc_id", "lang", "unseen").join(good, "doc_id", "left_semi"), "trusted")
    limits = known.groupBy("lang").agg(F.percentile_approx("unseen", quantile, 10_000).alias("perplexity_limit"))
    overall = known.agg(F.percentile_approx("unseen", quantile, 10_000)).first()[0]
    judged = left_join_small(scored.drop("unseen"), limits.filter("lang IS NOT NULL"), "lang", "limits")
    limit = F.coalesce("perplexity_limit", F.lit(overall).cast("double"))
    return judged.withColumn("perplexity_limit", limit).withColumn("keep", F.coalesce(F.col("perplexity") <= F.col("perplexity_limit"), F.lit(True)))


def judge_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.995) -> DataFrame:
    """``docs`` (doc_id, text, lang, ...) without text, with perplexity, perplexity_limit and keep.

    ``labels`` (doc_id, quality, toxic) name the trusted documents.  The limit is the ``quantile`` of
    their perplexities per language, each by a model of the half of them that it is not in; a language
    without trusted documents, or a null one, gets the quantile of all.  Texts without words and null
    texts have no perplexity and are kept, as is everything when no document is trusted.  Existing
    columns with the names of the new ones are replaced.
    """
    return _judged(docs, labels, quantile).drop("text_key")


def usual_documents(docs: DataFrame, labels: DataFrame, quantile: float = 0.995) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns.

    Only rows that a membership table cannot clear are shuffled with their texts.
    """
    verdicts = _judged(docs.select("doc_id", "lang", "text"), labels, quantile)
    rejected = stored(verdicts.filter("NOT keep").select("text_key").distinct(), "rejected")
    suspect = membership(rejected)
    keyed = docs.withColumn("_key", _text_key())

    def pick(wanted: bool) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(suspect(batch["_key"].to_numpy(zero_copy_only=False)) == wanted))

        return keyed.mapInArrow(rows, keyed.schema)

    return pick(False).unionByName(pick(True).join(rejected, F.col("_key") == F.col("text_key"), "left_anti")).drop("_key")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity, the limit of its language, and the verdict for every document."""
    docs = read_corpus(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    return judge_quality(docs, read_corpus(spark, sf_dir, "labels"))
