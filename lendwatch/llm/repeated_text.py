"""Removing long passages that occur more than once in a corpus, by a sparse suffix array of all texts.

A text of n bytes has n suffixes, most of which say nothing new.  So only suffixes at marks are sorted.
What follows a position decides whether it is a mark, so two equal passages have the same marks, and every
passage of the length sought has one within its first part.

1. The first bytes after each mark are hashed.  Marks whose hash occurs once are done with.
2. Tasks sort the suffixes of the others into runs.  Within a run each suffix is front coded: it names how
   many bytes it shares with the one before, and holds only the rest.
3. Runs are exchanged by hash and merged with a loser tree.  It knows how much each head shares with the
   last suffix that it gave out, and compares only what lies beyond.
4. In merged order, suffixes that share any number of bytes are neighbours.  Those that also have equal
   bytes before their marks belong to passages that repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.arrow import small_batches
from lendwatch.llm.shingles import mix
from lendwatch.llm.tables import read_corpus, stored

#: Bytes that decide whether a position is a mark.
_GRAM = 16
#: Bits of their hash that must be 0: one position in 64 is a mark, or one in 8 where there is none for long.
_RARE, _COMMON = 6, 3
#: Bytes after a mark that are hashed to find those that may repeat.
_SEED = 48
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(400).integers(1, 1 << 63, 256, dtype=np.uint64)
_SMALL_VALUES = _VALUES.astype(np.uint32)
#: Bits that hold how far before a mark its nearest passage begins, and its farthest, below the mark's place.
_REACH_BITS = 16
_REACH = (1 << _REACH_BITS) - 1
#: Suffixes that a task sorts into one run, and those that one merge takes on average.
_RUN_SUFFIXES, _MERGE_SUFFIXES = 100_000, 50_000


# ---------------------------------------------------------------- marks
def _rolled(data: np.ndarray, width: int) -> np.ndarray:
    """A 32-bit hash of the ``width`` (a power of two) bytes from each position."""
    out, step = _SMALL_VALUES[data], 1
    while step < width:
        out = out[:-step] + out[step:] * np.uint32(pow(_BASE, step, 1 << 32))
        step *= 2
    return (out ^ (out >> np.uint32(15))) * np.uint32(0x2C1B3C6D)


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All whole numbers from first to last of each pair."""
    sizes = np.maximum(last - first + 1, 0)
    return np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)


def _hits(data: np.ndarray, bits: int) -> np.ndarray:
    """Positions whose hash begins with so many zero bits."""
    found = []
    for at in range(0, len(data) - _GRAM + 1, 1 << 20):
        piece = _rolled(data[at : at + (1 << 20) + _GRAM - 1], _GRAM)
        found.append(np.flatnonzero(piece < np.uint32(1 << (32 - bits))) + at)
    return np.concatenate(found)


def marks(data: np.ndarray, length: int) -> np.ndarray:
    """The marks of a text: place, and how far before it the nearest and the farthest passage of ``length`` begin that it stands for.

    A passage belongs to the first rare mark in it that leaves room for the seed, else to the first common
    one.  Where there is neither, as when one letter fills a text, its beginning is a mark of its own.
    """
    reach, last = length - _SEED, len(data) - length
    if last < 0:
        return np.empty(0, np.int64)
    usual = _hits(data, _RARE)
    before = np.concatenate([[-1], usual])
    after = np.concatenate([usual, [len(data) + length]])
    own = _ranges(before + 1, np.minimum(after - reach - 1, last))
    farthest = np.minimum(usual - before[:-1] - 1, reach)
    nearest = np.maximum(usual - last, 0)
    some = nearest <= farthest
    out = [(usual[some] << 2 * _REACH_BITS) + (farthest[some] << _REACH_BITS) + nearest[some]]
    if len(own):
        common = np.append(_hits(data, _COMMON), len(data) + length)
        place = common[np.searchsorted(common, own)]
        place = np.where(place - own > reach, own, place)
        heads = np.flatnonzero(np.diff(place, prepend=-1))
        tails = np.append(heads[1:], len(own)) - 1
        out.append((place[heads] << 2 * _REACH_BITS) + ((place - own)[heads] << _REACH_BITS) + (place - own)[tails])
    return np.concatenate(out)


def _seeds(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    out = np.zeros(len(places), np.uint64)
    for i in range(_SEED):
        out = out * np.uint64(_BASE) + _VALUES[data[places + i]]
    return mix(out)


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)


def _packed(data: bytes | pa.Buffer) -> bytes:
    """``data`` as it travels between tasks: compressed, behind its size."""
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd", asbytes=True)


# ---------------------------------------------------------------- sorted runs
def _shared(a: bytes, b: bytes, known: int) -> int:
    """How many bytes two strings share from their beginning, of which ``known`` are known."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (differ.bit_length() + 7) // 8


def front_coded(suffixes: list[bytes]) -> tuple[list[int], bytes]:
    """For ascending suffixes, the bytes that each shares with the one before, and the rest of all of them."""
    shared, rest, last = [], [], b""
    for suffix in suffixes:
        known = _shared(last, suffix, 0)
        shared.append(known)
        rest.append(suffix[known:])
        last = suffix
    return shared, b"".join(rest)


def _decoded(shared: np.ndarray, sizes: np.ndarray, rest: bytes) -> Iterator[tuple[bytes, int]]:
    last, at = b"", 0
    for known, size in zip(shared.tolist(), sizes.tolist()):
        end = at + size - known
        last = last[:known] + rest[at:end]
        at = end
        yield last, known


def merged(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, int]]:
    """(run, shared) of all suffixes of the sorted runs in ascending order.

    shared is what a suffix has in common with the one given out before it.  Each inner node of the tree
    keeps the loser of its match.  Both sides of a match know what they share with the last suffix given
    out: the one that shares more comes first, and only if they share equally much are the bytes beyond
    compared.  What is found then is what the loser shares with the winner.
    """
    width = 1
    while width < len(runs):
        width *= 2
    heads: list[bytes | None] = [None] * width
    known = [-1] * width  # a run that has ended shares nothing and loses

    def advance(run: int) -> None:
        heads[run], known[run] = next(runs[run], (None, -1)) if run < len(runs) else (None, -1)

    def first_wins(a: int, b: int) -> bool:
        if known[a] != known[b]:
            return known[a] > known[b]
        if heads[a] is None:
            return True
        x, y = heads[a], heads[b]
        both = _shared(x, y, known[a])
        wins = both == len(x) or (both < len(y) and x[both] < y[both])
        known[b if wins else a] = both
        return wins

    losers, winners = [0] * width, [0] * width + list(range(width))
    for run in range(width):
        advance(run)
    for node in range(width - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if first_wins(a, b) else (b, a)
    best = winners[1]
    while heads[best] is not None:
        yield best, known[best]
        advance(best)
        node = (best + width) // 2
        while node:
            if not first_wins(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


# ---------------------------------------------------------------- passages that repeat
def repeated(shared: np.ndarray, lefts: list[bytes], nearest: np.ndarray, farthest: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(suffix, offset) of each passage that repeats: it begins offset bytes before the suffix.

    The suffixes are in ascending order; shared is what each has in common with the one before, and lefts
    are the ``farthest`` bytes before them.  Two passages with the same offset are equal if their suffixes
    share the rest of the length and the bytes before them are equal.

    Suffixes that agree in all of these bytes repeat at every offset.  Of each such kind only one goes on, for
    the others to be compared with.
    """
    ends = np.cumsum(farthest)
    before = np.frombuffer(b"".join(lefts), np.uint8)
    whole = np.array([hash(x) for x in lefts], np.int64).view(np.uint64)
    kind = mix(whole + np.cumsum(shared < length).astype(np.uint64) * np.uint64(_BASE)) + farthest.astype(np.uint64)
    _, live, which, times = np.unique(kind, return_index=True, return_inverse=True, return_counts=True)
    same = np.flatnonzero(times[which] > 1)
    settled = np.zeros(len(shared), bool)
    settled[same] = True
    found = [(np.repeat(same, np.maximum(farthest[same] - nearest[same] + 1, 0)), _ranges(nearest[same], farthest[same]))]
    left = np.zeros(len(shared), np.uint64)

    def alike(rows: np.ndarray, common: int) -> np.ndarray:
        """Which rows share ``common`` bytes after the mark, and all that were read before it, with another."""
        keys = mix(left[rows] + np.cumsum(shared < common).astype(np.uint64)[rows] * np.uint64(_BASE))
        order = np.argsort(keys)
        equal = keys[order[1:]] == keys[order[:-1]]
        out = np.zeros(len(rows), bool)
        out[order[1:]] = equal
        out[order[:-1]] |= equal
        return out

    for offset in range(length - _SEED + 1):
        rows = live[nearest[live] <= offset]
        rows = rows[alike(rows, length - offset) & ~settled[rows]]
        found.append((rows, np.full(len(rows), offset)))
        live = live[farthest[live] > offset]
        if not len(live):
            break
        left[live] = mix(left[live] + _VALUES[before[ends[live] - 1 - offset]])
        if offset & (offset + 1) == 0:  # now and then, leave out those that nothing can equal any more
            live = live[alike(live, _SEED)]
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _spans(key: np.ndarray, place: np.ndarray, row: np.ndarray, offset: np.ndarray, length: int) -> pa.RecordBatch:
    """(key, first, last): the bytes that passages with successive offsets cover."""
    order = np.lexsort((offset, row))
    row, offset = row[order], offset[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(row))[: len(heads)] - 1
    at = place[row[heads]]
    return pa.record_batch({"key": pa.array(key[row[heads]]), "first": pa.array(at - offset[tails]), "last": pa.array(at - offset[heads] + length)})


_RUN = "part int, shared binary, sizes binary, rest binary, key binary, place binary, nearest binary, farthest binary, lefts binary"


def _sorted_runs(parts: int, length: int):
    """Turns (key, packed, places) into front-coded runs of the suffixes at these places, one for each part that a merge takes."""

    def run(found: list[tuple]) -> pa.RecordBatch:
        pieces: dict[int, list[tuple]] = {}
        for entry in sorted(found, key=lambda e: e[1]):
            pieces.setdefault(entry[0], []).append(entry)
        rows = []
        for part, own in pieces.items():
            _, suffixes, lefts, *numbers = zip(*own)
            shared, rest = front_coded(suffixes)
            arrays = [np.array(x, np.int64).tobytes() for x in numbers]
            small = [np.array(x, np.int32).tobytes() for x in (shared, [len(s) for s in suffixes])]
            rows.append((part, *map(_packed, (*small, rest, *arrays, b"".join(lefts)))))
        names = [x.split() for x in _RUN.split(", ")]
        return pa.record_batch({c: pa.array([r[i] for r in rows], pa.int32() if kind == "int" else pa.binary()) for i, (c, kind) in enumerate(names)})

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for batch in small_batches(batches, "packed"):
            batch = batch.filter(batch["places"].is_valid())
            for key, packed, places in zip(batch["key"].to_pylist(), batch["packed"].to_pylist(), batch["places"]):
                raw, places = _unpacked(packed), places.values.to_numpy()
                place, farthest, nearest = places >> 2 * _REACH_BITS, places >> _REACH_BITS & _REACH, places & _REACH
                part = (_seeds(np.frombuffer(raw, np.uint8), place) % np.uint64(parts)).tolist()
                for p, x, near, far in zip(part, place.tolist(), nearest.tolist(), farthest.tolist()):
                    found.append((p, raw[x : x + length], raw[x - far : x], key, x, near, far))
                    if len(found) == _RUN_SUFFIXES:
                        yield run(found)
                        found = []
        yield run(found)

    return sort


def _merge(length: int):
    def merge(table: pa.Table) -> pa.Table:
        columns = {c: [_unpacked(x.as_py()) for x in table[c]] for c in table.column_names if c != "part"}
        whole = {c: np.concatenate([np.frombuffer(x, np.int64) for x in columns[c]]) for c in ("key", "place", "nearest", "farthest")}
        small = {c: [np.frombuffer(x, np.int32) for x in columns[c]] for c in ("shared", "sizes")}
        runs = [_decoded(*x) for x in zip(small["shared"], small["sizes"], columns["rest"])]
        next_row = np.cumsum([0, *(len(x) for x in small["shared"])])[:-1].tolist()
        order, shared = [], []
        for run, known in merged(runs):
            order.append(next_row[run])
            shared.append(known)
            next_row[run] += 1
        before, ends = b"".join(columns["lefts"]), np.cumsum(whole["farthest"])
        rows = np.array(order, np.int64)
        lefts = [before[a:b] for a, b in zip((ends - whole["farthest"])[rows].tolist(), ends[rows].tolist())]
        found = repeated(np.array(shared), lefts, whole["nearest"][rows], whole["farthest"][rows], length)
        return pa.Table.from_batches([_spans(whole["key"][rows], whole["place"][rows], *found, length)])

    return merge


def _frequent_marks(docs: DataFrame, length: int) -> DataFrame:
    """(key, places): the marks of ``docs`` (key, text) whose seeds occur more than once, each with its reach.

    Marks are dealt and sorted by seed, so those to keep have a neighbour with the same seed.  Of a seed that
    a batch of texts holds several times, one mark tells the others elsewhere; the rest are kept already and
    are dealt at random, so a very common passage does not fill one task.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            seeds, keys, places = [np.empty(0, np.uint64)], [], [np.empty(0, np.int64)]
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                data = _bytes(text)
                found = marks(data, length)
                seeds.append(_seeds(data, found >> 2 * _REACH_BITS))
                keys.append(np.full(len(found), key))
                places.append(found)
            seed, key, place = np.concatenate(seeds), np.concatenate([np.empty(0, np.int64), *keys]), np.concatenate(places)
            order = np.argsort(seed, kind="stable")
            again = np.zeros(len(seed), bool)
            again[order[1:]] = seed[order[1:]] == seed[order[:-1]]
            seed[again] = mix(key[again].view(np.uint64) + place[again].view(np.uint64))
            yield pa.record_batch([pa.array(x) for x in (seed.view(np.int64), key, place, again)], ["seed", "key", "place", "kept"])
            # The one that tells the others is kept as well.
            first = order[:-1][again[order[1:]] & ~again[order[:-1]]]
            spread = mix(key[first].view(np.uint64) + place[first].view(np.uint64)).view(np.int64)
            yield pa.record_batch([pa.array(x) for x in (spread, key[first], place[first], np.ones(len(first), bool))], ["seed", "key", "place", "kept"])

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row before this batch, until its right neighbour is known
        for batch in batches:
            if not len(batch):
                continue
            rows = batch if last is None else pa.concat_batches([last, batch])
            seed = rows["seed"].to_numpy()
            equal = seed[1:] == seed[:-1]
            keep = np.array(rows["kept"].to_numpy(zero_copy_only=False))
            keep[1:] |= equal
            keep[:-1] |= equal
            yield rows.select(["key", "place"]).slice(0, len(rows) - 1).filter(pa.array(keep[:-1]))
            last = pa.record_batch([*[rows[c].slice(len(rows) - 1) for c in ("seed", "key", "place")], pa.array(keep[-1:])], ["seed", "key", "place", "kept"])
        if last is not None:
            yield last.select(["key", "place"]).filter(last["kept"])

    found = docs.mapInArrow(scan, "seed long, key long, place long, kept boolean").repartition("seed").sortWithinPartitions("seed")
    return found.mapInArrow(frequent, "key long, place long").groupBy("key").agg(F.collect_set("place").alias("places"))


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, the text without its repeated bytes, and what was removed from each row of ``docs`` (doc_id, text).

    Texts are UTF-8 bytes.  Every byte goes that lies in a string of ``length`` (64 to 65,535) bytes which also
    begins at another place, in the same text or another; places are judged on the input, so all copies go.
    Passages are compared within texts only.  Rows that repeat others lose all such strings like any copies.
    A null text is empty, a null doc_id stays, other columns are ignored, and no rows give none.

    Returns doc_id, n_bytes, n_removed, n_spans (unbroken removed stretches) and kept (binary).  One merge
    holds all suffixes whose first bytes are equal, so a passage that very many texts share costs about
    half a kilobyte for each of them in one task.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("key"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            packed = pa.array([_packed(x.as_buffer() if x.is_valid else b"") for x in batch["text"]], pa.binary())
            yield pa.record_batch([batch["doc_id"], batch["key"], packed], ["doc_id", "key", "packed"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "packed"):
            rows = [_without(_unpacked(x), spans or []) for x, spans in zip(batch["packed"].to_pylist(), batch["spans"].to_pylist())]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = stored(_frequent_marks(keyed.select("key", "text"), length), "marks")
    count = marked.agg(F.sum(F.size("places"))).first()[0] or 0
    # Both joins take the same columns of the texts by the same key, so the texts are shuffled once.
    texts = keyed.mapInArrow(pack, "doc_id long, key long, packed binary")
    runs = texts.join(marked, "key", "left").mapInArrow(_sorted_runs(-(-count // _MERGE_SUFFIXES) or 1, length), _RUN)
    found = runs.groupBy("part").applyInArrow(_merge(length), "key long, first long, last long")
    spans = found.groupBy("key").agg(F.sort_array(F.collect_set(F.expr("shiftleft(first, 32) + last"))).alias("spans"))
    return texts.join(spans, "key", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _without(raw: bytes, spans: list[int]) -> tuple[int, int, int, bytes]:
    """Size, removed bytes, removed stretches and rest of a text; a span holds its first byte in the high and its end in the low half."""
    kept, at, removed, count = [], 0, 0, 0
    for span in spans:
        first, last = span >> 32, span & 0xFFFFFFFF
        if first > at or not count:
            kept.append(raw[at:first])
            count, at = count + 1, first
        removed += max(last - at, 0)
        at = max(at, last)
    return len(raw), removed, count, b"".join([*kept, raw[at:]])


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses to passages of 400 bytes that repeat, and the digest of what stays."""
    rest = without_repeats(read_corpus(spark, sf_dir, "documents"))
    return rest.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
