"""Byte-level BPE encoding and decoding with the ranks of a public tokenizer.

All new pre-tokens of a batch lie behind one another in one linked list of parts, with a barrier
after each.  Each pair that can merge waits in the bucket of its rank, and a two-level bitmap of the
filled buckets gives the lowest rank by finding its first set bit.  A bucket's merges happen
together; entries whose parts have changed since are skipped.  The work grows with the number of
merges, also in a pre-token of millions of bytes.

Texts are cut before each space that a visible character follows, where the split pattern always
ends a pre-token; a worker keeps the ids of these short pieces for reuse.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.arrow import small_batches
from lendwatch.llm.tables import read_corpus

#: The public pattern that splits texts into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BLOCK = 10
#: Characters of pieces that a worker keeps the ids of.
_MOST_HELD = 2_500_000
#: A space after which no visible character follows.
_GAP = re.compile(r" (?:\s|$)")


def read_ranks(lines: Iterator[bytes]) -> dict[bytes, int]:
    """Ranks by token bytes from lines of base64 text and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """Positions by rank, lowest rank first; a two-level bitmap tells which ranks have any."""

    def __init__(self) -> None:
        self.top = 0
        self.blocks: dict[int, int] = {}
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Put each position into the bucket of its rank."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for at, stop in zip(cuts[:-1], cuts[1:]):
            rank = int(ranks[at])
            bucket = self.buckets.get(rank)
            if bucket is not None:
                bucket.append(positions[at:stop])
                continue
            self.buckets[rank] = [positions[at:stop]]
            block = rank >> _BLOCK
            self.blocks[block] = self.blocks.get(block, 0) | 1 << (rank & (1 << _BLOCK) - 1)
            self.top |= 1 << block

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank with its positions, which leave the queue."""
        block = (self.top & -self.top).bit_length() - 1
        bits = self.blocks[block]
        low = bits & -bits
        self.blocks[block] = bits ^ low
        if bits == low:
            self.top ^= 1 << block
        rank = block << _BLOCK | low.bit_length() - 1
        bucket = self.buckets.pop(rank)
        return rank, np.concatenate(bucket) if len(bucket) > 1 else bucket[0]


class _Known(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class ByteBpe:
    """Encodes texts; keeps the ids of the pieces that it has seen."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.split = regex.compile(pattern)
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = sorted(
            (left << 32 | right, rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None
        )
        self.pairs = np.array([x[0] for x in pairs] + [2**63 - 1], np.int64)
        self.merged = np.array([x[1] for x in pairs] + [-1], np.int64)
        whole = list(ranks)
        sizes = self.merge(b"".join(whole), np.array([len(x) for x in whole]))[1]
        self.unmerged = {whole[i] for i in np.flatnonzero(sizes > 1)}  # tokens that merges do not lead to
        self._forget()

    def _forget(self) -> None:
        self.known, self.held = _Known(), 0
        self.ids, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, which is also its merged id; -1 for pairs that do not merge."""
        key = left << 32 | right
        at = np.searchsorted(self.pairs, key)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.merged[at], -1)

    def merge(self, data: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pre-tokens that lie behind one another in ``data``, and each one's number of ids.

        A pre-token's leftmost pair of lowest rank merges until no pair has a rank.
        """
        # A barrier, of id -1, stands before the first pre-token and after each.
        barriers = np.concatenate([[0], np.cumsum(lengths + 1)])
        n = int(barriers[-1]) + 1
        inside = np.ones(n, bool)
        inside[barriers] = False
        part = np.full(n, -1, np.int64)
        part[inside] = self.bytes[np.frombuffer(data, np.uint8)]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[-1], before[0] = n - 1, 0
        waits = self._rank(part, part[after])  # by position: the rank of the pair that begins there
        queue = RankQueue()
        first = np.flatnonzero(waits >= 0)
        if len(first):
            queue.push(waits[first], first)
        while queue.top:
            rank, at = queue.pop()
            at = at[waits[at] == rank]
            if not len(at):
                continue
            if len(at) > 1:
                at = self._apart(np.sort(at), after, part, before, rank, barriers, queue)
            gone = after[at]
            part[at] = rank
            after[at] = after[gone]
            before[after[at]] = at
            part[gone] = -2
            waits[gone] = -1
            changed = np.concatenate([at, before[at]])
            waits[changed] = new = self._rank(part[changed], part[after[changed]])
            ready = new >= 0
            if ready.any():
                queue.push(new[ready], changed[ready])
        left = part >= 0
        return part[left].astype(np.int32), np.add.reduceat(left, barriers[:-1], dtype=np.int64) if len(lengths) else lengths

    def _apart(self, at, after, part, before, rank, barriers, queue) -> np.ndarray:
        """Those of the sorted positions that merge now; the others go back or lose a part to a neighbour."""
        at = at[np.concatenate([[True], at[1:] != at[:-1]])]
        touch = np.concatenate([[False], after[at[:-1]] == at[1:]])
        if touch.any():  # in a run like aaaa every other pair merges, from its left end
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(touch, 0, place))) % 2 == 0]
        merged = np.full(len(at), rank)
        left, right = self._rank(part[before[at]], merged), self._rank(merged, part[after[after[at]]])
        lower = ((left >= 0) & (left < rank)) | ((right >= 0) & (right < rank))
        if lower.any():  # that lower pair comes before any further merge of its pre-token
            token = np.searchsorted(barriers, at)
            held = np.isin(token, token[lower]) & np.concatenate([[False], token[1:] == token[:-1]])
            if held.any():
                queue.push(np.full(held.sum(), rank), at[held])
            at = at[~held]
        return at

    def _learn(self, words: list[str]) -> None:
        """Find and keep the ids of newly numbered words.

        A word stands for itself behind a space; one that begins with a space is the head of a text,
        without that space.
        """
        heads = [x[1:] for x in words if x[:1] == " "]
        spaced = "".join([" " + x for x in words if x[:1] != " "])
        tokens = self.split.findall(spaced)
        tokens += [token for head in heads for token in self.split.findall(head)]
        text = spaced + "".join(heads)
        data = text.encode("utf-8")
        chars = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)  # where each character begins
        chars = np.append(chars, len(data))
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))])
        ids, sizes = self.merge(data, np.diff(chars[ends]))
        if self.unmerged:
            ids, sizes = self._whole(tokens, ids, sizes)
        # Pieces begin at known characters; where these begin, a token begins.
        is_head = np.fromiter((x[:1] == " " for x in words), bool, len(words))
        length = np.fromiter(map(len, words), np.int64, len(words)) + np.where(is_head, -1, 1)
        order = np.argsort(is_head, kind="stable")
        stops = np.cumsum(length[order])
        at = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(ends, np.concatenate([[0], stops]))]
        starts, counts = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        starts[order], counts[order] = at[:-1] + len(self.ids), np.diff(at)
        self.ids = np.concatenate([self.ids, ids])
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, counts])
        self.held += len(text)

    def _whole(self, tokens: list[str], ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A pre-token that is a token of the vocabulary has its id, also where merges do not lead to it."""
        odd = {x for x in self.unmerged if len(x) < 64}
        found = [i for i in np.flatnonzero(sizes > 1).tolist() if tokens[i].encode("utf-8") in odd]
        ends = np.cumsum(sizes)
        keep = np.ones(len(ids), bool)
        for i in found:
            ids[ends[i] - 1] = self.ranks[tokens[i].encode("utf-8")]
            keep[ends[i] - sizes[i] : ends[i] - 1] = False
        sizes[found] = 1
        return ids[keep], sizes

    @staticmethod
    def _words(text: str) -> list[str]:
        """``text`` cut at each space that a visible character follows; the head keeps a space before it."""
        out: list[list[str]] = []
        for word in text.split(" "):
            if not out or word and not word[0].isspace():
                out.append([word])
            else:
                out[-1].append(word)
        return [" " + " ".join(out[0]), *(" ".join(x) for x in out[1:])]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` behind one another, and the number of ids of each."""
        if self.held > _MOST_HELD:
            self._forget()
        known, numbers = self.known, []
        before = len(known)
        for text in texts:
            words = self._words(text) if _GAP.search(text) else (" " + text).split(" ")[1:]
            if words[0][:1] != " ":
                words[0] = " " + words[0]
            numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        if len(known) > before:
            self._learn(list(islice(known, before, None)))
        words = np.concatenate([np.empty(0, np.int64), *numbers])
        sizes = self.sizes[words]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[words] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum([len(x) for x in numbers], dtype=np.int64)])])


_WORKER: dict[str, ByteBpe] = {}


def _bpe(name: str) -> ByteBpe:
    """This worker's encoder for a rank file that Spark has sent to the executors."""
    if name not in _WORKER:
        with open(SparkFiles.get(name), "rb") as lines:
            _WORKER[name] = ByteBpe(read_ranks(lines))
    return _WORKER[name]


def _sent(spark: SparkSession, ranks_path: str) -> str:
    spark.sparkContext.addFile(ranks_path)
    return ranks_path.rstrip("/").rsplit("/", 1)[-1]


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the column ``ids``: the array of token ids of each whole ``text``.

    A null or empty text has no tokens.  Strings that look like special tokens are ordinary text.
    An existing column named ``ids`` is replaced.
    """
    name = _sent(docs.sparkSession, ranks_path)
    kept = docs.drop(ids)
    names = [*kept.columns, ids]
    kept_columns = len(kept.columns)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(name)
        for batch in small_batches(batches, kept_columns, 3 << 19):
            texts = batch.column(batch.num_columns - 1)
            found, sizes = bpe.encode([x or "" for x in texts.to_pylist()])
            ends = np.concatenate([[0], np.cumsum(sizes)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=names)

    schema = kept.withColumn(ids, F.array(F.lit(0))).schema
    return kept.select("*", F.col(text).alias("_text")).mapInArrow(encode, schema)


def decode_ids(tokens: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``tokens`` with the column ``decoded``: the bytes that each row's ``ids`` stand for.

    Null and empty arrays give no bytes; an id outside the vocabulary is an error.  An existing
    column named ``decoded`` is replaced.
    """
    name = _sent(tokens.sparkSession, ranks_path)
    kept = tokens.drop(decoded)
    names = [*kept.columns, decoded]
    kept_columns = len(kept.columns)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _bpe(name).ranks
        by_id = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        vocabulary = pa.array(by_id, pa.large_binary())
        for batch in small_batches(batches, kept_columns, 1 << 19):
            lists = batch.column(batch.num_columns - 1)
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            _, token_ends, data = vocabulary.take(lists.flatten()).buffers()
            at = np.frombuffer(token_ends, np.int64)[ends] if ends[-1] else ends
            joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(at.astype(np.int64)), data or pa.py_buffer(b"")])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], joined.cast(pa.binary())], names=names)

    schema = kept.withColumn(decoded, F.lit(b"")).schema
    return kept.select("*", F.col(ids).alias("_ids")).mapInArrow(decode, schema)


def token_digests(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and digests of ids and bytes.

    ``ranks_path`` defaults to the multilingual ranks in the folder TOKENIZER_DIR.
    """
    path = ranks_path or default_ranks()
    docs = read_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, path).drop("text")
    listed = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return decode_ids(encoded, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_ranks() -> str:
    """The multilingual rank file of the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
