"""Chat formatting with loss masks that follow token offsets.

A conversation is rendered whole, encoded once with the character offsets of its tokens, and the
sorted spans of the texts to learn from are laid over the token spans by binary search.

A turn reads ``<|im_start|>role<|im_sep|>text<|im_end|>``.  The three marks are tokens of their own, so
no token crosses the edge of a text.  Within roles and texts each ``<|`` gets a backslash in the middle,
and where backslashes already stand there one more, so that no text can end its turn.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_OPEN, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.S)


def escape(text: str) -> str:
    return _OPEN.sub(lambda m: f"<\\{m[1]}|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: f"<{m[1]}|", text)


def render(turns: list[tuple[str, str]], learned: frozenset[str]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of the texts of ``learned`` roles."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        if role in learned and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens, given by sorted offsets, lie in one of the sorted ``spans``."""
    change = np.zeros(len(starts) + 1, np.int64)
    if spans:
        span_starts, span_ends = np.array(spans).T
        np.add.at(change, np.searchsorted(starts, span_starts, "left"), 1)
        np.add.at(change, np.searchsorted(ends, span_ends, "right"), -1)
    return np.cumsum(change[:-1]) > 0


_WORKER: dict = {}


def _tokenizer(name: str):
    if name not in _WORKER:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, processors

        found = Tokenizer.from_file(SparkFiles.get(name))
        found.add_special_tokens([START, SEPARATOR, END])
        found.post_processor = processors.ByteLevel(trim_offsets=False)
        _WORKER[name] = found
    return _WORKER[name]


def format_conversations(turns: DataFrame, tokenizer_path: str, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id; formatted; token_ids; loss, whether each token counts for the loss; and starts and
    ends, each token's place in formatted, in code points.  Turns come by turn, null first, then role
    and text; repeated rows stay.  A null role or text is empty.  Rows with a null conv_id are one
    conversation.  Marks of a turn do not count for the loss.  Other columns are ignored.  A
    conversation is one row of the result and must fit into one.
    """
    turns.sparkSession.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rstrip("/").rsplit("/", 1)[-1]
    roles = frozenset(learned)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(name)
        for batch in batches:
            made = [render([(x["role"] or "", x["text"] or "") for x in turns], roles) for turns in batch["turns"].to_pylist()]
            for at in range(0, len(made), 500):
                some = made[at : at + 500]
                ids, masks, starts, ends = [], [], [], []
                for found, (_, spans) in zip(tokenizer.encode_batch([x for x, _ in some], add_special_tokens=False), some):
                    offsets = np.array(found.offsets, np.int32).reshape(-1, 2)
                    ids.append(np.array(found.ids, np.int32))
                    starts.append(offsets[:, 0])
                    ends.append(offsets[:, 1])
                    masks.append(mask(offsets[:, 0], offsets[:, 1], spans))
                lists = lambda x: pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, x)]), pa.int32()), pa.array(np.concatenate(x)))
                yield pa.record_batch(
                    {
                        "conv_id": batch["conv_id"].slice(at, len(some)),
                        "formatted": pa.array([x for x, _ in some], pa.string()),
                        "token_ids": lists(ids),
                        "loss": lists(masks),
                        "starts": lists(starts),
                        "ends": lists(ends),
                    }
                )

    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return whole.mapInArrow(encode, "conv_id long, formatted string, token_ids array<int>, loss array<boolean>, starts array<int>, ends array<int>")


def loss_text(formatted: str, loss: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> str:
    """The text under the loss mask, run by run, without escapes."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], loss, [False]]).astype(np.int8)))
    return "".join(unescape(formatted[starts[a] : ends[b - 1]]) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()))


def conversation_digests(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read back from formatted conversations."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode("utf-8")).hexdigest()
        for batch in batches:
            texts = batch["formatted"].to_pylist()
            turns = [parse(x) for x in texts]
            values = lambda x: x.values.to_numpy(zero_copy_only=False)
            learned = [loss_text(x, *map(values, row)) for x, *row in zip(texts, batch["loss"], batch["starts"], batch["ends"])]
            yield pa.record_batch(
                {
                    "conv_id": batch["conv_id"],
                    "n_turns": pa.array([len(x) for x in turns], pa.int64()),
                    "turns_sha256": pa.array([digest("".join(f"{role}\n{text}\n" for role, text in x)) for x in turns]),
                    "loss_chars": pa.array([len(x) for x in learned], pa.int64()),
                    "loss_sha256": pa.array([digest(x) for x in learned]),
                    "formatted_chars": pa.array([len(x) for x in texts], pa.int64()),
                }
            )

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_conversations(turns, tokenizer_path).mapInArrow(read, schema)
