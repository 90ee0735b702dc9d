"""Fixed-size tables of hashed counts over a whole DataFrame.

Every task counts its rows' keys in an array of ``2**bits`` counters.  The arrays are cut into
pieces that are added up per piece, so no task and not the driver holds more than the one table,
whose size depends on ``bits`` alone and is therefore safe to broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendwatch.llm.arrow import small_batches
from lendwatch.llm.shingles import mix

_PIECE_BITS = 14


def _packed(counts: np.ndarray) -> bytes:
    """16-bit counts, compressed: all low bytes, then all high bytes, which are mostly zero."""
    return zlib.compress(counts.astype("<u2").view(np.uint8).reshape(-1, 2).T.tobytes(), 1)


def _unpacked(raw: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(raw), np.uint8).reshape(2, -1).T.copy().view("<u2").ravel()


def hashed_counts(df: DataFrame, keys: Callable[[pa.RecordBatch], np.ndarray], bits: int, text: str | None = None) -> np.ndarray:
    """Counts of the low ``bits`` bits of ``keys(batch)`` over all rows, as 16-bit numbers that stop at their maximum.

    Name the column ``text`` if long values make the keys many.
    """
    piece = 1 << min(bits, _PIECE_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.uint32)
        for batch in small_batches(batches, text) if text else batches:
            np.add.at(total, (keys(batch) & np.uint64((1 << bits) - 1)).astype(np.int64), 1)
        table = np.minimum(total, 65535).astype(np.uint16).reshape(-1, piece)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch({"piece": pa.array(used, pa.int32()), "counts": pa.array([_packed(table[i]) for i in used], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, raw in zip(batch["piece"].to_pylist(), batch["counts"]):
                held = total.setdefault(i, np.zeros(piece, np.uint64))
                held += _unpacked(raw.as_buffer())
        tables = [_packed(np.minimum(x, 65535)) for x in total.values()]
        yield pa.record_batch({"piece": pa.array(list(total), pa.int32()), "counts": pa.array(tables, pa.binary())})

    schema = "piece int, counts binary"
    parts = df.mapInArrow(count, schema).repartition("piece").mapInArrow(add, schema)
    out = np.zeros(1 << bits, np.uint16)
    for row in parts.toLocalIterator():
        out[row.piece * piece : (row.piece + 1) * piece] = _unpacked(row.counts)
    return out


def membership(ids: DataFrame, bits: int = 21) -> Callable[[np.ndarray], np.ndarray]:
    """A test, for use in tasks, of which 64-bit numbers are in the only column of ``ids``.

    It is never false for a member, and true for few others: about the number of members divided by
    ``2**bits``.
    """

    def numbers(batch: pa.RecordBatch) -> np.ndarray:
        column = batch.column(0)
        return mix(column.filter(column.is_valid()).to_numpy(zero_copy_only=False).view(np.uint64))

    table = ids.sparkSession.sparkContext.broadcast(np.packbits(hashed_counts(ids, numbers, bits) > 0))
    mask = np.uint64((1 << bits) - 1)

    def known(values: np.ndarray) -> np.ndarray:
        low = (mix(values.view(np.uint64)) & mask).astype(np.int64)
        return (table.value[low >> 3] >> (7 - (low & 7)).astype(np.uint8) & 1).astype(bool)

    return known
