"""Arrow batches of bounded text size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def small_batches(batches: Iterator[pa.RecordBatch], column: int | str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` has at most ``most`` bytes or list elements, or one row."""
    for batch in batches:
        values = batch[column]
        kind = values.type
        sizes = values.value_lengths() if pa.types.is_list(kind) else values.cast(pa.binary()).cast(pa.large_binary())
        if not pa.types.is_list(kind):
            ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1] if len(sizes) else np.zeros(1, np.int64)
        else:
            ends = np.concatenate([[0], np.cumsum(sizes.fill_null(0).to_numpy())])
        at = 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop
        if not len(batch):
            yield batch
