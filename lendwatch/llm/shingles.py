"""Hashed word shingles of whole texts, computed column-wise on Arrow batches.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z.  A document's set holds the distinct runs of ``k`` words.
A text with fewer words gives its whole word sequence as the one element; a text without words
(or a null text) gives the empty set.  Words and shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SLICE = 1 << 20


def byte_values(breaks: list[int]) -> np.ndarray:
    """A fixed random value per byte; 0 for those of ``breaks``, which end a word; the same for a letter's two cases."""
    values = np.random.default_rng(20_240_607).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[breaks] = 0
    return values


_VALUE = byte_values([9, 10, 11, 12, 13, 32])
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, _SLICE + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, doc_starts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of each word in ``data``; no word runs across a document start."""
    values = table[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = doc_starts[doc_starts < len(data)]
    first[heads] |= inside[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    values *= _powers(_BASE, len(data))
    sums = np.add.reduceat(values, starts)
    return starts, mix(sums * _powers(_BASE_INVERSE, len(data))[starts])


def _pieces(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``_SLICE`` bytes that begin and end between words."""
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = at + _SLICE
        if stop >= end:
            yield at, end
            return
        document = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
        if document > at:
            stop = document
        else:
            while stop < end and stop < offsets[np.searchsorted(offsets, stop, "right")] and table[data[stop]]:
                stop += 1
        yield at, stop
        at = stop


def text_words(texts: pa.Array, table: np.ndarray = _VALUE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin and end.

    ``table`` (from ``byte_values``) says which bytes end a word; white space does if it is not given.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    _, raw_offsets, raw = texts.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for at, stop in _pieces(data, offsets, table):
        low, high = np.searchsorted(offsets, [at, stop])
        found, values = _word_hashes(data[at:stop], offsets[low:high] - at, table)
        starts.append(found + at)
        hashes.append(values)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def text_shingles(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """All shingle hashes of ``texts`` (repeats included), and where each text's begin and end."""
    words, bounds = text_words(texts)
    counts = np.diff(bounds)
    sizes = np.where(counts >= k, counts - k + 1, (counts > 0).astype(np.int64))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    weights = mix(np.arange(1, k + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - k + 1), np.uint64)
    for j in range(k):
        runs += words[j : j + len(runs)] * weights[j]
    source = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], sizes)
    out = np.zeros(ends[-1], np.uint64)
    full = np.repeat(counts >= k, sizes)
    out[full] = runs[source[full]]
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        m = counts[i]
        out[ends[i]] = (words[bounds[i] : bounds[i + 1]] * weights[:m]).sum(dtype=np.uint64) + np.uint64(k - m)
    return mix(out), ends
