"""Exact nearest binary codes by incremental multi-index hashing.

A code falls into segments of 16 bits, and each segment has an index of the codes by its value.  A
query looks up segment values that differ from its own in 0, 1, 2 ... bits, one segment after the
other, and verifies what it finds by the whole code.  With m segments, once radius r is done for the
first j + 1 segments and r - 1 for the rest, every code within m r + j bits has been found.  The
search ends when k verified codes lie within that distance.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.blocks import nearest_in_blocks
from lendwatch.llm.tables import read_corpus
from lendwatch.llm.vectors import usable_vectors

_BITS = 16


@cache
def _flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << i for i in bits) for bits in combinations(range(_BITS), radius)], np.int64)


class MultiIndex:
    """Segment indexes over codes, given as rows of 16-bit segments."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray) -> None:
        self.codes, self.ids = codes, ids
        self.orders = [np.argsort(segment, kind="stable") for segment in codes.T]
        self.starts = [np.searchsorted(codes[order, i], np.arange((1 << _BITS) + 1)) for i, order in enumerate(self.orders)]

    def nearest(self, code: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest codes apart from id ``own``; ties by smaller id."""
        m = len(code)
        k = min(k, len(self.ids) - int((self.ids == own).sum()))
        seen = self.ids == own
        within = np.zeros(m * _BITS + 1, np.int64)
        found, distances = [], []
        for radius in range(_BITS + 1):
            for j in range(m):
                if within[: m * radius + j].sum() >= k:
                    break
                values = int(code[j]) ^ _flips(radius)
                begin, end = self.starts[j][values], self.starts[j][values + 1]
                sizes = end - begin
                total = int(sizes.sum())
                if not total:
                    continue
                at = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(total)
                rows = self.orders[j][at]
                rows = rows[~seen[rows]]
                seen[rows] = True
                far = np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int64)
                within += np.bincount(far, minlength=len(within))
                found.append(rows)
                distances.append(far)
            else:
                continue
            break
        rows, far = np.concatenate([np.empty(0, np.int64), *found]), np.concatenate([np.empty(0, np.int64), *distances])
        best = np.lexsort((self.ids[rows], far))[:k]
        return self.ids[rows[best]], far[best]


def nearest_codes(entries: DataFrame, queries: DataFrame, k: int = 10, entry_rows: int = 1 << 15, query_rows: int = 1 << 13) -> DataFrame:
    """The ``k`` nearest codes of each query: query_id, rank (from 1), vec_id, score (differing bits).

    Both inputs have id and payload, a binary code of an even number of bytes, equally long in all
    rows.  An entry with the query's own id is no candidate; with fewer than ``k`` candidates, all are
    returned.  Ties go to the smaller id.  Rows with a null id or code take no part.
    """

    def search(ids, codes, query_ids, query_codes) -> dict:
        rows = lambda x: np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(len(x), -1)
        index = MultiIndex(rows(codes), ids.to_numpy())
        found = [index.nearest(code, k, own) for code, own in zip(rows(query_codes), query_ids.to_pylist())]
        return {
            "query_id": pa.array(np.repeat(query_ids.to_numpy(), [len(x) for x, _ in found])),
            "vec_id": pa.array(np.concatenate([x for x, _ in found])),
            "score": pa.array(np.concatenate([x for _, x in found]).astype(np.float64)),
        }

    whole = "id IS NOT NULL AND payload IS NOT NULL"
    return nearest_in_blocks(entries.filter(whole), queries.filter(whole), search, k, entry_rows, query_rows)


def sign_codes(vectors: DataFrame) -> DataFrame:
    """(id, payload): a bit for each number of a vector, set if it is positive, filled up to whole segments."""

    def pack(batches):
        for batch in batches:
            codes = []
            for vector in batch["payload"]:
                bits = np.packbits(np.asarray(vector.values) > 0).tobytes()
                codes.append(bits + b"\0" * (len(bits) % 2))
            yield pa.record_batch({"id": batch["id"], "payload": pa.array(codes, pa.binary())})

    return vectors.mapInArrow(pack, "id long, payload binary")


def embedding_codes_topk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest sign codes of every 50th embedding among all others."""
    codes = sign_codes(usable_vectors(read_corpus(spark, sf_dir, "embeddings")))
    return nearest_codes(codes, codes.filter(F.col("id") % 50 == 0))
