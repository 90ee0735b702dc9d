"""Approximate nearest neighbours by an inverted multi-index.

Each half of a vector is quantised by its own centroids, so that K centroids a half make K * K cells.
A query orders the centroids of each half by distance and visits the pairs in order of their summed
distance with a heap, until it has met a share of the entries.  These are ranked again by their exact
distance.  The centroids are fitted on a sample of bounded size; every entry is indexed.
"""

from __future__ import annotations

import heapq
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.blocks import nearest_in_blocks
from lendwatch.llm.tables import read_corpus
from lendwatch.llm.vectors import usable_vectors

_FIT_STEPS = 12


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum(0, (x**2).sum(1)[:, None] - 2 * x @ y.T + (y**2).sum(1))


def fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """k-means centroids of the rows of ``sample``; at most one per row."""
    centroids = sample[:count].copy()
    if not len(sample):
        return centroids
    for _ in range(_FIT_STEPS):
        own = _squares(sample, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        sizes = np.bincount(own, minlength=len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


class InvertedMultiIndex:
    """Entries by their pair of nearest centroids."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
        self.first, self.second = first, second
        half = first.shape[1]
        cells = _squares(vectors[:, :half], first).argmin(1) * len(second) + _squares(vectors[:, half:], second).argmin(1)
        order = np.argsort(cells, kind="stable")  # a cell's entries lie together
        self.vectors, self.ids = vectors[order], ids[order]
        self.starts = np.searchsorted(cells[order], np.arange(len(first) * len(second) + 1)).tolist()

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Places of the entries of the nearest cells, at least ``wanted`` if there are as many."""
        half = self.first.shape[1]
        one, two = _squares(query[None, :half], self.first)[0], _squares(query[None, half:], self.second)[0]
        rows, columns = np.argsort(one, kind="stable"), np.argsort(two, kind="stable")
        one, two, rows, columns = one[rows].tolist(), two[columns].tolist(), rows.tolist(), columns.tolist()
        heap, found, count = [(one[0] + two[0], 0, 0)], [], 0
        while heap and count < wanted:
            _, i, j = heapq.heappop(heap)
            cell = rows[i] * len(two) + columns[j]
            begin, end = self.starts[cell], self.starts[cell + 1]
            if end > begin:
                found.append(np.arange(begin, end))
                count += end - begin
            if j + 1 < len(two):
                heapq.heappush(heap, (one[i] + two[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (one[i + 1] + two[0], i + 1, 0))
        return np.concatenate(found) if found else np.empty(0, np.int64)

    def nearest(self, query: np.ndarray, k: int, own: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        rows = self.candidates(query, wanted)
        rows = rows[self.ids[rows] != own]
        apart = self.vectors[rows]
        apart -= query
        far = np.sqrt(np.einsum("ij,ij->i", apart, apart))
        best = np.lexsort((self.ids[rows], far))[:k]
        return self.ids[rows[best]], far[best]


def approximate_neighbours(
    entries: DataFrame,
    queries: DataFrame,
    k: int = 10,
    centroids: int = 16,
    share: float = 0.6,
    sample_rows: int = 10_000,
    entry_rows: int = 1 << 14,
    query_rows: int = 1 << 12,
) -> DataFrame:
    """About the ``k`` nearest entries of each query: query_id, rank (from 1), vec_id, score.

    Both inputs have id and payload, a vector of doubles; the score is the Euclidean distance.  Each
    query ranks at least ``share`` of the entries, and ``4 * k`` of each block.  Vectors of another
    length than most of the sample take no part, nor does an entry with the query's own id.  Rows that
    repeat an id count once, and no entries give no rows.  The centroids come from the ``sample_rows``
    entries with the smallest hashes.
    """
    sample = entries.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("payload").toPandas()["payload"]
    size = max(Counter(map(len, sample)).items(), key=lambda x: x[::-1])[0] if len(sample) else 0
    rows = np.array([x for x in sample if len(x) == size], np.float64).reshape(-1, max(1, size))
    half = (size + 1) // 2
    model = entries.sparkSession.sparkContext.broadcast((fit_centroids(rows[:, :half], centroids), fit_centroids(rows[:, half:], centroids)))

    def search(ids, vectors, query_ids, query_vectors) -> dict:
        matrix = lambda x: x.combine_chunks().flatten().to_numpy().reshape(len(x), -1)
        index = InvertedMultiIndex(matrix(vectors), ids.to_numpy(), *model.value)
        wanted = max(4 * k + 1, int(share * len(ids)))
        found = [index.nearest(v, k, own, wanted) for v, own in zip(matrix(query_vectors), query_ids.to_pylist())]
        return {
            "query_id": pa.array(np.repeat(query_ids.to_numpy(), [len(x) for x, _ in found])),
            "vec_id": pa.array(np.concatenate([x for x, _ in found])),
            "score": pa.array(np.concatenate([x for _, x in found])),
        }

    fits = F.size("payload") == size
    return nearest_in_blocks(entries.filter(fits), queries.filter(fits), search, k, entry_rows, query_rows)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About the 10 nearest other embeddings of every 100th one."""
    vectors = usable_vectors(read_corpus(spark, sf_dir, "embeddings"))
    return approximate_neighbours(vectors, vectors.filter(F.col("id") % 100 == 0))
