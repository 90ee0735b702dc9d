"""Nearest neighbours of a set of queries among all entries, block by block.

Entries and queries are dealt into blocks of bounded size, and each pair of blocks is one unit of
work that finds every query's best entries of its block.  What leaves a unit is at most k rows per
query, whatever the entries have in common, and a window keeps the best k of all units.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: entry ids, entry payloads, query ids, query payloads -> columns query_id, vec_id, score
Search = Callable[[pa.ChunkedArray, pa.ChunkedArray, pa.ChunkedArray, pa.ChunkedArray], dict]


def _one_per_id(table: pa.Table) -> pa.Table:
    _, first = np.unique(table["id"].to_numpy(), return_index=True)
    return table if len(first) == table.num_rows else table.take(pa.array(first))


def nearest_in_blocks(entries: DataFrame, queries: DataFrame, search: Search, k: int, entry_rows: int, query_rows: int) -> DataFrame:
    """(query_id long, rank int, vec_id long, score double) from ``entries`` and ``queries`` (id, payload).

    ``search`` gives each query's ``k`` best of a block by smallest score, then smallest id.  Rows that
    repeat an id count once; they lie in the same block.
    """
    deal = F.xxhash64("id")
    parts = max(1, -(-entries.count() // entry_rows))
    turns = max(1, -(-queries.count() // query_rows))

    def spread(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))
        return df.select("id", "payload", F.pmod(deal, F.lit(own_count)).cast("int").alias(own), copies.alias(other))

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        empty = {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}
        if not left.num_rows or not right.num_rows:
            return pa.table(empty)
        left, right = _one_per_id(left), _one_per_id(right)
        return pa.table(search(left["id"], left["payload"], right["id"], right["payload"]))

    pairs = spread(entries, "part", parts, "turn", turns).groupBy("part", "turn").cogroup(
        spread(queries, "turn", turns, "part", parts).groupBy("part", "turn")
    )
    found = pairs.applyInArrow(find, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
