"""Vectors of an embeddings table that can be searched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """(id, payload) of ``table`` (vec_id, embedding), without vectors that have no direction.

    Left out are rows without vec_id and vectors that are null, empty, all zero or hold a null,
    infinite or undefined number.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("payload"))
    finite = F.forall("payload", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(F.col("id").isNotNull() & F.coalesce(finite & F.exists("payload", lambda x: x != 0), F.lit(False)))
