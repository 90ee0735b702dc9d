"""Connected components of an edge table by alternating star contractions.

Each round points every vertex's neighbours at its smallest neighbour: first the larger ones, then
the smaller ones.  The edges turn into stars around the smallest vertex of each component in a
number of rounds that grows with the logarithm of the graph, also for long chains.  The minimum
per vertex is combined before the shuffle, so a hub with many neighbours is not gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch.llm.tables import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v): v's edge to its smallest neighbour, and that neighbour for each u."""
    least = edges.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
    return (
        edges.join(least, "v")
        .select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        .select(F.col("e.u").alias("u"), F.col("e.m").alias("v"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of ``edges`` (a, b long); the component is its smallest vertex.

    Loops, repeated edges and either direction are allowed; an edge with a null end is ignored.
    """
    a, b = F.col("a"), F.col("b")
    now = stored(edges.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).filter("u > v")
        small = _to_smallest(large.select(F.col("v").alias("u"), F.col("u").alias("v"))).filter("u > v").distinct()
        now = stored(small, "edges")
        seen = now.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = now.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(roots)
