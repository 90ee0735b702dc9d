"""Corpus tables and the shared folder that the operators write intermediate tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.sources.tables import shared_dir, table_path

#: Lets Spark delete a query's shuffle files when the query ends, not when the driver next collects its garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows up to which a table of a few plain columns is copied to every executor.
_SMALL = 100_000


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan of corpus table ``name`` under ``base``, with the columns its files hold."""
    return spark.read.parquet(table_path(base, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared one and scan what was written.

    Later steps then read fixed rows: a lost executor repeats a scan, not the work before it.  What the
    work before it has shuffled is deleted as soon as the rows are written.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/lendwatch/{job}-{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def left_join_small(df: DataFrame, small: DataFrame, on: str, job: str) -> DataFrame:
    """``df`` with the columns of ``small``, whose keys are unique; a null key matches a null key.

    ``small`` is copied to the executors if it has few rows, and joined by a shuffle otherwise.
    """
    kept = stored(small.withColumnRenamed(on, "_on"), job)
    side = F.broadcast(kept) if kept.limit(_SMALL + 1).count() <= _SMALL else kept
    return df.join(side, df[on].eqNullSafe(side["_on"]), "left").drop("_on")
