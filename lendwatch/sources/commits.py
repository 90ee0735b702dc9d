"""Runs that write several tables which count together or not at all.

A run writes its tables below a folder of its own and leaves a marker there last.  Readers look only at
the run whose marker came first, so a run that ends half-way shows nothing, and one that is repeated
after its marker was written adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendwatch.sources import schemas

_MARKER = "committed"


def committed_run(spark: SparkSession, root: str) -> str | None:
    """The folder of the run below ``root`` whose tables count, or None."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{root}/run=*/{_MARKER}/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    times = [(f.getModificationTime(), f.getPath().getParent().getParent().toString()) for f in found or []]
    return min(times)[1] if times else None


def write_once(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a fresh folder below ``root`` and commit it, unless a run is committed already.

    Returns the folder of the committed run.
    """
    if done := committed_run(spark, root):
        return done
    folder = f"{root}/run={uuid.uuid4().hex}"
    write(folder)
    spark.range(1).write.parquet(f"{folder}/{_MARKER}")
    return committed_run(spark, root)


def committed_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows that the committed run below ``root`` appends to table ``name``; none before it is committed."""
    run = committed_run(spark, root)
    if run is None:
        return spark.createDataFrame([], schemas.TABLES[name])
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{run}/{name}_appended.parquet")
