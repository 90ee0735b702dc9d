"""Reading and writing named tables.

Tables are folders of Parquet files, one per table, under a base location
(``<base>/<name>.parquet``).  Reads always apply the declared schema so that
Parquet column pruning and filter pushdown reach the scan and nothing is
inferred.  Writes go to fresh, never-overwritten locations under the shared
folder that the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lendwatch.sources import schemas


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Typed scan of table ``name`` stored under ``base``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    partition_column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Parallel JDBC scan of ``name`` split on a numeric key range.

    The declared column list is projected so the result has the same
    columns as the Parquet extract.
    """
    df = spark.read.jdbc(
        url,
        name,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    cols = {c.lower(): c for c in df.columns}
    return df.select(*[df[cols[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schemas.TABLES[name]])


def write_jdbc(
    df: DataFrame,
    url: str,
    name: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Bulk append (``INSERT … SELECT``) or replace of a database table.

    ``num_partitions`` caps the concurrent connections by coalescing first.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url, name, mode=mode, properties=properties or {})


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present.  A local session without one
    gets a fresh folder so that single-machine runs still work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="lendwatch-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """The path of a fresh folder for one run of ``job`` under the shared folder; Spark makes it when it writes.

    Each run writes to its own folder, so a job never overwrites a path that
    another job may still be reading.
    """
    root = shared_dir(spark)
    return f"{root}/lendwatch/{job}/{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> None:
    """Bulk write ``df`` as Parquet: append, or create a new table version."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(df: DataFrame, path: str, schema=None) -> DataFrame:
    """Materialise ``df`` at ``path`` and return a scan of the written files.

    This cuts the lineage: retries and later readers see exactly the stored
    rows, so ids assigned while writing can never be renumbered.
    """
    df.write.mode("errorifexists").parquet(path)
    reader = df.sparkSession.read
    return reader.schema(schema or df.schema).parquet(path)
