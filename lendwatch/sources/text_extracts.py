"""Extracts whose values are all text, as one JSON object per line.

Unlike delimited text, this form keeps a NULL apart from an empty text, keeps line breaks inside values
and can still be cut anywhere between lines, so a large file is read by many tasks.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_text_extract(df: DataFrame, path: str) -> None:
    """Write every value of ``df`` as text to the new folder ``path``; times keep their microseconds."""
    df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]).write.option("ignoreNullFields", False).json(path)


def read_text_extract(spark: SparkSession, path: str) -> DataFrame:
    """The extract at ``path`` with all columns as text.

    The first record names the columns, so nothing is inferred from the values.  A damaged line is an error.
    """
    first = spark.read.text(path).head()
    names = list(json.loads(first.value)) if first else []
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
