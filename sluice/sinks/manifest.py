"""Manifest of a written output folder: one row per data file with its size and row count.

The counts come from a scan of the folder that reads only Spark's file metadata columns
(``_metadata.file_name`` and ``_metadata.file_size``), never the data columns, and the
grouping is by file, so it aggregates partially in every task.  Bookkeeping files (such as
``_SUCCESS``) are not data files and are never listed; a file with no rows yields no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def output_manifest(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    files = spark.read.format(fmt).load(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("size_bytes"),
    )
    return files.groupBy("file_name", "size_bytes").agg(F.count(F.lit(1)).alias("rows"))
