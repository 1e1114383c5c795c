"""Reading the corpus tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.sources.landed import table_path
from sluice.workspace import run_folder


def corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The corpus table stored as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(table_path(folder, table))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back.

    This cuts the lineage: later steps read the files, also after executors are lost, and
    Spark knows their size when it chooses a join.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
