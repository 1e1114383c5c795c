"""Landed files as tables of raw lines.

A landing table holds one row per line of every landed file: ``line_id`` (landing id),
``file_name``, ``line_no`` (1-based), ``landed_at`` and ``value`` (the line without its
``\\n``).  Parsers in this package take such a DataFrame, so the same code serves a batch
read of the whole table and each micro-batch of a stream of newly landed files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landed(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read a landing table stored as Parquet.  Columns are pruned by the queries on top.

    The table is parsed split by split, without an exchange.  ``partitions`` spreads its lines
    evenly over that many tasks first, which helps a table stored as one large row group.
    """
    df = spark.read.parquet(path)
    return df.repartition(partitions) if partitions else df


def table_path(folder: str, table: str) -> str:
    """Path of a table stored as ``<folder>/<table>.parquet``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def without_trailing_cr(value: Column) -> Column:
    """Drop one trailing carriage return, left by files with Windows line ends."""
    return F.regexp_replace(value, r"\r\z", "")


def is_blank(value: Column) -> Column:
    """True for a line that is empty after trimming white space, or null (never null itself)."""
    return F.coalesce(value.rlike(r"^\s*$"), F.lit(True))


def non_blank_lines(lines: DataFrame) -> DataFrame:
    """Lines that hold anything besides white space; parsers skip the others."""
    return lines.where(~is_blank(F.col("value")))
