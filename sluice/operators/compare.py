"""Multiset comparison of tables by fingerprint, without a shuffle of the rows.

A fingerprint of a table is its row count and two sums of independent 64-bit row hashes.
Two tables with equal multisets of rows always have equal fingerprints; tables that differ
collide only by chance, about once in 2^64 for each of the two sums.  Each fingerprint is
one partial aggregation per partition and one tiny merge, so comparing a table of any size
with several copies of it reads every row once and shuffles a handful of rows.

Hashes cover a null marker per column, so ``(null, "x")`` and ``("x", null)`` differ.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TAG = "_copy"


def _row_hash(columns: list[str], salt: str) -> Column:
    parts = [F.lit(salt)]
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    # Decimal sums cannot overflow for any realistic row count (< 10^19 rows).
    return F.xxhash64(*parts).cast("decimal(20,0)")


def fingerprint_columns(columns: list[str]) -> list[Column]:
    """Aggregate expressions: rows, and two hash sums over ``columns``."""
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sum(_row_hash(columns, "a")).alias("hash_a"),
        F.sum(_row_hash(columns, "b")).alias("hash_b"),
    ]


def compare_copies(original: DataFrame, copies: Mapping[str, DataFrame]) -> DataFrame:
    """One row per copy: ``name``, ``rows`` read, and ``same`` as a multiset of rows.

    Copies are matched to the original by column name and must hold the same columns.
    """
    columns = original.columns
    tagged = original.select(F.lit(None).cast("string").alias(_TAG), *columns)
    for name, df in copies.items():
        tagged = tagged.unionByName(df.select(F.lit(name).alias(_TAG), *columns))
    prints = tagged.groupBy(_TAG).agg(*fingerprint_columns(columns))
    # One row per copy plus the original: a window over all of them is a handful of rows.
    everything = Window.partitionBy()

    def of_original(c: str) -> Column:
        return F.max(F.when(F.col(_TAG).isNull(), F.col(c))).over(everything)

    same = (
        (F.col("rows") == of_original("rows"))
        & F.col("hash_a").eqNullSafe(of_original("hash_a"))
        & F.col("hash_b").eqNullSafe(of_original("hash_b"))
    )
    checked = prints.select(_TAG, "rows", same.alias("same"))
    return checked.where(F.col(_TAG).isNotNull()).select(
        F.col(_TAG).alias("name"), F.col("rows").cast("bigint").alias("rows"), "same"
    )
