"""Landed text files read into the landing layout, one row per line with exact line numbers.

``read_text_files`` turns a folder of landed files (JSON lines, CSV, plain text) into the
layout every parser here takes: ``line_id``, ``file_name`` (relative to the folder),
``line_no`` (1-based), ``landed_at`` (the file's modification time) and ``value`` (the line
without its ``\\n``; a carriage return of a Windows line end stays, as the parsers expect).

Spark splits large files into byte blocks read by different tasks, so a line's number is
not known inside its task.  It is computed exactly in two passes: the first counts the
lines of every block (one row per block, with partial aggregation), a window over each
file's few blocks turns the counts into offsets, and the second pass numbers each line as
its block's offset plus its place in the block.  Lines of one block are read in order by
one task, and ``monotonically_increasing_id`` numbers them consecutively.  The block table
is joined back to the lines.

``line_id`` is unique per line and increases along each file; it is not dense.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Line ids of one stream batch start at batch_id * BATCH_ID_STRIDE.
BATCH_ID_STRIDE = 1 << 40

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?")


def _relative_name(path_column: str, root: str) -> Column:
    marker = _SCHEME.sub("", root.rstrip("/")) + "/"
    quoted = marker.replace("'", "''")
    return F.expr(f"substr({path_column}, instr({path_column}, '{quoted}') + {len(marker)})")


def file_columns() -> list[Column]:
    """Columns a file scan keeps for numbering: path, byte block, modification time, text."""
    return [
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value"),
    ]


def number_lines(scan: DataFrame, root: str, *, id_base: int | None = None) -> DataFrame:
    """Give the lines of a file scan (see :func:`file_columns`) the landing layout.

    Without ``id_base`` the line ids are unique and increase along each file.  With it they
    run densely from ``id_base`` over the scan, files in path order, which keeps ids of
    separately numbered scans (stream batches) apart.
    """
    scan = scan.withColumn("_row", F.monotonically_increasing_id())
    blocks = scan.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    columns = [
        "_path",
        "_block",
        "_first",
        F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"),
    ]
    if id_base is not None:
        # The block table of one batch is small: a window over all of it is cheap.
        everything = Window.orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
        columns.append(F.coalesce(F.sum("_lines").over(everything), F.lit(0)).alias("_offset"))
    offsets = blocks.select(*columns)
    lines = scan.join(offsets, ["_path", "_block"])
    in_block = F.col("_row") - F.col("_first")
    if id_base is None:
        line_id = F.col("_row")
    else:
        line_id = F.lit(id_base).cast("bigint") + F.col("_offset") + in_block
    return lines.select(
        line_id.alias("line_id"),
        _relative_name("_path", root).alias("file_name"),
        (F.col("_before") + in_block + 1).cast("int").alias("line_no"),
        "landed_at",
        "value",
    )


def read_text_files(spark: SparkSession, root: str, *, line_sep: str = "\n") -> DataFrame:
    """Every line of every file under ``root`` in the landing layout."""
    scan = (
        spark.read.option("lineSep", line_sep)
        .option("recursiveFileLookup", "true")
        .text(root)
        .select(*file_columns())
    )
    return number_lines(scan, root)
