"""File sinks (JSON, delimited text, Parquet) and the matching reads with the written schema.

Writers go through Spark's file commit protocol: each task writes its own part file and the
job commits them, so a retried task or a lost executor never leaves a duplicate part.  An
``overwrite`` rerun replaces the folder, so a job restarted after a stop leaves the same
content.  Reads back always take the writer's schema instead of inferring one: inference
would rescan the data, turn dates into strings and drop columns that are null everywhere
(the JSON writer omits null fields).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Save modes as users name them, mapped to Spark's names.
SAVE_MODES = {
    "overwrite": "overwrite",
    "append": "append",
    "ignore": "ignore",
    "errorIfExists": "errorifexists",
}

# Compression codecs the JSON writer supports.
JSON_CODECS = ("uncompressed", "bzip2", "gzip", "lz4", "snappy", "deflate")


def _mode(mode: str) -> str:
    try:
        return SAVE_MODES[mode]
    except KeyError:
        raise ValueError(f"unknown save mode {mode!r}; use one of {list(SAVE_MODES)}") from None


def write_json(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    compression: str = "uncompressed",
    date_format: str = "yyyy-MM-dd",
) -> None:
    """Line-delimited JSON; dates as ``date_format`` text (ISO by default)."""
    if compression not in JSON_CODECS:
        raise ValueError(f"unknown JSON codec {compression!r}; use one of {JSON_CODECS}")
    (
        df.write.mode(_mode(mode))
        .option("compression", compression)
        .option("dateFormat", date_format)
        .option("ignoreNullFields", "true")
        .json(path)
    )


def read_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    mode: str = "FAILFAST",
    date_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """Read a JSON folder with a declared schema (no inference).

    ``FAILFAST`` raises on the first record that does not fit the schema once the affected
    columns are read; ``PERMISSIVE`` yields nulls instead.
    """
    if mode.upper() not in {"FAILFAST", "PERMISSIVE", "DROPMALFORMED"}:
        raise ValueError(f"unknown parse mode {mode!r}")
    return (
        spark.read.schema(schema)
        .option("mode", mode.upper())
        .option("dateFormat", date_format)
        .option("lineSep", "\n")
        .json(path)
    )


def write_parquet(
    df: DataFrame, path: str, *, mode: str = "overwrite", compression: str = "snappy"
) -> None:
    df.write.mode(_mode(mode)).option("compression", compression).parquet(path)


def stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the stored copy.

    Jobs that write the same rows several times read them from this copy, so the source is
    parsed once, and a lost executor re-reads stored Parquet instead of re-running the parse.
    """
    write_parquet(df, path, mode="overwrite")
    return spark.read.parquet(path)


@dataclass(frozen=True)
class DelimitedFormat:
    """Options of a delimited-text format, used the same way for writing and reading."""

    sep: str = "\t"
    header: bool = True
    null_value: str = ""
    date_format: str = "yyyy-MM-dd"
    quote_all: bool = False
    escape: str = "\\"
    multi_line: bool = False
    keep_spaces: bool = False
    read_null_value: str | None = None
    read_empty_value: str | None = None
    extra: Mapping[str, str] = field(default_factory=dict)

    def write_options(self) -> dict[str, str]:
        opts = {
            "sep": self.sep,
            "header": str(self.header).lower(),
            "nullValue": self.null_value,
            "dateFormat": self.date_format,
            "quoteAll": str(self.quote_all).lower(),
            "escape": self.escape,
        }
        if self.keep_spaces:
            opts.update(ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        opts.update(self.extra)
        return opts

    def read_options(self) -> dict[str, str]:
        opts = {
            "sep": self.sep,
            "header": str(self.header).lower(),
            "nullValue": self.null_value,
            "dateFormat": self.date_format,
            "escape": self.escape,
            "multiLine": str(self.multi_line).lower(),
            "mode": "FAILFAST",
        }
        if self.read_null_value is not None:
            opts["nullValue"] = self.read_null_value
        if self.read_empty_value is not None:
            opts["emptyValue"] = self.read_empty_value
        if self.keep_spaces:
            opts.update(ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        opts.update(self.extra)
        return opts


# Tab-separated text with the settings of the source's export: header line, empty text for
# null, dates as dd MMM yy.  Lossy: empty text reads back as null, two-digit years read back
# in 2000-2099, and a value holding a newline is split unless it gets quoted.
LEGACY_TSV = DelimitedFormat(sep="\t", header=True, null_value="", date_format="dd MMM yy")

# Tab-separated text that reads back to the same rows.  Null is written as an unquoted
# empty field and empty text as a quoted "" (Spark quotes empty text by itself); values with
# tabs, newlines or quotes are quoted with quotes doubled; edge spaces are not trimmed; dates
# are ISO; the read is multi-line.  Spark compares every field with the null token after
# unquoting, so the read names a token no text holds (it starts with a NUL character) for
# the unquoted empty field and keeps the quoted "" as empty text.
LOSSLESS_TSV = DelimitedFormat(
    sep="\t",
    header=True,
    null_value="",
    date_format="yyyy-MM-dd",
    quote_all=False,
    escape='"',
    multi_line=True,
    keep_spaces=True,
    read_null_value="\u0000null\u0000",
    read_empty_value="",
    extra={"lineSep": "\n"},
)


def write_delimited(
    df: DataFrame, path: str, fmt: DelimitedFormat = LOSSLESS_TSV, *, mode: str = "overwrite"
) -> None:
    df.write.mode(_mode(mode)).options(**fmt.write_options()).csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, fmt: DelimitedFormat = LOSSLESS_TSV
) -> DataFrame:
    """Read a delimited folder with the writer's settings and the declared types."""
    return spark.read.schema(schema).options(**fmt.read_options()).csv(path)


@dataclass(frozen=True)
class SaveStep:
    step: int
    mode: str
    failed: bool
    rows_after: int


def append_new_records(spark: SparkSession, records: DataFrame, store: str, staging: str) -> DataFrame:
    """Append to the Parquet folder ``store`` the records it lacks, each once, and return them.

    Records are the same when all columns of the store are equal, null equal to null, so sending
    a batch again adds nothing.  The new records are first written to the new folder ``staging``.
    """
    held = spark.read.parquet(store)
    new = stored(spark, records.select(*held.columns).subtract(held), staging)
    new.write.mode("append").parquet(store)
    return new


def apply_save_modes(
    spark: SparkSession, df: DataFrame, path: str, modes: Sequence[str]
) -> list[SaveStep]:
    """Write ``df`` as Parquet to ``path`` once per mode, in order, and report each outcome.

    ``failed`` is true when Spark refused the write (``errorIfExists`` on an existing
    folder).  ``rows_after`` counts the folder's rows from Parquet metadata.
    """
    steps = []
    for i, mode in enumerate(modes, start=1):
        failed = False
        try:
            write_parquet(df, path, mode=mode)
        except AnalysisException:
            failed = True
        try:
            rows = spark.read.parquet(path).count()
        except AnalysisException:
            rows = 0
        steps.append(SaveStep(i, mode, failed, rows))
    return steps
