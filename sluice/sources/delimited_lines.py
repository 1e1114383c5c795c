"""Delimited text lines (CSV and the like) with a header, a declared schema and a date pattern.

Rules for each landed file: its first line is the header and is skipped; one trailing
carriage return is not part of a line; lines that are then empty are skipped.  Other lines
are split at the separator by Spark's CSV parser, where a field wrapped in double quotes
loses the quotes and may hold separators.  An empty or missing field is null.  Typed fields
convert strictly: dates must match the pattern as real calendar dates, numbers must be plain
decimal numbers within the type's range.  ``corrupt`` holds the line when it has another number of fields than the
schema, or when a non-empty field fails to convert (that field is then null).

The split runs once per line with ``from_csv`` into text fields; conversions are built-in
expressions, so the whole parse stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.dates import PATTERN_SHAPES
from sluice.sources.json_lines import finite, parsed_once
from sluice.sources.landed import without_trailing_cr

CORRUPT = "corrupt"
_RAW_CORRUPT = "_corrupt_record"
_FIELDS = "_fields"
_LINE = "_line"

DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
INTEGER_NUMBER = r"^[+-]?[0-9]+\z"


def _convert(text: Column, data_type: T.DataType, date_format: str) -> Column:
    """Strict conversion of one text field; null when it does not convert."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.DateType):
        shape = PATTERN_SHAPES.get(date_format)
        parsed = F.try_to_date(text, date_format)
        return F.when(text.rlike(shape), parsed) if shape else parsed
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.when(text.rlike(INTEGER_NUMBER), text.try_cast(data_type))
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return F.when(text.rlike(DECIMAL_NUMBER), finite(text.try_cast(data_type)))
    if isinstance(data_type, T.DecimalType):
        return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast(data_type))
    return text.try_cast(data_type)


def lines_parsed(lines: DataFrame, *, header: bool = True) -> DataFrame:
    """The landed lines the parser turns into rows, one row each.

    Every line but each file's header line and the lines that are empty once a trailing
    carriage return is dropped, which are exactly "" and "\r"; testing the raw value lets
    the scan apply the filter.
    """
    body = lines.where(~F.col("value").isin("", "\r"))
    if header:
        body = body.where(F.col("line_no") != 1)
    return body


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def parse_delimited_lines(
    lines: DataFrame,
    schema: T.StructType,
    *,
    keep: Sequence[str] = ("line_id",),
    sep: str = ",",
    header: bool = True,
    null_value: str = "",
    date_format: str = "yyyy-MM-dd",
    corrupt: str | None = CORRUPT,
) -> DataFrame:
    """Parse the ``value`` column of landed delimited-text lines with ``schema``."""
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType()) for f in schema.fields]
        + [T.StructField(_RAW_CORRUPT, T.StringType())]
    )
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _RAW_CORRUPT,
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": null_value,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    carried = list(keep) + ([] if "line_no" in keep else ["line_no"])
    body = lines_parsed(lines, header=header)
    body = body.select(*carried, without_trailing_cr(F.col("value")).alias(_LINE))
    split = body.select(
        *keep, _LINE, F.from_csv(F.col(_LINE), _ddl(text_schema), options).alias(_FIELDS)
    )
    # Convert each field once; the flag then compares converted and raw columns, so no
    # conversion is evaluated twice.
    converted = split.select(
        *keep,
        _LINE,
        F.col(f"{_FIELDS}.{_RAW_CORRUPT}").alias(_RAW_CORRUPT),
        *[F.col(f"{_FIELDS}.{f.name}").alias(f"_text_{f.name}") for f in schema.fields],
        *[
            _convert(F.col(f"{_FIELDS}.{f.name}"), f.dataType, date_format).alias(f"_value_{f.name}")
            for f in schema.fields
        ],
    )
    failed = F.col(_RAW_CORRUPT).isNotNull()
    for f in schema.fields:
        if not isinstance(f.dataType, T.StringType):
            failed = failed | (F.col(f"_text_{f.name}").isNotNull() & F.col(f"_value_{f.name}").isNull())
    out = [*[F.col(k) for k in keep], *[F.col(f"_value_{f.name}").alias(f.name) for f in schema.fields]]
    if corrupt:
        out.append(F.when(failed, F.col(_LINE)).alias(corrupt))
    return parsed_once(converted, out)
