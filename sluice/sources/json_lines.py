"""Line-delimited JSON with a declared schema, flagging malformed lines instead of failing.

Each non-blank landed line must be exactly one JSON object.  Strings may use double or
single quotes; key names must be quoted and are matched exactly; unknown keys are ignored.
A field is null when it is absent, null or does not convert to its declared type (a quoted
number, a fraction for an integer type, a number out of the type's range, a date in another form).
A string field takes any value: text as it is, anything else as JSON text, with fractions written
as Spark writes doubles.
The ``corrupt`` column holds the raw line when the line is not one object or any present
non-null field failed to convert.  A line that is not one object has every field null; a
failed field alone is null and the other fields keep their values.

The parse is Spark's own JSON reader (``from_json`` in PERMISSIVE mode with a corrupt-record
column) plus one JVM-side check that the line holds a single JSON value: Spark's parser stops
after the first value and would otherwise accept ``{..}}`` or two objects on one line.
Because every output row is computed from the full parse, results do not depend on which
columns a later step reads: a bare count sees the same rows as a full scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.dates import DateRule, parse_date_text
from sluice.sources.landed import non_blank_lines

CORRUPT = "corrupt"
_RAW_CORRUPT = "_corrupt_record"
_PARSED = "_parsed"
_ONE_VALUE = "_one_value"

# JSON syntax accepted in landed files; everything else makes a line malformed.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _RAW_CORRUPT,
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
}


def single_json_value(value: Column) -> Column:
    """True when ``value`` is exactly one JSON value with nothing after it.

    Wrapping the text in brackets turns it into an array: trailing text or a second value
    makes the array invalid or longer than one element.  The count stops at the bracket that
    closes the array, so a value that contains one must also allow a second element after it.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == F.lit(1)
    followed = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == F.lit(2)
    return F.coalesce(alone & (~F.contains(value, F.lit("]")) | followed), F.lit(False))


def finite(number: Column) -> Column:
    """The floating-point number, or null if it is infinite."""
    return F.when(F.abs(number) != float("inf"), number)


def lines_parsed(lines: DataFrame) -> DataFrame:
    """The landed lines the parser turns into rows: every non-blank line, one row each."""
    return non_blank_lines(lines)


def parse_json_lines(
    lines: DataFrame,
    schema: T.StructType,
    *,
    keep: Sequence[str] = ("line_id",),
    date_format: str = "yyyy-MM-dd",
    text_dates: Mapping[str, DateRule] | None = None,
    corrupt: str | None = CORRUPT,
) -> DataFrame:
    """Parse the ``value`` column of landed lines with ``schema``.

    ``keep`` lists landing columns carried through in front of the fields.  Date fields in
    ``text_dates`` are read as text and resolved with their :class:`DateRule`; other date
    fields use ``date_format``.

    Only the fields in ``schema`` are parsed.  The flag covers just those, so jobs that return it
    pass the whole schema; jobs without it pass the fields they use, and ``corrupt=None``.
    """
    text_dates = dict(text_dates or {})
    unknown = set(text_dates) - set(schema.fieldNames())
    if unknown:
        raise ValueError(f"text date fields not in schema: {sorted(unknown)}")
    read_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType()) if f.name in text_dates else f
            for f in schema.fields
        ]
        + ([T.StructField(_RAW_CORRUPT, T.StringType())] if corrupt else [])
    )
    options = dict(JSON_OPTIONS, dateFormat=date_format)
    carried = list(keep) + ([] if "value" in keep else ["value"])
    parsed = lines_parsed(lines).select(
        *carried,
        F.from_json(F.col("value"), read_schema, options).alias(_PARSED),
        single_json_value(F.col("value")).alias(_ONE_VALUE),
    )
    # Resolve text dates once; the flag then compares resolved and raw columns, so no date is
    # parsed twice.
    parsed = parsed.select(
        *carried,
        _PARSED,
        _ONE_VALUE,
        *[
            parse_date_text(F.col(f"{_PARSED}.{name}"), rule)["date"].alias(f"_date_{name}")
            for name, rule in text_dates.items()
        ],
    )
    one_value = F.col(_ONE_VALUE)
    failed = ~one_value
    if corrupt:
        failed = failed | F.col(f"{_PARSED}.{_RAW_CORRUPT}").isNotNull()

    fields = []
    for f in schema.fields:
        raw = F.col(f"{_PARSED}.{f.name}")
        if f.name in text_dates:
            resolved = F.col(f"_date_{f.name}")
            failed = failed | (raw.isNotNull() & resolved.isNull())
            raw = resolved
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            # The reader turns a number out of range into infinity.
            failed = failed | F.coalesce(F.abs(raw) == float("inf"), F.lit(False))
            raw = finite(raw)
        fields.append(F.when(one_value, raw).cast(f.dataType).alias(f.name))

    out = [*[F.col(k) for k in keep], *fields]
    if corrupt:
        out.append(F.when(failed, F.col("value")).alias(corrupt))
    return parsed_once(parsed, out)


def parsed_once(parsed: DataFrame, columns: list[Column]) -> DataFrame:
    """Project ``columns`` behind a one-row generator so the parse runs once per line.

    Without the fence Catalyst pushes a later filter on a parsed field below the projection
    and evaluates the parse twice, once in the filter and once in the projection.  A filter
    cannot move below a generator's output, so the parse stays in one place.
    """
    return parsed.select(F.inline(F.array(F.struct(*columns))))


def flagged(parsed: DataFrame, corrupt: str = CORRUPT) -> DataFrame:
    """Rows whose line was malformed or had a field that failed to convert."""
    return parsed.where(F.col(corrupt).isNotNull())


def clean(parsed: DataFrame, corrupt: str = CORRUPT) -> DataFrame:
    """Rows that parsed completely, without the flag column."""
    return parsed.where(F.col(corrupt).isNull()).drop(corrupt)
