"""Jobs over the landed car files (``car_json`` and the second batch ``more_car_json``).

Ingest parses every non-blank line with the declared car schema and flags bad lines; the
other jobs reshape, filter, combine or export the parsed cars.  See each function.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions.dates import format_date
from sluice.functions.totals import pounds_to_kg, pounds_to_kg_decimal
from sluice.operators import projection, rows
from sluice.operators.compare import compare_copies
from sluice.operators.estimate import estimate_from_others
from sluice.operators.quality import require_well_formed
from sluice.plans.common import CAR_FIELDS, cars, landed, more_cars, parse_cars
from sluice.plans.statements import CAR_KINDS, inferred_schema_sql, json_lines_sql
from sluice.sinks import files
from sluice.sinks.manifest import output_manifest
from sluice.sources import json_lines
from sluice.sources.json_inference import infer_json_lines_schema, schema_rows
from sluice.sources.json_lines import clean
from sluice.workspace import run_folder

log = logging.getLogger(__name__)

PARSED_CAR = ["line_id", *CAR_FIELDS]

# DuckDB statements of what the car jobs return, over the landing tables as views.
_NINE = ", ".join(CAR_FIELDS)
# Parsed car lines with the flag column.
CAR_ROWS_SQL = f"SELECT line_id, {_NINE}, corrupt FROM ({json_lines_sql('car_json', CAR_KINDS)})"
# Parsed car lines without the flag column.
PARSED_CARS_SQL = f"SELECT line_id, {_NINE} FROM ({CAR_ROWS_SQL})"
# Second batch parsed with the car fields.
MORE_CAR_ROWS_SQL = (
    f"SELECT line_id, {_NINE}, corrupt FROM ({json_lines_sql('more_car_json', CAR_KINDS)})"
)
# Cars whose every present field converted.
WELL_FORMED_CARS_SQL = f"SELECT line_id, {_NINE} FROM ({CAR_ROWS_SQL}) WHERE corrupt IS NULL"
EUROPEAN_CARS_SQL = f"SELECT * FROM ({PARSED_CARS_SQL}) WHERE Origin = 'Europe'"
AMERICAN_CARS_SQL = f"SELECT * FROM ({PARSED_CARS_SQL}) WHERE Origin = 'USA'"
POWERFUL_AMERICAN_CARS_SQL = (
    f"SELECT line_id, Origin, Horsepower FROM ({PARSED_CARS_SQL}) "
    "WHERE Origin = 'USA' AND Horsepower > 150"
)
# First five European cars by Name (nulls last), then line_id, numbered from 1.
EUROPEAN_CARS_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Name NULLS LAST, line_id) AS INTEGER) AS rank, *
FROM ({EUROPEAN_CARS_SQL}) ORDER BY Name NULLS LAST, line_id LIMIT 5
"""
SELECTED_CAR_COLUMNS_SQL = (
    f"SELECT line_id, Name, Acceleration, Origin, Miles_per_Gallon, Displacement FROM ({PARSED_CARS_SQL})"
)
CAR_WEIGHTS_KG_SQL = (
    f"SELECT *, Weight_in_lbs / CAST(2.2 AS DOUBLE) AS Weight_in_kg FROM ({PARSED_CARS_SQL})"
)
CAR_WEIGHTS_KG_DECIMAL_SQL = (
    "SELECT line_id, Name, Weight_in_lbs, CAST(Weight_in_lbs / 2.2 AS DECIMAL(27,6)) AS Weight_in_kg_2 "
    f"FROM ({PARSED_CARS_SQL})"
)
CAR_YEARS_AS_TEXT_SQL = (
    "SELECT line_id, Name, Miles_per_Gallon, Cylinders, Displacement, Horsepower, Weight_in_lbs, "
    f"Acceleration, strftime(Year, '%d-%m-%Y') AS Year, Origin FROM ({PARSED_CARS_SQL})"
)
CARS_WITHOUT_CYLINDERS_SQL = (
    "SELECT line_id, Name, Miles_per_Gallon, Horsepower, Weight_in_lbs, Acceleration, Year, Origin "
    f"FROM ({PARSED_CARS_SQL})"
)
CAR_ORIGINS_SQL = f"SELECT DISTINCT Origin FROM ({PARSED_CARS_SQL})"
BOTH_CAR_BATCHES_SQL = f"""
SELECT 'car_json' AS source, line_id, {_NINE} FROM ({CAR_ROWS_SQL})
UNION ALL
SELECT 'more_car_json' AS source, line_id, {_NINE} FROM ({MORE_CAR_ROWS_SQL})
"""
BOTH_CAR_BATCHES_BY_NAME_SQL = f"""
SELECT 'car_json' AS source, line_id, {_NINE}, CAST(NULL AS VARCHAR) AS Trim FROM ({CAR_ROWS_SQL})
UNION ALL
SELECT 'more_car_json' AS source, line_id, {_NINE}, Trim
FROM ({json_lines_sql('more_car_json', CAR_KINDS + [('Trim', 'string')])})
"""
ALL_CAR_ORIGINS_SQL = f"SELECT DISTINCT Origin FROM ({BOTH_CAR_BATCHES_SQL})"
ALL_DISTINCT_CARS_SQL = f"SELECT DISTINCT {_NINE} FROM ({BOTH_CAR_BATCHES_SQL})"
# Schema of the landed car JSON inferred from every line.
CAR_INFERRED_SCHEMA_SQL = inferred_schema_sql("car_json")
# Every codec reads back all parsed rows unchanged.
COMPRESSION_ROUNDTRIP_SQL = f"""
SELECT codec, (SELECT count(*) FROM ({CAR_ROWS_SQL})) AS rows, true AS same
FROM (VALUES ('uncompressed'), ('bzip2'), ('gzip'), ('lz4'), ('snappy'), ('deflate')) AS t(codec)
"""
# What each of the five writes leaves in the folder, n being the parsed row count.
SAVE_MODE_SEQUENCE_SQL = f"""
SELECT step, mode, failed, CAST(k * n AS BIGINT) AS rows_after
FROM (VALUES (1, 'overwrite', false, 1), (2, 'append', false, 2), (3, 'ignore', false, 2),
             (4, 'errorIfExists', true, 2), (5, 'overwrite', false, 1)) AS t(step, mode, failed, k),
     (SELECT count(*) AS n FROM ({CAR_ROWS_SQL}))
"""

# Number of car lines that hold anything besides white space (DuckDB SQL).
CAR_LINE_COUNT_SQL = """
SELECT count(*) AS rows FROM car_json WHERE NOT regexp_matches(value, '^\\s*$')
"""


def cars_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank car line parsed with the declared schema; ``corrupt`` flags bad lines."""
    return cars(spark, folder)


def parsed_cars(spark: SparkSession, folder: str, fields: Sequence[str] = CAR_FIELDS) -> DataFrame:
    """Parsed cars without the flag column (flagged rows kept as parsed); parses ``fields`` only."""
    schema = schemas.only_fields(schemas.CAR, fields)
    return parse_cars(landed(spark, folder, "car_json"), schema=schema, corrupt=None)


def cars_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of parsed car rows: the non-blank lines, malformed ones included.

    The parser turns every line it keeps into exactly one row, so the count needs the line
    selection only, not the parse.
    """
    return rows.row_count(json_lines.lines_parsed(landed(spark, folder, "car_json")))


def cars_drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed cars without every row that was malformed or had a field fail to convert."""
    return clean(cars(spark, folder))


def cars_strict_read(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed cars, or an error naming a malformed line when there is any."""
    place = ("line_id", "file_name", "line_no")
    parsed = files.stored(spark, cars(spark, folder, keep=place), run_folder(spark, "cars_strict_read"))
    return require_well_formed(parsed, where=place).select(*PARSED_CAR)


def more_cars_borrowed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Second car batch parsed with the schema of the parsed first batch."""
    return more_cars(spark, folder)


def cars_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Schema of the landed car JSON inferred from all lines, as (position, name, type)."""
    schema = infer_json_lines_schema(spark, landed(spark, folder, "car_json"))
    return schema_rows(spark, schema)


def european_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed cars whose Origin is exactly ``Europe``."""
    return rows.where_equals(parsed_cars(spark, folder), "Origin", "Europe")


def american_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed cars whose Origin is exactly ``USA``, with the condition given as SQL text."""
    return rows.where_sql(parsed_cars(spark, folder), "Origin = 'USA'")


def powerful_american_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Origin and horsepower of American cars with more than 150 horsepower."""
    df = parsed_cars(spark, folder, ["Origin", "Horsepower"])
    return df.where((F.col("Origin") == "USA") & (F.col("Horsepower") > 150)).select(
        "line_id", "Origin", "Horsepower"
    )


def cars_fuel_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Each car's miles per gallon beside what its other figures suggest.

    Fills in missing figures and shows implausible ones.  Origins are compared exactly.
    """
    numbers = ["Cylinders", "Displacement", "Horsepower", "Weight_in_lbs", "Acceleration", "built"]
    table = parsed_cars(spark, folder, [*numbers[:-1], "Miles_per_Gallon", "Year", "Origin"])
    days = table.withColumn("built", F.unix_date("Year"))
    estimates = estimate_from_others(days, "Miles_per_Gallon", numbers, {"Origin": ["USA", "Japan", "Europe"]})
    return estimates.select("line_id", "Miles_per_Gallon", "estimate")


def european_cars_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """First ``n`` European cars by Name (code-point order, nulls last), then line_id."""
    return rows.first_rows(
        european_cars(spark, folder),
        n,
        [F.col("Name").asc_nulls_last(), F.col("line_id").asc()],
    )


def cars_selected_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Five columns picked from a projection of named columns, an expression and the star."""
    df = parsed_cars(spark, folder)
    wide = df.select(F.col("Name"), df.Acceleration, F.expr("Origin"), "*")
    wide = projection.unique_column_names(wide)
    return wide.select(
        "line_id", "Name", "Acceleration", "Origin", "Miles_per_Gallon", "Displacement"
    )


def cars_weight_kg(spark: SparkSession, folder: str) -> DataFrame:
    """All car columns plus Weight_in_kg = pounds / 2.2 in double precision."""
    df = parsed_cars(spark, folder)
    return df.withColumn("Weight_in_kg", pounds_to_kg(F.col("Weight_in_lbs")))


def cars_weight_kg_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Weight in kilograms as SQL computes ``Weight_in_lbs / 2.2``: decimal(27,6)."""
    return parsed_cars(spark, folder, ["Name", "Weight_in_lbs"]).select(
        "line_id", "Name", "Weight_in_lbs",
        pounds_to_kg_decimal("Weight_in_lbs").alias("Weight_in_kg_2"),
    )


def cars_year_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Year replaced in place by its dd-MM-yyyy text."""
    df = parsed_cars(spark, folder)
    return projection.replace_column(df, "Year", format_date(F.col("Year"), "dd-MM-yyyy"))


def cars_drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed cars without Cylinders and Displacement."""
    return projection.drop_columns(parsed_cars(spark, folder), "Cylinders", "Displacement")


def car_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct Origin values of the parsed cars (exact text; null is one value)."""
    return rows.distinct_rows(parsed_cars(spark, folder, ["Origin"]), ["Origin"])


def more_cars_union(spark: SparkSession, folder: str, fields: Sequence[str] = CAR_FIELDS) -> DataFrame:
    """Both car batches stacked by position, duplicates kept, each row naming its source."""
    first = parsed_cars(spark, folder, fields)
    schema = first.drop("line_id").schema
    second = parse_cars(landed(spark, folder, "more_car_json"), schema=schema, corrupt=None)
    return rows.append_positional([("car_json", first), ("more_car_json", second)])


def more_cars_union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Both batches stacked by column name; the second batch's extra Trim key is kept."""
    first = parsed_cars(spark, folder)
    with_trim = schemas.with_field(schemas.CAR, "Trim", schemas.T.StringType())
    second = parse_cars(landed(spark, folder, "more_car_json"), schema=with_trim, corrupt=None)
    return rows.append_by_name([("car_json", first), ("more_car_json", second)])


def all_car_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct Origin values over both car batches."""
    return rows.distinct_rows(more_cars_union(spark, folder, ["Origin"]), ["Origin"])


def all_cars_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct car records (nine fields) over both batches."""
    return rows.distinct_rows(more_cars_union(spark, folder), CAR_FIELDS)


def cars_json_to_parquet(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parsed cars written as a Parquet folder (replacing it) and read back."""
    out = out or run_folder(spark, "cars_json_to_parquet")
    files.write_parquet(parsed_cars(spark, folder), out, mode="overwrite")
    return spark.read.parquet(out)


def cars_json_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parsed cars written as line-delimited JSON and read back with the written schema."""
    out = out or run_folder(spark, "cars_json_roundtrip")
    df = parsed_cars(spark, folder)
    files.write_json(df, out, mode="overwrite")
    return files.read_json(spark, out, df.schema)


class ExpectedFailureMissing(AssertionError):
    """A read that must fail succeeded."""


def cars_year_reencode(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Year written as dd-MM-yyyy JSON text; a strict ISO read fails; the pattern read recovers.

    The strict read is Spark's FAILFAST JSON reader over every column; its failure is the
    expected outcome and a success raises :class:`ExpectedFailureMissing`.
    """
    out = out or run_folder(spark, "cars_year_reencode")
    df = parsed_cars(spark, folder)
    as_text = projection.replace_column(df, "Year", format_date(F.col("Year"), "dd-MM-yyyy"))
    files.write_json(as_text, out, mode="overwrite")
    try:
        strict = files.read_json(spark, out, df.schema, mode="FAILFAST", date_format="yyyy-MM-dd")
        strict.write.format("noop").mode("overwrite").save()
    except Exception as err:
        if "MALFORMED" not in str(err).upper() and "PARSE" not in str(err).upper():
            raise
        log.info("strict ISO read of %s failed as expected: %s", out, str(err).splitlines()[0])
    else:
        if df.where(F.col("Year").isNotNull()).limit(1).count() > 0:
            raise ExpectedFailureMissing("strict ISO read of dd-MM-yyyy dates did not fail")
    return files.read_json(spark, out, df.schema, mode="FAILFAST", date_format="dd-MM-yyyy")


def json_compression_roundtrip(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Parsed cars written as JSON under each codec; each folder read back and compared.

    One row per codec: rows read back, and whether they equal the written rows as a
    multiset (by fingerprint, see :mod:`sluice.operators.compare`).
    """
    out = out or run_folder(spark, "json_compression_roundtrip")
    df = files.stored(spark, parsed_cars(spark, folder), f"{out}/source")
    copies = {}
    for codec in files.JSON_CODECS:
        path = f"{out}/{codec}"
        files.write_json(df, path, mode="overwrite", compression=codec)
        copies[codec] = files.read_json(spark, path, df.schema)
    report = compare_copies(df, copies)
    return report.select(F.col("name").alias("codec"), "rows", "same")


def save_mode_sequence(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parsed cars written five times to one Parquet folder under each save mode in turn."""
    out = out or run_folder(spark, "save_mode_sequence")
    modes = ["overwrite", "append", "ignore", "errorIfExists", "overwrite"]
    source = files.stored(spark, parsed_cars(spark, folder), f"{out}/source")
    steps = files.apply_save_modes(spark, source, f"{out}/target", modes)
    return spark.createDataFrame(
        [(s.step, s.mode, s.failed, s.rows_after) for s in steps],
        "step int, mode string, failed boolean, rows_after bigint",
    )


def cars_output_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Data files of the cars Parquet folder with their size and row count."""
    out = run_folder(spark, "output_manifest")
    cars_json_to_parquet(spark, folder, out)
    return output_manifest(spark, out)


CAR_NAMES_BY_ORIGIN_SQL = f"SELECT DISTINCT Origin, Name FROM ({BOTH_CAR_BATCHES_SQL})"


# Car records of the second batch that the first one lacks (DuckDB SQL).
APPENDED_CARS_SQL = f"SELECT {_NINE} FROM ({MORE_CAR_ROWS_SQL}) EXCEPT SELECT {_NINE} FROM ({CAR_ROWS_SQL})"


def more_cars_incremental_append(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Append the second batch's new car records to those stored, and return what was added.

    The batch is sent twice, as after a repeated delivery; the second time adds nothing.
    """
    out = out or run_folder(spark, "more_cars_incremental_append")
    store = f"{out}/cars"
    files.write_parquet(rows.distinct_rows(parsed_cars(spark, folder), CAR_FIELDS), store, mode="overwrite")
    batch = parse_cars(landed(spark, folder, "more_car_json"), corrupt=None)
    added = [files.append_new_records(spark, batch, store, f"{out}/added_{i}") for i in (1, 2)]
    return added[0].union(added[1])


def cars_distinct_names_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct car names of each exact origin value over both batches."""
    return rows.distinct_rows(more_cars_union(spark, folder, ["Origin", "Name"]).select("Origin", "Name"))


def cars_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Name, weight and fuel use of each car under headings for readers, with spaces in them."""
    headed = projection.rename_columns(
        parsed_cars(spark, folder, ["Name", "Weight_in_lbs", "Miles_per_Gallon"]),
        {"Weight_in_lbs": "Weight in lbs", "Miles_per_Gallon": "Miles per gallon"},
    )
    return headed.select("line_id", "Name", "`Weight in lbs`", "`Miles per gallon`")
