"""Checks of what ingestion made of the landed files: every line, and every declared field."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import schemas
from sluice.plans.common import CAR_FIELDS, MOVIE_FIELDS, landed, parse_cars, parse_movies, parse_stocks
from sluice.plans.statements import CAR_KINDS, MOVIE_KINDS, json_lines_sql
from sluice.plans.stocks import STOCK_ROWS_SQL
from sluice.plans.texts import text_lines
from sluice.sources.json_inference import READ_OPTIONS, is_one_object
from sluice.sources.json_lines import CORRUPT, JSON_OPTIONS

_INGESTED = " UNION ALL ".join(
    f"SELECT '{source}' AS source, line_id, corrupt IS NOT NULL AS bad FROM ({rows})"
    for source, rows in (
        ("stock_csv", STOCK_ROWS_SQL),
        ("movie_json", json_lines_sql("movie_json", MOVIE_KINDS)),
        ("car_json", json_lines_sql("car_json", CAR_KINDS)),
        ("more_car_json", json_lines_sql("more_car_json", CAR_KINDS)),
        ("sample_text", "SELECT line_id, NULL AS corrupt FROM sample_text"),
    )
)
_LANDED = " UNION ALL ".join(
    f"SELECT '{source}' AS source, line_id, file_name, line_no, landed_at FROM {source}"
    for source in ("stock_csv", "movie_json", "car_json", "more_car_json", "sample_text")
)
# Lines of each landed file by what ingestion made of them (DuckDB SQL).
FILE_RECONCILIATION_SQL = f"""
SELECT source, file_name, min(landed_at) AT TIME ZONE 'UTC' AS landed_at, count(*) AS lines,
       count(*) FILTER (NOT bad) AS loaded, count(*) FILTER (bad) AS flagged,
       count(*) FILTER (bad IS NULL) AS skipped, min(line_no) FILTER (bad) AS first_flagged_line
FROM ({_LANDED}) LEFT JOIN ({_INGESTED}) USING (source, line_id)
GROUP BY source, file_name
"""

# Filled, missing and unreadable fields of the lines that are one JSON object (DuckDB SQL).
FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{source}' AS source, '{field}' AS field, count({field}) AS filled, "
    f"count(*) FILTER (t_{field} IS NULL OR t_{field} = 'NULL') AS missing, "
    f"count(*) FILTER (t_{field} <> 'NULL' AND {field} IS NULL) AS failed, "
    f"count(DISTINCT {field}) AS distinct_values FROM ({json_lines_sql(source, kinds)}) WHERE is_object"
    for source, kinds in (("car_json", CAR_KINDS), ("more_car_json", CAR_KINDS), ("movie_json", MOVIE_KINDS))
    for field, _ in kinds
)


def landed_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed file: its lines, and how many were loaded, flagged and skipped.

    Landed and ingested lines are counted per file in each task before anything is shuffled, so
    no line is joined to its ingested row.
    """
    place = ("file_name", "line_no")

    def ingested(source: str) -> DataFrame:
        lines = landed(spark, folder, source)
        if source == "stock_csv":
            return parse_stocks(lines, keep=place)
        if source == "movie_json":
            return parse_movies(lines, keep=place)
        if source == "sample_text":
            return text_lines(lines).withColumn(CORRUPT, F.lit(None).cast("string"))
        return parse_cars(lines, keep=place)

    def counted(source: str) -> DataFrame:
        bad = F.col(CORRUPT).isNotNull()
        all_lines = landed(spark, folder, source).groupBy("file_name").agg(
            F.min("landed_at").alias("landed_at"), F.count("*").alias("lines")
        )
        parsed = ingested(source).groupBy("file_name").agg(
            F.count_if(~bad).alias("loaded"),
            F.count_if(bad).alias("flagged"),
            F.min(F.when(bad, F.col("line_no"))).alias("first_flagged_line"),
        )
        return all_lines.unionByName(parsed, allowMissingColumns=True).select(F.lit(source).alias("source"), "*")

    sources = ("stock_csv", "movie_json", "car_json", "more_car_json", "sample_text")
    parts = reduce(DataFrame.unionByName, [counted(s) for s in sources])

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    return parts.groupBy("source", "file_name").agg(
        F.min("landed_at").alias("landed_at"),
        total("lines").alias("lines"),
        total("loaded").alias("loaded"),
        total("flagged").alias("flagged"),
        (total("lines") - total("loaded") - total("flagged")).alias("skipped"),
        F.min("first_flagged_line").alias("first_flagged_line"),
    )


def profile_fields(lines: DataFrame, parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """``field``, ``filled``, ``missing``, ``failed`` and ``distinct_values`` of landed JSON.

    ``parsed`` holds the fields of ``schema`` and the landed ``value``.  Only lines that are one
    JSON object count.  A field is missing when its key is absent or null, and failed when
    its value became null in the parse.  Every field has a row, also if no line counts.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    one_object = parsed.where(is_one_object(F.col("value"))).withColumn(
        "given", F.from_json("value", as_text, JSON_OPTIONS)
    )

    def state(field: T.StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            value = F.when(value == 0, F.lit(0).cast(field.dataType)).otherwise(value)  # -0 is 0
        return F.struct(
            F.lit(field.name).alias("field"),
            value.cast("string").alias("content"),
            F.col(f"given.{field.name}").isNull().alias("absent"),
        )

    # Equal values meet in each task before the shuffle, so a frequent one costs a row per task.
    values = (
        one_object.select(F.inline(F.array(*[state(f) for f in schema])))
        .groupBy("field", "content", "absent")
        .agg(F.count("*").alias("n"))
    )
    filled = F.col("content").isNotNull()
    counts = values.groupBy("field").agg(
        F.sum(F.when(filled, F.col("n"))).alias("filled"),
        F.sum(F.when(~filled & F.col("absent"), F.col("n"))).alias("missing"),
        F.sum(F.when(~filled & ~F.col("absent"), F.col("n"))).alias("failed"),
        F.count_if(filled).alias("distinct_values"),
    )
    fields = lines.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f.name) for f in schema])).alias("field"))
    return fields.join(counts, "field", "left").na.fill(0)


def json_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How often each declared field of the car and film JSON is filled, missing or unreadable."""
    sources = (
        ("car_json", parse_cars, schemas.CAR),
        ("more_car_json", parse_cars, schemas.CAR),
        ("movie_json", parse_movies, schemas.MOVIE),
    )
    parts = []
    for source, parse, schema in sources:
        lines = landed(spark, folder, source)
        profile = profile_fields(lines, parse(lines, keep=("value",), corrupt=None), schema)
        parts.append(profile.select(F.lit(source).alias("source"), "*"))
    return reduce(DataFrame.unionByName, parts)


def key_types(lines: DataFrame) -> DataFrame:
    """Every top-level ``field`` and value ``type`` in landed JSON ``lines``, with how often and since when it came.

    Only lines that are exactly one object count.  A number is an ``integer`` when written without
    decimal point and exponent.
    """
    value = F.col("value")
    one = lines.where(is_one_object(value))
    texts = F.from_json(value, "map<string,string>", READ_OPTIONS)
    found = one.select(
        "line_id", "file_name", "landed_at", texts.alias("texts"),
        F.explode(F.from_json(value, "map<string,variant>", READ_OPTIONS)).alias("field", "v"),
    ).withColumn("kind", F.schema_of_variant("v"))
    kind = F.coalesce("kind", F.lit("VOID"))
    written_whole = F.col("texts")[F.col("field")].rlike("^-?[0-9]+$")
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    type_name = F.when(F.lit(False), "")
    for start, name in names.items():
        type_name = type_name.when(kind.startswith(start), name)
    type_name = type_name.when(written_whole, "integer").otherwise("fraction")
    landing = F.struct("landed_at", "line_id", "file_name")
    return (
        found.groupBy("field", type_name.alias("type"))
        .agg(F.count("*").alias("lines"), F.min(landing).alias("first"), F.max("landed_at").alias("last_landed_at"))
        .select("field", "type", "lines", F.col("first.file_name").alias("first_file"), F.col("first.landed_at").alias("first_landed_at"), "last_landed_at")
    )


def json_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every key and value type that the landed JSON files brought, and which file brought it first."""
    sources = {"car_json": CAR_FIELDS, "more_car_json": CAR_FIELDS, "movie_json": MOVIE_FIELDS}
    found = [
        key_types(landed(spark, folder, table)).select(F.lit(table).alias("source"), "*", F.col("field").isin(fields).alias("declared"))
        for table, fields in sources.items()
    ]
    return found[0].unionByName(found[1]).unionByName(found[2])
