"""Quarantine of malformed JSON lines across the car, second-batch car and film sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.quality import write_quarantine
from sluice.plans.common import cars, landed, parse_cars, parse_movies
from sluice.plans.statements import CAR_KINDS, MOVIE_KINDS, json_lines_sql
from sluice.workspace import run_folder

_WHERE = ("line_id", "file_name", "line_no", "value")

# Flagged lines of the three JSON sources with their origin (DuckDB SQL).
QUARANTINED_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS source, line_id, file_name, line_no, value "
    f"FROM ({json_lines_sql(table, kinds)}) WHERE corrupt IS NOT NULL"
    for table, kinds in (
        ("car_json", CAR_KINDS), ("more_car_json", CAR_KINDS), ("movie_json", MOVIE_KINDS)
    )
)


def flagged_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every flagged line of the three JSON sources with its origin, exactly as landed."""
    car_schema = cars(spark, folder).drop("line_id", "corrupt").schema
    parts = [
        ("car_json", parse_cars(landed(spark, folder, "car_json"), keep=_WHERE)),
        (
            "more_car_json",
            parse_cars(landed(spark, folder, "more_car_json"), keep=_WHERE, schema=car_schema),
        ),
        ("movie_json", parse_movies(landed(spark, folder, "movie_json"), keep=_WHERE)),
    ]
    out = None
    for source, parsed in parts:
        bad = parsed.where(F.col("corrupt").isNotNull()).select(F.lit(source).alias("source"), *_WHERE)
        out = bad if out is None else out.union(bad)
    return out


def json_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The quarantine table of malformed JSON lines, stored apart from the parsed rows."""
    out = out or run_folder(spark, "json_quarantine")
    return write_quarantine(spark, flagged_json_lines(spark, folder), out)
