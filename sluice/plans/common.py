"""Shared pieces of the jobs: table locations, parsed sources and the JDBC target.

Every job takes ``(spark, folder)``, where ``folder`` holds the landing tables as
``<table>.parquet``, and returns a DataFrame.  Jobs that write output put it in a new folder
under the session's shared checkpoint folder (see :mod:`sluice.workspace`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice import schemas
from sluice.functions.dates import DateRule
from sluice.sources.delimited_lines import parse_delimited_lines
from sluice.sources.jdbc import JdbcTarget
from sluice.sources.json_lines import CORRUPT, parse_json_lines
from sluice.sources.landed import read_landed, table_path
from sluice.workspace import WorkspaceError

CAR_FIELDS = schemas.field_names(schemas.CAR)
MOVIE_FIELDS = schemas.field_names(schemas.MOVIE)
STOCK_FIELDS = schemas.field_names(schemas.STOCK)

# Date patterns of the film records' release dates, with the two-digit-year pivot.
RELEASE_DATES = DateRule()


def landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The landing table ``table`` stored under ``folder``."""
    return read_landed(spark, table_path(folder, table))


def parse_cars(
    lines: DataFrame, keep=("line_id",), schema=schemas.CAR, corrupt: str | None = CORRUPT
) -> DataFrame:
    """Car JSON lines with the declared car schema; ``corrupt`` flags bad lines."""
    return parse_json_lines(lines, schema, keep=keep, date_format="yyyy-MM-dd", corrupt=corrupt)


def parse_movies(
    lines: DataFrame, keep=("line_id",), schema=schemas.MOVIE, corrupt: str | None = CORRUPT
) -> DataFrame:
    """Film JSON lines with the declared film schema and release-date patterns."""
    dates = {"Release_Date": RELEASE_DATES} if "Release_Date" in schema.fieldNames() else {}
    return parse_json_lines(lines, schema, keep=keep, text_dates=dates, corrupt=corrupt)


def parse_stocks(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """Stock price CSV lines: header skipped, ``MMM d yyyy`` dates, empty fields null."""
    return parse_delimited_lines(
        lines, schemas.STOCK, keep=keep, sep=",", header=True, null_value="",
        date_format="MMM d yyyy",
    )


def cars(spark: SparkSession, folder: str, keep=("line_id",)) -> DataFrame:
    """The landed car lines, parsed."""
    return parse_cars(landed(spark, folder, "car_json"), keep)


def more_cars(spark: SparkSession, folder: str, keep=("line_id",)) -> DataFrame:
    """Second car batch, parsed with the schema of the first car table (not inferred)."""
    car_schema = cars(spark, folder).drop("line_id", "corrupt").schema
    return parse_cars(landed(spark, folder, "more_car_json"), keep, schema=car_schema)


def movies(spark: SparkSession, folder: str, keep=("line_id",)) -> DataFrame:
    """The landed film lines, parsed."""
    return parse_movies(landed(spark, folder, "movie_json"), keep)


def stocks(spark: SparkSession, folder: str, keep=("line_id",)) -> DataFrame:
    """The landed stock price lines, parsed."""
    return parse_stocks(landed(spark, folder, "stock_csv"), keep)


def jdbc_target(spark: SparkSession) -> JdbcTarget:
    """Database connection taken from session settings ``sluice.jdbc.*``.

    ``sluice.jdbc.url`` names the database; ``sluice.jdbc.driver``, ``sluice.jdbc.user`` and
    ``sluice.jdbc.password`` are optional.  Without a URL the jobs use an embedded in-memory
    Derby database, which lives inside the Spark JVM and so only serves local mode; on a
    cluster the URL is required.
    """
    url = spark.conf.get("sluice.jdbc.url", None)
    if not url:
        if not spark.sparkContext.master.startswith("local"):
            raise WorkspaceError("sluice.jdbc.url is not set; executors can't share an embedded database")
        return embedded_database("sluice")
    return JdbcTarget(
        url=url,
        driver=spark.conf.get("sluice.jdbc.driver", None),
        user=spark.conf.get("sluice.jdbc.user", None),
        password=spark.conf.get("sluice.jdbc.password", None),
    )


def embedded_database(name: str) -> JdbcTarget:
    """An in-memory Derby database inside the Spark JVM (local mode only)."""
    return JdbcTarget(
        url=f"jdbc:derby:memory:{name};create=true",
        driver="org.apache.derby.iapi.jdbc.AutoloadedDriver",
        # Derby stores strings as CLOB, which cannot be compared in a pushed-down filter.
        properties={"pushDownPredicate": "false"},
    )
