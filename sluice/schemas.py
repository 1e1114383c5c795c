"""Declared schemas of the tables sluice ingests.

Field names, order and types are part of the data contract of each source: a landed car
record has nine fields, a film record sixteen, a stock price line three, and the staff table
of the operational database six columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

# One landed line: where it came from, where it sits in its file and its raw text.
LANDED_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Car models.  Year is an ISO yyyy-MM-dd date in the landed JSON.
CAR = T.StructType(
    [
        T.StructField("Name", T.StringType()),
        T.StructField("Miles_per_Gallon", T.DoubleType()),
        T.StructField("Cylinders", T.LongType()),
        T.StructField("Displacement", T.DoubleType()),
        T.StructField("Horsepower", T.LongType()),
        T.StructField("Weight_in_lbs", T.LongType()),
        T.StructField("Acceleration", T.DoubleType()),
        T.StructField("Year", T.DateType()),
        T.StructField("Origin", T.StringType()),
    ]
)

# Film records.  Release_Date is text in one of several day-month-year forms and is
# resolved to a date by sluice.functions.dates after the JSON parse.
MOVIE = T.StructType(
    [
        T.StructField("Title", T.StringType()),
        T.StructField("US_Gross", T.LongType()),
        T.StructField("Worldwide_Gross", T.LongType()),
        T.StructField("US_DVD_Sales", T.LongType()),
        T.StructField("Production_Budget", T.LongType()),
        T.StructField("Release_Date", T.DateType()),
        T.StructField("MPAA_Rating", T.StringType()),
        T.StructField("Running_Time_min", T.IntegerType()),
        T.StructField("Distributor", T.StringType()),
        T.StructField("Source", T.StringType()),
        T.StructField("Major_Genre", T.StringType()),
        T.StructField("Creative_Type", T.StringType()),
        T.StructField("Director", T.StringType()),
        T.StructField("Rotten_Tomatoes_Rating", T.IntegerType()),
        T.StructField("IMDB_Rating", T.FloatType()),
        T.StructField("IMDB_Votes", T.IntegerType()),
    ]
)

# Daily closing prices; the source declares all three fields required.
STOCK = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("price", T.FloatType()),
    ]
)

# Staff table of the operational database.
EMPLOYEE = T.StructType(
    [
        T.StructField("emp_no", T.LongType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("hire_date", T.DateType()),
    ]
)


def with_field(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """Return ``schema`` with one more nullable field at the end."""
    return T.StructType(list(schema.fields) + [T.StructField(name, data_type)])


def only_fields(schema: T.StructType, names: Sequence[str]) -> T.StructType:
    """``schema`` with the named fields alone, in the given order."""
    return T.StructType([schema[name] for name in names])


def ddl(schema: T.StructType) -> str:
    """Column list in DDL form (``a BIGINT, b STRING``), as JDBC ``customSchema`` expects."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def field_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
