"""Jobs over the landed film files (``movie_json``).

Ingest parses each non-blank line with the declared film schema and resolves the release
date text under its accepted patterns; the other jobs reshape, total, de-duplicate or export
the parsed films.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions.dates import parse_date_text
from sluice.functions.totals import null_safe_total, strict_total
from sluice.operators import projection, rows
from sluice.operators.quality import require_well_formed
from sluice.operators.similar import one_edit_pairs
from sluice.plans.common import MOVIE_FIELDS, RELEASE_DATES, jdbc_target, landed, movies, parse_movies
from sluice.plans.statements import (
    MOVIE_KINDS,
    inferred_schema_sql,
    json_lines_sql,
    release_date_sql,
    release_pattern_sql,
)
from sluice.sinks import files
from sluice.sources import jdbc, json_lines
from sluice.sources.json_inference import infer_json_lines_schema, is_one_object, schema_rows
from sluice.sources.json_lines import JSON_OPTIONS
from sluice.workspace import run_folder

PARSED_MOVIE = ["line_id", *MOVIE_FIELDS]
REVENUE = ["US_Gross", "Worldwide_Gross", "US_DVD_Sales"]

# DuckDB statements of what the film jobs return, over the landing tables as views.
_SIXTEEN = ", ".join(MOVIE_FIELDS)
_MOVIE_PARSE = json_lines_sql("movie_json", MOVIE_KINDS)
# Parsed film lines with the flag column.
MOVIE_ROWS_SQL = f"SELECT line_id, {_SIXTEEN}, corrupt FROM ({_MOVIE_PARSE})"
# Parsed film lines without the flag column.
PARSED_MOVIES_SQL = f"SELECT line_id, {_SIXTEEN} FROM ({MOVIE_ROWS_SQL})"
# The 16 film fields of every parsed line.
MOVIE_RECORDS_SQL = f"SELECT {_SIXTEEN} FROM ({MOVIE_ROWS_SQL})"
WELL_RATED_COMEDIES_SQL = (
    f"SELECT * FROM ({PARSED_MOVIES_SQL}) WHERE Major_Genre = 'Comedy' AND IMDB_Rating > 6"
)
MOVIE_TITLE_GROSS_SQL = f"SELECT line_id, Title, US_Gross FROM ({PARSED_MOVIES_SQL})"
MOVIE_GROSS_COLUMNS_SQL = f"SELECT line_id, US_Gross, Worldwide_Gross FROM ({PARSED_MOVIES_SQL})"
MOVIES_FILLED_GROSS_SQL = f"""
SELECT line_id, Title, coalesce(US_Gross, 0) AS US_Gross,
       coalesce(Worldwide_Gross, 0) AS Worldwide_Gross, coalesce(US_DVD_Sales, 0) AS US_DVD_Sales,
       Production_Budget, Release_Date, MPAA_Rating, Running_Time_min, Distributor, Source,
       Major_Genre, Creative_Type, Director, Rotten_Tomatoes_Rating, IMDB_Rating, IMDB_Votes
FROM ({PARSED_MOVIES_SQL})
"""
MOVIE_GROSS_SUMS_SQL = (
    "SELECT line_id, Title, US_Gross + Worldwide_Gross + US_DVD_Sales AS Gross_Sum "
    f"FROM ({PARSED_MOVIES_SQL})"
)
MOVIE_TOTAL_PROFITS_SQL = f"""
SELECT line_id, Title, coalesce(US_Gross, 0) AS US_Gross,
       coalesce(Worldwide_Gross, 0) AS Worldwide_Gross, coalesce(US_DVD_Sales, 0) AS US_DVD_Sales,
       coalesce(US_Gross, 0) + coalesce(Worldwide_Gross, 0) + coalesce(US_DVD_Sales, 0) AS Total_Profit
FROM ({PARSED_MOVIES_SQL})
"""
COMEDY_TOTAL_PROFITS_SQL = f"""
SELECT line_id, Title,
       coalesce(US_Gross, 0) + coalesce(Worldwide_Gross, 0) + coalesce(US_DVD_Sales, 0) AS Total_Profit
FROM ({WELL_RATED_COMEDIES_SQL})
"""
# Schema of the landed film JSON inferred from every line.
MOVIE_INFERRED_SCHEMA_SQL = inferred_schema_sql("movie_json")
DISTINCT_MOVIES_SQL = f"SELECT DISTINCT {_SIXTEEN} FROM ({PARSED_MOVIES_SQL})"
# Release-date text of one-object lines where it is a JSON string, its pattern and its date.
RELEASE_DATES_SQL = f"""
SELECT line_id, s_Release_Date AS release_text,
       {release_pattern_sql('s_Release_Date')} AS pattern,
       {release_date_sql('s_Release_Date')} AS release_date
FROM ({_MOVIE_PARSE}) WHERE is_object AND t_Release_Date = 'VARCHAR'
"""

# Films, takings and mean rating by genre and release year, with both levels of totals.
GENRE_YEAR_TOTALS_SQL = f"""
SELECT CASE grouping(Major_Genre, release_year) WHEN 0 THEN 'year' WHEN 1 THEN 'genre' ELSE 'all' END AS level,
       Major_Genre, release_year, count(*) AS films,
       CAST(sum(CAST(coalesce(US_Gross, 0) AS HUGEINT) + coalesce(Worldwide_Gross, 0)
                + coalesce(US_DVD_Sales, 0)) AS DECIMAL(38, 0)) AS Total_Profit,
       avg(CAST(IMDB_Rating AS DOUBLE)) AS mean_rating
FROM (SELECT *, CAST(year(Release_Date) AS INTEGER) AS release_year FROM ({DISTINCT_MOVIES_SQL}))
GROUP BY ROLLUP (Major_Genre, release_year)
"""

# Number of film lines that hold anything besides white space (DuckDB SQL).
MOVIE_LINE_COUNT_SQL = """
SELECT count(*) AS rows FROM movie_json WHERE NOT regexp_matches(value, '^\\s*$')
"""


def movies_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank film line parsed with the declared schema; ``corrupt`` flags bad lines."""
    return movies(spark, folder)


def parsed_movies(spark: SparkSession, folder: str, fields: Sequence[str] = MOVIE_FIELDS) -> DataFrame:
    """Parsed films without the flag column (flagged rows kept as parsed); parses ``fields`` only."""
    schema = schemas.only_fields(schemas.MOVIE, fields)
    return parse_movies(landed(spark, folder, "movie_json"), schema=schema, corrupt=None)


def movies_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of parsed film rows: the non-blank lines, malformed ones included.

    The parser turns every line it keeps into exactly one row, so the count needs the line
    selection only, not the parse.
    """
    return rows.row_count(json_lines.lines_parsed(landed(spark, folder, "movie_json")))


def movies_strict_read(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed films, or an error naming a malformed line when there is any."""
    place = ("line_id", "file_name", "line_no")
    parsed = files.stored(spark, movies(spark, folder, keep=place), run_folder(spark, "movies_strict_read"))
    return require_well_formed(parsed, where=place).select(*PARSED_MOVIE)


def movies_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Schema of the landed film JSON inferred from all lines, as (position, name, type)."""
    schema = infer_json_lines_schema(spark, landed(spark, folder, "movie_json"))
    return schema_rows(spark, schema)


def movies_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Release-date text of each one-object line, the pattern it matched and its date.

    The field is read as a ``variant`` so that only JSON strings count: a line whose
    Release_Date is absent, null, a number or any other kind gives no row.
    """
    lines = landed(spark, folder, "movie_json")
    value = F.col("value")
    release = F.from_json(value, "Release_Date VARIANT", JSON_OPTIONS)["Release_Date"]
    parsed = lines.select(
        "line_id",
        is_one_object(value).alias("one_object"),
        release.alias("release"),
    ).where(F.col("one_object") & (F.schema_of_variant("release") == "STRING"))
    text = F.variant_get("release", "$", "string")
    resolved = parse_date_text(text, RELEASE_DATES)
    return parsed.select(
        "line_id",
        text.alias("release_text"),
        resolved["pattern"].alias("pattern"),
        resolved["date"].alias("release_date"),
    )


def well_rated_comedies(
    spark: SparkSession, folder: str, fields: Sequence[str] = MOVIE_FIELDS
) -> DataFrame:
    """Films of genre exactly ``Comedy`` rated above 6; ``fields`` must hold genre and rating."""
    df = parsed_movies(spark, folder, fields)
    return df.where((F.col("Major_Genre") == "Comedy") & (F.col("IMDB_Rating") > 6))


def movies_title_gross(spark: SparkSession, folder: str) -> DataFrame:
    """Title and domestic gross of every parsed film."""
    return parsed_movies(spark, folder, ["Title", "US_Gross"])


def movies_gross_columns_regex(
    spark: SparkSession, folder: str, pattern: str = ".*Gross"
) -> DataFrame:
    """line_id and the film columns whose whole name matches ``pattern``; parses only these."""
    wanted = projection.matching_names(MOVIE_FIELDS, pattern)
    return parsed_movies(spark, folder, wanted)


def movies_fill_gross_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Missing gross and DVD figures replaced by 0; every other column as parsed."""
    return projection.fill_nulls(parsed_movies(spark, folder), 0, REVENUE)


def movies_gross_sum_strict(spark: SparkSession, folder: str) -> DataFrame:
    """US + worldwide gross + DVD sales; null when any of them is missing."""
    df = parsed_movies(spark, folder, ["Title", *REVENUE])
    return df.select("line_id", "Title", strict_total(REVENUE).alias("Gross_Sum"))


def total_profit(df: DataFrame) -> DataFrame:
    """Revenue columns with null as 0 and their sum as Total_Profit (no budget subtracted)."""
    filled = projection.fill_nulls(df, 0, REVENUE)
    return filled.select(
        "line_id", "Title", *REVENUE, null_safe_total(REVENUE).alias("Total_Profit")
    )


def movies_total_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Each film's US gross + worldwide gross + DVD sales, missing figures counted as 0."""
    return total_profit(parsed_movies(spark, folder, ["Title", *REVENUE]))


def comedy_total_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Total takings of every well-rated comedy."""
    fields = ["Title", "Major_Genre", "IMDB_Rating", *REVENUE]
    return total_profit(well_rated_comedies(spark, folder, fields)).select(
        "line_id", "Title", "Total_Profit"
    )


def movies_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct film records over the 16 fields."""
    return rows.distinct_rows(parsed_movies(spark, folder), MOVIE_FIELDS)


def movies_genre_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Films, total takings and mean rating per genre and release year, per genre, and overall.

    ``level`` (``year``, ``genre``, ``all``) tells a subtotal from a group whose genre or date is
    null.  Takings add up exactly, missing figures counting as 0.  The subtotals are built from
    the groups of the finest level, not from the films.
    """
    takings = [F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,0)") for c in REVENUE]
    groups = (
        movies_distinct_rows(spark, folder)
        .groupBy("Major_Genre", F.year("Release_Date").alias("release_year"))
        .agg(
            F.count("*").alias("films"),
            F.sum(takings[0] + takings[1] + takings[2]).alias("takings"),
            F.sum(F.col("IMDB_Rating").cast("double")).alias("ratings"),
            F.count("IMDB_Rating").alias("rated"),
        )
    )
    level = F.when(F.grouping_id() == 0, "year").when(F.grouping_id() == 1, "genre").otherwise("all")
    return (
        groups.rollup("Major_Genre", "release_year")
        .agg(
            level.alias("level"),
            F.sum("films").alias("films"),
            F.sum("takings").cast("decimal(38,0)").alias("Total_Profit"),
            F.try_divide(F.sum("ratings"), F.sum("rated")).alias("mean_rating"),
        )
        .select("level", "Major_Genre", "release_year", "films", "Total_Profit", "mean_rating")
    )


def movies_json_to_parquet(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parsed films written as a Parquet folder (replacing it) and read back."""
    out = out or run_folder(spark, "movies_json_to_parquet")
    files.write_parquet(parsed_movies(spark, folder), out, mode="overwrite")
    return spark.read.parquet(out)


def movies_title_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Film titles that differ by one character, with the number of different films under each.

    ``digits_differ`` marks titles that differ in their number, as parts of a series do.
    """
    films = movies_distinct_rows(spark, folder).where("Title IS NOT NULL")
    counts = films.groupBy("Title").agg(F.count("*").alias("films"))
    pairs = one_edit_pairs(counts, "Title")
    for side in "ab":
        pairs = pairs.join(counts.select(F.col("Title").alias(side), F.col("films").alias(f"films_{side}")), side)
    digits = [F.regexp_replace(side, "[^0-9]", "") for side in "ab"]
    return pairs.select(
        F.col("a").alias("title_a"), F.col("b").alias("title_b"), "films_a", "films_b", (digits[0] != digits[1]).alias("digits_differ")
    )


def movies_iso_json_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parsed films written as JSON with ISO dates and read back with the declared schema."""
    out = out or run_folder(spark, "movies_iso_json_export")
    df = parsed_movies(spark, folder)
    files.write_json(df, out, mode="overwrite", date_format="yyyy-MM-dd")
    return files.read_json(spark, out, df.schema, date_format="yyyy-MM-dd")


def movies_tsv_lossless_roundtrip(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Parsed films as tab-separated text that reads back to exactly the same rows."""
    out = out or run_folder(spark, "movies_tsv_lossless_roundtrip")
    df = parsed_movies(spark, folder)
    files.write_delimited(df, out, files.LOSSLESS_TSV)
    return files.read_delimited(spark, out, df.schema, files.LOSSLESS_TSV)


def movies_tsv_reference_export(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Parsed films as tab-separated text with header, empty null text and dd MMM yy dates.

    Returns the folder read back with the same settings; this format is lossy (see
    :data:`sluice.sinks.files.LEGACY_TSV`).
    """
    out = out or run_folder(spark, "movies_tsv_reference_export")
    df = parsed_movies(spark, folder).select(*MOVIE_FIELDS)
    files.write_delimited(df, out, files.LEGACY_TSV)
    return spark.read.schema(df.schema).options(
        **dict(files.LEGACY_TSV.read_options(), mode="PERMISSIVE")
    ).csv(out)


def movies_db_roundtrip(
    spark: SparkSession, folder: str, table: str | None = None
) -> DataFrame:
    """Parsed films replace a database table, which is read back with the declared types.

    Without a name each run writes a table of its own, so results read later don't change.
    """
    table = table or f"movies_{uuid.uuid4().hex}"
    target = jdbc_target(spark)
    df = parsed_movies(spark, folder)
    jdbc.write_table(df, target, table, mode="overwrite")
    return jdbc.read_table_in_ranges(spark, target, table, "line_id", schema=df.schema)


# Figures that split the exported films into parts to read back: most films have one of them.
EXPORT_RANGES = ["IMDB_Votes", "Worldwide_Gross", "US_Gross", "Production_Budget", "Running_Time_min"]


def export_fanout(
    spark: SparkSession,
    parsed: DataFrame,
    out: str,
    target: jdbc.JdbcTarget,
    table: str = '"public".movies',
) -> DataFrame:
    """Export parsed films three ways from one parse, then read the table back.

    The parse runs once: its result is stored as snappy Parquet, and the tab-separated
    export and the database load both read that Parquet folder.  Every sink overwrites, so
    a rerun replaces all three outputs.
    """
    parquet_path, tsv_path = f"{out}/parquet", f"{out}/tsv"
    files.write_parquet(parsed, parquet_path, mode="overwrite", compression="snappy")
    stored = spark.read.parquet(parquet_path)
    files.write_delimited(stored, tsv_path, files.LEGACY_TSV, mode="overwrite")
    jdbc.write_table(stored, target, table, mode="overwrite")
    # The films have no key, and few of them have most of the votes and takings.
    ranges = max(jdbc.MIN_RANGES, math.ceil(stored.count() / jdbc.ROWS_PER_RANGE))
    parts = jdbc.balanced_predicates(stored, EXPORT_RANGES, ranges)
    return jdbc.read_table_in_parts(spark, target, table, parts, schema=schemas.MOVIE)


def movies_export_fanout(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    target: jdbc.JdbcTarget | None = None,
) -> DataFrame:
    """The 16 film fields exported as TSV, Parquet and the table public.movies, read back."""
    out = out or run_folder(spark, "movies_export_fanout")
    parsed = parsed_movies(spark, folder).select(*MOVIE_FIELDS)
    return export_fanout(spark, parsed, out, target or jdbc_target(spark))
