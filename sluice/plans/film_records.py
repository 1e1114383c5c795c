"""One current record for each film, kept up to date as re-sent and corrected film lines land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.common import MOVIE_FIELDS, landed, parse_movies
from sluice.plans.movies import MOVIE_ROWS_SQL
from sluice.sinks.files import write_parquet
from sluice.workspace import run_folder

# Title and release date together identify a film, since remakes share titles.
FILM = ["Title", "Release_Date"]
FIGURES = [name for name in MOVIE_FIELDS if name not in FILM]

_LATEST = [
    c if c in FILM else f"arg_max({c}, (landed_at, line_id)) FILTER ({c} IS NOT NULL) AS {c}" for c in MOVIE_FIELDS
]
# The last known value of every field of each film (DuckDB SQL).
CURRENT_FILMS_SQL = f"""
SELECT {", ".join(_LATEST)}
FROM ({MOVIE_ROWS_SQL}) JOIN (SELECT line_id, landed_at FROM movie_json) USING (line_id)
WHERE Title IS NOT NULL AND Release_Date IS NOT NULL GROUP BY Title, Release_Date
"""


def film_statements(lines: DataFrame) -> DataFrame:
    """What each landed film line says: the fields of :data:`FILM`, ``line_id``, and every other field it
    fills, with the time of landing."""
    parsed = parse_movies(lines, keep=("line_id", "landed_at"))
    said = [F.when(F.col(c).isNotNull(), F.struct("landed_at", "line_id", F.col(c).alias("value"))).alias(c) for c in FIGURES]
    return parsed.select("line_id", *FILM, *said)


def merged_records(*tables: DataFrame) -> DataFrame:
    """The latest statement of every field of each film in ``tables``: statements or stored records.

    A missing figure erases nothing, and merging the same statements again changes nothing.
    """
    together = tables[0].select(*FILM, *FIGURES)
    for table in tables[1:]:
        together = together.unionByName(table.select(*FILM, *FIGURES))
    known = together.where(" AND ".join(f"{c} IS NOT NULL" for c in FILM))
    return known.groupBy(*FILM).agg(*[F.max(c).alias(c) for c in FIGURES])


def merge_films(lines: DataFrame, out: str, stored: str | None = None) -> DataFrame:
    """Merge landed film ``lines`` into the records stored in the folder ``stored``, if any.

    The new records go to the new folder ``out``, which a later run takes as ``stored``.  Lines without
    title or release date go to ``<out>_review``, with their ``line_id``.
    """
    spark, said = lines.sparkSession, film_statements(lines)
    write_parquet(merged_records(said, *([spark.read.parquet(stored)] if stored else [])), out, mode="overwrite")
    nameless = said.where(" OR ".join(f"{c} IS NULL" for c in FILM))
    write_parquet(nameless.select("line_id", *FILM), f"{out}_review", mode="overwrite")
    return current_values(spark.read.parquet(out))


def current_values(records: DataFrame) -> DataFrame:
    """Stored records as plain film rows."""
    return records.select(*[F.col(c) if c in FILM else F.col(f"{c}.value").alias(c) for c in MOVIE_FIELDS])


def movies_current_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The current record of every landed film."""
    return merge_films(landed(spark, folder, "movie_json"), out or run_folder(spark, "movies_current_records"))
