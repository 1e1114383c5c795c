"""Row-level operators: filters, appends, de-duplication, counts and ordered previews.

Filters and projections are narrow; Catalyst pushes them towards the scan.  Appending two
tables is a plain ``Union`` with no shuffle.  De-duplication and distinct values aggregate
partially on each partition before the shuffle, so a value held by a third of all rows
costs one row per partition in the exchange.  An ordered preview keeps the best ``n`` rows
per partition (``TakeOrderedAndProject``) and never sorts the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.projection import require_columns


def where_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; a null never matches."""
    require_columns(df, [column])
    return df.where(F.col(column) == F.lit(value))


def where_sql(df: DataFrame, condition: str) -> DataFrame:
    """Rows for which a SQL boolean expression is true (null counts as false)."""
    return df.where(F.expr(condition))


def append_positional(
    parts: Sequence[tuple[str, DataFrame]], source_column: str = "source"
) -> DataFrame:
    """Stack tables by column position, keeping duplicates; each row names its source.

    All parts must have the same number of columns; the first part's names win.
    """
    tagged = [df.select(F.lit(name).alias(source_column), *df.columns) for name, df in parts]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.union(df)
    return out


def append_by_name(
    parts: Sequence[tuple[str, DataFrame]], source_column: str = "source"
) -> DataFrame:
    """Stack tables by column name, keeping duplicates; missing columns become null.

    Columns come in first-seen order across the parts.
    """
    tagged = [df.select(F.lit(name).alias(source_column), *df.columns) for name, df in parts]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` (all by default); null equals null."""
    if columns is not None:
        require_columns(df, columns)
        df = df.select(*columns)
    return df.distinct()


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def first_rows(
    df: DataFrame, n: int, order: Sequence[Column], rank_column: str = "rank"
) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1 in ``rank_column``.

    ``order`` must be a total order (end it with a unique key) for the result to be stable.
    """
    top = df.orderBy(*order).limit(n)
    # The numbering window sees only the n rows kept above, never the table.
    ranked = top.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_column, *df.columns)
