"""Column-level reshaping: pick, drop, rename, fill and replace columns.

Spark silently ignores an unknown name in ``drop`` and ``withColumnRenamed``; these helpers
raise instead, so a misspelt column name fails the job rather than passing data through
unchanged.  Everything here changes only the plan: no data moves and no job runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame


class UnknownColumnError(ValueError):
    """A named column does not exist in the DataFrame."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise :class:`UnknownColumnError` unless every name is a column (exact spelling)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise UnknownColumnError(f"unknown columns {missing}; available {df.columns}")


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, raising when one of them does not exist."""
    require_columns(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, raising when a source column does not exist."""
    require_columns(df, mapping)
    return df.withColumnsRenamed(dict(mapping))


def fill_nulls(df: DataFrame, value, columns: Sequence[str]) -> DataFrame:
    """Replace nulls in ``columns`` by ``value``; column types are kept."""
    require_columns(df, columns)
    return df.fillna(value, subset=list(columns))


def replace_column(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Replace a column in place (same position), possibly changing its type."""
    require_columns(df, [name])
    return df.withColumn(name, expression)


def matching_names(names: Sequence[str], pattern: str) -> list[str]:
    """The names that match ``pattern`` as a whole, case-sensitively; an error if none does."""
    matched = [name for name in names if re.fullmatch(pattern, name)]
    if not matched:
        raise UnknownColumnError(f"no column matches {pattern!r}; available {list(names)}")
    return matched


def select_matching(df: DataFrame, pattern: str, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, then every other column whose whole name matches ``pattern``.

    Matching is case-sensitive and against the whole name, in column order.  A pattern that
    matches no column is an error, not an empty selection.
    """
    return df.select(*keep, *matching_names([c for c in df.columns if c not in keep], pattern))


def unique_column_names(df: DataFrame) -> DataFrame:
    """Rename repeated column names (``a``, ``a`` -> ``a``, ``a_2``) by position.

    A projection such as ``select("a", "*")`` repeats names; after this step every name
    refers to one column and the first occurrence keeps the plain name.
    """
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        seen[c] = seen.get(c, 0) + 1
        names.append(c if seen[c] == 1 else f"{c}_{seen[c]}")
    return df.toDF(*names)
