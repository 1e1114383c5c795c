"""Row-wise arithmetic over several columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_total(columns: Sequence[str]) -> Column:
    """Sum of the columns; null when any of them is null."""
    return reduce(lambda a, b: a + b, [F.col(c) for c in columns])


def null_safe_total(columns: Sequence[str]) -> Column:
    """Sum of the columns with null counted as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in columns])


def pounds_to_kg(pounds: Column) -> Column:
    """Pounds to kilograms in double precision (divides by the double 2.2)."""
    return pounds / F.lit(2.2)


def pounds_to_kg_decimal(pounds_column: str) -> Column:
    """Pounds to kilograms as SQL divides by the decimal literal 2.2 (exact, 6 decimals)."""
    return F.expr(f"`{pounds_column}` / 2.2")
