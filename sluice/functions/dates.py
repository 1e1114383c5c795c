"""Date text to calendar dates, and dates back to text.

Spark's pattern parser reads a two-digit year ``yy`` as 2000-2099 and accepts a day written
with three digits under ``d``.  Landed files use two-digit years for both centuries, so
:func:`parse_date_text` checks the shape of the text first, then tries the patterns in order
and moves two-digit years above a pivot back by a century.  Everything here is a built-in
Spark expression: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes the whole text must have for each supported pattern (Java regular expressions).
# A month is three letters; the parser then checks it is an English abbreviation in any case.
PATTERN_SHAPES = {
    "d-MMM-yy": r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$",
    "d MMM yy": r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{2}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "dd-MM-yyyy": r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$",
    "MMM d yyyy": r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{4}$",
}

# Release dates in film records: the patterns accepted, in the order they are tried.
RELEASE_DATE_PATTERNS = ("d-MMM-yy", "d MMM yy", "yyyy-MM-dd")

# Two-digit years from this one upward belong to the 1900s (30-99 -> 1930-1999).
TWO_DIGIT_YEAR_PIVOT = 30


@dataclass(frozen=True)
class DateRule:
    """Patterns tried in order, and the two-digit-year pivot for ``yy`` patterns."""

    patterns: Sequence[str] = RELEASE_DATE_PATTERNS
    pivot: int = TWO_DIGIT_YEAR_PIVOT


def _shape(pattern: str) -> str:
    try:
        return PATTERN_SHAPES[pattern]
    except KeyError:
        raise ValueError(f"no shape known for date pattern {pattern!r}") from None


def _one_pattern(text: Column, pattern: str, pivot: int) -> Column:
    parsed = F.try_to_date(text, pattern)
    if "yyyy" not in pattern and "yy" in pattern:
        parsed = F.when(
            F.year(parsed) >= 2000 + pivot, F.add_months(parsed, -1200)
        ).otherwise(parsed)
    return F.when(text.rlike(_shape(pattern)), parsed)


def parse_date_text(text: Column, rule: DateRule = DateRule()) -> Column:
    """Struct ``(date, pattern)``: the first pattern whose whole text is a real date.

    Both fields are null when no pattern matches or the text is null.
    """
    branches = [(_one_pattern(text, p, rule.pivot), p) for p in rule.patterns]
    date = F.coalesce(*[b for b, _ in branches])
    pattern = F.coalesce(*[F.when(b.isNotNull(), F.lit(p)) for b, p in branches])
    return F.struct(date.alias("date"), pattern.alias("pattern"))


def format_date(date: Column, pattern: str = "dd-MM-yyyy") -> Column:
    """Date as text in ``pattern``; null stays null."""
    return F.date_format(date, pattern)
