"""Date and time column expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short injury dates are month/day/two-digit year, zero padding optional.
SHORT_DATE_FORMAT = "M/d/yy"

# Two-digit years from this value up belong to the 1900s (69-99 -> 1969-1999),
# the rest to the 2000s (00-68 -> 2000-2068). Spark reads every "yy" as 20yy.
CENTURY_PIVOT_YEAR = 2069


def to_day(col: Column | str) -> Column:
    """Drop the time of day: the calendar day of a timestamp."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def short_date_text_is_empty(text: Column) -> Column:
    """True when a short-date field carries no date (null or empty text)."""
    return text.isNull() | (text == F.lit(""))


def try_parse_short_date(text: Column) -> Column:
    """Parse ``M/d/yy`` text with the 1969-2068 window; NULL when empty or unreadable."""
    parsed = F.try_to_date(F.nullif(text, F.lit("")), SHORT_DATE_FORMAT)
    return F.when(
        F.year(parsed) >= CENTURY_PIVOT_YEAR, F.add_months(parsed, -1200)
    ).otherwise(parsed)


def short_date_is_readable(text: Column) -> Column:
    """False when the text is non-empty but not a real ``M/d/yy`` date."""
    return short_date_text_is_empty(text) | try_parse_short_date(text).isNotNull()


def parse_short_date_strict(text: Column, what: str) -> Column:
    """Parse like :func:`try_parse_short_date`, but fail the job on unreadable text."""
    return F.when(
        short_date_is_readable(text), try_parse_short_date(text)
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"unreadable {what}: '"), text, F.lit("'")))
    ).cast("date")


def strip_quotes(text: Column) -> Column:
    """Remove every double-quote character, nothing else."""
    return F.translate(text, '"', "")


def auditable_season_bounds(as_of: date, first_season: int = 2017) -> tuple[int, int]:
    """Seasons with published figures worth auditing.

    From ``first_season`` through the year of ``as_of``, leaving that year out
    before May, when its season has barely started.
    """
    last = as_of.year - (1 if as_of.month < 5 else 0)
    return first_season, last
