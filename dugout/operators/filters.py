"""Row filters on pitch tables, written so Parquet scans can push them down."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.tables import REGULAR_SEASON

# Every landed pitch row, unchanged (an open date range, no season or type filter).
ALL_PITCH_ROWS_SQL = "SELECT * FROM pitch_events"

# Every regular-season pitch row, unchanged.
REGULAR_SEASON_PITCHES_SQL = "SELECT * FROM pitch_events WHERE game_type = 'R'"


def regular_season(pitches: DataFrame) -> DataFrame:
    """Rows of regular-season games only; the game type must be exactly ``R``."""
    return pitches.where(F.col("game_type") == F.lit(REGULAR_SEASON))


def _check_year(year: object) -> None:
    if year is not None and (isinstance(year, bool) or not isinstance(year, int)):
        raise TypeError(f"year must be a whole number or None, not {type(year).__name__}")


def _check_game_type(game_type: object) -> None:
    if game_type is not None and not isinstance(game_type, str):
        raise TypeError(f"game_type must be text or None, not {type(game_type).__name__}")


def filter_year_and_type(
    pitches: DataFrame, year: int | None = None, game_type: str | None = None
) -> DataFrame:
    """Rows of one season and/or one game type; each filter applies only when given.

    A wrongly typed argument raises instead of being ignored.
    """
    _check_year(year)
    _check_game_type(game_type)
    out = pitches
    if year is not None:
        out = out.where(F.col("game_year") == F.lit(year))
    if game_type is not None:
        out = out.where(F.col("game_type") == F.lit(game_type))
    return out


def day_range_predicate(
    df: DataFrame, column: str, start: date | None, end: date | None
) -> Column:
    """``start <= day(column) <= end`` written on the raw column.

    Comparing the raw column (not ``to_date(column)``) keeps the predicate
    pushable to Parquet row groups and able to prune date partitions.
    Either bound may be None for an open end.
    """
    dtype = df.schema[column].dataType
    col = F.col(column)
    cond = F.lit(True)
    if isinstance(dtype, T.DateType):
        if start is not None:
            cond = cond & (col >= F.lit(start))
        if end is not None:
            cond = cond & (col <= F.lit(end))
        return cond
    cast_to = dtype.simpleString()
    if start is not None:
        cond = cond & (col >= F.lit(start).cast(cast_to))
    if end is not None:
        cond = cond & (col < F.lit(end + timedelta(days=1)).cast(cast_to))
    return cond


def filter_date_range(
    pitches: DataFrame, start: date | None, end: date | None, column: str = "game_date"
) -> DataFrame:
    """Rows whose game day lies from ``start`` to ``end``, both included."""
    return pitches.where(day_range_predicate(pitches, column, start, end))


def filter_days(pitches: DataFrame, days: list[date] | None, column: str = "game_date") -> DataFrame:
    """Rows whose game day is one of ``days``; all rows when ``days`` is None.

    The days are a short, driver-side list (one entry per calendar day), so the
    filter becomes a pushable range plus an IN list on the day.
    """
    if days is None:
        return pitches
    if not days:
        return pitches.limit(0)
    ranged = filter_date_range(pitches, min(days), max(days), column)
    return ranged.where(F.to_date(F.col(column)).isin(sorted(set(days))))


def filter_seasons(df: DataFrame, first: int | None, last: int | None, column: str) -> DataFrame:
    """Rows whose season column lies from ``first`` to ``last`` (either may be open)."""
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col(column) >= F.lit(first))
    if last is not None:
        cond = cond & (F.col(column) <= F.lit(last))
    return df.where(cond)
