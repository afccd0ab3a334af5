"""Joining facts to small dimension tables, with the broadcast size checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows; larger ones
# are joined by shuffle. Team lists hold tens of rows, far below it.
MAX_BROADCAST_ROWS = 200_000


class DuplicateDimensionKey(ValueError):
    """A dimension lists one key more than once, so a join would multiply facts."""


def checked_dimension(dim: DataFrame, key: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Verify ``key`` is unique in ``dim`` and broadcast it when provably small.

    One small aggregate over the dimension gives both its row count and its
    distinct key count, so uniqueness and the broadcast bound cost one pass.
    """
    stats = dim.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.col(key)).alias("k"),
        F.count_if(F.col(key).isNull()).alias("nulls"),
    ).first()
    if stats["n"] != stats["k"] + stats["nulls"] or stats["nulls"] > 1:
        raise DuplicateDimensionKey(f"{key} is not unique in the dimension table")
    return F.broadcast(dim) if stats["n"] <= max_broadcast_rows else dim


def team_leagues(teams: DataFrame) -> DataFrame:
    """``home_team -> league`` lookup, checked unique and broadcast when small."""
    leagues = teams.select(F.col("team_code").alias("home_team"), F.col("league"))
    return checked_dimension(leagues, "home_team")


def attach_league(pitches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Add the league of each row's home team; unknown teams get a null league."""
    return pitches.join(leagues, on="home_team", how="left")
