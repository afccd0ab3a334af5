"""Counting queries over the pitch table: per season, league, batter and day.

Every count runs on the rows as stored, repeats included: the audits exist to
find duplicated loads, so nothing is deduplicated first. Grouped counts use
Spark's partial (map-side) aggregation, so a hot batter or day is reduced in
every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.dates import to_day
from dugout.operators.dimensions import attach_league
from dugout.operators.filters import filter_seasons, filter_year_and_type, regular_season
from dugout.tables import HIT_EVENTS, IN_PLAY, PITCH_KEY

# Regular-season pitch rows per season.
PITCH_COUNTS_BY_YEAR_SQL = """
SELECT CAST(game_year AS BIGINT) AS year, count(*) AS pitches
FROM pitch_events
WHERE game_type = 'R'
GROUP BY game_year
"""

# Regular-season pitch rows per league of the home team and season.
PITCH_TOTALS_BY_LEAGUE_YEAR_SQL = """
SELECT t.league, CAST(p.game_year AS BIGINT) AS year, count(*) AS pitches
FROM pitch_events p LEFT JOIN teams t ON p.home_team = t.team_code
WHERE p.game_type = 'R'
GROUP BY t.league, p.game_year
"""

# Balls in play and hits per batter, in the latest auditable season.
BATTER_CONTACT_COUNTS_SQL = """
SELECT batter AS player_id,
       count(*) FILTER (WHERE description = 'hit_into_play') AS b_hit_into_play,
       count(*) FILTER (WHERE events IN ('single', 'double', 'triple', 'home_run')) AS hit
FROM pitch_events
WHERE game_type = 'R'
  AND game_year = year(current_date) - CASE WHEN month(current_date) < 5 THEN 1 ELSE 0 END
GROUP BY batter
"""

# Balls in play and hits per season, league and batter.
BATTER_COUNTS_BY_LEAGUE_SEASON_SQL = """
SELECT CAST(p.game_year AS BIGINT) AS season, t.league, p.batter AS player_id,
       count(*) FILTER (WHERE p.description = 'hit_into_play') AS b_hit_into_play,
       count(*) FILTER (WHERE p.events IN ('single', 'double', 'triple', 'home_run')) AS hit
FROM pitch_events p LEFT JOIN teams t ON p.home_team = t.team_code
WHERE p.game_type = 'R'
GROUP BY p.game_year, t.league, p.batter
"""

# Rows, distinct pitches and games per game day and game type.
DAILY_PITCH_COUNTS_SQL = """
SELECT CAST(game_date AS DATE) AS game_date, game_type, count(*) AS rows,
       count(DISTINCT (game_pk, at_bat_number, pitch_number)) AS pitches,
       count(DISTINCT game_pk) AS games
FROM pitch_events
GROUP BY CAST(game_date AS DATE), game_type
"""

# Span of regular-season game days per season and the days inside it without games.
SEASON_DATE_COVERAGE_SQL = """
SELECT CAST(game_year AS BIGINT) AS year,
       min(CAST(game_date AS DATE)) AS first_day,
       max(CAST(game_date AS DATE)) AS last_day,
       count(DISTINCT CAST(game_date AS DATE)) AS days_with_games,
       CAST(date_diff('day', min(CAST(game_date AS DATE)), max(CAST(game_date AS DATE))) + 1
            - count(DISTINCT CAST(game_date AS DATE)) AS BIGINT) AS days_without_games
FROM pitch_events
WHERE game_type = 'R'
GROUP BY game_year
"""

# Distinct game days of every row, ascending.
LOADED_GAME_DATES_SQL = """
SELECT DISTINCT CAST(game_date AS DATE) AS game_date FROM pitch_events ORDER BY 1
"""


def _contact_counts(rows: DataFrame, *group_cols) -> DataFrame:
    return rows.groupBy(*group_cols).agg(
        F.count_if(F.col("description") == F.lit(IN_PLAY)).alias("b_hit_into_play"),
        F.count_if(F.col("events").isin(*HIT_EVENTS)).alias("hit"),
    )


def pitch_counts_by_year(pitches: DataFrame) -> DataFrame:
    """Regular-season pitch rows per season: ``year, pitches``."""
    return (
        regular_season(pitches)
        .groupBy(F.col("game_year").alias("year"))
        .agg(F.count(F.lit(1)).alias("pitches"))
    )


def pitch_totals_by_league_year(pitches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Regular-season pitch rows per (league of the home team, season).

    ``leagues`` is the checked ``home_team -> league`` lookup; rows whose home
    team it lacks count under a null league. The lookup is broadcast, so the
    join is map-side and the only shuffle is the partially aggregated count.
    """
    rows = regular_season(pitches).select("home_team", "game_year")
    return (
        attach_league(rows, leagues)
        .groupBy("league", F.col("game_year").alias("year"))
        .agg(F.count(F.lit(1)).alias("pitches"))
    )


def batter_contact_counts(pitches: DataFrame, season: int) -> DataFrame:
    """Per batter in one regular season: balls put in play and hits.

    ``b_hit_into_play`` counts rows whose description is ``hit_into_play``;
    ``hit`` counts rows whose plate-appearance result is a single, double,
    triple or home run. Nulls never match; repeated rows count each time.
    """
    rows = regular_season(filter_year_and_type(pitches, year=season))
    return _contact_counts(rows, F.col("batter").alias("player_id"))


def batter_counts_by_league_season(
    pitches: DataFrame,
    leagues: DataFrame,
    first_season: int | None = None,
    last_season: int | None = None,
) -> DataFrame:
    """Balls in play and hits per (season, league of the home team, batter)."""
    rows = filter_seasons(regular_season(pitches), first_season, last_season, "game_year")
    rows = rows.select("home_team", "game_year", "batter", "description", "events")
    return _contact_counts(
        attach_league(rows, leagues),
        F.col("game_year").alias("season"),
        "league",
        F.col("batter").alias("player_id"),
    )


def batter_league_season_rows(pitches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Regular-season ``pitches``, balls in play and hits per (season, league, batter).

    One pass over the pitch table that serves both audits: the batter audit
    reads it directly and the totals audit rolls it up (see
    :func:`totals_from_batter_rows`), so the table is scanned and shuffled once.
    """
    rows = regular_season(pitches).select("home_team", "game_year", "batter", "description", "events")
    return attach_league(rows, leagues).groupBy(
        F.col("game_year").alias("season"), "league", F.col("batter").alias("player_id")
    ).agg(
        F.count(F.lit(1)).alias("pitches"),
        F.count_if(F.col("description") == F.lit(IN_PLAY)).alias("b_hit_into_play"),
        F.count_if(F.col("events").isin(*HIT_EVENTS)).alias("hit"),
    )


def totals_from_batter_rows(per_batter: DataFrame) -> DataFrame:
    """``league, year, pitches`` rolled up from :func:`batter_league_season_rows`."""
    return per_batter.groupBy("league", F.col("season").alias("year")).agg(
        F.sum("pitches").cast("bigint").alias("pitches")
    )


def daily_pitch_counts(pitches: DataFrame) -> DataFrame:
    """Rows, distinct pitches and distinct games per (game day, game type).

    Written as three chained aggregations - per pitch key, per game, per day -
    instead of two DISTINCT aggregates, which Spark would plan by expanding
    every row. Each level is partially aggregated before its shuffle.
    """
    day = to_day("game_date").alias("game_date")
    per_pitch = pitches.groupBy(day, "game_type", *PITCH_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_game = per_pitch.groupBy("game_date", "game_type", "game_pk").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("pitches")
    )
    return per_game.groupBy("game_date", "game_type").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("pitches").cast("bigint").alias("pitches"),
        F.count(F.lit(1)).alias("games"),
    )


def season_date_coverage(pitches: DataFrame) -> DataFrame:
    """Per season: first and last regular-season game day, days with and without games."""
    days = (
        regular_season(pitches)
        .select(F.col("game_year").alias("year"), to_day("game_date").alias("day"))
        .distinct()
    )
    return (
        days.groupBy("year")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).alias("days_with_games"),
        )
        .withColumn(
            "days_without_games",
            (F.datediff("last_day", "first_day") + 1 - F.col("days_with_games")).cast("bigint"),
        )
    )


def loaded_game_dates(
    pitches: DataFrame, year: int | None = None, game_type: str | None = None
) -> DataFrame:
    """Distinct game days among matching rows, ascending."""
    rows = filter_year_and_type(pitches, year=year, game_type=game_type)
    return rows.select(to_day("game_date").alias("game_date")).distinct().orderBy("game_date")
