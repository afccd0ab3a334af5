"""Per-player summaries of the pitch table; re-downloads and repeats of a pitch count once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dugout.functions.dates import to_day
from dugout.operators.filters import filter_seasons, regular_season
from dugout.operators.versions import row_fingerprint
from dugout.sources.injuries import FIRST_INJURY_SEASON, INJURY_SNAPSHOT_SQL
from dugout.tables import HIT_EVENTS, IN_PLAY, PITCH_KEY

# Results of a plate appearance that don't count as an at-bat.
NOT_AT_BATS = ("walk", "hit_by_pitch", "sac_fly", "sac_bunt")

# Pitch descriptions of a swing that missed, and of all swings.
MISSES = ("swinging_strike", "swinging_strike_blocked")
SWINGS = (*MISSES, "foul", "foul_tip", IN_PLAY)

# Pitches per pitcher and game day, rest before it, and the load of its seven days.
PITCHER_WORKLOAD_SQL = """
WITH days AS (
  SELECT pitcher, CAST(game_date AS DATE) AS game_date,
         count(DISTINCT (game_pk, at_bat_number, pitch_number)) AS pitches
  FROM pitch_events GROUP BY pitcher, CAST(game_date AS DATE)
)
SELECT pitcher, game_date, pitches,
       CAST(game_date - lag(game_date) OVER (PARTITION BY pitcher ORDER BY game_date) AS INTEGER)
         AS days_since_last,
       CAST(sum(pitches) OVER (PARTITION BY pitcher ORDER BY game_date
                               RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT)
         AS pitches_7d
FROM days
"""

# Regular-season batting lines from the newest result of each plate appearance.
BATTER_SEASON_LINES_SQL = """
WITH results AS (
  SELECT * FROM pitch_events WHERE events IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_pk, at_bat_number
                             ORDER BY fetched_at DESC, pitch_number DESC, events, batter) = 1
), lines AS (
  SELECT game_year AS season, batter AS player_id, count(*) AS plate_appearances,
         count(*) FILTER (WHERE events NOT IN ('walk', 'hit_by_pitch', 'sac_fly', 'sac_bunt')) AS at_bats,
         count(*) FILTER (WHERE events IN ('single', 'double', 'triple', 'home_run')) AS hits,
         count(*) FILTER (WHERE events = 'double') AS doubles,
         count(*) FILTER (WHERE events = 'triple') AS triples,
         count(*) FILTER (WHERE events = 'home_run') AS home_runs,
         count(*) FILTER (WHERE events = 'walk') AS walks,
         count(*) FILTER (WHERE events = 'strikeout') AS strikeouts
  FROM results WHERE game_type = 'R' GROUP BY game_year, batter
)
SELECT *, hits / nullif(at_bats, 0) AS batting_average FROM lines
"""

# Per game and team, the players of the team who were on the injured list that day.
INJURED_PLAYERS_BY_GAME_SQL = f"""
WITH sides AS (
  SELECT DISTINCT game_pk, CAST(game_date AS DATE) AS game_date, game_year AS season,
         unnest([home_team, away_team]) AS team
  FROM pitch_events WHERE game_year BETWEEN 2020 AND year(current_date)
)
SELECT g.game_pk, g.game_date, g.season, g.team, count(DISTINCT i.playerId) AS injured_players
FROM sides g LEFT JOIN ({INJURY_SNAPSHOT_SQL}) i
  ON i.team = g.team AND i.season = g.season AND i.date <= g.game_date
 AND (i.returndate IS NULL OR i.returndate > g.game_date)
GROUP BY g.game_pk, g.game_date, g.season, g.team
"""


# Each pitcher's pitch types per season, every pitch by its newest download.
PITCHER_ARSENALS_SQL = """
WITH newest AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM pitch_events
    QUALIFY rank() OVER (PARTITION BY game_pk, at_bat_number, pitch_number ORDER BY fetched_at DESC) = 1
  )
), counted AS (
  SELECT * FROM (
    SELECT * FROM newest QUALIFY count(*) OVER (PARTITION BY game_pk, at_bat_number, pitch_number) = 1
  ) WHERE game_type = 'R'
)
SELECT game_year AS season, pitcher, pitch_type, count(*) AS pitches,
       count(*) / sum(count(*)) OVER (PARTITION BY game_year, pitcher) AS share,
       avg(release_speed) AS avg_speed, avg(release_spin_rate) AS avg_spin,
       count(*) FILTER (WHERE description IN ('swinging_strike', 'swinging_strike_blocked'))
         / nullif(count(*) FILTER (WHERE description IN ('swinging_strike', 'swinging_strike_blocked',
                                                         'foul', 'foul_tip', 'hit_into_play')), 0) AS whiff_rate
FROM counted GROUP BY game_year, pitcher, pitch_type
"""


def pitcher_arsenals(pitches: DataFrame) -> DataFrame:
    """Per season, pitcher and pitch type: pitches, their share, mean speed and spin, and misses per swing.

    Regular-season pitches count once, by their newest download; one whose newest download
    holds different rows is left out (``versions.conflicting_versions`` lists these).
    """
    used = ["game_type", "game_year", "pitcher", "pitch_type", "release_speed", "release_spin_rate", "description"]
    values = row_fingerprint([c for c in pitches.columns if c not in PITCH_KEY]).alias("values")
    versions = pitches.select(*PITCH_KEY, "fetched_at", values, *used)
    # Of the newest rows, one aggregate finds the greatest fingerprint, the other the smallest.
    newest = versions.groupBy(*PITCH_KEY).agg(
        F.max(F.struct("fetched_at", "values", *used)).alias("high"),
        F.max(F.struct("fetched_at", F.bitwise_not("values").alias("inverted"))).alias("low"),
    )
    counted = newest.where(F.col("high.values") == F.bitwise_not("low.inverted")).select("high.*")
    missed = F.col("description").isin(*MISSES)
    swung = F.col("description").isin(*SWINGS)
    arsenal = (
        regular_season(counted)
        .groupBy(F.col("game_year").alias("season"), "pitcher", "pitch_type")
        .agg(
            F.count(F.lit(1)).alias("pitches"),
            F.avg("release_speed").alias("avg_speed"),
            F.avg("release_spin_rate").alias("avg_spin"),
            F.try_divide(F.count_if(missed), F.count_if(swung)).alias("whiff_rate"),
        )
    )
    total = F.sum("pitches").over(Window.partitionBy("season", "pitcher"))
    return arsenal.select(
        "season",
        "pitcher",
        "pitch_type",
        "pitches",
        (F.col("pitches") / total).alias("share"),
        "avg_speed",
        "avg_spin",
        "whiff_rate",
    )


def pitcher_workload(pitches: DataFrame) -> DataFrame:
    """Per pitcher and game day: pitches, days since the previous outing, pitches of seven days.

    The seven days end with the game day. Pitches are counted before the window,
    which so sees one row per pitcher and day.
    """
    day = to_day("game_date").alias("game_date")
    thrown = pitches.select("pitcher", day, *PITCH_KEY).distinct()
    days = thrown.groupBy("pitcher", "game_date").agg(F.count(F.lit(1)).alias("pitches"))
    by_day = Window.partitionBy("pitcher").orderBy(F.unix_date("game_date"))
    return days.select(
        "pitcher",
        "game_date",
        "pitches",
        F.datediff("game_date", F.lag("game_date").over(by_day)).alias("days_since_last"),
        F.sum("pitches").over(by_day.rangeBetween(-6, 0)).alias("pitches_7d"),
    )


def batter_season_lines(pitches: DataFrame) -> DataFrame:
    """Regular-season batting line per season and batter.

    A plate appearance counts by its newest row with a result, so a corrected
    result replaces the earlier one. The batting average is null without at-bats.
    """
    newest = Window.partitionBy("game_pk", "at_bat_number").orderBy(
        F.desc("fetched_at"), F.desc("pitch_number"), "events", "batter"
    )
    results = (
        pitches.where(F.col("events").isNotNull())
        .select("game_pk", "at_bat_number", "pitch_number", "fetched_at", "events", "batter", "game_type", "game_year")
        .withColumn("place", F.row_number().over(newest))
        .where((F.col("place") == 1) & (F.col("game_type") == "R"))
    )
    event = F.col("events")
    counted = {
        "at_bats": ~event.isin(*NOT_AT_BATS),
        "hits": event.isin(*HIT_EVENTS),
        "doubles": event == "double",
        "triples": event == "triple",
        "home_runs": event == "home_run",
        "walks": event == "walk",
        "strikeouts": event == "strikeout",
    }
    lines = results.groupBy(
        F.col("game_year").alias("season"), F.col("batter").alias("player_id")
    ).agg(
        F.count(F.lit(1)).alias("plate_appearances"),
        *[F.count_if(condition).alias(name) for name, condition in counted.items()],
    )
    return lines.withColumn("batting_average", F.try_divide("hits", "at_bats"))


def injured_players_by_game(pitches: DataFrame, snapshot: DataFrame, as_of: date) -> DataFrame:
    """Per game and team: how many of the team's players were injured on the game day.

    ``snapshot`` is the injury table. Games and injuries are reduced to distinct
    rows before they meet on team and season. Teams without an injury have 0.
    """
    teams = F.explode(F.array("home_team", "away_team")).alias("team")
    sides = (
        filter_seasons(pitches, FIRST_INJURY_SEASON, as_of.year, "game_year")
        .select("game_pk", to_day("game_date").alias("game_date"), F.col("game_year").alias("season"), teams)
        .distinct()
    )
    spells = snapshot.where("date IS NOT NULL").select("playerId", "team", "season", "date", "returndate").distinct()
    active = (F.col("date") <= F.col("game_date")) & (
        F.col("returndate").isNull() | (F.col("returndate") > F.col("game_date"))
    )
    same = (sides["team"] == spells["team"]) & (sides["season"] == spells["season"])
    return (
        sides.join(spells, same & active, "left")
        .groupBy("game_pk", "game_date", sides["season"], sides["team"])
        .agg(F.count_distinct("playerId").alias("injured_players"))
    )
