"""Shape checks on landed pitch rows and arrival-lag reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.dates import to_day
from dugout.tables import GAME_TYPES, PITCH_KEY

# Landed pitch rows that break a shape rule, with the first rule broken.
VALIDATE_PITCH_BATCH_SQL = """
SELECT game_pk, at_bat_number, pitch_number, fetched_at, reason FROM (
  SELECT *, CASE
    WHEN game_pk IS NULL OR at_bat_number IS NULL OR pitch_number IS NULL THEN 'null_key'
    WHEN game_date IS NULL THEN 'null_date'
    WHEN at_bat_number < 1 OR pitch_number < 1 THEN 'bad_ordinal'
    WHEN game_year IS DISTINCT FROM year(game_date) THEN 'year_mismatch'
    WHEN game_type IS NULL OR game_type NOT IN ('R', 'S', 'E', 'A', 'F', 'D', 'L', 'W')
      THEN 'unknown_game_type'
  END AS reason
  FROM pitch_events
) WHERE reason IS NOT NULL
"""

# Games whose first rows arrived more than one day after the game day.
LATE_ARRIVING_GAMES_SQL = """
SELECT game_pk, min(CAST(game_date AS DATE)) AS game_date, min(fetched_at) AS first_fetched_at,
       CAST(date_diff('day', min(CAST(game_date AS DATE)), CAST(min(fetched_at) AS DATE)) AS INTEGER)
         AS lag_days
FROM pitch_events
GROUP BY game_pk
HAVING date_diff('day', min(CAST(game_date AS DATE)), CAST(min(fetched_at) AS DATE)) > 1
"""


# Games whose plate-appearance or pitch numbering has gaps.
GAME_COMPLETENESS_SQL = """
WITH per_pitch AS (
  SELECT game_pk, at_bat_number, pitch_number, min(CAST(game_date AS DATE)) AS day
  FROM pitch_events GROUP BY game_pk, at_bat_number, pitch_number
), per_at_bat AS (
  SELECT game_pk, at_bat_number, min(day) AS day, max(pitch_number) AS top_pitch, count(*) AS pitches
  FROM per_pitch GROUP BY game_pk, at_bat_number
)
SELECT game_pk, min(day) AS game_date, count(*) AS at_bats,
       max(at_bat_number) - count(*) AS missing_at_bats,
       CAST(sum(top_pitch - pitches) AS BIGINT) AS missing_pitches
FROM per_at_bat GROUP BY game_pk
HAVING max(at_bat_number) - count(*) > 0 OR sum(top_pitch - pitches) > 0
"""


def rejection_reason(df: DataFrame) -> Column:
    """The first shape rule a row breaks, or null when it breaks none."""
    key_null = F.lit(False)
    for k in PITCH_KEY:
        key_null = key_null | F.col(k).isNull()
    return (
        F.when(key_null, F.lit("null_key"))
        .when(F.col("game_date").isNull(), F.lit("null_date"))
        .when((F.col("at_bat_number") < 1) | (F.col("pitch_number") < 1), F.lit("bad_ordinal"))
        .when(~F.col("game_year").eqNullSafe(F.year("game_date")), F.lit("year_mismatch"))
        .when(
            F.col("game_type").isNull() | ~F.col("game_type").isin(*GAME_TYPES),
            F.lit("unknown_game_type"),
        )
    )


def validate_pitch_batch(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a landed batch into (passing rows unchanged, rejected rows with a reason).

    Rejected rows keep their key and ``fetched_at`` so they can be traced to
    the landed file; repeats stay repeated.
    """
    tagged = df.withColumn("__reason", rejection_reason(df))
    passing = tagged.where(F.col("__reason").isNull()).drop("__reason")
    rejected = tagged.where(F.col("__reason").isNotNull()).select(
        *PITCH_KEY, "fetched_at", F.col("__reason").alias("reason")
    )
    return passing, rejected


def game_completeness(df: DataFrame) -> DataFrame:
    """Games with gaps in their numbering: plate appearances or pitches missing inside the range.

    Plate appearances and pitches are numbered from 1, so a game whose
    highest at-bat number exceeds its count of at-bats lacks some, and an
    at-bat whose highest pitch number exceeds its count of pitches lacks
    some. Output ``game_pk, game_date`` (earliest day), ``at_bats``,
    ``missing_at_bats`` and ``missing_pitches``, for incomplete games only.
    Three chained aggregations, each partially aggregated before its shuffle.
    """
    per_pitch = df.groupBy("game_pk", "at_bat_number", "pitch_number").agg(
        F.min(to_day("game_date")).alias("day")
    )
    per_at_bat = per_pitch.groupBy("game_pk", "at_bat_number").agg(
        F.min("day").alias("day"),
        F.max("pitch_number").alias("top_pitch"),
        F.count(F.lit(1)).alias("pitches"),
    )
    per_game = per_at_bat.groupBy("game_pk").agg(
        F.min("day").alias("game_date"),
        F.count(F.lit(1)).alias("at_bats"),
        (F.max("at_bat_number") - F.count(F.lit(1))).alias("missing_at_bats"),
        F.sum(F.col("top_pitch") - F.col("pitches")).cast("bigint").alias("missing_pitches"),
    )
    return per_game.where((F.col("missing_at_bats") > 0) | (F.col("missing_pitches") > 0))


def late_arriving_games(df: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Games whose first rows arrived more than ``max_lag_days`` after the game day.

    Only the first arrival matters: re-downloads later do not make a game late.
    """
    per_game = df.groupBy("game_pk").agg(
        F.min(to_day("game_date")).alias("game_date"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    return per_game.withColumn(
        "lag_days", F.datediff(to_day("first_fetched_at"), F.col("game_date")).cast("int")
    ).where(F.col("lag_days") > F.lit(max_lag_days))
