"""Daily load-volume anomalies.

For each game day and season phase, the stored rows are summarised as games,
rows and distinct pitches. What is normal in a phase, games per day and
pitches per game, is learned as median and spread (approximate quantiles over
all days, so the learned table is one small row per phase). A day is flagged

* ``doubled`` when any of its games holds ``doubled_ratio`` rows per distinct
  pitch or more (the game was loaded again), and
* ``partial`` when its games or its pitches per game fall below
  ``partial_share`` of the median and also further below it than the phase's
  days usually spread (games are missing, or were only partly loaded).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.dates import to_day
from dugout.tables import PITCH_KEY


def season_phase(game_type: Column) -> Column:
    """Phase of the season a game type belongs to."""
    return (
        F.when(game_type.isin("S", "E"), F.lit("preseason"))
        .when(game_type == F.lit("R"), F.lit("regular"))
        .when(game_type == F.lit("A"), F.lit("all_star"))
        .when(game_type.isin("F", "D", "L", "W"), F.lit("postseason"))
        .otherwise(F.lit("other"))
    )


def daily_volume(pitches: DataFrame, doubled_ratio: float = 1.5) -> DataFrame:
    """Per (game day, phase): games, doubled games, rows, distinct pitches and their ratios."""
    keyed = pitches.select(
        to_day("game_date").alias("game_date"),
        season_phase(F.col("game_type")).alias("phase"),
        *PITCH_KEY,
    )
    per_pitch = keyed.groupBy("game_date", "phase", *PITCH_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_game = per_pitch.groupBy("game_date", "phase", "game_pk").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("pitches")
    )
    return per_game.groupBy("game_date", "phase").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("rows") >= F.lit(doubled_ratio) * F.col("pitches")).alias("doubled_games"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("pitches").cast("bigint").alias("pitches"),
    ).withColumns(
        {
            "pitches_per_game": F.col("pitches") / F.col("games"),
            "rows_per_pitch": F.col("rows") / F.col("pitches"),
        }
    )


def learn_normal_volume(volume: DataFrame) -> DataFrame:
    """Per phase: median and interquartile range of games per day and of pitches per game."""
    measures = ("games", "pitches_per_game")
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(m) for m in measures]
    return volume.groupBy("phase").agg(*quartiles).select(
        "phase",
        *[F.col(m)[1].alias(f"typical_{m}") for m in measures],
        *[(F.col(m)[2] - F.col(m)[0]).alias(f"spread_{m}") for m in measures],
    )


def far_below(measure: str, share: float, spreads: float) -> Column:
    """Whether a day's ``measure`` is under ``share`` of the median and ``spreads`` ranges below it."""
    typical = F.col(f"typical_{measure}")
    usual = typical - F.lit(spreads) * F.col(f"spread_{measure}")
    return (F.col(measure) < F.lit(share) * typical) & (F.col(measure) < usual)


def daily_volume_anomalies(
    pitches: DataFrame,
    partial_share: float = 0.5,
    doubled_ratio: float = 1.5,
    usual_spreads: float = 1.0,
) -> DataFrame:
    """Game days whose stored rows look partial or doubled, with the learned normal volume."""
    volume = daily_volume(pitches, doubled_ratio)
    normal = learn_normal_volume(volume)
    # One row per season phase: a handful of rows whatever the data size.
    joined = volume.join(F.broadcast(normal), "phase", "left")
    flag = (
        F.when(F.col("doubled_games") > 0, F.lit("doubled"))
        .when(
            far_below("games", partial_share, usual_spreads)
            | far_below("pitches_per_game", partial_share, usual_spreads),
            F.lit("partial"),
        )
    )
    return joined.withColumn("flag", flag).where(F.col("flag").isNotNull()).select(
        "game_date",
        "phase",
        "games",
        "typical_games",
        "doubled_games",
        "rows",
        "pitches",
        F.round("pitches_per_game", 2).alias("pitches_per_game"),
        F.round("typical_pitches_per_game", 2).alias("typical_pitches_per_game"),
        F.round("rows_per_pitch", 3).alias("rows_per_pitch"),
        "flag",
    )
