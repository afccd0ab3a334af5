"""Approximate statistics that stay cheap on a table of any size.

HyperLogLog sketches and quantile summaries are fixed-size per group and merge
map-side, so a shuffle moves one small sketch per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.tables import PITCH_KEY


def approx_distinct_by(
    df: DataFrame, group: str, value: str, rsd: float = 0.01, alias: str = "distinct"
) -> DataFrame:
    """Estimated distinct ``value`` per ``group`` (relative standard deviation ``rsd``)."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias(alias)
    )


def approx_distinct_batters_by_season(pitches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct batters per season: ``year, batters``."""
    return approx_distinct_by(pitches, "game_year", "batter", rsd, "batters").withColumnRenamed(
        "game_year", "year"
    )


def approx_duplicate_key_estimate(
    df: DataFrame, keys: Sequence[str] = PITCH_KEY, rsd: float = 0.004
) -> DataFrame:
    """One row: exact ``rows``, estimated ``distinct_keys`` and ``surplus_rows``.

    The composite key is reduced to one 64-bit hash (nulls hash to a fixed
    value, so null parts count as equal); collisions are negligible next to
    the sketch error.
    """
    key_hash = F.xxhash64(*[F.col(k) for k in keys])
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key_hash, rsd).cast("double").alias("distinct_keys"),
    ).withColumn("surplus_rows", F.col("rows").cast("double") - F.col("distinct_keys"))


def approx_pitches_per_game_quantiles(
    pitches: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per season: game count and approximate 10th/50th/90th percentile of pitches per game.

    Pitches per game is the exact number of distinct (at bat, pitch) pairs;
    the percentiles come from a quantile summary with rank error 1/accuracy
    and are always values some game has.
    """
    per_pitch = pitches.groupBy("game_year", *PITCH_KEY).agg(F.count(F.lit(1)).alias("_n"))
    per_game = per_pitch.groupBy("game_year", "game_pk").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.1, 0.5, 0.9], accuracy)
    return per_game.groupBy(F.col("game_year").alias("year")).agg(
        F.count(F.lit(1)).alias("games"), q.alias("q")
    ).select(
        "year",
        "games",
        F.col("q")[0].cast("bigint").alias("p10"),
        F.col("q")[1].cast("bigint").alias("p50"),
        F.col("q")[2].cast("bigint").alias("p90"),
    )
