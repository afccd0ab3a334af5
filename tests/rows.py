"""Builders for small hand-made tables used by the tests (all values are invented)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dugout.tables import PITCH_SCHEMA


def pitch_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Landed pitch rows; unspecified columns are null, fetched_at defaults to the day after."""
    filled = []
    for r in rows:
        r = dict(r)
        gd = r.get("game_date")
        if isinstance(gd, date) and not isinstance(gd, datetime):
            r["game_date"] = datetime(gd.year, gd.month, gd.day)
        if "game_year" not in r and r.get("game_date") is not None:
            r["game_year"] = r["game_date"].year
        r.setdefault("fetched_at", datetime(2030, 1, 1))
        r.setdefault("home_team", "AA0")
        r.setdefault("away_team", "AA1")
        filled.append(tuple(r.get(f.name) for f in PITCH_SCHEMA.fields))
    return spark.createDataFrame(filled, PITCH_SCHEMA)


# The nine pitch rows of the package's worked example: a duplicated key three
# times (game 3), a spring game, and two seasons.
EXAMPLE = [
    dict(game_pk=1, at_bat_number=1, pitch_number=1, game_date=date(2022, 4, 7), game_type="R", batter=10, description="ball", events=None),
    dict(game_pk=1, at_bat_number=1, pitch_number=2, game_date=date(2022, 4, 7), game_type="R", batter=10, description="hit_into_play", events="single"),
    dict(game_pk=2, at_bat_number=1, pitch_number=1, game_date=date(2023, 3, 1), game_type="S", batter=10, description="hit_into_play", events="home_run"),
    dict(game_pk=3, at_bat_number=1, pitch_number=1, game_date=date(2023, 4, 1), game_type="R", batter=10, description="hit_into_play", events="double"),
    dict(game_pk=3, at_bat_number=2, pitch_number=1, game_date=date(2023, 4, 1), game_type="R", batter=20, description="hit_into_play", events="field_out"),
    dict(game_pk=3, at_bat_number=2, pitch_number=1, game_date=date(2023, 4, 1), game_type="R", batter=20, description="hit_into_play", events="field_out"),
    dict(game_pk=3, at_bat_number=2, pitch_number=1, game_date=date(2023, 4, 1), game_type="R", batter=20, description="hit_into_play", events="field_out"),
    dict(game_pk=4, at_bat_number=1, pitch_number=1, game_date=date(2023, 4, 2), game_type="R", batter=30, description="ball", events=None),
    dict(game_pk=4, at_bat_number=2, pitch_number=1, game_date=date(2023, 4, 2), game_type="R", batter=40, description="hit_into_play", events="triple"),
]


def example_pitches(spark: SparkSession) -> DataFrame:
    return pitch_rows(spark, EXAMPLE)
