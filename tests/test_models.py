"""Learned summaries: held-out accuracy on rows with a planted signal, planted volume faults."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from dugout.models import hits, pitch_types, volume
from dugout.plans import jobs
from dugout.tables import PITCH_KEY
from tests.conftest import data_dir
from tests.rows import pitch_rows


def planted_balls(spark, n_games=400, per_game=12, seed=5):
    """Balls in play where hard-hit line drives are usually hits (made up for the test)."""
    rng = random.Random(seed)
    rows = []
    for g in range(n_games):
        for i in range(per_game):
            speed = rng.uniform(50, 115)
            angle = rng.uniform(-40, 60)
            sweet = speed > 90 and -5 < angle < 35
            hit = rng.random() < (0.9 if sweet else 0.1)
            rows.append(dict(game_pk=g, at_bat_number=i + 1, pitch_number=1, game_date=date(2023, 5, 1),
                             game_type="R", batter=g % 25, description="hit_into_play",
                             events="single" if hit else "field_out", launch_speed=speed, launch_angle=angle))
    rows.append(dict(game_pk=0, at_bat_number=99, pitch_number=1, game_date=date(2023, 5, 1), game_type="R",
                     batter=1, description="hit_into_play", events="single", launch_speed=None, launch_angle=10.0))
    return pitch_rows(spark, rows)


def test_model_beats_the_base_rate_on_held_out_games(spark):
    balls = hits.batted_balls(planted_balls(spark))
    train, held_out = hits.split_by_game(balls)
    model = hits.fit_hit_model(train)
    quality = hits.model_quality(held_out, model)
    assert quality["n"] > 500
    assert quality["brier"] < 0.8 * quality["baseline_brier"]


def test_expected_hits_track_actual_hits(spark):
    balls = hits.batted_balls(planted_balls(spark))
    model = hits.fit_hit_model(balls)
    out = hits.expected_hits_by_batter_season(balls, model)
    assert out.columns == ["season", "player_id", "batted_balls", "hits", "expected_hits"]
    totals = out.agg(F.sum("batted_balls"), F.sum("hits"), F.sum("expected_hits")).first()
    assert totals[0] == 400 * 12 + 1  # one ball was not measured
    assert abs(totals[2] - totals[1]) < 0.05 * totals[1]


def test_model_table_is_bounded_by_the_grid(spark):
    root = data_dir("sf0.01")
    balls = hits.batted_balls(spark.read.parquet(f"{root}/pitch_events.parquet"))
    model = hits.fit_hit_model(balls)
    assert len(model.fine) <= model.bins.max_cells
    assert jobs.expected_hit_model(spark, root).where(F.col("expected_hits").isNull()).count() == 0


def test_volume_flags_doubled_and_partial_days(spark):
    rows = []
    start = date(2023, 4, 1)
    for d in range(20):
        day = start + timedelta(days=d)
        for g in range(3):
            size = 40 if d == 7 else 100
            for p in range(size):
                rows.append(dict(game_pk=d * 10 + g, at_bat_number=p // 5 + 1, pitch_number=p % 5 + 1,
                                 game_date=day, game_type="R", fetched_at=datetime(2023, 5, 1)))
    doubled_day = start + timedelta(days=12)
    rows += [r for r in rows if r["game_date"] == doubled_day]
    flags = {(r.game_date, r.flag) for r in volume.daily_volume_anomalies(pitch_rows(spark, rows)).collect()}
    assert flags == {(start + timedelta(days=7), "partial"), (doubled_day, "doubled")}


def test_every_hit_counts_once_by_its_newest_download(spark):
    ball = dict(game_pk=1, at_bat_number=1, pitch_number=1, game_date=date(2023, 5, 1), game_type="R",
                batter=7, description="hit_into_play", launch_speed=99.0, launch_angle=12.0)
    rows = pitch_rows(spark, [
        {**ball, "events": "field_out", "fetched_at": datetime(2023, 5, 2)},
        {**ball, "events": "single", "fetched_at": datetime(2023, 5, 3)},
        {**ball, "events": "single", "fetched_at": datetime(2023, 5, 3)},
        {**ball, "at_bat_number": 2, "events": "double", "launch_speed": None},
        {**ball, "at_bat_number": 3, "events": "field_out", "launch_angle": float("nan")},
    ])
    balls = hits.batted_balls(rows)
    model = hits.fit_hit_model(balls)
    line = hits.expected_hits_by_batter_season(balls, model).first()
    assert (line.batted_balls, line.hits) == (3, 2)
    unmeasured = hits.score(balls, model).where("launch_speed IS NULL")
    assert [r.p_hit for r in unmeasured.collect()] == [model.overall] * 2


def test_volume_flags_missing_games_and_single_doubled_games(spark):
    rows, start = [], date(2023, 4, 1)
    for d in range(20):
        for g in range(2 if d == 7 else 10):
            for p in range(10):
                pitch = dict(game_pk=d * 10 + g, at_bat_number=p + 1, pitch_number=1,
                             game_date=start + timedelta(days=d), game_type="R")
                rows += [pitch] * (2 if d == 12 and g < 4 else 1)
    found = volume.daily_volume_anomalies(pitch_rows(spark, rows)).collect()
    assert {(r.game_date.day, r.flag, r.doubled_games) for r in found} == {(8, "partial", 0), (13, "doubled", 4)}


def test_hidden_pitch_types_are_found_again(spark):
    pitches = spark.read.parquet(f"{data_dir('sf0.01')}/pitch_events.parquet")
    hidden = F.col("game_pk") % 10 == 0
    masked = pitches.withColumn("pitch_type", F.when(~hidden, F.col("pitch_type")))
    known = pitches.where(hidden).groupBy(*PITCH_KEY).agg(F.max("pitch_type").alias("known")).where("known is not null")
    found = pitch_types.impute_pitch_types(masked)
    judged = found.join(known, list(PITCH_KEY))
    right, total = judged.agg(F.count_if(F.col("known") == F.col("predicted_type")), F.count("*")).first()
    most_common = known.groupBy("known").count().agg(F.max("count")).first()[0]
    assert total == known.count() >= 1000
    assert right >= 1.4 * most_common
    assert set(found.collect()) == set(pitch_types.impute_pitch_types(masked.repartition(7)).collect())


def test_pitches_without_measurements_get_the_most_common_type(spark):
    def pitch(number, kind, speed, **more):
        return dict(game_pk=1, at_bat_number=1, pitch_number=number, game_date=date(2023, 5, 1), pitch_type=kind, release_speed=speed, **more)

    rows = [pitch(i, "FF", 95.0 + i % 3) for i in range(30)] + [pitch(i, "CU", 78.0 + i % 3) for i in range(30, 50)]
    rows += [
        pitch(60, None, None),
        pitch(61, None, float("nan")),
        pitch(62, None, 79.0),
        pitch(63, None, None, vy0=-115.0),  # about 78 miles per hour
        pitch(64, None, 96.0, fetched_at=datetime(2029, 1, 1)),
        pitch(64, None, 78.5),  # a newer download
        pitch(1, None, 78.0),  # has a type in another row
    ]
    pitches = pitch_rows(spark, rows)
    found = {r["pitch_number"]: r["predicted_type"] for r in pitch_types.impute_pitch_types(pitches).collect()}
    assert found == {60: "FF", 61: "FF", 62: "CU", 63: "CU", 64: "CU"}
    untyped = pitch_types.impute_pitch_types(pitches.withColumn("pitch_type", F.lit(None).cast("string")))
    assert {r["predicted_type"] for r in untyped.collect()} == {None}
    assert pitch_types.impute_pitch_types(pitches.limit(0)).count() == 0
