"""Streaming jobs: results equal the batch answers, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
import time
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dugout.operators.counts import daily_pitch_counts
from dugout.operators.duplicates import duplicate_key_groups
from dugout.operators.versions import latest_by_key
from dugout.sinks.partitioned import append_once, prepare_pitch_batch, read_stored
from dugout.streaming import pitches as streams
from tests.rows import example_pitches, pitch_rows


def land(df, landing: str, step: int) -> None:
    """Write one landed file with a modification time after the earlier ones."""
    before = set(os.listdir(landing)) if os.path.exists(landing) else set()
    df.coalesce(1).write.mode("append").parquet(landing)
    stamp = time.time() - 1000 + step
    for name in set(os.listdir(landing)) - before:
        if name.endswith(".parquet"):
            os.utime(os.path.join(landing, name), (stamp, stamp))


def batches(spark):
    base = dict(game_type="R", at_bat_number=1)
    first = pitch_rows(spark, [
        {**base, "game_pk": 1, "pitch_number": 1, "game_date": date(2023, 4, 1), "fetched_at": datetime(2023, 4, 2)},
        {**base, "game_pk": 1, "pitch_number": 2, "game_date": date(2023, 4, 1), "fetched_at": datetime(2023, 4, 2)},
        {**base, "game_pk": 2, "pitch_number": 1, "game_date": date(2023, 4, 1), "fetched_at": datetime(2023, 4, 2)},
    ])
    second = pitch_rows(spark, [
        {**base, "game_pk": 1, "pitch_number": 2, "game_date": date(2023, 4, 1), "fetched_at": datetime(2023, 4, 9), "events": "single"},
        {**base, "game_pk": 3, "pitch_number": 1, "game_date": date(2023, 3, 1), "fetched_at": datetime(2023, 4, 9)},
        {**base, "game_pk": 3, "pitch_number": 1, "game_date": date(2023, 3, 1), "fetched_at": datetime(2023, 4, 9)},
    ])
    return first, second


def test_a_batch_offered_again_adds_nothing(spark, scratch):
    batch = prepare_pitch_batch(example_pitches(spark))
    for name in ("q-0", "q-0", "q-1"):
        append_once(batch, f"{scratch}/pitches", name)
    assert read_stored(spark, f"{scratch}/pitches").count() == 18


def test_restarted_streams_match_batch_results(spark, scratch):
    landing = f"{scratch}/landing"
    first, second = batches(spark)
    everything = first.unionByName(second)
    land(first, landing, 1)
    paths = {name: (f"{scratch}/{name}", f"{scratch}/{name}_cp") for name in ("load", "counts", "dups", "upsert")}

    def run_all():
        stream = streams.landed_pitch_stream(spark, landing, max_files_per_trigger=1)
        streams.load_landed_pitches(stream, *paths["load"])
        streams.daily_pitch_counts(stream, *paths["counts"])
        streams.duplicate_key_monitor(stream, *paths["dups"])
        streams.latest_pitch_upsert(stream, *paths["upsert"])

    run_all()
    assert streams.read_loaded_pitches(spark, paths["load"][0]).count() == 3
    run_all()  # a restart with nothing new applies nothing twice
    assert streams.read_loaded_pitches(spark, paths["load"][0]).count() == 3
    land(second, landing, 2)
    run_all()

    loaded = streams.read_loaded_pitches(spark, paths["load"][0])
    expected_loaded = everything.withColumn("game_date", F.to_date("game_date"))
    assert Counter(map(tuple, loaded.collect())) == Counter(map(tuple, expected_loaded.collect()))

    counts = streams.current_daily_counts(spark, paths["counts"][0])
    expected_counts = daily_pitch_counts(everything).select("game_date", "game_type", "rows", "games")
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, expected_counts.collect()))

    dups = streams.current_duplicate_keys(spark, paths["dups"][0])
    expected_dups = duplicate_key_groups(everything)
    assert sorted((r.game_pk, r.pitch_number, r.rows) for r in dups.collect()) == sorted(
        (r.game_pk, r.pitch_number, r.rows) for r in expected_dups.collect()
    )

    first_epochs = {(r.game_pk, r.pitch_number): r.first_epoch for r in streams.newly_duplicated_keys(spark, paths["dups"][0]).collect()}
    assert set(first_epochs) == {(1, 2), (3, 1)}

    upserted = streams.read_upserted_pitches(spark, paths["upsert"][0])
    assert Counter(map(tuple, upserted.collect())) == Counter(map(tuple, latest_by_key(everything).collect()))


def test_duplicate_monitor_holds_no_keys_in_memory(spark, scratch):
    """Keys of all micro-batches are counted, null ones too, without a state that grows with them."""
    first, second = batches(spark)
    nameless = first.where("game_pk = 2").withColumn("game_pk", F.lit(None).cast("bigint"))
    for step, rows in enumerate((first.unionByName(nameless), second.unionByName(nameless), first.where("game_pk = 2"))):
        land(rows, f"{scratch}/landing", step)
    stream = streams.landed_pitch_stream(spark, f"{scratch}/landing", max_files_per_trigger=1)
    query = streams.duplicate_key_monitor(stream, f"{scratch}/alerts", f"{scratch}/cp")
    assert [len(p["stateOperators"]) for p in query.recentProgress if p["numInputRows"]] == [0, 0, 0]
    alerts = spark.read.parquet(f"{scratch}/alerts").select("epoch", "game_pk", "pitch_number", "rows")
    assert Counter(map(tuple, alerts.collect())) == Counter([(1, 1, 2, 2), (1, 3, 1, 2), (1, None, 1, 2), (2, 2, 1, 2)])


def test_duplicate_monitor_refuses_a_state_store(spark, scratch):
    first, _ = batches(spark)
    land(first, f"{scratch}/landing", 1)
    os.makedirs(f"{scratch}/cp/state")
    stream = streams.landed_pitch_stream(spark, f"{scratch}/landing")
    with pytest.raises(ValueError, match="start with new folders"):
        streams.duplicate_key_monitor(stream, f"{scratch}/alerts", f"{scratch}/cp")
