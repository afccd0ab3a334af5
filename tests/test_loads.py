"""Loads, appends, backfills, merges and snapshot publishing on a scratch warehouse."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from dugout.operators.versions import latest_by_key
from dugout.plans import jobs, snapshots
from dugout.sinks.published import EmptySnapshot, NoEarlierVersion, publish, restore_previous, view_in
from dugout.tables import INJURY_SCHEMA
from tests.conftest import data_dir


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_snapshot_publish_replace_and_refuse_empty(spark, scratch):
    view = view_in(spark, scratch, "injuries")
    empty = spark.createDataFrame([], INJURY_SCHEMA)
    one = spark.createDataFrame([("1", "A", "T", "P", 2023, None, "Knee", "IL", None, None, None, "u", None)], INJURY_SCHEMA)
    assert snapshots.publish_snapshot_version(one, view).count() == 1
    with pytest.raises(EmptySnapshot):
        snapshots.publish_snapshot_version(empty, view)
    assert spark.table(view).count() == 1
    failing = one.withColumn("pos", F.raise_error(F.lit("disk on fire")))
    with pytest.raises(Exception, match="disk on fire"):
        snapshots.publish_snapshot_version(failing, view)
    assert rows(spark.table(view)) == rows(one)
    cleared = snapshots.empty_injury_table(spark, view)
    assert cleared.count() == 0 and cleared.schema == INJURY_SCHEMA
    assert snapshots.empty_injury_table(spark, view).count() == 0


def test_refresh_keeps_previous_snapshot_when_a_page_is_malformed(spark, scratch):
    view = view_in(spark, scratch, "injuries")
    good = spark.createDataFrame([(2023, "v1", 0, '[{"playerId": "1", "season": 2023}]')], "season long, loaddate string, page long, body string")
    tokens = spark.createDataFrame([(2023, "v1")], "season long, token string")
    assert snapshots.refresh_injury_snapshot(good, tokens, view, date(2024, 1, 1)).count() == 1
    bad = spark.createDataFrame([(2023, "v1", 0, '[{"playerId": "1", "sea')], "season long, loaddate string, page long, body string")
    with pytest.raises(Exception, match="malformed"):
        snapshots.refresh_injury_snapshot(bad, tokens, view, date(2024, 1, 1))
    assert [r.playerId for r in spark.table(view).collect()] == ["1"]


def test_ad_hoc_sql_over_a_warehouse(spark, scratch):
    from dugout.plans import jobs

    root = data_dir("sf0.001")
    landed_rows = spark.read.parquet(f"{root}/pitch_events.parquet")
    day = landed_rows.select(F.min(F.to_date("game_date"))).first()[0]
    jobs.load_pitch_days(spark, root, days=[day], warehouse=scratch)
    jobs.refresh_injury_snapshot(spark, root, as_of=date(2027, 1, 10), warehouse=scratch)
    stored = jobs.ad_hoc_sql(
        spark, root, "SELECT count(*) AS n FROM stored_pitches WHERE game_date = :d",
        args={"d": day}, warehouse=scratch,
    ).first()["n"]
    landed = landed_rows.where(F.to_date("game_date") == day).count()
    assert stored == landed > 0
    injuries = jobs.ad_hoc_sql(spark, root, "SELECT count(*) AS n FROM injuries", warehouse=scratch).first()["n"]
    assert injuries == jobs.refresh_injury_snapshot(spark, root, as_of=date(2027, 1, 10), warehouse=f"{scratch}/again").count()


def test_a_publication_can_be_taken_back(spark, scratch):
    view = view_in(spark, scratch, "numbers")

    def current():
        return [r.id for r in spark.table(view).collect()]

    publish(spark.range(1, 2), view)
    with pytest.raises(NoEarlierVersion):
        restore_previous(spark, view)
    assert current() == [1]
    publish(spark.range(2, 3), view)
    restore_previous(spark, view)
    assert current() == [1]
    publish(spark.range(3, 4), view)
    assert current() == [3]
    restore_previous(spark, view)  # skips the version that was taken back before
    assert current() == [1]


def test_writers_run_again_in_one_warehouse(spark, scratch):
    root = data_dir("odd")
    for job in (jobs.quarantine_bad_payloads, jobs.quarantine_bad_pages, jobs.validate_pitch_batch, jobs.parse_injury_records):
        first, second = (rows(job(spark, root, warehouse=scratch)) for _ in range(2))
        assert first == second
