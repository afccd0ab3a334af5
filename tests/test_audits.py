"""The audits: planted faults are found, clean data passes, verdicts are never null."""

from __future__ import annotations

from datetime import date

import pytest

from dugout.operators.counts import batter_counts_by_league_season, pitch_counts_by_year
from dugout.operators.dimensions import team_leagues
from dugout.plans import audits, jobs
from tests.conftest import data_dir
from tests.rows import example_pitches


def totals(spark, rows):
    return spark.createDataFrame(rows, "league string, year long, pitches long")


def test_totals_inner_and_full(spark):
    published = totals(spark, [("L", 2021, 1234), ("L", 2022, 2), ("L", 2023, 4)])
    stored = pitch_counts_by_year(example_pitches(spark)).selectExpr("'L' AS league", "year", "pitches")
    inner = sorted(tuple(r) for r in audits.reconcile_pitch_totals(published, stored).collect())
    assert inner == [("L", 2022, 2, 2, True), ("L", 2023, 4, 6, False)]
    full = sorted(tuple(r) for r in audits.reconcile_pitch_totals(published, stored, "full").collect())
    assert full == [("L", 2021, 1234, None, False), ("L", 2022, 2, 2, True), ("L", 2023, 4, 6, False)]


def test_a_table_reconciles_with_itself(spark):
    stored = totals(spark, [("L", 2022, 2), ("M", 2022, 5)])
    assert all(r.passed for r in audits.reconcile_pitch_totals(stored, stored, "full").collect())


def test_batter_metrics_report(spark):
    teams = spark.createDataFrame([("AA0", "L", "x")], "team_code string, league string, team_name string")
    stored = batter_counts_by_league_season(example_pitches(spark), team_leagues(teams))
    published = spark.createDataFrame(
        [(2023, "L", 10, "A", 1.0, 1.0), (2023, "L", 20, "B", 1.0, None), (2023, "L", 50, "E", 2.0, 1.0), (2023, "L", 60, "F", 0.0, 0.0)],
        "season long, league string, player_id long, player_name string, b_hit_into_play double, hit double",
    )
    got = sorted(tuple(r) for r in audits.reconcile_batter_metrics(published, stored, 2023, 2023).collect())
    assert got == [
        (2023, "L", 20, "B", "b_hit_into_play"),
        (2023, "L", 40, None, "b_hit_into_play, hit"),
        (2023, "L", 50, "E", "b_hit_into_play, hit"),
    ]


def test_repeated_listings_add_up(spark):
    published = spark.createDataFrame(
        [(2023, "L", 10, "A", 1.0, 1.0), (2023, "L", 10, "A", 1.0, None)],
        "season long, league string, player_id long, player_name string, b_hit_into_play double, hit double",
    )
    stored = spark.createDataFrame([(2023, "L", 10, 2, 1)], "season long, league string, player_id long, b_hit_into_play long, hit long")
    assert audits.reconcile_batter_metrics(published, stored).count() == 0


def test_suite_and_rollup(spark):
    dup = spark.createDataFrame([("a", 0, True), ("b", 2, False)], "table_name string, duplicate_keys long, passed boolean")
    tot = spark.createDataFrame([("L", 2022, 1, 1, True)], "league string, year long, expected long, actual long, passed boolean")
    met = spark.createDataFrame([], "season long, league string, player_id long, player_name string, diff string")
    per_check = audits.check_suite(dup, tot, met)
    suite = {r.check: (r.failures, r.passed) for r in audits.overall_verdict(per_check).collect()}
    assert suite == {"duplicate_keys": (1, False), "pitch_totals": (0, True), "batter_metrics": (0, True), "all": (1, False)}
    roll = audits.verdict_rollup(per_check).first()
    assert (roll.passed_checks, roll.total_checks, roll.ok) == (2, 3, False)
    with pytest.raises(audits.AuditFailed, match="duplicate_keys"):
        audits.gate(audits.overall_verdict(per_check))


def test_rollup_of_no_checks_is_ok(spark):
    empty = spark.createDataFrame([], "check string, failures long, passed boolean")
    roll = audits.verdict_rollup(empty).first()
    assert (roll.passed_checks, roll.total_checks, roll.ok) == (0, 0, True)


def test_random_season_is_reproducible_and_in_range(spark):
    picks = {audits.pick_audit_season(date(2027, 1, 10), seed=s) for s in range(50)}
    assert picks <= set(range(2017, 2027)) and len(picks) > 3
    assert audits.pick_audit_season(date(2027, 1, 10), 5) == audits.pick_audit_season(date(2027, 1, 10), 5)


def test_random_season_audit_is_the_full_audit_for_that_season(spark):
    root = data_dir("sf0.01")
    as_of = date(2027, 1, 10)
    season = audits.pick_audit_season(as_of, 3)
    one = {tuple(r) for r in jobs.audit_random_season(spark, root, as_of, 3).collect()}
    full = {tuple(r) for r in jobs.reconcile_batter_metrics(spark, root, as_of).collect() if r.season == season}
    assert one == full


def test_daily_suite_on_landed_tables(spark):
    root = data_dir("sf0.01")
    rows = {r.check: (r.failures, r.passed) for r in jobs.daily_check_suite(spark, root, date(2027, 1, 10)).collect()}
    assert set(rows) == {"duplicate_keys", "pitch_totals", "batter_metrics", "all"}
    assert rows["duplicate_keys"] == (2, False)
    assert rows["all"][0] == sum(not p for c, (_, p) in rows.items() if c != "all")


def test_batter_audit_summary_counts_sides(spark):
    published = spark.createDataFrame(
        [(2023, "L", 10, "A", 1.0, 1.0), (2023, "L", 50, "E", 2.0, 1.0)],
        "season long, league string, player_id long, player_name string, b_hit_into_play double, hit double",
    )
    stored = spark.createDataFrame(
        [(2023, "L", 10, 1, 1), (2023, "L", 30, 0, 0), (2023, "L", 40, 1, 0)],
        "season long, league string, player_id long, b_hit_into_play long, hit long",
    )
    row = audits.batter_audit_summary(published, stored).first()
    assert (row.published_batters, row.stored_batters, row.differing_batters) == (2, 3, 2)
