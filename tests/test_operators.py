"""Filters, counts, duplicate audits, version selection and statistics on hand-made rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dugout.operators import approx, counts, duplicates, filters, validation, versions
from dugout.operators.dimensions import DuplicateDimensionKey, team_leagues
from tests.conftest import data_dir
from tests.rows import example_pitches, pitch_rows


def collect_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts_by_year_keep_repeats(spark):
    got = collect_set(counts.pitch_counts_by_year(example_pitches(spark)))
    assert got == [(2022, 2), (2023, 6)]


def test_loaded_dates_for_season_and_type(spark):
    got = [r[0] for r in counts.loaded_game_dates(example_pitches(spark), 2023, "R").collect()]
    assert got == [date(2023, 4, 1), date(2023, 4, 2)]


def test_date_range_is_inclusive(spark):
    pitches = example_pitches(spark)
    assert filters.filter_date_range(pitches, date(2023, 3, 1), date(2023, 4, 1)).count() == 5
    assert filters.filter_date_range(pitches, date(2023, 4, 2), date(2023, 4, 1)).count() == 0


def test_date_range_reaches_the_scan(spark):
    root = data_dir("sf0.01")
    df = filters.filter_date_range(spark.read.parquet(f"{root}/pitch_events.parquet"), date(2020, 1, 1), date(2020, 12, 31))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(game_date), GreaterThanOrEqual(game_date" in plan


def test_optional_filters_reject_wrong_types(spark):
    pitches = example_pitches(spark)
    with pytest.raises(TypeError):
        filters.filter_year_and_type(pitches, year="2023")
    with pytest.raises(TypeError):
        filters.filter_year_and_type(pitches, year=True)
    with pytest.raises(TypeError):
        filters.filter_year_and_type(pitches, game_type=1)
    assert filters.filter_year_and_type(pitches).count() == 9
    assert filters.filter_year_and_type(pitches, 2023).count() == 7
    assert filters.filter_year_and_type(pitches, game_type="R").count() == 8
    assert filters.filter_year_and_type(pitches, 2023, "S").count() == 1


def test_regular_season_is_exact(spark):
    rows = [dict(game_pk=i, at_bat_number=1, pitch_number=1, game_date=date(2023, 4, 1), game_type=t) for i, t in enumerate(["R", " R", "r", None])]
    assert filters.regular_season(pitch_rows(spark, rows)).count() == 1


def test_batter_contact_counts(spark):
    got = collect_set(counts.batter_contact_counts(example_pitches(spark), 2023))
    assert got == [(10, 1, 1), (20, 3, 0), (30, 0, 0), (40, 1, 1)]


def test_league_counts_and_unknown_teams(spark):
    teams = spark.createDataFrame([("AA0", "L1", "x"), ("AA1", "L2", "y")], "team_code string, league string, team_name string")
    rows = [
        dict(game_pk=1, at_bat_number=1, pitch_number=1, game_date=date(2023, 4, 1), game_type="R", home_team="AA0", batter=5, description="hit_into_play", events="single"),
        dict(game_pk=2, at_bat_number=1, pitch_number=1, game_date=date(2023, 4, 2), game_type="R", home_team="AA1", batter=5, description="hit_into_play", events=None),
        dict(game_pk=3, at_bat_number=1, pitch_number=1, game_date=date(2023, 4, 3), game_type="R", home_team="ZZZ", batter=5, description="ball", events=None),
    ]
    pitches = pitch_rows(spark, rows)
    leagues = team_leagues(teams)
    assert collect_set(counts.pitch_totals_by_league_year(pitches, leagues).fillna("-")) == [
        ("-", 2023, 1), ("L1", 2023, 1), ("L2", 2023, 1)
    ]
    got = collect_set(counts.batter_counts_by_league_season(pitches, leagues).fillna("-"))
    assert got == [(2023, "-", 5, 0, 0), (2023, "L1", 5, 1, 1), (2023, "L2", 5, 1, 0)]


def test_team_list_must_be_unique(spark):
    teams = spark.createDataFrame([("AA0", "L1", "x"), ("AA0", "L2", "y")], "team_code string, league string, team_name string")
    with pytest.raises(DuplicateDimensionKey):
        team_leagues(teams)


def test_duplicate_keys_count_keys_not_rows(spark):
    pitches = example_pitches(spark)
    assert duplicates.count_duplicate_keys(pitches, ["game_pk", "at_bat_number", "pitch_number"]).first()[0] == 1
    groups = duplicates.duplicate_key_groups(pitches).collect()
    assert [(r.game_pk, r.rows, r.distinct_versions) for r in groups] == [(3, 3, 1)]


def test_null_key_parts_group_together(spark):
    rows = [dict(game_pk=1, at_bat_number=None, pitch_number=1, game_date=date(2023, 4, 1)) for _ in range(2)]
    assert duplicates.duplicate_key_groups(pitch_rows(spark, rows)).count() == 1


def test_duplicates_by_day(spark):
    got = collect_set(duplicates.duplicates_by_day(example_pitches(spark)))
    assert got == [(date(2023, 4, 1), 4, 2, 1, 2)]


def test_dedupe_keeps_one_copy_of_identical_rows(spark):
    pitches = example_pitches(spark)
    later = pitch_rows(spark, [dict(game_pk=4, at_bat_number=1, pitch_number=1, game_date=date(2023, 4, 2), game_type="R", batter=30, description="ball", fetched_at=datetime(2031, 1, 1))])
    out = duplicates.dedupe_exact_rows(pitches.unionByName(later))
    assert out.count() == 8


def test_sampled_audit_with_everything_is_exact(spark):
    pitches = example_pitches(spark)
    row = duplicates.sampled_duplicate_audit(pitches, 1.0, 3).first()
    assert (row.sampled_games, row.sampled_rows, row.sample_duplicate_keys, row.estimated_duplicate_keys) == (4, 9, 1, 1.0)
    again = duplicates.sampled_duplicate_audit(pitches, 0.5, 11).first()
    assert again == duplicates.sampled_duplicate_audit(pitches, 0.5, 11).first()
    with pytest.raises(ValueError):
        duplicates.sampled_duplicate_audit(pitches, 0.0, 1)


def _versioned(spark):
    base = dict(game_pk=1, at_bat_number=1, pitch_number=1, game_date=date(2023, 4, 1), game_type="R")
    return pitch_rows(spark, [
        {**base, "events": "field_out", "fetched_at": datetime(2023, 4, 2)},
        {**base, "events": "single", "fetched_at": datetime(2023, 4, 5)},
        {**base, "events": "single", "fetched_at": datetime(2023, 4, 5)},
        {**base, "pitch_number": 2, "events": None, "fetched_at": datetime(2023, 4, 2)},
    ])


def test_latest_version_wins_and_is_idempotent(spark):
    latest = versions.latest_by_key(_versioned(spark))
    got = sorted((r.pitch_number, r.events) for r in latest.collect())
    assert got == [(1, "single"), (2, None)]
    assert latest.columns == _versioned(spark).columns
    assert collect_set(versions.latest_by_key(latest)) == collect_set(latest)


def test_conflicting_newest_rows_fail_naming_the_key(spark):
    base = dict(game_pk=7, at_bat_number=3, pitch_number=2, game_date=date(2023, 4, 1), fetched_at=datetime(2023, 4, 5))
    rows = pitch_rows(spark, [{**base, "balls": None, "strikes": 1}, {**base, "balls": 1, "strikes": None}])
    with pytest.raises(Exception, match='"game_pk":7,"at_bat_number":3,"pitch_number":2'):
        versions.latest_by_key(rows).collect()


def test_latest_pages_break_ties_by_page_id(spark):
    pages = spark.createDataFrame(
        [(1, "u", datetime(2024, 1, 1), "a"), (2, "u", datetime(2024, 1, 1), "b"), (3, "U", datetime(2023, 1, 1), "c")],
        "page_id long, url string, fetched_at timestamp_ntz, html string",
    )
    assert collect_set(versions.latest_pages(pages).select("page_id", "html")) == [(2, "b"), (3, "c")]


def test_validation_reasons_in_rule_order(spark):
    d = date(2023, 4, 1)
    rows = pitch_rows(spark, [
        dict(game_pk=None, at_bat_number=0, pitch_number=1, game_date=d, game_type="R"),
        dict(game_pk=1, at_bat_number=1, pitch_number=1, game_date=None, game_year=2023, game_type="R"),
        dict(game_pk=1, at_bat_number=0, pitch_number=1, game_date=d, game_year=2022, game_type="R"),
        dict(game_pk=1, at_bat_number=1, pitch_number=1, game_date=d, game_year=2022, game_type="R"),
        dict(game_pk=1, at_bat_number=1, pitch_number=1, game_date=d, game_type="X"),
        dict(game_pk=1, at_bat_number=1, pitch_number=1, game_date=d, game_type=None),
        dict(game_pk=1, at_bat_number=1, pitch_number=1, game_date=d, game_type="W"),
    ])
    passing, rejected = validation.validate_pitch_batch(rows)
    assert [r.reason for r in rejected.collect()] == ["null_key", "null_date", "bad_ordinal", "year_mismatch", "unknown_game_type", "unknown_game_type"]
    assert passing.count() == 1 and passing.columns == rows.columns


def test_late_games_use_first_arrival(spark):
    rows = pitch_rows(spark, [
        dict(game_pk=1, at_bat_number=1, pitch_number=1, game_date=date(2023, 4, 1), fetched_at=datetime(2023, 4, 2, 6)),
        dict(game_pk=1, at_bat_number=1, pitch_number=1, game_date=date(2023, 4, 1), fetched_at=datetime(2023, 4, 9, 6)),
        dict(game_pk=2, at_bat_number=1, pitch_number=1, game_date=date(2023, 4, 1), fetched_at=datetime(2023, 4, 4, 23)),
    ])
    got = [(r.game_pk, r.lag_days) for r in validation.late_arriving_games(rows, 1).collect()]
    assert got == [(2, 3)]


def test_approximations_hold_their_bounds(spark):
    root = data_dir("sf0.01")
    pitches = spark.read.parquet(f"{root}/pitch_events.parquet")
    exact = {r[0]: r[1] for r in pitches.groupBy("game_year").agg(F.count_distinct("batter")).collect()}
    for r in approx.approx_distinct_batters_by_season(pitches).collect():
        assert abs(r.batters - exact[r.year]) <= 0.05 * exact[r.year]
    keys = pitches.select("game_pk", "at_bat_number", "pitch_number").distinct().count()
    est = approx.approx_duplicate_key_estimate(pitches).first()
    assert est.rows == pitches.count()
    assert abs(est.distinct_keys - keys) <= 0.02 * keys


def test_pitches_per_game_quantiles_are_real_game_sizes(spark):
    root = data_dir("sf0.01")
    pitches = spark.read.parquet(f"{root}/pitch_events.parquet")
    sizes = pitches.groupBy("game_year", "game_pk").agg(
        F.count_distinct("at_bat_number", "pitch_number").alias("n")
    ).collect()
    by_year: dict[int, list[int]] = {}
    for r in sizes:
        by_year.setdefault(r.game_year, []).append(r.n)
    for r in approx.approx_pitches_per_game_quantiles(pitches).collect():
        values = sorted(by_year[r.year])
        assert r.games == len(values)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = q * len(values)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values)) + 1


def test_game_completeness_finds_gaps(spark):
    d = date(2023, 4, 1)
    rows = pitch_rows(spark, [
        dict(game_pk=1, at_bat_number=1, pitch_number=1, game_date=d),
        dict(game_pk=1, at_bat_number=1, pitch_number=3, game_date=d),
        dict(game_pk=1, at_bat_number=3, pitch_number=1, game_date=d),
        dict(game_pk=1, at_bat_number=3, pitch_number=1, game_date=d),
        dict(game_pk=2, at_bat_number=1, pitch_number=1, game_date=d),
        dict(game_pk=2, at_bat_number=2, pitch_number=1, game_date=d),
        dict(game_pk=2, at_bat_number=2, pitch_number=2, game_date=d),
    ])
    got = [tuple(r) for r in validation.game_completeness(rows).collect()]
    assert got == [(1, d, 2, 1, 1)]
