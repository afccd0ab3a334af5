"""Physical plans: no Python evaluation, filters and projections reach the Parquet scan."""

from __future__ import annotations

import inspect

import pytest

from dugout.plans import jobs
from dugout.operators import filters
from tests.conftest import data_dir

# Jobs whose plans are built lazily from the landed tables (no writes needed to plan them).
LAZY_JOBS = [
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and "warehouse" not in inspect.signature(fn).parameters
    and name not in (
        "daily_check_suite", "verdict_rollup", "expected_hit_model", "injury_version_changes", "register_views"
    )
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_counts_read_only_needed_columns(spark):
    plan = plan_of(jobs.pitch_counts_by_year(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<game_year:bigint,game_type:string>" in plan
    assert "PushedFilters: [IsNotNull(game_type), EqualTo(game_type,R)]" in plan


def test_season_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.batter_contact_counts(spark, data_dir("sf0.01"), season=2023))
    assert "EqualTo(game_year,2023)" in plan


def test_dimension_join_is_broadcast(spark):
    plan = plan_of(jobs.pitch_totals_by_league_year(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
