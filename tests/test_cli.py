"""The command-line entry: jobs run by name; a failing daily run exits with status 1."""

from __future__ import annotations

from dugout.__main__ import main
from tests.conftest import data_dir


def test_query_prints_its_result(spark, capsys):
    assert main(["pitch_counts_by_year", "--root", data_dir("sf0.001"), "--show", "3"]) == 0
    assert "pitches" in capsys.readouterr().out


def test_result_can_be_written(spark, scratch):
    out = f"{scratch}/dups"
    assert main(["duplicate_key_groups", "--root", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).columns[:3] == ["game_pk", "at_bat_number", "pitch_number"]


def test_a_failing_check_suite_shows_its_rows_and_exits_one(spark, capsys):
    assert main(["daily_check_suite", "--root", data_dir("sf0.001"), "--as-of", "2027-01-10"]) == 1
    assert "duplicate_keys" in capsys.readouterr().out


def test_job_parameters_can_be_set(spark, capsys):
    statement = "SELECT :n + 1 AS answer"
    assert main(["ad_hoc_sql", "--root", data_dir("sf0.001"), "--set", f"statement={statement}", "--set", 'args={"n": 41}']) == 0
    assert "42" in capsys.readouterr().out
