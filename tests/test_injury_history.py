"""The history of injuries over hand-made report versions (all records are invented)."""

from __future__ import annotations

import json
from datetime import date, datetime

from dugout.sources.injury_history import injury_status_history, report_versions


def record(player: str, status: str | None, back: str | None = None, season: float | None = 2023.0) -> dict:
    return {"playerId": player, "season": season, "date": "4/1/23", "injurySurgery": "Knee", "status": status, "returndate": back}


def test_runs_end_where_an_injury_changes_or_vanishes(spark):
    versions = [
        [record("a", "IL"), record("b", "IL"), record("d", None)],
        [record("a", "IL"), record("a", "Out", "5/1/23"), record("d", None)],  # the last listing counts
        None,  # a broken page: the version is left out
        [record("a", "Out", "5/1/23"), record("b", "IL"), record("c", "IL", season=None), record("d", None)],
        [],
        [record("a", "Out", "5/1/23")],
    ]
    rows = [
        (2023, f"2023-05-0{day}T00:00:00", 0, "[{" if listed is None else json.dumps(listed))
        for day, listed in enumerate(versions, 1)
    ]
    rows.append((2023, "2023-05-03T00:00:00", 1, json.dumps([record("z", "IL")])))
    payloads = spark.createDataFrame(rows, "season long, loaddate string, page long, body string")
    landed = report_versions(payloads, date(2024, 1, 1))
    assert [r["loaddate"][:10] for r in landed.where("unreadable_pages > 0").collect()] == ["2023-05-03"]
    found = {
        (r["playerId"], r["status"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
        for r in injury_status_history(payloads, landed).collect()
    }
    assert found == {
        ("a", "IL", 1, 2), ("a", "Out", 2, 5), ("a", "Out", 6, None),
        ("b", "IL", 1, 2), ("b", "IL", 4, 5), ("d", None, 1, 5),
    }


def test_seasons_after_the_run_day_are_not_read(spark):
    rows = [(2023, "2023-05-01T00:00:00", 0, json.dumps([record("a", "IL")]))]
    payloads = spark.createDataFrame(rows, "season long, loaddate string, page long, body string")
    assert report_versions(payloads, date(2022, 12, 31)).count() == 0
    (row,) = injury_status_history(payloads, report_versions(payloads, date(2023, 1, 1))).collect()
    assert (row["season"], row["valid_from"], row["valid_to"]) == (2023, datetime(2023, 5, 1), None)
