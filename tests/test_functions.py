"""Column expressions: short dates, storable names, verdict flags."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from dugout.functions import dates
from dugout.functions.checks import diff_columns, equal_flag


@pytest.mark.parametrize(
    "text, expected",
    [
        ("4/5/23", date(2023, 4, 5)),
        ("04/05/23", date(2023, 4, 5)),
        ("12/31/68", date(2068, 12, 31)),
        ("1/1/69", date(1969, 1, 1)),
        ("2/29/72", date(1972, 2, 29)),
        ("9/9/99", date(1999, 9, 9)),
        ("1/1/00", date(2000, 1, 1)),
        ("", None),
        (None, None),
        ("TBD", None),
        ("2/30/23", None),
        ("4/5/2023", None),
    ],
)
def test_short_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(
        dates.try_parse_short_date(F.col("t")).alias("d"),
        dates.short_date_is_readable(F.col("t")).alias("ok"),
    ).first()
    assert row["d"] == expected
    assert row["ok"] == (expected is not None or text in ("", None))


def test_strict_short_date_fails_loudly(spark):
    df = spark.createDataFrame([("TBD",)], "t string")
    with pytest.raises(Exception, match="unreadable date: 'TBD'"):
        df.select(dates.parse_short_date_strict(F.col("t"), "date")).collect()


def test_auditable_seasons():
    assert dates.auditable_season_bounds(date(2027, 1, 10)) == (2017, 2026)
    assert dates.auditable_season_bounds(date(2026, 5, 1)) == (2017, 2026)
    assert dates.auditable_season_bounds(date(2026, 4, 30)) == (2017, 2025)


def test_strip_quotes(spark):
    df = spark.createDataFrame([('"2023-10-05T06:01:00"',)], "t string")
    assert df.select(dates.strip_quotes(F.col("t"))).first()[0] == "2023-10-05T06:01:00"


def test_flags_never_null(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (None, 2), (None, None)], "e long, a long")
    flags = [r[0] for r in df.select(equal_flag(F.col("e"), F.col("a"))).collect()]
    assert flags == [True, False, False, False]


def test_diff_columns_in_metric_order(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0), (1.0, 1.0, 2.0, 2.0)], "a_x double, a_y double, b_x double, b_y double")
    diffs = [r[0] for r in df.select(diff_columns(["a", "b"], "_x", "_y")).collect()]
    assert diffs == ["a, b", ""]
