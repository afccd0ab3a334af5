"""Shared fixtures: one local Spark session and DuckDB views over the landed tables."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from dugout.session import build_session

TABLES = ("pitch_events", "teams", "publisher_pages", "incoming_pages", "injury_payloads", "injury_tokens")


def data_dir(name: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="dugout-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra_conf={"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dugout-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for tables a test writes."""
    return str(tmp_path)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same_rows(df, con, sql: str):
    """The Spark result equals the SQL result as a multiset of rows, column names included."""
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    exp_rows = rows_of(expected.fetchall())
    assert df.columns == names, f"columns {df.columns} != {names}"
    got_rows = rows_of(df.collect())
    missing = exp_rows - got_rows
    extra = got_rows - exp_rows
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
