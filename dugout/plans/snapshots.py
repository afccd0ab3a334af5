"""Rebuilding and publishing the injury snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dugout.sinks.published import publish
from dugout.sources.injuries import FIRST_INJURY_SEASON, injury_snapshot_rows
from dugout.tables import INJURY_SCHEMA


def publish_snapshot_version(content: DataFrame, view: str, allow_empty: bool = False) -> DataFrame:
    """Replace the injury table's content with ``content`` in one step; return what it now reads."""
    return publish(content.select(INJURY_SCHEMA.fieldNames()), view, allow_empty)


def refresh_injury_snapshot(
    payloads: DataFrame,
    tokens: DataFrame,
    view: str,
    as_of: date,
    allow_empty: bool = False,
    first_season: int = FIRST_INJURY_SEASON,
) -> DataFrame:
    """Rebuild the injury table from each season's current report version and publish it.

    Reads only current versions; a blank or malformed selected page or an
    unreadable date fails the write, leaving the previous snapshot current.
    """
    content = injury_snapshot_rows(payloads, tokens, as_of, first_season)
    return publish_snapshot_version(content, view, allow_empty)


def empty_injury_table(spark: SparkSession, view: str) -> DataFrame:
    """Remove every row, keeping the table and its schema; readers switch in one step."""
    return publish(spark.createDataFrame([], INJURY_SCHEMA), view, allow_empty=True)
