"""The daily run: load missing recent days, rebuild the snapshot, audit everything."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.dates import auditable_season_bounds
from dugout.operators.counts import batter_league_season_rows, totals_from_batter_rows
from dugout.operators.dimensions import team_leagues
from dugout.plans import audits
from dugout.plans.loads import backfill_missing_days
from dugout.plans.snapshots import refresh_injury_snapshot
from dugout.sinks.partitioned import read_stored
from dugout.sinks.published import publish
from dugout.sources.publisher import parse_leaderboard_data, parse_totals_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sources:
    """The landed inputs of a run."""

    pitches: DataFrame
    teams: DataFrame
    pages: DataFrame
    payloads: DataFrame
    tokens: DataFrame


VERDICT_SCHEMA = "check string, failures bigint, passed boolean"


def audit_suite(
    pitches: DataFrame, injuries: DataFrame, teams: DataFrame, pages: DataFrame, as_of: date
) -> DataFrame:
    """Run the three audits and return ``check, failures, passed`` plus the 'all' row.

    The pitch totals and the batter metrics both come from one per-batter
    aggregate, which is small next to the pitch table and kept for the
    duration of the suite, so the pitch table is scanned once for keys and
    once for counts. The three audits run in one job; only their three
    failure counts reach the driver.
    """
    spark = pitches.sparkSession
    leagues = team_leagues(teams)
    per_batter = batter_league_season_rows(pitches, leagues).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        duplicates = audits.check_duplicate_keys(pitches, injuries)
        totals = audits.reconcile_pitch_totals(
            parse_totals_table(pages), totals_from_batter_rows(per_batter)
        )
        first, last = auditable_season_bounds(as_of)
        metrics = audits.reconcile_batter_metrics(
            parse_leaderboard_data(pages), per_batter, first, last
        )
        failures = {r["check"]: r["failures"] for r in audits.check_suite(duplicates, totals, metrics).collect()}
    finally:
        per_batter.unpersist()
    rows = audits.verdict_rows(failures)
    return spark.createDataFrame(rows, VERDICT_SCHEMA)


def failure_details(
    pitches: DataFrame, injuries: DataFrame, teams: DataFrame, pages: DataFrame, as_of: date
) -> DataFrame:
    """The failing items behind the verdicts of :func:`audit_suite` (see ``audits.failure_details``)."""
    per_batter = batter_league_season_rows(pitches, team_leagues(teams))
    totals = audits.reconcile_pitch_totals(
        parse_totals_table(pages), totals_from_batter_rows(per_batter)
    )
    return audits.failure_details(
        audits.check_duplicate_keys(pitches, injuries),
        totals,
        parse_leaderboard_data(pages),
        per_batter,
        *auditable_season_bounds(as_of),
    )


def publish_failures(details: DataFrame, view: str, shown: int = 10) -> DataFrame:
    """Store the failing items as what ``view`` shows and log the first of each audit."""
    stored = publish(details, view, allow_empty=True)
    for check in audits.CHECK_NAMES:
        for row in stored.where(F.col("check") == check).limit(shown).collect():
            item = {name: value for name, value in row.asDict().items() if value is not None}
            log.warning("audit failure: %s", item)
    return stored


def daily_incremental_run(
    spark: SparkSession,
    sources: Sources,
    stored_pitches_path: str,
    injuries_view: str,
    as_of: date,
    look_back: int = 1,
    failures_view: str | None = None,
) -> DataFrame:
    """Load missing days of the look-back window, publish the injury snapshot, then audit.

    Days from ``as_of - look_back`` to ``as_of - 1`` with landed but no stored
    rows are loaded; the injury snapshot is rebuilt for ``as_of``; the audits
    run on the stored tables after both writes. When one fails and there is a
    ``failures_view``, the failing items are stored there. Returns the verdict rows in any
    case; a failure is logged as an error, and the writes stay.
    """
    backfill_missing_days(
        spark,
        sources.pitches,
        stored_pitches_path,
        as_of - timedelta(days=look_back),
        as_of - timedelta(days=1),
    )
    injuries = refresh_injury_snapshot(sources.payloads, sources.tokens, injuries_view, as_of)
    stored = read_stored(spark, stored_pitches_path)
    suite = audit_suite(stored, injuries, sources.teams, sources.pages, as_of)
    if failures_view and audits.failed_checks(suite):
        details = failure_details(stored, injuries, sources.teams, sources.pages, as_of)
        publish_failures(details, failures_view)
    audits.log_failures(suite)
    return suite
