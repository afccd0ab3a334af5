"""One entry point per job, each taking ``(spark, root)`` plus optional parameters.

``root`` is the folder holding the landed tables (``<root>/<name>.parquet``).
Jobs that write take a ``warehouse`` folder; without one they write to a
fresh folder under the session's checkpoint directory. Date parameters
default to the run day (``as_of``, today), as a scheduled daily job runs.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout import tables
from dugout.functions.columns import sanitize_column_names as _sanitize
from dugout.functions.dates import auditable_season_bounds
from dugout.models import hits, pitch_types, volume
from dugout.operators import approx, corrections, counts, duplicates, filters, players, validation, versions
from dugout.operators.dimensions import team_leagues
from dugout.plans import audits, coverage, daily, figures, loads, snapshots
from dugout.session import new_run_dir
from dugout.sinks.partitioned import read_stored
from dugout.sinks.published import publish, read_published, restore_previous, view_in
from dugout.sources import injuries, injury_history, publisher

log = logging.getLogger(__name__)


def _as_of(as_of: date | None) -> date:
    return as_of or date.today()


def _warehouse(spark: SparkSession, warehouse: str | None, job: str) -> str:
    return warehouse or new_run_dir(spark, job)


def _view(spark: SparkSession, warehouse: str | None, job: str, name: str) -> str:
    return view_in(spark, _warehouse(spark, warehouse, job), name)


def _pitches(spark: SparkSession, root: str) -> DataFrame:
    return tables.pitch_events(spark, root)


def _snapshot_rows(spark: SparkSession, root: str, as_of: date | None) -> DataFrame:
    return injuries.injury_snapshot_rows(
        tables.injury_payloads(spark, root), tables.injury_tokens(spark, root), _as_of(as_of)
    )


# --- plain queries over the pitch table -------------------------------------------------


def regular_season_pitches(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season pitch rows, unchanged: the base of both audits."""
    return filters.regular_season(_pitches(spark, root))


def pitches_in_date_range(
    spark: SparkSession, root: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Pitch rows whose game day lies from ``start`` to ``end`` (open ends when None)."""
    return filters.filter_date_range(_pitches(spark, root), start, end)


def pitches_by_year_and_type(
    spark: SparkSession, root: str, year: int | None = None, game_type: str | None = None
) -> DataFrame:
    """Pitch rows of an optional season and optional game type."""
    return filters.filter_year_and_type(_pitches(spark, root), year, game_type)


def loaded_game_dates(
    spark: SparkSession, root: str, year: int | None = None, game_type: str | None = None
) -> DataFrame:
    """Distinct game days present, optionally for one season and game type, ascending."""
    return counts.loaded_game_dates(_pitches(spark, root), year, game_type)


def pitch_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season pitch rows per season."""
    return counts.pitch_counts_by_year(_pitches(spark, root))


def pitch_totals_by_league_year(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season pitch rows per league of the home team and season."""
    return counts.pitch_totals_by_league_year(
        _pitches(spark, root), team_leagues(tables.teams(spark, root))
    )


def batter_contact_counts(
    spark: SparkSession, root: str, season: int | None = None, as_of: date | None = None
) -> DataFrame:
    """Balls in play and hits per batter in one regular season (default: latest auditable)."""
    if season is None:
        season = auditable_season_bounds(_as_of(as_of))[1]
    return counts.batter_contact_counts(_pitches(spark, root), season)


def batter_counts_by_league_season(spark: SparkSession, root: str) -> DataFrame:
    """Balls in play and hits per season, league and batter."""
    return counts.batter_counts_by_league_season(
        _pitches(spark, root), team_leagues(tables.teams(spark, root))
    )


def daily_pitch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct pitches and games per game day and game type."""
    return counts.daily_pitch_counts(_pitches(spark, root))


def season_date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per season, the span of regular-season game days and the days in it without games."""
    return counts.season_date_coverage(_pitches(spark, root))


def sanitize_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Pitch rows with storable column names (dots become underscores)."""
    return _sanitize(_pitches(spark, root))


def pitch_correction_log(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """What changed in pitches after their first download; downloads left out are stored and counted."""
    changed = corrections.changed_downloads(_pitches(spark, root))
    view = _view(spark, warehouse, "pitch_correction_log", "ambiguous_downloads")
    left_out = publish(corrections.ambiguous_downloads(changed), view, allow_empty=True)
    log.warning("downloads left out of the correction log: %d", left_out.count())
    return corrections.correction_log(changed)


def pitcher_arsenals(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """What each pitcher throws in a season; pitches left out are stored and counted."""
    view = _view(spark, warehouse, "pitcher_arsenals", "conflicting_pitches")
    left_out = publish(versions.conflicting_versions(_pitches(spark, root)), view, allow_empty=True)
    log.warning("pitches left out of the arsenals: %d", left_out.count())
    return players.pitcher_arsenals(_pitches(spark, root))


def pitcher_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per pitcher and game day: pitches, days of rest before it, pitches of the last seven days."""
    return players.pitcher_workload(_pitches(spark, root))


def batter_season_lines(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season batting line per season and batter."""
    return players.batter_season_lines(_pitches(spark, root))


def injured_players_by_game(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Per game and team: players of the team on the injured list that day."""
    as_of = _as_of(as_of)
    return players.injured_players_by_game(_pitches(spark, root), _snapshot_rows(spark, root, as_of), as_of)


# --- duplicates and versions ---------------------------------------------------------------


def duplicate_key_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every pitch key held by more than one row, with row and version counts."""
    return duplicates.duplicate_key_groups(_pitches(spark, root))


def duplicates_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per game day with surplus rows: duplicated keys and surplus rows."""
    return duplicates.duplicates_by_day(_pitches(spark, root))


def dedupe_exact_pitch_rows(spark: SparkSession, root: str) -> DataFrame:
    """One copy of every distinct pitch row."""
    return duplicates.dedupe_exact_rows(_pitches(spark, root))


def sampled_duplicate_audit(
    spark: SparkSession, root: str, fraction: float = 0.25, seed: int = 7
) -> DataFrame:
    """Duplicated-key estimate from a reproducible sample of whole games."""
    return duplicates.sampled_duplicate_audit(_pitches(spark, root), fraction, seed)


def latest_pitch_versions(spark: SparkSession, root: str) -> DataFrame:
    """The newest download of every pitch key."""
    return versions.latest_by_key(_pitches(spark, root))


def conflicting_pitch_versions(spark: SparkSession, root: str) -> DataFrame:
    """Pitch keys whose newest download holds different rows (what version selection refuses)."""
    return versions.conflicting_versions(_pitches(spark, root))


def merge_pitch_corrections(
    spark: SparkSession, root: str, cutoff=None, warehouse: str | None = None
) -> DataFrame:
    """Upsert rows fetched after ``cutoff`` into a keyed table built from earlier rows.

    Without a cut-off, the middle of the landed ``fetched_at`` range is used.
    """
    landed = _pitches(spark, root)
    if cutoff is None:
        bounds = landed.agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")).first()
        cutoff = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    path = _warehouse(spark, warehouse, "merge_pitch_corrections") + "/keyed_pitches"
    return loads.merge_pitch_corrections(spark, landed, path, cutoff)


# --- arrivals and validation -------------------------------------------------------------------


def late_arriving_games(spark: SparkSession, root: str, max_lag_days: int = 1) -> DataFrame:
    """Games whose first rows arrived more than ``max_lag_days`` after the game day."""
    return validation.late_arriving_games(_pitches(spark, root), max_lag_days)


def game_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Games with plate appearances or pitches missing inside their numbering."""
    return validation.game_completeness(_pitches(spark, root))


def validate_pitch_batch(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the landed rows that pass the shape rules; return those that break one, with the reason.

    The breaking rows are written to ``<warehouse>/quarantine/pitches``, the
    passing ones loaded into ``<warehouse>/pitches``.
    """
    base = _warehouse(spark, warehouse, "validate_pitch_batch")
    return loads.load_validated_days(
        spark, _pitches(spark, root), f"{base}/pitches", f"{base}/quarantine/pitches"
    )


# --- approximate statistics --------------------------------------------------------------------


def approx_distinct_batters_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct batters per season."""
    return approx.approx_distinct_batters_by_season(_pitches(spark, root))


def approx_duplicate_key_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows, estimated distinct pitch keys and surplus rows."""
    return approx.approx_duplicate_key_estimate(_pitches(spark, root))


def approx_pitches_per_game_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per season: games and approximate 10th/50th/90th percentile of pitches per game."""
    return approx.approx_pitches_per_game_quantiles(_pitches(spark, root))


# --- loads --------------------------------------------------------------------------------------


def load_pitch_days(
    spark: SparkSession, root: str, days: Sequence[date] | None = None, warehouse: str | None = None
) -> DataFrame:
    """Load landed rows of ``days`` (every landed day when None) into the day-partitioned table."""
    path = _warehouse(spark, warehouse, "load_pitch_days") + "/pitches"
    return loads.load_pitch_days(spark, _pitches(spark, root), path, list(days) if days is not None else None)


def append_pitch_batch(
    spark: SparkSession, root: str, days: Sequence[date] | None = None, warehouse: str | None = None
) -> DataFrame:
    """Append landed rows of ``days`` (every day when None) to the stored table, unchecked."""
    path = _warehouse(spark, warehouse, "append_pitch_batch") + "/pitches"
    return loads.append_pitch_batch(spark, _pitches(spark, root), path, list(days) if days is not None else None)


def missing_game_dates(
    spark: SparkSession,
    root: str,
    first: date | None = None,
    last: date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Days in the window with landed rows but none in the stored pitch table."""
    path = _warehouse(spark, warehouse, "missing_game_dates") + "/pitches"
    return loads.missing_game_dates(_pitches(spark, root), read_stored(spark, path), first, last)


def backfill_missing_days(
    spark: SparkSession,
    root: str,
    first: date | None = None,
    last: date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load every day in the window that has landed rows but no stored rows."""
    path = _warehouse(spark, warehouse, "backfill_missing_days") + "/pitches"
    return loads.backfill_missing_days(spark, _pitches(spark, root), path, first, last)


def reload_changed_days(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Reload the game days whose landed rows differ from the stored ones; list them."""
    path = _warehouse(spark, warehouse, "reload_changed_days") + "/pitches"
    return loads.reload_changed_days(spark, _pitches(spark, root), path)


# --- injury payloads and snapshot ------------------------------------------------------------


def read_season_payloads(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Every landed injury page of the seasons 2020 through the run year, all versions."""
    return injuries.season_payloads(tables.injury_payloads(spark, root), _as_of(as_of))


def current_payload_versions(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Landed injury pages of each season's current version only."""
    return injuries.current_payload_versions(
        tables.injury_payloads(spark, root), tables.injury_tokens(spark, root), _as_of(as_of)
    )


def parse_injury_records(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """One text row per JSON record of every landed injury page.

    Pages that can't be read are listed in the view ``bad_payloads`` of the warehouse.
    """
    records, quarantine = injuries.parse_injury_records(tables.injury_payloads(spark, root))
    publish(quarantine, _view(spark, warehouse, "parse_injury_records", "bad_payloads"), allow_empty=True)
    return records


def quarantine_bad_payloads(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write and return the landed injury pages that are not a JSON array of records."""
    bad = injuries.quarantine_bad_payloads(tables.injury_payloads(spark, root))
    return publish(bad, _view(spark, warehouse, "quarantine_bad_payloads", "bad_payloads"), allow_empty=True)


def normalize_injury_dates(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Parsed short dates of every current-version record, with a readability flag."""
    return injuries.normalize_injury_dates(
        tables.injury_payloads(spark, root), tables.injury_tokens(spark, root), _as_of(as_of)
    )


def refresh_injury_snapshot(
    spark: SparkSession, root: str, as_of: date | None = None, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the injury table from current versions and publish it atomically."""
    return snapshots.refresh_injury_snapshot(
        tables.injury_payloads(spark, root),
        tables.injury_tokens(spark, root),
        _view(spark, warehouse, "refresh_injury_snapshot", "injuries"),
        _as_of(as_of),
    )


def restore_injury_snapshot(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Undo the last publication of the warehouse's injury table; return what it now reads."""
    return restore_previous(spark, view_in(spark, warehouse, "injuries"))


def publish_snapshot_version(
    spark: SparkSession,
    root: str,
    as_of: date | None = None,
    allow_empty: bool = False,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish the rebuilt injury rows as a new version of the injury table."""
    view = _view(spark, warehouse, "publish_snapshot_version", "injuries")
    return snapshots.publish_snapshot_version(_snapshot_rows(spark, root, as_of), view, allow_empty)


def empty_injury_table(
    spark: SparkSession, root: str, as_of: date | None = None, warehouse: str | None = None
) -> DataFrame:
    """Publish the injury table from current versions, then empty it in one step."""
    view = _view(spark, warehouse, "empty_injury_table", "injuries")
    snapshots.publish_snapshot_version(_snapshot_rows(spark, root, as_of), view, allow_empty=True)
    return snapshots.empty_injury_table(spark, view)


def injury_duplicate_groups(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Injury keys held by more than one row of the rebuilt snapshot."""
    return duplicates.duplicate_key_groups(
        _snapshot_rows(spark, root, as_of), tables.INJURY_KEY, version_column=None
    )


def injury_return_timeline(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Per player and season: injury spells, days missed and spells still open."""
    as_of = _as_of(as_of)
    return injuries.injury_return_timeline(_snapshot_rows(spark, root, as_of), as_of)


def injured_list_on_date(
    spark: SparkSession, root: str, day: date | None = None, as_of: date | None = None
) -> DataFrame:
    """Injuries active on ``day`` (default: the run day) in the rebuilt snapshot."""
    as_of = _as_of(as_of)
    return injuries.injured_list_on_date(_snapshot_rows(spark, root, as_of), day or as_of)


def injury_version_changes(
    spark: SparkSession,
    root: str,
    season: int | None = None,
    old_version: str | None = None,
    new_version: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Injuries added, removed or updated between two versions of a season's report.

    Without arguments: the latest season with at least two landed versions,
    comparing its newest version with the one before.
    """
    payloads = tables.injury_payloads(spark, root)
    if season is None or old_version is None or new_version is None:
        # One row per landed version: a short list, fine to bring to the driver.
        landed = injuries.season_payloads(payloads, _as_of(as_of)).select("season", "loaddate").distinct()
        by_season: dict[int, list[str]] = {}
        for r in landed.collect():
            by_season.setdefault(r["season"], []).append(r["loaddate"])
        if season is None:
            eligible = [s for s, v in by_season.items() if len(v) >= 2]
            if not eligible:
                raise ValueError("no season has two landed versions")
            season = max(eligible)
        ordered = sorted(by_season.get(season, []))
        if new_version is None:
            new_version = ordered[-1]
        if old_version is None:
            older = [v for v in ordered if v < new_version]
            if not older:
                raise ValueError(f"season {season} has no version before {new_version}")
            old_version = older[-1]
    return injuries.injury_version_changes(payloads, season, old_version, new_version)


def injury_status_history(
    spark: SparkSession, root: str, as_of: date | None = None, warehouse: str | None = None
) -> DataFrame:
    """Every status and return date that an injury has had, and from when to when.

    Versions with unreadable pages are left out; they are logged and listed in the view
    ``left_out_versions`` of the warehouse.
    """
    payloads = tables.injury_payloads(spark, root)
    versions = injury_history.report_versions(payloads, _as_of(as_of))
    left_out = publish(
        versions.where("unreadable_pages > 0"),
        _view(spark, warehouse, "injury_status_history", "left_out_versions"),
        allow_empty=True,
    )
    for row in left_out.limit(20).collect():
        log.warning("version left out of the injury history: %s", row.asDict())
    return injury_history.injury_status_history(payloads, versions)


# --- publisher pages --------------------------------------------------------------------------


def latest_publisher_pages(spark: SparkSession, root: str) -> DataFrame:
    """The newest download of each publisher address."""
    return versions.latest_pages(tables.publisher_pages(spark, root))


def parse_totals_table(spark: SparkSession, root: str) -> DataFrame:
    """Published pitch totals per league and year from the newest totals pages."""
    return publisher.parse_totals_table(tables.publisher_pages(spark, root))


def parse_leaderboard_data(spark: SparkSession, root: str) -> DataFrame:
    """Typed per-batter rows from the newest leaderboard pages."""
    return publisher.parse_leaderboard_data(tables.publisher_pages(spark, root))


def quarantine_bad_pages(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write and return the publisher downloads that hold no usable data."""
    bad = publisher.quarantine_bad_pages(tables.publisher_pages(spark, root))
    return publish(bad, _view(spark, warehouse, "quarantine_bad_pages", "bad_pages"), allow_empty=True)


# --- audits ---------------------------------------------------------------------------------


def check_duplicate_keys(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Duplicated keys in the pitch table and the rebuilt injury snapshot."""
    return audits.check_duplicate_keys(_pitches(spark, root), _snapshot_rows(spark, root, as_of))


def _totals(spark: SparkSession, root: str, how: str) -> DataFrame:
    stored = counts.pitch_totals_by_league_year(
        _pitches(spark, root), team_leagues(tables.teams(spark, root))
    )
    published = publisher.parse_totals_table(tables.publisher_pages(spark, root))
    return audits.reconcile_pitch_totals(published, stored, how)


def reconcile_pitch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stored against published pitch totals per league and year, on years both have."""
    return _totals(spark, root, "inner")


def reconcile_pitch_totals_full(spark: SparkSession, root: str) -> DataFrame:
    """Stored against published pitch totals, also reporting one-sided years as failures."""
    return _totals(spark, root, "full")


def _all_pages(spark: SparkSession, root: str) -> DataFrame:
    return tables.publisher_pages(spark, root).unionByName(tables.read_table(spark, root, "incoming_pages"))


def load_publisher_figures(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the figures of each address's newest usable page, and which pages were passed over."""
    warehouse = _warehouse(spark, warehouse, "load_publisher_figures")
    return figures.load_publisher_figures(
        _all_pages(spark, root),
        view_in(spark, warehouse, "publisher_figures"),
        view_in(spark, warehouse, "pages_passed_over"),
    )


def publisher_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per season and league, whether the published figures that the audits need can be read."""
    return coverage.publisher_coverage(
        _all_pages(spark, root), _pitches(spark, root), team_leagues(tables.teams(spark, root))
    )


def _batter_audit(spark: SparkSession, root: str, first: int, last: int) -> DataFrame:
    leagues = team_leagues(tables.teams(spark, root))
    stored = counts.batter_counts_by_league_season(_pitches(spark, root), leagues, first, last)
    published = publisher.parse_leaderboard_data(tables.publisher_pages(spark, root))
    return audits.reconcile_batter_metrics(published, stored, first, last)


def reconcile_batter_metrics(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Batters whose stored counts differ from the leaderboards, for every auditable season."""
    first, last = auditable_season_bounds(_as_of(as_of))
    return _batter_audit(spark, root, first, last)


def audit_random_season(
    spark: SparkSession, root: str, as_of: date | None = None, seed: int | None = None
) -> DataFrame:
    """The batter audit for one auditable season drawn at random (see ``pick_audit_season``)."""
    season = audits.pick_audit_season(_as_of(as_of), seed)
    log.info("audit_random_season: auditing season %d", season)
    return _batter_audit(spark, root, season, season)


def batter_audit_summary(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Per auditable season and league: batters published, stored and differing."""
    first, last = auditable_season_bounds(_as_of(as_of))
    leagues = team_leagues(tables.teams(spark, root))
    stored = counts.batter_counts_by_league_season(_pitches(spark, root), leagues, first, last)
    published = publisher.parse_leaderboard_data(tables.publisher_pages(spark, root))
    return audits.batter_audit_summary(published, stored, first, last)


def version_token_status(spark: SparkSession, root: str) -> DataFrame:
    """Per season: whether its version token names a landed, newest report version."""
    return injuries.version_token_status(
        tables.injury_payloads(spark, root), tables.injury_tokens(spark, root)
    )


def daily_check_suite(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Failures per audit and the overall verdict (``check, failures, passed``).

    A failure is logged as an error and makes the command line exit with status 1, after the
    rows are delivered. Python callers can pass the result to :func:`dugout.plans.audits.gate`.
    """
    as_of = _as_of(as_of)
    suite = daily.audit_suite(
        _pitches(spark, root),
        _snapshot_rows(spark, root, as_of),
        tables.teams(spark, root),
        tables.publisher_pages(spark, root),
        as_of,
    )
    audits.log_failures(suite)
    return suite


def verdict_rollup(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Passed checks, total checks and the overall verdict of the three audits."""
    suite = daily_check_suite(spark, root, as_of)
    return audits.verdict_rollup(suite.where(F.col("check") != F.lit("all")))


def daily_incremental_run(
    spark: SparkSession,
    root: str,
    as_of: date | None = None,
    look_back: int = 1,
    warehouse: str | None = None,
) -> DataFrame:
    """The scheduled daily run over the stored tables in ``warehouse``.

    Returns the verdict rows, whatever they say; a failure is logged as an error and makes
    the command line exit with status 1.
    """
    base = _warehouse(spark, warehouse, "daily_incremental_run")
    sources = daily.Sources(
        pitches=_pitches(spark, root),
        teams=tables.teams(spark, root),
        pages=tables.publisher_pages(spark, root),
        payloads=tables.injury_payloads(spark, root),
        tokens=tables.injury_tokens(spark, root),
    )
    return daily.daily_incremental_run(
        spark,
        sources,
        f"{base}/pitches",
        view_in(spark, base, "injuries"),
        _as_of(as_of),
        look_back,
        view_in(spark, base, "audit_failures"),
    )


def audit_failure_details(
    spark: SparkSession, root: str, as_of: date | None = None, warehouse: str | None = None
) -> DataFrame:
    """Store and return the tables, league-years and batters that fail the daily audits."""
    as_of = _as_of(as_of)
    details = daily.failure_details(
        _pitches(spark, root),
        _snapshot_rows(spark, root, as_of),
        tables.teams(spark, root),
        tables.publisher_pages(spark, root),
        as_of,
    )
    return daily.publish_failures(details, _view(spark, warehouse, "audit_failure_details", "audit_failures"))


# --- caller-written SQL -------------------------------------------------------------------------

# Default statement for ad_hoc_sql: pitch rows and games per season and game type.
AD_HOC_DEFAULT_SQL = """
SELECT game_year, game_type, count(*) AS pitches, count(DISTINCT game_pk) AS games
FROM pitch_events
GROUP BY game_year, game_type
"""


def register_views(
    spark: SparkSession, root: str, as_of: date | None = None, warehouse: str | None = None
) -> list[str]:
    """Register the tables as temporary views for SQL and return their names.

    ``pitch_events``, ``teams``, ``publisher_pages``, ``injury_payloads`` and
    ``injury_tokens`` read the landed tables; ``injuries`` is the snapshot
    rebuilt from the landed pages, or, with a ``warehouse``, its published
    snapshot, and then ``stored_pitches`` is its day-partitioned pitch table.
    """
    names = ["pitch_events", "teams", "publisher_pages", "injury_payloads", "injury_tokens"]
    for name in names:
        tables.read_table(spark, root, name).createOrReplaceTempView(name)
    if warehouse:
        read_stored(spark, f"{warehouse}/pitches").createOrReplaceTempView("stored_pitches")
        stored = read_published(spark, view_in(spark, warehouse, "injuries"), tables.INJURY_SCHEMA)
        stored.createOrReplaceTempView("injuries")
        names.append("stored_pitches")
    else:
        _snapshot_rows(spark, root, as_of).createOrReplaceTempView("injuries")
    return [*names, "injuries"]


def ad_hoc_sql(
    spark: SparkSession,
    root: str,
    statement: str = AD_HOC_DEFAULT_SQL,
    args: dict | None = None,
    as_of: date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Run caller-written SQL over the pitch, team, page and injury tables.

    The views are those of :func:`register_views`. Values belong in ``args``
    as named parameters (``:name``), never pasted into the text.
    """
    register_views(spark, root, as_of, warehouse)
    return spark.sql(statement, args=args or {})


# --- learned summaries --------------------------------------------------------------------------


def expected_hit_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn hit probability from launch speed and angle; expected beside actual hits per batter-season."""
    balls = hits.batted_balls(_pitches(spark, root))
    model = hits.fit_hit_model(balls)
    return hits.expected_hits_by_batter_season(balls, model)


def impute_pitch_types(spark: SparkSession, root: str) -> DataFrame:
    """The likely type of every pitch that landed without one, learned from the typed pitches."""
    return pitch_types.impute_pitch_types(_pitches(spark, root))


def daily_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Game days whose stored rows look partial or doubled against the phase's normal volume."""
    return volume.daily_volume_anomalies(_pitches(spark, root))
