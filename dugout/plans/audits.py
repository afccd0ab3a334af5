"""The data-quality audits and their roll-up.

* duplicate keys in the stored pitch table and the injury snapshot;
* regular-season pitch totals per league and year against published totals;
* per-batter balls in play and hits against published leaderboards.

Each audit is a lazy DataFrame; both sides of every comparison are
aggregated before they are joined, so the joins move one row per
(league, year) or (season, league, batter), never raw pitches.
"""

from __future__ import annotations

import logging
import random
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.checks import diff_columns, equal_flag, zero_flag
from dugout.functions.dates import auditable_season_bounds
from dugout.operators.duplicates import duplicate_key_report
from dugout.operators.filters import filter_seasons
from dugout.operators.counts import (
    BATTER_COUNTS_BY_LEAGUE_SEASON_SQL,
    PITCH_TOTALS_BY_LEAGUE_YEAR_SQL,
)
from dugout.sources.injuries import INJURY_DUPLICATE_GROUPS_SQL
from dugout.sources.publisher import PARSE_LEADERBOARD_DATA_SQL, PARSE_TOTALS_TABLE_SQL
from dugout.tables import INJURY_KEY, PITCH_KEY

log = logging.getLogger(__name__)

# The two compared batter metrics, in reporting order.
BATTER_METRICS = ("b_hit_into_play", "hit")

CHECK_NAMES = ("duplicate_keys", "pitch_totals", "batter_metrics")

# Seasons audited against the leaderboards: 2017 through the current year, that year only from May.
AUDITABLE_SEASONS_SQL = (
    "BETWEEN 2017 AND year(current_date) - CASE WHEN month(current_date) < 5 THEN 1 ELSE 0 END"
)

# Stored against published regular-season pitch totals per league and year ({how} join).
_RECONCILE_TOTALS_SQL = f"""
WITH published AS ({PARSE_TOTALS_TABLE_SQL}),
stored AS ({PITCH_TOTALS_BY_LEAGUE_YEAR_SQL})
SELECT {{key}}, p.pitches AS expected, s.pitches AS actual,
       coalesce(p.pitches = s.pitches, false) AS passed
FROM published p {{how}} JOIN stored s ON p.league = s.league AND p.year = s.year
"""
RECONCILE_PITCH_TOTALS_SQL = _RECONCILE_TOTALS_SQL.format(key="p.league, p.year", how="INNER")
RECONCILE_PITCH_TOTALS_FULL_SQL = _RECONCILE_TOTALS_SQL.format(
    key="coalesce(p.league, s.league) AS league, coalesce(p.year, s.year) AS year", how="FULL"
)

# Published and stored balls in play and hits side by side, for every audited batter on either side.
_BATTER_METRICS_JOINED_SQL = f"""
WITH board AS ({PARSE_LEADERBOARD_DATA_SQL}),
published AS (
  SELECT season, league, player_id, min(player_name) AS player_name,
         sum(coalesce(b_hit_into_play, 0)) AS bip, sum(coalesce(hit, 0)) AS hit
  FROM board WHERE season {AUDITABLE_SEASONS_SQL} GROUP BY season, league, player_id
),
stored AS (
  SELECT * FROM ({BATTER_COUNTS_BY_LEAGUE_SEASON_SQL}) WHERE season {AUDITABLE_SEASONS_SQL}
),
joined AS (
  SELECT coalesce(p.season, s.season) AS season, coalesce(p.league, s.league) AS league,
         coalesce(p.player_id, s.player_id) AS player_id, p.player_name,
         p.player_id IS NOT NULL AS published, s.player_id IS NOT NULL AS stored,
         coalesce(p.bip, 0) AS bip_pub, coalesce(CAST(s.b_hit_into_play AS DOUBLE), 0) AS bip_st,
         coalesce(p.hit, 0) AS hit_pub, coalesce(CAST(s.hit AS DOUBLE), 0) AS hit_st
  FROM published p FULL JOIN stored s
    ON p.season = s.season AND p.league = s.league AND p.player_id = s.player_id
)
SELECT season, league, player_id, player_name, published, stored, bip_pub, bip_st, hit_pub, hit_st,
       concat_ws(', ', CASE WHEN bip_pub <> bip_st THEN 'b_hit_into_play' END,
                       CASE WHEN hit_pub <> hit_st THEN 'hit' END) AS diff
FROM joined
"""

# Batters whose stored balls in play or hits differ from the newest leaderboards.
RECONCILE_BATTER_METRICS_SQL = f"""
SELECT season, league, player_id, player_name, diff
FROM ({_BATTER_METRICS_JOINED_SQL}) WHERE diff <> ''
"""

# Per audited season and league: batters published, stored, and differing.
BATTER_AUDIT_SUMMARY_SQL = f"""
SELECT season, league,
       count(*) FILTER (WHERE published) AS published_batters,
       count(*) FILTER (WHERE stored) AS stored_batters,
       count(*) FILTER (WHERE diff <> '') AS differing_batters
FROM ({_BATTER_METRICS_JOINED_SQL})
GROUP BY season, league
"""

# Duplicated keys in the pitch table and in the injury snapshot.
CHECK_DUPLICATE_KEYS_SQL = f"""
SELECT 'pitch_events' AS table_name, count(*) AS duplicate_keys, count(*) = 0 AS passed
FROM (SELECT 1 FROM pitch_events GROUP BY game_pk, at_bat_number, pitch_number HAVING count(*) > 1)
UNION ALL
SELECT 'injuries', count(*), count(*) = 0
FROM ({INJURY_DUPLICATE_GROUPS_SQL})
"""

# Failures per audit.
_PER_CHECK_SQL = f"""
SELECT 'duplicate_keys' AS "check", count(*) FILTER (WHERE NOT passed) AS failures
FROM ({CHECK_DUPLICATE_KEYS_SQL})
UNION ALL
SELECT 'pitch_totals', count(*) FILTER (WHERE NOT passed) FROM ({RECONCILE_PITCH_TOTALS_SQL})
UNION ALL
SELECT 'batter_metrics', count(*) FROM ({RECONCILE_BATTER_METRICS_SQL})
"""

# Failures per audit and the overall verdict.
DAILY_CHECK_SUITE_SQL = f"""
WITH per_check AS ({_PER_CHECK_SQL})
SELECT "check", failures, failures = 0 AS passed FROM per_check
UNION ALL
SELECT 'all', count(*) FILTER (WHERE failures > 0), count(*) FILTER (WHERE failures > 0) = 0
FROM per_check
"""

# Every failing item of the three audits with its published and stored values.
AUDIT_FAILURE_DETAILS_SQL = f"""
SELECT 'duplicate_keys' AS "check", table_name, NULL AS season, NULL AS league, NULL AS player_id,
       NULL AS player_name, NULL AS metric, 0.0 AS expected, CAST(duplicate_keys AS DOUBLE) AS actual
FROM ({CHECK_DUPLICATE_KEYS_SQL}) WHERE NOT passed
UNION ALL
SELECT 'pitch_totals', NULL, year, league, NULL, NULL, NULL, CAST(expected AS DOUBLE), CAST(actual AS DOUBLE)
FROM ({RECONCILE_PITCH_TOTALS_SQL}) WHERE NOT passed
UNION ALL
SELECT 'batter_metrics', NULL, season, league, player_id, player_name, 'b_hit_into_play', bip_pub, bip_st
FROM ({_BATTER_METRICS_JOINED_SQL}) WHERE bip_pub <> bip_st
UNION ALL
SELECT 'batter_metrics', NULL, season, league, player_id, player_name, 'hit', hit_pub, hit_st
FROM ({_BATTER_METRICS_JOINED_SQL}) WHERE hit_pub <> hit_st
"""

# Passed checks, total checks and the overall verdict of the three audits.
VERDICT_ROLLUP_SQL = f"""
SELECT count(*) FILTER (WHERE failures = 0) AS passed_checks, count(*) AS total_checks,
       count(*) FILTER (WHERE failures = 0) = count(*) AS ok
FROM ({_PER_CHECK_SQL})
"""


class AuditFailed(AssertionError):
    """Raised by :func:`gate` when the overall verdict is a failure."""

    def __init__(self, rows: list):
        self.rows = rows
        failed = [r["check"] for r in rows if not r["passed"] and r["check"] != "all"]
        super().__init__(f"audit failed: {', '.join(failed) or 'unknown'}")


def check_duplicate_keys(pitches: DataFrame, injuries: DataFrame) -> DataFrame:
    """Duplicated logical keys per table: ``table_name, duplicate_keys, passed``."""
    return duplicate_key_report(
        [("pitch_events", pitches, PITCH_KEY), ("injuries", injuries, INJURY_KEY)]
    )


def reconcile_pitch_totals(published: DataFrame, stored: DataFrame, how: str = "inner") -> DataFrame:
    """Compare published and stored regular-season pitch totals per (league, year).

    ``published`` has ``league, year, pitches`` from the totals pages; ``stored``
    the same from the pitch table. With ``how='inner'`` a year on one side only
    gives no row (it passes silently, as the original audit did); with
    ``how='full'`` it gives a failing row with the missing side null.
    """
    if how not in ("inner", "full"):
        raise ValueError("how must be 'inner' or 'full'")
    expected = published.select("league", "year", F.col("pitches").alias("expected"))
    actual = stored.select("league", "year", F.col("pitches").alias("actual"))
    return expected.join(actual, ["league", "year"], how).select(
        "league",
        "year",
        "expected",
        "actual",
        equal_flag(F.col("expected"), F.col("actual")).alias("passed"),
    )


def published_batter_metrics(leaderboard: DataFrame) -> DataFrame:
    """Published metrics per (season, league, batter); null counts as 0 and repeated listings add up."""
    return leaderboard.groupBy("season", "league", "player_id").agg(
        F.min("player_name").alias("player_name"),
        *[F.sum(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in BATTER_METRICS],
    )


def _batter_metrics_joined(
    leaderboard: DataFrame,
    stored_counts: DataFrame,
    first_season: int | None,
    last_season: int | None,
) -> DataFrame:
    """Published and stored metrics side by side for every (season, league, batter) on either side."""
    pub = filter_seasons(published_batter_metrics(leaderboard), first_season, last_season, "season")
    pub = pub.select(
        "season",
        "league",
        "player_id",
        "player_name",
        F.lit(True).alias("__published"),
        *[F.col(m).alias(f"{m}__pub") for m in BATTER_METRICS],
    )
    st = filter_seasons(stored_counts, first_season, last_season, "season").select(
        "season",
        "league",
        "player_id",
        F.lit(True).alias("__stored"),
        *[F.col(m).cast("double").alias(f"{m}__st") for m in BATTER_METRICS],
    )
    joined = pub.join(st, ["season", "league", "player_id"], "full").fillna(
        0.0, subset=[f"{m}__{s}" for m in BATTER_METRICS for s in ("pub", "st")]
    )
    return joined.withColumn("diff", diff_columns(BATTER_METRICS, "__pub", "__st"))


def reconcile_batter_metrics(
    leaderboard: DataFrame,
    stored_counts: DataFrame,
    first_season: int | None = None,
    last_season: int | None = None,
) -> DataFrame:
    """Batters whose stored counts differ from the published leaderboard.

    Both sides are restricted to the audited seasons, joined fully on
    (season, league, player_id), and a missing metric counts as 0. ``diff``
    names the differing metrics in order, joined by ', '; only rows with a
    difference are returned. ``player_name`` is null when unpublished.
    """
    joined = _batter_metrics_joined(leaderboard, stored_counts, first_season, last_season)
    return joined.select("season", "league", "player_id", "player_name", "diff").where(
        F.col("diff") != F.lit("")
    )


FAILURE_SCHEMA = (
    "check string, table_name string, season bigint, league string, player_id bigint, "
    "player_name string, metric string, expected double, actual double"
)


def failure_details(
    duplicates: DataFrame,
    totals: DataFrame,
    leaderboard: DataFrame,
    stored_counts: DataFrame,
    first_season: int,
    last_season: int,
) -> DataFrame:
    """One row per failing item of the three audits, with its published and stored values.

    Tables with duplicated keys (0 expected), league-years whose totals differ, and
    each differing metric of a batter. Columns that don't apply to an audit are null.
    """
    batters = _batter_metrics_joined(leaderboard, stored_counts, first_season, last_season)
    compared = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"{m}__pub").alias("expected"),
                F.col(f"{m}__st").alias("actual"),
            )
            for m in BATTER_METRICS
        ]
    )
    differing = F.filter(compared, lambda c: c["expected"] != c["actual"])
    found = [
        duplicates.where(~F.col("passed")).select(
            F.lit("duplicate_keys").alias("check"),
            "table_name",
            F.lit(0.0).alias("expected"),
            F.col("duplicate_keys").cast("double").alias("actual"),
        ),
        totals.where(~F.col("passed")).select(
            F.lit("pitch_totals").alias("check"),
            F.col("year").alias("season"),
            "league",
            F.col("expected").cast("double").alias("expected"),
            F.col("actual").cast("double").alias("actual"),
        ),
        batters.select(
            F.lit("batter_metrics").alias("check"),
            "season",
            "league",
            "player_id",
            "player_name",
            F.inline(differing),
        ),
    ]
    details = duplicates.sparkSession.createDataFrame([], FAILURE_SCHEMA)
    for part in found:
        details = details.unionByName(part, allowMissingColumns=True)
    return details


def batter_audit_summary(
    leaderboard: DataFrame,
    stored_counts: DataFrame,
    first_season: int | None = None,
    last_season: int | None = None,
) -> DataFrame:
    """Per (season, league): batters published, batters stored, batters that differ.

    A season-level view of :func:`reconcile_batter_metrics`, from the same
    full join, for spotting a season whose leaderboard or load is wholly off.
    """
    joined = _batter_metrics_joined(leaderboard, stored_counts, first_season, last_season)
    return joined.groupBy("season", "league").agg(
        F.count_if(F.col("__published").isNotNull()).alias("published_batters"),
        F.count_if(F.col("__stored").isNotNull()).alias("stored_batters"),
        F.count_if(F.col("diff") != F.lit("")).alias("differing_batters"),
    )


def pick_audit_season(as_of: date, seed: int | None = None, first_season: int = 2017) -> int:
    """One auditable season drawn uniformly (reproducible with a seed)."""
    first, last = auditable_season_bounds(as_of, first_season)
    if last < first:
        raise ValueError(f"no auditable season on {as_of}")
    return random.Random(seed).randint(first, last)


def check_suite(duplicates: DataFrame, totals: DataFrame, metrics: DataFrame) -> DataFrame:
    """Failures per audit: ``check, failures, passed``.

    'duplicate_keys' and 'pitch_totals' count their failing rows and
    'batter_metrics' counts differing batters. The three are one union, so
    a single job computes all of them, even when one fails.
    """
    per_check = (
        duplicates.agg(F.count_if(~F.col("passed")).alias("failures"))
        .select(F.lit("duplicate_keys").alias("check"), "failures")
        .unionByName(
            totals.agg(F.count_if(~F.col("passed")).alias("failures")).select(
                F.lit("pitch_totals").alias("check"), "failures"
            )
        )
        .unionByName(
            metrics.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit("batter_metrics").alias("check"), "failures"
            )
        )
        .withColumn("passed", zero_flag(F.col("failures")))
    )
    return per_check


def overall_verdict(per_check: DataFrame) -> DataFrame:
    """Add the 'all' row: how many audits failed, passed when none did."""
    overall = per_check.agg(F.count_if(~F.col("passed")).alias("failures")).select(
        F.lit("all").alias("check"), "failures", zero_flag(F.col("failures")).alias("passed")
    )
    return per_check.unionByName(overall)


def verdict_rollup(per_check: DataFrame) -> DataFrame:
    """One row: ``passed_checks``, ``total_checks`` and ``ok`` (true when all passed; true with none)."""
    return per_check.agg(
        F.count_if(F.col("passed")).alias("passed_checks"),
        F.count(F.lit(1)).alias("total_checks"),
    ).withColumn("ok", F.col("passed_checks") == F.col("total_checks"))


def failed_checks(suite: DataFrame) -> list[str]:
    """Names of the audits that failed in a (four-row) verdict table."""
    return [r["check"] for r in suite.collect() if not r["passed"] and r["check"] != "all"]


def log_failures(suite: DataFrame) -> None:
    """Log an error that names the failed audits, if any."""
    failed = failed_checks(suite)
    if failed:
        log.error("audit failed: %s", ", ".join(failed))


def gate(suite: DataFrame) -> list:
    """Collect the (four-row) verdict table and raise :class:`AuditFailed` unless all passed."""
    rows = suite.collect()
    overall = [r for r in rows if r["check"] == "all"]
    if not overall or not overall[0]["passed"]:
        raise AuditFailed(rows)
    return rows


def verdict_rows(failures: dict[str, int]) -> list[tuple[str, int, bool]]:
    """Verdict rows, in check order, from each audit's failure count, plus the 'all' row."""
    rows = [(name, int(failures[name]), int(failures[name]) == 0) for name in CHECK_NAMES]
    failed = sum(1 for _, _, passed in rows if not passed)
    return [*rows, ("all", failed, failed == 0)]
