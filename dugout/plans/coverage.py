"""Whether the published figures that the audits need exist and can be read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.operators.dimensions import attach_league
from dugout.operators.filters import regular_season
from dugout.sources import publisher

# Readable: what the strict parsers accept.
PUBLISHER_COVERAGE_SQL = """
WITH latest AS (
  SELECT url, html FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM (SELECT page_id, url, fetched_at, html FROM publisher_pages
          UNION ALL SELECT page_id, url, fetched_at, html FROM incoming_pages)
  ) WHERE rn = 1
),
boards AS (
  SELECT TRY_CAST(regexp_extract(url, '[?&]year=([^&#]*)', 1) AS BIGINT) AS season,
         regexp_extract(url, '[?&]league=([^&#]*)', 1) AS league,
         max(json_valid(regexp_extract(html, 'var data = (\\[.*\\]);', 1))) AS readable
  FROM latest WHERE strpos(url, '/leaderboard/custom') > 0 GROUP BY ALL
),
tables AS (
  SELECT regexp_extract(url, '[?&]league=([^&#]*)', 1) AS url_league,
         regexp_extract(html, '(?is)<table\\b[^>]*>(.*?)</table>', 1) AS t
  FROM latest WHERE strpos(url, '/search?') > 0
),
cells AS (
  SELECT url_league, t, list_transform(regexp_extract_all(t, '(?is)<th\\b[^>]*>(.*?)</th>', 1),
                        lambda h: trim(regexp_replace(h, '<[^>]*>', '', 'g'))) AS headers,
         list_transform(regexp_extract_all(r, '(?is)<td\\b[^>]*>(.*?)</td>', 1),
                        lambda c: trim(regexp_replace(c, '<[^>]*>', '', 'g'))) AS cells
  FROM (SELECT url_league, t, unnest(regexp_extract_all(t, '(?is)<tr\\b[^>]*>(.*?)</tr>', 1)) AS r FROM tables)
  WHERE strpos(r, '<td') > 0
),
unreadable AS (
  SELECT url_league, t FROM tables WHERE t = ''
  UNION SELECT url_league, t FROM cells
  WHERE TRY_CAST(replace(cells[list_position(headers, 'Year')], ',', '') AS BIGINT) IS NULL
     OR TRY_CAST(replace(cells[list_position(headers, 'Pitches')], ',', '') AS BIGINT) IS NULL
),
totals AS (
  SELECT DISTINCT CAST(cells[list_position(headers, 'Year')] AS BIGINT) AS season,
         cells[list_position(headers, 'League')] AS league
  FROM cells WHERE t NOT IN (SELECT t FROM unreadable)
),
stored AS (
  SELECT DISTINCT game_year AS season, league
  FROM pitch_events JOIN teams ON home_team = team_code WHERE game_type = 'R'
),
pairs AS (
  SELECT season, league FROM boards UNION SELECT season, league FROM totals UNION SELECT season, league FROM stored
)
SELECT season, league, stored.season IS NOT NULL AS stored,
       CASE WHEN readable THEN 'ok' WHEN boards.season IS NOT NULL THEN 'unreadable' ELSE 'missing' END AS leaderboard,
       CASE WHEN totals.season IS NOT NULL THEN 'ok'
            WHEN league IN (SELECT url_league FROM unreadable) THEN 'unreadable'
            ELSE 'missing' END AS totals
FROM pairs LEFT JOIN boards USING (season, league) LEFT JOIN totals USING (season, league)
LEFT JOIN stored USING (season, league)
WHERE season IS NOT NULL AND league IS NOT NULL
"""


def publisher_coverage(pages: DataFrame, pitches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Per season and league: are pitches ``stored``, and in what state are ``leaderboard`` and ``totals``?

    The states are 'ok', 'unreadable' (only pages that the audits would fail on) and
    'missing'. Only the newest download of each address counts. Pages and teams
    that name no season or league are left out; no page makes the job fail.
    ``leagues`` is the lookup from home team to league.
    """
    # One row per season and team before leagues are looked up.
    played = regular_season(pitches).select(F.col("game_year").alias("season"), "home_team").distinct()
    stored = attach_league(played, leagues).select("season", "league", F.lit(True).alias("stored"))

    league = F.nullif(publisher.url_param(F.col("url"), "league"), F.lit(""))
    readable = F.col("problem").isNull()
    boards = publisher.read_leaderboard_pages(
        publisher.latest_pages_of_kind(pages, publisher.LEADERBOARD_MARKER)
    ).select(
        publisher.url_param(F.col("url"), "year").try_cast("bigint").alias("season"),
        league.alias("league"),
        readable.alias("board"),
    )
    pages_read = publisher.read_totals_pages(
        publisher.latest_pages_of_kind(pages, publisher.TOTALS_MARKER)
    )
    totals = pages_read.where(readable).select(F.inline("totals"))
    totals = totals.select(F.col("year").alias("season"), "league", F.lit(True).alias("total"))
    unreadable = pages_read.where(~readable).select(league.alias("league"), F.lit(True).alias("broken"))

    found = stored.unionByName(boards, allowMissingColumns=True).unionByName(totals, allowMissingColumns=True)
    return (
        found.where("season is not null and league is not null")
        .groupBy("season", "league")
        .agg(*[F.max(flag).alias(flag) for flag in ("stored", "board", "total")])
        .join(unreadable.distinct(), "league", "left")
        .select(
            "season",
            "league",
            F.coalesce("stored", F.lit(False)).alias("stored"),
            F.when(F.col("board"), "ok")
            .when(F.col("board").isNotNull(), "unreadable")
            .otherwise("missing")
            .alias("leaderboard"),
            F.when(F.col("total"), "ok").when(F.col("broken"), "unreadable").otherwise("missing").alias("totals"),
        )
    )
