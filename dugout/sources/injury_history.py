"""The history of injuries over all landed versions of each season's report.

A refresh keeps only a report's current version. Here every status and return date that an
injury has had gets the time span of the versions that say so.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.sources.injuries import (
    FIRST_INJURY_SEASON,
    VALID_BODY_SQL,
    _explode_records,
    body_problem,
    season_payloads,
    type_injury_records,
)
from dugout.tables import INJURY_KEY

CONTENT = ("status", "returndate")

# Every unbroken run of readable versions that list an injury with one status and return date.
INJURY_STATUS_HISTORY_SQL = f"""
WITH pages AS (
  SELECT DISTINCT season, loaddate, page, body, {VALID_BODY_SQL} AS readable
  FROM injury_payloads WHERE season BETWEEN 2020 AND year(current_date)
), versions AS (
  SELECT season, loaddate, row_number() OVER (PARTITION BY season ORDER BY loaddate) AS nth,
         lead(loaddate) OVER (PARTITION BY season ORDER BY loaddate) AS next
  FROM pages GROUP BY season, loaddate HAVING bool_and(readable)
), records AS (
  SELECT v.season, v.nth, p.page, unnest(json_extract(body, '$[*]')) AS r,
         generate_subscripts(json_extract(body, '$[*]'), 1) AS pos
  FROM versions v JOIN pages p USING (season, loaddate)
), last AS (
  SELECT season, nth, r->>'playerId' AS playerId,
         CAST(try_strptime(nullif(r->>'date', ''), '%m/%d/%y') AS DATE) AS date,
         r->>'injurySurgery' AS injurySurgery, r->>'status' AS status,
         CAST(try_strptime(nullif(r->>'returndate', ''), '%m/%d/%y') AS DATE) AS returndate
  FROM records WHERE TRY_CAST(r->>'season' AS DOUBLE) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY season, nth, playerId, date, injurySurgery ORDER BY page DESC, pos DESC) = 1
), runs AS (
  SELECT *, nth - row_number() OVER (PARTITION BY season, playerId, date, injurySurgery, status, returndate ORDER BY nth) AS run
  FROM last
), spans AS (
  SELECT playerId, season, date, injurySurgery, status, returndate, min(nth) AS first, max(nth) AS last
  FROM runs GROUP BY playerId, season, date, injurySurgery, status, returndate, run
)
SELECT playerId, s.season, date, injurySurgery, status, returndate,
       CAST(f.loaddate AS TIMESTAMP) AS valid_from, CAST(l.next AS TIMESTAMP) AS valid_to
FROM spans s JOIN versions f ON f.season = s.season AND f.nth = s.first
JOIN versions l ON l.season = s.season AND l.nth = s.last
"""


def report_versions(payloads: DataFrame, as_of: date, first_season: int = FIRST_INJURY_SEASON) -> DataFrame:
    """season, loaddate and ``unreadable_pages`` of every landed version up to the season of ``as_of``."""
    pages = season_payloads(payloads, as_of, first_season)
    return pages.groupBy("season", "loaddate").agg(
        F.count_if(body_problem(F.col("body")).isNotNull()).alias("unreadable_pages")
    )


def injury_status_history(payloads: DataFrame, versions: DataFrame) -> DataFrame:
    """Every status and return date of every injury, from when to when.

    ``versions`` are those of :func:`report_versions`; one with an unreadable page counts as
    never landed. An injury is identified by player, the report's season, date and text, nulls
    being equal. A row covers versions in a row that list it with the same status and return
    date: ``valid_from`` is the first one's time, ``valid_to`` that of the version after the
    last one, null where none has landed. An injury that vanishes and returns has several rows.
    """
    by_time = Window.partitionBy("season").orderBy("time")
    kept = (
        versions.where("unreadable_pages = 0")
        .select("season", "loaddate", F.col("loaddate").cast("timestamp_ntz").alias("time"))
        .select("*", F.row_number().over(by_time).alias("at"), F.lead("time").over(by_time).alias("next"))
    )
    spans = kept.select(F.col("season").alias("page_season"), F.col("loaddate").alias("version"), "at", "time", "next")
    pages = payloads.join(kept.select("season", "loaddate"), ["season", "loaddate"])
    listed = _explode_records(pages, with_position=True).withColumn("listing", F.struct("page", "pos_in_page"))
    carried = ("page_season", "version", "listing")
    typed = type_injury_records(listed, carry=carried).withColumn("season", F.col("page_season"))
    last = (
        typed.groupBy(*INJURY_KEY, "version")
        .agg(F.max(F.struct("listing", *CONTENT)).alias("last"))
        .select(*INJURY_KEY, "version", *[F.col(f"last.{c}").alias(c) for c in CONTENT])
    )
    placed = last.join(spans, (last["season"] == spans["page_season"]) & (last["version"] == spans["version"]))
    # Versions in a row and the places of equal listings grow alike, so their difference stays.
    place = F.row_number().over(Window.partitionBy(*INJURY_KEY, *CONTENT).orderBy("at"))
    return (
        placed.withColumn("run", F.col("at") - place)
        .groupBy(*INJURY_KEY, *CONTENT, "run")
        .agg(F.min("time").alias("valid_from"), F.max_by("next", "at").alias("valid_to"))
        .drop("run")
    )
