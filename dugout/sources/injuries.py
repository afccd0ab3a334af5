"""Landed injury-report payloads: version selection, JSON parsing and typing.

Each landed row is one page of one version (``loaddate``) of a season's
report; its ``body`` is a JSON array of injury records. A season's current
version is named by a quoted token. Parsing stays in the JVM: ``from_json``
for the fields, after a strict check of the whole text.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.functions.dates import short_date_is_readable, strip_quotes, try_parse_short_date
from dugout.functions.json_text import is_object_array, quote_numbers
from dugout.operators.dimensions import checked_dimension
from dugout.operators.filters import filter_seasons
from dugout.operators.versions import guard
from dugout.tables import INJURY_KEY

# Injury reports are landed from this season on.
FIRST_INJURY_SEASON = 2020

# Fields of an injury record, in output order.
RECORD_FIELDS = (
    "playerId",
    "playerName",
    "team",
    "pos",
    "season",
    "date",
    "injurySurgery",
    "status",
    "retrodate",
    "eligibledate",
    "returndate",
    "latestUpdate",
    "loaddate",
)
SHORT_DATE_FIELDS = ("date", "retrodate", "eligibledate", "returndate")

# Every field is read as text; numbers keep their JSON spelling (2023.0 stays '2023.0').
RECORD_ARRAY_TYPE = T.ArrayType(
    T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])
)

# Landed pages of the seasons from 2020 through the current year, all versions.
READ_SEASON_PAYLOADS_SQL = """
SELECT season, loaddate, page, body FROM injury_payloads
WHERE season BETWEEN 2020 AND year(current_date)
"""

# Landed pages of each season's current version, as named by its quoted token.
CURRENT_PAYLOAD_VERSIONS_SQL = """
SELECT p.season, p.loaddate, p.page, p.body
FROM injury_payloads p
JOIN injury_tokens t ON p.season = t.season AND p.loaddate = replace(t.token, '"', '')
WHERE p.season BETWEEN 2020 AND year(current_date)
"""

# Pages of the current versions of the seasons 2020 through the current year.
CURRENT_PAGES_CTE = """
current_pages AS (
  SELECT p.season, p.loaddate, p.page, p.body
  FROM injury_payloads p
  JOIN injury_tokens t ON p.season = t.season AND p.loaddate = replace(t.token, '"', '')
  WHERE p.season BETWEEN 2020 AND year(current_date)
)
"""

# The injury snapshot: typed records of every current-version page with a numeric season.
INJURY_SNAPSHOT_SQL = f"""
WITH {CURRENT_PAGES_CTE},
records AS (SELECT unnest(json_extract(body, '$[*]')) AS r FROM current_pages)
SELECT r->>'playerId' AS playerId, r->>'playerName' AS playerName, r->>'team' AS team,
       r->>'pos' AS pos, CAST(TRY_CAST(r->>'season' AS DOUBLE) AS BIGINT) AS season,
       CAST(try_strptime(nullif(r->>'date', ''), '%m/%d/%y') AS DATE) AS date,
       r->>'injurySurgery' AS injurySurgery, r->>'status' AS status,
       CAST(try_strptime(nullif(r->>'retrodate', ''), '%m/%d/%y') AS DATE) AS retrodate,
       CAST(try_strptime(nullif(r->>'eligibledate', ''), '%m/%d/%y') AS DATE) AS eligibledate,
       CAST(try_strptime(nullif(r->>'returndate', ''), '%m/%d/%y') AS DATE) AS returndate,
       r->>'latestUpdate' AS latestUpdate,
       CAST(strptime(r->>'loaddate', '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS loaddate
FROM records
WHERE TRY_CAST(r->>'season' AS DOUBLE) IS NOT NULL
"""

# The injury table after it has been emptied: the snapshot's columns, no rows.
EMPTY_INJURY_TABLE_SQL = f"SELECT * FROM ({INJURY_SNAPSHOT_SQL}) WHERE false"

# Injury keys held by more than one snapshot row.
INJURY_DUPLICATE_GROUPS_SQL = f"""
SELECT playerId, season, date, injurySurgery, count(*) AS rows
FROM ({INJURY_SNAPSHOT_SQL})
GROUP BY playerId, season, date, injurySurgery
HAVING count(*) > 1
"""

# Injuries active today: started on or before today and not yet returned.
INJURED_LIST_TODAY_SQL = f"""
SELECT DISTINCT playerId, season, date, injurySurgery
FROM ({INJURY_SNAPSHOT_SQL})
WHERE date IS NOT NULL AND date <= current_date AND (returndate IS NULL OR returndate > current_date)
"""

# Per player and season: spells, days missed up to today, and spells not yet returned.
INJURY_RETURN_TIMELINE_SQL = f"""
WITH spells AS (
  SELECT playerId, season, date, injurySurgery,
         max(returndate) AS returndate, max(playerName) AS playerName
  FROM ({INJURY_SNAPSHOT_SQL})
  WHERE date IS NOT NULL
  GROUP BY playerId, season, date, injurySurgery
)
SELECT playerId, season, max(playerName) AS playerName, count(*) AS spells,
       CAST(sum(greatest(date_diff('day', date, least(returndate, current_date)), 0)) AS BIGINT)
         AS days_missed,
       count(*) FILTER (WHERE returndate IS NULL OR returndate > current_date) AS open_spells
FROM spells
GROUP BY playerId, season
"""

# Whether a landed page body is a JSON array of objects (evaluated lazily, step by step).
VALID_BODY_SQL = """
CASE
  WHEN body IS NULL OR regexp_matches(body, '^\\s*$') THEN false
  WHEN NOT json_valid(body) THEN false
  WHEN json_type(body) <> 'ARRAY' THEN false
  ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                                             lambda x: json_type(x) = 'OBJECT')), true)
END
"""

# Every record of every readable landed page, fields as their JSON text.
PARSE_INJURY_RECORDS_SQL = f"""
WITH good AS (SELECT * FROM injury_payloads WHERE {VALID_BODY_SQL}),
records AS (
  SELECT season AS page_season, loaddate AS version, page,
         unnest(json_extract(body, '$[*]')) AS r
  FROM good
)
SELECT page_season, version, page,
       r->>'playerId' AS playerId, r->>'playerName' AS playerName, r->>'team' AS team,
       r->>'pos' AS pos, r->>'season' AS season, r->>'date' AS date,
       r->>'injurySurgery' AS injurySurgery, r->>'status' AS status,
       r->>'retrodate' AS retrodate, r->>'eligibledate' AS eligibledate,
       r->>'returndate' AS returndate, r->>'latestUpdate' AS latestUpdate,
       r->>'loaddate' AS loaddate
FROM records
"""

# The four short dates of every current-version record, with a readability flag.
NORMALIZE_INJURY_DATES_SQL = f"""
WITH {CURRENT_PAGES_CTE},
good AS (SELECT * FROM current_pages WHERE {VALID_BODY_SQL}),
records AS (SELECT unnest(json_extract(body, '$[*]')) AS r FROM good),
texts AS (
  SELECT r->>'playerId' AS playerId, r->>'injurySurgery' AS injurySurgery,
         r->>'date' AS d, r->>'retrodate' AS rd, r->>'eligibledate' AS ed, r->>'returndate' AS td
  FROM records
)
SELECT playerId, injurySurgery,
       CAST(try_strptime(nullif(d, ''), '%m/%d/%y') AS DATE) AS date,
       CAST(try_strptime(nullif(rd, ''), '%m/%d/%y') AS DATE) AS retrodate,
       CAST(try_strptime(nullif(ed, ''), '%m/%d/%y') AS DATE) AS eligibledate,
       CAST(try_strptime(nullif(td, ''), '%m/%d/%y') AS DATE) AS returndate,
       (coalesce(d, '') = '' OR try_strptime(d, '%m/%d/%y') IS NOT NULL)
       AND (coalesce(rd, '') = '' OR try_strptime(rd, '%m/%d/%y') IS NOT NULL)
       AND (coalesce(ed, '') = '' OR try_strptime(ed, '%m/%d/%y') IS NOT NULL)
       AND (coalesce(td, '') = '' OR try_strptime(td, '%m/%d/%y') IS NOT NULL) AS ok
FROM texts
"""


# Landed pages whose body is not a JSON array of objects, with the reason.
QUARANTINE_BAD_PAYLOADS_SQL = r"""
SELECT season, loaddate, page,
       CASE WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'blank' ELSE 'malformed' END
         AS reason
FROM injury_payloads
WHERE CASE
  WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN true
  WHEN NOT json_valid(body) THEN true
  WHEN json_type(body) <> 'ARRAY' THEN true
  ELSE NOT coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                                                 lambda x: json_type(x) = 'OBJECT')), true)
END
"""


# Per season: the token's version, the newest landed version, and how the two relate.
VERSION_TOKEN_STATUS_SQL = """
WITH landed AS (
  SELECT season, loaddate, count(*) AS pages FROM injury_payloads GROUP BY season, loaddate
), tok AS (
  SELECT season, replace(token, '"', '') AS current_version FROM injury_tokens
)
SELECT t.season, t.current_version,
       max(l.loaddate) AS newest_version,
       count(l.loaddate) AS versions_landed,
       CAST(coalesce(sum(l.pages) FILTER (WHERE l.loaddate = t.current_version), 0) AS BIGINT)
         AS current_pages,
       count(*) FILTER (WHERE l.loaddate > t.current_version) AS newer_versions
FROM tok t LEFT JOIN landed l ON l.season = t.season
GROUP BY t.season, t.current_version
"""


# Changes between the two newest landed versions of the latest season that has two.
INJURY_VERSION_CHANGES_SQL = """
WITH versions AS (
  SELECT DISTINCT season, loaddate FROM injury_payloads
  WHERE season BETWEEN 2020 AND year(current_date)
), chosen_season AS (
  SELECT max(season) AS season
  FROM (SELECT season FROM versions GROUP BY season HAVING count(*) >= 2)
), newest AS (
  SELECT v.season, max(v.loaddate) AS new_version
  FROM chosen_season c JOIN versions v ON v.season = c.season GROUP BY v.season
), chosen AS (
  SELECT n.season, n.new_version, max(v.loaddate) AS old_version
  FROM newest n JOIN versions v ON v.season = n.season AND v.loaddate < n.new_version
  GROUP BY n.season, n.new_version
), pages AS (
  SELECT p.page, p.body, CASE WHEN p.loaddate = c.new_version THEN 'new' ELSE 'old' END AS side
  FROM injury_payloads p
  JOIN chosen c ON p.season = c.season AND p.loaddate IN (c.new_version, c.old_version)
), records AS (
  SELECT side, page, unnest(json_extract(body, '$[*]')) AS r,
         generate_subscripts(json_extract(body, '$[*]'), 1) AS pos
  FROM pages
), typed AS (
  SELECT side, page, pos, r->>'playerId' AS playerId,
         CAST(try_strptime(nullif(r->>'date', ''), '%m/%d/%y') AS DATE) AS date,
         r->>'injurySurgery' AS injurySurgery, r->>'status' AS status,
         CAST(try_strptime(nullif(r->>'returndate', ''), '%m/%d/%y') AS DATE) AS returndate
  FROM records WHERE TRY_CAST(r->>'season' AS DOUBLE) IS NOT NULL
), last AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY side, playerId, date, injurySurgery
                             ORDER BY page DESC, pos DESC) = 1
), o AS (SELECT * FROM last WHERE side = 'old'), n AS (SELECT * FROM last WHERE side = 'new')
SELECT CASE WHEN n.side IS NULL THEN o.playerId ELSE n.playerId END AS playerId,
       CASE WHEN n.side IS NULL THEN o.date ELSE n.date END AS date,
       CASE WHEN n.side IS NULL THEN o.injurySurgery ELSE n.injurySurgery END AS injurySurgery,
       CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'updated' END
         AS change,
       o.status AS old_status, n.status AS new_status,
       o.returndate AS old_returndate, n.returndate AS new_returndate
FROM o FULL JOIN n
  ON o.playerId IS NOT DISTINCT FROM n.playerId AND o.date IS NOT DISTINCT FROM n.date
 AND o.injurySurgery IS NOT DISTINCT FROM n.injurySurgery
WHERE o.side IS NULL OR n.side IS NULL
   OR o.status IS DISTINCT FROM n.status OR o.returndate IS DISTINCT FROM n.returndate
"""


def version_token_status(payloads: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per season with a token: its current version, the newest landed version,
    how many versions landed, how many pages the current version has (0 means
    the refresh would read nothing for the season) and how many newer versions
    exist (the token lags behind what has landed).
    """
    landed = payloads.groupBy("season", "loaddate").agg(F.count(F.lit(1)).alias("pages"))
    current = tokens.select("season", strip_quotes(F.col("token")).alias("current_version"))
    joined = current.join(landed, "season", "left")
    return joined.groupBy("season", "current_version").agg(
        F.max("loaddate").alias("newest_version"),
        F.count("loaddate").alias("versions_landed"),
        F.coalesce(
            F.sum(F.when(F.col("loaddate") == F.col("current_version"), F.col("pages"))), F.lit(0)
        ).cast("bigint").alias("current_pages"),
        F.count_if(F.col("loaddate") > F.col("current_version")).alias("newer_versions"),
    )


def season_payloads(payloads: DataFrame, as_of: date, first_season: int = FIRST_INJURY_SEASON) -> DataFrame:
    """Every landed page of the seasons ``first_season`` through ``year(as_of)``, all versions."""
    return filter_seasons(payloads, first_season, as_of.year, "season")


def current_versions(tokens: DataFrame, as_of: date, first_season: int = FIRST_INJURY_SEASON) -> DataFrame:
    """``(season, loaddate)`` of each season's current version, quotes removed.

    One row per season, so the result is checked unique and broadcast.
    """
    versions = filter_seasons(tokens, first_season, as_of.year, "season").select(
        "season", strip_quotes(F.col("token")).alias("loaddate")
    )
    return checked_dimension(versions, "season")


def _with_current_version(
    payloads: DataFrame, tokens: DataFrame, as_of: date, first_season: int
) -> DataFrame:
    """Pages of current versions, carrying the matched version as ``current_version``.

    An inner join with the broadcast version list; keeping a column from the
    version side lets later checks refer to it, so the optimizer cannot move
    them below the join onto pages of other versions.
    """
    pages = season_payloads(payloads, as_of, first_season)
    versions = current_versions(tokens, as_of, first_season).withColumn(
        "current_version", F.col("loaddate")
    )
    return pages.join(versions, ["season", "loaddate"], "inner")


def current_payload_versions(
    payloads: DataFrame, tokens: DataFrame, as_of: date, first_season: int = FIRST_INJURY_SEASON
) -> DataFrame:
    """Landed pages of each season's current version only, rows unchanged."""
    pages = season_payloads(payloads, as_of, first_season)
    return pages.join(current_versions(tokens, as_of, first_season), ["season", "loaddate"], "left_semi")


def body_problem(body: Column) -> Column:
    """Why a body is not a JSON array of objects: 'blank', 'malformed', or null when fine.

    ``[]`` is fine. Truncated text, trailing text, a top-level object and an
    array holding anything but objects are malformed.
    """
    return (
        F.when(body.isNull() | body.rlike(r"^\s*$"), F.lit("blank"))
        .when(~is_object_array(body), F.lit("malformed"))
    )


def quarantine_bad_payloads(payloads: DataFrame) -> DataFrame:
    """Landed pages whose body is not a JSON array of records, with the reason."""
    return payloads.select(
        "season", "loaddate", "page", body_problem(F.col("body")).alias("reason")
    ).where(F.col("reason").isNotNull())


def _explode_records(pages: DataFrame, with_position: bool = False) -> DataFrame:
    """One row per record, with the page's season, version and number beside the fields."""
    records = F.from_json(quote_numbers(F.col("body")), RECORD_ARRAY_TYPE)
    page_cols = [
        F.col("season").alias("page_season"),
        F.col("loaddate").alias("version"),
        F.col("page"),
    ]
    keep = ["page_season", "version", "page"]
    if with_position:
        return pages.select(*page_cols, F.posexplode(records).alias("pos_in_page", "r")).select(
            *keep, "pos_in_page", "r.*"
        )
    return pages.select(*page_cols, F.explode(records).alias("r")).select(*keep, "r.*")


def parse_injury_records(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every record of every landed page as text fields, plus the pages set aside.

    Returns ``(records, quarantine)``. Records carry the page's season as
    ``page_season``, its loaddate as ``version`` and its page number. Pages
    that are not a JSON array of objects yield no records and go to the
    quarantine with their reason.
    """
    tagged = payloads.withColumn("__problem", body_problem(F.col("body")))
    good = tagged.where(F.col("__problem").isNull())
    quarantine = tagged.where(F.col("__problem").isNotNull()).select(
        "season", "loaddate", "page", F.col("__problem").alias("reason")
    )
    return _explode_records(good), quarantine


def _strict_pages(pages: DataFrame, selected: Column | None = None) -> DataFrame:
    """Pages that must parse: a blank or malformed one fails the job.

    ``selected`` marks the pages that really are read; it should refer to a
    column produced by the selecting join so the check stays above it.
    """
    problem = body_problem(F.col("body"))
    message = F.concat(
        F.lit("unreadable injury page: season "),
        F.col("season").cast("string"),
        F.lit(", version "),
        F.col("loaddate"),
        F.lit(", page "),
        F.col("page").cast("string"),
        F.lit(" is "),
        problem,
    )
    bad = problem.isNotNull() if selected is None else (problem.isNotNull() & selected)
    return pages.where(guard(bad, message))


def type_injury_records(
    records: DataFrame, carry: tuple[str, ...] = (), loaddate_format: str | None = None
) -> DataFrame:
    """Typed snapshot rows from text records.

    Records without a numeric season are dropped first. ``season`` becomes a
    whole number, the four short dates become dates (a kept record with an
    unreadable date fails the job), ``loaddate`` becomes a zone-less
    timestamp, read as ISO text (the time, or parts of it, may be absent) unless
    a ``loaddate_format`` is given; other fields keep their text.
    """
    loaddate = F.col("loaddate")
    season = F.col("season").try_cast("double")
    has_season = season.isNotNull() & ~F.isnan(season)
    kept = records.where(has_season)
    unreadable = F.lit(False)
    for f in SHORT_DATE_FIELDS:
        unreadable = unreadable | ~short_date_is_readable(F.col(f))
    message = F.concat(
        F.lit("unreadable injury date in record of player "),
        F.coalesce(F.col("playerId"), F.lit("?")),
        F.lit(": "),
        F.to_json(F.struct(*[F.col(f) for f in SHORT_DATE_FIELDS])),
    )
    # The guard repeats the season test: filters may be evaluated in any order.
    kept = kept.where(guard(has_season & unreadable, message))
    typed = {
        "season": season.cast("bigint"),
        "loaddate": (
            F.to_timestamp_ntz(loaddate, F.lit(loaddate_format))
            if loaddate_format
            else loaddate.cast("timestamp_ntz")
        ),
        **{f: try_parse_short_date(F.col(f)) for f in SHORT_DATE_FIELDS},
    }
    return kept.select(*carry, *[typed.get(f, F.col(f)).alias(f) for f in RECORD_FIELDS])


def injury_snapshot_rows(
    payloads: DataFrame,
    tokens: DataFrame,
    as_of: date,
    first_season: int = FIRST_INJURY_SEASON,
    loaddate_format: str | None = None,
) -> DataFrame:
    """The injury table's new content: typed records of every current-version page.

    Only current versions are read. A blank or malformed selected page, or an
    unreadable date on a kept record, fails the job, so nothing is published.
    """
    pages = _with_current_version(payloads, tokens, as_of, first_season)
    checked = _strict_pages(pages, F.col("current_version") == F.col("loaddate"))
    return type_injury_records(_explode_records(checked), loaddate_format=loaddate_format)


def normalize_injury_dates(
    payloads: DataFrame, tokens: DataFrame, as_of: date, first_season: int = FIRST_INJURY_SEASON
) -> DataFrame:
    """The four short dates of every current-version record, parsed, with an ``ok`` flag.

    Records with a null season are included. ``ok`` is false when any
    non-empty date text is not a real month/day/two-digit-year date; such
    dates come out null. Pages that do not parse are left to the quarantine.
    """
    pages = current_payload_versions(payloads, tokens, as_of, first_season)
    records, _ = parse_injury_records(pages)
    ok = F.lit(True)
    for f in SHORT_DATE_FIELDS:
        ok = ok & short_date_is_readable(F.col(f))
    return records.select(
        "playerId",
        "injurySurgery",
        *[try_parse_short_date(F.col(f)).alias(f) for f in SHORT_DATE_FIELDS],
        ok.alias("ok"),
    )


def version_records(payloads: DataFrame, season: int, version: str) -> DataFrame:
    """Typed records of one version of one season, from all its pages.

    ``listing`` (page, position in page) keeps the order records were listed in.
    """
    chosen = (F.col("season") == F.lit(season)) & (F.col("loaddate") == F.lit(version))
    # The check repeats the selection so it can never apply to other versions' pages.
    records = _explode_records(_strict_pages(payloads.where(chosen), chosen), with_position=True)
    records = records.withColumn("listing", F.struct("page", "pos_in_page"))
    return type_injury_records(records, carry=("listing",))


def injury_version_changes(
    payloads: DataFrame, season: int, old_version: str, new_version: str
) -> DataFrame:
    """What changed in a season's report between two versions.

    Injuries are identified by (playerId, date, injurySurgery), a null date
    equal to a null date; a repeated identity uses its last listing. Output
    one row per identity that was added, removed, or updated (another status
    or return date).
    """
    ident = ["playerId", "date", "injurySurgery"]

    def last_listing(version: str) -> DataFrame:
        rows = version_records(payloads, season, version)
        last = F.max(F.struct("listing", "status", "returndate")).alias("last")
        return rows.groupBy(*ident).agg(last).select(
            *ident,
            F.col("last.status").alias("status"),
            F.col("last.returndate").alias("returndate"),
            F.lit(True).alias("present"),
        )

    old = last_listing(old_version).alias("o")
    new = last_listing(new_version).alias("n")
    cond = [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ident]
    joined = old.join(new, cond, "full")
    in_old = F.col("o.present").isNotNull()
    in_new = F.col("n.present").isNotNull()
    change = (
        F.when(in_old & in_new, F.lit("updated"))
        .when(in_new, F.lit("added"))
        .otherwise(F.lit("removed"))
    )
    differs = ~F.col("o.status").eqNullSafe(F.col("n.status")) | ~F.col(
        "o.returndate"
    ).eqNullSafe(F.col("n.returndate"))
    return joined.where(~(in_old & in_new) | differs).select(
        *[F.when(in_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in ident],
        change.alias("change"),
        F.col("o.status").alias("old_status"),
        F.col("n.status").alias("new_status"),
        F.col("o.returndate").alias("old_returndate"),
        F.col("n.returndate").alias("new_returndate"),
    )


def injury_return_timeline(snapshot: DataFrame, as_of: date) -> DataFrame:
    """Per player and season: injury spells, days missed and spells still open on ``as_of``.

    A spell is one distinct injury key with a start date; repeated listings of
    it count once, with the latest return date any of them gives. Days missed
    run from the start to the return date, but no further than ``as_of`` (never
    below zero). A spell is open without a return date up to ``as_of``.
    """
    spells = (
        snapshot.where(F.col("date").isNotNull())
        .groupBy(*INJURY_KEY)
        .agg(F.max("returndate").alias("returndate"), F.max("playerName").alias("playerName"))
    )
    end = F.least(F.col("returndate"), F.lit(as_of))
    missed = F.greatest(F.datediff(end, F.col("date")), F.lit(0))
    return spells.groupBy("playerId", "season").agg(
        F.max("playerName").alias("playerName"),
        F.count(F.lit(1)).alias("spells"),
        F.sum(missed).cast("bigint").alias("days_missed"),
        F.count_if(F.col("returndate").isNull() | (F.col("returndate") > F.lit(as_of))).alias(
            "open_spells"
        ),
    )


def injured_list_on_date(snapshot: DataFrame, day: date) -> DataFrame:
    """Distinct injuries active on ``day``: started on or before it, not yet returned."""
    active = (
        F.col("date").isNotNull()
        & (F.col("date") <= F.lit(day))
        & (F.col("returndate").isNull() | (F.col("returndate") > F.lit(day)))
    )
    return snapshot.where(active).select(*INJURY_KEY).distinct()
