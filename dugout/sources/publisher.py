"""Pages downloaded from the statistics publisher: selection and parsing.

Two kinds of address matter. A totals page (``/search?...``) holds the
published yearly regular-season pitch totals in its first HTML table. A
leaderboard page (``/leaderboard/custom?year=Y&league=L...``) holds a
per-batter JSON array assigned to ``var data`` on one line. Parsing is done
with Spark's regex and JSON functions, so it runs inside the JVM per page.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.functions.json_text import is_object_array
from dugout.operators.versions import guard, latest_pages

TOTALS_MARKER = "/search?"
LEADERBOARD_MARKER = "/leaderboard/custom"

# The leaderboard array: from 'var data = [' to the last '];' on the same line.
# (?d): only a line feed ends a line.
LEADERBOARD_ARRAY_PATTERN = r"(?d)var data = (\[.*\]);"
FIRST_TABLE_PATTERN = r"(?is)<table\b[^>]*>(.*?)</table>"
HEADER_CELL_PATTERN = r"(?is)<th\b[^>]*>(.*?)</th>"
ROW_PATTERN = r"(?is)<tr\b[^>]*>(.*?)</tr>"
DATA_CELL_PATTERN = r"(?is)<td\b[^>]*>(.*?)</td>"
TABLE_TAG = r"(?i)<table\b"
CELL_TAG = r"(?i)<td\b"
TAG_PATTERN = r"<[^>]*>"

# White space around a cell's text, the no-break space included.
OUTER_SPACE = r"(?U)^[\s\xA0]+|[\s\xA0]+$"

# HTML names of characters that cells use. The ampersand comes last: '&amp;lt;' stands for '&lt;'.
ENTITIES = {
    "&nbsp;": "\u00a0",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&apos;": "'",
    "&amp;": "&",
}

# Leaderboard fields, read as text so quoted and bare numbers both parse.
LEADERBOARD_FIELDS = ("player_id", "player_name", "pa", "b_hit_into_play", "hit", "xba", "exit_velocity_avg")
LEADERBOARD_METRICS = ("pa", "b_hit_into_play", "hit", "xba", "exit_velocity_avg")
LEADERBOARD_ARRAY_TYPE = T.ArrayType(
    T.StructType([T.StructField(f, T.StringType(), True) for f in LEADERBOARD_FIELDS])
)

# Every download holding no usable data, with the reason and whether a later download of its address exists.
QUARANTINE_BAD_PAGES_SQL = """
SELECT page_id, url, fetched_at, reason,
       fetched_at < max(fetched_at) OVER (PARTITION BY url) AS superseded
FROM (
  SELECT *, CASE
    WHEN strpos(url, '/search?') > 0 THEN CASE WHEN NOT regexp_matches(html, '(?i)<table\\b') THEN 'no_table' END
    WHEN strpos(url, '/leaderboard/custom') > 0 THEN
      CASE WHEN NOT regexp_matches(html, 'var data = \\[.*\\];') THEN 'no_data' END
    ELSE 'unknown_kind'
  END AS reason
  FROM publisher_pages
) QUALIFY reason IS NOT NULL
"""

# Newest download of each address of one kind ({marker} is filled in per kind).
_LATEST_OF_KIND_CTE = """
latest AS (
  SELECT page_id, url, fetched_at, html FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM publisher_pages WHERE strpos(url, '{marker}') > 0
  ) WHERE rn = 1
)
"""

# Typed per-batter rows of the newest download of each leaderboard page.
PARSE_LEADERBOARD_DATA_SQL = f"""
WITH {_LATEST_OF_KIND_CTE.format(marker='/leaderboard/custom')},
entries AS (
  SELECT page_id, url,
         unnest(json_extract(regexp_extract(html, 'var data = (\\[.*\\]);', 1), '$[*]')) AS e
  FROM latest
)
SELECT page_id,
       CAST(regexp_extract(url, '[?&]year=([^&#]*)', 1) AS BIGINT) AS season,
       regexp_extract(url, '[?&]league=([^&#]*)', 1) AS league,
       CAST(TRY_CAST(e->>'player_id' AS DOUBLE) AS BIGINT) AS player_id,
       e->>'player_name' AS player_name,
       TRY_CAST(e->>'pa' AS DOUBLE) AS pa,
       TRY_CAST(e->>'b_hit_into_play' AS DOUBLE) AS b_hit_into_play,
       TRY_CAST(e->>'hit' AS DOUBLE) AS hit,
       TRY_CAST(e->>'xba' AS DOUBLE) AS xba,
       TRY_CAST(e->>'exit_velocity_avg' AS DOUBLE) AS exit_velocity_avg
FROM entries
"""

# League, year and pitches of every body row of the first table of the newest totals pages.
PARSE_TOTALS_TABLE_SQL = f"""
WITH {_LATEST_OF_KIND_CTE.format(marker='/search?')},
tables AS (
  SELECT page_id, regexp_extract(html, '(?is)<table\\b[^>]*>(.*?)</table>', 1) AS t FROM latest
),
shaped AS (
  SELECT page_id,
         list_transform(regexp_extract_all(t, '(?is)<th\\b[^>]*>(.*?)</th>', 1),
                        lambda h: trim(regexp_replace(h, '<[^>]*>', '', 'g'))) AS headers,
         unnest(list_filter(regexp_extract_all(t, '(?is)<tr\\b[^>]*>(.*?)</tr>', 1),
                            lambda r: strpos(r, '<td') > 0)) AS row_html
  FROM tables
),
cells AS (
  SELECT page_id, headers,
         list_transform(regexp_extract_all(row_html, '(?is)<td\\b[^>]*>(.*?)</td>', 1),
                        lambda c: trim(regexp_replace(c, '<[^>]*>', '', 'g'))) AS cells
  FROM shaped
)
SELECT page_id,
       cells[list_position(headers, 'League')] AS league,
       CAST(replace(cells[list_position(headers, 'Year')], ',', '') AS BIGINT) AS year,
       CAST(replace(cells[list_position(headers, 'Pitches')], ',', '') AS BIGINT) AS pitches
FROM cells
"""


def url_param(url: Column, name: str) -> Column:
    """Value of query-string parameter ``name`` ('' when absent)."""
    return F.regexp_extract(url, rf"[?&]{name}=([^&#]*)", 1)


def page_kind(url: Column) -> Column:
    return (
        F.when(F.instr(url, TOTALS_MARKER) > 0, F.lit("totals"))
        .when(F.instr(url, LEADERBOARD_MARKER) > 0, F.lit("leaderboard"))
        .otherwise(F.lit("unknown"))
    )


def has_table(html: Column) -> Column:
    return html.rlike(TABLE_TAG)


def has_leaderboard_array(html: Column) -> Column:
    return html.rlike(LEADERBOARD_ARRAY_PATTERN)


def latest_pages_of_kind(pages: DataFrame, marker: str) -> DataFrame:
    """Newest download of every address containing ``marker``."""
    return latest_pages(pages.where(F.instr(F.col("url"), marker) > 0))


def _cell_text(cell: Column) -> Column:
    """Cell text without tags and surrounding white space, named characters as themselves."""
    text = F.regexp_replace(cell, TAG_PATTERN, "")
    for name, character in ENTITIES.items():
        text = F.replace(text, F.lit(name), F.lit(character))
    return F.regexp_replace(text, OUTER_SPACE, "")


def _whole_number(text: Column) -> Column:
    """Digits, thousands separators removed; null unless a whole number."""
    digits = F.regexp_replace(text, ",", "")
    return F.when(digits.rlike(r"^-?[0-9]+$"), digits.cast("bigint"))


def strict(pages: DataFrame) -> DataFrame:
    """The pages as they are, but the job fails on one that has a ``problem``."""
    message = F.concat(F.lit("publisher page "), F.col("problem"), F.lit(": "), F.col("url"))
    return pages.where(guard(F.col("problem").isNotNull(), message))


def read_first_tables(pages: DataFrame) -> DataFrame:
    """Each page's first HTML table as ``headers`` and ``rows`` of cell texts, or a ``problem``.

    Never fails. A table that holds another table would be cut short, so it is a
    problem too, as are rows with more or fewer cells than there are headers.
    """
    html = F.coalesce("html", F.lit(""))
    table = F.regexp_extract(html, FIRST_TABLE_PATTERN, 1)
    headers = F.transform(F.regexp_extract_all(table, F.lit(HEADER_CELL_PATTERN), 1), _cell_text)
    rows = F.filter(
        F.regexp_extract_all(table, F.lit(ROW_PATTERN), 1), lambda r: r.rlike(CELL_TAG)
    )
    cells = F.transform(
        rows, lambda r: F.transform(F.regexp_extract_all(r, F.lit(DATA_CELL_PATTERN), 1), _cell_text)
    )
    keep = [c for c in pages.columns if c != "html"]
    problem = (
        F.when(~html.rlike(FIRST_TABLE_PATTERN), F.lit("without a table"))
        .when(table.rlike(TABLE_TAG), F.lit("with a nested table"))
        .when(
            F.exists("rows", lambda r: F.size(r) != F.size("headers")),
            F.lit("with table rows that don't fit the header"),
        )
        .when(
            (F.size("rows") > 0) & (F.size(F.array_distinct("headers")) < F.size("headers")),
            F.lit("with repeated column names"),
        )
    )
    read = pages.withColumns({"headers": headers, "rows": cells})
    return read.select(*keep, "headers", "rows", problem.alias("problem"))


def first_table_rows(pages: DataFrame) -> DataFrame:
    """One row per body row of each page's first HTML table, as ``header -> cell text``.

    An empty table gives no rows. A page whose table can't be read fails the job.
    """
    keep = [c for c in pages.columns if c != "html"]
    rows = strict(read_first_tables(pages)).select(*keep, "headers", F.explode("rows").alias("cells"))
    return rows.select(*keep, F.map_from_arrays("headers", "cells").alias("cell"))


def read_totals_pages(pages: DataFrame) -> DataFrame:
    """The ``totals`` (league, year, pitches) of each given totals page, or a ``problem``; never fails."""

    def total(cells: Column) -> Column:
        def cell(name: str) -> Column:
            return F.get(cells, (F.array_position("headers", name) - 1).cast("int"))

        return F.struct(
            cell("League").alias("league"),
            _whole_number(cell("Year")).alias("year"),
            _whole_number(cell("Pitches")).alias("pitches"),
        )

    def is_bad(row: Column) -> Column:
        return row["year"].isNull() | row["pitches"].isNull()

    problem = F.coalesce(
        "problem", F.when(F.exists("totals", is_bad), F.lit("with an unreadable totals row"))
    )
    read = read_first_tables(pages).withColumn("totals", F.transform("rows", total))
    return read.select("page_id", "url", "fetched_at", "totals", problem.alias("problem"))


def parse_totals_table(pages: DataFrame) -> DataFrame:
    """Published regular-season pitch totals from the newest download of each totals page.

    Output ``page_id, league, year, pitches``. Thousands separators and markup
    are ignored; a Year or Pitches cell that is not a whole number fails the job.
    """
    read = strict(read_totals_pages(latest_pages_of_kind(pages, TOTALS_MARKER)))
    return read.select("page_id", F.inline("totals"))


def whole_id(text: Column) -> Column:
    """A whole-number id from text such as '500001', '500001.0'; null otherwise."""
    as_double = text.try_cast("double")
    return F.coalesce(
        text.try_cast("bigint"),
        F.when(as_double == F.floor(as_double), as_double.cast("bigint")),
    )


def read_leaderboard_pages(pages: DataFrame) -> DataFrame:
    """The ``entries`` of each given leaderboard page, their fields as text, or a ``problem``; never fails."""

    def has_unread_number(entry: Column) -> Column:
        return reduce(
            or_, [entry[m].isNotNull() & entry[m].try_cast("double").isNull() for m in LEADERBOARD_METRICS]
        )

    array_text = F.regexp_extract(F.coalesce("html", F.lit("")), LEADERBOARD_ARRAY_PATTERN, 1)
    problem = (
        F.when(F.col("array_text") == "", F.lit("without its data array"))
        .when(~is_object_array(F.col("array_text")), F.lit("with unreadable JSON"))
        .when(F.exists("entries", has_unread_number), F.lit("with an unreadable number"))
        .when(
            (F.size("entries") > 0) & url_param(F.col("url"), "year").try_cast("bigint").isNull(),
            F.lit("without a season in its address"),
        )
    )
    return (
        pages.select("page_id", "url", "fetched_at", array_text.alias("array_text"))
        .withColumn("entries", F.from_json("array_text", LEADERBOARD_ARRAY_TYPE))
        .select("page_id", "url", "fetched_at", "entries", problem.alias("problem"))
    )


def parse_leaderboard_data(pages: DataFrame) -> DataFrame:
    """Per-batter rows from the newest download of each leaderboard page.

    Season and league come from the address; ``player_id`` is a whole number,
    ``player_name`` text, the metrics doubles whether quoted or bare (JSON
    null stays null). A selected page without the array, with unreadable JSON
    or with other text in place of a number fails the job.
    """
    read = strict(read_leaderboard_pages(latest_pages_of_kind(pages, LEADERBOARD_MARKER)))
    return read.select(
        "page_id",
        url_param(F.col("url"), "year").cast("bigint").alias("season"),
        url_param(F.col("url"), "league").alias("league"),
        F.explode("entries").alias("e"),
    ).select(
        "page_id",
        "season",
        "league",
        whole_id(F.col("e.player_id")).alias("player_id"),
        F.col("e.player_name").alias("player_name"),
        *[F.col(f"e.{m}").try_cast("double").alias(m) for m in LEADERBOARD_METRICS],
    )


def quarantine_bad_pages(pages: DataFrame) -> DataFrame:
    """Every download that holds no usable data, with the reason and whether it was superseded.

    Totals pages without a table are 'no_table', leaderboard pages without
    the data array 'no_data', other addresses 'unknown_kind'. ``superseded``
    is true when a later download of the same address exists; it comes from
    a per-address maximum joined back (skewed addresses are split by the
    adaptive skew-join handling).
    """
    kind = page_kind(F.col("url"))
    reason = (
        F.when((kind == "totals") & ~has_table(F.col("html")), F.lit("no_table"))
        .when((kind == "leaderboard") & ~has_leaderboard_array(F.col("html")), F.lit("no_data"))
        .when(kind == "unknown", F.lit("unknown_kind"))
    )
    bad = pages.select("page_id", "url", "fetched_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    newest = pages.groupBy("url").agg(F.max("fetched_at").alias("newest"))
    return bad.join(newest, "url", "left").select(
        "page_id",
        "url",
        "fetched_at",
        "reason",
        (F.col("fetched_at") < F.col("newest")).alias("superseded"),
    )
