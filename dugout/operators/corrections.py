"""What the publisher changed in pitches that had been downloaded before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dugout.operators.versions import row_fingerprint
from dugout.tables import PITCH_COLUMNS, PITCH_KEY

_KEY = ", ".join(PITCH_KEY)
_DIFFERENCES = ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in PITCH_COLUMNS if c != "fetched_at"
)

# Downloads whose values differ from those of the pitch's previous download.
PITCH_CORRECTION_LOG_SQL = f"""
WITH downloads AS (
  SELECT * FROM (SELECT DISTINCT * FROM pitch_events)
  QUALIFY count(*) OVER (PARTITION BY {_KEY}, fetched_at) = 1
)
SELECT * EXCLUDE (earlier) FROM (
  SELECT {_KEY}, fetched_at, concat_ws(', ', {_DIFFERENCES}) AS changed_columns,
         lag(description) OVER w AS old_description, description AS new_description,
         lag(events) OVER w AS old_events, events AS new_events, lag(fetched_at) OVER w AS earlier
  FROM downloads WINDOW w AS (PARTITION BY {_KEY} ORDER BY fetched_at)
) WHERE earlier IS NOT NULL AND changed_columns <> ''
"""


def changed_downloads(pitches: DataFrame) -> DataFrame:
    """Distinct rows of the pitches whose values ever differed, with ``variants``.

    ``variants`` counts the different rows of the same download. Pitches that never
    changed are told by fingerprints, so only the few others are moved whole.
    """
    values = row_fingerprint([c for c in pitches.columns if c != "fetched_at"]).alias("values")
    changed = (
        pitches.select(*PITCH_KEY, values)
        .groupBy(*PITCH_KEY)
        .agg(F.min("values").alias("low"), F.max("values").alias("high"))
        .where("low != high")
        .select(*PITCH_KEY)
    )
    same_time = Window.partitionBy(*PITCH_KEY).orderBy("fetched_at").rangeBetween(Window.currentRow, Window.currentRow)
    rows = pitches.join(changed, list(PITCH_KEY), "left_semi").distinct()
    return rows.withColumn("variants", F.count(F.lit(1)).over(same_time))


def ambiguous_downloads(changed: DataFrame) -> DataFrame:
    """Downloads that hold different rows of one pitch, so that none can be compared with others."""
    return changed.where("variants > 1").select(*PITCH_KEY, "fetched_at", "variants").distinct()


def correction_log(changed: DataFrame) -> DataFrame:
    """One row for each download that changed a pitch: when, which columns, and the result before and after.

    ``changed`` comes from :func:`changed_downloads`; its ambiguous downloads are
    passed over. Columns that the table has beyond the usual ones are compared too.
    """
    compared = [c for c in changed.columns if c not in ("fetched_at", "variants", *PITCH_KEY)]
    by_time = Window.partitionBy(*PITCH_KEY).orderBy("fetched_at")
    before = F.lag(F.struct(*compared)).over(by_time).alias("before")
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in compared]
    return (
        changed.where("variants = 1")
        .select("*", before)
        .where("before is not null")
        .select(
            *PITCH_KEY,
            "fetched_at",
            F.concat_ws(", ", *differing).alias("changed_columns"),
            F.col("before.description").alias("old_description"),
            F.col("description").alias("new_description"),
            F.col("before.events").alias("old_events"),
            F.col("events").alias("new_events"),
        )
        .where("changed_columns != ''")
    )
