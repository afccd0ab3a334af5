"""Selecting the newest version of each keyed row.

Re-downloads land the same key again with a later ``fetched_at``; corrections
land with other values and a later ``fetched_at``. The newest version wins.

The selection is an aggregation, not a window: ``max`` over a struct that
starts with the version column keeps the newest row, and Spark combines it
map-side, so a key repeated millions of times is reduced inside each task
before the shuffle (a ``row_number`` window would sort all of a hot key's
rows in one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dugout.tables import PITCH_KEY

# Newest row of every pitch key (rows tied at the newest time are identical).
LATEST_PITCH_VERSIONS_SQL = """
SELECT DISTINCT * EXCLUDE (rk) FROM (
  SELECT *, rank() OVER (PARTITION BY game_pk, at_bat_number, pitch_number
                         ORDER BY fetched_at DESC) AS rk
  FROM pitch_events
) WHERE rk = 1
"""

# Keys whose newest download holds more than one distinct row.
CONFLICTING_PITCH_VERSIONS_SQL = """
SELECT game_pk, at_bat_number, pitch_number, fetched_at, count(*) AS variants
FROM (
  SELECT DISTINCT * EXCLUDE (rk) FROM (
    SELECT *, rank() OVER (PARTITION BY game_pk, at_bat_number, pitch_number
                           ORDER BY fetched_at DESC) AS rk
    FROM pitch_events
  ) WHERE rk = 1
)
GROUP BY game_pk, at_bat_number, pitch_number, fetched_at
HAVING count(*) > 1
"""

# Newest download of every publisher address, ties broken by the larger page id.
LATEST_PUBLISHER_PAGES_SQL = """
SELECT page_id, url, fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM publisher_pages
) WHERE rn = 1
"""


def row_fingerprint(columns: Sequence[str]) -> Column:
    """64-bit hash of a row's values that also tells nulls apart by position.

    Spark's hash functions skip nulls, so ``(null, 1)`` and ``(1, null)`` hash
    alike; hashing each column's null flag as well separates them. One flat
    hash call keeps the generated code small.
    """
    return F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


def guard(condition: Column, message: Column) -> Column:
    """A filter predicate that is always true but fails the job when ``condition`` holds.

    Used as ``df.where(guard(...))``: a filter is never pruned away, so the
    check runs whatever columns a consumer later selects.
    """
    return F.when(condition, F.raise_error(message)).otherwise(F.lit(True))


def newest_rows(
    df: DataFrame, keys: Sequence[str] = PITCH_KEY, order_column: str = "fetched_at"
) -> DataFrame:
    """The distinct rows of each key that share its greatest ``order_column``.

    Usually one row; several where a download holds conflicting ones. Each task
    drops older rows before the shuffle.
    """
    newest = F.rank().over(Window.partitionBy(*keys).orderBy(F.col(order_column).desc()))
    return df.withColumn("__rank", newest).where("__rank = 1").drop("__rank").distinct()


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str] = PITCH_KEY,
    order_column: str = "fetched_at",
    fail_on_conflict: bool = True,
) -> DataFrame:
    """One row per key value: the row with the greatest ``order_column``.

    Rows of a key tied at the greatest value must be identical and give one
    row. If they differ, the job fails naming the key (or, with
    ``fail_on_conflict=False``, the one with the larger fingerprint wins).
    Applying it to its own output changes nothing.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    # The fingerprint is computed once per row, before the aggregation.
    rows = df.withColumn("__fp", row_fingerprint(others))
    newest = F.max(
        F.struct(
            F.col(order_column).alias("__order"),
            F.col("__fp"),
            *[F.col(c) for c in others],
        )
    ).alias("__hi")
    # The same maximum with the fingerprint bit-inverted finds the smallest
    # fingerprint among the newest rows; the two differ only on a conflict.
    lowest = F.max(
        F.struct(F.col(order_column).alias("__order"), F.bitwise_not("__fp").alias("__nfp"))
    ).alias("__lo")
    agg = rows.groupBy(*keys).agg(newest, lowest)
    if fail_on_conflict:
        conflict = F.col("__hi.__fp") != F.bitwise_not(F.col("__lo.__nfp"))
        message = F.concat(
            F.lit("conflicting rows share the newest version of key "),
            F.to_json(F.struct(*[F.col(k) for k in keys])),
        )
        agg = agg.where(guard(conflict, message))
    return agg.select(*[F.col(k) for k in keys], *[F.col(f"__hi.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def conflicting_versions(
    df: DataFrame, keys: Sequence[str] = PITCH_KEY, order_column: str = "fetched_at"
) -> DataFrame:
    """Keys whose newest version holds more than one distinct row.

    Output the key, the newest ``order_column`` value and ``variants``, the
    number of distinct rows sharing it. These are the keys on which
    :func:`latest_by_key` fails; every aggregate here is fixed-width, so it
    runs as a hash aggregation with map-side combining.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    per_version = df.groupBy(*keys, order_column).agg(
        F.count_distinct(row_fingerprint(others)).alias("variants")
    )
    newest = per_version.groupBy(*keys).agg(
        F.max(F.struct(F.col(order_column).alias("o"), F.col("variants").alias("v"))).alias("n")
    )
    return newest.select(
        *keys, F.col("n.o").alias(order_column), F.col("n.v").alias("variants")
    ).where(F.col("variants") > 1)


def latest_pages(pages: DataFrame) -> DataFrame:
    """The newest download of each address: latest ``fetched_at``, ties to the larger ``page_id``."""
    others = [c for c in pages.columns if c not in ("url", "fetched_at", "page_id")]
    newest = F.max(
        F.struct(F.col("fetched_at"), F.col("page_id"), *[F.col(c) for c in others])
    ).alias("__hi")
    return (
        pages.groupBy("url")
        .agg(newest)
        .select(
            F.col("__hi.page_id").alias("page_id"),
            F.col("url"),
            F.col("__hi.fetched_at").alias("fetched_at"),
            *[F.col(f"__hi.{c}").alias(c) for c in others],
        )
        .select(*pages.columns)
    )
