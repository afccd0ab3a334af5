"""Duplicate-key audits and exact-row deduplication.

"Duplicate keys" counts key values held by more than one row: three rows with
one key count once. Null key parts group together. Rows are never removed by
the audits; they report where repeated loads landed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.checks import zero_flag
from dugout.functions.dates import to_day
from dugout.tables import PITCH_KEY

# Every pitch key held by more than one row, with its row and version counts.
DUPLICATE_KEY_GROUPS_SQL = """
SELECT game_pk, at_bat_number, pitch_number, count(*) AS rows,
       count(DISTINCT fetched_at) AS distinct_versions
FROM pitch_events
GROUP BY game_pk, at_bat_number, pitch_number
HAVING count(*) > 1
"""

# Per game day: rows, distinct keys, duplicated keys and surplus rows, where surplus > 0.
DUPLICATES_BY_DAY_SQL = """
WITH per_key AS (
  SELECT CAST(game_date AS DATE) AS game_date, game_pk, at_bat_number, pitch_number,
         count(*) AS n
  FROM pitch_events
  GROUP BY ALL
), per_day AS (
  SELECT game_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_keys,
         count(*) FILTER (WHERE n > 1) AS duplicate_keys
  FROM per_key GROUP BY game_date
)
SELECT game_date, rows, distinct_keys, duplicate_keys, rows - distinct_keys AS surplus_rows
FROM per_day WHERE rows > distinct_keys
"""

# One copy of every distinct pitch row.
DEDUPE_EXACT_PITCH_ROWS_SQL = "SELECT DISTINCT * FROM pitch_events"


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key value (null parts group together)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_key_groups(
    df: DataFrame, keys: Sequence[str] = PITCH_KEY, version_column: str | None = "fetched_at"
) -> DataFrame:
    """Key values held by more than one row, with ``rows`` and ``distinct_versions``.

    ``distinct_versions`` counts distinct download times among a key's rows:
    1 means the same download landed twice, more means re-downloads.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    if version_column is not None:
        aggs.append(F.count_distinct(version_column).alias("distinct_versions"))
    return df.groupBy(*keys).agg(*aggs).where(F.col("rows") > 1)


def count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``duplicate_keys``, the number of key values held by more than one row."""
    dup = key_counts(df, keys).where(F.col("rows") > 1)
    return dup.agg(F.count(F.lit(1)).alias("duplicate_keys"))


def duplicate_key_report(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per table: ``table_name, duplicate_keys, passed`` (passed when zero)."""
    frames = [
        count_duplicate_keys(df, keys).select(
            F.lit(name).alias("table_name"), F.col("duplicate_keys")
        )
        for name, df, keys in tables
    ]
    stacked = reduce(DataFrame.unionByName, frames)
    return stacked.withColumn("passed", zero_flag(F.col("duplicate_keys")))


def duplicates_by_day(df: DataFrame, keys: Sequence[str] = PITCH_KEY) -> DataFrame:
    """Per game day with surplus rows: rows, distinct keys, duplicated keys, surplus rows."""
    per_key = df.groupBy(to_day("game_date").alias("game_date"), *keys).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_day = per_key.groupBy("game_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("duplicate_keys"),
    )
    return per_day.withColumn(
        "surplus_rows", F.col("rows") - F.col("distinct_keys")
    ).where(F.col("surplus_rows") > 0)


def dedupe_exact_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row, comparing every column (nulls equal).

    Planned as a hash aggregate on all columns with map-side combining, so a
    row repeated many times collapses inside each task before the shuffle.
    """
    return df.distinct()


def sample_whole_groups(df: DataFrame, column: str, fraction: float, seed: int) -> DataFrame:
    """Keep each value of ``column`` with probability ``fraction``, with all its rows.

    The decision is a hash of the value and the seed, so it is the same in
    every task and every run with the same seed; ``fraction`` 1 keeps all.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    # xxhash64 is uniform over 64 bits; its top 53 bits as a fraction of 2^53 is uniform in [0, 1).
    unit = F.shiftrightunsigned(F.xxhash64(F.col(column), F.lit(seed)), 11).cast("double") / float(
        1 << 53
    )
    return df.where(unit < F.lit(fraction))


def sampled_duplicate_audit(
    df: DataFrame, fraction: float, seed: int, keys: Sequence[str] = PITCH_KEY, group: str = "game_pk"
) -> DataFrame:
    """Estimate duplicated keys from a sample of whole games.

    Output one row: ``sampled_games``, ``sampled_rows``, ``sample_duplicate_keys``
    (exact within the sample) and ``estimated_duplicate_keys`` (scaled by 1/fraction).
    """
    sample = sample_whole_groups(df, group, fraction, seed).select(*keys)
    per_key = key_counts(sample, keys)
    per_game = per_key.groupBy(group).agg(
        F.sum("rows").alias("rows"), F.count_if(F.col("rows") > 1).alias("dups")
    )
    return per_game.agg(
        F.count(F.lit(1)).alias("sampled_games"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("sampled_rows"),
        F.coalesce(F.sum("dups"), F.lit(0)).cast("bigint").alias("sample_duplicate_keys"),
    ).withColumn(
        "estimated_duplicate_keys", F.col("sample_duplicate_keys").cast("double") / F.lit(fraction)
    )
