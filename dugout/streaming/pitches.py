"""Structured Streaming over landed pitch files.

Landed files are read with the file source, oldest first. Every job keeps its
progress in a checkpoint folder, so a restart continues where the last
committed micro-batch ended: nothing is lost and nothing applied twice.

* ``load_landed_pitches`` - rows into the day-partitioned table, each
  micro-batch appended exactly once. Batch loads may write to the same table.
* ``daily_pitch_counts`` - running (day, game type) counts. Streaming cannot
  count distinct games directly, so the state holds one count per
  (day, game type, game); every micro-batch writes the groups it changed to
  its own epoch folder (rewritten whole on retry), and the current counts
  are the newest update of each game, rolled up per day.
* ``duplicate_key_monitor`` - each micro-batch writes those of its pitch keys
  that are duplicated after it as alerts, with their row counts so far. The
  keys landed so far are files beside the stream's progress, one folder per
  micro-batch, so that no executor has to hold all of them in memory.
* ``latest_pitch_upsert`` - every micro-batch is merged into the keyed
  table (newer versions replace, new keys insert); merging is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from dugout.functions.columns import sanitize_column_names
from dugout.functions.dates import to_day
from dugout.plans.loads import merge_into_keyed, read_keyed
from dugout.sinks.partitioned import append_once, path_exists, read_stored
from dugout.tables import PITCH_KEY, PITCH_SCHEMA


# Final running counts once every landed row has streamed in.
STREAMED_DAILY_COUNTS_SQL = """
SELECT CAST(game_date AS DATE) AS game_date, game_type, count(*) AS rows,
       count(DISTINCT game_pk) AS games
FROM pitch_events GROUP BY CAST(game_date AS DATE), game_type
"""

# Final duplicate alerts once every landed row has streamed in.
DUPLICATE_KEY_SPANS_SQL = """
SELECT game_pk, at_bat_number, pitch_number, count(*) AS rows,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM pitch_events GROUP BY game_pk, at_bat_number, pitch_number HAVING count(*) > 1
"""


def landed_pitch_stream(
    spark: SparkSession,
    landing_dir: str,
    max_files_per_trigger: int | None = None,
    schema: StructType = PITCH_SCHEMA,
) -> DataFrame:
    """A stream of pitch rows from Parquet files landing in ``landing_dir``.

    Give a wider ``schema`` where files bring columns that the package doesn't know.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _epoch_writer(out_dir: str, keep: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch sink: write a micro-batch's updates to ``out_dir/epoch=<id>``.

    Overwriting the epoch's own folder makes a retried batch replace, not add.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = keep(batch) if keep else batch
        rows.write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch_id}")

    return write


def _newest_update(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The newest epoch's values for every key (update output carries running totals)."""
    newest = F.max(F.struct(F.col("epoch"), *[F.col(v) for v in values])).alias("u")
    return updates.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"u.{v}").alias(v) for v in values])


def load_landed_pitches(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Continuously load landed rows into the day-partitioned table, exactly once.

    Rows keep their values; dots in names become underscores and
    ``game_date`` becomes a date, so late rows land under their game day.
    """
    prepared = sanitize_column_names(stream).withColumn("game_date", to_day("game_date"))

    def append(batch: DataFrame, epoch_id: int) -> None:
        # The query's id lives in its checkpoint: a restart offers the same batch by the same name.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        append_once(batch, table_path, f"{query}-{epoch_id}")

    writer = prepared.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait and available_now)


def read_loaded_pitches(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored table with the rows of streams and of batch loads."""
    return read_stored(spark, table_path)


def daily_pitch_counts(
    stream: DataFrame, updates_dir: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Running row counts per (game day, game type, game), emitted as they change."""
    per_game = stream.groupBy(
        to_day("game_date").alias("game_date"), "game_type", "game_pk"
    ).agg(F.count(F.lit(1)).alias("rows"))
    writer = (
        per_game.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_epoch_writer(updates_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait and available_now)


def current_daily_counts(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Current ``game_date, game_type, rows, games`` from the emitted updates."""
    if not path_exists(spark, updates_dir):
        return spark.createDataFrame([], "game_date date, game_type string, rows bigint, games bigint")
    updates = spark.read.parquet(updates_dir)
    per_game = _newest_update(updates, ["game_date", "game_type", "game_pk"], ["rows"])
    return per_game.groupBy("game_date", "game_type").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("games")
    )


def duplicate_key_monitor(
    stream: DataFrame, alerts_dir: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Alert on pitch keys held by more than one landed row, as soon as the second lands.

    The landed keys are kept in ``checkpoint``. One that holds a state store, as earlier versions
    wrote it, can't be continued: start with new folders, and all landed files are read again.
    """
    if path_exists(stream.sparkSession, f"{checkpoint}/state"):
        raise ValueError(f"{checkpoint} keeps its counts in a state store; start with new folders")
    keys_dir = f"{checkpoint}/landed_keys"
    write_keys, write_alerts = _epoch_writer(keys_dir), _epoch_writer(alerts_dir)

    def alert(batch: DataFrame, epoch_id: int) -> None:
        write_keys(batch, epoch_id)
        write_alerts(_duplicated_after(batch, keys_dir, epoch_id), epoch_id)

    keys = stream.select(*PITCH_KEY, "fetched_at")
    writer = keys.writeStream.option("checkpointLocation", checkpoint).foreachBatch(alert)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait and available_now)


def _duplicated_after(batch: DataFrame, keys_dir: str, epoch_id: int) -> DataFrame:
    """The micro-batch's keys held by more than one row landed so far, with all their rows counted."""
    schema = StructType([*batch.schema, StructField("epoch", LongType())])
    keys = batch.sparkSession.read.schema(schema).parquet(keys_dir)
    landed = keys.where(F.col("epoch") == epoch_id)
    if epoch_id > 0:
        # Earlier rows matter only for games that landed again: a few ids beside their pitches.
        games = F.broadcast(landed.select(F.col("game_pk").alias("landed_game")).distinct())
        same_game = F.col("game_pk").eqNullSafe(F.col("landed_game"))
        landed = landed.unionByName(keys.where(F.col("epoch") < epoch_id).join(games, same_game, "left_semi"))
    totals = landed.groupBy(*PITCH_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.max("epoch").alias("newest"),
    )
    return totals.where((F.col("rows") > 1) & (F.col("newest") == epoch_id)).drop("newest")


def current_duplicate_keys(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """Every key alerted so far with its newest ``rows, first_seen, last_seen``."""
    if not path_exists(spark, alerts_dir):
        return spark.createDataFrame(
            [],
            "game_pk bigint, at_bat_number bigint, pitch_number bigint, rows bigint, "
            "first_seen timestamp_ntz, last_seen timestamp_ntz",
        )
    alerts = spark.read.parquet(alerts_dir)
    return _newest_update(alerts, list(PITCH_KEY), ["rows", "first_seen", "last_seen"])


def newly_duplicated_keys(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """Per alerted key, the micro-batch (``first_epoch``) in which it first became duplicated."""
    if not path_exists(spark, alerts_dir):
        return spark.createDataFrame(
            [], "game_pk bigint, at_bat_number bigint, pitch_number bigint, first_epoch bigint"
        )
    alerts = spark.read.parquet(alerts_dir)
    return alerts.groupBy(*PITCH_KEY).agg(F.min("epoch").cast("bigint").alias("first_epoch"))


def latest_pitch_upsert(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Keep a keyed pitch table current: each micro-batch is merged by pitch key."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_into_keyed(batch.sparkSession, batch, table_path)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait and available_now)


def read_upserted_pitches(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed table kept by :func:`latest_pitch_upsert`."""
    return read_keyed(spark, table_path)
