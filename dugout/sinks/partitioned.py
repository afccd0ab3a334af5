"""The stored pitch table: Parquet partitioned by game day.

Loads overwrite only the days present in the batch (dynamic partition
overwrite on a path), so reloading a day replaces it instead of adding it
again, other days are untouched, and a load stopped midway leaves every day
either old or new. Appends are plain and unchecked for keys, as the original
loader was.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.functions.columns import sanitize_column_names
from dugout.tables import STORED_PITCH_SCHEMA


class SchemaMismatch(ValueError):
    """A batch's columns differ by name from the stored table's."""


def prepare_pitch_batch(batch: DataFrame) -> DataFrame | None:
    """Make a landed batch storable, or return None when there is nothing to load.

    Empty batches and batches without ``game_date`` are skipped. Dots in
    column names become underscores (refusing case-insensitive collisions)
    and ``game_date`` becomes a date.
    """
    batch = sanitize_column_names(batch)
    if "game_date" not in batch.columns or batch.isEmpty():
        return None
    return batch.withColumn("game_date", F.to_date(F.col("game_date")))


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system (local, HDFS, object stores)."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def read_stored(spark: SparkSession, path: str, schema: T.StructType = STORED_PITCH_SCHEMA) -> DataFrame:
    """The stored table at ``path``: the columns of ``schema``, then any others that were landed.

    Empty when there is no table. Columns that only some loads brought are null elsewhere.
    """
    stored = _stored_files(spark, path, merge_schema=True)
    if stored is None:
        return spark.createDataFrame([], schema)
    known = [
        (F.col(f.name) if f.name in stored.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return stored.select(*known, *[c for c in stored.columns if c not in schema.fieldNames()])


def _stored_files(spark: SparkSession, path: str, merge_schema: bool) -> DataFrame | None:
    """The stored table as it is, or None when it does not exist yet or holds no files.

    Every call lists all of the table's folders, which takes long where there are many days.
    """
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def stored_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Column names of the stored table, or None when it does not exist yet or holds no files."""
    stored = _stored_files(spark, path, merge_schema=False)
    return None if stored is None else stored.columns


def _clustered(batch: DataFrame, partition_column: str) -> DataFrame:
    """Group rows by day before writing so each day gets few, large files.

    A rebalance by the partition column: adaptive execution coalesces light
    days into one task and splits a day holding a large share of the rows over
    several tasks, without the extra sampling pass a range partitioning needs.
    """
    return batch.hint("rebalance", partition_column)


def overwrite_days(
    batch: DataFrame,
    path: str,
    partition_column: str = "game_date",
) -> None:
    """Replace exactly the days present in ``batch``; other days stay as they are."""
    overwrite_partitions(_clustered(batch, partition_column), path, partition_column)


def overwrite_partitions(rows: DataFrame, path: str, partition_column: str) -> None:
    """Replace exactly the partitions present in ``rows``, written by the tasks that hold them."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )


def append_rows(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    partition_column: str = "game_date",
) -> None:
    """Append a prepared batch with no key check; refuse unknown or missing columns."""
    existing = stored_columns(spark, path)
    if existing is not None and sorted(existing) != sorted(batch.columns):
        missing = sorted(set(existing) - set(batch.columns))
        unknown = sorted(set(batch.columns) - set(existing))
        raise SchemaMismatch(f"batch columns differ from the stored table: missing {missing}, unknown {unknown}")
    (
        _clustered(batch, partition_column)
        .write.mode("append")
        .partitionBy(partition_column)
        .parquet(path)
    )


def append_once(
    batch: DataFrame, path: str, name: str, partition_column: str = "game_date"
) -> None:
    """Append a prepared batch that may be offered again under the same ``name``.

    The rows are written beside the table, where readers don't look, and their files
    then moved into it. After a stop in between, the next offer only moves what is left,
    so every row arrives exactly once. Needs a file system that can rename files.
    """
    spark = batch.sparkSession
    offers = f"{path.rstrip('/')}/_batches/{name}"
    hadoop_path, fs = _file_system(spark, offers)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    complete = [done.getPath().getParent() for done in fs.globStatus(new_path(hadoop_path, "*/_SUCCESS"))]
    if not complete:
        complete = [new_path(hadoop_path, uuid.uuid4().hex)]
        writer = _clustered(batch, partition_column).write.partitionBy(partition_column)
        writer.parquet(complete[0].toString())
    files = fs.listFiles(complete[0], True)
    while files.hasNext():
        file = files.next().getPath()
        if file.getName().startswith("part-"):
            folder = new_path(new_path(path), file.getParent().getName())
            fs.mkdirs(folder)
            if not fs.rename(file, new_path(folder, file.getName())):
                raise OSError(f"cannot move {file} into {folder}")


def complete_writes(spark: SparkSession, folder: str) -> list[str]:
    """The folders directly below ``folder`` that a Spark write has finished."""
    hadoop_path, fs = _file_system(spark, folder)
    done = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hadoop_path, "*/_SUCCESS"))
    return [d.getPath().getParent().toString() for d in done or []]


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (staging data), on any Hadoop file system."""
    hadoop_path, fs = _file_system(spark, path)
    fs.delete(hadoop_path, True)
