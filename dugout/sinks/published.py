"""Tables whose whole content is replaced in one step, through the session's catalog.

Readers use a view. Publishing writes the new content as a table of its own and then moves
the view there, so a reader sees the old content or the new, never a mixture, and a failed
write changes nothing. Each table remembers the one that was current before it, which is
how a publication is taken back. Tables stay until someone drops them.

A warehouse folder is a database of the catalog. With Spark's default catalog the views last
as long as the Spark application; give a cluster a persistent one, such as a Hive metastore.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class EmptySnapshot(ValueError):
    """Publishing empty content was refused."""


class NoEarlierVersion(ValueError):
    """There is no version before the current one."""


def view_in(spark: SparkSession, warehouse: str, name: str) -> str:
    """The full name of view ``name`` in the database of a warehouse folder, created if need be."""
    database = "dugout_" + hashlib.sha256(warehouse.rstrip("/").encode()).hexdigest()[:16]
    location = warehouse.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    return f"{database}.{name}"


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def current_version(spark: SparkSession, view: str) -> str | None:
    """The table behind ``view``, or None before the first publication."""
    return _properties(spark, view)["version"] if spark.catalog.tableExists(view) else None


def _switch(spark: SparkSession, view: str, version: str) -> DataFrame:
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('version' = '{version}') AS SELECT * FROM {version}"
    )
    return spark.table(view)


def publish(content: DataFrame, view: str, allow_empty: bool = False) -> DataFrame:
    """Make ``content`` what ``view`` shows, and return it as stored.

    Empty content is refused unless ``allow_empty``.
    """
    spark = content.sparkSession
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    version = f"{view}_{stamp}_{uuid.uuid4().hex[:8]}"
    content.write.format("parquet").saveAsTable(version)
    if not allow_empty and spark.table(version).isEmpty():
        spark.sql(f"DROP TABLE {version}")
        raise EmptySnapshot(f"refusing to publish empty content as {view}")
    before = current_version(spark, view)
    if before:
        spark.sql(f"ALTER TABLE {version} SET TBLPROPERTIES ('before' = '{before}')")
    return _switch(spark, view, version)


def restore_previous(spark: SparkSession, view: str) -> DataFrame:
    """Take the last publication back: ``view`` shows what it showed before.

    Fails and changes nothing when there was nothing before.
    """
    version = current_version(spark, view)
    before = _properties(spark, version).get("before") if version else None
    if before is None:
        raise NoEarlierVersion(f"{view} has no earlier version to restore")
    return _switch(spark, view, before)


def read_published(spark: SparkSession, view: str, schema: T.StructType) -> DataFrame:
    """What ``view`` shows; no rows before the first publication."""
    return spark.table(view) if spark.catalog.tableExists(view) else spark.createDataFrame([], schema)
