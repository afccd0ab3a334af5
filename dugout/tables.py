"""Table specifications and readers for the landed tables.

A ``TableSpec`` names a table, its logical key and (for stored tables) its
partition column. Operators take specs or plain column lists, so the same code
audits any keyed table; the pitch and injury tables are two configurations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    keys: tuple[str, ...]
    partition_column: str | None = None


PITCH_KEY = ("game_pk", "at_bat_number", "pitch_number")
INJURY_KEY = ("playerId", "season", "date", "injurySurgery")

PITCHES = TableSpec("pitch_events", PITCH_KEY, "game_date")
INJURIES = TableSpec("injuries", INJURY_KEY)

# Regular-season games carry this game_type code.
REGULAR_SEASON = "R"

# Game types a landed pitch row may carry: regular season, spring, exhibition,
# all-star and the four postseason rounds.
GAME_TYPES = ("R", "S", "E", "A", "F", "D", "L", "W")

# Plate-appearance results that count as hits.
HIT_EVENTS = ("single", "double", "triple", "home_run")

# Pitch description of a ball put in play.
IN_PLAY = "hit_into_play"

# Columns of a landed pitch row, in landing order, with their Spark types.
PITCH_SCHEMA_DDL = (
    "game_pk bigint, at_bat_number bigint, pitch_number bigint, game_date timestamp_ntz, "
    "game_year bigint, game_type string, home_team string, away_team string, inning bigint, "
    "inning_topbot string, outs_when_up bigint, balls bigint, strikes bigint, batter bigint, "
    "pitcher bigint, stand string, p_throws string, pitch_type string, release_speed double, "
    "plate_x double, plate_z double, zone bigint, description string, events string, "
    "launch_speed double, launch_angle double, des string, release_spin_rate double, "
    "release_extension double, pfx_x double, pfx_z double, vx0 double, vy0 double, vz0 double, "
    "ax double, az double, sz_top double, sz_bot double, hc_x double, hc_y double, "
    "estimated_ba_using_speedangle double, delta_run_exp double, pitcher_1 bigint, "
    "fielder_2_1 bigint, fetched_at timestamp_ntz"
)


_DDL_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def schema_from_ddl(ddl: str) -> T.StructType:
    """Build a StructType from a flat ``name type, ...`` list without a JVM."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _DDL_TYPES[type_name], True))
    return T.StructType(fields)


PITCH_SCHEMA = schema_from_ddl(PITCH_SCHEMA_DDL)
PITCH_COLUMNS = tuple(f.name for f in PITCH_SCHEMA.fields)

# The stored pitch table: landed columns with game_date reduced to a date.
STORED_PITCH_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DateType() if f.name == "game_date" else f.dataType, True)
        for f in PITCH_SCHEMA.fields
    ]
)

# The injury snapshot as published.
INJURY_SCHEMA_DDL = (
    "playerId string, playerName string, team string, pos string, season bigint, date date, "
    "injurySurgery string, status string, retrodate date, eligibledate date, returndate date, "
    "latestUpdate string, loaddate timestamp_ntz"
)
INJURY_SCHEMA = schema_from_ddl(INJURY_SCHEMA_DDL)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def pitch_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pitch_events")


def teams(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "teams")


def publisher_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "publisher_pages")


def injury_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "injury_payloads")


def injury_tokens(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "injury_tokens")
