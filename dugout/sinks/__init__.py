"""Writers for the stored tables."""

from dugout.sinks.partitioned import (
    SchemaMismatch,
    append_rows,
    overwrite_days,
    prepare_pitch_batch,
    read_stored,
)
from dugout.sinks.published import EmptySnapshot, NoEarlierVersion, publish, restore_previous

__all__ = [
    "EmptySnapshot",
    "NoEarlierVersion",
    "SchemaMismatch",
    "append_rows",
    "overwrite_days",
    "prepare_pitch_batch",
    "publish",
    "read_stored",
    "restore_previous",
]
