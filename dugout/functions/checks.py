"""Expressions that turn compared values into verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_flag(expected: Column, actual: Column) -> Column:
    """True exactly when both values are present and equal; never null."""
    return F.coalesce(expected == actual, F.lit(False))


def zero_flag(count: Column) -> Column:
    """True exactly when a failure count is zero; never null."""
    return F.coalesce(count == F.lit(0), F.lit(False))


def diff_columns(metrics: Sequence[str], left_suffix: str, right_suffix: str) -> Column:
    """Names of the metrics whose two sides differ, in metric order, joined by ', '.

    Empty when every metric matches. Both sides must already be non-null.
    """
    parts = [
        F.when(F.col(f"{m}{left_suffix}") != F.col(f"{m}{right_suffix}"), F.lit(m))
        for m in metrics
    ]
    return F.concat_ws(", ", *parts)
