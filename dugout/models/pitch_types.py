"""Likely types of pitches that landed without one, from how they flew.

Each type is described by the mean and the spread of its measurements. They come
from counts, sums and sums of squares per type, gathered in one pass without
moving a pitch. Measurements are summed as whole numbers, so the order
of the rows can't change the model, and two runs agree on every pitch.

A missing measurement says nothing about the type; a pitch without any gets the
most common type.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.tables import PITCH_KEY

# More types than this are no pitch types; the learned model has one entry for each.
MAX_TYPES = 500

# Measurements are rounded to a thousandth.
SCALE = 1000

# A type's spread counts as if this many more pitches had the spread common to all types.
PRIOR_PITCHES = 10

# Feet per second in a mile per hour.
FEET_PER_SECOND = 5280 / 3600

MEASURED = ("p_throws", "release_speed", "vy0", "release_spin_rate", "pfx_x", "pfx_z")


def flight() -> dict[str, Column]:
    """What tells types apart, in whole thousandths; null where it wasn't measured."""

    def measured(name: str) -> Column:
        return F.when(~F.isnan(name) & (F.abs(name) < 1e9), F.col(name))

    from_velocity = -measured("vy0") / FEET_PER_SECOND
    columns = {
        "speed": F.coalesce(measured("release_speed"), from_velocity),
        "spin": measured("release_spin_rate"),
        # Left-handers' pitches break the other way.
        "break": F.when(F.col("p_throws") == "L", -measured("pfx_x")).otherwise(measured("pfx_x")),
        "rise": measured("pfx_z"),
    }
    return {name: F.round(value * SCALE).cast("bigint") for name, value in columns.items()}


@dataclass(frozen=True)
class PitchType:
    """A type's share of all typed pitches, and mean and variance of each measurement."""

    name: str
    share: float
    measures: dict[str, tuple[float, float]]

    def likelihood(self) -> Column:
        """Logarithm of how well a pitch fits this type, up to a constant."""
        total = F.lit(math.log(self.share))
        for name, (mean, variance) in self.measures.items():
            off = F.col(name) - F.lit(mean)
            fit = -off * off / F.lit(2 * variance) - F.lit(math.log(variance) / 2)
            total += F.coalesce(fit, F.lit(0.0))
        return total


def learn_pitch_types(pitches: DataFrame) -> list[PitchType]:
    """Describe every type among the rows that have one; empty if none has.

    Every row counts, repeated downloads too, which spares a shuffle of all pitches.
    """
    names = list(flight())
    sums = [F.count(F.lit(1)).alias("n")]
    for name in names:
        exact = F.col(name).cast("decimal(19,0)")
        sums += [
            F.count(name).alias(f"n_{name}"),
            F.sum(exact).alias(f"sum_{name}"),
            F.sum((exact * exact).cast("decimal(38,0)")).alias(f"squares_{name}"),
        ]
    typed = pitches.where("pitch_type is not null").select("pitch_type", *[c.alias(n) for n, c in flight().items()])
    rows = typed.groupBy("pitch_type").agg(*sums).limit(MAX_TYPES + 1).collect()
    if len(rows) > MAX_TYPES:
        raise ValueError(f"more than {MAX_TYPES} pitch types")

    def scatter(row, name: str) -> float:
        """Sum of squared distances from the type's mean."""
        n, total = row[f"n_{name}"], int(row[f"sum_{name}"] or 0)
        return (n * int(row[f"squares_{name}"] or 0) - total * total) / n if n else 0.0

    rows.sort(key=lambda r: r["pitch_type"])
    everything = sum(r["n"] for r in rows)
    common = {
        name: max(sum(scatter(r, name) for r in rows) / max(1, sum(r[f"n_{name}"] for r in rows)), 1.0)
        for name in names
    }
    overall = {
        name: sum(int(r[f"sum_{name}"] or 0) for r in rows) / max(1, sum(r[f"n_{name}"] for r in rows))
        for name in names
    }

    def measure(row, name: str) -> tuple[float, float]:
        n = row[f"n_{name}"]
        mean = int(row[f"sum_{name}"]) / n if n else overall[name]
        return mean, (scatter(row, name) + PRIOR_PITCHES * common[name]) / (n + PRIOR_PITCHES)

    return [
        PitchType(r["pitch_type"], r["n"] / everything, {name: measure(r, name) for name in names})
        for r in rows
    ]


def impute_pitch_types(pitches: DataFrame) -> DataFrame:
    """``predicted_type`` of every pitch that has no type in any of its rows.

    A pitch is judged by its newest download. Without any typed pitch to learn
    from, the predictions are null.
    """
    types = learn_pitch_types(pitches)
    typed = pitches.where("pitch_type is not null").select(*PITCH_KEY)
    newest = F.max(F.struct("fetched_at", *MEASURED)).alias("newest")
    untyped = (
        pitches.where("pitch_type is null")
        .groupBy(*PITCH_KEY)
        .agg(newest)
        .join(typed, list(PITCH_KEY), "left_anti")
        .select(*PITCH_KEY, "newest.*")
        .select(*PITCH_KEY, *[c.alias(n) for n, c in flight().items()])
    )
    fits = [F.struct(t.likelihood().alias("fit"), F.lit(t.name).alias("name")) for t in types]
    best = F.array_max(F.array(*fits))["name"] if fits else F.lit(None).cast("string")
    return untyped.select(*PITCH_KEY, best.alias("predicted_type"))
