"""Expected hits from launch speed and angle.

A batted ball's hit probability is learned as the hit rate of its
(launch speed, launch angle) cell, shrunk toward the rate of a coarser cell,
which is shrunk toward the overall rate (empirical Bayes). Cells are fixed
bins over clipped ranges, so the learned table has a hard size bound, is
broadcast, and scoring is a map-side lookup. Expected hits per batter-season
sum the probabilities of the batter's balls in play.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.operators.filters import regular_season
from dugout.operators.versions import latest_by_key
from dugout.tables import HIT_EVENTS, IN_PLAY, PITCH_KEY

USED_COLUMNS = (
    *PITCH_KEY,
    "fetched_at",
    "game_type",
    "game_year",
    "batter",
    "description",
    "events",
    "launch_speed",
    "launch_angle",
)


@dataclass(frozen=True)
class HitModelBins:
    """Bin layout: fine cells of ``speed_step`` mph by ``angle_step`` degrees; coarse cells group
    ``coarse_factor`` x ``coarse_factor`` fine cells."""

    speed_min: float = 40.0
    speed_max: float = 120.0
    speed_step: float = 2.0
    angle_min: float = -60.0
    angle_max: float = 70.0
    angle_step: float = 3.0
    coarse_factor: int = 3
    prior_strength: float = 10.0

    @property
    def max_cells(self) -> int:
        speed = int((self.speed_max - self.speed_min) / self.speed_step) + 1
        angle = int((self.angle_max - self.angle_min) / self.angle_step) + 1
        return speed * angle


def _bin(value: Column, low: float, high: float, step: float) -> Column:
    clipped = F.least(F.greatest(value, F.lit(low)), F.lit(high))
    return F.when(value.isNotNull(), F.floor((clipped - F.lit(low)) / F.lit(step)).cast("int"))


def batted_balls(pitches: DataFrame) -> DataFrame:
    """Regular-season balls in play, labelled ``is_hit``; each pitch by its newest download.

    Speed and angle are null where either was not measured.
    """
    newest = latest_by_key(pitches.select(*USED_COLUMNS), fail_on_conflict=False)
    balls = regular_season(newest).where(F.col("description") == F.lit(IN_PLAY))
    measured = ~F.isnan("launch_speed") & ~F.isnan("launch_angle")
    measured &= F.col("launch_speed").isNotNull() & F.col("launch_angle").isNotNull()
    return balls.select(
        "game_pk",
        F.col("game_year").alias("season"),
        F.col("batter").alias("player_id"),
        F.when(measured, F.col("launch_speed")).alias("launch_speed"),
        F.when(measured, F.col("launch_angle")).alias("launch_angle"),
        F.coalesce(F.col("events").isin(*HIT_EVENTS), F.lit(False)).alias("is_hit"),
    )


def with_cells(balls: DataFrame, bins: HitModelBins) -> DataFrame:
    speed = _bin(F.col("launch_speed"), bins.speed_min, bins.speed_max, bins.speed_step)
    angle = _bin(F.col("launch_angle"), bins.angle_min, bins.angle_max, bins.angle_step)
    return balls.withColumns(
        {
            "speed_bin": speed,
            "angle_bin": angle,
            "speed_coarse": F.floor(speed / bins.coarse_factor).cast("int"),
            "angle_coarse": F.floor(angle / bins.coarse_factor).cast("int"),
        }
    )


@dataclass(frozen=True)
class HitModel:
    """Learned hit rates: one row per fine cell and per coarse cell, and the overall rate.

    The tables are small Python lists (bounded by :attr:`HitModelBins.max_cells`),
    so a fitted model can be kept, inspected or saved like any other artifact.
    """

    fine: list[tuple[int, int, float]]
    coarse: list[tuple[int, int, float]]
    overall: float
    bins: HitModelBins


def fit_hit_model(balls: DataFrame, bins: HitModelBins = HitModelBins()) -> HitModel:
    """Learn shrunk hit rates per cell from labelled batted balls.

    One aggregation over the balls gives counts per fine cell; everything
    after that works on at most ``bins.max_cells`` rows on the driver.
    """
    cells = with_cells(balls, bins)
    counts = cells.groupBy("speed_bin", "angle_bin").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_hit").alias("h")
    ).collect()
    m = bins.prior_strength
    total_n = sum(r["n"] for r in counts)
    total_h = sum(r["h"] for r in counts)
    overall = (total_h + 1.0) / (total_n + 2.0)
    counts = [r for r in counts if r["speed_bin"] is not None]  # measured balls have a cell
    if len(counts) > bins.max_cells:
        raise ValueError("more cells than the bin grid allows")
    coarse_counts: dict[tuple[int, int], list[int]] = {}
    for r in counts:
        key = (r["speed_bin"] // bins.coarse_factor, r["angle_bin"] // bins.coarse_factor)
        acc = coarse_counts.setdefault(key, [0, 0])
        acc[0] += r["n"]
        acc[1] += r["h"]
    coarse = {k: (h + m * overall) / (n + m) for k, (n, h) in coarse_counts.items()}
    fine = [
        (
            r["speed_bin"],
            r["angle_bin"],
            (r["h"] + m * coarse[(r["speed_bin"] // bins.coarse_factor, r["angle_bin"] // bins.coarse_factor)])
            / (r["n"] + m),
        )
        for r in counts
    ]
    return HitModel(
        fine=fine,
        coarse=[(s, a, p) for (s, a), p in coarse.items()],
        overall=overall,
        bins=bins,
    )


def score(balls: DataFrame, model: HitModel) -> DataFrame:
    """Add ``p_hit`` to each batted ball (unseen cells fall back to coarser rates).

    A ball without speed and angle gets the overall rate.

    The model tables are bounded by the bin grid, so they are broadcast and
    scoring is a map-side lookup.
    """
    spark = balls.sparkSession
    fine = spark.createDataFrame(model.fine, "speed_bin int, angle_bin int, p_fine double")
    coarse = spark.createDataFrame(model.coarse, "speed_coarse int, angle_coarse int, p_coarse double")
    cells = with_cells(balls, model.bins)
    scored = cells.join(F.broadcast(fine), ["speed_bin", "angle_bin"], "left").join(
        F.broadcast(coarse), ["speed_coarse", "angle_coarse"], "left"
    )
    p = F.coalesce(F.col("p_fine"), F.col("p_coarse"), F.lit(model.overall))
    return scored.withColumn("p_hit", p).drop(
        "p_fine", "p_coarse", "speed_bin", "angle_bin", "speed_coarse", "angle_coarse"
    )


def expected_hits_by_batter_season(balls: DataFrame, model: HitModel) -> DataFrame:
    """``season, player_id, batted_balls, hits, expected_hits`` from scored balls in play."""
    return (
        score(balls, model)
        .groupBy("season", "player_id")
        .agg(
            F.count(F.lit(1)).alias("batted_balls"),
            F.count_if("is_hit").alias("hits"),
            F.sum("p_hit").alias("expected_hits"),
        )
    )


def model_quality(balls: DataFrame, model: HitModel) -> dict[str, float]:
    """Brier score and log loss of the model on ``balls``, beside the constant-rate baseline."""
    scored = score(balls, model)
    y = F.col("is_hit").cast("double")
    p = F.least(F.greatest(F.col("p_hit"), F.lit(1e-6)), F.lit(1 - 1e-6))
    row = scored.agg(
        F.avg((p - y) * (p - y)).alias("brier"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg((F.lit(model.overall) - y) * (F.lit(model.overall) - y)).alias("baseline_brier"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return row.asDict()


def split_by_game(balls: DataFrame, holdout_share: float = 0.2, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Train and held-out sets split by whole games (hash of game and seed)."""
    unit = F.shiftrightunsigned(F.xxhash64(F.col("game_pk"), F.lit(seed)), 11).cast("double") / float(1 << 53)
    return balls.where(unit >= holdout_share), balls.where(unit < holdout_share)
