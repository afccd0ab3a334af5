"""The publisher's figures, kept as a table that bad downloads can't damage."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.sinks.published import publish
from dugout.sources import publisher

log = logging.getLogger(__name__)

FIGURE = "struct<season: bigint, league: string, player_id: bigint, metric: string, value: double>"

BOARD_METRICS = ("b_hit_into_play", "hit")


def read_figures(pages: DataFrame) -> DataFrame:
    """Every download with its ``figures``, or the ``problem`` that keeps it from being used; never fails.

    A page that can be read but lists nothing is a problem as well.
    """
    boards = publisher.read_leaderboard_pages(
        pages.where(publisher.page_kind(F.col("url")) == "leaderboard")
    )
    season = publisher.url_param(F.col("url"), "year").try_cast("bigint")
    league = publisher.url_param(F.col("url"), "league")

    def board_figures(metric: str):
        return F.transform(
            "entries",
            lambda e: F.struct(
                season.alias("season"),
                league.alias("league"),
                publisher.whole_id(e["player_id"]).alias("player_id"),
                F.lit(metric).alias("metric"),
                F.coalesce(e[metric].try_cast("double"), F.lit(0.0)).alias("value"),
            ).cast(FIGURE),
        )

    totals = publisher.read_totals_pages(pages.where(publisher.page_kind(F.col("url")) == "totals"))
    totals_figures = F.transform(
        "totals",
        lambda t: F.struct(
            t["year"].alias("season"),
            t["league"].alias("league"),
            F.lit(None).alias("player_id"),
            F.lit("pitches").alias("metric"),
            t["pitches"].alias("value"),
        ).cast(FIGURE),
    )
    page = ["page_id", "url", "fetched_at", "problem"]
    read = boards.select(*page, F.concat(*[board_figures(m) for m in BOARD_METRICS]).alias("figures"))
    read = read.unionByName(totals.select(*page, totals_figures.alias("figures")))
    return read.withColumn(
        "problem", F.coalesce("problem", F.when(F.size("figures") == 0, F.lit("without any figures")))
    )


def newest_figures(read: DataFrame) -> DataFrame:
    """The figures of each address's newest usable download, repeated listings added up."""
    newest = F.max(F.struct("fetched_at", "page_id", "figures"))["figures"]
    usable = read.where("problem is null").groupBy("url").agg(newest.alias("figures"))
    return (
        usable.select("url", F.inline("figures"))
        .groupBy("url", "season", "league", "player_id", "metric")
        .agg(F.sum("value").alias("value"))
    )


def pages_passed_over(read: DataFrame) -> DataFrame:
    """Downloads newer than the one in use of their address, and why they weren't used."""
    version = F.struct("fetched_at", "page_id")
    used = read.where("problem is null").groupBy("url").agg(F.max(version).alias("used"))
    bad = read.where("problem is not null").join(used, "url", "left")
    return bad.where(F.col("used").isNull() | (version > F.col("used"))).select(
        "page_id", "url", "fetched_at", "problem"
    )


def load_publisher_figures(pages: DataFrame, figures_view: str, passed_over_view: str) -> DataFrame:
    """Replace the stored figures in one step and return them.

    The pages passed over are stored as what ``passed_over_view`` shows, and their number
    is logged. When the job fails, the figures stored before stay.
    """
    read = read_figures(pages)
    passed_over = publish(pages_passed_over(read), passed_over_view, allow_empty=True)
    log.warning("publisher pages passed over: %d", passed_over.count())
    return publish(newest_figures(read), figures_view)
