"""Connected components of links between ids, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.text import stored


# Links that one task of a round works on; a few links take few tasks, so that the many
# small rounds don't leave thousands of nearly empty files behind.
LINKS_PER_TASK = 500_000


def both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select("b", "a"))


def point_to_smallest(links: DataFrame, larger_only: bool, tasks: int) -> DataFrame:
    """Replace each id's links by links to the smallest id among itself and its neighbours.

    With ``larger_only`` its larger neighbours are linked there, else its smaller
    ones and itself. Neither breaks a component apart. The work is done by ``tasks`` tasks.
    """
    sides = both_ways(links)
    if not larger_only:
        sides = sides.where("b < a")
    smallest = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    moved = sides.join(smallest, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            smallest.select("a", F.col("root").alias("b"))
        )
    return moved.where("a != b").coalesce(tasks).distinct().coalesce(tasks)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (a, b).

    Each round is written to the session's checkpoint folder. The rounds end when
    every id links straight to its component's smallest; their number grows with
    the logarithm of a component's size.
    """
    current, before = stored(links.select("a", "b").where("a != b").distinct()), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        tasks = 1 + state[0] // LINKS_PER_TASK
        nearer = point_to_smallest(current.coalesce(tasks), True, tasks)
        current = stored(point_to_smallest(nearer, False, tasks))
    members = current.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return members.union(roots)
