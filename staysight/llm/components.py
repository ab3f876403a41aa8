"""Connected components of a graph of links, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.llm.texts import stage


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(around: DataFrame, upwards: bool) -> DataFrame:
    """Link neighbours to the smallest node of each neighbourhood instead of to its centre.

    ``around`` has a row (a, b) for each neighbour b of a. Upwards, only
    neighbours above the centre are re-linked, otherwise the centre and those below.
    """
    least = around.groupBy("a").agg(F.min("b").alias("least")) \
        .select(F.col("a").alias("centre"), F.least("a", "least").alias("least"))
    moved = around.join(least, F.col("a") == F.col("centre"))
    if upwards:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("centre").alias("a"), F.col("least").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Give every node that has a link the smallest node it can reach, as (node, root).

    ``links`` has columns a and b of one orderable type, in any direction.
    Alternates between linking each node's larger neighbours and its smaller ones
    to the smallest node nearby, until every component is a star around its
    root. The number of rounds grows with the logarithm of the graph; each
    round's links are stored, and no step gathers a neighbourhood in one task.
    """
    current = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not current.isEmpty():
        upper = _to_smallest(_both_ways(current), upwards=True)
        following = stage(_to_smallest(upper, upwards=False))
        # Both tables hold distinct links: equal counts and no new link mean that nothing moved.
        changed = following.count() != current.count() or not following.exceptAll(current).isEmpty()
        current = following
        if not changed:
            break
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())
