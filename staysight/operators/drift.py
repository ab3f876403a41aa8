"""How far the distribution of each column differs between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.operators.ranking import prefix_totals
from staysight.session import stage


def _value_counts(table: DataFrame, side: str, kinds: list[tuple[str, str]]) -> DataFrame:
    """(column_name, text, number, stored, feed) with the table's counts on its own ``side``."""
    pairs = [F.struct(F.lit(c).alias("column_name"),
                      (F.col(c) if kind == "categorical" else F.lit(None)).cast("string").alias("text"),
                      (F.col(c) if kind == "numeric" else F.lit(None)).cast("double").alias("number")) for c, kind in kinds]
    counts = table.select(F.explode(F.array(*pairs)).alias("p")).groupBy("p.column_name", "p.text", "p.number")
    n = {s: F.count("*") if s == side else F.lit(0).cast("long") for s in ("stored", "feed")}
    return counts.agg(*[v.alias(s) for s, v in n.items()])


def column_drift(stored: DataFrame, feed: DataFrame, kinds: list[tuple[str, str]]) -> DataFrame:
    """Missing shares and the distance between the two distributions, per (column, kind).

    For numbers the distance is the largest gap between the shares of values up to any
    value, for text half the sum of the gaps between the values' shares. It is between 0
    and 1, and NULL where a side has no value.
    """
    counts = stage(_value_counts(stored, "stored", kinds).union(_value_counts(feed, "feed", kinds))
                   .groupBy("column_name", "text", "number").agg(F.sum("stored").alias("stored"), F.sum("feed").alias("feed")))
    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    totals = counts.groupBy("column_name").agg(*[
        e.alias(f"{s}_{n}") for s in ("stored", "feed")
        for n, e in (("rows", F.sum(s)), ("values", F.coalesce(F.sum(F.when(known, F.col(s))), F.lit(0))))])

    def gap(stored_n, feed_n):
        return F.abs(F.try_divide(stored_n, F.col("stored_values")) - F.try_divide(feed_n, F.col("feed_values")))

    numbers = prefix_totals(counts.where("number is not null"), ["number"], ["column_name"], sums=["stored", "feed"]) \
        .join(totals, "column_name").groupBy("column_name").agg(
            F.max(gap(F.col("before_stored") + F.col("stored"), F.col("before_feed") + F.col("feed"))).alias("distance"))
    texts = counts.where("text is not null").join(totals, "column_name").groupBy("column_name").agg(
        (F.sum(gap(F.col("stored"), F.col("feed"))) / 2).alias("distance"))
    every = stored.sparkSession.createDataFrame(kinds, "column_name string, kind string")
    missing = [F.try_divide(F.col(f"{s}_rows") - F.col(f"{s}_values"), F.col(f"{s}_rows")).alias(f"{s}_missing_share") for s in ("stored", "feed")]
    return every.join(totals, "column_name", "left").join(numbers.union(texts), "column_name", "left").select(
        "column_name", "kind", *missing, "distance")
