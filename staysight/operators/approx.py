"""One-pass approximate profiles for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.operators.quality import source_columns

# percentile_approx keeps rank error within N / accuracy.
FENCE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_fences(df: DataFrame, col: str = "adr") -> DataFrame:
    """Approximate quartile fences of a column and the rows outside them, in two scans."""
    q = df.agg(F.percentile_approx(col, [0.25, 0.75], FENCE_ACCURACY).alias("q")).first()["q"]
    if q is None:
        q1 = q3 = None
    else:
        q1, q3 = float(q[0]), float(q[1])
    lower = None if q1 is None else max(0.0, q1 - 1.5 * (q3 - q1))
    upper = None if q1 is None else q3 + 1.5 * (q3 - q1)
    c = F.col(col)
    inside = c.isNotNull() & c.between(F.lit(lower), F.lit(upper)) if lower is not None else F.lit(False)
    counted = df.agg(F.count_if(~inside).cast("long").alias("outside_count"))
    return counted.select(F.lit(q1).cast("double").alias("q1"), F.lit(q3).cast("double").alias("q3"),
                          F.lit(lower).cast("double").alias("lower_bound"),
                          F.lit(upper).cast("double").alias("upper_bound"), "outside_count")


def approx_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact missing counts and sketched distinct counts of every column, in one scan.

    Values are unpivoted to (column, text) pairs so one sketch per column is
    kept per task and merged after a tiny shuffle.
    """
    columns = columns or source_columns(df)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("p")).select("p.*")
    per = pairs.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).cast("long").alias("missing_count"),
        F.approx_count_distinct("value", DISTINCT_RSD).cast("long").alias("approx_unique_count"))
    return per.orderBy(F.col("missing_count").desc(), "column_name")
