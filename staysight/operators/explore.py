"""Exploratory tables of cleaned bookings (the numbers behind the charts).

All measures are unrounded. Inputs are cleaned bookings with the feature
columns each table names (see :mod:`staysight.operators.features`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.functions import labels
from staysight.operators.measures import booking_count, cancellation_count, cancellation_rate, mean_of
from staysight.operators.ranking import quantile_values

RATE_ATTRIBUTES = ["distribution_channel", "customer_type", "lead_time_group",
                   "special_request_group", "deposit_type", "market_segment", "guest_type"]


def rate_table(df: DataFrame) -> DataFrame:
    """(attribute, value) counts and rates for seven attributes in one long table."""
    with_guest = df.withColumn("guest_type", labels.guest_type(F.col("is_repeated_guest")))
    long = with_guest.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
        for a in RATE_ATTRIBUTES])).alias("p"), "is_canceled", "adr").select(
        "p.*", "is_canceled", "adr")
    return long.groupBy("attribute", "value").agg(
        booking_count(), cancellation_count(), cancellation_rate(), mean_of("adr", "avg_adr"))


def overview_metrics(df: DataFrame) -> DataFrame:
    row = df.agg(F.count(F.lit(1)).cast("double").alias("booking_count"),
                 F.sum("is_canceled").cast("double").alias("cancellation_count"),
                 F.avg(F.col("is_canceled").cast("double")).alias("cancellation_rate"),
                 F.avg("adr").alias("avg_adr"), F.avg("lead_time").alias("avg_lead_time"),
                 F.avg("total_stays").alias("avg_total_stays"))
    names = ["booking_count", "cancellation_count", "cancellation_rate", "avg_adr",
             "avg_lead_time", "avg_total_stays"]
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names]))
        .alias("r")).select("r.*")


def _n_r_adr(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(booking_count(), cancellation_rate(), mean_of("adr", "avg_adr"))


def monthly_by_hotel_type(df: DataFrame) -> DataFrame:
    return _n_r_adr(df, ["arrival_month", "hotel_type"])


def monthly_cancellation(df: DataFrame) -> DataFrame:
    return df.groupBy("arrival_month").agg(booking_count(), cancellation_rate())


def rfm_summary(df: DataFrame) -> DataFrame:
    return df.groupBy("rfm_segment").agg(
        booking_count(), F.avg(F.col("is_canceled").cast("double")).alias("avg_cancellation_rate"),
        F.avg("estimated_revenue").alias("avg_revenue"))


def price_box_stats(df: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outliers of adr per label value."""
    spark = df.sparkSession
    labels_present = [r[0] for r in df.select("is_canceled").distinct().collect()]
    parts = []
    for lab in sorted(labels_present, key=lambda v: (v is None, v)):
        sub = df.where(F.col("is_canceled").eqNullSafe(F.lit(lab)))
        q1, med, q3 = quantile_values(sub, "adr", [0.25, 0.5, 0.75])
        if q1 is None:
            continue
        lo_f, hi_f = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        whiskers = sub.agg(F.min(F.when(F.col("adr") >= lo_f, F.col("adr"))).alias("lw"),
                           F.max(F.when(F.col("adr") <= hi_f, F.col("adr"))).alias("uw")).first()
        lw, uw = whiskers["lw"], whiskers["uw"]
        outliers = sub.where(F.col("adr").isNotNull() & ~F.col("adr").between(lw, uw)).count()
        parts.append((lab, q1, med, q3, lw, uw, outliers))
    return spark.createDataFrame(parts, "is_canceled int, q1 double, median double, q3 double, "
                                        "lower_whisker double, upper_whisker double, outlier_count bigint")


def price_quantile_bins(df: DataFrame, bins: int = 5) -> DataFrame:
    """Equal-frequency adr bins, right-closed, first bin holding the minimum."""
    probs = [i / bins for i in range(bins + 1)]
    edges = sorted(set(e for e in quantile_values(df, "adr", probs) if e is not None))
    if not edges:
        return df.sparkSession.createDataFrame(
            [], "bin_index int, lower_edge double, upper_edge double, booking_count bigint, "
                "cancellation_rate double, avg_adr double")
    adr = F.col("adr")
    expr = None
    for i in range(1, max(len(edges), 2)):
        upper = edges[min(i, len(edges) - 1)]
        cond = adr <= F.lit(upper)
        if i == 1:
            cond = cond & (adr >= F.lit(edges[0]))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    lowers = F.create_map(*[x for i in range(1, max(len(edges), 2))
                            for x in (F.lit(i), F.lit(edges[i - 1]))])
    uppers = F.create_map(*[x for i in range(1, max(len(edges), 2))
                            for x in (F.lit(i), F.lit(edges[min(i, len(edges) - 1)]))])
    binned = df.where(adr.isNotNull()).withColumn("bin_index", expr)
    grouped = binned.where(F.col("bin_index").isNotNull()).groupBy("bin_index").agg(
        booking_count(), cancellation_rate(), mean_of("adr", "avg_adr"))
    return grouped.select(F.col("bin_index").cast("int"),
                          lowers[F.col("bin_index")].alias("lower_edge"),
                          uppers[F.col("bin_index")].alias("upper_edge"),
                          "booking_count", "cancellation_rate", "avg_adr").orderBy("bin_index")


def room_price_summary(df: DataFrame) -> DataFrame:
    return _n_r_adr(df, ["reserved_room_type"]).orderBy(F.col("booking_count").desc(),
                                                        F.col("reserved_room_type").asc_nulls_first())


def channel_summary(df: DataFrame) -> DataFrame:
    return _n_r_adr(df, ["distribution_channel"]).orderBy(
        F.col("booking_count").desc(), F.col("distribution_channel").asc_nulls_first())


def season_comparison(df: DataFrame) -> DataFrame:
    return _n_r_adr(df.where(F.col("season_type").isin("peak", "low")), ["season_type"])


def weekend_comparison(df: DataFrame) -> DataFrame:
    return _n_r_adr(df, ["holiday_proxy"])


EXPLORE_TABLES = {
    "rate_table": rate_table,
    "overview_metrics": overview_metrics,
    "monthly_by_hotel_type": monthly_by_hotel_type,
    "monthly_cancellation": monthly_cancellation,
    "rfm_summary": rfm_summary,
    "price_box_stats": price_box_stats,
    "price_quantile_bins": price_quantile_bins,
    "room_price_summary": room_price_summary,
    "channel_summary": channel_summary,
    "season_comparison": season_comparison,
    "weekend_comparison": weekend_comparison,
}
