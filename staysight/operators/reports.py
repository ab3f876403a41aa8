"""The thirteen named booking reports over the analysis view.

Each takes the analysis view (or any frame with its columns) and returns a
small ordered table. Rates are rounded to 4 places and other means to 2,
halves away from zero; count ties are broken by the key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.functions import dates, labels
from staysight.functions.numeric import round_half_away
from staysight.operators.measures import rounded_core


def _ranked_desc(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.col("booking_count").desc(), F.col(key).asc_nulls_first())


def booking_overview(view: DataFrame) -> DataFrame:
    return view.agg(*rounded_core({"avg_lead_time": "lead_time",
                                   "avg_total_stays": "total_stays"}))


def cancel_rate_by_hotel(view: DataFrame) -> DataFrame:
    return _ranked_desc(view.groupBy("hotel").agg(*rounded_core()), "hotel")


def _share_report(view: DataFrame, key: str) -> DataFrame:
    grouped = view.groupBy(key).agg(*rounded_core())
    # The total is the sum of the group counts (no second scan); it is one row.
    total = grouped.agg(F.sum("booking_count").alias("_total"))
    shared = grouped.crossJoin(F.broadcast(total)).withColumn(
        "booking_share", round_half_away(F.col("booking_count") / F.col("_total"), 4))
    return _ranked_desc(shared.select(key, "booking_count", "booking_share", "cancellation_count",
                                      "cancellation_rate", "avg_adr"), key)


def market_segment_share(view: DataFrame) -> DataFrame:
    return _share_report(view, "market_segment")


def distribution_channel_share(view: DataFrame) -> DataFrame:
    return _share_report(view, "distribution_channel")


def room_type_distribution(view: DataFrame) -> DataFrame:
    return _share_report(view, "reserved_room_type")


def meal_distribution(view: DataFrame) -> DataFrame:
    return _share_report(view, "meal")


def monthly_booking_trend(view: DataFrame) -> DataFrame:
    grouped = (view.withColumn("arrival_month", dates.year_month(F.col("arrival_date")))
               .groupBy("arrival_month").agg(*rounded_core({"avg_lead_time": "lead_time"})))
    return grouped.orderBy(F.col("arrival_month").asc_nulls_first())


def quarterly_booking_trend(view: DataFrame) -> DataFrame:
    d = F.col("arrival_date")
    grouped = (view.withColumn("year", F.year(d))
               .withColumn("quarter", (F.floor((F.month(d) - 1) / 3) + 1).cast("int"))
               .groupBy("year", "quarter").agg(*rounded_core()))
    return grouped.orderBy(F.col("year").asc_nulls_first(), F.col("quarter").asc_nulls_first())


def cancellation_rate_time_trend(fact: DataFrame, days: DataFrame) -> DataFrame:
    """From the fact and the date dimension directly (the view is not needed)."""
    joined = fact.join(days.select("date_id", "year", "month"), "date_id")
    grouped = joined.groupBy("year", "month").agg(*rounded_core({"avg_lead_time": "lead_time"}))
    return grouped.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


def country_booking_behavior_top20(view: DataFrame, top: int = 20) -> DataFrame:
    grouped = (view.where(F.col("country").isNotNull()).groupBy("country")
               .agg(*rounded_core({"avg_lead_time": "lead_time"})))
    return _ranked_desc(grouped, "country").limit(top)


def lead_time_cancel_rate(view: DataFrame) -> DataFrame:
    grouped = (view.withColumn("lead_time_group", labels.report_lead_time_group(F.col("lead_time")))
               .groupBy("lead_time_group")
               .agg(*rounded_core(), F.min("lead_time").alias("_min_lead")))
    # A band holding only NULL lead times sorts last.
    return grouped.orderBy(F.col("_min_lead").asc_nulls_last(), "lead_time_group") \
        .drop("_min_lead")


def repeated_guest_behavior(view: DataFrame) -> DataFrame:
    grouped = view.groupBy("is_repeated_guest").agg(
        *rounded_core({"avg_special_requests": "total_of_special_requests"}))
    ordered = grouped.orderBy(F.col("is_repeated_guest").desc_nulls_last())
    return ordered.select(labels.guest_type(F.col("is_repeated_guest")).alias("guest_type"),
                          "booking_count", "cancellation_count", "cancellation_rate", "avg_adr",
                          "avg_special_requests")


def deposit_type_cancel_rate(view: DataFrame) -> DataFrame:
    return _ranked_desc(view.groupBy("deposit_type").agg(*rounded_core()), "deposit_type")


# Reports that read only the view, by name.
VIEW_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "booking_overview": booking_overview,
    "cancel_rate_by_hotel": cancel_rate_by_hotel,
    "market_segment_share": market_segment_share,
    "distribution_channel_share": distribution_channel_share,
    "monthly_booking_trend": monthly_booking_trend,
    "quarterly_booking_trend": quarterly_booking_trend,
    "room_type_distribution": room_type_distribution,
    "meal_distribution": meal_distribution,
    "country_booking_behavior_top20": country_booking_behavior_top20,
    "lead_time_cancel_rate": lead_time_cancel_rate,
    "repeated_guest_behavior": repeated_guest_behavior,
    "deposit_type_cancel_rate": deposit_type_cancel_rate,
}
