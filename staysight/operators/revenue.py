"""Pace and revenue reports over cleaned bookings: made, on the books, sold and cancelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysight import schema
from staysight.functions import dates
from staysight.operators.features import cohort_columns

LABEL = schema.LABEL
MONTH = "arrival_month"


def _with_month(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn(MONTH, dates.year_month(F.col("arrival_date")))


def hotel_month_pickup(cleaned: DataFrame) -> DataFrame:
    """Bookings made and on the books per hotel and arrival month, by days before arrival.

    A booking is made ``lead_time`` days before arrival and, if cancelled, leaves on
    its status date (on arrival when that is unknown). Each adds to the day it was
    made and takes itself off from the day it left; totals run towards arrival over
    the few days of each month.
    """
    keys = ["hotel", MONTH]
    left = F.when(F.col(LABEL) == 1, F.date_diff("arrival_date", F.coalesce("reservation_status_date", "arrival_date")))
    gone = F.when(left.isNotNull(), F.least(left, F.col("lead_time")))
    stays = F.col("total_stays").cast("long")

    def event(day: F.Column, made: int, booked: int) -> F.Column:
        return F.struct(day.cast("int").alias("days_before_arrival"), F.lit(made).alias("made"),
                        F.lit(booked).alias("booked"), (stays * booked).alias("nights"))

    events = (_with_month(cleaned.where("arrival_date is not null"))
              .select(*keys, F.explode(F.array(event(F.col("lead_time"), 1, 1), event(gone, 0, -1))).alias("e"))
              .select(*keys, "e.*").where("days_before_arrival >= 0"))
    daily = events.groupBy(*keys, "days_before_arrival").agg(*[F.sum(c).alias(c) for c in ("made", "booked", "nights")])
    every_day = daily.groupBy(*keys).agg(F.max("days_before_arrival").alias("first")).select(
        *keys, F.explode(F.sequence(F.lit(0), "first")).alias("days_before_arrival"),
        *[F.lit(0).cast("long").alias(c) for c in ("made", "booked", "nights")])
    filled = daily.unionByName(every_day).groupBy(*keys, "days_before_arrival").agg(
        *[F.sum(c).alias(c) for c in ("made", "booked", "nights")])
    towards_arrival = Window.partitionBy(*keys).orderBy(F.desc("days_before_arrival"))
    so_far = towards_arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The change since the day before is that day's own events.
    return filled.select(
        *keys, "days_before_arrival", F.sum("made").over(so_far).alias("bookings_made"),
        F.sum("booked").over(so_far).alias("on_books"), F.sum("nights").over(so_far).alias("on_books_nights"),
        F.col("booked").alias("pickup"))


def hotel_night_revenue(cleaned: DataFrame) -> DataFrame:
    """Rooms, arrivals, guests and room revenue of every hotel night with a room filled.

    Stays of one hotel, arrival date and length are summed before they are spread
    over their nights.
    """
    guests = sum((F.coalesce(F.col(c), F.lit(0)) for c in ("adults", "children", "babies")), F.lit(0))
    stays = (cleaned.where((F.col(LABEL) == 0) & F.col("arrival_date").isNotNull() & (F.col("total_stays") > 0))
             .groupBy("hotel", "arrival_date", "total_stays")
             .agg(F.count("*").alias("rooms"), F.sum(guests).cast("long").alias("guests"), F.sum("adr").alias("revenue")))
    nights = stays.select("*", F.posexplode(F.sequence(
        "arrival_date", F.date_add("arrival_date", F.col("total_stays").cast("int") - 1))).alias("night", "stay_date"))
    return nights.groupBy("hotel", "stay_date").agg(
        F.sum("rooms").alias("rooms_sold"), F.sum(F.when(F.col("night") == 0, F.col("rooms")).otherwise(0)).alias("arrivals"),
        F.sum("guests").alias("guests"), F.sum("revenue").alias("room_revenue"),
        (F.sum("revenue") / F.sum("rooms")).alias("avg_adr"))


def cancelled_revenue(cleaned: DataFrame) -> DataFrame:
    """Booked and cancelled revenue per hotel and arrival month, per hotel, and overall."""
    revenue = cohort_columns()["estimated_revenue"]
    months = _with_month(cleaned).groupBy("hotel", MONTH).agg(
        F.count("*").alias("bookings"), F.sum(revenue).alias("booked"),
        F.sum(F.when(F.col(LABEL) == 1, revenue).otherwise(0.0)).alias("cancelled"))
    totals = months.rollup("hotel", MONTH).agg(
        F.grouping_id().alias("summed_over"), F.sum("bookings").alias("booking_count"),
        F.sum("booked").alias("booked_revenue"), F.sum("cancelled").alias("cancelled_revenue"))
    level = F.when(F.col("summed_over") == 0, "month").when(F.col("summed_over") == 1, "hotel").otherwise("total")
    return totals.select(level.alias("level"), "hotel", MONTH, "booking_count", "booked_revenue", "cancelled_revenue",
                         F.try_divide("cancelled_revenue", "booked_revenue").alias("cancelled_share"))


def cohort_drift(cleaned: DataFrame) -> DataFrame:
    """Each customer cohort's cancellation rate per arrival month and its change since the month before."""
    cohort = "customer_group_key"
    rates = (cleaned.where("arrival_date is not null")
             .groupBy(cohort_columns()[cohort].alias(cohort), F.trunc("arrival_date", "month").alias("month"))
             .agg(F.count("*").alias("booking_count"), F.avg(LABEL).alias("cancellation_rate")))
    earlier = Window.partitionBy(cohort).orderBy("month")
    previous = F.when(F.lag("month").over(earlier) == F.add_months("month", -1), F.lag("cancellation_rate").over(earlier))
    return rates.withColumn("previous_cancellation_rate", previous).select(
        cohort, dates.year_month(F.col("month")).alias(MONTH), "booking_count", "cancellation_rate",
        "previous_cancellation_rate", (F.col("cancellation_rate") - F.col("previous_cancellation_rate")).alias("rate_change"))
