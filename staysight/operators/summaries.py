"""Stored summary tables of cleaned bookings (unrounded; NULL keys dropped)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight import schema
from staysight.operators.measures import plain_core
from staysight.operators.star import calendar_parts


def summary_customer(cleaned: DataFrame) -> DataFrame:
    keys = schema.COHORT_SUMMARY_KEYS
    return cleaned.dropna(subset=keys).groupBy(*keys).agg(*plain_core({
        "avg_lead_time": "lead_time", "avg_adr": "adr", "avg_total_stays": "total_stays",
        "avg_special_requests": "total_of_special_requests"}))


def summary_hotel(cleaned: DataFrame) -> DataFrame:
    keys = schema.HOTEL_DIM_KEYS
    return cleaned.dropna(subset=keys).groupBy(*keys).agg(*plain_core({
        "avg_adr": "adr", "avg_lead_time": "lead_time", "avg_total_stays": "total_stays"}))


def calendar_table(cleaned: DataFrame) -> DataFrame:
    days = cleaned.where(F.col("arrival_date").isNotNull()).select("arrival_date").distinct()
    parts = calendar_parts(days)
    return parts.withColumn("is_weekend", F.col("day_of_week").isin(5, 6))


def summary_daily(cleaned: DataFrame) -> DataFrame:
    return (cleaned.where(F.col("arrival_date").isNotNull()).groupBy("arrival_date")
            .agg(*plain_core({"avg_adr": "adr", "avg_lead_time": "lead_time",
                              "avg_total_stays": "total_stays"}))
            .orderBy("arrival_date"))
