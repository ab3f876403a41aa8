"""Pace, revenue and cohort queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staysight.operators import revenue
from staysight.plans.common import cleaned_bookings


def hotel_month_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pace report: bookings on the books by days before arrival."""
    return revenue.hotel_month_pickup(cleaned_bookings(spark, data_dir, materialize=False))


def hotel_night_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms sold, guests and revenue per hotel and night."""
    return revenue.hotel_night_revenue(cleaned_bookings(spark, data_dir, materialize=False))


def cancelled_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue lost to cancellations, with subtotals."""
    return revenue.cancelled_revenue(cleaned_bookings(spark, data_dir, materialize=False))


def cohort_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month change of each cohort's cancellation rate."""
    return revenue.cohort_drift(cleaned_bookings(spark, data_dir, materialize=False))
