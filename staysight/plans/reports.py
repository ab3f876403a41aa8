"""The named booking reports as queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staysight.operators import reports
from staysight.plans.common import cleaned_bookings, star_of


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    # Every cleaned row appears once in the analysis view with the same values,
    # so a single report reads the cleaned table and skips the star joins.
    return cleaned_bookings(spark, data_dir, materialize=False)


def booking_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers of all cleaned bookings."""
    return reports.booking_overview(_view(spark, data_dir))


def cancel_rate_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation behaviour per hotel, largest first."""
    return reports.cancel_rate_by_hotel(_view(spark, data_dir))


def market_segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and cancellation behaviour per market segment."""
    return reports.market_segment_share(_view(spark, data_dir))


def distribution_channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and cancellation behaviour per distribution channel."""
    return reports.distribution_channel_share(_view(spark, data_dir))


def monthly_booking_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals and cancellations per arrival month."""
    return reports.monthly_booking_trend(_view(spark, data_dir))


def quarterly_booking_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals and cancellations per arrival year and quarter."""
    return reports.quarterly_booking_trend(_view(spark, data_dir))


def cancellation_rate_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations per year and month, from the fact and the date dimension."""
    s = star_of(spark, data_dir)
    return reports.cancellation_rate_time_trend(s.fact, s.days)


def room_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and cancellation behaviour per reserved room type."""
    return reports.room_type_distribution(_view(spark, data_dir))


def meal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and cancellation behaviour per meal plan."""
    return reports.meal_distribution(_view(spark, data_dir))


def country_booking_behavior_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty countries with most bookings."""
    return reports.country_booking_behavior_top20(_view(spark, data_dir))


def lead_time_cancel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation behaviour per lead-time band."""
    return reports.lead_time_cancel_rate(_view(spark, data_dir))


def repeated_guest_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated against new guests."""
    return reports.repeated_guest_behavior(_view(spark, data_dir))


def deposit_type_cancel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation behaviour per deposit type."""
    return reports.deposit_type_cancel_rate(_view(spark, data_dir))
