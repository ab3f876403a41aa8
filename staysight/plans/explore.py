"""Exploratory queries and the job that stores all eleven tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staysight.operators import explore as X
from staysight.operators import features as FT
from staysight.plans.common import cleaned_bookings
from staysight.session import stage
from staysight.sources.published import new_version, published_dir
from staysight.sources.sinks import write_report_csv


def exploration_input(cleaned: DataFrame, with_rfm: bool = True) -> DataFrame:
    """Cleaned bookings with the calendar, booking and cohort columns the tables use."""
    out = FT.add_booking_features(FT.add_time_features(cleaned))
    out = FT.add_customer_group_features(out) if with_rfm else out.withColumns(FT.cohort_columns())
    return stage(out)


def _input(spark: SparkSession, data_dir: str, with_rfm: bool = False) -> DataFrame:
    return exploration_input(cleaned_bookings(spark, data_dir), with_rfm)


def rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation behaviour by seven attributes, as one long table."""
    return X.rate_table(_input(spark, data_dir))


def overview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six headline numbers as (metric, value)."""
    return X.overview_metrics(cleaned_bookings(spark, data_dir, materialize=False))


def monthly_by_hotel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bookings, rate and mean daily rate per hotel type."""
    return X.monthly_by_hotel_type(_input(spark, data_dir))


def monthly_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bookings and cancellation rate."""
    return X.monthly_cancellation(_input(spark, data_dir))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, cancellation rate and revenue per cohort value segment."""
    return X.rfm_summary(_input(spark, data_dir, with_rfm=True))


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the daily rate per label."""
    return X.price_box_stats(cleaned_bookings(spark, data_dir))


def price_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-frequency daily-rate bins."""
    return X.price_quantile_bins(cleaned_bookings(spark, data_dir, materialize=False))


def room_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reserved room type, largest first."""
    return X.room_price_summary(cleaned_bookings(spark, data_dir, materialize=False))


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distribution channel, largest first."""
    return X.channel_summary(cleaned_bookings(spark, data_dir, materialize=False))


def season_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak against low season."""
    return X.season_comparison(_input(spark, data_dir))


def weekend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend against weekday arrivals."""
    return X.weekend_comparison(_input(spark, data_dir))


def run_explore_bookings(spark: SparkSession, data_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Build every exploratory table from one staged input and write each as CSV."""
    data = exploration_input(cleaned_bookings(spark, data_dir), with_rfm=True)
    sizes = []
    with new_version(spark, output_dir or published_dir(spark, "explore", data_dir)) as out:
        for name, fn in X.EXPLORE_TABLES.items():
            path = write_report_csv(fn(data), f"{out}/{name}")
            sizes.append((name, spark.read.option("header", "true").csv(path).count()))
    return spark.createDataFrame(sizes, "table_name string, row_count bigint")


def explore_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploratory analysis end to end and store its eleven tables."""
    return run_explore_bookings(spark, data_dir)
