"""Quality queries over the raw booking table (and the cleaned one where noted)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staysight.operators import quality
from staysight.plans.common import cleaned_bookings
from staysight.sources.tables import read_raw


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    # The table as stored: a profile must report missing columns, not fail on them.
    return read_raw(spark, data_dir)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 18 raw-table checks as (check, value); the per-column profile is stored beside them.

    Problems are counted, never raised.
    """
    from staysight.session import work_dir
    from staysight.sources.sinks import write_parquet
    raw = _raw(spark, data_dir)
    write_parquet(quality.column_profile(raw), f"{work_dir(spark, 'quality')}/column_profile")
    return quality.quality_checks(raw)


def completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected columns, rows, missing and extra names."""
    return quality.completeness(_raw(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, missing values and distinct values per source column."""
    return quality.column_profile(_raw(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of every source column."""
    return quality.describe(_raw(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per cancellation label value."""
    return quality.label_distribution(_raw(spark, data_dir))


def label_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label values, missing and invalid labels."""
    return quality.label_domain(_raw(spark, data_dir))


def negative_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative values of columns that must not be negative."""
    return quality.negative_values(_raw(spark, data_dir))


def stay_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without a positive night and the longest stay."""
    return quality.stay_lengths(_raw(spark, data_dir))


def date_parse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose outcome or arrival date is not a real date."""
    return quality.date_parsing(_raw(spark, data_dir))


def duplicate_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row in every source column."""
    return quality.duplicate_rows(_raw(spark, data_dir))


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id-like columns and whether each is unique."""
    return quality.key_uniqueness(read_raw(spark, data_dir))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each text column of the cleaned bookings."""
    return quality.category_cardinality(cleaned_bookings(spark, data_dir, materialize=False))


def approx_adr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched quartile fences of the daily rate, for very large inputs."""
    from staysight.operators.approx import approx_fences
    return approx_fences(_raw(spark, data_dir), "adr")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts and sketched distinct counts per source column."""
    from staysight.operators.approx import approx_profile
    return approx_profile(_raw(spark, data_dir))
