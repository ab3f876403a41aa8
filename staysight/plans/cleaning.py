"""Cleaning queries: the cleaned table and what each cleaning step measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight import schema
from staysight.operators import cleaning
from staysight.plans.common import cleaned_bookings
from staysight.sources.published import new_version, published_dir
from staysight.sources.sinks import write_parquet
from staysight.sources.tables import read_bookings


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw booking lines turned into the cleaned booking table, stored as Parquet and CSV.

    The stage counts are stored beside it; the stored cleaned table is returned.
    """
    from staysight.plans.tables import run_clean_bookings_job
    return run_clean_bookings_job(spark, data_dir)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing children, agent and company before and after filling them with 0."""
    return cleaning.fill_audit(read_bookings(spark, data_dir))


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two outlier fences the cleaning applies, with counts around them."""
    raw = read_bookings(spark, data_dir)
    result = cleaning.clean(raw)
    return cleaning.iqr_report(result.filled, result.price_kept, result.price_fences,
                               result.stay_fences)


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of exact repeated lines: the kept (lowest) row_id and the group size."""
    raw = read_bookings(spark, data_dir)
    return cleaning.repeat_groups(raw).select(schema.ID_COLUMN, "copies")


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dates of every raw line, parsed; failures are NULL."""
    raw = read_bookings(spark, data_dir)
    return cleaning.normalize_dates(raw).select(schema.ID_COLUMN, "reservation_status_date",
                                                "arrival_date")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning stage."""
    raw = read_bookings(spark, data_dir)
    return cleaning.funnel(cleaning.clean(raw), raw)


def modeling_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned bookings without the outcome columns that reveal the label, stored as Parquet."""
    base = cleaning.drop_leakage(cleaned_bookings(spark, data_dir, materialize=False))
    with new_version(spark, published_dir(spark, "modeling-base", data_dir)) as out:
        path = write_parquet(base, f"{out}/modeling_base")
    return spark.read.parquet(path)


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest lossless storage type per cleaned column, and low-cardinality text."""
    from staysight.operators.storage import storage_types
    return storage_types(cleaned_bookings(spark, data_dir, materialize=False))

