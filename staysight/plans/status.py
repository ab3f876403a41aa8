"""Status-change queries and the job that upserts them into the booking table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight import schema
from staysight.operators import cleaning, history, reports, status
from staysight.session import stage, work_dir
from staysight.sources.published import new_version, published_dir
from staysight.sources.sinks import write_parquet
from staysight.sources.tables import read_bookings, read_status_changes

ID = schema.ID_COLUMN


def apply_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booking's status, outcome date and label after its latest change.

    The merged booking table and the unmatched changes are stored; the
    returned columns are read from the stored table.
    """
    merged = merged_bookings(spark, data_dir)
    return merged.select(ID, "reservation_status", "reservation_status_date", "is_canceled",
                         "last_change_id")


def cancel_rate_after_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hotel cancellation behaviour after merging the latest changes, then cleaning."""
    merged = status.merge_status(read_bookings(spark, data_dir), read_status_changes(spark, data_dir))
    cleaned = stage(cleaning.clean_bookings(merged))
    return reports.cancel_rate_by_hotel(cleaned)


def status_change_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of re-delivered, orphan, badly dated, late and tied changes."""
    return status.change_quality(read_status_changes(spark, data_dir), read_bookings(spark, data_dir))


def booking_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods of every booking's status, stored so that later changes can correct them."""
    return history.update_history(read_status_changes(spark, data_dir), work_dir(spark, "status-history"))


def run_apply_status_changes(spark: SparkSession, bookings: DataFrame, changes: DataFrame,
                             output_dir: str) -> DataFrame:
    """Publish the bookings with their latest changes in place of the stored booking table.

    The same version holds the changes of unknown bookings and a table of counts: all
    bookings, those changed and the unmatched changes. Readers see the earlier version
    until all three are written, so a restart after a stop is harmless. Returns
    the merged table.
    """
    with new_version(spark, output_dir) as out:
        merged = spark.read.parquet(write_parquet(status.merge_status(bookings, changes), f"{out}/bookings"))
        unmatched = spark.read.parquet(write_parquet(status.orphan_changes(changes, bookings), f"{out}/unmatched_changes"))
        counts = merged.agg(F.count("*").alias("bookings"), F.count("last_change_id").alias("changed_bookings"))
        write_parquet(counts.crossJoin(unmatched.agg(F.count("*").alias("unmatched_changes"))), f"{out}/counts")
    return merged


def merged_bookings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return run_apply_status_changes(spark, read_bookings(spark, data_dir), read_status_changes(spark, data_dir),
                                    output_dir or published_dir(spark, "status", data_dir))
