"""Streaming versions of the incremental jobs.

Every job takes a streaming DataFrame (any file, table or message source),
keeps its state in ``checkpoint_dir`` and upserts a result table in
``output_dir``. ``trigger_once_available`` runs until the source is drained,
as a scheduled incremental run would; a restart resumes from the checkpoint
without losing or double-counting input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight import schema
from staysight.functions import dates
from staysight.session import read_stored
from staysight.sources.csv_feed import parse_feed, write_by_file
from staysight.streaming.tables import read_table, upsert

ID = schema.ID_COLUMN

DAILY_SCHEMA = ("arrival_date date, booking_count bigint, cancellation_count bigint, "
                "adr_sum double, adr_rows bigint")
LATEST_SCHEMA = ("row_id bigint, change_id bigint, new_status string, status_date string, "
                 "recorded_at timestamp, change_count bigint")
COUNTS_SCHEMA = "recorded_day date, new_status string, n bigint"


def line_digest(columns: list[str]) -> F.Column:
    """SHA-256 of a row's values (NULL-aware), used as the exact-repeat key."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def _run(df: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    query = (df.writeStream.outputMode(mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def daily_arrivals(lines: DataFrame, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Per-arrival-day bookings, cancellations and mean rate, kept up to date.

    Lines equal in all 33 booking columns count once, whichever arrives
    first (the set of seen lines is streaming state). Late lines update their
    own day, however late, so there is no watermark on the day totals.
    """
    table = f"{output_dir}/daily_arrivals"
    keyed = lines.withColumn("_digest", line_digest(schema.SOURCE_NAMES))
    firsts = keyed.dropDuplicates(["_digest"])
    dated = firsts.withColumn("arrival_date", dates.arrival_date(
        F.col("arrival_date_year"), F.col("arrival_date_month"), F.col("arrival_date_day_of_month"))) \
        .where(F.col("arrival_date").isNotNull())
    agg = dated.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("booking_count"),
        F.sum(F.col("is_canceled").cast("long")).alias("cancellation_count"),
        F.sum(F.col("adr").cast("double")).alias("adr_sum"),
        F.count("adr").alias("adr_rows"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table, ["arrival_date"], batch_id, DAILY_SCHEMA)

    _run(agg, sink, f"{checkpoint_dir}/daily_arrivals")
    out = read_table(lines.sparkSession, table, ["arrival_date"], DAILY_SCHEMA)
    return out.select("arrival_date", "booking_count", "cancellation_count",
                      F.try_divide(F.col("adr_sum"), F.col("adr_rows")).alias("avg_adr"))


def latest_status(changes: DataFrame, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Each booking's current status from the change stream (latest recorded_at wins)."""
    table = f"{output_dir}/latest_status"
    firsts = changes.dropDuplicates(["change_id"])
    agg = firsts.groupBy(ID).agg(
        F.max(F.struct("recorded_at", "change_id", "new_status", "status_date")).alias("w"),
        F.count(F.lit(1)).alias("change_count"))
    flat = agg.select(ID, F.col("w.change_id").alias("change_id"),
                      F.col("w.new_status").alias("new_status"),
                      F.col("w.status_date").alias("status_date"),
                      F.col("w.recorded_at").alias("recorded_at"), "change_count")

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table, [ID], batch_id, LATEST_SCHEMA)

    _run(flat, sink, f"{checkpoint_dir}/latest_status")
    return read_table(changes.sparkSession, table, [ID], LATEST_SCHEMA)


def status_counts(changes: DataFrame, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Distinct changes and distinct bookings per UTC recording day and new status.

    Two streaming aggregations share the source: one over distinct changes,
    one over distinct (day, status, booking) triples.
    """
    spark = changes.sparkSession
    firsts = changes.dropDuplicates(["change_id"]).withColumn(
        "recorded_day", dates.utc_date(F.col("recorded_at")))
    keys = ["recorded_day", "new_status"]
    change_table = f"{output_dir}/status_change_counts"
    booking_table = f"{output_dir}/status_booking_counts"
    by_change = firsts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    by_booking = firsts.dropDuplicates(["recorded_day", "new_status", ID]) \
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def change_sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, change_table, keys, batch_id, COUNTS_SCHEMA)

    def booking_sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, booking_table, keys, batch_id, COUNTS_SCHEMA)

    _run(by_change, change_sink, f"{checkpoint_dir}/status_change_counts")
    _run(by_booking, booking_sink, f"{checkpoint_dir}/status_booking_counts")
    c = read_table(spark, change_table, keys, COUNTS_SCHEMA).withColumnRenamed("n", "change_count")
    b = read_table(spark, booking_table, keys, COUNTS_SCHEMA).withColumnRenamed("n", "booking_count")
    return c.join(b, keys, "full").select(
        *keys, F.coalesce("change_count", F.lit(0)).cast("long").alias("change_count"),
        F.coalesce("booking_count", F.lit(0)).cast("long").alias("booking_count"))


def csv_ingest(lines: DataFrame, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Load landing files as they appear; each micro-batch holds whole files.

    Accepted rows and quarantined lines are written partitioned by file with
    dynamic partition overwrite, so a replayed batch replaces its own files'
    partitions: no file is loaded twice and none is skipped.
    """
    spark = lines.sparkSession
    accepted_path = f"{output_dir}/bookings"
    quarantine_path = f"{output_dir}/quarantine"

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch)
        write_by_file(parsed.accepted, accepted_path)
        write_by_file(parsed.quarantined, quarantine_path)

    _run(lines, sink, f"{checkpoint_dir}/csv_ingest", mode="append")
    stored = read_stored(spark, accepted_path)
    if stored is None:
        return parse_feed(spark.createDataFrame([], "file_name string, line_no long, line string")).accepted
    return stored.select("file_name", "line_no", *schema.SOURCE_NAMES)
