"""Summary-table and star-schema queries, and the jobs that store them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staysight.operators import cleaning, reports, star, summaries
from staysight.operators.storage import narrowed, storage_types
from staysight.plans.common import build_star_frames, check_star, cleaned_bookings, star_of
from staysight.session import stage
from staysight.sources.published import new_version, published_dir, read_published
from staysight.sources.sinks import write_csv, write_parquet, write_report_csv


def summary_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort summary of cleaned bookings, stored as Parquet."""
    return _stored(spark, data_dir, summaries.summary_customer(cleaned_bookings(spark, data_dir, materialize=False)),
                   "summary_customer")


def summary_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel-and-city summary of cleaned bookings, stored as Parquet."""
    return _stored(spark, data_dir, summaries.summary_hotel(cleaned_bookings(spark, data_dir, materialize=False)), "summary_hotel")


def calendar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of the observed arrival dates, stored as Parquet."""
    return _stored(spark, data_dir, summaries.calendar_table(cleaned_bookings(spark, data_dir, materialize=False)), "calendar_table")


def summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-arrival-date summary of cleaned bookings, stored as Parquet in date order."""
    return _stored(spark, data_dir, summaries.summary_daily(cleaned_bookings(spark, data_dir, materialize=False)), "summary_daily",
                   sort_by=["arrival_date"]).orderBy("arrival_date")


def dim_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel dimension."""
    return star.dim_hotel(cleaned_bookings(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-cohort dimension."""
    return star.dim_customer(cleaned_bookings(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension."""
    return star.dim_date(cleaned_bookings(spark, data_dir))


def fact_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking fact table, stored ordered by date_id."""
    # Each dimension is read once here and the fact is written anyway: no staging.
    s = build_star_frames(cleaned_bookings(spark, data_dir), materialize=False)
    return _stored(spark, data_dir, s.fact, "fact_bookings", sort_by=["date_id", "booking_id"])


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the star schema's keys."""
    s = star_of(spark, data_dir)
    return star.integrity_checks(s.cleaned, s.hotels, s.customers, s.days, s.fact)


def analysis_view(spark: SparkSession, data_dir: str, view_name: str = "analysis_view") -> DataFrame:
    """The 39-column reporting view, registered under ``view_name`` for SQL reports."""
    view = star_of(spark, data_dir).view
    view.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def _sizes(spark: SparkSession, sizes: list[tuple[str, int, int]], name: str = "table_name"):
    return spark.createDataFrame(sizes, f"{name} string, row_count bigint, column_count int")


def run_build_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean raw bookings and store six tables; return their sizes.

    The cleaned table is stored with narrowed types (values unchanged); the
    others are derived from it, so the cleaning runs once.
    """
    cleaned = cleaned_bookings(spark, data_dir)
    stored = narrowed(cleaned, storage_types(cleaned))
    tables = {
        "cleaned": stored,
        "modeling_base": cleaning.drop_leakage(stored),
        "summary_customer": summaries.summary_customer(cleaned),
        "summary_hotel": summaries.summary_hotel(cleaned),
        "calendar_table": summaries.calendar_table(cleaned),
        "summary_daily": summaries.summary_daily(cleaned),
    }
    sizes = []
    with new_version(spark, output_dir or published_dir(spark, "tables", data_dir)) as out:
        for name, df in tables.items():
            path = write_parquet(df, f"{out}/{name}")
            back = spark.read.parquet(path)
            sizes.append((name, back.count(), len(back.columns)))
    return _sizes(spark, sizes)


def build_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store cleaned, modeling-base and four summary tables; report their sizes."""
    return run_build_tables(spark, data_dir)


def run_build_star(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   view_name: str = "analysis_view") -> DataFrame:
    """Build, check and publish the star schema; return the four table sizes.

    Nothing is written unless every integrity count is zero and no cleaned
    row lacks an arrival date. The fact is stored ordered by date_id so that
    date filters skip row groups.
    """
    cleaned = cleaned_bookings(spark, data_dir)
    s = build_star_frames(cleaned)
    check_star(s)
    tables = {"dim_hotel": s.hotels, "dim_customer": s.customers, "dim_date": s.days,
              "fact_bookings": s.fact.repartitionByRange("date_id", "booking_id").sortWithinPartitions(
                  "date_id", "booking_id")}
    sizes = []
    published = {}
    with new_version(spark, output_dir or published_dir(spark, "star", data_dir)) as out:
        for name, df in tables.items():
            path = write_parquet(df, f"{out}/{name}")
            published[name] = spark.read.parquet(path)
            sizes.append((name, published[name].count(), len(published[name].columns)))
    view = star.analysis_view(published["fact_bookings"], published["dim_hotel"],
                              published["dim_customer"], published["dim_date"])
    view.createOrReplaceTempView(view_name)
    return _sizes(spark, sizes)


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and publish the star schema; report table sizes."""
    return run_build_star(spark, data_dir)


def run_export_reports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the star, run the thirteen reports over its view, write one CSV each."""
    folder = output_dir or published_dir(spark, "reports", data_dir)
    run_build_star(spark, data_dir, f"{folder}/star", view_name="analysis_view")
    view = stage(spark.table("analysis_view"))
    fact, days = read_published(spark, f"{folder}/star", "fact_bookings", "dim_date")
    results = {name: fn(view) for name, fn in reports.VIEW_REPORTS.items()}
    results["cancellation_rate_time_trend"] = reports.cancellation_rate_time_trend(fact, days)
    sizes = []
    with new_version(spark, folder) as out:
        for name in ["booking_overview", "cancel_rate_by_hotel", "market_segment_share",
                     "distribution_channel_share", "monthly_booking_trend", "quarterly_booking_trend",
                     "cancellation_rate_time_trend", "room_type_distribution", "meal_distribution",
                     "country_booking_behavior_top20", "lead_time_cancel_rate",
                     "repeated_guest_behavior", "deposit_type_cancel_rate"]:
            path = write_report_csv(results[name], f"{out}/{name}")
            back = spark.read.option("header", "true").csv(path)
            sizes.append((name, back.count()))
    return spark.createDataFrame(sizes, "report_name string, row_count bigint")


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all thirteen reports over the analysis view and write one CSV each."""
    return run_export_reports(spark, data_dir)


def run_clean_bookings_job(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Clean raw bookings; write them as Parquet and headed CSV and the stage counts
    as a small table; return the stored cleaned table."""
    from staysight.sources.tables import read_bookings
    raw = read_bookings(spark, data_dir)
    result = cleaning.clean(raw)
    with new_version(spark, output_dir or published_dir(spark, "cleaned", data_dir)) as out:
        path = write_parquet(result.cleaned, f"{out}/cleaned_bookings")
        stored = spark.read.parquet(path)
        write_csv(stored, f"{out}/cleaned_bookings_csv")
        counts = cleaning.funnel(cleaning.CleaningResult(stored, result.filled, result.price_kept,
                                                         result.stay_kept, result.price_fences,
                                                         result.stay_fences), raw)
        write_parquet(counts, f"{out}/cleaning_funnel")
    return stored


def _stored(spark: SparkSession, data_dir: str, df: DataFrame, name: str, sort_by: list[str] | None = None) -> DataFrame:
    """Publish a table in place of its earlier version and read it back."""
    ordered = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by) if sort_by else df
    with new_version(spark, published_dir(spark, name, data_dir)) as out:
        path = write_parquet(ordered, f"{out}/{name}")
    return spark.read.parquet(path)
