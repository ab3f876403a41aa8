"""Feature queries over cleaned bookings, and the job that stores the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight import schema
from staysight.operators import features as FT
from staysight.operators.ranking import percentile_score, percentile_scores
from staysight.plans.common import cleaned_bookings
from staysight.session import stage
from staysight.sources.published import new_version, published_dir
from staysight.sources.sinks import write_parquet

ID = schema.ID_COLUMN


def feature_table(cleaned: DataFrame) -> DataFrame:
    """Cleaned bookings plus the 51 feature columns, one row per cleaned row.

    Everything but the history follows from the row itself or from small tables, so the
    bookings are joined once, with their history; only that is stored on the way.
    """
    base = FT.add_customer_group_features(FT.add_booking_features(FT.add_time_features(cleaned)))
    hist = stage(FT.history(cleaned.withColumns(FT.cohort_columns()), kept=["adr"]))
    past = FT.add_price_features(FT.high_risk_flags(hist)).drop("adr")
    scored = FT.add_demand_features(FT.add_price_volatility(base)).join(past, ID)
    scored = FT.add_risk_score(scored, among=cleaned)
    return scored.select(*cleaned.columns, *FT.FEATURE_COLUMNS)


def run_build_features(spark: SparkSession, data_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Build and store the feature table; return it as stored."""
    table = feature_table(cleaned_bookings(spark, data_dir))
    with new_version(spark, output_dir or published_dir(spark, "features", data_dir)) as out:
        path = write_parquet(table, f"{out}/features")
    return spark.read.parquet(path)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the 51 feature columns to every cleaned booking and store the table."""
    return run_build_features(spark, data_dir)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of each booking's arrival."""
    cols = FT.calendar_columns()
    del cols["hotel_type"]
    return cleaned_bookings(spark, data_dir, materialize=False).select(ID, *[v.alias(k) for k, v in cols.items()])


def season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak, low or regular season per arrival month."""
    return FT.season_table(cleaned_bookings(spark, data_dir, materialize=False))


def booking_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party, request and room features of each booking."""
    cols = FT.booking_columns()
    return cleaned_bookings(spark, data_dir, materialize=False).select(ID, *[v.alias(k) for k, v in cols.items()])


def customer_group_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort key and estimated stay revenue of each booking."""
    cols = FT.cohort_columns()
    return cleaned_bookings(spark, data_dir, materialize=False).select(ID, *[v.alias(k) for k, v in cols.items()])


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores and value segment per customer cohort."""
    return FT.rfm_table(cleaned_bookings(spark, data_dir).withColumns(FT.cohort_columns()))


def _with_history(spark: SparkSession, data_dir: str, rate_keys=None, mean_keys=None):
    cleaned = cleaned_bookings(spark, data_dir).withColumns(FT.cohort_columns())
    hist = FT.history(cleaned, rate_keys, mean_keys)
    return cleaned, hist


def historical_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier-row counts and cancellation rates per cohort, country, agent and hotel."""
    _, hist = _with_history(spark, data_dir, FT.RATE_KEYS, [])
    return hist


def historical_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier-row mean daily rate per hotel, city and cohort."""
    _, hist = _with_history(spark, data_dir, [], FT.MEAN_KEYS)
    return hist


def high_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk country and agent flags."""
    _, hist = _with_history(spark, data_dir, ["country", "agent"], [])
    return FT.high_risk_flags(stage(hist)).select(ID, "is_high_risk_country", "is_high_risk_agent")


def price_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rate over the earlier mean rate of hotel, city and cohort."""
    cleaned, hist = _with_history(spark, data_dir, [], FT.MEAN_KEYS)
    joined = cleaned.select(ID, "adr").join(hist, ID)
    cols = FT.price_ratio_columns()
    return joined.select(ID, *[v.alias(k) for k, v in cols.items()])


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-rate volatility per hotel and arrival month."""
    return FT.price_volatility(cleaned_bookings(spark, data_dir, materialize=False))


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of the price ratio to the cohort's earlier mean, over all bookings."""
    cleaned, hist = _with_history(spark, data_dir, [], ["customer_group"])
    joined = stage(cleaned.select(ID, "adr").join(hist, ID).withColumn(
        "price_to_customer_group_hist_avg", FT.price_ratio_columns()["price_to_customer_group_hist_avg"]))
    return percentile_score(joined, "price_to_customer_group_hist_avg", "price_sensitivity_score") \
        .select(ID, "price_sensitivity_score")


def occupancy_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per hotel and arrival day, relative to the hotel's busiest day."""
    return FT.occupancy(cleaned_bookings(spark, data_dir, materialize=False))


def demand_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of each booking's hotel-day booking count, ranked over bookings."""
    cleaned = cleaned_bookings(spark, data_dir).select(ID, "hotel", "arrival_date")
    return FT.add_demand_features(cleaned).select(ID, "demand_pressure_score")


def cancellation_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-weight cancellation risk per booking."""
    cleaned, hist = _with_history(spark, data_dir, ["customer_group", "country", "agent"], [])
    joined = cleaned.select(ID, "lead_time", "deposit_type", "total_of_special_requests") \
        .join(hist, ID)
    return FT.add_risk_score(joined).select(ID, "cancellation_risk_score")


def lead_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead-time percentile score, plain and inverted."""
    cleaned = cleaned_bookings(spark, data_dir, materialize=False).select(ID, "lead_time")
    scored = percentile_scores(cleaned, "lead_time", {"lead_time_score": False,
                                                      "lead_time_score_inverted": True})
    return scored.select(ID, "lead_time_score", "lead_time_score_inverted")


def feature_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count, rate and type of each column the feature build adds."""
    table = stage(feature_table(cleaned_bookings(spark, data_dir)))
    types = dict(table.dtypes)
    row = table.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in FT.FEATURE_COLUMNS])
    stacked = row.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("missing_count"),
                 F.lit(types[c]).alias("dtype")) for c in FT.FEATURE_COLUMNS])).alias("r"))
    return stacked.select("r.column_name", "r.missing_count",
                          (F.col("r.missing_count") / F.col("_rows")).alias("missing_rate"),
                          "r.dtype")
