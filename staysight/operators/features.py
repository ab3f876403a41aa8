"""The 51 feature columns added to cleaned bookings.

Stages: calendar (13), booking (8), cohort (8), history risk (10), price (8),
demand (3) and the fixed-weight risk score (1). Row-level columns are plain
expressions; every statistic over a group is a small side table joined back,
and every history or rank runs through :mod:`staysight.operators.ranking`, so
no key, however hot, is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysight import schema
from staysight.functions import dates, labels
from staysight.functions.numeric import safe_ratio
from staysight.operators.ranking import percentile_p, percentile_score, quantile_values, rank_counts, score_from, score_starts
from staysight.session import stage

# History is ordered by arrival, then outcome date (missing last), then row id.
HISTORY_ORDER = ["arrival_date", "reservation_status_date", schema.ID_COLUMN]

# Keys whose earlier cancellation rate is tracked, and keys whose earlier mean rate is.
RATE_KEYS = ["customer_group", "country", "agent", "hotel"]
MEAN_KEYS = ["hotel", "city", "customer_group"]

# Rows of the history that one task sorts.
STRETCH_ROWS = 250_000

# Minimum earlier rows for a country / agent to be judged, and the quantile judged against.
HIGH_RISK_MIN_ROWS = {"country": 50, "agent": 30}
HIGH_RISK_QUANTILE = 0.75

# Weights of the fixed cancellation risk score.
RISK_WEIGHTS = {"customer_group": 0.30, "country": 0.20, "agent": 0.15, "lead_time": 0.15,
                "deposit": 0.10, "requests": 0.10}


def _key_column(name: str) -> F.Column:
    if name == "customer_group":
        return F.col("customer_group_key")
    return F.col(name).cast("string")


# ---------------------------------------------------------------- calendar


def season_table(df: DataFrame) -> DataFrame:
    """Bookings per arrival month number (years pooled) and its season class.

    peak when the count is at least the 75th percentile of the monthly counts,
    else low when at most the 25th, else regular.
    """
    months = (df.where(F.col("arrival_date").isNotNull())
              .groupBy(F.month("arrival_date").alias("arrival_month_num"))
              .agg(F.count(F.lit(1)).alias("month_booking_count")))
    # At most twelve rows, so one aggregate can hold them.
    p25, p75 = months.agg(F.percentile("month_booking_count", F.array(F.lit(0.25), F.lit(0.75)))).first()[0] or (None, None)
    if p25 is None:
        p25 = p75 = 0.0
    season = (F.when(F.col("month_booking_count") >= F.lit(p75), "peak")
              .when(F.col("month_booking_count") <= F.lit(p25), "low").otherwise("regular"))
    return months.select(
        F.col("arrival_month_num").cast("int"), F.col("month_booking_count").cast("long"),
        season.alias("season_type"), (season == "peak").cast("int").alias("is_peak_season"),
        (season == "low").cast("int").alias("is_low_season"))


def calendar_columns() -> dict[str, F.Column]:
    d = F.col("arrival_date")
    dow = dates.day_of_week(d)
    weekend = dow.isin(5, 6).cast("int")
    return {
        "hotel_type": labels.hotel_type(F.col("hotel")),
        "arrival_month_num": F.month(d).cast("int"),
        "arrival_month": dates.year_month(d),
        "arrival_quarter": F.quarter(d).cast("int"),
        "arrival_quarter_label": F.concat(F.year(d).cast("string"), F.lit("Q"),
                                          F.quarter(d).cast("string")),
        "arrival_day_of_week": dow.cast("int"),
        "is_weekend": weekend,
        "is_holiday_proxy": weekend,
        "holiday_proxy": F.when(weekend == 1, "weekend").when(weekend == 0, "weekday"),
        "is_near_holiday_proxy": dow.isin(0, 4).cast("int"),
    }


def add_time_features(df: DataFrame) -> DataFrame:
    """13 calendar columns; the season of a month comes from a 12-row side table."""
    out = df.withColumns(calendar_columns())
    season = season_table(df).select("arrival_month_num", "season_type", "is_peak_season",
                                     "is_low_season")
    # At most twelve rows, so broadcasting it is bounded.
    return out.join(F.broadcast(season), "arrival_month_num", "left")


# ---------------------------------------------------------------- booking


def booking_columns() -> dict[str, F.Column]:
    def positive(c: str) -> F.Column:
        return F.when(F.col(c) > 0, 1).otherwise(0)

    kids = F.coalesce(F.col("children"), F.lit(0)) + F.coalesce(F.col("babies"), F.lit(0))
    return {
        "total_stays": (F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")).cast("int"),
        "total_guests": (F.col("adults") + F.col("children") + F.col("babies")).cast("int"),
        "has_children_or_babies": F.when(kids > 0, 1).otherwise(0),
        "has_booking_changes": positive("booking_changes"),
        "has_special_requests": positive("total_of_special_requests"),
        "has_car_parking_request": positive("required_car_parking_spaces"),
        "room_type_matched": F.when(F.col("reserved_room_type").eqNullSafe(F.col("assigned_room_type")),
                                    1).otherwise(0),
        "lead_time_group": labels.feature_lead_time_group(F.col("lead_time")),
        "special_request_group": labels.special_request_group(F.col("total_of_special_requests")),
    }


def add_booking_features(df: DataFrame) -> DataFrame:
    """Party totals, yes/no flags and the two bands."""
    return df.withColumns(booking_columns())


# ---------------------------------------------------------------- cohort


def cohort_columns() -> dict[str, F.Column]:
    stays = F.col("total_stays")
    return {
        "customer_group_key": labels.customer_group_key(
            F.col("customer_type"), F.col("market_segment"), F.col("distribution_channel"),
            F.col("is_repeated_guest")),
        "estimated_revenue": F.col("adr") * F.when(stays < 1, F.lit(1)).otherwise(stays),
    }


def _score_among_few(value: str, inverted: bool = False) -> F.Column:
    """The percentile score of :func:`percentile_score`, for a table that one task can hold."""
    below = F.rank().over(Window.orderBy(F.col(value).asc_nulls_last())) - 1
    ties, n = F.count(value).over(Window.partitionBy(value)), F.count(value).over(Window.partitionBy())
    p = (below + (ties + 1) / F.lit(2.0)) / n
    if inverted:
        p = (F.lit(1.0) - p) + F.lit(1.0) / n
    return F.when(F.col(value).isNotNull(), F.greatest(F.lit(1), F.least(F.lit(5), F.ceil(p * F.lit(5.0)))).cast("int"))


def rfm_table(df: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores and the value segment of each cohort.

    Expects ``customer_group_key`` and ``estimated_revenue``. Scores are
    percentile scores among cohorts; segments cut the summed score at its
    quartiles across cohorts.
    """
    last_day = df.agg(F.max("arrival_date").alias("_last"))
    cohorts = df.groupBy("customer_group_key").agg(
        F.count(F.lit(1)).alias("group_booking_count"),
        F.avg("estimated_revenue").alias("group_avg_revenue"),
        F.max("arrival_date").alias("_cohort_last"))
    cohorts = cohorts.crossJoin(F.broadcast(last_day)).withColumn(
        "group_recency_days", F.datediff(F.col("_last"), F.col("_cohort_last")).cast("int"))
    # Cohorts are combinations of four categories, some hundreds at most.
    scored = cohorts.withColumns({"recency_score": _score_among_few("group_recency_days", inverted=True),
                                  "frequency_score": _score_among_few("group_booking_count"),
                                  "monetary_score": _score_among_few("group_avg_revenue")})
    scored = stage(scored.withColumn("rfm_value_score", (F.col("recency_score") + F.col("frequency_score")
                                                         + F.col("monetary_score")).cast("int")))
    q25, q50, q75 = scored.agg(F.percentile("rfm_value_score", F.array(*map(F.lit, (0.25, 0.5, 0.75))))).first()[0] or (0.0,) * 3
    v = F.col("rfm_value_score")
    segment = (F.when(v >= F.lit(q75), "high_value").when(v >= F.lit(q50), "potential")
               .when(v >= F.lit(q25), "dormant").otherwise("churned"))
    return scored.select(
        "customer_group_key", F.col("group_booking_count").cast("long"), "group_avg_revenue",
        "group_recency_days", "recency_score", "frequency_score", "monetary_score",
        "rfm_value_score", segment.alias("rfm_segment"),
        (segment == "high_value").cast("int").alias("is_high_value_customer_group"))


def add_customer_group_features(df: DataFrame) -> DataFrame:
    """Cohort key, estimated revenue, and the cohort's RFM columns joined back."""
    out = df.withColumns(cohort_columns())
    rfm = rfm_table(out).select("customer_group_key", "group_booking_count", "group_avg_revenue",
                                "group_recency_days", "rfm_value_score", "rfm_segment",
                                "is_high_value_customer_group")
    return out.join(rfm, "customer_group_key", "left")


# ---------------------------------------------------------------- history


def _stretches(df: DataFrame, num_buckets: int | None) -> int:
    """Stretches of the history, each small enough for one task to sort."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return num_buckets or max(partitions, -(-df.count() // STRETCH_ROWS))


def _carried(stretches: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """For every value of every key and each stretch it occurs in: its totals over all earlier stretches."""
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("key"), F.col(f"_{k}").alias("value")) for k in keys]))
    totals = (stretches.select("_stretch", *sums, values.alias("_of")).where("_of.value is not null")
              .groupBy("_of", "_stretch").agg(*[F.sum(c).alias(c) for c in sums]))
    earlier = Window.partitionBy("_of").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_of", "_stretch", *[F.sum(c).over(earlier).alias(c) for c in sums]).where("_n is not null").select(
        "_stretch", *sums, *[F.when(F.col("_of.key") == k, F.col("_of.value")).alias(f"_{k}") for k in keys])


def history(df: DataFrame, rate_keys: list[str] | None = None,
            mean_keys: list[str] | None = None, num_buckets: int | None = None, kept: list[str] = ()) -> DataFrame:
    """Per row_id: earlier-row counts, cancellation rates and mean adr per key, after the ``kept`` columns of ``df``.

    The rows are cut once, in history order, into stretches of bounded size. A key's totals over
    earlier stretches enter each stretch as one more row before the others, so every
    key's running totals come from sorting within the stretch: no row is copied per
    key, and a hot key is spread like any other. A NULL key, or a key with no
    earlier row, gives count 0 and rate 0; its mean falls back to the mean
    adr of all rows.
    """
    rate_keys = RATE_KEYS if rate_keys is None else rate_keys
    mean_keys = MEAN_KEYS if mean_keys is None else mean_keys
    keys = list(dict.fromkeys(rate_keys + mean_keys))
    sums = ["_n", "_canceled", "_adr", "_adr_rows"]
    count = _stretches(df, num_buckets)
    # Stored once: the bounds of a range exchange may differ between two plans that read it.
    rows = stage(df.select(
        *HISTORY_ORDER, *kept, *[_key_column(k).alias(f"_{k}") for k in keys], F.lit(1).cast("long").alias("_n"),
        F.coalesce(F.col("is_canceled").cast("long"), F.lit(0)).alias("_canceled"),
        F.coalesce(F.col("adr").cast("double"), F.lit(0.0)).alias("_adr"), F.col("adr").isNotNull().cast("long").alias("_adr_rows"))
        .repartitionByRange(count, *[F.col(c).asc_nulls_last() for c in HISTORY_ORDER])
        .withColumn("_stretch", F.spark_partition_id()))
    whole = rows.withColumn("_carried", F.lit(False)).unionByName(
        _carried(rows, keys, sums).withColumn("_carried", F.lit(True)), allowMissingColumns=True)
    # One stretch per partition, which already meets what a window per (stretch, key) needs.
    running = whole.repartitionById(count, F.col("_stretch"))
    for k in keys:
        earlier = (Window.partitionBy("_stretch", f"_{k}")
                   .orderBy(F.desc("_carried"), *[F.col(c).asc_nulls_last() for c in HISTORY_ORDER])
                   .rowsBetween(Window.unboundedPreceding, -1))
        needed = [*(["_n", "_canceled"] if k in rate_keys else []), *(["_adr", "_adr_rows"] if k in mean_keys else [])]
        running = running.select("*", *[F.when(F.col(f"_{k}").isNotNull(), F.sum(c).over(earlier)).alias(f"_{k}{c}") for c in needed])
    global_mean = df.agg(F.avg(F.col("adr").cast("double")).alias("_global_adr"))
    joined = running.where("not _carried").crossJoin(F.broadcast(global_mean))
    cols = [F.col(schema.ID_COLUMN), *kept]
    for k in rate_keys:
        rate = F.coalesce(safe_ratio(F.col(f"_{k}_canceled"), F.col(f"_{k}_n")), F.lit(0.0))
        cols += [F.coalesce(F.col(f"_{k}_n"), F.lit(0)).cast("long").alias(f"{k}_hist_booking_count"),
                 rate.alias(f"{k}_hist_cancel_rate")]
    for k in mean_keys:
        mean = F.coalesce(safe_ratio(F.col(f"_{k}_adr"), F.col(f"_{k}_adr_rows")), F.col("_global_adr"))
        cols.append(mean.alias(f"{k}_hist_avg_adr"))
    return joined.select(*cols)


def high_risk_flags(df: DataFrame) -> DataFrame:
    """is_high_risk_country / _agent from the history columns of ``df``."""
    out = df
    for k, minimum in HIGH_RISK_MIN_ROWS.items():
        eligible = F.col(f"{k}_hist_booking_count") >= minimum
        (t,) = quantile_values(df.where(eligible), f"{k}_hist_cancel_rate", [HIGH_RISK_QUANTILE])
        flag = (eligible & (F.col(f"{k}_hist_cancel_rate") >= F.lit(t))) if t is not None \
            else F.lit(False)
        out = out.withColumn(f"is_high_risk_{k}", F.when(flag, 1).otherwise(0))
    return out


# ---------------------------------------------------------------- price


def price_ratio_columns() -> dict[str, F.Column]:
    out = {}
    for k in MEAN_KEYS:
        ratio = safe_ratio(F.col("adr"), F.col(f"{k}_hist_avg_adr"))
        out[f"price_to_{k}_hist_avg"] = F.coalesce(ratio, F.lit(1.0))
    return out


def price_volatility(df: DataFrame) -> DataFrame:
    """Sample std / mean of adr per (hotel, arrival month number); 0 for one row or zero mean."""
    grouped = df.groupBy("hotel", F.month("arrival_date").cast("int").alias("arrival_month_num")) \
        .agg(F.stddev_samp(F.col("adr").cast("double")).alias("_std"),
             F.avg(F.col("adr").cast("double")).alias("_mean"))
    return grouped.select("hotel", "arrival_month_num",
                          F.coalesce(F.try_divide(F.col("_std"), F.col("_mean")), F.lit(0.0))
                          .alias("price_volatility_index"))


def add_price_features(df: DataFrame) -> DataFrame:
    """Ratios to earlier means and the sensitivity score. Expects ``adr`` and the three ``*_hist_avg_adr`` columns."""
    return percentile_score(df.withColumns(price_ratio_columns()), "price_to_customer_group_hist_avg", "price_sensitivity_score")


def add_price_volatility(df: DataFrame) -> DataFrame:
    """The volatility of each row's hotel and arrival month. Expects ``arrival_month_num``."""
    vol = stage(price_volatility(df).withColumnsRenamed({"hotel": "_v_hotel", "arrival_month_num": "_v_month"}))
    out = df.join(vol, [df["hotel"].eqNullSafe(F.col("_v_hotel")),
                        df["arrival_month_num"].eqNullSafe(F.col("_v_month"))], "left") \
        .drop("_v_hotel", "_v_month")
    return out.withColumn("price_volatility_index", F.coalesce(F.col("price_volatility_index"), F.lit(0.0)))


# ---------------------------------------------------------------- demand


def occupancy(df: DataFrame) -> DataFrame:
    """Bookings per (hotel, arrival day) and that count over the hotel's busiest day."""
    daily = df.groupBy("hotel", "arrival_date").agg(
        F.count(F.lit(1)).alias("hotel_daily_booking_count"))
    busiest = F.max("hotel_daily_booking_count").over(Window.partitionBy("hotel"))
    return daily.select("hotel", "arrival_date", "hotel_daily_booking_count",
                        F.coalesce(safe_ratio(F.col("hotel_daily_booking_count"), busiest),
                                   F.lit(0.0)).alias("estimated_occupancy_proxy"))


def add_demand_features(df: DataFrame) -> DataFrame:
    """Occupancy of each row's hotel and day, and its score among all rows.

    All rows of a hotel and day share them, so the score is taken from the daily counts.
    """
    occ = stage(occupancy(df).withColumnsRenamed({"hotel": "_o_hotel", "arrival_date": "_o_date"}))
    daily = F.col("hotel_daily_booking_count")
    starts = score_starts(rank_counts(occ.groupBy(daily).agg(F.sum(daily).alias("ties")), "hotel_daily_booking_count"),
                          "hotel_daily_booking_count")
    return df.join(occ.withColumn("demand_pressure_score", score_from(daily, starts)),
                   [df["hotel"].eqNullSafe(F.col("_o_hotel")), df["arrival_date"].eqNullSafe(F.col("_o_date"))], "left") \
        .drop("_o_hotel", "_o_date")


# ---------------------------------------------------------------- score


def add_risk_score(df: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Fixed-weight cancellation risk, clipped to [0, 1]. Needs the three history rates.

    Lead times are ranked among the rows of ``among``, by default ``df``.
    """
    scored = percentile_p(df, "lead_time", "_lead_p", among=among)
    w = RISK_WEIGHTS
    requests = F.least(F.col("total_of_special_requests"), F.lit(5))
    raw = (F.lit(w["customer_group"]) * F.col("customer_group_hist_cancel_rate")
           + F.lit(w["country"]) * F.col("country_hist_cancel_rate")
           + F.lit(w["agent"]) * F.col("agent_hist_cancel_rate")
           + F.lit(w["lead_time"]) * F.col("_lead_p")
           + F.lit(w["deposit"]) * labels.deposit_risk(F.col("deposit_type"))
           + F.lit(w["requests"]) * (F.lit(1.0) - requests / F.lit(5.0)))
    clipped = F.when(raw < 0, F.lit(0.0)).when(raw > 1, F.lit(1.0)).otherwise(raw)
    return scored.withColumn("cancellation_risk_score", clipped).drop("_lead_p")


# Columns the feature build adds, in stage order.
FEATURE_COLUMNS = [
    "hotel_type", "arrival_month_num", "arrival_month", "arrival_quarter", "arrival_quarter_label",
    "arrival_day_of_week", "is_weekend", "is_holiday_proxy", "holiday_proxy",
    "is_near_holiday_proxy", "season_type", "is_peak_season", "is_low_season",
    "total_guests", "has_children_or_babies", "has_booking_changes", "has_special_requests",
    "has_car_parking_request", "room_type_matched", "lead_time_group", "special_request_group",
    "customer_group_key", "estimated_revenue", "group_booking_count", "group_avg_revenue",
    "group_recency_days", "rfm_value_score", "rfm_segment", "is_high_value_customer_group",
    "customer_group_hist_booking_count", "customer_group_hist_cancel_rate",
    "country_hist_booking_count", "country_hist_cancel_rate", "agent_hist_booking_count",
    "agent_hist_cancel_rate", "hotel_hist_booking_count", "hotel_hist_cancel_rate",
    "is_high_risk_country", "is_high_risk_agent",
    "hotel_hist_avg_adr", "city_hist_avg_adr", "customer_group_hist_avg_adr",
    "price_to_hotel_hist_avg", "price_to_city_hist_avg", "price_to_customer_group_hist_avg",
    "price_volatility_index", "price_sensitivity_score",
    "hotel_daily_booking_count", "estimated_occupancy_proxy", "demand_pressure_score",
    "cancellation_risk_score",
]
