"""Hand-sized inputs with known answers: fences, dates, labels, repeats, ranks, history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staysight import schema
from staysight.operators import cleaning, features, quality
from staysight.sources.tables import read_bookings


def _bookings(spark, rows):
    """Raw booking rows from partial dicts; other columns get plain valid values."""
    base = {"hotel": "City Hotel - A", "is_canceled": 0, "lead_time": 10, "arrival_date_year": 2024,
            "arrival_date_month": "May", "arrival_date_week_number": 20,
            "arrival_date_day_of_month": 15, "stays_in_weekend_nights": 1,
            "stays_in_week_nights": 2, "adults": 2, "children": 0, "babies": 0, "meal": "BB",
            "country": "AAA", "market_segment": "Direct", "distribution_channel": "Direct",
            "is_repeated_guest": 0, "previous_cancellations": 0,
            "previous_bookings_not_canceled": 0, "reserved_room_type": "A",
            "assigned_room_type": "A", "booking_changes": 0, "deposit_type": "No Deposit",
            "agent": 1, "company": None, "days_in_waiting_list": 0, "customer_type": "Transient",
            "adr": 100.0, "required_car_parking_spaces": 0, "total_of_special_requests": 0,
            "reservation_status": "Check-Out", "reservation_status_date": "2024-05-18",
            "city": "A"}
    data = []
    for i, r in enumerate(rows, start=1):
        row = {**base, **r}
        data.append(tuple([row.pop("row_id", i)] + [row[c] for c in schema.SOURCE_NAMES]))
    ddl = "row_id long, " + ", ".join(f"{n} {t.simpleString()}" for n, t in schema.SOURCE_COLUMNS)
    return spark.createDataFrame(data, ddl)


def test_iqr_fences(spark):
    df = _bookings(spark, [{"adr": v} for v in [1.0, 2.0, 3.0, 10.0]])
    f = cleaning.fences(df, "adr")
    assert (f.q1, f.q3, f.lower, f.upper) == (1.75, 4.75, 0.0, 9.25)
    kept, _ = cleaning.filter_price(df)
    assert sorted(r["adr"] for r in kept.collect()) == [1.0, 2.0, 3.0]


def test_dates_parse_or_null(spark):
    df = _bookings(spark, [{"arrival_date_month": "February", "arrival_date_day_of_month": 29},
                           {"arrival_date_month": "February", "arrival_date_day_of_month": 30},
                           {"arrival_date_month": "Feb", "reservation_status_date": "2024-02-30"},
                           {"reservation_status_date": "unknown"}])
    got = [(r["arrival_date"], r["reservation_status_date"])
           for r in cleaning.normalize_dates(df).orderBy("row_id").collect()]
    assert got[0][0] == dt.date(2024, 2, 29)
    assert got[1][0] is None and got[2][0] is None and got[2][1] is None and got[3][1] is None
    counts = quality.date_parsing(df).first()
    assert (counts["bad_status_date"], counts["bad_arrival_date"]) == (2, 2)


def test_label_domain(spark):
    df = _bookings(spark, [{"is_canceled": v} for v in [0, 1, 2, None]])
    r = quality.label_domain(df).first()
    assert (r["label_values"], r["label_missing"], r["label_invalid"]) == ([0, 1, 2], 1, 2)


def test_repeats_keep_lowest_id(spark):
    rows = [{"row_id": i, "country": None} for i in (7, 3, 5)] + [{"row_id": 9}]
    df = _bookings(spark, rows)
    assert quality.duplicate_rows(df).first()[0] == 2
    kept = sorted(r["row_id"] for r in cleaning.deduplicate(df).collect())
    assert kept == [3, 9]
    groups = {r["row_id"]: r["copies"] for r in cleaning.repeat_groups(df).collect()}
    assert groups == {3: 3, 9: 1}


def test_only_lines_that_share_a_hash_are_grouped(spark, capsys):
    # A hash passes over missing values, so the first two lines share one.
    df = _bookings(spark, [{"agent": None, "company": 4}, {"agent": 4, "company": None}, {"adr": 1.0}, {"adr": 1.0}, {}])
    kept = cleaning.deduplicate(df)
    assert sorted(r["row_id"] for r in kept.collect()) == [1, 2, 3, 5]
    kept.explain()
    assert "LeftAnti" in capsys.readouterr().out


def test_history_small_case(spark):
    # One key with labels 1, 0, 1 in arrival order, plus a row whose key is NULL.
    rows = [{"row_id": 1, "country": "K", "is_canceled": 1, "arrival_date_day_of_month": 1},
            {"row_id": 2, "country": "K", "is_canceled": 0, "arrival_date_day_of_month": 2},
            {"row_id": 3, "country": "K", "is_canceled": 1, "arrival_date_day_of_month": 3},
            {"row_id": 4, "country": None, "is_canceled": 1, "arrival_date_day_of_month": 4}]
    df = cleaning.normalize_dates(_bookings(spark, rows)).withColumn("total_stays", F.lit(3)) \
        .withColumns(features.cohort_columns())
    got = {r["row_id"]: (r["country_hist_booking_count"], r["country_hist_cancel_rate"])
           for r in features.history(df, ["country"], []).collect()}
    assert got == {1: (0, 0.0), 2: (1, 1.0), 3: (2, 0.5), 4: (0, 0.0)}


def test_history_means_and_ratios(spark):
    rows = [{"row_id": i + 1, "adr": v, "arrival_date_day_of_month": i + 1}
            for i, v in enumerate([0.0, 100.0, 200.0])]
    df = cleaning.normalize_dates(_bookings(spark, rows)).withColumn("total_stays", F.lit(3)) \
        .withColumns(features.cohort_columns())
    hist = features.history(df, [], ["hotel"])
    ratio = features.price_ratio_columns()["price_to_hotel_hist_avg"]
    joined = df.select("row_id", "adr").join(hist, "row_id").withColumn("price_to_hotel_hist_avg", ratio)
    got = {r["row_id"]: (r["hotel_hist_avg_adr"], r["price_to_hotel_hist_avg"]) for r in joined.collect()}
    assert got == {1: (100.0, 0.0), 2: (0.0, 1.0), 3: (50.0, 4.0)}


def test_season_all_equal_is_peak(spark):
    rows = [{"arrival_date_month": m} for m in ["January", "February", "March"]]
    df = cleaning.normalize_dates(_bookings(spark, rows))
    assert {r["season_type"] for r in features.season_table(df).collect()} == {"peak"}


def test_lead_time_bands_differ_between_report_and_feature(spark):
    from staysight.functions.labels import feature_lead_time_group, report_lead_time_group
    df = spark.createDataFrame([(v,) for v in [-1, 7, 8, 181, None]], "lead_time int")
    got = df.select(feature_lead_time_group(F.col("lead_time")).alias("f"),
                    report_lead_time_group(F.col("lead_time")).alias("r")).collect()
    assert [r["f"] for r in got] == [None, "0-7", "8-30", "181+", None]
    assert [r["r"] for r in got] == ["0-7", "0-7", "8-30", "181+", "181+"]


def test_volatility_single_row_is_zero(spark):
    df = cleaning.normalize_dates(_bookings(spark, [{"adr": 80.0}]))
    assert features.price_volatility(df).first()["price_volatility_index"] == 0.0


@pytest.mark.parametrize("odd", [True])
def test_odd_tables_run_through_cleaning(spark, data_root, odd):
    import os
    from staysight.plans.common import cleaned_bookings
    from staysight.plans.quality import quality_report
    odd_dir = os.path.join(data_root, "odd")
    cleaned = cleaned_bookings(spark, odd_dir)
    n = cleaned.count()
    assert n > 0 and cleaned.select("row_id").distinct().count() == n
    checks = {r["check"]: r["value"] for r in quality_report(spark, odd_dir).collect()}
    assert len(checks) == 18 and checks["column_count"] == 33


def test_cleaning_funnel_counts_agree(spark, sf001):
    from staysight.operators import cleaning as C
    from staysight.sources.tables import read_bookings
    raw = read_bookings(spark, sf001)
    result = C.clean(raw)
    got = {r["stage"]: r["row_count"] for r in C.funnel(result, raw).collect()}
    assert got["after_price_filter"] == result.price_kept.count()
    assert got["after_stay_filter"] == result.stay_kept.count()
    assert got["final"] == result.cleaned.count() == got["after_dedup"]
    order = ["raw", "after_fill", "after_price_filter", "after_stay_filter", "after_dedup", "final"]
    assert all(got[a] >= got[b] for a, b in zip(order, order[1:]))
    assert got["removed"] == got["raw"] - got["final"]


def test_more_bookings_are_compared_by_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(cleaning, "COMPARED_ROWS", 2)
    df = spark.createDataFrame([(i, i // 2) for i in range(60)], "row_id long, v int")
    found = cleaning.deduplicate(df, ["v"])
    found.explain()
    assert ", 30)" in capsys.readouterr().out
    assert sorted(r["row_id"] for r in found.collect()) == list(range(0, 60, 2))


def test_bookings_are_shuffled_once_to_find_repeats(spark, tmp_path, capsys):
    _bookings(spark, [{}, {}, {"lead_time": 11}]).write.parquet(f"{tmp_path}/hotel_bookings.parquet")
    raw = read_bookings(spark, str(tmp_path))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        kept = cleaning.deduplicate(cleaning.fill_missing(raw.select(schema.ID_COLUMN, *schema.SOURCE_NAMES)))
        kept.explain()
        assert capsys.readouterr().out.count("ReusedExchange") == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert kept.count() == 2
