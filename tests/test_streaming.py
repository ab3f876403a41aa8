"""Streaming jobs equal their batch result, and a restart neither loses nor repeats input."""

import datetime as dt

import pytest

from staysight import schema
from staysight.streaming import jobs
from staysight.streaming.tables import BATCHES_PER_COPY, read_table, upsert
from tests.test_edge_cases import _bookings


def _drop_id(df):
    return df.drop("row_id")


def test_daily_arrivals_restart(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    first = _bookings(spark, [{"arrival_date_day_of_month": 1, "is_canceled": 1, "adr": 10.0},
                              {"arrival_date_day_of_month": 2, "adr": 20.0}])
    _drop_id(first).coalesce(1).write.mode("append").parquet(src)
    schema_ = _drop_id(first).schema
    stream = lambda: spark.readStream.schema(schema_).option("maxFilesPerTrigger", 1).parquet(src)
    got = {r["arrival_date"]: tuple(r)[1:] for r in jobs.daily_arrivals(stream(), out, ck).collect()}
    assert got == {dt.date(2024, 5, 1): (1, 1, 10.0), dt.date(2024, 5, 2): (1, 0, 20.0)}
    # A later file: an exact repeat of a line seen before, a late line for day 1, a bad date.
    later = _bookings(spark, [{"arrival_date_day_of_month": 1, "is_canceled": 1, "adr": 10.0},
                              {"arrival_date_day_of_month": 1, "adr": 30.0},
                              {"arrival_date_day_of_month": 31, "arrival_date_month": "April"}])
    _drop_id(later).coalesce(1).write.mode("append").parquet(src)
    got = {r["arrival_date"]: tuple(r)[1:] for r in jobs.daily_arrivals(stream(), out, ck).collect()}
    assert got == {dt.date(2024, 5, 1): (2, 1, 20.0), dt.date(2024, 5, 2): (1, 0, 20.0)}
    # Running again with nothing new changes nothing.
    again = {r["arrival_date"]: tuple(r)[1:] for r in jobs.daily_arrivals(stream(), out, ck).collect()}
    assert again == got


def _changes(spark, rows):
    return spark.createDataFrame(
        rows, "change_id long, row_id long, new_status string, status_date string, "
              "changed_by string, note string, recorded_at timestamp")


def test_latest_status_and_counts_stream(spark, tmp_path):
    src = str(tmp_path / "src")
    t = dt.datetime
    a = _changes(spark, [(1, 5, "Canceled", "2024-01-01", "x", None, t(2024, 1, 1, 10)),
                         (2, 5, "Check-Out", "2024-01-02", "x", "", t(2024, 1, 2, 10)),
                         (3, 6, "No-Show", "2024-01-02", "x", None, t(2024, 1, 2, 11))])
    b = _changes(spark, [(2, 5, "Check-Out", "2024-01-02", "x", "", t(2024, 1, 2, 10)),   # re-delivery
                         (4, 5, "Canceled", "2023-12-30", "x", None, t(2023, 12, 31, 9)),  # late, older
                         (5, 6, "Canceled", "2024-01-02", "x", None, t(2024, 1, 2, 11))])  # tie
    a.coalesce(1).write.mode("append").parquet(src)
    b.coalesce(1).write.mode("append").parquet(src)
    stream = lambda: spark.readStream.schema(a.schema).option("maxFilesPerTrigger", 1).parquet(src)
    latest = {r["row_id"]: (r["change_id"], r["change_count"]) for r in
              jobs.latest_status(stream(), str(tmp_path / "o1"), str(tmp_path / "c1")).collect()}
    assert latest == {5: (2, 3), 6: (5, 2)}
    counts = {(r["recorded_day"], r["new_status"]): (r["change_count"], r["booking_count"]) for r in
              jobs.status_counts(stream(), str(tmp_path / "o2"), str(tmp_path / "c2")).collect()}
    assert counts == {(dt.date(2024, 1, 1), "Canceled"): (1, 1), (dt.date(2024, 1, 2), "Check-Out"): (1, 1),
                      (dt.date(2024, 1, 2), "No-Show"): (1, 1), (dt.date(2023, 12, 31), "Canceled"): (1, 1),
                      (dt.date(2024, 1, 2), "Canceled"): (1, 1)}


def test_replayed_batch_replaces_only_its_own_rows(spark, tmp_path):
    table, keys, columns = str(tmp_path / "t"), ["k"], "k long, v string"

    def put(rows, batch_id):
        upsert(spark.createDataFrame(rows, columns), table, keys, batch_id, columns)

    def now():
        return {r["k"]: r["v"] for r in read_table(spark, table, keys, columns).collect()}

    assert now() == {}
    put([(1, "a"), (2, "b")], BATCHES_PER_COPY - 1)
    put([(2, "half")], BATCHES_PER_COPY)  # stopped before its other row was stored
    assert now() == {1: "a", 2: "half"}
    put([(2, "c"), (3, "d")], BATCHES_PER_COPY)
    assert now() == {1: "a", 2: "c", 3: "d"}
    put([(1, "e")], BATCHES_PER_COPY + 1)
    assert now() == {1: "e", 2: "c", 3: "d"}


def test_unreadable_table_is_an_error_not_an_empty_table(spark, tmp_path):
    batch = tmp_path / "t" / "changes" / "batch_id=0"
    batch.mkdir(parents=True)
    (batch / "part-0.parquet").write_text("deliberately corrupted for this test")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_table(spark, str(tmp_path / "t"), ["k"], "k long, v string").collect()
