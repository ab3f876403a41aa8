import datetime
import random

import pytest
from pyspark.sql import functions as F

from staysight.operators.features import history
from staysight.plans import features as FP
from staysight.plans.oracle import reference_sql
from tests.helpers import assert_same, duck

WITH_SQL = ["historical_rates", "historical_means", "lead_time_scores", "occupancy_proxy",
            "price_volatility", "season_features"]


@pytest.mark.parametrize("name", WITH_SQL)
def test_feature_matches_sql(spark, sf001, name):
    assert_same(getattr(FP, name)(spark, sf001), duck(sf001, reference_sql(name)), tol=1e-9)


def test_feature_table_keeps_rows_and_adds_51(spark, sf0001):
    from staysight.operators.features import FEATURE_COLUMNS
    from staysight.plans.common import cleaned_bookings
    cleaned = cleaned_bookings(spark, sf0001)
    table = FP.feature_table(cleaned)
    assert table.count() == cleaned.count()
    assert table.columns == cleaned.columns + FEATURE_COLUMNS
    assert table.select("row_id").distinct().count() == cleaned.count()


def test_history_with_ties_missing_keys_and_a_hot_key(spark):
    rnd = random.Random(3)
    day = datetime.date(2024, 1, 1)
    rows = []
    for i in range(400):
        arrival = day + datetime.timedelta(days=rnd.choice([0, 0, 0, 1, 2, 9]))
        ended = rnd.choice([None, arrival, arrival + datetime.timedelta(days=1)])
        rows.append((i, arrival, ended, rnd.choice(["a", "a", "b"]), rnd.choice(["P", "P", "P", "Q", None]),
                     rnd.choice([0, 7, i]), "hot", rnd.choice([None, "x", "y"]), rnd.randint(0, 1), rnd.choice([None, 50.0, 80.5])))
    df = spark.createDataFrame(rows, "row_id long, arrival_date date, reservation_status_date date, customer_group_key string,"
                                     " country string, agent int, hotel string, city string, is_canceled int, adr double")
    keys = {"customer_group": 3, "country": 4, "agent": 5, "hotel": 6, "city": 7}
    ordered = sorted(rows, key=lambda r: (r[1], r[2] is None, r[2] or day, r[0]))
    prices = [r[9] for r in rows if r[9] is not None]
    for stretches in (1, 7):
        got = {r["row_id"]: r for r in history(df, list(keys), list(keys), num_buckets=stretches).collect()}
        assert len(got) == len(rows)
        for place, row in enumerate(ordered):
            for name, at in keys.items():
                earlier = [r for r in ordered[:place] if row[at] is not None and r[at] == row[at]]
                paid = [r[9] for r in earlier if r[9] is not None] or prices
                mine = got[row[0]]
                assert mine[f"{name}_hist_booking_count"] == len(earlier)
                assert mine[f"{name}_hist_cancel_rate"] == pytest.approx(sum(r[8] for r in earlier) / max(len(earlier), 1))
                assert mine[f"{name}_hist_avg_adr"] == pytest.approx(sum(paid) / len(paid))


def test_every_stretch_of_the_history_has_a_task_of_its_own(spark):
    day = datetime.date(2020, 1, 1)
    rows = [(i, day + datetime.timedelta(i), day, "group", i % 2, 50.0) for i in range(400)]
    df = spark.createDataFrame(rows, "row_id long, arrival_date date, reservation_status_date date, "
                                     "customer_group_key string, is_canceled int, adr double")
    found = history(df, ["customer_group"], [], num_buckets=8)
    assert found.groupBy(F.spark_partition_id()).count().count() == 8
