"""Scalable ranks, quantiles and running totals against brute-force Python."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staysight.operators import ranking


def _values(n=300, seed=7):
    rnd = random.Random(seed)
    vals = [rnd.choice([None, 0, 0, 0, 1, 2, 5, 5, 10, 20, 20, 30]) for _ in range(n)]
    vals += [rnd.randint(-50, 500) for _ in range(n)]
    return vals


def _brute_p(vals):
    xs = [v for v in vals if v is not None]
    n = len(xs)
    out = {}
    for v in set(xs):
        below = sum(1 for x in xs if x < v)
        ties = sum(1 for x in xs if x == v)
        out[v] = (below + (ties + 1) / 2) / n
    return out, n


def test_percentile_score_matches_brute_force(spark):
    vals = _values()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v int")
    got = {r["id"]: (r["s"], r["si"]) for r in
           ranking.percentile_score(ranking.percentile_score(df, "v", "s"), "v", "si", inverted=True)
           .collect()}
    p, n = _brute_p(vals)
    for i, v in enumerate(vals):
        if v is None:
            assert got[i] == (None, None)
            continue
        exp = min(max(int(np.ceil(p[v] * 5)), 1), 5)
        exp_inv = min(max(int(np.ceil(((1 - p[v]) + 1 / n) * 5)), 1), 5)
        assert got[i] == (exp, exp_inv), (v, got[i], exp, exp_inv)


def test_small_cases(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (3, 20), (4, 30)], "id long, v int")
    got = [r["s"] for r in ranking.percentile_score(df, "v", "s").orderBy("id").collect()]
    assert got == [2, 4, 4, 5]
    inv = [r["s"] for r in ranking.percentile_score(df, "v", "s", inverted=True).orderBy("id").collect()]
    assert inv == [5, 4, 4, 2]
    df5 = spark.createDataFrame([(i, i) for i in range(1, 6)], "id long, v int")
    inv5 = [r["s"] for r in ranking.percentile_score(df5, "v", "s", inverted=True).orderBy("id").collect()]
    assert inv5 == [5, 4, 4, 2, 1]


def test_quantiles_match_numpy(spark):
    vals = _values()
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    xs = np.array([v for v in vals if v is not None], dtype=float)
    got = ranking.quantile_values(df, "v", [0, 0.25, 0.5, 0.75, 1])
    assert np.allclose(got, np.quantile(xs, [0, 0.25, 0.5, 0.75, 1]))
    q = spark.createDataFrame([(1,), (2,), (3,), (10,)], "v int")
    assert ranking.quantile_values(q, "v", [0.25, 0.75]) == [1.75, 4.75]


def test_grouped_quantiles(spark):
    rows = [(g, v) for g in ["a", "b", None] for v in range(0, 50, 3 if g == "a" else 7)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r["g"]: r["q"] for r in ranking.exact_quantiles(df, "v", [0.3], ["g"], ["q"]).collect()}
    for g in ["a", "b", None]:
        xs = [v for gg, v in rows if gg == g]
        assert got[g] == pytest.approx(np.quantile(xs, 0.3))


def test_prefix_totals_with_hot_group(spark):
    rnd = random.Random(3)
    # One key holds most rows, as a hot hotel or country would.
    rows = [(i, rnd.choice(["hot"] * 8 + ["x", None]), rnd.randint(0, 20), rnd.randint(0, 1))
            for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k string, d int, y int")
    got = {r["id"]: (r["before_count"], r["before_y"]) for r in
           ranking.prefix_totals(df, ["d", "id"], ["k"], ["y"], num_buckets=6).collect()}
    for i, k, d, y in rows:
        earlier = [(yy) for ii, kk, dd, yy in rows if kk == k and (dd, ii) < (d, i)]
        assert got[i] == (len(earlier), sum(earlier))


def test_row_number_is_dense(spark):
    df = spark.range(0, 500).withColumn("id", F.col("id") * 7 % 503)
    got = ranking.row_number_by(df, ["id"], "n", num_buckets=5).orderBy("id").collect()
    assert [r["n"] for r in got] == list(range(1, 501))


def test_quantiles_interpolate_the_same_way_at_any_size(spark):
    df = spark.createDataFrame([(95.41,), (97.76,)], "adr double")
    low, high = 95.41, 97.76
    assert ranking.quantile_values(df, "adr", [0.75]) == [low + 0.75 * (high - low)]
    assert ranking.quantile_values(df.where("adr < 0"), "adr", [0.25, 0.75]) == [None, None]


def test_scoring_moves_no_rows(spark, capsys):
    df = spark.createDataFrame([(i, i % 7) for i in range(50)], "id long, v int")
    ranking.percentile_score(df, "v", "s").explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan
