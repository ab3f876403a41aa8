"""Model preparation: split sizes, encodings, scaling, names, AUC and information."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staysight.functions.labels import sanitized_name
from staysight.operators import modeling as M
from staysight.plans.modeling import Preparation


def test_split_sizes_and_quotas():
    assert M.split_sizes(110_628) == (77_439, 22_126, 11_063)
    assert M.largest_remainder(10, {0: 5, 1: 5}) == {0: 5, 1: 5}
    assert M.largest_remainder(3, {0: 1, 1: 1}) == {0: 2, 1: 1}
    assert sum(M.largest_remainder(11_063, {0: 69_608, 1: 41_020}).values()) == 11_063


def test_stratified_split_is_exact_and_stable(spark):
    rows = [(i, 1 if i % 3 == 0 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "row_id long, is_canceled int")
    split = M.stratified_split(df)
    got = {r["dataset_split"]: r["n"] for r in split.groupBy("dataset_split").agg(F.count("*").alias("n")).collect()}
    assert got == {"train": 700, "validation": 200, "test": 100}
    by_label = {(r["dataset_split"], r["is_canceled"]): r["n"] for r in
                split.groupBy("dataset_split", "is_canceled").agg(F.count("*").alias("n")).collect()}
    assert by_label[("test", 1)] == round(100 * 333 / 1000)
    again = {r["row_id"]: r["dataset_split"] for r in M.stratified_split(df.repartition(7)).collect()}
    assert again == {r["row_id"]: r["dataset_split"] for r in split.collect()}
    first_test = sorted((r["row_id"] for r in split.where("dataset_split = 'test' and is_canceled = 0").collect()))
    import hashlib
    zeros = sorted((i for i, y in rows if y == 0), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert first_test == sorted(zeros[:len(first_test)])


def test_target_encoding_small_case(spark):
    split = spark.createDataFrame(
        [(1, "a", 1, "train"), (2, "a", 1, "train"), (3, "a", 0, "train"), (4, "b", 0, "train"),
         (5, "z", 1, "test")], "row_id long, country string, is_canceled int, dataset_split string")
    fit = M.target_encoding_fit(split, ["country"])
    got = {r["value"]: r["encoded"] for r in fit.collect()}
    assert got == pytest.approx({"a": 12 / 23, "b": 10 / 21})
    applied = {r["row_id"]: r["country_target_encoded"] for r in
               M.target_encoding_apply(split, fit, M.training_mean(split), ["country"]).collect()}
    assert applied[5] == 0.5 and applied[4] == pytest.approx(10 / 21)


def test_scaling_and_variance(spark):
    split = spark.createDataFrame([(i, float(v), 7.0, "train") for i, v in enumerate([1, 2, 3])],
                                  "row_id long, x double, k double, dataset_split string") \
        .withColumn("is_canceled", F.lit(0))
    moments = {r["column_name"]: (r["mean"], r["divisor"]) for r in M.standard_scale_fit(split, ["x", "k"]).collect()}
    assert moments["k"] == (7.0, 1.0)
    scaled = split.select(*[v.alias(n) for n, v in M.scaled_columns(
        [("x", *moments["x"]), ("k", *moments["k"])]).items()], "is_canceled", "dataset_split")
    xs = sorted(r["x_scaled"] for r in scaled.collect())
    assert xs == pytest.approx([-1.2247449, 0.0, 1.2247449])
    kept = {r["feature_name"]: r["kept_by_variance_threshold"] for r in
            M.variance_filter(scaled, ["x_scaled", "k_scaled"]).collect()}
    assert kept == {"x_scaled": True, "k_scaled": False}


def test_names_are_sanitised_and_collisions_fail(spark):
    names = {"distribution_channel_TA/TO": "distribution_channel_TA_TO", "lead_time_group_181+": "lead_time_group_181",
             "_城市 – x_": "城市_x"}
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r["name"]: r["clean"] for r in frame.select("name", sanitized_name(F.col("name")).alias("clean")).collect()} == names
    split = spark.createDataFrame([(1, "TA/TO", "train"), (2, "TA TO", "train")],
                                  "row_id long, distribution_channel string, dataset_split string")
    with pytest.raises(M.NameCollision):
        M.one_hot_vocabulary(split, ["distribution_channel"])


def test_one_hot_vocabulary_is_whole_but_matrices_refuse_too_many_columns(spark):
    split = spark.range(6000).selectExpr("id as row_id", "concat('m', id) as meal", "'train' as dataset_split")
    vocabulary = M.one_hot_vocabulary(split, ["meal"])
    assert {tuple(r) for r in vocabulary.collect()} == {("meal", f"m{i}", f"meal_m{i}") for i in range(6000)}
    with pytest.raises(M.TooManyValues):
        M.indicators(vocabulary)
    assert M.indicators(vocabulary.where("value = 'm7'")) == [("meal", "m7", "meal_m7")]


def test_matrix_statistics_equal_direct_aggregates(spark):
    rnd = random.Random(3)
    rows = [(rnd.random() < 0.3, rnd.gauss(5, 2), float(i % 2), 4.25) for i in range(101)]
    df = spark.createDataFrame(rows, "y boolean, a double, b double, c double") \
        .select(F.col("y").cast("int").alias("is_canceled"), "a", "b", "c").repartition(5)
    got = {r["feature_name"]: r for r in M.matrix_statistics(df, ["a", "b", "c"]).collect()}
    for c in "abc":
        want = df.agg(F.var_pop(c), F.min(c), F.max(c), F.covar_pop(c, "is_canceled"), F.stddev_pop(c),
                      F.stddev_pop("is_canceled")).first()
        assert tuple(got[c])[1:] == pytest.approx(tuple(want), abs=1e-12)
    assert got["c"]["variance"] == 0 and M.matrix_statistics(df.limit(0), ["a"]).count() == 0


def test_binned_information_equals_plain_counting(spark):
    rnd = random.Random(8)
    rows = [(rnd.randint(0, 1), rnd.choice([None, 0.0, -0.0, 1.5, rnd.gauss(0, 1)]), rnd.choice(["x", "y", "", None]), rnd.randint(1, 40), 3)
            for _ in range(300)]
    df = spark.createDataFrame(rows, "is_canceled int, number double, text string, agent int, same int").repartition(4)

    def bins(values, exact):
        known = [round(v, 6) for v in values if v is not None and not exact]
        below = {v: (sum(w < v for w in known), known.count(v)) for v in set(known)}
        return [v if v is None or exact else -(-20 * (2 * below[round(v, 6)][0] + below[round(v, 6)][1] + 1) // (2 * len(known)))
                for v in values]

    got = {r["column_name"]: r for r in M.binned_information(df, ["number", "text", "agent", "same"], exact=["agent"]).collect()}
    for i, column in enumerate(["number", "text", "agent", "same"], 1):
        of = bins([r[i] for r in rows], column in ("text", "agent"))
        both = [(b, r[0]) for b, r in zip(of, rows)]
        want = sum(both.count(p) / 300 * math.log(both.count(p) * 300 / of.count(p[0]) / sum(r[0] == p[1] for r in rows)) for p in set(both))
        assert got[column]["bins"] == len(set(of)) and got[column]["information"] == pytest.approx(want, abs=1e-12)
        assert got[column]["chance_level"] == pytest.approx((len(set(of)) - 1) / 600)


def test_calibration_has_every_band(spark):
    df = spark.createDataFrame([("train", 0.05, 0), ("train", 0.1, 1), ("train", 0.3, 0), ("test", 1.0, 1), ("test", 0.95, 0)],
                               "dataset_split string, p double, is_canceled int")
    got = {(r["dataset_split"], r["band"]): tuple(r)[2:] for r in M.calibration(df, "p").collect()}
    assert len(got) == 30 and got["train", 1] == (1, 0.05, 0.0) and got["train", 2] == (1, 0.1, 1.0)
    assert got["train", 4] == (1, 0.3, 0.0) and got["validation", 5] == (0, None, None)
    assert got["test", 10] == (2, pytest.approx(0.975), 0.5)


def test_auc_small_case(spark):
    df = spark.createDataFrame([(0, 0.1, "s"), (0, 0.5, "s"), (1, 0.5, "s"), (1, 0.9, "s"), (1, 0.2, "t")],
                               "is_canceled int, score double, dataset_split string")
    got = {r["dataset_split"]: r["auc"] for r in M.auc_by_split(df, "score").collect()}
    assert got["s"] == 0.875 and got["t"] is None


def test_mutual_information_ranks_signal_first(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        y = i % 2
        rows.append((i, y, y + rnd.gauss(0, 0.3), rnd.gauss(0, 1)))
    df = spark.createDataFrame(rows, "row_id long, is_canceled int, signal double, noise double")
    got = {r["feature_name"]: r["mutual_information"] for r in M.mutual_information(df, ["signal", "noise"]).collect()}
    assert got["signal"] > 0.3 and got["noise"] < 0.05
    assert got["signal"] <= math.log(2) + 0.05


def test_bounded_sample_takes_first_in_seeded_order(spark):
    import hashlib
    split = spark.createDataFrame([(i, "train" if i % 4 else "test") for i in range(200)],
                                  "row_id long, dataset_split string")
    got = sorted(r["row_id"] for r in M.bounded_sample(split, rows=25).collect())
    train = [i for i in range(200) if i % 4]
    want = sorted(sorted(train, key=lambda i: (hashlib.md5(f"sample:42:{i}".encode()).hexdigest(), i))[:25])
    assert got == want


def test_bounded_sample_counts_repeated_ids_and_does_not_shuffle(spark, capsys):
    split = spark.createDataFrame([(i // 2 if i < 90 else None, "train") for i in range(100)], "row_id long, dataset_split string")
    sample = M.bounded_sample(split, rows=95)
    sample.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert Counter(r["row_id"] for r in sample.collect()) == {None: 5} | {i: 2 for i in range(45)}
    assert M.bounded_sample(split, rows=33).count() == 33 and M.bounded_sample(split, rows=500).count() == 100


def test_split_does_not_shuffle_the_table(spark, capsys):
    df = spark.createDataFrame([(i, i % 2, "x") for i in range(100)], "row_id long, is_canceled int, note string")
    M.stratified_split(df).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_split_counts_rows_without_an_id_as_training_rows(spark):
    df = spark.createDataFrame([(i if i < 90 else None, 0) for i in range(100)], "row_id long, is_canceled int")
    rows = M.stratified_split(df).collect()
    assert sorted(Counter(r["dataset_split"] for r in rows).items()) == [("test", 10), ("train", 70), ("validation", 20)]
    assert {r["dataset_split"] for r in rows if r["row_id"] is None} == {"train"}


def test_correlation_matrix_has_no_aggregate_per_pair(spark, monkeypatch):
    df = spark.createDataFrame([(float(i), float(-i), float(i % 3), 5.0) for i in range(12)], "a double, b double, c double, d double")
    monkeypatch.delattr(type(df), "agg")
    found = {(r["feature_a"], r["feature_b"]): r["correlation"] for r in M.correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    assert found["a", "b"] == pytest.approx(-1) and found["a", "d"] == 0 and found["d", "d"] == 1
    assert found["a", "c"] == found["c", "a"] == pytest.approx(df.corr("a", "c"))


def test_matrix_is_not_shuffled_to_meet_its_sample(spark, capsys):
    p = Preparation(None, None, None)
    p.matrix = spark.range(100).select(F.col("id").alias("row_id"), F.lit(1.0).alias("x"))
    p.sample = spark.range(5).withColumnRenamed("id", "row_id")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p.sampled_matrix.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert sorted(r["row_id"] for r in p.sampled_matrix.collect()) == [0, 1, 2, 3, 4]
