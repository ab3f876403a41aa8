"""Shards that are added one by one, and languages that are rare."""

import random

from pyspark.sql import functions as F

from staysight.llm import language, sharding


def test_an_added_shard_takes_rows_only_into_itself(spark):
    trees = [sharding.cluster_tree(n) for n in range(1, 21)]
    columns = [sharding.shard_of(F.col("key"), t).alias(f"{i}_{kind}") for i, tree in enumerate(trees)
               for kind, t in (("old", tree), ("new", sharding.add_shard(tree)))]
    rows = spark.range(3000).select(F.col("id").cast("string").alias("key")).select(*columns).collect()
    for i in range(20):
        moved = {r[f"{i}_new"] for r in rows if r[f"{i}_old"] != r[f"{i}_new"]}
        assert moved == {i + 1}
        assert 0.4 < sum(r[f"{i}_new"] == i + 1 for r in rows) * (i + 2) / 3000 < 1.7
    twice = sharding.add_shard(sharding.add_shard(trees[7]))
    assert {s for (s,) in spark.range(3000).select(sharding.shard_of(F.col("id").cast("string"), twice)).distinct().collect()} == set(range(10))


def test_a_rare_language_gets_a_profile(spark, monkeypatch):
    """Invented words stand for two languages, one with few documents."""
    monkeypatch.setattr(language, "TRAINING_DOCUMENTS", 5)
    rng = random.Random(1)
    words = {"common": ["rada", "teno", "mila"], "rare": ["ghuz", "xwyk", "zhoq"]}
    rows = [(i, " ".join(rng.choices(words["rare" if i % 100 == 0 else "common"], k=30)), "rare" if i % 100 == 0 else "common")
            for i in range(400)]
    profiles = language.train_profiles(spark.createDataFrame([*rows, (None, "x", "common"), (7, "x", None)], "doc_id long, text string, lang string"))
    assert set(profiles) == {"common", "rare"}
