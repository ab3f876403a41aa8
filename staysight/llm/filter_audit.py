"""Count what text filters remove in every order they could be applied in.

Files stream through in batches. Each document gets a mask of the filters it fails.
Whether it repeats the text of a smaller doc_id can change with any later batch, so
the state keeps the smallest doc_id of every text: when a smaller one arrives, the
earlier document's mask is taken back from the counters and counted anew. Files that
are added later continue from the same state.

The counters, one per part and mask, hold all that the report of 120 orders needs.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator
from math import ceil, factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from staysight.llm.texts import map_texts, stage, whole_text
from staysight.session import read_stored, table_path, work_dir

#: A: few words, B: repetitive, C: many capitals, D: markup signs, E: repeats the text of a smaller doc_id.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SIGNS = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(65, 91))
#: Stands for a missing doc_id, which comes after all others.
NO_ID = (1 << 63) - 1
#: Documents whose texts share one entry of the state, on average, and batches that a first run takes.
TEXTS_PER_ENTRY = 4096
BATCHES = 4
COUNTED = ["part", "mask", "quality", "toxic"]
_MARK = "text binary, doc_id long, part string, mask int, quality int, toxic int, n long"


def failed_filters(text: str) -> int:
    """The filters that a text fails by itself, as bits in the order of FILTERS."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    return ((len(words) < LEAST_WORDS)
            | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
            | (100 * (len(data) - len(data.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * len(text)) << 2
            | (SIGNS.search(data) is not None) << 3)


def _marked(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One narrow row per document: its text's digest, the filters it fails and its labels."""
    def build():
        def compute(texts: list[str]):
            digests = [hashlib.sha256(text.encode("utf-8", "replace")).digest() for text in texts]
            return None, [pa.array(digests, pa.binary()), pa.array(map(failed_filters, texts), pa.int32())]
        return compute

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text("source").alias("part"), "text")
    marks = map_texts(named, ["doc_id", "part"], [("digest", "binary"), ("mask", "int")], build)
    return marks.join(labels, "doc_id", "left").select(
        F.col("digest").alias("text"), F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "part", "mask",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("quality", "toxic")], F.lit(1).cast("long").alias("n"))


def _merge_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up rows of one text that a smaller doc_id beside them has settled already."""
    for rows in batches:
        least = rows.groupby("text")["doc_id"].transform("min")
        rows["doc_id"] = rows["doc_id"].where(rows["doc_id"] == least, NO_ID)
        yield rows.groupby(["text", "doc_id", *COUNTED], as_index=False)["n"].sum()


def _update_least(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters by new rows: theirs, and those of earlier rows that are no longer first."""
    rows = pd.concat([part.drop(columns="entry") for part in parts])
    if state.exists:
        with pa.ipc.open_stream(state.get[0]) as stored:
            rows = pd.concat([stored.read_pandas().assign(known=True), rows.assign(known=False)], ignore_index=True)
    else:
        rows = rows.assign(known=False).reset_index(drop=True)
    first = rows["doc_id"] == rows.groupby("text")["doc_id"].transform("min")
    kept = pa.Table.from_pandas(rows[first].drop(columns="known"), preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, kept.schema) as out:
        out.write_table(kept)
    state.update((sink.getvalue().to_pybytes(),))

    new, overtaken = rows[~rows["known"]], rows[rows["known"] & ~first]
    repeats = pd.concat([new[~first[new.index]], overtaken])
    changes = pd.concat([new[first[new.index]], overtaken.assign(n=-overtaken["n"]),
                         repeats.assign(mask=repeats["mask"] | REPEATED)])
    yield changes.groupby(COUNTED, as_index=False)["n"].sum()


def count_failures(docs: DataFrame, labels: DataFrame, folder: str, entries: int) -> DataFrame:
    """Run a stream of documents to its present end; return n per part, mask, quality and toxic so far.

    ``folder`` keeps the state and the counters between runs, and must be shared by all
    machines. ``entries`` is the number of state entries that texts are dealt to; the
    first run decides it.
    """
    spark = docs.sparkSession
    settings = read_stored(spark, f"{folder}/settings")
    if settings is None:
        settings = spark.createDataFrame([(entries,)], "entries int")
        settings.write.parquet(f"{folder}/settings")
    entries = settings.first()["entries"]
    flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *[F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    marks = _marked(docs, stage(flags.where("quality = 1 or toxic = 1"))).mapInPandas(_merge_copies, _MARK)
    changes = marks.withColumn("entry", F.pmod(F.xxhash64("text"), F.lit(entries))).groupBy("entry") \
        .applyInPandasWithState(_update_least, "part string, mask int, quality int, toxic int, n long", "firsts binary",
                                "update", GroupStateTimeout.NoTimeout)

    def add(batch: DataFrame, number: int) -> None:
        # A batch that is repeated after a stop replaces its own changes.
        batch.groupBy(*COUNTED).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    (changes.writeStream.foreachBatch(add).outputMode("update").trigger(availableNow=True)
     .option("checkpointLocation", f"{folder}/progress").start().awaitTermination())
    stored = read_stored(spark, f"{folder}/changes", "part string, mask int, quality int, toxic int, n long, batch long")
    if stored is None:
        return spark.createDataFrame([], "part string, mask int, quality int, toxic int, n long")
    return stored.groupBy(*COUNTED).agg(F.sum("n").alias("n")).where("n != 0")


def order_report(counters: DataFrame) -> DataFrame:
    """What each filter removes at each step of each of the 120 orders, per part."""
    bits = [1 << i for i in range(len(FILTERS))]
    before = [(sum(others), bit, factorial(n) * factorial(len(bits) - 1 - n)) for bit in bits for n in range(len(bits))
              for others in itertools.combinations([b for b in bits if b != bit], n)]
    cases = F.explode(F.array(*[F.struct(F.lit(s).alias("seen"), F.lit(b).alias("bit"), F.lit(w).alias("orders"))
                                for s, b, w in before])).alias("case")
    reached = F.col("mask").bitwiseAND(F.col("seen")) == 0
    fails = F.col("mask").bitwiseAND(F.col("bit")) != 0

    def total(condition) -> F.Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    results = counters.select("*", cases).select(*COUNTED, "n", "case.*").groupBy("part", "seen", "bit", "orders").agg(
        total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"),
        total(~reached & fails).alias("redundant"), total(F.col("mask") == F.col("bit")).alias("unique_fails"),
        total(reached & fails & (F.col("quality") == 1)).alias("good_lost"),
        total(reached & fails & (F.col("toxic") == 1)).alias("toxic_lost"))
    results = results.withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "bit")))
    steps = [("".join(order), step, sum(1 << FILTERS.index(f) for f in order[:step - 1]), 1 << FILTERS.index(order[step - 1]))
             for order in itertools.permutations(FILTERS) for step in range(1, len(order) + 1)]
    orders = counters.sparkSession.createDataFrame(steps, "filter_order string, step int, seen int, bit int")
    return results.join(F.broadcast(orders), ["seen", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter report over all files of the documents table, by source.

    A missing text or source counts as an empty one. Rows that share both text and
    doc_id don't repeat each other; a row without a doc_id repeats any that has one. Only
    label values of 1 count. An empty table gives an empty report.
    """
    path = table_path(data_dir, "documents")
    table = spark.read.parquet(path)
    files = max(1, ceil(len(table.inputFiles()) / BATCHES))
    # As a pattern, the path may name a single file as well as a folder.
    docs = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files).parquet(f"{path[:-1]}[{path[-1]}]")
    counters = count_failures(docs, spark.read.parquet(table_path(data_dir, "labels")), work_dir(spark, "filter-audit"),
                              ceil(table.count() / TEXTS_PER_ENTRY) or 1)
    return order_report(stage(counters))
