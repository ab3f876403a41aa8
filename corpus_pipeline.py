"""Turn raw documents into packed training sequences.

Low-quality documents go first, then exact copies and near copies; what remains is
interleaved by source and packed into token sequences. Each stage reads what the
one before it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm import exact_dedup, mixing, packing, quality, simhash
from staysight.llm.texts import ROW_ADDRESS, read_documents, stage, with_row_address, without_rows
from staysight.session import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones among them, does not reject."""
    field = quality.train_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    scored = quality.score_quality(docs, field, docs.columns, "__score")
    return scored.where(F.col("__score") >= quality.GOOD_SCORE).drop("__score")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of exact copies: the longest, then the one with the smallest doc_id."""
    addressed = with_row_address(docs)
    copies = exact_dedup.mark_copies(addressed, ROW_ADDRESS)
    return without_rows(addressed, stage(copies.where("not kept").select(*ROW_ADDRESS)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id."""
    addressed = with_row_address(docs)
    rows = stage(simhash.near_copies(addressed, ROW_ADDRESS).select("root", "doc_id", *ROW_ADDRESS))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", *ROW_ADDRESS)
    stays = rows.groupBy("root").agg(F.min(order).alias("stays"), F.count("*").alias("members")).where("members > 1")
    others = rows.join(stays, "root").where(order != F.col("stays"))
    return without_rows(addressed, stage(others.select(*ROW_ADDRESS)))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their turn in an order that interleaves their sources at target weights."""
    return mixing.in_turn(mixing.mix_sources(docs), keep_turn=True)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences, which follow the mixed order."""
    return packing.pack_documents(docs, order="__turn")


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each result but the last is stored first."""
    docs = read_documents(spark, data_dir)
    for _, function in STAGES[:-1]:
        docs = stage(function(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
