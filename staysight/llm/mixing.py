"""Interleave sources so that every stretch of the corpus holds them at target weights.

The documents of a source come in the order of a hash and are cut into blocks. A block that
starts after ``before`` bytes of its source is released when the source's share of the mix
has come to ``before`` bytes, and is due when it has come to the end of the block. Whenever
a block is done, the released one with the earliest deadline follows. Every source then has its
weight's share at any time, to within a block.

No block crosses the end of a stretch of the mix, by which all that was released is done. So the
stretches are scheduled apart from each other, for any number of sources.

When a source runs out, the others go on at their weights relative to each other.
Every document appears exactly once.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm.texts import read_documents, stage, whole_text
from staysight.operators.ranking import prefix_totals

BLOCK_BYTES = 256 << 10
#: Blocks of full size in a stretch of the mix, which one task schedules.
STRETCH_BLOCKS = 256
#: Default targets are proportional to size to this power, which lifts small sources.
FLATTENING = 0.7


def _size(text: Column) -> Column:
    return F.octet_length(text) + F.lit(1)


def _earliest_deadline_first(blocks: pd.DataFrame) -> pd.DataFrame:
    """Add ``__start``, the bytes that come before each block, to the blocks of a stretch.

    ``release`` and ``deadline`` are in bytes of a mix in which no source runs out. Where one
    does, the others' blocks are released as much earlier.
    """
    sources = blocks.groupby("__group").agg(share=("__share", "first"), end=("deadline", "max")).sort_values("end")
    begin, ends = blocks["release"].min(), sources["end"].to_numpy()
    running = sources["share"].to_numpy()[::-1].cumsum()[::-1]
    given = (running * np.diff(ends, prepend=begin)).cumsum()
    released = np.interp(blocks["release"], [begin, *ends], [0.0, *given])
    size, starts = blocks["size"].to_numpy(), np.zeros(len(blocks), np.int64)
    coming = sorted(zip(released, blocks["deadline"], blocks["__group"], range(len(blocks))), reverse=True)
    ready, done = [], 0
    while coming or ready:
        while coming and (not ready or coming[-1][0] <= done):
            heapq.heappush(ready, coming.pop()[1:])
        *_, block = heapq.heappop(ready)
        starts[block] = done
        done += size[block]
    return blocks[["__group", "__block", "__first"]].assign(__start=starts, __whole=done)


def _source_weights(docs: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """(__group, __bytes, __longest, __weight) of every source."""
    size = _size(whole_text())
    sizes = docs.groupBy("__group").agg(F.sum(size).alias("__bytes"), F.max(size).alias("__longest"))
    if not weights:
        return sizes.withColumn("__weight", F.pow("__bytes", F.lit(FLATTENING)))
    given = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "__group string, __given double")
    mean = sum(weights.values()) / len(weights)
    return sizes.join(given, "__group", "left").select(*sizes.columns, F.coalesce("__given", F.lit(mean)).alias("__weight"))


def _blocks(places: DataFrame, block_bytes: int) -> DataFrame:
    """Add to every document its source's ``__share`` of the mix, its ``__stretch`` and its ``__block``.

    A block has at most ``block_bytes``, unless it holds a document of over half of that.
    Sources with weight 0 have no stretch.
    """
    length = float(STRETCH_BLOCKS * block_bytes)
    cut = F.greatest(F.lit(block_bytes) - F.col("__longest"), F.lit(max(block_bytes / 2, 1.0)))
    in_stretch = F.col("__share") * length
    stretch = F.when(F.col("__share") > 0, F.floor(F.col("before_size") / in_stretch))
    earlier = F.coalesce(F.col("__stretch"), F.lit(0))
    within = F.greatest(F.col("before_size") - earlier * in_stretch, F.lit(0.0))
    return places.withColumn("__stretch", stretch).withColumn(
        "__block", (earlier * F.ceil(in_stretch / cut) + F.floor(within / cut)).cast("long"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add __group, __block and __turn to every row; reading by turn gives the mixed corpus.

    ``weights`` maps sources to target weights; sources without one get the
    mean weight, and those with weight 0 come after all others. By default weights
    follow from the sources' sizes. Rows without a source count as one more source,
    the empty string. A source's blocks are stretches of about ``block_bytes``, less at the end of
    a stretch of the mix. The order within a source is drawn from doc_id and text, so equal rows stay together.
    """
    grouped = docs.withColumns({"__group": F.coalesce(F.col("source").cast("string"), F.lit("")),
                                "__drawn": F.xxhash64("doc_id", whole_text())})
    sources = stage(_source_weights(grouped, weights))
    total = sources.agg(F.sum("__weight")).first()[0] or 1.0
    shares = sources.select("__group", "__longest", (F.col("__weight") / total).alias("__share"))
    sizes = grouped.groupBy("__group", "__drawn").agg(F.sum(_size(whole_text())).alias("size"))
    places = stage(_blocks(prefix_totals(sizes, ["__drawn"], ["__group"], sums=["size"]).join(shares, "__group"), block_bytes)
                   .select("__group", "__drawn", "before_size", "size", "__share", "__stretch", "__block"))
    first = F.min("before_size")
    blocks = places.where("__stretch is not null").groupBy("__stretch", "__group", "__block", "__share").agg(
        F.sum("size").alias("size"), first.alias("__first"), (first / F.col("__share")).alias("release"),
        ((first + F.sum("size")) / F.col("__share")).alias("deadline"))
    scheduled = stage(blocks.groupBy("__stretch").applyInPandas(
        _earliest_deadline_first, "__group string, __block long, __first long, __start long, __whole long"))
    # Stretches follow each other; within one, a document's turn is its place in bytes.
    turn = F.col("__stretch") + (F.col("__start") + F.col("before_size") - F.col("__first")) / F.col("__whole")
    turns = places.join(scheduled, ["__group", "__block"], "left").select(
        "__group", "__drawn", "__block", F.coalesce(turn, F.lit(float("inf"))).alias("__turn"))
    return grouped.join(turns, ["__group", "__drawn"]).select(*docs.columns, "__group", "__block", "__turn")


def in_turn(mixed: DataFrame, keep_turn: bool = False) -> DataFrame:
    """The rows in mixed order.

    Of the columns that ``mix_sources`` added only __turn stays, if asked for: later
    steps need it, since reading a stored table does not keep its order.
    """
    order = ["__turn", F.xxhash64(F.lit(1), "doc_id")]
    added = ["__group", "__block", *([] if keep_turn else ["__turn"])]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).drop(*added)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The turn at which every document comes in the mixed corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", "source", _size(whole_text()).cast("long").alias("size"), F.col("__group").alias("source_group"),
        F.col("__block").alias("block"), F.col("__turn").alias("turn"))
