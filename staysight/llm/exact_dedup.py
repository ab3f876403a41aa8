"""Find exact copies of documents, ignoring white space.

Texts are grouped by a 128-bit hash of their text without white space. The bytes
of every group are then compared: distinct pairs of hash and text are counted,
which first merges copies inside each task, so a text with millions of copies is
sent once per task. Should two texts ever share a hash, a second, 256-bit hash
splits their groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm.texts import read_documents, stage, whole_text

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE, "")


def hash128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _collided(bodies: DataFrame) -> DataFrame:
    """Hashes that stand for more than one text."""
    return bodies.distinct().groupBy("hash").agg(F.count("*").alias("texts")).where("texts > 1").select("hash")


def mark_copies(docs: DataFrame, carry: list[str] = (),
                content_hash: Callable[[Column], Column] = hash128) -> DataFrame:
    """Give every document its group of copies and the one that stays.

    The longest original text (in characters) stays, then the smallest doc_id.
    Returns doc_id, keep_id, group_size, kept, text_sha256 (of the text without
    white space) and the ``carry`` columns. Empty and missing texts form one group. Of rows equally
    long, one without a doc_id stays only where no other does; of rows that repeat
    the winner's doc_id and length, one is kept.
    """
    text = whole_text()
    body = without_white_space(text)
    bodies = docs.select(body.alias("body")).select(content_hash(F.col("body")).alias("hash"), "body")
    collided = stage(_collided(bodies))
    rows = docs.select("doc_id", *carry, F.length(text).alias("chars"), body.alias("body")).select(
        "doc_id", *carry, "chars", content_hash(F.col("body")).alias("hash"), F.sha2("body", 256).alias("text_sha256"))
    rows = stage(rows.withColumn("row", F.monotonically_increasing_id()))
    key = ["hash"]
    if not collided.isEmpty():
        # Within a shared 128-bit hash, the second hash tells the different texts apart.
        key = ["hash", "text_sha256"]
    order = F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    # Stored first, so that the join reads two plain tables and a huge group can be split.
    groups = stage(rows.groupBy(*key).agg(F.min(order).alias("first"), F.count("*").alias("group_size")))
    return (rows.join(groups, key)
            .select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256", *carry))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of exact copies."""
    return mark_copies(read_documents(spark, data_dir))
