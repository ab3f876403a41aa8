"""Identify the language of a text by the ranks of its most frequent letter groups.

Each language has a profile: its most frequent groups of one to three letters, in
order. A text gets the language whose profile its own order fits best, by the sum
over its groups of how far out of place each one is.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysight.llm.texts import map_texts, read_documents, stage

#: Groups in a profile; a group outside a profile is this far out of place.
PROFILE_SIZE = 300
#: Documents of each language that its profile is counted on.
TRAINING_DOCUMENTS = 10_000
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_groups(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(group, count) of all runs of one to three characters within words.

    A word's edges count as a blank in longer groups. Groups are numbers of up to
    three 21-bit characters.
    """
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    codes[~_letters()[codes]] = 32
    codes = codes[(codes != 32) | np.concatenate(([True], codes[:-1] != 32))]
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    return np.unique(np.concatenate([codes[codes != 32], pairs, triples[codes[1:-1] != 32]]), return_counts=True)


def most_frequent(groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The PROFILE_SIZE most frequent groups in order; equal counts go by the group itself."""
    return groups[np.lexsort((groups, -counts))[:PROFILE_SIZE]]


def train_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """A profile per value of ``lang``, from about TRAINING_DOCUMENTS documents of each, or all if fewer."""
    labelled = docs.where("lang is not null and doc_id is not null")
    sizes = stage(labelled.groupBy("lang").agg(F.count("*").alias("__documents")))
    # A document is drawn if its hash lies in the share that its language needs.
    drawn = F.pmod(F.xxhash64(F.lit(42), "doc_id"), F.lit(1 << 20)) * F.col("__documents") < F.lit(TRAINING_DOCUMENTS << 20)
    sample = labelled.join(sizes, "lang").where(drawn)

    def build():
        def count(texts: list[str]):
            found = [letter_groups(t) for t in texts]
            rows = np.repeat(np.arange(len(texts)), [len(g) for g, _ in found])
            return rows, [pa.array(np.concatenate(part)) for part in zip(*found)]
        return count

    counted = map_texts(sample, ["lang"], [("group", "long"), ("times", "long")], build)
    totals = counted.groupBy("lang", "group").agg(F.sum("times").alias("times"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "group"))
    top = totals.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["lang"], []).append(row["group"])
    return {lang: np.array(groups) for lang, groups in profiles.items()}


def identify(text: str, profiles: list[tuple[str, np.ndarray, np.ndarray]]) -> tuple[str, float]:
    """The best language and how close it is: 1 if all groups are in place, 0 if none is known.

    ``profiles`` has (language, groups in ascending order, their places).
    """
    ranked = most_frequent(*letter_groups(text))
    if not profiles or not (ranked != (32 << 21 | 32)).any():
        return UNKNOWN, 0.0
    places, best = np.arange(len(ranked)), (UNKNOWN, -1.0)
    for lang, groups, ranks in profiles:
        at = np.minimum(np.searchsorted(groups, ranked), len(groups) - 1)
        away = np.where(groups[at] == ranked, np.abs(ranks[at] - places), PROFILE_SIZE)
        closeness = 1 - away.mean() / PROFILE_SIZE
        if closeness > best[1]:
            best = lang, float(closeness)
    return best


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], keep: list[str]) -> DataFrame:
    """Add lang_pred and score to the ``keep`` columns; a text without letters gets ``und`` and 0."""
    ordered = [(lang, np.sort(groups), np.argsort(groups, kind="stable")) for lang, groups in sorted(profiles.items())]

    def build():
        def compute(texts: list[str]):
            found = [identify(t, ordered) for t in texts]
            return None, [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        return compute
    return map_texts(docs, keep, [("lang_pred", "string"), ("score", "double")], build)


def held_out():
    """Whether a document is kept from training: one in four, by the checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The identified language of every document."""
    docs = read_documents(spark, data_dir)
    profiles = train_profiles(docs.where(~held_out()))
    return identify_languages(docs, profiles, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
