"""Show how the word use of each source departs from the rest of its language.

Every language keeps the terms that occur in enough of its documents. The kept terms
are numbered in order and stored as minimal acyclic transducers, in stretches of a
bounded size. All texts then stream through the transducers, which count the terms of
every source by number. Shares are compared on blocks of neighbouring numbers, so no
task ever holds a whole vocabulary, and ties go to the smaller number, which is the
earlier term.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysight.llm.texts import read_documents, stage, text_slices, whole_text
from staysight.llm.transducer import LOWER, Transducer, build_transducer, find_words
from staysight.operators.ranking import prefix_totals

#: Documents of a language that must hold a term for it to be kept.
LEAST_DOCUMENTS = 3
#: Ranks of single terms that are reported per source.
TOP_TERMS = 200
#: Shares are whole numbers of billionths, at least 1.
SHARE_UNIT = 1_000_000_000
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Bytes of terms in one transducer, and of stored transducers that tasks hold at a time.
TRANSDUCER_TERM_BYTES = 1 << 20
HELD_BYTES = 32 << 20
#: Text that a task reads, in bytes, before it passes on the terms it has counted.
COUNTED_BYTES = 64 << 20
#: Term counts that a task gathers before it passes them on.
GATHERED_COUNTS = 1 << 21
#: Neighbouring terms whose shares are compared together.
BLOCK_TERMS = 4096


def _plain_documents(docs: DataFrame) -> DataFrame:
    return docs.select(*[whole_text(c).alias(c) for c in ("lang", "source", "text")])


def document_frequencies(docs: DataFrame) -> DataFrame:
    """(lang, term, documents) for every term of the documents' languages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict[str, Counter] = {}
        read = 0

        def pass_on() -> Iterator[pa.RecordBatch]:
            for lang, terms in counted.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms)), pa.array(terms.keys(), pa.binary()).cast(pa.string()),
                     pa.array(terms.values(), pa.int64())], names=["lang", "term", "documents"])
            counted.clear()

        for batch in batches:
            for part in text_slices(batch, 1):
                for lang, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist()):
                    counted.setdefault(lang, Counter()).update(set(TERM.findall(text.lower())))
                    read += len(text)
                if read > COUNTED_BYTES:
                    yield from pass_on()
                    read = 0
        yield from pass_on()

    partial = docs.select("lang", "text").mapInArrow(run, "lang string, term string, documents long")
    return partial.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))


def number_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term, number) of the kept terms, numbered from 0 in UTF-8 order within their language.

    ``before_size`` has the bytes of the terms before.
    """
    kept = document_frequencies(docs).where(F.col("documents") >= least)
    sized = kept.select("lang", "term", F.octet_length("term").cast("long").alias("size"))
    return stage(prefix_totals(sized, ["term"], ["lang"], sums=["size"]).withColumnRenamed("before_count", "number"))


def store_transducers(terms: DataFrame, term_bytes: int = TRANSDUCER_TERM_BYTES) -> DataFrame:
    """One row per stretch of a language's terms: its first number, first and last term, and transducer."""
    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("number")
        sorted_terms = [term.encode() for term in group["term"]]
        return pd.DataFrame([(group["lang"].iloc[0], group["number"].iloc[0], sorted_terms[0], sorted_terms[-1],
                              *build_transducer(sorted_terms))])

    return stage(terms.withColumn("stretch", F.floor(F.col("before_size") / term_bytes)).groupBy("lang", "stretch")
                 .applyInPandas(build, "lang string, number long, low binary, high binary, final binary, "
                                       "degree binary, label binary, target binary, below binary"))


def _held_together(stored: DataFrame, held_bytes: int) -> Iterator[list[tuple]]:
    """The stored transducers in lists of a bounded size."""
    held, size = [], 0
    for row in stored.toLocalIterator():
        held.append(tuple(row))
        size += sum(len(part) for part in row[2:])
        if size >= held_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held


def _leading_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first eight bytes of each word as a number, which orders words as far as they reach."""
    key = np.zeros(len(starts), np.uint64)
    for i in range(8):
        byte = data[np.minimum(starts + i, len(data) - 1)]
        key = key << np.uint64(8) | np.where(i < lengths, byte, 0).astype(np.uint64)
    return key


def _count_terms(docs: DataFrame, held: list[tuple]) -> DataFrame:
    """Partial (lang, source, number, n) counts of the terms that the ``held`` transducers know."""
    shared = docs.sparkSession.sparkContext.broadcast(held)
    names = ["lang", "source", "number", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machines: dict[str, list] = {}
        for lang, number, low, high, *parts in shared.value:
            low, high = (int.from_bytes(term[:8].ljust(8, b"\0"), "big") for term in (low, high))
            machines.setdefault(lang, []).append((number, np.uint64(low), np.uint64(high), Transducer.load(*parts)))
        groups: dict[tuple, int] = {}
        keys, counts, gathered = [], [], 0

        def merge() -> tuple[np.ndarray, np.ndarray]:
            merged, place = np.unique(np.concatenate(keys), return_inverse=True)
            return merged, np.bincount(place, np.concatenate(counts)).astype(np.int64)

        def pass_on(merged: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            group = pa.array(merged >> 40)
            langs, sources = (pa.array([g[i] for g in groups], pa.string()) for i in (0, 1))
            return pa.RecordBatch.from_arrays(
                [langs.take(group), sources.take(group), pa.array(merged & (1 << 40) - 1), pa.array(n)], names=names)

        for batch in batches:
            for part in text_slices(batch, 2):
                data = LOWER[np.frombuffer(b"".join(part.column(2).cast(pa.binary()).to_pylist()), np.uint8)]
                ends = np.cumsum(pc.binary_length(part.column(2)).to_numpy())
                starts, lengths = find_words(data, ends)
                owner = np.searchsorted(ends, starts, side="right")
                pairs = list(zip(part.column(0).to_pylist(), part.column(1).to_pylist()))
                group = np.array([groups.setdefault(pair, len(groups)) for pair in pairs])
                for lang in {pair[0] for pair in pairs} & machines.keys():
                    of_lang = np.array([pair[0] == lang for pair in pairs])[owner]
                    own, start, length = owner[of_lang], starts[of_lang], lengths[of_lang]
                    lead = _leading_bytes(data, start, length)
                    for number, low, high, machine in machines[lang]:
                        near = (lead >= low) & (lead <= high)
                        place = machine.places(data, start[near], length[near])
                        key, n = np.unique((group[own[near]] << 40 | place + number)[place >= 0], return_counts=True)
                        keys.append(key)
                        counts.append(n)
                        gathered += len(key)
                if gathered > GATHERED_COUNTS:
                    merged, n = merge()
                    if len(merged) > GATHERED_COUNTS // 2:
                        yield pass_on(merged, n)
                        merged, n = merged[:0], n[:0]
                        groups = {}
                    keys, counts, gathered = [merged], [n], len(merged)
        if gathered:
            yield pass_on(*merge())

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, number long, n long")


def count_terms(docs: DataFrame, stored: DataFrame, held_bytes: int = HELD_BYTES) -> DataFrame:
    """Occurrences (lang, source, number, n) of every kept term, by streaming all texts through the transducers.

    Tasks hold a bounded part of the transducers, so a vocabulary beyond that size
    takes further passes over the texts.
    """
    passes = [stage(_count_terms(docs, held)) for held in _held_together(stored, held_bytes)]
    if not passes:
        return docs.sparkSession.createDataFrame([], "lang string, source string, number long, n long")
    counts = passes[0]
    for further in passes[1:]:
        counts = counts.union(further)
    return stage(counts.groupBy("lang", "source", "number").agg(F.sum("n").alias("n")))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(SHARE_UNIT * (count + 1) / total) in whole numbers, for totals below 2^63 / 1000."""
    quotient, rest = np.zeros(np.broadcast(counts, totals).shape, np.int64), counts + 1
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, totals)
        quotient = quotient * 1000 + more
    return quotient + 1


def _compare_block(counts: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every source from each other one over a block of terms, and its most typical terms there."""
    sources = sources.sort_values("source", ignore_index=True)
    lang, first, terms, vocabulary = sources.loc[0, ["lang", "first", "terms", "vocabulary"]]
    occurs = np.zeros((len(sources), terms), np.int64)
    place = pd.Series(sources.index, sources["source"])
    occurs[place[counts["source"]].to_numpy(), counts["number"].to_numpy() - first] = counts["n"]
    n = sources["n"].to_numpy()
    share = shares(occurs, n[:, None] + vocabulary)
    expected = shares(occurs.sum(0), n.sum() + vocabulary)
    rows = []
    for i, source in enumerate(sources["source"]):
        apart = ((share[i] - share) ** 2 // share).sum(1)
        rows += [(source, other, None, int(value)) for j, (other, value) in enumerate(zip(sources["source"], apart)) if j != i]
        typical = np.flatnonzero((occurs[i] > 0) & (share[i] > expected))
        value = (share[i] - expected)[typical] ** 2 // expected[typical]
        best = np.lexsort((typical, -value))[:TOP_TERMS]
        rows += [(source, None, int(first + term), int(v)) for term, v in zip(typical[best], value[best])]
    out = pd.DataFrame(rows, columns=["source", "other", "number", "value"])
    out.insert(0, "lang", lang)
    return out.astype({"number": "Int64", "value": "int64"})


def _ranked(rows: DataFrame, *ties: str | Column) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), *ties)
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """How far the sources of each language are apart, and which terms set them apart.

    Returns lang, source, part, item, value and rank. Part ``pair`` has a row for each
    other source of the language (item), with the squared difference of their shares
    over the other's share, summed over all kept terms. Part ``term`` has the source's
    200 terms that are most typical against the language as a whole.

    A missing lang, source or text counts as an empty one. A source without any kept
    term still has its pairs; a language without kept terms gives pairs of value 0, and
    a language with one source no pairs. Rows count as often as they occur, equal
    values rank by UTF-8 order, and an empty table gives an empty result.
    """
    docs = _plain_documents(docs)
    terms = number_terms(docs, least)
    counts = count_terms(docs, store_transducers(terms))
    sources = stage(docs.select("lang", "source").distinct().join(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").fillna(0, ["n"]))
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("vocabulary") - 1) / BLOCK_TERMS)))
    first = F.col("block") * BLOCK_TERMS
    blocks = terms.groupBy("lang").agg(F.count("*").alias("vocabulary")).select("lang", "vocabulary", block.alias("block")) \
        .select("*", first.alias("first"), F.least(F.lit(BLOCK_TERMS), F.col("vocabulary") - first).alias("terms"))
    compared = stage(
        counts.withColumn("block", F.floor(F.col("number") / BLOCK_TERMS)).groupBy("lang", "block")
        .cogroup(blocks.join(sources, "lang").groupBy("lang", "block"))
        .applyInPandas(_compare_block, "lang string, source string, other string, number long, value long"))

    apart = compared.where("other is not null").groupBy("lang", "source", F.col("other").alias("item")) \
        .agg(F.sum("value").alias("value"))
    others = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang") \
        .where("source != item")
    pairs = _ranked(others.join(apart, ["lang", "source", "item"], "left").fillna(0, ["value"]), "item")
    typical = _ranked(compared.where("number is not null"), "number").where(F.col("rank") <= TOP_TERMS)
    named = typical.join(terms.select("lang", "number", F.col("term").alias("item")), ["lang", "number"])
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).union(
        named.withColumn("part", F.lit("term")).select(*columns))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of all sources in the documents table, with their most typical terms."""
    return source_divergence(read_documents(spark, data_dir))
