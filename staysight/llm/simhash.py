"""Group documents whose SimHash fingerprints differ in few bits.

Fingerprints are compared by fuzzy keys. The 64 bits are cut into three
segments, each read as a word of the binary Golay code, in which every 23-bit
word lies within three bits of exactly one codeword. Two words that differ in
one bit always share a codeword within four bits of both, so the numbers of a
word's nearby codewords are keys that survive one error.

Two errors over three segments taken in a ring always leave one segment intact
whose successor has at most one error: a pair of fingerprints within the limit
shares a key made of an intact segment and a nearby codeword of the next one.
Pairs with a common key are then compared bit by bit.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm.components import components
from staysight.llm.texts import map_texts, read_documents, stage

SHINGLE_WORDS = 3
SHINGLE_SEED = 42
#: The most bits in which linked fingerprints differ; the keys are made for this distance.
MAX_BITS = 2
#: (first bit, number of bits) of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Keys shared by more fingerprints than this link them through common neighbours instead of in pairs.
PAIRED_MEMBERS = 64
#: Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 of the binary Golay code.
GENERATOR = 0b110001110101


def shingle_hashes(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of ``width`` words of the text, ASCII letters lower-cased."""
    data = text.encode("utf-8", "replace").lower()
    words = data.split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) <= width:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), SHINGLE_SEED)], np.uint64)
    spaced = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-width])).tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(spaced[a:b], SHINGLE_SEED) for a, b in zip(starts, (ends[width - 1:] - 1).tolist())],
                    np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are those set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].astype("<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, keep: list[str], width: int = SHINGLE_WORDS) -> DataFrame:
    """Add each document's fingerprint as a signed 64-bit number; a text without words has 0."""
    def build():
        def compute(texts: list[str]):
            bits = np.array([majority_bits(shingle_hashes(t, width)) for t in texts], np.uint64)
            return None, [pa.array(bits.view(np.int64))]
        return compute
    return map_texts(docs, keep, [("bits", "long")], build)


@functools.cache
def nearby_codewords() -> tuple[np.ndarray, np.ndarray]:
    """For every error pattern of the Golay code, the moves to the codewords within four bits.

    Words with the same remainder by the generator differ by a codeword, so one
    row of moves per remainder serves them all. Returns (remainder of each
    23-bit word's 2^11 classes -> moves, padded with -1) and the class of each
    single bit.
    """
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << bit - 11
        return word

    single = np.array([remainder(1 << bit) for bit in range(23)])
    moves: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in itertools.combinations(range(23), weight):
            moves[np.bitwise_xor.reduce(single[list(bits)]) if bits else 0].append(sum(1 << b for b in bits))
    table = np.full((2048, max(map(len, moves))), -1, np.int64)
    for row, found in zip(table, moves):
        row[:len(found)] = found
    return table, single


def codeword_numbers(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, number) of every codeword within four bits of each 23-bit word.

    A codeword is known by its upper 12 bits, which the lower 11 follow from.
    """
    table, single = nearby_codewords()
    classes = np.zeros(len(words), np.int64)
    for bit in range(23):
        classes ^= (words >> bit & 1) * single[bit]
    moves = table[classes]
    rows, column = np.nonzero(moves >= 0)
    return rows, (words[rows] ^ moves[rows, column]) >> 11


def fuzzy_keys(distinct: DataFrame) -> DataFrame:
    """Keys of every fingerprint in ``bits``: any two within two bits of each other share one."""
    def run(batches):
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False)
            unsigned = bits.view(np.uint64)
            segments = [(unsigned >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64)
                        for at, size in SEGMENTS]
            for ring in range(3):
                rows, numbers = codeword_numbers(segments[(ring + 1) % 3])
                keys = (segments[ring][rows] << 12 | numbers) * 3 + ring
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(bits[rows])], names=["key", "bits"])
    return distinct.select("bits").mapInArrow(run, "key long, bits long")


def _neighbour_links(crowded: DataFrame) -> DataFrame:
    """Links among fingerprints that share too many keys to be compared in pairs.

    Two fingerprints are within two bits exactly if some number is within one bit
    of both. Each is tied to the smallest fingerprint around each such number:
    65 rows per fingerprint, however many there are.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)])
    around = crowded.select("bits", F.explode(flips).alias("flip")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("middle"))
    centres = around.groupBy("middle").agg(F.min("bits").alias("a"), F.count("*").alias("members")).where("members > 1")
    return around.join(centres, "middle").select("a", F.col("bits").alias("b")).where("a != b")


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within two bits of each other."""
    keys = stage(fuzzy_keys(distinct))
    sizes = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = stage(keys.join(sizes, "key"))
    few = shared.where(F.col("members") <= PAIRED_MEMBERS).select("key", "bits")
    pairs = (few.withColumnRenamed("bits", "a").join(few.withColumnRenamed("bits", "b"), "key")
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)))
    crowded = shared.where(F.col("members") > PAIRED_MEMBERS).select("bits").distinct()
    return pairs.select("a", "b").union(_neighbour_links(crowded)).distinct()


def near_copies(docs: DataFrame, carry: list[str] = (), width: int = SHINGLE_WORDS) -> DataFrame:
    """Give every document its fingerprint and its group of near copies.

    Returns doc_id, fingerprint (16 hexadecimal digits), component_id (the
    smallest doc_id reachable over links of at most two differing bits), root (the
    group's smallest fingerprint, as a number) and the ``carry`` columns. Equal texts are always together; all texts without words
    share the fingerprint 0, which is linked like any other. A row without a
    doc_id takes part but never names its group.
    """
    rows = stage(fingerprints(docs, ["doc_id", *carry], width))
    distinct = rows.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = components(fingerprint_links(distinct)).withColumnRenamed("node", "bits")
    rooted = stage(distinct.join(roots, "bits", "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return rows.join(named.select("bits", "component_id", "root"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "root", *carry)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_copies(read_documents(spark, data_dir)).drop("root")
