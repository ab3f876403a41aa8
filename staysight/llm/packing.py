"""Pack documents into fixed-length token sequences with as little waste as possible.

Documents become token ids with a closing id; only those longer than a sequence
are cut. What is left is a cutting-stock problem over the histogram of piece
lengths, whose size depends on the sequence length and not on the corpus:

1. the configuration linear program (how many sequences to fill by which combination
   of lengths) starts from the combinations that packing largest first finds. A
   knapsack dynamic program prices them: either its bound proves them near the least
   possible, or it finds better ones, and multiplicative weights balance all anew;
2. the fractional solution is rounded down, and the pieces it leaves over are
   packed largest first;
3. pieces are numbered within their length, and a number decides the sequence
   and the offset.

The corpus is packed in stretches, one after another, so that sequences keep the
order of their documents at large: a mix of sources stays a mix.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.llm.texts import map_texts, read_documents, stage
from staysight.llm.wordpieces import word_tokenizer
from staysight.operators.ranking import prefix_totals

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
#: Sequences that are packed together; each such stretch may leave one of them partly filled.
STRETCH_SEQUENCES = 4096
END_ID = 1
#: How far above the lower bound a plan may be, as a share, to be taken without further search.
TOLERANCE = 0.001
#: Knapsack tables per linear program, and steps of the weights after each.
PRICINGS = 8
STEPS = 2000


def token_pieces(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS,
                 keep: tuple[str, ...] = ("doc_id",), with_ids: bool = False) -> DataFrame:
    """Cut every document's token ids into pieces of at most ``capacity``.

    Adds piece (from 0), start (ids before it), length and ids_crc32 (of the
    little-endian 32-bit ids), and the ids themselves if asked for. An empty
    text gives one piece that holds only the closing id.
    """
    fields = [("piece", "int"), ("start", "long"), ("length", "long"), ("ids_crc32", "long")]
    fields += [("ids", "array<int>")] if with_ids else []
    size = 4 * capacity

    def build():
        tokenizer = word_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        end = np.array([END_ID], "<u4").tobytes()

        def cut(texts: list[str]):
            rows, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, data in enumerate(tokenizer.encode(texts)):
                data += end
                for number, at in enumerate(range(0, len(data), size)):
                    part = data[at:at + size]
                    rows.append(row)
                    piece.append(number)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<i4"))
            columns = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                       pa.array(crc, pa.int64())]
            return rows, columns + ([pa.array(ids, pa.list_(pa.int32()))] if with_ids else [])
        return cut

    return map_texts(docs, list(keep), fields, build)


def _best_fill(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For every room up to ``capacity``, the length to put in first for the greatest total price.

    ``lengths`` ascend. 0 means that nothing more fits.
    """
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        n = fitting[room]
        worth = value[room - lengths[:n]] + prices[:n]
        best = int(worth.argmax())
        value[room], choice[room] = worth[best], lengths[best]
    return choice


def _pattern(first: int, choice: np.ndarray, capacity: int) -> tuple[tuple[int, int], ...]:
    """The best fill that contains ``first``, as (length, times) pairs."""
    counts, room = {first: 1}, capacity - first
    while choice[room]:
        length = int(choice[room])
        counts[length] = counts.get(length, 0) + 1
        room -= length
    return tuple(sorted(counts.items(), reverse=True))


def _balance(patterns: list[tuple], lengths: np.ndarray, demand: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """(sequences per pattern that cover the demand, price per length), by multiplicative weights.

    Each small step raises the weights of patterns that earn most and the prices of
    lengths that are covered least; both are averaged over all steps.
    """
    row = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    pairs = np.array([pair for p in patterns for pair in p])
    column = np.searchsorted(lengths, pairs[:, 0])
    part = pairs[:, 1] * scale / demand[column]
    rate = 0.5 / part.max()
    earned, covered = np.zeros(len(patterns)), np.zeros(len(lengths))
    last_gain, last_cover = earned, covered
    shares, prices = np.zeros(len(patterns)), np.zeros(len(lengths))
    for _ in range(STEPS):
        # The latest gain counts twice, as a guess of the next one.
        share = np.exp(rate * (earned + last_gain - (earned + last_gain).max()))
        price = np.exp(-rate * (covered + last_cover - (covered + last_cover).min()))
        share, price = share / share.sum(), price / price.sum()
        last_gain = np.bincount(row, part * price[column], len(patterns))
        last_cover = np.bincount(column, part * share[row], len(lengths))
        earned, covered = earned + last_gain, covered + last_cover
        shares, prices = shares + share, prices + price
    return shares * scale / covered.min(), prices / STEPS / demand


def solve_fractional(histogram: dict[int, int], capacity: int) -> dict[tuple, float]:
    """Sequences per pattern (a combination of lengths), as fractions that cover every piece.

    A knapsack table gives the best patterns at the current prices, and the patterns
    found so far are balanced anew. The prices also give a lower bound; the search ends
    near it, or after PRICINGS tables.
    """
    lengths = np.array(sorted(length for length, n in histogram.items() if n), np.int64)
    if not len(lengths):
        return {}
    demand = np.array([histogram[length] for length in lengths.tolist()], float)
    found: dict[tuple, float] = {}
    for times, pattern in round_patterns({}, histogram, capacity):
        found[pattern] = found.get(pattern, 0) + times
    best, prices, bound = np.array(list(found.values()), float), lengths / capacity, 0.0
    scale = best.sum()
    for _ in range(PRICINGS):
        choice = _best_fill(lengths, prices, capacity)
        price = dict(zip(lengths.tolist(), prices.tolist()))
        new = [_pattern(length, choice, capacity) for length in lengths.tolist()]
        bound = max(bound, demand @ prices / max(sum(price[length] * n for length, n in p) for p in new))
        if best.sum() <= bound * (1 + TOLERANCE):
            break
        found = dict.fromkeys([*found, *new])
        amounts, prices = _balance(list(found), lengths, demand, scale)
        best = np.append(best, np.zeros(len(found) - len(best)))
        if amounts.sum() < best.sum():
            best = amounts
    return {pattern: amount for pattern, amount in zip(found, best.tolist()) if amount > 0}


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple]]:
    """Patterns and how often to use them, for every piece once: the linear program's solution, rounded."""
    solved = solve_fractional(histogram, capacity)
    return round_patterns(dict(sorted(solved.items(), key=lambda item: -item[1])), histogram, capacity)


def round_patterns(fractional: dict[tuple, float], histogram: dict[int, int],
                   capacity: int) -> list[tuple[int, tuple]]:
    """Whole numbers of sequences per pattern that place every piece exactly once."""
    left = {length: n for length, n in histogram.items() if n}
    plan = []
    for pattern, amount in fractional.items():
        times = min(int(amount + 1e-6), *(left.get(length, 0) // count for length, count in pattern))
        if times:
            plan.append((times, pattern))
            for length, count in pattern:
                left[length] -= times * count
    lengths = sorted(length for length, n in left.items() if n)
    while lengths:
        counts, room, fitting = {}, capacity, len(lengths)
        while fitting := bisect_right(lengths, room, 0, fitting):
            length = lengths[fitting - 1]
            counts[length] = min(left[length], room // length)
            room -= counts[length] * length
            fitting -= 1
        times = min(left[length] // count for length, count in counts.items())
        plan.append((times, tuple(counts.items())))
        for length, count in counts.items():
            left[length] -= times * count
            if not left[length]:
                del lengths[bisect_left(lengths, length)]
    return plan


def place_pieces(lengths: np.ndarray, plan: list[tuple[int, tuple]]) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece; pieces of one length take its places in their order."""
    slots, used, sequence = [], {}, 0
    for times, pattern in plan:
        offset = 0
        for length, count in pattern:
            slots.append((length, used.get(length, 0), count, sequence, offset))
            used[length] = used.get(length, 0) + count * times
            offset += count * length
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    order = np.argsort(lengths, kind="stable")
    ascending, number = lengths[order], np.empty(len(lengths), np.int64)
    number[order] = np.arange(len(lengths)) - np.searchsorted(ascending, ascending)
    at = np.searchsorted((table[:, 0] << 44) + table[:, 1], (lengths << 44) + number, "right") - 1
    _, first, count, start, offset = table[at].T
    turn, place_in = np.divmod(number - first, count)
    return start + turn, offset + place_in * lengths


def pack_stretches(stretches: DataFrame, capacity: int) -> DataFrame:
    """Pack every partition on its own; adds sequence_id (from 0 in each partition) and offset.

    Sequences are shuffled within their partition: a plan lists them by pattern, which
    would put documents of like length, and so often of one source, side by side.
    """
    schema = T.StructType([*stretches.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(batches):
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        lengths = np.concatenate([batch.column("length").to_numpy() for batch in batches])
        histogram = dict(zip(*(part.tolist() for part in np.unique(lengths, return_counts=True))))
        plan = plan_sequences(histogram, capacity)
        sequence, offset = place_pieces(lengths, plan)
        sequence = np.random.default_rng(0).permutation(sum(times for times, _ in plan))[sequence]
        start = 0
        for batch in batches:
            end = start + batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence[start:end]), pa.array(offset[start:end])], names=schema.names)
            start = end

    return stretches.mapInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   with_ids: bool = False, order: str | None = None,
                   stretch_sequences: int = STRETCH_SEQUENCES) -> DataFrame:
    """Place every document in token sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset, plus ids with ``with_ids``. Sequences have no gaps.
    They follow the column ``order``, if given, in stretches of about
    ``stretch_sequences``; otherwise documents come in random order. Repeated or NULL
    doc_ids are packed like any other row; an empty table gives an empty result.
    """
    pieces = stage(token_pieces(docs, tokenizer_path, capacity, ("doc_id", *([order] if order else [])), with_ids))
    # Short pieces count for more than their length, so that a stretch has a bounded number of rows.
    room = pieces.agg(F.sum(F.greatest("length", F.lit(capacity // 64)))).first()[0] or 0
    by = [*([order] if order else []), F.xxhash64("doc_id", "piece", "ids_crc32"), "__row"]
    stretches = (pieces.withColumn("__row", F.monotonically_increasing_id())
                 .repartitionByRange(ceil(room / capacity / stretch_sequences) or 1, *by).sortWithinPartitions(*by)
                 .drop("__row", *([order] if order else [])).withColumn("__stretch", F.spark_partition_id()))
    packed = stage(pack_stretches(stretches, capacity))
    sizes = packed.groupBy("__stretch").agg((F.max("sequence_id") + 1).alias("sequences"))
    starts = prefix_totals(sizes, ["__stretch"], sums=["sequences"]).select("__stretch", "before_sequences")
    return (packed.join(F.broadcast(starts), "__stretch")
            .withColumn("sequence_id", F.col("sequence_id") + F.col("before_sequences"))
            .drop("__stretch", "before_sequences"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_documents(spark, data_dir))


def sequence_texts(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, as sequence_id and ids, from a packing ``with_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
