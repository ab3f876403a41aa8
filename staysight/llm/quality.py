"""Score document quality with a conditional random field over the lines of a text.

Every line gets a few character statistics, together with those of the lines
around it. A linear-chain random field with two states, good and bad, turns them
into the probability that the line is good, given the whole text; a document's
score is the mean of these probabilities weighted by line length.

The field is fitted on a bounded sample of labelled documents, whose lines take
their document's label. Without labels of both kinds every document scores 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm.texts import bounded_sample, map_texts, read_documents, whole_text
from staysight.session import table_path

#: Labelled documents the field is fitted on, and the longest of them, in characters.
TRAINING_DOCUMENTS = 6000
TRAINING_CHARS = 50_000
#: A document counts as good from this score on.
GOOD_SCORE = 0.3
FIT_STEPS = 120
PENALTY = 1e-3

CLASSES = {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": b" \t\r",
           "stop": b".,;:!?'\"()-", "other letter": range(128, 256)}
_CLASS_OF = np.full(256, len(CLASSES), np.uint8)  # what is left are symbols
for _number, _members in enumerate(CLASSES.values()):
    _CLASS_OF[list(_members)] = _number


def _words_and_repeats(data: np.ndarray, blank: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words per line, and how many of them equal the word before."""
    first = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    line = np.searchsorted(ends, first)
    if not len(first):
        return np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64)
    # A word's checksum: its bytes times fixed odd factors by place (blanks count as 0).
    edges = np.concatenate(([0], first, [len(data)])).astype(np.uint32)
    place = np.arange(len(data), dtype=np.uint32)
    place -= np.repeat(edges[:-1], np.diff(edges))
    place &= 63
    factor = np.random.default_rng(0).integers(0, 1 << 32, 64, np.uint32) | np.uint32(1)
    weighted = factor[place]
    weighted *= data
    weighted[blank] = 0
    checksum = np.add.reduceat(weighted, first)
    same = np.concatenate(([False], checksum[1:] == checksum[:-1]))
    return np.bincount(line, minlength=len(ends)), np.bincount(line[same], minlength=len(ends))


def line_statistics(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(statistics per line, bytes per line, lines per text) of all lines of all texts."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    lines = np.array([t.count(b"\n") + 1 for t in encoded])
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = ends - starts
    kind = _CLASS_OF[data]
    total = np.maximum(size, 1)
    # The closing line feed counts as a symbol and is taken off again.
    counts = [np.add.reduceat(kind == k, starts, dtype=np.int64) for k in range(len(CLASSES) + 1)]
    counts[-1] = counts[-1] - 1
    words, repeats = _words_and_repeats(data, (kind == 3) | (data == 10), ends)
    stops = np.add.reduceat(data == ord("!"), starts, dtype=np.int64)
    letters = np.maximum(counts[0] + counts[1] + counts[5], 1)
    statistics = np.column_stack([c / total for c in counts] + [
        counts[1] / letters, stops / total, repeats / np.maximum(words, 1), (size - counts[3]) / np.maximum(words, 1) / 10, np.log1p(size) / 5,
        np.isin(data[np.maximum(ends - 1, 0)], list(b".!?\"")) & (size > 0), size == 0])
    return statistics.astype(np.float32), size + 1, lines


def _with_neighbours(statistics: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each line's statistics beside those of the line before and after it in the same text."""
    last = np.cumsum(lines) - 1
    before, after = np.roll(statistics, 1, 0), np.roll(statistics, -1, 0)
    before[np.concatenate(([0], last[:-1] + 1))] = 0
    after[last] = 0
    return np.hstack([statistics, before, after, np.ones((len(statistics), 1), np.float32)])


def marginals(odds: np.ndarray, lines: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``odds`` is each line's log odds of being good, ``links`` the 2 x 2 log
    weights of (state, next state). Returns the probability of good per line and
    the expected number of each link over all texts.
    """
    order = np.argsort(-lines, kind="stable")
    first = (np.cumsum(lines) - lines)[order]
    active = np.searchsorted(-lines[order], -np.arange(lines.max()), side="left")  # texts with more than t lines
    local = np.stack([np.zeros_like(odds), odds], 1)
    forward, backward = local.copy(), np.zeros_like(local)
    for t in range(1, lines.max()):
        now = first[:active[t]] + t
        forward[now] += np.logaddexp.reduce(forward[now - 1][:, :, None] + links, axis=1)
        forward[now] -= forward[now].max(1, keepdims=True)
    for t in range(lines.max() - 1, 0, -1):
        now = first[:active[t]] + t
        backward[now - 1] = np.logaddexp.reduce(links + (local[now] + backward[now])[:, None, :], axis=2)
        backward[now - 1] -= backward[now - 1].max(1, keepdims=True)
    both = forward + backward
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))
    inner = np.ones(len(odds), bool)
    inner[np.cumsum(lines) - lines] = False
    now = np.flatnonzero(inner)
    pairs = forward[now - 1][:, :, None] + links + (local[now] + backward[now])[:, None, :]
    pairs = np.exp(pairs - pairs.max((1, 2), keepdims=True))
    return good, (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


@dataclass
class LineField:
    """A fitted field: feature scaling, feature weights and link weights."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    links: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        statistics, size, lines = line_statistics(texts)
        odds = _with_neighbours((statistics - self.centre) / self.scale, lines) @ self.weights
        good, _ = marginals(odds.astype(float), lines, self.links)
        starts = np.cumsum(lines) - lines
        return np.clip(np.add.reduceat(good * size, starts) / np.add.reduceat(size, starts), 0, 1)


def fit_field(texts: list[str], labels: np.ndarray) -> LineField:
    """Maximise the penalised likelihood of the line labels by gradient steps (Adam)."""
    if len(set(labels.tolist())) < 2:
        width = line_statistics([""])[0].shape[1]
        return LineField(np.zeros(width), np.ones(width), np.zeros(3 * width + 1), np.zeros((2, 2)))
    # A hundred texts at a time: the statistics of a text need many times its size while they are made.
    parts = [line_statistics(texts[i:i + 100]) for i in range(0, len(texts), 100)]
    statistics, lines = np.concatenate([p[0] for p in parts]), np.concatenate([p[2] for p in parts])
    centre, scale = statistics.mean(0), statistics.std(0) + 1e-3
    features = _with_neighbours((statistics - centre) / scale, lines).astype(float)
    wanted = np.repeat(labels, lines).astype(float)
    same = np.zeros((2, 2))
    for state in (0, 1):
        same[state, state] = (lines[labels == state] - 1).sum()
    parameters = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, FIT_STEPS + 1):
        good, links = marginals(features @ parameters[:-4], lines, parameters[-4:].reshape(2, 2))
        slope = np.concatenate([features.T @ (wanted - good), (same - links).ravel()]) / len(wanted)
        slope -= PENALTY * parameters
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        parameters += 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineField(centre, scale, parameters[:-4], parameters[-4:].reshape(2, 2))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def train_quality(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit the field on at most TRAINING_DOCUMENTS labelled documents that are not held out."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    sample = bounded_sample(known.select("doc_id", "quality"), TRAINING_DOCUMENTS, "doc_id")
    rows = (docs.select("doc_id", whole_text().alias("text")).where(F.length("text") <= TRAINING_CHARS)
            .join(F.broadcast(sample), "doc_id").select("text", "quality").toLocalIterator())
    texts, marks = [], []
    for row in rows:
        texts.append(row["text"])
        marks.append(row["quality"])
    return fit_field(texts, np.array(marks, int))


def score_quality(docs: DataFrame, field: LineField, keep: list[str], name: str = "score") -> DataFrame:
    """Add every document's score between 0 and 1, as ``name``, to its ``keep`` columns."""
    def build():
        return lambda texts: (None, [pa.array(field.scores(texts), pa.float64())])
    return map_texts(docs, keep, [(name, "double")], build)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it counts as good."""
    docs = read_documents(spark, data_dir)
    field = train_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return score_quality(docs, field, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
