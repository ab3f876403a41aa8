"""Group embedding vectors that point almost the same way, without missing a pair.

Vectors of length one are as far apart as their cosine says, so "cosine at least c"
is a search within a fixed radius. A few pivot vectors cut each label into cells, one
around each pivot. By the triangle inequality a vector can only have a neighbour in
another cell if that cell's pivot is at most two radii farther away than its own, and
such vectors visit the cell too. Cells are then searched independently, each pair of
vectors in exactly one of them.

Pivots decide only how much work is done: any choice finds the same pairs.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.llm.components import components
from staysight.llm.texts import stage
from staysight.session import table_path

LEAST_COSINE = 0.93
#: Vectors that pivots are chosen from. The choice affects speed only.
PIVOT_SAMPLE = 2048
#: Pivots are added as long as a vector is in at most so many cells on average.
CELLS_PER_VECTOR = 3.0
MAX_PIVOTS = 1024
#: Vectors at home in a cell that one task holds; larger cells are searched in blocks.
HELD_VECTORS = 32_768
#: Cosines computed at a time.
COSINES = 1 << 20
#: What tells blocks of cells apart.
BLOCK = ["label", "size", "cell", "block"]


def _unit_rows(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column, all of one length, as rows of length one."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    largest = np.abs(values).max(1, keepdims=True)  # keeps squares of extreme numbers in range
    values = values / largest
    return values / np.sqrt((values * values).sum(1, keepdims=True))


def _cells(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """(home cell, cells to be in) of unit vectors; of two cells, the one with the higher number is visited."""
    distance = np.sqrt(np.maximum(2 - 2 * vectors @ pivots.T, 0))
    home = distance.argmin(1)
    # The margin covers rounding: a pair at the exact limit must not be missed.
    reach = distance <= distance.min(1, keepdims=True) + 2 * radius + 1e-6
    return home, reach & (np.arange(len(pivots)) >= home[:, None])


def choose_pivots(sample: np.ndarray, radius: float, cells_per_vector: float = CELLS_PER_VECTOR) -> np.ndarray:
    """Pivots that lie far from each other, as many as keep vectors in few cells."""
    chosen, nearest = [0], np.full(len(sample), np.inf)
    enough = 1
    while len(chosen) < min(MAX_PIVOTS, len(sample)):
        nearest = np.minimum(nearest, 2 - 2 * sample @ sample[chosen[-1]])
        chosen.append(int(nearest.argmax()))
        if len(chosen) & len(chosen) - 1 == 0:  # tried at every power of two
            if _cells(sample, sample[chosen], radius)[1].sum(1).mean() > cells_per_vector:
                break
            enough = len(chosen)
    return sample[chosen[:enough]]


def _place(vectors: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Add each vector's home cell and the cells it is in; rows without an embedding are in none.

    Vectors that are not as long as the pivots, and so never compared with those that
    are, share the first cell.
    """
    schema = T.StructType([*vectors.schema, T.StructField("home", T.IntegerType()),
                           T.StructField("cells", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").fill_null(-1).to_numpy()
            home, cells = np.zeros(len(size), np.int32), np.zeros((len(size), len(pivots)), bool)
            cells[size >= 0, 0] = True
            like = np.flatnonzero(size == pivots.shape[1])
            if len(like):
                home[like], cells[like] = _cells(_unit_rows(batch.column("embedding").take(pa.array(like))), pivots, radius)
            ends = np.concatenate(([0], np.cumsum(cells.sum(1)))).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.nonzero(cells)[1].astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, mask=size < 0), lists], names=schema.names)

    return vectors.mapInArrow(run, schema)


class _Cell:
    """The vectors at home in one block of a cell, joined with themselves and with visitors."""

    def __init__(self, names: np.ndarray, vectors: np.ndarray, least: float):
        self.names, self.vectors, self.least = names, vectors, least
        self.links = np.zeros(len(names), np.int64)
        root = np.arange(len(names))
        step = max(1, COSINES // len(names))
        for at in range(0, len(names), step):
            near = vectors[at:at + step] @ vectors.T >= least
            np.fill_diagonal(near[:, at:], True)
            root[at:at + step] = near.argmax(1)
        while (root != root[root]).any():
            root = root[root]
        # Vectors of one tree lie side by side, so a row's links to a tree are one stretch.
        self.order = np.argsort(root, kind="stable")
        self.roots, self.starts = np.unique(root[self.order], return_index=True)

    def join(self, names: np.ndarray, vectors: np.ndarray, own: bool = False) -> Iterator[pa.RecordBatch]:
        """The links of each vector, counted once, and a vector of every tree it is linked to."""
        step = max(1, COSINES // len(self.names))
        for at in range(0, len(names), step):
            near = vectors[at:at + step] @ self.vectors.T >= self.least
            if own:
                np.fill_diagonal(near[:, at:], False)
            count = near.sum(1)
            linked = np.flatnonzero(count)
            if len(linked):
                if not own:
                    self.links += near.sum(0)
                which, tree = np.nonzero(np.logical_or.reduceat(near[linked][:, self.order], self.starts, axis=1))
                first = np.concatenate(([True], which[1:] != which[:-1]))
                yield _links(names[at + linked[which]], np.where(first, count[linked[which]], 0),
                             self.names[self.roots[tree], 1])

    def counted(self) -> pa.RecordBatch:
        """The links that visitors brought to the vectors at home."""
        linked = np.flatnonzero(self.links)
        return _links(self.names[linked], self.links[linked], self.names[linked, 1])


def _links(names: np.ndarray, links: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (names[:, 0], links, names[:, 1], other)],
                                      names=["row", "links", "a", "b"])


def _search_cells(placed: DataFrame, least: float) -> DataFrame:
    """Join each block of each cell; ``placed`` has the rows of a block together, those at home first."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in (*BLOCK, "visits"))))
            start = 0
            for key, same in itertools.groupby(keys):
                part = batch.slice(start, len(list(same)))
                start += part.num_rows
                names = np.stack([part.column("row").to_numpy(), part.column("vec_id").to_numpy()], 1)
                yield key[:-1], key[-1], names, _unit_rows(part.column("embedding"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in itertools.groupby(pieces(batches), lambda piece: piece[0]):
            cell = None
            for visits, parts in itertools.groupby(block, lambda piece: piece[1]):
                if not visits:
                    cell = _Cell(*(np.concatenate(part) for part in list(zip(*parts))[2:]), least)
                    yield from cell.join(cell.names, cell.vectors, own=True)
                elif cell:
                    for _, _, names, vectors in parts:
                        yield from cell.join(names, vectors)
            if cell:
                yield cell.counted()

    return placed.mapInArrow(run, "row long, links long, a long, b long")


def vector_copies(vectors: DataFrame, least: float = LEAST_COSINE, held_vectors: int = HELD_VECTORS,
                  cells_per_vector: float = CELLS_PER_VECTOR) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``, and group them by their links.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest
    vec_id reachable) and kept (whether that is its own) for each row.

    A vector that is missing, zero or has missing or non-finite numbers links with
    nothing, nor does one without a label or vec_id; only vectors of one length are
    compared. A repeated row is one more vector, which links with the first; rows of one
    vec_id share their component. An empty table gives an empty result.
    """
    radius = float(np.sqrt(2 - 2 * least))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    vectors = vectors.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("embedding")) \
        .withColumn("size", F.when(F.col("embedding").isNotNull(), F.size("embedding")))
    drawn = vectors.where("size is not null").orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE).collect()
    usual = Counter(r["size"] for r in drawn).most_common(1)
    sample = np.array([r["embedding"] for r in drawn if r["size"] == usual[0][0]], float) if drawn else np.ones((1, 1))
    sample /= np.abs(sample).max(1, keepdims=True)
    pivots = choose_pivots(sample / np.sqrt((sample * sample).sum(1, keepdims=True)), radius, cells_per_vector)

    rows = stage(_place(vectors.withColumn("row", F.monotonically_increasing_id()), pivots, radius))
    crowded = stage(rows.where("home is not null").groupBy("label", "size", F.col("home").alias("cell"))
                    .agg(F.ceil(F.count("*") / held_vectors).alias("blocks")).where("blocks > 1"))
    in_cells = rows.select("row", "vec_id", "label", "size", "embedding", "home", F.explode("cells").alias("cell")) \
        .join(crowded, ["label", "size", "cell"], "left").fillna(1, ["blocks"])
    # In its home cell a vector stays in one block and visits those after it.
    own = F.when(F.col("home") == F.col("cell"), F.pmod(F.xxhash64("row"), "blocks")).otherwise(-1)
    blocks = in_cells.withColumn("own", own).withColumn(
        "block", F.explode(F.sequence(F.greatest("own", F.lit(0)), F.col("blocks") - 1)))
    placed = blocks.select("row", "vec_id", "embedding", *BLOCK, (F.col("block") != F.col("own")).alias("visits"))
    found = stage(_search_cells(placed.repartition(*BLOCK).sortWithinPartitions(*BLOCK, "visits"), least))

    links = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    groups = components(found.select("a", "b")).select(F.col("node").alias("vec_id"), F.col("root").alias("component_id"))
    return (rows.select("row", "vec_id").join(links, "row", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all vectors of the embeddings table."""
    return vector_copies(spark.read.parquet(table_path(data_dir, "embeddings")))
