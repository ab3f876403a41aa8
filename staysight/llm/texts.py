"""Shared helpers: reading documents, mapping over whole texts, numbering rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.session import stage, table_path

#: Texts handled together in a Python task, in bytes; one longer text is handled alone.
SLICE_BYTES = 2 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def whole_text(text: str = "text") -> Column:
    """The text column with NULL as the empty string."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def text_slices(batch: pa.RecordBatch, place: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts in column ``place`` fill about SLICE_BYTES at a time."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(place)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        used = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, used + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(docs: DataFrame, keep: list[str], fields: list[tuple[str, str]],
              build: Callable[[], Callable], text: str = "text") -> DataFrame:
    """Compute columns from whole texts in Arrow batches.

    ``build()`` runs once per task and returns a function of a list of texts.
    That function returns (rows, columns): one array per entry of ``fields``
    (name, type), and the index of the text each output row belongs to, or
    None when there is one output row per text. The ``keep`` columns pass
    through unchanged.
    """
    new = [T.StructField(name, T._parse_datatype_string(kind)) for name, kind in fields]
    schema = T.StructType([docs.schema[c] for c in keep] + new)
    # A kept text column is sent to Python once.
    source = docs.select(*keep) if text in keep else docs.select(*keep, whole_text(text).alias("__whole_text"))
    place = source.columns.index(text if text in keep else "__whole_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = build()
        for batch in batches:
            for part in text_slices(batch, place):
                rows, columns = compute(pc.fill_null(part.column(place), "").to_pylist())
                kept = [part.column(i) for i in range(len(keep))]
                if rows is not None:
                    kept = [c.take(pa.array(rows, pa.int64())) for c in kept]
                arrays = kept + [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return source.mapInArrow(run, schema)


def number_within(rows: DataFrame, group: str, order: list[str], name: str,
                  part_rows: int = 200_000) -> DataFrame:
    """Number the rows of every group from 0 without gaps.

    ``rows`` should be a stored, narrow table: it is read twice. Each group is
    cut by a hash of ``order`` into parts of about ``part_rows`` rows, which are
    numbered on their own and shifted by the sizes of the parts before them, so
    no task holds a whole group however large it is.
    """
    parts = max(1, ceil(rows.count() / part_rows))
    cut = rows.withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(group, "__part").agg(F.count("*").alias("__n"))
              .select(F.col(group).alias("__group"), F.col("__part").alias("__at"),
                      F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    inside = F.row_number().over(Window.partitionBy(group, "__part").orderBy(*order))
    return (cut.withColumn("__row", inside)
            .join(starts, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__part") == F.col("__at")))
            .withColumn(name, F.col("__start") + F.col("__row") - 1)
            .drop("__part", "__group", "__at", "__start", "__row"))


#: The columns that ``with_row_address`` adds.
ROW_ADDRESS = ["__file", "__row"]


def with_row_address(docs: DataFrame) -> DataFrame:
    """Add the file and row number each row is stored at, which tell even equal rows apart.

    Rows that don't come straight from files are stored first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        return docs.withColumns({"__file": F.xxhash64(place["file_path"]), "__row": place["row_index"]})
    except AnalysisException:
        return with_row_address(stage(docs))


def without_rows(addressed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose address is not in ``dropped``, without their addresses."""
    return addressed.join(dropped.select(*ROW_ADDRESS), ROW_ADDRESS, "left_anti").drop(*ROW_ADDRESS)


def bounded_sample(rows: DataFrame, size: int, key: str) -> DataFrame:
    """The ``size`` rows (all, if fewer) with the smallest hash of ``key``, a non-NULL unique column.

    Only hashes are sorted; the rows themselves are read where they lie.
    """
    drawn = F.xxhash64(F.lit(42), key)
    last = rows.select(drawn.alias("drawn")).orderBy("drawn").limit(size).agg(F.max("drawn")).first()[0]
    return rows.where(drawn <= F.lit(last))


__all__ = ["ROW_ADDRESS", "bounded_sample", "map_texts", "number_within", "read_documents", "stage",
           "text_slices", "whole_text", "with_row_address", "without_rows"]
