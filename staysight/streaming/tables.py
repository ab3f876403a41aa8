"""Upsert tables written from ``foreachBatch``.

Every micro-batch stores its rows in a folder of its own and touches no other, so
a batch that is replayed after a stop replaces just what it wrote before. The
streaming aggregations hand over complete per-key state rather than deltas: the
current row of a key is the one from the latest batch that has it. Now and then a
batch first stores a copy of the whole table, which spares readers the older
folders; those may then be deleted by a retention job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.session import read_stored

BATCH = "batch_id"
#: Every so many batches the whole table is copied.
BATCHES_PER_COPY = 50


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    typed = f"{schema}, {BATCH} bigint"
    stored = read_stored(spark, path, typed)
    return spark.createDataFrame([], typed) if stored is None else stored


def _last_batch(rows: DataFrame) -> int:
    return rows.agg(F.coalesce(F.max(BATCH), F.lit(-1))).first()[0]


def read_table(spark: SparkSession, table: str, keys: list[str], schema: str,
               before: int | None = None) -> DataFrame:
    """The current row of every key, or as it was ``before`` a batch; empty if nothing was stored yet."""
    changes = _batches(spark, f"{table}/changes", schema)
    if before is not None:
        changes = changes.where(F.col(BATCH) < before)
    # A copy counts once the batch that made it has stored its own rows: only then is it complete.
    copies = _batches(spark, f"{table}/copies", schema).where(F.col(BATCH) < _last_batch(changes))
    copied = _last_batch(copies)
    rows = changes.where(F.col(BATCH) > copied).unionByName(copies.where(F.col(BATCH) == copied))
    values = [c for c in rows.columns if c not in (*keys, BATCH)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("latest"))
    return latest.select(*keys, "latest.*").select(*[c for c in rows.columns if c != BATCH])


def upsert(updates: DataFrame, table: str, keys: list[str], batch_id: int, schema: str) -> None:
    """Replace the rows of the keys in ``updates``; rows of other keys stay as they are."""
    spark = updates.sparkSession
    if batch_id and batch_id % BATCHES_PER_COPY == 0 and _last_batch(
            _batches(spark, f"{table}/changes", schema)) < batch_id:
        (read_table(spark, table, keys, schema, before=batch_id)
         .write.mode("overwrite").parquet(f"{table}/copies/{BATCH}={batch_id - 1}"))
    updates.write.mode("overwrite").parquet(f"{table}/changes/{BATCH}={batch_id}")
