"""Writers: Parquet and headed CSV outputs that replace earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None) -> str:
    """Overwrite a Parquet dataset at ``path``; optionally partitioned and sorted."""
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Overwrite a headed UTF-8 CSV dataset at ``path``.

    ``single_file`` folds a small report into one part file; large tables
    keep one file per partition.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", "true").option("encoding", "UTF-8")
     .option("nullValue", "").option("emptyValue", "").csv(path))
    return path


def write_report_csv(df: DataFrame, path: str) -> str:
    """A small ordered report as one headed CSV file, keeping its row order."""
    return write_csv(df, path, single_file=True)
