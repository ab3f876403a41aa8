"""Parquet readers of the three raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight import schema
from staysight.session import table_path


def read_bookings(spark: SparkSession, data_dir: str, table: str = "hotel_bookings") -> DataFrame:
    """Typed booking lines: row_id, the 33 booking columns, and received_at when present."""
    df = spark.read.parquet(table_path(data_dir, table))
    missing = [c for c in schema.EXPECTED_NAMES if c not in df.columns]
    if missing:
        raise ValueError(f"booking table lacks required columns: {missing}")
    types = {f.name: f.dataType for f in df.schema}
    cols = []
    for name, dtype in [(schema.ID_COLUMN, T.LongType()), *schema.SOURCE_COLUMNS]:
        # A column that needs no cast stays the same column, by which Spark sees that two steps shuffle the same rows.
        if types.get(name) == dtype:
            cols.append(F.col(name))
        else:
            cols.append((F.col(name) if name in types or name == schema.ID_COLUMN else F.lit(None)).cast(dtype).alias(name))
    if "received_at" in df.columns:
        cols.append(F.col("received_at"))
    return df.select(*cols)


def read_raw(spark: SparkSession, data_dir: str, table: str = "hotel_bookings") -> DataFrame:
    """The booking table exactly as stored, for profiling its own columns."""
    return spark.read.parquet(table_path(data_dir, table))


def read_status_changes(spark: SparkSession, data_dir: str,
                        table: str = "status_changes") -> DataFrame:
    """The reservation status change log."""
    return spark.read.parquet(table_path(data_dir, table))


def read_csv_lines(spark: SparkSession, data_dir: str,
                   table: str = "booking_csv_lines") -> DataFrame:
    """Landing CSV text, one row per line: file_name, line_no, line."""
    return spark.read.parquet(table_path(data_dir, table))
