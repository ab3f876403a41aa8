"""Storage-type narrowing: the smallest type that holds every value exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight import schema

_INT_RANGES = [("tinyint", -128, 127), ("smallint", -32768, 32767),
               ("int", -2147483648, 2147483647)]
_LOW_CARDINALITY_RATIO = 0.5


def _integer_type(lo, hi) -> str:
    if lo is None or hi is None:
        return "tinyint"
    for name, a, b in _INT_RANGES:
        if a <= lo and hi <= b:
            return name
    return "bigint"


def storage_types(df: DataFrame, skip: tuple[str, ...] = (schema.ID_COLUMN,)) -> DataFrame:
    """One row per column: storage_type and low_cardinality, from one aggregate pass.

    Integers take the smallest signed type holding their min and max; doubles
    become float only when every value survives a single-precision round trip;
    text is low-cardinality when distinct values / rows < 0.5.
    """
    fields = [f for f in df.schema.fields if f.name not in skip]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            aggs += [F.min(c).alias(f"{f.name}__min"), F.max(c).alias(f"{f.name}__max")]
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(c.isNotNull() & (c.cast("float").cast("double") != c))
                        .alias(f"{f.name}__lossy"))
        elif isinstance(f.dataType, T.StringType):
            aggs.append(F.count_distinct(c).alias(f"{f.name}__distinct"))
    row = df.agg(*aggs).first().asDict()
    rows = row["_rows"]
    out = []
    for f in fields:
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            out.append((f.name, _integer_type(row[f"{f.name}__min"], row[f"{f.name}__max"]), False))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append((f.name, "float" if row[f"{f.name}__lossy"] == 0 else "double", False))
        elif isinstance(f.dataType, T.StringType):
            ratio = row[f"{f.name}__distinct"] / rows if rows else 0.0
            out.append((f.name, "string", ratio < _LOW_CARDINALITY_RATIO))
        elif isinstance(f.dataType, T.DateType):
            out.append((f.name, "date", False))
        else:
            out.append((f.name, f.dataType.simpleString(), False))
    return df.sparkSession.createDataFrame(
        out, "column_name string, storage_type string, low_cardinality boolean")


def narrowed(df: DataFrame, types: DataFrame) -> DataFrame:
    """Cast each column to its chosen storage type (values unchanged)."""
    chosen = {r["column_name"]: r["storage_type"] for r in types.collect()}
    return df.select(*[F.col(c).cast(chosen[c]).alias(c) if c in chosen and chosen[c] != "string"
                       else F.col(c) for c in df.columns])
