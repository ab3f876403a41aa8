"""Data-quality profiling of raw booking rows.

Every check counts problems and never fails on them. Per-column statistics
come from one long (column, value) table aggregated map-side, so a table of
any width costs one shuffle rather than one distinct aggregate per column.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight import schema
from staysight.functions import dates
from staysight.operators.ranking import quantiles_of_ranks, rank_counts

_ID_NAME = re.compile(r"^(id|.*_id)$", re.IGNORECASE)


def _type_name(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return "int"
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "double"
    if isinstance(dtype, T.StringType):
        return "string"
    return dtype.simpleString()


def source_columns(df: DataFrame) -> list[str]:
    """The booking columns of a frame, in source order (ids and load times excluded)."""
    return [c for c in schema.SOURCE_NAMES if c in df.columns]


def completeness(df: DataFrame) -> DataFrame:
    """Row and column counts, missing and extra names against the expected columns."""
    present = source_columns(df) + [c for c in df.columns
                                    if c not in schema.SOURCE_NAMES
                                    and c not in (schema.ID_COLUMN, "received_at")]
    missing = sorted(c for c in schema.EXPECTED_NAMES if c not in present)
    extra = sorted(c for c in present if c not in schema.EXPECTED_NAMES)
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(
        "row_count", F.lit(len(present)).alias("column_count"),
        F.lit(len(schema.EXPECTED_NAMES)).alias("expected_column_count"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        F.array(*[F.lit(c) for c in extra]).cast("array<string>").alias("extra_columns"),
        (F.col("row_count") == 0).alias("is_empty"))


def value_counts_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value as text, n) for every column and value, NULL included."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("p")).select("p.*")
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: type, missing count and ratio, distinct non-NULL values."""
    columns = columns or source_columns(df)
    types = {f.name: _type_name(f.dataType) for f in df.schema.fields}
    counts = value_counts_long(df, columns)
    per_col = counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long")
        .alias("missing_count"),
        F.count("value").cast("long").alias("unique_count"),
        F.sum("n").alias("_rows"))
    type_map = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(types[c]))])
    return per_col.select(
        "column_name", type_map[F.col("column_name")].alias("dtype"), "missing_count",
        (F.col("missing_count") / F.col("_rows")).alias("missing_ratio"), "unique_count",
    ).orderBy(F.col("missing_count").desc(), "column_name")


def category_cardinality(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct values, NULL counted as one, per text column."""
    if columns is None:
        columns = [c for c in source_columns(df)
                   if isinstance(df.schema[c].dataType, T.StringType)]
    counts = value_counts_long(df, columns)
    return (counts.groupBy("column_name").agg(F.count(F.lit(1)).cast("long").alias("distinct_count"))
            .orderBy(F.col("distinct_count").desc(), "column_name"))


def describe(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max of numbers; distinct and top of text."""
    columns = columns or source_columns(df)
    numeric = [c for c in columns if _type_name(df.schema[c].dataType) in ("int", "double")]
    text = [c for c in columns if c not in numeric]
    parts = []
    if numeric:
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
            for c in numeric])).alias("p")).select("p.*").where(F.col("value").isNotNull())
        moments = pairs.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
            F.max("value").alias("max"))
        counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("ties"))
        quarts = quantiles_of_ranks(rank_counts(counts, "value", ["column_name"]), "value",
                                    [0.25, 0.5, 0.75], ["column_name"], ["q25", "median", "q75"])
        num = moments.join(quarts, "column_name", "left").select(
            "column_name", F.col("count").cast("long"), "mean",
            F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "q25", "median", "q75",
            "max", F.lit(None).cast("long").alias("unique_count"),
            F.lit(None).cast("string").alias("top_value"), F.lit(None).cast("long").alias("top_count"))
        parts.append(num)
    if text:
        counts = value_counts_long(df, text).where(F.col("value").isNotNull())
        top = counts.groupBy("column_name").agg(
            F.sum("n").cast("long").alias("count"), F.count(F.lit(1)).cast("long").alias("unique_count"),
            F.max("n").cast("long").alias("top_count"),
            F.min_by(F.col("value"), F.struct(-F.col("n"), F.col("value"))).alias("top_value"))
        txt = top.select(
            "column_name", "count", *[F.lit(None).cast("double").alias(c) for c in
                                      ["mean", "std", "min", "q25", "median", "q75", "max"]],
            "unique_count", "top_value", "top_count")
        parts.append(txt)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Columns with no non-NULL value still get a row.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(out, "column_name", "left").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "mean",
        "std", "min", "q25", "median", "q75", "max",
        F.when(F.col("column_name").isin(text) & F.col("unique_count").isNull(), F.lit(0))
        .otherwise(F.col("unique_count")).cast("long").alias("unique_count"), "top_value",
        "top_count")


def label_distribution(df: DataFrame, label: str = schema.LABEL) -> DataFrame:
    """Rows and share per label value, NULL included."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select(label, "row_count", (F.col("row_count") / F.col("_total")).alias("ratio")))


def label_domain(df: DataFrame, label: str = schema.LABEL) -> DataFrame:
    """Distinct label values, missing labels, and labels outside {0, 1}."""
    per_value = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.sort_array(F.collect_list(F.col(label))).alias("label_values"),
        F.coalesce(F.sum(F.when(F.col(label).isNull(), F.col("n"))), F.lit(0)).cast("long")
        .alias("label_missing"),
        F.coalesce(F.sum(F.when(F.col(label).isNull() | ~F.col(label).isin(0, 1), F.col("n"))),
                   F.lit(0)).cast("long").alias("label_invalid"))


def negative_values(df: DataFrame) -> DataFrame:
    cols = [c for c in schema.NON_NEGATIVE_COLUMNS if c in df.columns]
    row = df.agg(*[F.count_if(F.col(c) < 0).cast("long").alias(c) for c in cols])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("negative_count")) for c in cols]))
        .alias("r")).select("r.*")


def _total_nights() -> F.Column:
    return F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")


def stay_lengths(df: DataFrame) -> DataFrame:
    return df.agg(F.count_if(_total_nights() <= 0).cast("long").alias("nonpositive_stays"),
                  F.max(_total_nights()).cast("int").alias("max_total_stays"))


def bad_status_date() -> F.Column:
    return dates.parse_iso_date(F.col("reservation_status_date")).isNull()


def bad_arrival_date() -> F.Column:
    return dates.arrival_date(F.col("arrival_date_year"), F.col("arrival_date_month"),
                              F.col("arrival_date_day_of_month")).isNull()


def date_parsing(df: DataFrame) -> DataFrame:
    return df.agg(F.count_if(bad_status_date()).cast("long").alias("bad_status_date"),
                  F.count_if(bad_arrival_date()).cast("long").alias("bad_arrival_date"))


def duplicate_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows minus distinct rows over the source columns (NULL equals NULL)."""
    columns = columns or source_columns(df)
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long")
                      .alias("duplicate_rows"))


def id_candidates(columns: list[str]) -> list[str]:
    return [c for c in columns if _ID_NAME.match(c)]


def key_uniqueness(df: DataFrame) -> DataFrame:
    """For id-like columns: whether distinct values (NULL as one) equal the row count."""
    spark = df.sparkSession
    cands = id_candidates(df.columns)
    if not cands:
        return spark.createDataFrame([], "column_name string, is_unique boolean")
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    parts = []
    for c in cands:
        distinct = df.groupBy(c).agg(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).alias("d"))
        parts.append(distinct.crossJoin(rows).select(F.lit(c).alias("column_name"),
                                                     (F.col("d") == F.col("rows")).alias("is_unique")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_checks(df: DataFrame) -> DataFrame:
    """The 18 (check, value) counts of a raw booking table.

    The scalar checks share one aggregate pass; duplicates need one shuffle.
    """
    present = source_columns(df)
    others = [c for c in df.columns if c not in schema.SOURCE_NAMES
              and c not in (schema.ID_COLUMN, "received_at")]
    all_cols = present + others
    missing = [c for c in schema.EXPECTED_NAMES if c not in all_cols]
    extra = [c for c in all_cols if c not in schema.EXPECTED_NAMES]
    label = F.col(schema.LABEL)
    # Every check is reported; a column absent from the input has no negative values.
    neg = {f"negative_{c}": F.count_if(F.col(c) < 0) if c in df.columns else F.lit(0)
           for c in schema.NON_NEGATIVE_COLUMNS}
    ids = id_candidates(present)
    aggs = {
        "row_count": F.count(F.lit(1)),
        "label_missing": F.count_if(label.isNull()),
        "label_invalid": F.count_if(label.isNull() | ~label.isin(0, 1)),
        **neg,
        "nonpositive_total_stays": F.count_if(_total_nights() <= 0),
        "max_total_stays": F.max(_total_nights()),
        "bad_status_date": F.count_if(bad_status_date()),
        "bad_arrival_date": F.count_if(bad_arrival_date()),
    }
    scalars = df.agg(*[v.cast("long").alias(k) for k, v in aggs.items()])
    dups = duplicate_rows(df, present)
    row = scalars.crossJoin(dups).select(
        "*", F.lit(len(all_cols)).cast("long").alias("column_count"),
        F.lit(len(missing)).cast("long").alias("missing_expected_columns"),
        F.lit(len(extra)).cast("long").alias("extra_columns"),
        F.lit(len(ids)).cast("long").alias("id_columns"))
    order = ["row_count", "column_count", "missing_expected_columns", "extra_columns",
             "label_missing", "label_invalid", *neg.keys(), "nonpositive_total_stays",
             "max_total_stays", "bad_status_date", "bad_arrival_date", "duplicate_rows",
             "id_columns"]
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("check"), F.col(k).alias("value")) for k in order])).alias("r")
    ).select("r.*")
