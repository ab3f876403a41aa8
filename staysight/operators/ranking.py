"""Exact running counts, ranks and quantiles that scale past one task.

A plain ``Window.orderBy`` without a partition, or one partitioned by a key
that holds a third of the rows, runs in a single task. These operators avoid
that: rows are range-partitioned on (group, order) so that a hot group is cut
into many contiguous ranges, each range is summed locally, and per-range
totals (one row per range and group touched, at most groups + ranges rows)
become offsets that are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.session import stage

_BUCKET = "_range_bucket"

def _bucket_count(df: DataFrame, num_buckets: int | None) -> int:
    if num_buckets:
        return num_buckets
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _as_sort(col: str | Column) -> Column:
    return F.col(col).asc_nulls_last() if isinstance(col, str) else col


def prefix_totals(df: DataFrame, order: Sequence[str | Column], group: Sequence[str] = (),
                  sums: Sequence[str] = (), prefix: str = "before",
                  num_buckets: int | None = None) -> DataFrame:
    """Add, per row, totals over the rows of its group that come strictly earlier.

    ``order`` must be a total order within each group (end it with a unique
    id); string names sort ascending with NULLs last. Adds ``{prefix}_count``
    and ``{prefix}_{c}`` (the sum of ``c``, 0 when there is no earlier row) for
    every ``c`` in ``sums``. A NULL group is a group of its own.
    """
    group = list(group)
    order_cols = [_as_sort(c) for c in order]
    buckets = _bucket_count(df, num_buckets)
    # The range bounds come from a sample drawn when the exchange is planned, so
    # two separately planned reads of one range exchange may disagree. Both
    # reads below go through one stored result of a single exchange.
    ranged = stage(df.repartitionByRange(buckets, *[F.col(g).asc_nulls_first() for g in group],
                                         *order_cols)
                   .withColumn(_BUCKET, F.spark_partition_id()))
    w_local = (Window.partitionBy(_BUCKET, *group).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.select(
        "*",
        F.count(F.lit(1)).over(w_local).alias("_local_count"),
        *[F.coalesce(F.sum(c).over(w_local), F.lit(0)).alias(f"_local_{c}") for c in sums],
    )
    totals = ranged.groupBy(_BUCKET, *group).agg(
        F.count(F.lit(1)).alias("_bucket_count"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"_bucket_{c}") for c in sums],
    )
    w_offset = (Window.partitionBy(*group).orderBy(_BUCKET)
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *[F.col(g).alias(f"_o_{g}") for g in group], F.col(_BUCKET).alias("_o_bucket"),
        F.coalesce(F.sum("_bucket_count").over(w_offset), F.lit(0)).alias("_offset_count"),
        *[F.coalesce(F.sum(f"_bucket_{c}").over(w_offset), F.lit(0)).alias(f"_offset_{c}")
          for c in sums],
    )
    cond = [local[_BUCKET] == offsets["_o_bucket"]]
    cond += [local[g].eqNullSafe(offsets[f"_o_{g}"]) for g in group]
    joined = local.join(offsets, cond, "inner")
    out = joined.select(
        *[local[c] for c in df.columns],
        (F.col("_offset_count") + F.col("_local_count")).cast("long").alias(f"{prefix}_count"),
        *[(F.col(f"_offset_{c}") + F.col(f"_local_{c}")).alias(f"{prefix}_{c}") for c in sums],
    )
    return out


def row_number_by(df: DataFrame, order: Sequence[str | Column], name: str,
                  group: Sequence[str] = (), num_buckets: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (within ``group``), without a one-task window."""
    out = prefix_totals(df, order, group, prefix="_rn", num_buckets=num_buckets)
    return out.withColumn(name, (F.col("_rn_count") + 1).cast("long")).drop("_rn_count")


def distinct_counts(df: DataFrame, value: str, group: Sequence[str] = ()) -> DataFrame:
    """(group, value, ties) for the non-NULL values, aggregated map-side first."""
    return (df.where(F.col(value).isNotNull()).groupBy(*group, value)
            .agg(F.count(F.lit(1)).alias("ties")))


def rank_counts(counts: DataFrame, value: str, group: Sequence[str] = (),
                num_buckets: int | None = None) -> DataFrame:
    """Rank statistics of pre-counted distinct values (columns group, value, ties).

    Adds ``below`` (rows strictly smaller), ``n`` (rows of the group) and
    ``avg_rank`` = below + (ties + 1) / 2.
    """
    group = list(group)
    ranked = prefix_totals(counts, [value], group, sums=["ties"], prefix="_pre",
                           num_buckets=num_buckets)
    ranked = ranked.withColumnRenamed("_pre_ties", "below").drop("_pre_count")
    if group:
        totals = ranked.groupBy(*group).agg(F.sum("ties").alias("n"))
        totals = totals.select(*[F.col(g).alias(f"_n_{g}") for g in group], "n")
        cond = [F.col(g).eqNullSafe(F.col(f"_n_{g}")) for g in group]
        ranked = ranked.join(totals, cond, "left").drop(*[f"_n_{g}" for g in group])
    else:
        total = ranked.agg(F.sum("ties").alias("n"))
        ranked = ranked.crossJoin(F.broadcast(total))
    return ranked.withColumn("avg_rank", F.col("below") + (F.col("ties") + 1) / F.lit(2.0))


def value_ranks(df: DataFrame, value: str, group: Sequence[str] = (),
                num_buckets: int | None = None) -> DataFrame:
    """One row per (group, distinct non-NULL value) with ties, below, n and avg_rank."""
    return rank_counts(distinct_counts(df, value, group), value, group, num_buckets)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    group: Sequence[str] = (), names: Sequence[str] | None = None,
                    num_buckets: int | None = None) -> DataFrame:
    """Linearly interpolated quantiles of the non-NULL values, one row per group.

    Position h = (n - 1) * p over the sorted values; the result interpolates
    between the values at floor(h) and ceil(h). Only the distinct values are
    ranked, so a hot value costs one row.
    """
    return quantiles_of_ranks(value_ranks(df, value, group, num_buckets), value, probs, group,
                              names)


def quantiles_of_ranks(ranks: DataFrame, value: str, probs: Sequence[float],
                       group: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """Pick and interpolate the order statistics from a rank table."""
    group = list(group)
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    aggs = []
    for p, name in zip(probs, names):
        h = (F.col("n") - 1) * F.lit(float(p))
        lo = F.floor(h)
        hi = F.ceil(h)
        covers_lo = (F.col("below") <= lo) & (lo < F.col("below") + F.col("ties"))
        covers_hi = (F.col("below") <= hi) & (hi < F.col("below") + F.col("ties"))
        ranks = ranks.withColumn(f"_lo_{name}", F.when(covers_lo, F.col(value)))
        ranks = ranks.withColumn(f"_hi_{name}", F.when(covers_hi, F.col(value)))
        ranks = ranks.withColumn(f"_fr_{name}", F.when(covers_lo, h - lo))
        aggs += [F.max(f"_lo_{name}").alias(f"_lo_{name}"), F.max(f"_hi_{name}").alias(f"_hi_{name}"),
                 F.max(f"_fr_{name}").alias(f"_fr_{name}")]
    out = ranks.groupBy(*group).agg(*aggs)
    return out.select(*group, *[
        (F.col(f"_lo_{n}").cast("double")
         + F.col(f"_fr_{n}") * (F.col(f"_hi_{n}").cast("double") - F.col(f"_lo_{n}").cast("double")))
        .alias(n) for n in names])


def quantile_values(df: DataFrame, value: str, probs: Sequence[float]) -> list[float | None]:
    """Exact linearly interpolated quantiles of a column, as Python floats.

    The distinct values are counted once and ranked with range-partitioned
    prefix sums; only the bracketing values are read back.
    """
    row = exact_quantiles(df, value, probs).first()
    return [row[i] for i in range(len(probs))] if row else [None] * len(probs)


def percentile_p(df: DataFrame, value: str, out: str, inverted: bool = False,
                 num_buckets: int | None = None, among: DataFrame | None = None) -> DataFrame:
    """Attach p = average rank / N of ``value`` among all rows, or those of ``among`` (NULL stays NULL).

    The inverted form is (1 - p) + 1 / N, evaluated in that order.
    """
    ranks = value_ranks(df if among is None else among, value, num_buckets=num_buckets)
    p = F.col("avg_rank") / F.col("n")
    if inverted:
        p = (F.lit(1.0) - p) + F.lit(1.0) / F.col("n")
    # Stored, so that a join with few values is known to be small before it is planned.
    lookup = stage(ranks.select(F.col(value).alias("_rank_value"), p.alias(out)))
    joined = df.join(lookup, df[value].eqNullSafe(lookup["_rank_value"]), "left")
    return joined.drop("_rank_value")


def score_starts(ranks: DataFrame, value: str, inverted: bool = False,
                 score_min: int = 1, score_max: int = 5) -> list[tuple]:
    """(smallest value, score) of every score that occurs, largest value first.

    A score is ceil(p * max) clipped to [min, max]. It only rises (inverted: falls) with the
    value, so these few values stand for the score of every row.
    """
    p = F.col("avg_rank") / F.col("n")
    if inverted:
        p = (F.lit(1.0) - p) + F.lit(1.0) / F.col("n")
    score = F.greatest(F.lit(score_min), F.least(F.lit(score_max), F.ceil(p * F.lit(float(score_max))))).cast("int")
    found = ranks.groupBy(score.alias("score")).agg(F.min(value).alias("start")).orderBy(F.desc("start")).collect()
    return [(r["start"], r["score"]) for r in found]


def score_from(value: Column, starts: list[tuple]) -> Column:
    """The score that ``score_starts`` found for a value; NULL stays NULL."""
    return F.coalesce(*[F.when(value >= F.lit(start), F.lit(score)) for start, score in starts], F.lit(None).cast("int"))


def percentile_score(df: DataFrame, value: str, out: str, inverted: bool = False,
                     score_min: int = 1, score_max: int = 5,
                     num_buckets: int | None = None) -> DataFrame:
    """Score ceil(p * max) clipped to [min, max]; equal values share a score."""
    starts = score_starts(value_ranks(df, value, num_buckets=num_buckets), value, inverted, score_min, score_max)
    return df.withColumn(out, score_from(F.col(value), starts))


def percentile_scores(df: DataFrame, value: str, outs: dict[str, bool], score_min: int = 1,
                      score_max: int = 5, num_buckets: int | None = None) -> DataFrame:
    """Several percentile scores of one column from a single rank table.

    ``outs`` maps each output name to whether it is the inverted form.
    """
    ranks = value_ranks(df, value, num_buckets=num_buckets)
    p = F.col("avg_rank") / F.col("n")
    cols = [F.col(value).alias("_rank_value")]
    for name, inverted in outs.items():
        q = (F.lit(1.0) - p) + F.lit(1.0) / F.col("n") if inverted else p
        raw = F.ceil(q * F.lit(float(score_max)))
        clipped = (F.when(raw < score_min, F.lit(score_min)).when(raw > score_max, F.lit(score_max))
                   .otherwise(raw))
        cols.append(clipped.cast("int").alias(name))
    lookup = ranks.select(*cols)
    return df.join(lookup, df[value].eqNullSafe(lookup["_rank_value"]), "left").drop("_rank_value")
