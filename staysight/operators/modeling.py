"""Model preparation: split, encode, scale, filter and evaluate booking features.

Everything is fitted on the training split and applied to all rows. Fitted
state is small (quotas, encodings, vocabularies, moments) and lives in tiny
DataFrames or Python dicts; the booking rows themselves never leave the
executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight import schema
from staysight.functions.labels import sanitized_name
from staysight.operators.ranking import rank_counts
from staysight.session import stage

ID = schema.ID_COLUMN
LABEL = schema.LABEL
SEED = 42
HOLDOUT_SHARE = 0.3
TEST_SHARE_OF_HOLDOUT = 1 / 3
SMOOTHING = 20
SAMPLE_ROWS = 30_000
#: Leading hexadecimal digits of the seeded order by which rows are counted.
ORDER_DIGITS = 3


# ---------------------------------------------------------------- candidates


def candidate_features(cleaned: DataFrame) -> DataFrame:
    """Model inputs: every column but the id, label, outcome columns and dates."""
    drop = {ID, LABEL, *schema.LEAKAGE_COLUMNS}
    rows = []
    for f in cleaned.schema.fields:
        if f.name in drop or isinstance(f.dataType, (T.DateType, T.TimestampType,
                                                     T.TimestampNTZType)):
            continue
        kind = "categorical" if isinstance(f.dataType, T.StringType) else "numeric"
        rows.append((f.name, kind))
    return cleaned.sparkSession.createDataFrame(rows, "column_name string, kind string")


@dataclass(frozen=True)
class ModelInputs:
    """Which columns a model reads, by how they are prepared."""

    scaled: list[str]
    encoded: list[str]
    indicated: list[str]

    @property
    def names(self) -> list[str]:
        return [*self.scaled, *self.encoded, *self.indicated]


#: The inputs of a model on plain cleaned bookings.
BOOKING_INPUTS = ModelInputs(schema.SCALED_INPUTS, schema.TARGET_ENCODED_INPUTS, schema.ONE_HOT_INPUTS)


def inputs_of(table: DataFrame, encoded: list[str]) -> ModelInputs:
    """Every candidate column of a table: ``encoded`` ones by target, other text by indicators, numbers scaled."""
    kinds = [tuple(r) for r in candidate_features(table).collect()]
    return ModelInputs([c for c, kind in kinds if kind == "numeric" and c not in encoded],
                       [c for c in encoded if c in table.columns],
                       [c for c, kind in kinds if kind == "categorical" and c not in encoded])


# ---------------------------------------------------------------- split


def split_sizes(n: int) -> tuple[int, int, int]:
    """(train, validation, test) sizes: held out = ceil(0.3 n), test = ceil(held / 3)."""
    held = math.ceil(HOLDOUT_SHARE * n - 1e-12)
    test = math.ceil(held * TEST_SHARE_OF_HOLDOUT - 1e-12)
    return n - held, held - test, test


def largest_remainder(total: int, counts: dict[int, int]) -> dict[int, int]:
    """Share ``total`` over labels in proportion to ``counts``; ties go to the smaller label."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    base = {k: total * c // n for k, c in counts.items()}
    rema = {k: total * c % n for k, c in counts.items()}
    left = total - sum(base.values())
    for k in sorted(counts, key=lambda k: (-rema[k], k))[:left]:
        base[k] += 1
    return base


def md5_order(seed_text: str, id_col: str = ID) -> Column:
    """Lowercase hex md5 of ``seed_text`` followed by the id in decimal."""
    return F.md5(F.concat(F.lit(seed_text), F.col(id_col).cast("string")))


@dataclass
class SplitPlan:
    quotas: dict[int, tuple[int, int]]  # label -> (test, validation)
    sizes: tuple[int, int, int]


def plan_split(df: DataFrame) -> SplitPlan:
    counts = {r[LABEL]: r["n"] for r in df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    sizes = split_sizes(n)
    test_q = largest_remainder(sizes[2], counts)
    val_q = largest_remainder(sizes[1], counts)
    return SplitPlan({k: (test_q[k], val_q[k]) for k in counts}, sizes)


def _row_at(keyed: DataFrame, label: int, counts: list[tuple[str, int]], position: int) -> tuple[str, int] | None:
    """(_order, row_id) of the row of ``label`` that comes after ``position`` others, None after the last.

    ``counts`` has the label's rows per leading digits of their order, so only the rows that
    share these digits with the row in question are sorted.
    """
    for digits, n in counts:
        if position < n:
            near = keyed.where((F.col(LABEL) == label) & (F.substring("_order", 1, ORDER_DIGITS) == digits))
            return tuple(near.select("_order", ID).orderBy("_order", ID).offset(position).limit(1).first())
        position -= n
    return None


def _comes_before(row: tuple[str, int] | None) -> Column:
    if row is None:
        return F.lit(True)
    order, row_id = row
    return (F.col("_order") < order) | ((F.col("_order") == order) & F.coalesce(F.col(ID) < F.lit(row_id), F.lit(False)))


def stratified_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``dataset_split``: per label, the first test quota of rows in seeded md5
    order are test, the next validation quota validation, the rest train.

    Only the rows at which a split ends are looked up; the table itself is neither sorted nor shuffled.
    """
    plan = plan_split(df)
    # Rows without an id come last.
    keyed = df.withColumn("_order", F.coalesce(md5_order(f"{seed}:"), F.lit("~")))
    counts: dict[int, list[tuple[str, int]]] = {label: [] for label in plan.quotas}
    for r in keyed.groupBy(LABEL, F.substring("_order", 1, ORDER_DIGITS).alias("digits")).count().orderBy("digits").collect():
        counts[r[LABEL]].append((r["digits"], r["count"]))
    split = F.lit("train")
    for label, (test, validation) in plan.quotas.items():
        ends = [_comes_before(_row_at(keyed, label, counts[label], n)) for n in (test, test + validation)]
        split = F.when(F.col(LABEL) == label, F.when(ends[0], "test").when(ends[1], "validation").otherwise("train")).otherwise(split)
    return keyed.withColumn("dataset_split", split).drop("_order")


def split_report(split: DataFrame) -> DataFrame:
    """Rows and label rate per split."""
    return split.groupBy("dataset_split").agg(F.count(F.lit(1)).alias("rows"),
                                              F.avg(F.col(LABEL).cast("double")).alias("label_rate"))


def train_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("dataset_split") == "train")


# ---------------------------------------------------------------- target encoding


def target_encoding_fit(split: DataFrame, columns: list[str] | None = None,
                        smoothing: int = SMOOTHING) -> DataFrame:
    """(column_name, value, train_count, encoded) on training rows; NULL is a value."""
    columns = columns or schema.TARGET_ENCODED_INPUTS
    train = train_rows(split)
    g = train.agg(F.avg(F.col(LABEL).cast("double")).alias("_g"))
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("p"), LABEL).select("p.*", LABEL)
    stats = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("train_count"),
                                                    F.sum(LABEL).alias("_pos"))
    return stats.crossJoin(F.broadcast(g)).select(
        "column_name", "value", F.col("train_count").cast("long"),
        ((F.col("_pos") + F.lit(float(smoothing)) * F.col("_g"))
         / (F.col("train_count") + F.lit(float(smoothing)))).alias("encoded"))


def training_mean(split: DataFrame) -> float:
    return train_rows(split).agg(F.avg(F.col(LABEL).cast("double"))).first()[0]


def target_encoding_apply(df: DataFrame, mappings: DataFrame, global_mean: float,
                          columns: list[str] | None = None) -> DataFrame:
    """Add ``{col}_target_encoded``; NULL matches NULL, unseen values get the training mean."""
    columns = columns or schema.TARGET_ENCODED_INPUTS
    out = df
    for c in columns:
        m = mappings.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_te_v_{c}"), F.col("encoded").alias(f"_te_e_{c}"))
        out = out.join(m, out[c].cast("string").eqNullSafe(F.col(f"_te_v_{c}")), "left")
        out = out.withColumn(f"{c}_target_encoded",
                             F.coalesce(F.col(f"_te_e_{c}"), F.lit(float(global_mean))))
        out = out.drop(f"_te_v_{c}", f"_te_e_{c}")
    return out


# ---------------------------------------------------------------- one-hot


class NameCollision(ValueError):
    """Two indicator columns would get one sanitised name."""


class TooManyValues(ValueError):
    """A column has too many different values to give each its own indicator."""


#: Each value becomes a column of the model matrix, so their number must stay small.
MAX_INDICATORS = 5000


def one_hot_vocabulary(split: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(source_column, value, feature_name) for every non-NULL training value; none dropped.

    Two values whose names become equal are an error.
    """
    columns = columns or schema.ONE_HOT_INPUTS
    long = train_rows(split).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("source_column"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    vocabulary = stage(long.distinct().withColumn("feature_name", sanitized_name(F.concat_ws("_", "source_column", "value"))))
    shared = vocabulary.groupBy("feature_name").agg(F.count("*").alias("n"), F.min(F.struct("source_column", "value")).alias("a"),
                                                    F.max(F.struct("source_column", "value")).alias("b")).where("n > 1").first()
    if shared:
        raise NameCollision(f"{tuple(shared['a'])} and {tuple(shared['b'])} both map to {shared['feature_name']!r}")
    return vocabulary


def indicators(vocabulary: DataFrame) -> list[tuple[str, str, str]]:
    """The vocabulary as a list, for building a matrix; more than ``MAX_INDICATORS`` values are an error."""
    rows = vocabulary.limit(MAX_INDICATORS + 1).collect()
    if len(rows) > MAX_INDICATORS:
        raise TooManyValues(f"more than {MAX_INDICATORS} values to give a column each")
    return sorted((r["source_column"], r["value"], r["feature_name"]) for r in rows)


def indicator_columns(vocab_rows: list[tuple[str, str, str]]) -> dict[str, Column]:
    return {name: F.when(F.col(c) == F.lit(v), 1.0).otherwise(0.0)
            for c, v, name in vocab_rows}


# ---------------------------------------------------------------- scaling


class NullInputError(ValueError):
    """A numeric model input has missing values."""


def numeric_null_counts(split: DataFrame, columns: list[str] | None = None) -> DataFrame:
    columns = columns or schema.SCALED_INPUTS
    return split.groupBy("dataset_split").agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def check_numeric_inputs(split: DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or schema.SCALED_INPUTS
    bad = []
    for r in numeric_null_counts(split, columns).collect():
        bad += [(c, r["dataset_split"], r[c]) for c in columns if r[c]]
    if bad:
        raise NullInputError(f"missing numeric inputs (column, split, count): {bad}")


def standard_scale_fit(split: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Training mean and population std per numeric input; divisor 1 for a constant."""
    columns = columns or schema.SCALED_INPUTS
    train = train_rows(split)
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"{c}__m") for c in columns],
                    *[F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__s") for c in columns])
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__m").alias("mean"),
                 F.col(f"{c}__s").alias("std_pop")) for c in columns])).alias("r")).select("r.*")
    return stacked.withColumn("divisor", F.when(F.col("std_pop") == 0, F.lit(1.0))
                              .otherwise(F.col("std_pop")))


def scaled_columns(moments: list[tuple[str, float, float]]) -> dict[str, Column]:
    return {f"{c}_scaled": (F.col(c).cast("double") - F.lit(m)) / F.lit(d) for c, m, d in moments}


# ---------------------------------------------------------------- matrix


@dataclass
class FittedPreparation:
    """Everything fitted on the training rows."""

    global_mean: float
    encodings: DataFrame
    vocabulary: list[tuple[str, str, str]]
    moments: list[tuple[str, float, float]]
    encoded: list[str]

    @property
    def scaled_names(self) -> list[str]:
        return [f"{c}_scaled" for c, _, _ in self.moments]

    @property
    def encoded_names(self) -> list[str]:
        return [f"{c}_target_encoded" for c in self.encoded]

    @property
    def indicator_names(self) -> list[str]:
        return [name for _, _, name in self.vocabulary]

    @property
    def matrix_columns(self) -> list[str]:
        return self.scaled_names + self.encoded_names + self.indicator_names


def fit_preparation(split: DataFrame, inputs: ModelInputs = BOOKING_INPUTS) -> FittedPreparation:
    """Fit every preparation step on the training rows.

    Null counts per split, the training label mean and the scaling moments
    come from one aggregate pass; encodings and the vocabulary from two more.
    """
    columns = inputs.scaled
    train = F.col("dataset_split") == "train"
    aggs = [F.avg(F.when(train, F.col(LABEL).cast("double"))).alias("_g")]
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(F.when(train, x)).alias(f"{c}__m"), F.stddev_pop(F.when(train, x)).alias(f"{c}__s")]
        aggs += [F.count_if(F.col(c).isNull() & (F.col("dataset_split") == s)).alias(f"{c}__null_{s}")
                 for s in schema.SPLITS]
    row = split.agg(*aggs).first()
    bad = [(c, s, row[f"{c}__null_{s}"]) for c in columns for s in schema.SPLITS
           if row[f"{c}__null_{s}"]]
    if bad:
        raise NullInputError(f"missing numeric inputs (column, split, count): {bad}")
    moments = []
    for c in columns:
        sd = row[f"{c}__s"]
        moments.append((c, row[f"{c}__m"], 1.0 if not sd else sd))
    enc = stage(target_encoding_fit(split, inputs.encoded))
    return FittedPreparation(row["_g"], enc, indicators(one_hot_vocabulary(split, inputs.indicated)), moments, inputs.encoded)


def model_matrix(split: DataFrame, fitted: FittedPreparation) -> DataFrame:
    """row_id, label, split, then scaled, target-encoded and indicator columns."""
    encoded = target_encoding_apply(split, fitted.encodings, fitted.global_mean, fitted.encoded)
    cols = {**scaled_columns(fitted.moments),
            **{n: F.col(n) for n in fitted.encoded_names},
            **indicator_columns(fitted.vocabulary)}
    return encoded.select(ID, LABEL, "dataset_split", *[v.alias(k) for k, v in cols.items()])


def matrix_statistics(train: DataFrame, columns: list[str]) -> DataFrame:
    """Per matrix column over training rows: population variance, smallest and largest value,
    and the covariance and standard deviations needed for the correlation with the label.

    Each row is one vector, summarised per label value; the few summaries are then combined.
    """
    vectors = VectorAssembler(inputCols=columns, outputCol="_x", handleInvalid="keep").transform(
        train.select(F.col(LABEL).cast("double").alias("_y"), *columns))
    summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(F.col("_x")).alias("s")
    groups = [(r["_y"], r["s"]["count"], *(r["s"][m].toArray() for m in ("mean", "variance", "min", "max")))
              for r in vectors.groupBy("_y").agg(summary).collect()]
    fields = "feature_name string, variance double, mn double, mx double, cov double, sd double, _ysd double"
    if not groups:
        return train.sparkSession.createDataFrame([], fields)
    label, n, mean, variance, least, most = (np.array(part, float) for part in zip(*groups))
    share = n / n.sum()
    centre, label_centre = share @ mean, share @ label
    spread = share @ ((variance * np.maximum(n - 1, 0)[:, None] / n[:, None]) + (mean - centre) ** 2)
    # A constant column has no variance, whatever rounding leaves of it.
    least, most = least.min(0), most.max(0)
    spread = np.where(most > least, spread, 0.0)
    covariance = (share * (label - label_centre)) @ (mean - centre)
    label_spread = float(np.sqrt(share @ (label - label_centre) ** 2))
    rows = zip(columns, *(part.tolist() for part in (spread, least, most, covariance, np.sqrt(spread))), [label_spread] * len(columns))
    return train.sparkSession.createDataFrame(list(rows), fields)


def variance_of(stats: DataFrame) -> DataFrame:
    return stats.select("feature_name", "variance",
                        (F.col("mx") > F.col("mn")).alias("kept_by_variance_threshold"))


def correlation_of(stats: DataFrame) -> DataFrame:
    kept = stats.where(F.col("mx") > F.col("mn"))
    corr = F.coalesce(F.try_divide(F.col("cov"), F.col("sd") * F.col("_ysd")), F.lit(0.0))
    return kept.select("feature_name", corr.alias("target_correlation"),
                       F.abs(corr).alias("abs_target_correlation"))


def variance_filter(matrix: DataFrame, columns: list[str]) -> DataFrame:
    return variance_of(matrix_statistics(train_rows(matrix), columns))


def target_correlation(matrix: DataFrame, kept: list[str]) -> DataFrame:
    return correlation_of(matrix_statistics(train_rows(matrix), kept))


def correlation_matrix(train: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair (0 when undefined, 1 on the diagonal).

    Each row is one vector, so that a pair costs one product a row.
    """
    vectors = VectorAssembler(inputCols=columns, outputCol="_x").transform(train.select(*columns))
    if vectors.isEmpty():
        found = np.zeros((len(columns), len(columns)))
    else:
        found = np.nan_to_num(Correlation.corr(vectors, "_x").first()[0].toArray())
    out = [(a, b, 1.0 if i == j else float(found[i, j])) for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return train.sparkSession.createDataFrame(out, "feature_a string, feature_b string, correlation double")


def bounded_sample(split: DataFrame, rows: int = SAMPLE_ROWS, seed: int = SEED) -> DataFrame:
    """The first ``rows`` training rows in seeded md5 order (a sampling operator).

    Rows are counted by the leading digits of their order. Only those that share their digits
    with the last row of the sample are sorted; the table is not shuffled.
    """
    # Rows without an id come last.
    keyed = train_rows(split).select(ID, F.coalesce(md5_order(f"sample:{seed}:"), F.lit("~")).alias("_order"))
    digits = F.substring("_order", 1, ORDER_DIGITS)
    left = rows
    for r in keyed.groupBy(digits.alias("digits")).count().orderBy("digits").collect():
        if left < r["count"]:
            last = keyed.where(digits == r["digits"]).orderBy("_order", ID).limit(left)
            return keyed.where(digits < r["digits"]).unionByName(last).select(ID)
        left -= r["count"]
    return keyed.select(ID)


# ---------------------------------------------------------------- AUC


def auc_by_split(df: DataFrame, score: str, label: str = LABEL,
                 split: str = "dataset_split") -> DataFrame:
    """Rank-sum ROC AUC per split; equal scores share the average rank."""
    counts = df.groupBy(split, score).agg(F.count(F.lit(1)).alias("ties"),
                                          F.sum(F.col(label).cast("long")).alias("_pos"))
    ranked = rank_counts(counts.where(F.col(score).isNotNull()), score, [split])
    per = ranked.groupBy(split).agg(
        F.sum("ties").alias("rows"), F.sum("_pos").alias("n1"),
        F.sum(F.col("_pos") * F.col("avg_rank")).alias("r1"))
    n0 = F.col("rows") - F.col("n1")
    auc = F.when((F.col("n1") > 0) & (n0 > 0),
                 (F.col("r1") - F.col("n1") * (F.col("n1") + 1) / 2) / (F.col("n1") * n0))
    return per.select(split, F.col("rows").cast("long").alias("rows"), auc.alias("auc"))


def calibration(scores: DataFrame, score: str, bands: int = 10) -> DataFrame:
    """Rows, mean score and label rate in equal bands of the score, per split; empty bands have NULL rates."""
    lower = [i / bands for i in range(1, bands)]
    band = sum((F.when(F.col(score) >= edge, 1).otherwise(0) for edge in lower), F.lit(1))
    found = scores.groupBy("dataset_split", band.alias("band")).agg(
        F.count("*").alias("rows"), F.avg(score).alias("predicted_rate"), F.avg(F.col(LABEL).cast("double")).alias("observed_rate"))
    every = scores.sparkSession.createDataFrame([(s, b) for s in schema.SPLITS for b in range(1, bands + 1)],
                                                "dataset_split string, band int")
    return every.join(found, ["dataset_split", "band"], "left").fillna(0, ["rows"])


# ---------------------------------------------------------------- mutual information


def _digamma(x: Column) -> Column:
    """psi(x) for x >= 1: six recurrence steps, then the asymptotic series."""
    y = x + F.lit(6.0)
    series = (F.log(y) - F.lit(0.5) / y - F.lit(1 / 12) / (y * y) + F.lit(1 / 120) / F.pow(y, 4)
              - F.lit(1 / 252) / F.pow(y, 6) + F.lit(1 / 240) / F.pow(y, 8))
    shift = sum((F.lit(1.0) / (x + F.lit(float(i))) for i in range(6)), F.lit(0.0))
    return series - shift


def mutual_information(sample: DataFrame, columns: list[str], k: int = 3,
                       noise: float = 1e-10) -> DataFrame:
    """Nearest-neighbour estimate (Ross 2014) of I(feature; label) in nats, per feature.

    Per feature: the distance to the k-th nearest same-label neighbour (among
    k lags and k leads in sorted order), then m = points of any label strictly
    closer, counted by running totals over the points merged with probes at
    x -/+ radius. Each window is bounded by the sample size. Ties are broken
    by a tiny noise derived from the row id and feature, so the estimate is
    repeatable.
    """
    long = sample.select(ID, LABEL, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in columns]))
        .alias("p")).select(ID, LABEL, "p.*")
    scale = long.groupBy("feature").agg(F.sqrt(F.avg(F.col("x") * F.col("x"))).alias("_rms"),
                                        F.avg(F.abs("x")).alias("_mabs"))
    jitter = (F.xxhash64(F.col(ID), F.col("feature")) % 1_000_003) / F.lit(1_000_003.0) - 0.5
    pts = long.join(F.broadcast(scale), "feature").select(
        ID, LABEL, "feature",
        (F.coalesce(F.try_divide(F.col("x"), F.col("_rms")), F.col("x"))
         + F.lit(noise) * jitter).alias("x"))
    by_label = Window.partitionBy("feature", LABEL)
    w = by_label.orderBy("x", ID)
    gaps = [F.col("x") - F.lag("x", i).over(w) for i in range(1, k + 1)]
    gaps += [F.lead("x", i).over(w) - F.col("x") for i in range(1, k + 1)]
    cnt = F.count(F.lit(1)).over(by_label)
    pts = pts.select("*", cnt.alias("n_label"), F.array(*gaps).alias("_gaps"))
    pts = pts.where(F.col("n_label") > 1)
    kk = F.least(F.lit(k), F.col("n_label") - 1)
    pts = pts.withColumn("k_used", kk).withColumn(
        "radius", F.element_at(F.array_sort(F.filter("_gaps", lambda g: g.isNotNull())),
                               kk.cast("int"))).drop("_gaps")
    data = pts.select("feature", F.col("x").alias("v"), F.lit(1).alias("kind"), ID,
                      F.lit(1).alias("is_point"))
    hi = pts.select("feature", (F.col("x") + F.col("radius")).alias("v"), F.lit(0).alias("kind"),
                    ID, F.lit(0).alias("is_point"))
    lo = pts.select("feature", (F.col("x") - F.col("radius")).alias("v"), F.lit(2).alias("kind"),
                    ID, F.lit(0).alias("is_point"))
    merged = data.unionByName(hi).unionByName(lo)
    run = F.sum("is_point").over(Window.partitionBy("feature").orderBy("v", "kind", ID)
                                 .rowsBetween(Window.unboundedPreceding, 0))
    counted = merged.withColumn("_run", run).where(F.col("is_point") == 0)
    m = counted.groupBy("feature", ID).agg(
        (F.max(F.when(F.col("kind") == 0, F.col("_run")))
         - F.max(F.when(F.col("kind") == 2, F.col("_run")))).alias("m"))
    joined = pts.join(m, ["feature", ID])
    per = joined.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg(_digamma(F.col("k_used").cast("double"))).alias("pk"),
        F.avg(_digamma(F.col("n_label").cast("double"))).alias("pn"),
        F.avg(_digamma(F.greatest(F.col("m"), F.lit(1)).cast("double"))).alias("pm"))
    mi = _digamma(F.col("n").cast("double")) + F.col("pk") - F.col("pn") - F.col("pm")
    return per.select(F.col("feature").alias("feature_name"),
                      F.greatest(mi, F.lit(0.0)).alias("mutual_information"))


INFORMATION_BINS = 20


def binned_information(train: DataFrame, columns: list[str], exact: list[str] = ()) -> DataFrame:
    """How much each column tells about the label, in nats, over all rows of ``train``.

    Numbers, rounded to six places, are cut into up to twenty bins of about equal size;
    equal values share a bin. Text and the ``exact`` columns have a bin for every value,
    and NULL has its own. Returns column_name, bins (not empty), information and
    chance_level, about what an unrelated column would show.
    """
    kinds = dict(train.dtypes)
    as_text = {c for c in columns if c in exact or kinds[c] == "string"}
    pairs = [F.struct(F.lit(c).alias("column_name"),
                      (F.col(c).cast("string") if c in as_text else F.lit(None).cast("string")).alias("text"),
                      # Adding 0 makes a negative zero a plain one.
                      (F.lit(None).cast("double") if c in as_text else F.round(F.col(c).cast("double"), 6) + 0.0).alias("number"))
             for c in columns]
    counts = stage(train.select(F.explode(F.array(*pairs)).alias("p"), F.col(LABEL).alias("_y")).select("p.*", "_y")
                   .groupBy("column_name", "text", "number", "_y").agg(F.count("*").alias("n")))
    numbers = counts.where("number is not null").groupBy("column_name", "number").agg(F.sum("n").alias("ties"))
    ranked = rank_counts(numbers, "number", ["column_name"])
    # ceil(20 r / n) in whole numbers, with r = below + (ties + 1) / 2.
    twice = INFORMATION_BINS * (2 * F.col("below") + F.col("ties") + 1)
    ranked = ranked.select("column_name", "number", twice.alias("_twice"), F.col("n").alias("_n")) \
        .selectExpr("column_name", "number", "cast((_twice + 2 * _n - 1) div (2 * _n) as string) as bin")
    binned = counts.join(ranked, ["column_name", "number"], "left").groupBy(
        "column_name", F.coalesce("bin", "text").alias("bin"), "_y").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    of_bin = F.sum("n").over(Window.partitionBy("column_name", "bin"))
    of_label = F.sum("n").over(Window.partitionBy("column_name", "_y"))
    part = F.col("n") / F.col("_all") * F.log(F.col("n") * F.col("_all") / (F.col("_bin") * F.col("_label")))
    return (binned.select("*", total.alias("_all"), of_bin.alias("_bin"), of_label.alias("_label"))
            .groupBy("column_name").agg(
                F.count_distinct(F.struct("bin")).alias("bins"), F.greatest(F.sum(part), F.lit(0.0)).alias("information"),
                F.first("_all").alias("_all"))
            .select("column_name", "bins", F.when(F.col("bins") > 1, F.col("information")).otherwise(0.0).alias("information"),
                    ((F.col("bins") - 1) / (2 * F.col("_all"))).alias("chance_level")))


# ---------------------------------------------------------------- reports


def descending_average_rank(df: DataFrame, value: str, out: str) -> DataFrame:
    """Rank by descending ``value`` (1 = largest), ties sharing their average rank."""
    neg = df.withColumn("_neg", -F.col(value))
    counts = neg.groupBy("_neg").agg(F.count(F.lit(1)).alias("ties"))
    ranked = rank_counts(counts, "_neg").select("_neg", F.col("avg_rank").alias(out))
    return neg.join(ranked, "_neg", "left").drop("_neg")


TARGET_DERIVED = r"hist_cancel_rate|risk_score|high_risk"


def selection_report(variance: DataFrame, correlation: DataFrame, information: DataFrame,
                     importance: DataFrame) -> DataFrame:
    """Per matrix column: variance, correlation, information, importance, flags, preview rank."""
    joined = (variance.join(correlation, "feature_name", "left")
              .join(information, "feature_name", "left").join(importance, "feature_name", "left"))
    filled = joined.fillna(0.0, ["target_correlation", "abs_target_correlation",
                                 "mutual_information", "rf_importance"])
    # Four statistics with long lineages meet here; materialise once before ranking.
    filled = stage(filled)
    flagged = filled.withColumns({
        "has_target_encoded_source": F.col("feature_name").contains("target_encoded"),
        "is_target_derived_feature": F.col("feature_name").rlike(TARGET_DERIVED),
    })
    ranked = descending_average_rank(flagged, "abs_target_correlation", "_r1")
    ranked = descending_average_rank(ranked, "mutual_information", "_r2")
    ranked = descending_average_rank(ranked, "rf_importance", "_r3")
    return ranked.withColumn("overall_preview_rank", F.col("_r1") + F.col("_r2") + F.col("_r3")) \
        .drop("_r1", "_r2", "_r3").select(
            "feature_name", "variance", "kept_by_variance_threshold", "target_correlation",
            "abs_target_correlation", "mutual_information", "rf_importance",
            "has_target_encoded_source", "is_target_derived_feature", "overall_preview_rank") \
        .orderBy("overall_preview_rank", "feature_name")


def lineage(fitted: "FittedPreparation") -> DataFrame:
    """(source_column, feature_name) for every matrix column, as the fit created it."""
    rows = [(c, f"{c}_scaled") for c, _, _ in fitted.moments]
    rows += [(c, f"{c}_target_encoded") for c in fitted.encoded]
    rows += [(c, name) for c, _, name in fitted.vocabulary]
    return fitted.encodings.sparkSession.createDataFrame(rows, "source_column string, feature_name string")


def source_scores(report: DataFrame, lineage_df: DataFrame) -> DataFrame:
    """Per source column: matched matrix columns and the best one by (|corr|, MI, importance)."""
    joined = lineage_df.join(report, "feature_name", "left")
    key = F.struct(F.coalesce("abs_target_correlation", F.lit(0.0)),
                   F.coalesce("mutual_information", F.lit(0.0)),
                   F.coalesce("rf_importance", F.lit(0.0)), F.col("feature_name"))
    best = F.max_by(F.struct("feature_name", "abs_target_correlation", "mutual_information",
                             "rf_importance"), key)
    grouped = joined.groupBy("source_column").agg(F.count(F.lit(1)).alias("matched_features"),
                                                  best.alias("b"))
    return grouped.select("source_column", F.col("matched_features").cast("long"),
                          F.col("b.feature_name").alias("best_feature"),
                          F.coalesce("b.abs_target_correlation", F.lit(0.0)).alias("best_abs_target_correlation"),
                          F.coalesce("b.mutual_information", F.lit(0.0)).alias("best_mutual_information"),
                          F.coalesce("b.rf_importance", F.lit(0.0)).alias("best_rf_importance")) \
        .orderBy("source_column")
