"""Model-preparation queries and the job that writes the modeling dataset."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight import schema
from staysight.operators import cleaning, forest, modeling as M
from staysight.operators.features import add_risk_score, cohort_columns, history
from staysight.plans.common import cleaned_bookings
from staysight.plans.features import feature_table
from staysight.session import stage, work_dir
from staysight.sources.csv_feed import parse_feed
from staysight.sources.models import latest_version, save_version
from staysight.sources.sinks import write_csv, write_parquet
from staysight.sources.tables import read_csv_lines

ID = schema.ID_COLUMN
#: Names that saved models are found under.
BOOKING_MODEL = "cancellation-forest"
FEATURE_MODEL = "feature-forest"
#: Feature-table columns that are encoded by their cancellation rate.
ENCODED_FEATURES = [*schema.TARGET_ENCODED_INPUTS, "customer_group_key"]


@dataclass
class Preparation:
    """Cleaned rows with their split, the fitted state and the model matrix."""

    cleaned: DataFrame
    split: DataFrame
    fitted: M.FittedPreparation

    @cached_property
    def matrix(self) -> DataFrame:
        return stage(M.model_matrix(self.split, self.fitted))

    @cached_property
    def stats(self) -> DataFrame:
        """One statistics row per matrix column (a small table, collected once)."""
        computed = M.matrix_statistics(M.train_rows(self.matrix), self.fitted.matrix_columns)
        rows = computed.collect()
        return self.matrix.sparkSession.createDataFrame(rows, computed.schema)

    @cached_property
    def variance(self) -> DataFrame:
        return M.variance_of(self.stats)

    @cached_property
    def kept(self) -> list[str]:
        flags = {r["feature_name"]: r["kept_by_variance_threshold"] for r in self.variance.collect()}
        return [c for c in self.fitted.matrix_columns if flags.get(c)]

    @cached_property
    def correlation(self) -> DataFrame:
        return M.correlation_of(self.stats)

    @cached_property
    def model(self):
        return forest.fit_forest(self.matrix, self.kept)

    @cached_property
    def sample(self) -> DataFrame:
        return stage(M.bounded_sample(self.split))

    @property
    def sampled_matrix(self) -> DataFrame:
        """The matrix rows of the sample, which is bounded, so that the matrix need not be shuffled to meet it."""
        return self.matrix.join(F.broadcast(self.sample), ID)

    @cached_property
    def scores(self) -> DataFrame:
        """row_id, dataset_split, label and cancel_probability of every row."""
        return stage(forest.score(self.model, self.matrix, self.kept))


def prepare(spark: SparkSession, data_dir: str) -> Preparation:
    return prepare_table(cleaned_bookings(spark, data_dir))


def prepare_table(table: DataFrame, inputs: M.ModelInputs = M.BOOKING_INPUTS) -> Preparation:
    """Split a stored table of bookings and fit the preparation of its model inputs."""
    split = stage(M.stratified_split(table))
    return Preparation(table, split, M.fit_preparation(split, inputs))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    # Telling a row's split again is cheaper than storing the bookings a second time.
    return M.stratified_split(cleaned_bookings(spark, data_dir))


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input columns and their kind."""
    return M.candidate_features(cleaned_bookings(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/20/10 split of cleaned bookings by label, seed 42; rows and label rate per split
    are stored beside it."""
    split = _split(spark, data_dir)
    write_csv(M.split_report(split), f"{work_dir(spark, 'split')}/split_report", single_file=True)
    return split.select(ID, "dataset_split")


def target_encoding_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed target encodings fitted on the training split."""
    return M.target_encoding_fit(_split(spark, data_dir))


def target_encoding_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encoded columns of every cleaned booking."""
    split = _split(spark, data_dir)
    out = M.target_encoding_apply(split, M.target_encoding_fit(split), M.training_mean(split))
    return out.select(ID, *[f"{c}_target_encoded" for c in schema.TARGET_ENCODED_INPUTS])


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator columns learnt from training values."""
    return M.one_hot_vocabulary(_split(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training moments of the numeric inputs."""
    split = _split(spark, data_dir)
    M.check_numeric_inputs(split)
    return M.standard_scale_fit(split)


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training variance of each matrix column and whether it is kept."""
    return prepare(spark, data_dir).variance


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each kept column with the label."""
    return prepare(spark, data_dir).correlation


def top_correlation_matrix(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Pairwise correlations of the most label-correlated columns and the label."""
    p = prepare(spark, data_dir)
    best = [r["feature_name"] for r in p.correlation.orderBy(
        F.col("abs_target_correlation").desc(), "feature_name").limit(top).collect()]
    return M.correlation_matrix(M.train_rows(p.matrix), best + [schema.LABEL])


def bounded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 30,000 training rows in seeded order."""
    return M.bounded_sample(_split(spark, data_dir))


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-neighbour information of each kept column about the label, on the sample."""
    p = prepare(spark, data_dir)
    return M.mutual_information(p.sampled_matrix, p.kept)


def save_model(p: Preparation, model_dir: str) -> None:
    """Store the forest with all that was fitted to prepare its inputs."""
    fitted = p.fitted
    write_parquet(fitted.encodings, f"{model_dir}/encodings")
    state = p.matrix.sparkSession.createDataFrame(
        [(fitted.global_mean, fitted.moments, fitted.vocabulary, fitted.encoded, p.kept)],
        "global_mean double, moments array<struct<column_name string, mean double, divisor double>>, "
        "vocabulary array<struct<source_column string, value string, feature_name string>>, "
        "encoded array<string>, kept array<string>")
    write_parquet(state, f"{model_dir}/preparation")
    p.model.write().overwrite().save(f"{model_dir}/forest_model")


def score_with_saved(rows: DataFrame, model_dir: str, skip_incomplete: bool = False) -> DataFrame:
    """(row_id, cancel_probability) of bookings by a model that ``save_model`` stored.

    The label is not needed. Values that training never saw get the training mean
    (encoded columns) or no indicator. Missing numeric inputs are an error, or give a NULL
    probability with ``skip_incomplete``.
    """
    spark = rows.sparkSession
    state = spark.read.parquet(f"{model_dir}/preparation").first()
    fitted = M.FittedPreparation(state["global_mean"], spark.read.parquet(f"{model_dir}/encodings"),
                                 [tuple(v) for v in state["vocabulary"]], [tuple(m) for m in state["moments"]],
                                 state["encoded"])
    numbers = [column for column, _, _ in fitted.moments]
    batch = rows.withColumns({schema.LABEL: F.lit(None).cast("int"), "dataset_split": F.lit("new")})
    if skip_incomplete:
        whole = F.lit(True)
        for column in numbers:
            whole &= F.col(column).isNotNull()
        # Incomplete rows pass through the model with zeros, and their result is dropped.
        batch = batch.withColumn("dataset_split", F.when(whole, "new").otherwise("incomplete")).fillna(0, numbers)
    else:
        M.check_numeric_inputs(batch, numbers)
    model = RandomForestClassificationModel.load(f"{model_dir}/forest_model")
    scored = forest.score(model, M.model_matrix(batch, fitted), state["kept"])
    return scored.select(ID, F.when(F.col("dataset_split") == "new", F.col("cancel_probability")).alias("cancel_probability"))


def train_cancellation_model(spark: SparkSession, data_dir: str) -> tuple[Preparation, str]:
    """Fit the forest on cleaned bookings and save it as the newest version of the data's model."""
    p = prepare(spark, data_dir)
    return p, save_version(spark, BOOKING_MODEL, data_dir, lambda folder: save_model(p, folder))


def score_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest probability of cancellation for every cleaned booking.

    The model is fitted on training rows only and saved with its preparation, so
    that later jobs find it and score new bookings.
    """
    p, _ = train_cancellation_model(spark, data_dir)
    return p.scores.select(ID, "dataset_split", "cancel_probability")


def score_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation probability of every accepted landing line, by the newest saved model.

    Trains only if no model was ever saved for this data. Lines that lack a numeric input
    get no probability; the scores and the number of such lines are stored.
    """
    model = latest_version(spark, BOOKING_MODEL, data_dir) or train_cancellation_model(spark, data_dir)[1]
    return score_landing_lines(parse_feed(read_csv_lines(spark, data_dir)).accepted, model, work_dir(spark, "feed-scores"))


def score_landing_lines(accepted: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Store (file_name, line_no, cancel_probability) of accepted lines, and how many got none."""
    spark = accepted.sparkSession
    rows = cleaning.with_total_stays(cleaning.fill_missing(accepted)).withColumn(ID, F.struct("file_name", "line_no"))
    scores = score_with_saved(stage(rows), model_dir, skip_incomplete=True)
    path = write_parquet(scores.select(f"{ID}.*", "cancel_probability"), f"{output_dir}/scores")
    stored = spark.read.parquet(path)
    write_parquet(stored.agg(F.count("*").alias("lines"), F.count_if(F.col("cancel_probability").isNull()).alias("not_scored")),
                  f"{output_dir}/counts")
    return stored


def train_on_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest probability of every cleaned booking from the full feature table.

    Stores the prepared matrix, the report on its columns and the model, which
    later jobs find under its own name.
    """
    table = stage(feature_table(cleaned_bookings(spark, data_dir)))
    return run_train_on_features(table, data_dir, work_dir(spark, "feature-model"))


def run_train_on_features(features: DataFrame, data_dir: str, output_dir: str) -> DataFrame:
    """Train on a stored feature table; return row_id, dataset_split and cancel_probability."""
    spark = features.sparkSession
    p = prepare_table(features, M.inputs_of(features, ENCODED_FEATURES))
    run_modeling_dataset(p, f"{output_dir}/modeling_dataset")
    save_version(spark, FEATURE_MODEL, data_dir, lambda folder: save_model(p, folder))
    write_csv(_report(p), f"{output_dir}/feature_selection_report", single_file=True)
    return p.scores.select(ID, "dataset_split", "cancel_probability")


def input_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each input of the feature table tells about cancellation, over all training rows."""
    table = stage(feature_table(cleaned_bookings(spark, data_dir)))
    inputs = M.inputs_of(table, ENCODED_FEATURES).names
    found = M.binned_information(M.train_rows(M.stratified_split(table)), inputs, exact=["agent"])
    return found.withColumn("from_label", F.col("column_name").rlike(M.TARGET_DERIVED))


def later_quarter_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a forest trained on earlier arrivals ranks the bookings of each later quarter."""
    return backtest_quarters(cleaned_bookings(spark, data_dir))


def backtest_quarters(cleaned: DataFrame) -> DataFrame:
    """One row per arrival quarter but the first; everything is fitted on arrivals before it."""
    spark = cleaned.sparkSession
    dated = cleaned.where(F.col("arrival_date").isNotNull()).withColumn("_quarter", F.trunc("arrival_date", "quarter"))
    label = F.col(schema.LABEL)
    quarters = [tuple(r) for r in dated.groupBy("_quarter").agg(
        F.count("*"), F.avg(label.cast("double")), F.min(label), F.max(label)).orderBy("_quarter").collect()]
    results = []
    for i, (start, rows, rate, least, most) in enumerate(quarters[1:], 1):
        earlier, auc = quarters[:i], None
        if least != most and min(q[3] for q in earlier) != max(q[4] for q in earlier):
            split = F.when(F.col("_quarter") < F.lit(start), "train").otherwise("test")
            known = stage(dated.where(F.col("_quarter") <= F.lit(start)).withColumn("dataset_split", split).drop("_quarter"))
            scores = Preparation(cleaned, known, M.fit_preparation(known)).scores
            auc = M.auc_by_split(scores.where("dataset_split = 'test'"), "cancel_probability").first()["auc"]
        results.append((f"{start.year}Q{(start.month + 2) // 3}", sum(q[1] for q in earlier), rows, rate, auc))
    return spark.createDataFrame(results, "arrival_quarter_label string, train_rows long, test_rows long, "
                                          "cancellation_rate double, auc double")


def forest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed cancellation rate in ten probability bands, per split."""
    return M.calibration(prepare(spark, data_dir).scores, "cancel_probability")


def forest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the forest per split."""
    return M.auc_by_split(prepare(spark, data_dir).scores, "cancel_probability")


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each kept column, largest first."""
    p = prepare(spark, data_dir)
    return forest.importances(p.model, p.kept, spark).orderBy(F.col("rf_importance").desc(),
                                                              "feature_name")


def top_importances(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The twenty most important columns with their rank."""
    imp = forest_importance(spark, data_dir).limit(top).collect()
    rows = [(r["feature_name"], r["rf_importance"], i + 1) for i, r in enumerate(imp)]
    return spark.createDataFrame(rows, "feature_name string, rf_importance double, importance_rank int")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the fixed-weight risk score per split."""
    split = _split(spark, data_dir)
    keyed = split.withColumns(cohort_columns())
    hist = history(keyed, ["customer_group", "country", "agent"], [])
    scored = add_risk_score(keyed.select(ID, "lead_time", "deposit_type", "total_of_special_requests",
                                         schema.LABEL, "dataset_split").join(hist, ID))
    return M.auc_by_split(stage(scored), "cancellation_risk_score")


def preprocessing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key sizes of the model preparation as (metric, value)."""
    return preprocessing_summary_of(prepare(spark, data_dir))


def _report(p: Preparation) -> DataFrame:
    info = stage(M.binned_information(M.train_rows(p.matrix), p.kept).select(
        F.col("column_name").alias("feature_name"), F.col("information").alias("mutual_information")))
    imp = forest.importances(p.model, p.kept, p.matrix.sparkSession)
    return M.selection_report(p.variance, p.correlation, info, imp)


def feature_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance, correlation, information and importance per matrix column, with a preview rank."""
    return _report(prepare(spark, data_dir))


def source_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selection report rolled up to the source columns the matrix came from."""
    p = prepare(spark, data_dir)
    return M.source_scores(stage(_report(p)), M.lineage(p.fitted))


def run_modeling_dataset(p: Preparation, output_dir: str) -> DataFrame:
    """Write the kept matrix with label and split, per split and whole; return the whole."""
    data = p.matrix.select(ID, *p.kept, schema.LABEL, "dataset_split")
    write_parquet(data, f"{output_dir}/by_split", partition_by=["dataset_split"])
    path = write_parquet(data, f"{output_dir}/all")
    return p.matrix.sparkSession.read.parquet(path)


def modeling_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled, encoded and filtered model matrix of every cleaned booking."""
    return run_modeling_dataset(prepare(spark, data_dir), work_dir(spark, "modeling-dataset"))


def run_prepare_model_data(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Split, encode, scale, filter and score; write the dataset, model and reports."""
    out = output_dir or work_dir(spark, "model")
    p = prepare(spark, data_dir)
    run_modeling_dataset(p, f"{out}/modeling_dataset")
    save_model(p, out)
    report = stage(_report(p))
    write_csv(report, f"{out}/feature_selection_report", single_file=True)
    write_csv(M.auc_by_split(p.scores, "cancel_probability"), f"{out}/forest_auc", single_file=True)
    write_csv(M.split_report(p.split), f"{out}/split_report", single_file=True)
    summary = preprocessing_summary_of(p)
    write_csv(summary, f"{out}/preprocessing_summary", single_file=True)
    return summary


def preprocessing_summary_of(p: Preparation) -> DataFrame:
    spark = p.split.sparkSession
    sizes = {r["dataset_split"]: r["rows"] for r in M.split_report(p.split).collect()}
    f = p.fitted
    metrics = [
        ("input_rows", float(sum(sizes.values()))),
        ("candidate_features", float(M.candidate_features(p.cleaned).count())),
        ("train_rows", float(sizes.get("train", 0))),
        ("validation_rows", float(sizes.get("validation", 0))),
        ("test_rows", float(sizes.get("test", 0))),
        ("scaled_features", float(len(f.scaled_names))),
        ("target_encoded_features", float(len(f.encoded_names))),
        ("one_hot_features", float(len(f.indicator_names))),
        ("features_before_variance_filter", float(len(f.matrix_columns))),
        ("features_after_variance_filter", float(len(p.kept))),
    ]
    return spark.createDataFrame(metrics, "metric string, value double")


def prepare_model_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full model preparation job; returns its size summary."""
    return run_prepare_model_data(spark, data_dir)
