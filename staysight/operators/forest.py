"""The cancellation forest: MLlib random forest on the kept model-matrix columns."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight import schema

ID = schema.ID_COLUMN
LABEL = schema.LABEL

# 120 trees, depth at most 8, at least 50 training rows per leaf, seed 42.
FOREST_PARAMS = dict(numTrees=120, maxDepth=8, minInstancesPerNode=50, seed=42,
                     featureSubsetStrategy="sqrt", impurity="gini")
# Training tuning only: more nodes split per pass over the data. Cached node ids would take
# two more stored copies of a number per row and tree; finding a node again takes eight steps.
TRAINING_PARAMS = dict(maxMemoryInMB=1024, cacheNodeIds=False)


def balanced_weights(train: DataFrame) -> DataFrame:
    """Weight each row N / (classes * N_class) so every class has equal total weight."""
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_nc"))
    total = train.agg(F.count(F.lit(1)).alias("_n"))
    classes = counts.agg(F.count(F.lit(1)).alias("_k"))
    # One row per label value and one total row: bounded, broadcast.
    w = counts.crossJoin(total).crossJoin(classes).select(
        LABEL, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias("_weight"))
    return train.join(F.broadcast(w), LABEL)


def training_vectors(matrix: DataFrame, features: list[str]) -> DataFrame:
    """(_features, _label, _weight) of the training split, in a layout that only the ids decide."""
    train = balanced_weights(matrix.where(F.col("dataset_split") == "train"))
    # Mostly zeros, a row is many times smaller as one vector than as columns, so it becomes one before it is moved.
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(train).select(
        ID, "_features", F.col(LABEL).cast("double").alias("_label"), "_weight")
    # A fixed layout of the training rows makes the seeded bagging repeatable.
    parts = max(int(matrix.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return assembled.repartition(parts, ID).sortWithinPartitions(ID).drop(ID)


def fit_forest(matrix: DataFrame, features: list[str]) -> RandomForestClassificationModel:
    """Train on the training split only, with class-balanced weights."""
    rf = RandomForestClassifier(featuresCol="_features", labelCol="_label", weightCol="_weight",
                                **FOREST_PARAMS, **TRAINING_PARAMS)
    return rf.fit(training_vectors(matrix, features))


def score(model: RandomForestClassificationModel, matrix: DataFrame,
          features: list[str]) -> DataFrame:
    """row_id, dataset_split, label and the forest's positive-class probability."""
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(matrix)
    scored = model.setFeaturesCol("_features").transform(assembled)
    return scored.select(ID, "dataset_split", LABEL,
                         vector_to_array("probability")[1].alias("cancel_probability"))


def importances(model: RandomForestClassificationModel, features: list[str],
                spark) -> DataFrame:
    values = model.featureImportances.toArray().tolist()
    rows = [(f, float(v)) for f, v in zip(features, values)]
    return spark.createDataFrame(rows, "feature_name string, rf_importance double")
