"""The cancellation forest: importances, and scoring later batches with the stored model."""

import pytest
from pyspark.sql import functions as F

from staysight.operators import forest
from staysight.operators.modeling import NullInputError, inputs_of
from staysight.plans import modeling
from staysight.plans.features import feature_table


@pytest.fixture(scope="module")
def prepared(spark, sf0001):
    return modeling.prepare(spark, sf0001)


def test_importances_cover_the_kept_columns(spark, prepared):
    found = {r["feature_name"]: r["rf_importance"] for r in
             forest.importances(prepared.model, prepared.kept, spark).collect()}
    assert set(found) == set(prepared.kept)
    assert sum(found.values()) == pytest.approx(1) and min(found.values()) >= 0


def test_stored_model_scores_unlabelled_rows_alike(prepared, tmp_path):
    modeling.save_model(prepared, str(tmp_path))
    first = {r["row_id"]: r["cancel_probability"] for r in
             forest.score(prepared.model, prepared.matrix, prepared.kept).collect()}
    new = prepared.cleaned.drop("is_canceled")
    later = {r["row_id"]: r["cancel_probability"] for r in modeling.score_with_saved(new, str(tmp_path)).collect()}
    assert later == pytest.approx(first)
    unseen = new.limit(3).withColumns({"country": F.lit("nowhere"), "meal": F.lit("nothing")})
    assert all(0 <= r["cancel_probability"] <= 1 for r in modeling.score_with_saved(unseen, str(tmp_path)).collect())
    with pytest.raises(NullInputError):
        modeling.score_with_saved(new.withColumn("lead_time", F.lit(None).cast("int")), str(tmp_path))


def test_the_order_of_the_matrix_does_not_change_the_training_rows(spark):
    rows = [(i, i % 2, "train", float(i)) for i in range(60)]
    fields = "row_id long, is_canceled int, dataset_split string, x double"
    first, second = (forest.training_vectors(spark.createDataFrame(r, fields), ["x"]).collect() for r in (rows, rows[::-1]))
    assert first == second and len(first) == 60
