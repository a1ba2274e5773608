"""Feature rows are split without a shuffle of their text, and retraining reads the stored features."""

from conftest import data_dir
from compare import assert_same_rows
from pyspark.sql import functions as F
from reviewlab.plans import jobs, pipeline


def test_rows_are_split_as_counted_reviews_are(spark):
    features = jobs.features_of(spark, data_dir("sf0.001"))
    rows = pipeline.split_rows(features)
    assert rows.count() == features.count()
    per_review = rows.groupBy("review_id", "clean_review", "sentiment").agg(F.sum("n_train").alias("n_train"), F.sum("n_test").alias("n_test"))
    expected = pipeline.counted_reviews(features).select(*per_review.columns)
    assert_same_rows(per_review.collect(), expected.collect(), "split")


def test_text_is_not_grouped_by_review(spark):
    plan = pipeline.split_rows(jobs.features_of(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert "first(clean_review" not in plan and "SortMergeJoin" not in plan


def test_retraining_reads_stored_features(spark, monkeypatch):
    folder = data_dir("sf0.01")
    jobs._export_model(spark, folder, classifier=True)

    def rebuilt(*_args):
        raise AssertionError("the features were built again")

    monkeypatch.setattr(jobs, "features_of", rebuilt)
    rows = {r.model_version: r for r in jobs.retrain_with_corrections(spark, folder).collect()}
    assert rows["v2"].train_rows > rows["v1"].train_rows and rows["v1"].test_rows == rows["v2"].test_rows
