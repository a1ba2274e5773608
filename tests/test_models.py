"""Saved models: scoring without a fit, predictions on the feed, their outcomes, and the choice between two models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_dir
from reviewlab.functions import labels
from reviewlab.operators.fingerprint import fingerprint_value
from reviewlab.plans import jobs, pipeline
from reviewlab.sources import model_store

FOLDER = data_dir("sf0.01")


@pytest.fixture(scope="module")
def model(spark):
    return jobs._export_model(spark, FOLDER, classifier=True)[1]


def test_scoring_loads_the_saved_model(spark, model, monkeypatch):
    def refit(*_args, **_kwargs):
        raise AssertionError("the model was fitted again")

    monkeypatch.setattr(pipeline, "vectorize_stage", refit)
    monkeypatch.setattr(pipeline, "train_classifier_stage", refit)
    deliveries = spark.read.parquet(f"{FOLDER}/review_feed.parquet").count()
    for job in (jobs.score_incoming_reviews, jobs.feed_vocabulary_coverage, jobs.classify_incoming_reviews):
        rows = job(spark, FOLDER)
        assert (rows.agg(F.sum("n_deliveries")).first()[0] if "day" in rows.columns else rows.count()) == deliveries


def test_drift_adds_up_per_day(spark, model):
    rows = jobs.stream_score_drift(spark, FOLDER)
    feed = spark.read.parquet(f"{FOLDER}/review_feed.parquet").groupBy(F.to_date("received_at").alias("day")).count()
    days = rows.groupBy("day").agg(F.count("*"), F.sum("n_predicted") - F.max("n_deliveries"), *[F.round(F.sum(c), 9) for c in ("predicted_share", "train_share", "drift")]).collect()
    assert {tuple(r)[1:] for r in days} == {(3, 0, 1.0, 1.0, 0.0)}
    assert_same_rows(rows.select("day", "n_deliveries").distinct().collect(), feed.collect(), "deliveries")
    train = jobs.stratified_split(spark, FOLDER).where("split = 'train' and sentiment is not null")
    shares = {r.sentiment: r.n / train.count() for r in train.groupBy("sentiment").agg(F.count("*").alias("n")).collect()}
    assert {r.sentiment: pytest.approx(r.train_share) for r in rows.select("sentiment", "train_share").distinct().collect()} == shares


def test_the_better_model_becomes_active_and_the_first_stays(spark, model):
    before = fingerprint_value(model.vocabulary), fingerprint_value(model.classifier.ratios)
    roots = []
    activate = model_store.activate
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(model_store, "activate", lambda spark, root, version: roots.append(root) or activate(spark, root, version))
        rows = {r.model_version: r for r in jobs.retrain_with_corrections(spark, FOLDER).collect()}
    again = jobs._export_model(spark, FOLDER)[1]
    assert (fingerprint_value(again.vocabulary), fingerprint_value(again.classifier.ratios)) == before
    feed_reviews = spark.read.parquet(f"{FOLDER}/review_feed.parquet").select("review_id").distinct().count()
    assert rows["v2"].train_rows == rows["v1"].train_rows + feed_reviews
    assert rows["v1"].test_rows == rows["v2"].test_rows > 0
    assert min(r.mean_recall for r in rows.values()) >= 0.6
    best = "v2" if rows["v2"].mean_recall > rows["v1"].mean_recall else "v1"
    assert [v for v, r in rows.items() if r.active] == [best]
    active = model_store.load_model(spark, roots[-1])
    assert active.metadata["vocabulary_size"] == rows[best].vocabulary_size
    assert active.classifier is not None
