"""Stage runner, classifier quality and the approximate profiles."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from reviewlab.functions import labels, text
from reviewlab.operators import sketches
from reviewlab.plans import jobs, pipeline
from reviewlab.sources.files import new_run_dir


def _statuses(spark, raw, layout):
    contracts = jobs.contracts_table(spark, data_dir("sf0.001"))
    return [s for _, _, s in pipeline.run_all_stages(spark, raw, contracts, layout)]


def test_stages_stop_at_failed_validation_and_skip_on_rerun(spark):
    raw = jobs.raw_source(data_dir("sf0.001"))
    layout = pipeline.Layout(new_run_dir(spark, "test_repro_dirty"))
    assert _statuses(spark, raw, layout) == ["ran", "failed", "not_run", "not_run"]
    assert _statuses(spark, raw, layout) == ["skipped", "failed", "not_run", "not_run"]


def test_stages_run_then_skip_on_a_valid_export(spark):
    scores = F.col("Reviewer_Score")
    valid = jobs.stored_raw(spark, data_dir("sf0.001")).where(scores.between(2.5, 10.0))
    path = f"{new_run_dir(spark, 'test_valid_export')}/hotel_reviews.parquet"
    valid.write.parquet(path)
    raw = pipeline.RawSource(path, "parquet")
    layout = pipeline.Layout(new_run_dir(spark, "test_repro_valid"))
    assert _statuses(spark, raw, layout) == ["ran", "ran", "ran", "ran"]
    assert _statuses(spark, raw, layout) == ["skipped", "ran", "skipped", "skipped"]


def test_classifier_mean_recall(spark):
    predicted = jobs.sentiment_classifier_train(spark, data_dir("sf0.01"))
    rows = predicted.where(F.col("sentiment").isNotNull()).groupBy("sentiment").agg(
        F.avg((F.col("predicted") == F.col("sentiment")).cast("double")).alias("recall")
    ).collect()
    assert {r.sentiment for r in rows} == set(labels.SENTIMENT_LABELS)
    assert sum(r.recall for r in rows) / 3 >= 0.6
    assert predicted.where(F.col("predicted").isNull()).count() == 0


def test_frequent_terms_meet_their_error_bounds(spark):
    reviews = pipeline.split_reviews(jobs.features_of(spark, data_dir("sf0.001")))
    exact = {
        r.term: r.cf
        for r in sketches.train_term_occurrences(reviews).groupBy("term").agg(F.sum("n").alias("cf")).collect()
    }
    total = sum(exact.values())
    reported = {r.term: r.est_cf for r in sketches.approx_frequent_terms(reviews).collect()}
    assert {t for t, c in exact.items() if c >= 0.001 * total} <= set(reported)
    assert all(exact.get(t, 0) >= 0.0009 * total for t in reported)
    assert all(abs(est - exact.get(t, 0)) <= 0.0001 * total for t, est in reported.items())


@pytest.mark.parametrize("q", [0.5, 0.9, 0.99])
def test_token_quantiles_within_one_percent_of_rank(spark, q):
    features = jobs.features_of(spark, data_dir("sf0.01"))
    approx = {(r.sentiment, r.q): r.tokens for r in sketches.approx_token_quantiles(features).collect()}
    lengths = features.select("sentiment", text.count_tokens("clean_review").alias("n"))
    for label in labels.SENTIMENT_LABELS:
        counts = sorted(r.n for r in lengths.where(F.col("sentiment") == label).collect())
        m = len(counts)
        low = counts[max(0, math.ceil((q - 0.01) * m) - 1)]
        high = counts[min(m - 1, math.ceil((q + 0.01) * m) - 1)]
        got = approx[(label, q)]
        assert got in counts and low <= got <= high, (label, q, got, low, high)


def test_vocabulary_size_estimate_within_five_percent(spark):
    reviews = pipeline.split_reviews(jobs.features_of(spark, data_dir("sf0.01")))
    exact = {
        r.ngram: r.n
        for r in sketches.train_term_occurrences(reviews).groupBy("ngram").agg(
            F.countDistinct("term").alias("n")
        ).collect()
    }
    estimates = {r.ngram: r.est_distinct_terms for r in sketches.approx_vocabulary_size(reviews).collect()}
    assert set(estimates) == {1, 2}
    for ngram, n in exact.items():
        assert abs(estimates[ngram] - n) <= 0.05 * n
