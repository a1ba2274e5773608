"""Terms, vectors and predictions are made within batches of rows, and equal those made by joins."""

import random

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from reviewlab.operators import classifier, tfidf

PARAMS = tfidf.TfidfParams(min_df=2)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def reviews(spark):
    # Made-up texts; some are empty or hold no known word.
    words = ["bed", "bath", "view", "loud", "clean", "x"]
    texts = ["", "x", "unseen", *(" ".join(random.Random(k).choices(words, k=k % 9)) for k in range(80))]
    rows = [(k, text, ("NEGATIVE", "NEUTRAL", "POSITIVE")[k % 3], 1, k % 2) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "review_id long, clean_review string, sentiment string, n_train long, n_test long").cache()


@pytest.fixture(scope="module")
def vocabulary(reviews):
    return tfidf.fit_vocabulary(tfidf.term_counts(reviews, carry=("n_train",)), 83, PARAMS).cache()


def test_terms_are_counted_without_grouping_by_review(reviews):
    counted = tfidf.term_counts(reviews)
    assert "Aggregate" not in _plan(counted)
    grouped = tfidf.explode_terms(reviews, "clean_review", ("review_id",)).groupBy("review_id", "term").count()
    assert_same_rows(counted.select("review_id", "term", F.col("tf").cast("long")).collect(), grouped.collect(), "counts")


def test_vectors_equal_joined_ones(reviews, vocabulary, monkeypatch):
    keep = ("review_id", "sentiment", "n_train", "n_test")
    made = tfidf.vectorized(reviews, vocabulary, keep, params=PARAMS)
    assert "Aggregate" not in _plan(made) and "Exchange" not in _plan(made)
    rows = made.collect()
    monkeypatch.setattr(tfidf, "BROADCAST_TERMS", 0)
    assert_same_rows(rows, tfidf.vectorized(reviews, vocabulary, keep, params=PARAMS).collect(), "vectors")


def test_coverage_equals_joined_one(reviews, vocabulary, monkeypatch):
    rows = tfidf.covered_terms(reviews, vocabulary, ("review_id",), "review_id", PARAMS).collect()
    monkeypatch.setattr(tfidf, "BROADCAST_TERMS", 0)
    assert_same_rows(rows, tfidf.covered_terms(reviews, vocabulary, ("review_id",), "review_id", PARAMS).collect(), "coverage")


def test_predictions_equal_joined_ones(reviews, vocabulary, monkeypatch):
    vectors = tfidf.vectorized(reviews, vocabulary, ("review_id", "sentiment", "n_train"), params=PARAMS).cache()
    model = classifier.fit_naive_bayes(vectors.where("sentiment != 'NEUTRAL'"))
    made = classifier.predict(vectors, model)
    assert "Join" not in _plan(made)
    rows = made.select("review_id", "predicted").collect()
    monkeypatch.setattr(classifier, "BROADCAST_TERMS", 0)
    assert_same_rows(rows, classifier.predict(vectors, model).select("review_id", "predicted").collect(), "predictions")


def test_vocabulary_is_summed_within_batches(spark):
    # Made-up texts; each row stands for as many train rows as its last value says.
    rows = [("bed bath bed", 2), ("bath view", 1), ("bed bath", 3), ("loud", 0), ("", 1)]
    reviews = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "review_id long, clean_review string, n_train long").coalesce(1)
    params = tfidf.TfidfParams(min_df=1)
    summed = tfidf.fit_on_reviews(reviews, 7, params)
    joined = tfidf.fit_vocabulary(tfidf.term_counts(reviews, carry=("n_train",), params=params), 7, params)
    assert_same_rows(summed.collect(), joined.collect(), "vocabulary")
    assert {r.term: (r.df, r.cf) for r in summed.collect()}["bed"] == (5, 7)


def test_stored_weights_repeat_across_reviews(reviews, vocabulary):
    scaled = tfidf.scaled_vectors(reviews, vocabulary, ("review_id",), params=PARAMS)
    per_count = scaled.select(F.explode(F.arrays_zip("term_index", "scaled")).alias("e")).select("e.*").distinct().groupBy("term_index").count()
    assert per_count.agg(F.max("count")).first()[0] <= 8
    lengths = tfidf.unit_vectors(scaled).where(F.size("weight") > 0).select(F.aggregate("weight", F.lit(0.0), lambda a, x: a + x * x).alias("n"))
    assert all(r.n == pytest.approx(1.0) for r in lengths.collect())


def test_test_rows_are_predicted_once(spark, reviews, vocabulary):
    made = tfidf.vectorized(reviews, vocabulary, ("review_id", "sentiment", "n_train", "n_test"), params=PARAMS)
    vectors = spark.createDataFrame(made.collect(), made.schema)
    predicted = classifier.predict_sentiment(vectors)
    assert _plan(predicted).count("MapInArrow") == 1
    assert predicted.count() == vectors.agg(F.sum("n_test")).first()[0]
