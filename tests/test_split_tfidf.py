"""Exact stratified split and train-only TF-IDF: golden cases and laws."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_dir
from reviewlab.operators import features as feat
from reviewlab.operators import tfidf
from reviewlab.operators.split import SplitError, quota_table, split_by_window, stratified_split
from reviewlab.plans import jobs, pipeline


def _rows(spark, sizes: dict):
    data, rid = [], 0
    for label, n in sizes.items():
        for _ in range(n):
            rid += 1
            data.append((rid, label))
    return spark.createDataFrame(data, "review_id long, sentiment string")


def _train_counts(df) -> dict:
    rows = df.where(F.col("split") == "train").groupBy("sentiment").count().collect()
    return {r.sentiment: r["count"] for r in rows}


def test_split_quotas_golden(spark):
    df = _rows(spark, {"A": 3, "B": 4, "C": 10})
    out = stratified_split(df)
    assert _train_counts(out) == {"A": 2, "B": 3, "C": 8}
    assert out.count() == 17


def test_split_of_a_one_row_stratum_is_an_error(spark):
    with pytest.raises(SplitError):
        stratified_split(_rows(spark, {"A": 1, "B": 5}))


def test_split_with_null_stratum_and_remainders(spark):
    df = _rows(spark, {"de": 129, "en": 620, "es": 106, "fr": 145})
    assert _train_counts(stratified_split(df)) == {"de": 103, "en": 496, "es": 85, "fr": 116}
    with_null = df.unionByName(spark.createDataFrame([(9001, None), (9002, None)], df.schema))
    counts = _train_counts(stratified_split(with_null))
    assert counts == quota_table(1002, {"de": 129, "en": 620, "es": 106, "fr": 145, None: 2}, 0.2)


def test_split_equals_whole_stratum_window_and_ignores_partitioning(spark):
    rows = feat.model_input(jobs.features_of(spark, data_dir("odd"))).select("review_id", "sentiment")
    expected = split_by_window(rows).collect()
    assert_same_rows(stratified_split(rows).collect(), expected, "bucketed split")
    assert_same_rows(stratified_split(rows.repartition(3)).collect(), expected, "repartitioned")
    assert_same_rows(stratified_split(rows.coalesce(1)).collect(), expected, "one partition")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(min_value=2, max_value=500), min_size=1, max_size=6), st.sampled_from([0.1, 0.2, 0.25, 0.5]))
def test_quota_rule_sums_to_the_train_size(sizes, test_size):
    n = sum(sizes)
    n_train = n - math.ceil(test_size * n)
    quotas = quota_table(n, dict(enumerate(sizes)), test_size)
    assert sum(quotas.values()) == n_train
    assert all(abs(quotas[k] - c * n_train / n) < 1 for k, c in enumerate(sizes))


# The worked example: four train rows and two test rows, min_df 2.
TRAIN = ["good room good staff", "good a room", "bad room", ""]
TEST = ["room with wifi", "wifi"]


@pytest.fixture(scope="module")
def example(spark):
    rows = [(i + 1, t, "POSITIVE", 1, 0) for i, t in enumerate(TRAIN)]
    rows += [(i + 11, t, "POSITIVE", 0, 1) for i, t in enumerate(TEST)]
    reviews = spark.createDataFrame(
        rows, "review_id long, clean_review string, sentiment string, n_train long, n_test long"
    )
    params = tfidf.TfidfParams(min_df=2)
    terms = tfidf.term_counts(reviews, carry=("n_train", "n_test"), params=params)
    vocabulary = tfidf.fit_vocabulary(terms, len(TRAIN), params)
    return terms, vocabulary, params, reviews


def test_vocabulary_and_idf_golden(example):
    _, vocabulary, *_ = example
    got = [(r.term, r.term_index, r.df, r.cf, round(r.idf, 6)) for r in vocabulary.orderBy("term_index").collect()]
    assert got == [
        ("good", 0, 2, 3, 1.510826),
        ("good room", 1, 2, 2, 1.510826),
        ("room", 2, 3, 3, 1.223144),
    ]


def test_weights_golden(example):
    _, vocabulary, params, reviews = example
    vectors = {r.review_id: r for r in tfidf.weigh(reviews, vocabulary, params=params).collect()}
    assert [round(w, 6) for w in vectors[1].weight] == [0.796198, 0.470247, 0.380706]
    assert [round(w, 6) for w in vectors[2].weight] == [0.613667, 0.613667, 0.496816]
    assert vectors[3].term_index == [2] and vectors[3].weight == [1.0]
    assert vectors[11].term_index == [2] and vectors[11].weight == [1.0]
    assert 4 not in vectors and 12 not in vectors


def test_vocabulary_cap_keeps_highest_counts_with_term_ties(example, spark):
    terms, *_ = example
    top2 = tfidf.fit_vocabulary(terms, 4, tfidf.TfidfParams(min_df=2, max_features=2))
    assert [r.term for r in top2.orderBy("term_index").collect()] == ["good", "room"]
    top1 = tfidf.fit_vocabulary(terms, 4, tfidf.TfidfParams(min_df=2, max_features=1))
    assert [r.term for r in top1.collect()] == ["good"]


def test_empty_vocabulary_is_an_error(example):
    terms, *_ = example
    with pytest.raises(tfidf.EmptyVocabularyError):
        tfidf.require_vocabulary(tfidf.fit_vocabulary(terms, 4, tfidf.TfidfParams(min_df=50)))


def test_bigrams_skip_one_letter_words(spark):
    df = spark.createDataFrame([(1, "room a view")], "review_id long, clean_review string")
    terms = {r.term: (r.ngram, r.tf) for r in tfidf.term_counts(df).collect()}
    assert terms == {"room": (1, 1), "view": (1, 1), "room view": (2, 1)}


def test_vectorize_laws(spark):
    folder = data_dir("sf0.001")
    rows = jobs.vectorize_features(spark, folder)
    collected = rows.collect()
    assert len(collected) == jobs.stored_raw(spark, folder).count()
    for r in collected:
        assert r.term_index == sorted(r.term_index) and len(r.term_index) == len(r.weight)
        if r.weight:
            assert math.isclose(sum(w * w for w in r.weight), 1.0, rel_tol=1e-9)
            assert all(w > 0 for w in r.weight)


def test_test_text_never_changes_the_model(spark):
    features = jobs.features_of(spark, data_dir("sf0.001"))
    reviews = pipeline.split_reviews(features)
    edited = reviews.withColumn(
        "clean_review",
        F.when(F.col("n_train") == 0, F.lit("entirely different words here")).otherwise(F.col("clean_review")),
    )

    def fit(r):
        terms = tfidf.term_counts(r, carry=("n_train", "n_test"))
        n = int(r.agg(F.sum("n_train")).first()[0])
        return tfidf.fit_vocabulary(terms, n).collect()

    assert_same_rows(fit(edited), fit(reviews), "vocabulary")


def test_split_of_a_hot_key_keeps_quotas_and_rows(spark):
    # Made-up strata where one key is repeated on most rows of its stratum,
    # so the quota cut falls inside that key's copies.
    rows = [(7, "A")] * 30 + [(100 + i, "A") for i in range(10)] + [(200 + i, "B") for i in range(20)]
    df = spark.createDataFrame(rows, "review_id long, sentiment string")
    out = stratified_split(df)
    assert_same_rows(out.collect(), split_by_window(df).collect(), "hot key")
    assert _train_counts(out) == quota_table(60, {"A": 40, "B": 20}, 0.2)
    assert out.count() == 60
