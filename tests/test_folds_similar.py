"""Predictions across folds, the choice of text settings, and matches of new complaints with earlier ones."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F
from conftest import data_dir
from reviewlab.plans import jobs

FOLDER = data_dir("sf0.01")


def best_by_hand(new, earlier, k):
    found = []
    for key, group, terms, weights in new:
        own, scores = dict(zip(terms, weights)), []
        for other, name, their_terms, their_weights in earlier:
            if group is not None and name == group:
                scores.append((-round(sum(own.get(t, 0) * w for t, w in zip(their_terms, their_weights)), 9), other))
        found += [(key, rank, other, group, -score) for rank, (score, other) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return found


def test_complaints_match_equal_texts_of_the_hotel(spark):
    found = jobs.match_earlier_complaints(spark, FOLDER)
    rows = found.collect()
    assert rows
    assert all(0 < r.similarity <= 1 for r in rows)
    ranks = defaultdict(list)
    for r in rows:
        ranks[r.review_id].append(r.rank)
    assert all(sorted(x) == list(range(1, len(x) + 1)) and len(x) <= 5 for x in ranks.values())
    hotels = spark.read.parquet(f"{FOLDER}/hotel_reviews.parquet").select(F.col("review_id").alias("earlier_review_id"), F.col("Hotel_Name").alias("name")).distinct()
    assert found.join(hotels, "earlier_review_id").where("name = Hotel_Name").count() == len(rows)


def test_mislabelled_reviews_are_few_and_recall_is_fair(spark):
    rows = jobs.find_mislabelled_reviews(spark, FOLDER)
    recall = rows.groupBy("sentiment").agg(F.avg((F.col("sentiment") == F.col("predicted")).cast("int")).alias("r")).collect()
    assert len(recall) == 3
    assert sum(r.r for r in recall) / 3 >= 0.6
    assert rows.count() == rows.select("review_id").distinct().count()


def test_tuning_chooses_the_best_setting(spark):
    rows = jobs.tune_sentiment_classifier(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 12
    means = defaultdict(list)
    for r in rows:
        means[r.max_ngram, r.max_features].append(r.mean_recall)
    chosen = {(r.max_ngram, r.max_features) for r in rows if r.chosen}
    assert chosen == {min(means, key=lambda s: (-sum(means[s]) / 3, *s))}
    assert len({r.n_fit + r.n_judged for r in rows}) == 1
