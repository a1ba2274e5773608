"""Classifier reports, complaint summaries, score corrections and copies of hot rows."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_dir
from reviewlab.functions import labels
from reviewlab.operators import classifier, copies
from reviewlab.plans import jobs


def test_evaluation_of_a_small_confusion_table(spark):
    # Made-up predictions: no row is truly NEUTRAL, one has no true label.
    pairs = [("NEGATIVE", "NEGATIVE")] * 3 + [("NEGATIVE", "NEUTRAL"), ("POSITIVE", "NEGATIVE"), ("POSITIVE", "POSITIVE"), (None, "POSITIVE")]
    got = {r.sentiment: tuple(r)[1:] for r in classifier.evaluation(spark.createDataFrame(pairs, "sentiment string, predicted string")).collect()}
    assert got == {
        "NEGATIVE": (4, 3, 1, 0, 4, 0.75, 0.75, 0.75),
        "NEUTRAL": (0, 0, 0, 0, 1, 0.0, None, 0.0),
        "POSITIVE": (2, 1, 0, 1, 1, 1.0, 0.5, 2 / 3),
    }


def test_evaluation_without_predictions_has_all_classes(spark):
    rows = classifier.evaluation(spark.createDataFrame([], "sentiment string, predicted string")).collect()
    assert [(r.sentiment, r.n_actual, r.f1) for r in rows] == [(x, 0, None) for x in labels.SENTIMENT_LABELS]


def test_hotel_terms_match_their_definition(spark):
    folder = data_dir("sf0.001")
    got = jobs.hotel_top_terms(spark, folder, min_reviews=5, k=4).collect()
    _, result = jobs._vectorized(spark, folder, "expected_terms")
    names = {r.review_id: r.Hotel_Name for r in jobs.stored_raw(spark, folder).collect()}
    terms = {r.term_index: r.term for r in result.vocabulary.collect()}
    rows, negative, sums = {}, {}, {}
    for r in result.rows.collect():
        hotel = names[r.review_id]
        rows[hotel] = rows.get(hotel, 0) + 1
        if r.sentiment == "NEGATIVE":
            negative[hotel] = negative.get(hotel, 0) + 1
            for k, w in zip(r.term_index, r.weight):
                own = sums.setdefault(hotel, {})
                own[terms[k]] = own.get(terms[k], 0.0) + w
    expected = []
    for hotel, found in sums.items():
        if rows[hotel] >= 5:
            means = sorted((-round(s / negative[hotel], 9), term) for term, s in found.items())
            expected += [(hotel, i + 1, term, -mean, negative[hotel]) for i, (mean, term) in enumerate(means[:4])]
    assert len(expected) > 20
    assert_same_rows(got, expected, "hotel terms")


CORRECTED = """
WITH last AS (
    SELECT review_id, arg_max(struct_pack(s := Reviewer_Score), (corrected_at, correction_id)).s AS score
    FROM read_parquet('{0}/score_corrections.parquet') GROUP BY review_id
)
SELECT b.review_id, clean_review,
    CASE WHEN l.review_id IS NULL THEN b.Reviewer_Score WHEN l.score::VARCHAR = 'nan' THEN NULL ELSE l.score END AS score,
    CASE WHEN l.review_id IS NULL THEN b.sentiment WHEN score IS NULL OR score::VARCHAR IN ('nan', 'inf') THEN NULL
        WHEN score < 6 THEN 'NEGATIVE' WHEN score < 8 THEN 'NEUTRAL' ELSE 'POSITIVE' END AS sentiment
FROM before b LEFT JOIN last l USING (review_id)
"""


def test_corrections_change_scores_and_labels_only(spark):
    for folder in (data_dir("sf0.01"), data_dir("odd")):
        before = jobs.append_feed_to_store(spark, folder).select("review_id", "clean_review", "Reviewer_Score", "sentiment").toArrow()
        con = duckdb.connect()
        con.register("before", before)
        got = jobs.apply_score_corrections(spark, folder)
        assert_same_rows(
            got.select("review_id", "clean_review", "Reviewer_Score", "sentiment").collect(), con.execute(CORRECTED.format(folder)).fetchall(), folder
        )


def test_copies_of_a_hot_row_are_made_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(copies, "AT_ONCE", 100)
    rows = spark.createDataFrame([(1, 5000), (2, 1), (3, 0), (4, 100), (5, 101)], "id long, n long")
    made = copies.copies(rows, F.col("n"), "id").withColumn("task", F.spark_partition_id())
    got = made.groupBy("id").agg(F.count("*").alias("n"), F.countDistinct("task").alias("tasks")).collect()
    assert {r.id: r.n for r in got} == {1: 5000, 2: 1, 4: 100, 5: 101}
    assert next(r.tasks for r in got if r.id == 1) > 1


def test_saved_model_pairs_with_its_train_table(spark):
    row = jobs.model_split_pairing(spark, data_dir("sf0.001")).first()
    train = jobs.stratified_split(spark, data_dir("sf0.001")).where("split = 'train'").count()
    assert (row.matches, row.train_rows) == (True, train)


def test_scores_of_deliveries_equal_a_batch_run_of_the_saved_model(spark):
    folder = data_dir("sf0.001")
    _, result = jobs._vectorized(spark, folder, "expected_scores")
    feed = spark.read.parquet(f"{folder}/review_feed.parquet")
    expected = jobs.stream_feed.score_deliveries(feed, result.vocabulary, result.params)
    got = jobs.score_incoming_reviews(spark, folder)
    assert got.count() == feed.count()
    assert_same_rows(got.collect(), expected.collect(), "scores")
