"""Physical plans: text work stays in the JVM, and the heavy paths shuffle once."""

from __future__ import annotations

from conftest import data_dir
from reviewlab.operators import tfidf
from reviewlab.plans import jobs, pipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_build_has_no_python_and_no_sort(spark):
    plan = _plan(jobs.features_of(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Sort" not in plan


def test_validation_report_is_one_aggregate_over_one_scan(spark):
    contract = jobs.validation.load_contract(jobs.contracts_table(spark, data_dir("sf0.001")))
    report = jobs.validation.validation_report(jobs.features_of(spark, data_dir("sf0.001")), contract)
    plan = _plan(report)
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan


def test_weights_reuse_the_review_partitioning(spark):
    reviews = pipeline.split_reviews(jobs.features_of(spark, data_dir("sf0.001")))
    terms = tfidf.term_counts(reviews, carry=("n_train", "n_test"))
    vocabulary = tfidf.fit_vocabulary(terms, 800).checkpoint()
    plan = _plan(tfidf.weigh(reviews, vocabulary))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_raw_scan_pushes_column_pruning(spark):
    plan = _plan(jobs.label_sentiment(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<review_id:bigint,Reviewer_Score:double>" in scan
