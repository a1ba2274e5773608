"""Every job with a DuckDB statement returns exactly that statement's rows.

The statements in ``reviewlab.plans.reference_sql`` state each job's rules
directly; here they run on DuckDB over the same Parquet tables and the job's
result must match as a multiset of rows (floats to a relative 1e-9).
"""

from __future__ import annotations

import duckdb
import pytest

from compare import assert_same_rows
from conftest import data_dir
from reviewlab.plans import jobs, reference_sql

TABLES = ("hotel_reviews", "review_feed", "score_corrections", "feature_contracts")
STATEMENTS = reference_sql.all_queries()

# The odd copy of the tables (nulls, repeated rows and keys) for the jobs
# whose rules are about dirty input.
ODD_JOBS = (
    "build_features",
    "combine_reviews",
    "clean_text",
    "tokenize",
    "label_sentiment",
    "class_token_summary",
    "duplicate_rows_profile",
    "nationality_sentiment_distribution",
    "validation_report",
    "stratified_split",
    "ngram_counts",
    "tfidf_train",
    "stream_dedup_feed",
    "stream_late_rows",
    "review_score_history",
)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, name):
    folder = data_dir("sf0.001")
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result.collect(), duck_rows(folder, STATEMENTS[name]), name)


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_statement_on_odd_rows(spark, name):
    folder = data_dir("odd")
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result.collect(), duck_rows(folder, STATEMENTS[name]), name)


# The sf0.01 feed holds a NaN score, which the smaller tables lack.
@pytest.mark.parametrize("name", ["stream_class_counts_hourly", "stream_incoming_features", "check_score_range", "review_score_history"])
def test_job_matches_statement_with_nan_scores(spark, name):
    folder = data_dir("sf0.01")
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result.collect(), duck_rows(folder, STATEMENTS[name]), name)
