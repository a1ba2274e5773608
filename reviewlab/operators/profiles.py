"""Aggregate profiles of review tables: class sizes, shares and repeated rows.

All of them are single aggregations with map-side partial aggregation, so a
hot group (one hotel with a tenth of the reviews, one nationality with
almost half) is pre-combined in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.functions import labels, text


def _stack_labels(keys: list[str], total: str = "_total") -> list[Column]:
    """Unpivot per-label count columns ``_n_<LABEL>`` into (sentiment, n_rows, pct)."""
    pairs = ", ".join(f"'{lab}', `_n_{lab}`" for lab in labels.SENTIMENT_LABELS)
    stacked = F.expr(f"stack({len(labels.SENTIMENT_LABELS)}, {pairs}) as (sentiment, n_rows)")
    return [*[F.col(k) for k in keys], stacked, F.col(total)]


def label_counts_by(df: DataFrame, keys: list[str], sentiment: str = "sentiment") -> DataFrame:
    """Rows per group and label, zero counts included, with each label's share.

    Output: ``keys``, sentiment, n_rows, pct where pct = 100 * n_rows / all
    rows of the group (rows with a null or other label stay in the denominator).
    One hash aggregation per group with conditional counts; no join back.
    """
    counts = [
        F.count_if(F.col(sentiment) == lab).alias(f"_n_{lab}") for lab in labels.SENTIMENT_LABELS
    ]
    grouped = df.groupBy(*keys).agg(*counts, F.count(F.lit(1)).alias("_total"))
    stacked = grouped.select(*_stack_labels(keys))
    return stacked.select(
        *keys,
        "sentiment",
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.lit(100.0) * F.col("n_rows") / F.col("_total")).alias("pct"),
    )


def hotel_sentiment_distribution(raw: DataFrame) -> DataFrame:
    """Three rows per hotel (each label), counted on the hotel name exactly as stored."""
    scored = raw.select("Hotel_Name", labels.sentiment_label("Reviewer_Score").alias("sentiment"))
    return label_counts_by(scored, ["Hotel_Name"])


def nationality_sentiment_distribution(raw: DataFrame) -> DataFrame:
    """Three rows per nationality; names stripped of whitespace, blank ones null."""
    stripped = text.strip("Reviewer_Nationality")
    nationality = F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)
    scored = raw.select(
        nationality.alias("nationality"),
        labels.sentiment_label("Reviewer_Score").alias("sentiment"),
    )
    return label_counts_by(scored, ["nationality"])


def class_token_summary(features: DataFrame) -> DataFrame:
    """Rows and mean cleaned-token count per sentiment value (null is its own row)."""
    return features.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(text.count_tokens("clean_review")).cast("double").alias("mean_tokens"),
    )


def duplicate_rows_profile(raw: DataFrame, key: str = "review_id") -> DataFrame:
    """Repeated rows and repeated keys of a table.

    Two aggregations, each with map-side partial aggregation: identical rows
    collapse in every task before the shuffle by all columns, and the
    per-key sums collapse again before the shuffle by key, so a key repeated
    on a large share of the rows never sends those rows to one task.
    Grouping treats nulls as equal and NaN as equal to NaN, as a row
    comparison should.
    """
    cols = [F.col(f"`{c}`") for c in raw.columns]
    by_row = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    by_key = by_row.groupBy(f"`{key}`").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
    )
    totals = by_key.agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_distinct_rows").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_distinct_ids"),
        F.count_if(F.col("_rows") > 1).alias("n_repeated_ids"),
        F.max("_rows").alias("max_copies"),
    )
    return totals.select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_distinct_rows"), F.lit(0)).cast("long").alias("n_distinct_rows"),
        F.coalesce(F.col("n_rows") - F.col("n_distinct_rows"), F.lit(0))
        .cast("long")
        .alias("n_repeat_rows"),
        F.col("n_distinct_ids").cast("long").alias("n_distinct_ids"),
        F.col("n_repeated_ids").cast("long").alias("n_repeated_ids"),
        F.coalesce(F.col("max_copies"), F.lit(0)).cast("long").alias("max_copies"),
    )
