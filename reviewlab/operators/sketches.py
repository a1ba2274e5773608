"""Approximate statistics of review text, computed with mergeable sketches.

* distinct terms: HyperLogLog++ (``approx_count_distinct``), partial sketches
  per task merged after the shuffle;
* token-count quantiles: Greenwald-Khanna style ``percentile_approx``;
* heavy-hitter terms: frequent-items sketches (``approx_top_k``). Each task tracks
  a bounded number of terms and the sketches are merged; no estimate is below the
  true count, or above it by more than 3.5 / (tracked terms / 0.75) of all occurrences.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.functions import labels, text
from reviewlab.operators.copies import copies
from reviewlab.operators.tfidf import TfidfParams, explode_terms, ngram_order

# Relative standard deviation asked of HyperLogLog++.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Terms that a heavy-hitter sketch tracks: estimates are off by less than 0.0001 of all occurrences.
TRACKED_TERMS = 49_152


def train_term_occurrences(reviews: DataFrame, params: TfidfParams = TfidfParams()) -> DataFrame:
    """(term, ngram, n) per term occurrence in a review with train copies; n = copies."""
    train = reviews.where(F.col("n_train") > 0)
    exploded = explode_terms(train, "clean_review", ("n_train",), params)
    return exploded.select("term", ngram_order("term").alias("ngram"), F.col("n_train").alias("n"))


def approx_vocabulary_size(reviews: DataFrame, params: TfidfParams = TfidfParams()) -> DataFrame:
    """Estimated distinct unigrams and bigrams of the train rows, before pruning."""
    occ = train_term_occurrences(reviews, params)
    return occ.groupBy("ngram").agg(
        F.approx_count_distinct("term", DISTINCT_RSD).cast("double").alias("est_distinct_terms")
    ).select(F.col("ngram").cast("int").alias("ngram"), "est_distinct_terms")


def approx_token_quantiles(features: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of cleaned token counts per label."""
    lengths = features.where(F.col("sentiment").isin(*labels.SENTIMENT_LABELS)).select(
        "sentiment", text.count_tokens("clean_review").alias("n_tokens")
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_label = lengths.groupBy("sentiment").agg(
        F.percentile_approx("n_tokens", qs, QUANTILE_ACCURACY).alias("_v")
    )
    zipped = per_label.select("sentiment", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("v"))).alias("_z"))
    return zipped.select(
        "sentiment", F.col("_z.q").cast("double").alias("q"), F.col("_z.v").cast("long").alias("tokens")
    )


def approx_frequent_terms(
    reviews: DataFrame, support: float = 0.001, params: TfidfParams = TfidfParams(), tracked: int = TRACKED_TERMS
) -> DataFrame:
    """Terms that may make up ``support`` of all term occurrences of the train rows, with estimated counts.

    Every term that does is reported, and none that falls short by more than the
    sketch's error.
    """
    train = copies(reviews, F.col("n_train"), "review_id")
    occurrences = explode_terms(train, "clean_review", (), params)
    # At most this many terms can have estimates that reach the support.
    most = math.ceil(1 / (support - 3.5 * 0.75 / tracked))
    found = occurrences.agg(F.count("*").alias("total"), F.expr(f"approx_top_k(term, {most}, {tracked})").alias("top"))
    terms = found.select("total", F.explode("top").alias("hit")).where(F.col("hit.count") >= F.col("total") * support)
    return terms.select("hit.item", "hit.count").toDF("term", "est_cf").select("term", ngram_order("term").cast("int").alias("ngram"), "est_cf")
