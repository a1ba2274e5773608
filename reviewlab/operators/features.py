"""Raw review rows to the labelled feature table.

Each step is a DataFrame -> DataFrame function, so they chain with
``DataFrame.transform``. The whole chain is one narrow stage: a scan followed
by projections that Catalyst collapses into a single whole-stage-codegen span.
No row is filtered, reordered or deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.functions import labels, text

#: Most corrections that are sent to every task.
BROADCAST_CORRECTIONS = 4_000_000

# Metadata columns of the export that carry no signal for sentiment.
METADATA_COLUMNS = (
    "Hotel_Address",
    "Additional_Number_of_Scoring",
    "Review_Date",
    "Average_Score",
    "Hotel_Name",
    "Reviewer_Nationality",
    "Total_Number_of_Reviews",
    "Total_Number_of_Reviews_Reviewer_Has_Given",
    "Tags",
    "days_since_review",
    "lat",
    "lng",
)

# Columns of the feature table, in order; review_id is the row key.
FEATURE_COLUMNS = (
    "review_id",
    "Negative_Review",
    "Positive_Review",
    "Review_Total_Negative_Word_Counts",
    "Review_Total_Positive_Word_Counts",
    "Reviewer_Score",
    "full_review",
    "clean_review",
    "tokens",
    "sentiment",
)

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("Negative_Review", T.StringType()),
        T.StructField("Positive_Review", T.StringType()),
        T.StructField("Review_Total_Negative_Word_Counts", T.LongType()),
        T.StructField("Review_Total_Positive_Word_Counts", T.LongType()),
        T.StructField("Reviewer_Score", T.DoubleType()),
        T.StructField("full_review", T.StringType()),
        T.StructField("clean_review", T.StringType()),
        T.StructField("tokens", T.StringType()),
        T.StructField("sentiment", T.StringType()),
    ]
)


def drop_columns(df: DataFrame, columns: Iterable[str] = METADATA_COLUMNS) -> DataFrame:
    """Drop the listed columns, ignoring absent ones; names match case-sensitively.

    ``DataFrame.drop`` resolves names case-insensitively (it would also drop
    ``LAT``), so the kept columns are chosen in Python and selected by
    position, which also works when names differ only in case.
    """
    dropped = set(columns)
    names = df.columns
    by_position = df.toDF(*[f"_{i}" for i in range(len(names))])
    return by_position.select(
        *[F.col(f"_{i}").alias(name) for i, name in enumerate(names) if name not in dropped]
    )


def combine_reviews(
    df: DataFrame, positive: str = "Positive_Review", negative: str = "Negative_Review"
) -> DataFrame:
    """Add ``full_review``: positive text, a space, negative text, outer ends stripped."""
    return df.withColumn("full_review", text.combine(positive, negative))


def clean_and_tokenize(df: DataFrame, source: str = "full_review") -> DataFrame:
    """Add ``clean_review`` and ``tokens``, the token list as JSON text."""
    with_clean = df.withColumn("clean_review", text.clean_text(source))
    return with_clean.withColumn("tokens", text.clean_tokens_json("clean_review"))


def label_sentiment(df: DataFrame, score: str = "Reviewer_Score") -> DataFrame:
    """Add ``sentiment`` from the score: NEGATIVE < 6 <= NEUTRAL < 8 <= POSITIVE."""
    return df.withColumn("sentiment", labels.sentiment_label(score))


def featurize(df: DataFrame) -> DataFrame:
    """Scanned review rows (markers already null) to the ten feature columns.

    Works on any table holding the review columns, batch or streaming, and
    keeps columns it does not know (for example delivery keys) in front.
    """
    prepared = drop_columns(df).withColumn("Reviewer_Score", labels.nan_to_null("Reviewer_Score"))
    built = prepared.transform(combine_reviews).transform(clean_and_tokenize).transform(
        label_sentiment
    )
    extra = [c for c in built.columns if c not in FEATURE_COLUMNS]
    return built.select(*extra, *FEATURE_COLUMNS)


def build_features(raw: DataFrame) -> DataFrame:
    """The feature table of a scanned raw export: one row per input row."""
    return featurize(raw).select(*FEATURE_COLUMNS)


def model_input(features: DataFrame) -> DataFrame:
    """Model text and label: missing ``clean_review`` becomes '' and no row is dropped."""
    return features.select(
        "review_id",
        F.coalesce(F.col("clean_review"), F.lit("")).alias("clean_review"),
        "sentiment",
    )


def decode_tokens(features: DataFrame) -> DataFrame:
    """``review_id`` and the JSON ``tokens`` text decoded back to a list."""
    return features.select("review_id", text.tokens_from_json("tokens").alias("tokens"))


def repair_interim(features: DataFrame) -> DataFrame:
    """Undo what a CSV round trip loses in the derived text columns.

    CSV cannot tell an empty string from a missing value, and a value equal to
    a missing marker (cleaned text ``nan``, say) reads back as null. The
    derived columns are never null by construction, so a null one is rebuilt
    from the columns it was derived from; every other value is kept.
    """
    full = F.coalesce(F.col("full_review"), text.combine("Positive_Review", "Negative_Review"))
    repaired = features.withColumn("full_review", full)
    clean = F.coalesce(F.col("clean_review"), text.clean_text(F.col("full_review")))
    repaired = repaired.withColumn("clean_review", clean)
    tokens = F.coalesce(F.col("tokens"), text.clean_tokens_json("clean_review"))
    return repaired.withColumn("tokens", tokens).select(*features.columns)


def with_corrected_scores(features: DataFrame, corrections: DataFrame) -> DataFrame:
    """Features with each review's last corrected score, and the label that follows from it.

    The last correction has the latest ``corrected_at``, then the highest ``correction_id``.
    A null or NaN score in it withdraws the score and the label. Reviews without a
    correction stay as they are; corrections of other reviews add nothing.

    Up to a checked number of corrections, these go to the features, whose texts are not shuffled.
    """
    entry = F.struct("corrected_at", "correction_id", labels.nan_to_null("Reviewer_Score").alias("score"))
    last = corrections.groupBy(F.col("review_id").alias("_of")).agg(F.max(entry)["score"].alias("_score"))
    small = corrections.count() <= BROADCAST_CORRECTIONS
    joined = features.join(F.broadcast(last) if small else last, F.col("review_id") == F.col("_of"), "left")
    score = F.when(F.col("_of").isNull(), F.col("Reviewer_Score")).otherwise(F.col("_score"))
    label = F.when(F.col("_of").isNull(), F.col("sentiment")).otherwise(labels.sentiment_label(F.col("_score")))
    changed = {"Reviewer_Score": score, "sentiment": label}
    return joined.select(*[changed.get(c, F.col(c)).alias(c) for c in features.columns])
