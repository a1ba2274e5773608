"""Sentiment labels derived from the reviewer score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label names and the left-closed cut points on Reviewer_Score:
# NEGATIVE below 6.0, NEUTRAL from 6.0 to below 8.0, POSITIVE from 8.0.
NEGATIVE, NEUTRAL, POSITIVE = "NEGATIVE", "NEUTRAL", "POSITIVE"
SENTIMENT_LABELS = (NEGATIVE, NEUTRAL, POSITIVE)
NEUTRAL_FLOOR = 6.0
POSITIVE_FLOOR = 8.0


def sentiment_label(
    score: Column | str,
    neutral_floor: float = NEUTRAL_FLOOR,
    positive_floor: float = POSITIVE_FLOOR,
) -> Column:
    """Bin a score into NEGATIVE / NEUTRAL / POSITIVE with left-closed bins.

    Null, NaN and +infinity fall in no bin and give null. The guard matters in
    Spark, where NaN compares greater than every number.
    """
    s = F.col(score) if isinstance(score, str) else score
    no_bin = s.isNull() | F.isnan(s) | (s == F.lit(float("inf")))
    return (
        F.when(no_bin, F.lit(None).cast("string"))
        .when(s < F.lit(neutral_floor), F.lit(NEGATIVE))
        .when(s < F.lit(positive_floor), F.lit(NEUTRAL))
        .otherwise(F.lit(POSITIVE))
    )


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as missing: Spark keeps NaN and null apart, the exports do not."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
