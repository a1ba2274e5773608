"""Golden cases for combining, cleaning, tokenising and labelling review text."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.functions import labels, text
from reviewlab.operators import features as feat

TEXT_SCHEMA = "Positive_Review string, Negative_Review string"

# (positive, negative, full_review, clean_review, tokens)
TEXT_CASES = [
    ("Great room!", "No Negative", "Great room! No Negative", "great room", ["great", "room"]),
    ("No Positive", "No Negative", "No Positive No Negative", "", []),
    (None, None, "", "", []),
    (None, "Wi-Fi 24/7", "Wi-Fi 24/7", "wi fi", ["wi", "fi"]),
    ("\t Café ", " don't\n", "Café   don't", "caf don t", ["caf", "don", "t"]),
    ("no negatives", "", "no negatives", "s", ["s"]),
    ("casino positive", "", "casino positive", "casi", ["casi"]),
    ("no-positive", "", "no-positive", "no positive", ["no", "positive"]),
    ("oh no", "negative vibe", "oh no negative vibe", "oh vibe", ["oh", "vibe"]),
    (" ok", "　", "ok", "ok", ["ok"]),
    ("NO POSITIVE at all", "x\r\ny", "NO POSITIVE at all x\r\ny", "at all x y", ["at", "all", "x", "y"]),
    ("Привет 你好 😀 good", None, "Привет 你好 😀 good", "good", ["good"]),
]


@pytest.fixture(scope="module")
def built(spark):
    rows = [(p, n) for p, n, *_ in TEXT_CASES]
    df = spark.createDataFrame(rows, TEXT_SCHEMA).withColumn("_i", F.monotonically_increasing_id())
    out = feat.clean_and_tokenize(feat.combine_reviews(df)).orderBy("_i")
    return out.collect()


@pytest.mark.parametrize("i", range(len(TEXT_CASES)))
def test_text_golden_case(built, i):
    _, _, full, clean, tokens = TEXT_CASES[i]
    row = built[i]
    assert row.full_review == full
    assert row.clean_review == clean
    assert json.loads(row.tokens) == tokens
    assert row.tokens == json.dumps(tokens)


def test_strip_removes_all_29_whitespace_characters(spark):
    padded = text.WHITESPACE_CHARS + "a b" + text.WHITESPACE_CHARS
    out = spark.createDataFrame([(padded,)], "s string").select(text.strip("s").alias("s")).first().s
    assert out == "a b"
    assert len(text.WHITESPACE_CHARS) == 29
    assert "".join(c for c in map(chr, range(0x3001)) if c.isspace()) == text.WHITESPACE_CHARS


def test_tokenize_blank_text_gives_empty_list(spark):
    df = spark.createDataFrame([("",), ("   ",), ("a  b",), ("　x\ty",)], "s string")
    got = [r.t for r in df.select(text.tokenize("s").alias("t")).collect()]
    assert got == [[], [], ["a", "b"], ["x", "y"]]


def test_tokens_json_round_trip(spark):
    df = spark.createDataFrame([(["a", 'q"uote', "back\\slash"],), ([],)], "t array<string>")
    encoded = df.select(text.tokens_to_json("t").alias("j"))
    decoded = encoded.select("j", text.tokens_from_json("j").alias("t")).collect()
    assert [json.loads(r.j) for r in decoded] == [["a", 'q"uote', "back\\slash"], []]
    assert [r.t for r in decoded] == [["a", 'q"uote', "back\\slash"], []]


def test_clean_tokens_json_equals_general_encoding(spark):
    df = spark.createDataFrame([("great room",), ("",), ("a",)], "c string")
    fast = df.select(text.clean_tokens_json("c").alias("f"), text.tokens_to_json(text.tokenize("c")).alias("g"))
    assert all(r.f == r.g for r in fast.collect())


# (score, label)
LABEL_CASES = [
    (float("-inf"), "NEGATIVE"),
    (2.4, "NEGATIVE"),
    (2.5, "NEGATIVE"),
    (5.9, "NEGATIVE"),
    (6.0, "NEUTRAL"),
    (7.9, "NEUTRAL"),
    (8.0, "POSITIVE"),
    (10.0, "POSITIVE"),
    (10.1, "POSITIVE"),
    (25.0, "POSITIVE"),
    (float("inf"), None),
    (float("nan"), None),
    (None, None),
]


def test_sentiment_label_bins(spark):
    df = spark.createDataFrame([(s,) for s, _ in LABEL_CASES], "s double")
    got = df.select("s", labels.sentiment_label("s").alias("l")).collect()
    for (score, want), row in zip(LABEL_CASES, got):
        assert row.l == want, score


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "s double")
    got = [r.s for r in df.select(labels.nan_to_null("s").alias("s")).collect()]
    assert got[0] is None and got[1] == 1.5 and got[2] is None


def test_drop_columns_is_case_sensitive_and_ignores_absent(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, "x")], "review_id long, lat double, LAT double, Tags string")
    assert feat.drop_columns(df).columns == ["review_id", "LAT"]
    assert feat.drop_columns(df, ["nope"]).columns == df.columns


def test_build_features_keeps_every_row_and_marks_missing(spark):
    schema = T.StructType(
        [
            T.StructField("review_id", T.LongType()),
            T.StructField("Negative_Review", T.StringType()),
            T.StructField("Positive_Review", T.StringType()),
            T.StructField("Review_Total_Negative_Word_Counts", T.LongType()),
            T.StructField("Review_Total_Positive_Word_Counts", T.LongType()),
            T.StructField("Reviewer_Score", T.DoubleType()),
            T.StructField("Hotel_Name", T.StringType()),
        ]
    )
    # Made-up rows: a repeated row, a NaN score and a marker-valued text.
    rows = [
        (1, "NA", "Nice", 0, 1, 9.0, "H"),
        (1, "NA", "Nice", 0, 1, 9.0, "H"),
        (2, "Bad", "nan", 1, 0, float("nan"), "H"),
    ]
    from reviewlab.sources.raw_export import normalize_typed

    out = feat.build_features(normalize_typed(spark.createDataFrame(rows, schema))).orderBy("review_id").collect()
    assert len(out) == 3
    assert out[0].Negative_Review is None and out[0].full_review == "Nice" and out[0].sentiment == "POSITIVE"
    assert out[0] == out[1]
    assert out[2].Positive_Review is None and out[2].Reviewer_Score is None and out[2].sentiment is None
    assert list(feat.FEATURE_COLUMNS) == list(out[0].asDict())
    assert not math.isnan(out[0].Reviewer_Score)
