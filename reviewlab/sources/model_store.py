"""Saved models: vocabulary, idf and classifier of one fit, kept together as a version.

Layout under the model root: ``tfidf/<version>/vocabulary`` (term,
term_index, df, cf, idf), ``tfidf/<version>/metadata`` (settings, the
number of train rows and the fingerprint of the train split the model was
fitted on) and, once a classifier was fitted on its vectors,
``tfidf/<version>/classifier``. All are Parquet, so a model can be read by any
executor and applied without refitting. ``active`` records which version scoring uses.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlab.operators.classifier import NaiveBayes
from reviewlab.operators.tfidf import EmptyVocabularyError, TfidfParams
from reviewlab.sources.files import add_record, is_complete, records

METADATA_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("test_size", T.DoubleType()),
        T.StructField("seed", T.LongType()),
        T.StructField("ngram_min", T.IntegerType()),
        T.StructField("ngram_max", T.IntegerType()),
        T.StructField("min_df", T.IntegerType()),
        T.StructField("max_features", T.IntegerType()),
        T.StructField("sublinear_tf", T.BooleanType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("vocabulary_size", T.LongType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("train_fingerprint", T.DecimalType(38, 0)),
    ]
)


CLASSES_SCHEMA = "sentiment string, n_rows long, prior double, log_denominator double, alpha double, n_terms long"


@dataclass
class SavedModel:
    vocabulary: DataFrame
    metadata: dict
    classifier: NaiveBayes | None = None

    @property
    def params(self) -> TfidfParams:
        m = self.metadata
        return TfidfParams(
            min_df=m["min_df"],
            max_features=m["max_features"],
            ngram_min=m["ngram_min"],
            ngram_max=m["ngram_max"],
            sublinear_tf=m["sublinear_tf"],
        )


def model_location(model_root: str, version: str) -> str:
    return f"{model_root.rstrip('/')}/tfidf/{version}"


def save_model(
    spark: SparkSession,
    model_root: str,
    version: str,
    vocabulary: DataFrame,
    params: TfidfParams,
    n_train: int,
    test_size: float,
    seed: int,
    train_rows: int,
    train_fingerprint,
) -> str:
    """Write vocabulary and metadata (replacing an earlier save); return the location.

    The vocabulary is computed once, by this write; an empty one raises
    EmptyVocabularyError before any metadata is written, so no usable model
    is left behind.
    """
    location = model_location(model_root, version)
    vocabulary.write.mode("overwrite").parquet(f"{location}/vocabulary")
    size = spark.read.parquet(f"{location}/vocabulary").count()
    if size == 0:
        raise EmptyVocabularyError("no term survives min_df; the vocabulary is empty")
    meta = (
        version, float(test_size), int(seed), params.ngram_min, params.ngram_max, params.min_df,
        params.max_features, params.sublinear_tf, int(n_train), int(size), int(train_rows),
        Decimal(str(train_fingerprint)),
    )
    spark.createDataFrame([meta], METADATA_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{location}/metadata"
    )
    return location


def save_classifier(spark: SparkSession, model_root: str, version: str, model: NaiveBayes) -> None:
    """Add the classifier that was fitted on a saved model's vectors to that version."""
    location = f"{model_location(model_root, version)}/classifier"
    model.ratios.write.mode("overwrite").parquet(f"{location}/ratios")
    rows = [(name, c["n_rows"], c["prior"], c["log_denominator"], model.alpha, model.n_terms) for name, c in model.classes.items()]
    # Written last: the classifier counts as saved once this table is complete.
    spark.createDataFrame(rows, CLASSES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{location}/classes")


def _load_classifier(spark: SparkSession, location: str) -> NaiveBayes | None:
    if not is_complete(spark, f"{location}/classes"):
        return None
    rows = spark.read.parquet(f"{location}/classes").collect()
    classes = {r.sentiment: {"n_rows": r.n_rows, "prior": r.prior, "log_denominator": r.log_denominator} for r in rows}
    return NaiveBayes(spark.read.parquet(f"{location}/ratios"), classes, rows[0].alpha, rows[0].n_terms)


def activate(spark: SparkSession, model_root: str, version: str) -> None:
    """Make a saved version the one that scoring loads."""
    add_record(spark, f"{model_root}/active", version)


def active_version(spark: SparkSession, model_root: str) -> str | None:
    return next(reversed(records(spark, f"{model_root}/active").values()), None)


def load_model(spark: SparkSession, model_root: str, version: str | None = None) -> SavedModel:
    """A saved version, or the active one."""
    version = version or active_version(spark, model_root)
    if version is None:
        raise FileNotFoundError(f"no active model in {model_root}")
    location = model_location(model_root, version)
    vocabulary = spark.read.parquet(f"{location}/vocabulary")
    metadata = spark.read.parquet(f"{location}/metadata").collect()[0].asDict()
    return SavedModel(vocabulary, metadata, _load_classifier(spark, f"{location}/classifier"))


def copy_model(spark: SparkSession, from_root: str, to_root: str, version: str) -> None:
    """Write a saved version's tables, classifier included, under another model root."""
    source, target = model_location(from_root, version), model_location(to_root, version)
    for name in ("vocabulary", "classifier/ratios", "classifier/classes", "metadata"):
        spark.read.parquet(f"{source}/{name}").write.parquet(f"{target}/{name}")
