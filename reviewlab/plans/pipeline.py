"""The review-feature pipeline as four composable stages.

build     raw export -> feature table -> interim CSV (written only when complete)
validate  features rebuilt from the raw export -> report and verdict
store     interim table (built first when absent) -> named feature table
vectorize stored features -> stratified split -> TF-IDF fitted on train ->
          train/test tables, saved model and one sparse vector per row

``run_all_stages`` chains them, skipping a stage whose outputs are complete
and whose inputs and settings have not changed since they were made, and
gating the store on validation.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewlab.operators import features as feat
from reviewlab.operators import tfidf, validation
from reviewlab.operators.classifier import NaiveBayes, fit_naive_bayes
from reviewlab.operators.copies import copies
from reviewlab.operators.fingerprint import dataset_fingerprint, fingerprint_value
from reviewlab.operators.split import stratified_split
from reviewlab.sources import feature_store, model_store
from reviewlab.sources.files import (
    cut_lineage,
    is_complete,
    read_text_file,
    stored,
    write_csv,
    write_text_file,
)
from reviewlab.sources.raw_export import read_csv_by_name, read_raw_export

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layout:
    """Where one pipeline keeps its outputs, all under a single root folder."""

    root: str

    @property
    def interim(self) -> str:
        return f"{self.root}/interim/features_clean"

    @property
    def store(self) -> str:
        return f"{self.root}/feature_store"

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    @property
    def models(self) -> str:
        return f"{self.root}/model_store"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def streams(self) -> str:
        return f"{self.root}/streams"


@dataclass(frozen=True)
class RawSource:
    """The raw export to read: a path and its format ('csv' or 'parquet')."""

    path: str
    fmt: str = "csv"

    def read(self, spark: SparkSession) -> DataFrame:
        return read_raw_export(spark, self.path, self.fmt)


# ---------------------------------------------------------------- build


def build_features_stage(spark: SparkSession, raw: RawSource, layout: Layout) -> DataFrame:
    """Build the feature table from the raw export and write it as the interim CSV.

    The CSV is replaced as a whole and counts as done only once Spark's
    commit marks it complete. Logs the output's rows and columns.
    """
    built = feat.build_features(raw.read(spark))
    obs = Observation("interim_rows")
    write_csv(built.observe(obs, F.count(F.lit(1)).alias("rows")), layout.interim)
    log.info("interim feature table: %s rows x %s columns at %s", obs.get["rows"], len(built.columns), layout.interim)
    return built


def read_interim(spark: SparkSession, path: str) -> DataFrame:
    """Read the interim CSV with the feature table's declared types."""
    return read_csv_by_name(spark, path, feat.FEATURE_SCHEMA).select(*feat.FEATURE_COLUMNS)


def read_or_build_interim(spark: SparkSession, raw: RawSource, layout: Layout) -> DataFrame:
    """Read the interim table; build and write it first when none is complete.

    A complete table is read as it is, even if the raw export changed since.
    """
    if not is_complete(spark, layout.interim):
        build_features_stage(spark, raw, layout)
    return read_interim(spark, layout.interim)


# ---------------------------------------------------------------- validate


def validate_stage(
    spark: SparkSession, raw: RawSource, contracts: DataFrame, version: str = "v1"
) -> tuple[DataFrame, bool]:
    """Rebuild features from the raw export, run every check; (report, passed).

    The report is materialised once (a handful of rows), every error and
    warning is logged, and the verdict row decides the outcome.
    """
    contract = validation.load_contract(contracts, version)
    report = validation.validation_report(feat.build_features(raw.read(spark)), contract)
    rows = report.collect()
    passed = validation.log_report([r.asDict() for r in rows])
    return spark.createDataFrame(rows, validation.REPORT_SCHEMA), passed


# ---------------------------------------------------------------- store


def store_stage(
    spark: SparkSession,
    raw: RawSource,
    layout: Layout,
    mode: str = "replace",
    table: str = feature_store.DEFAULT_TABLE,
) -> int:
    """Store the interim table as the named feature table; return rows written.

    Values that the CSV round trip cannot keep apart (empty versus missing
    derived text) are restored first, so the stored table equals the built
    feature table.
    """
    interim = feat.repair_interim(read_or_build_interim(spark, raw, layout))
    return feature_store.save_features(interim, layout.store, table, mode)


# ---------------------------------------------------------------- vectorize


@dataclass
class VectorizeResult:
    rows: DataFrame  # review_id, sentiment, split, term_index, weight (one per feature row)
    vectors: DataFrame  # one per row of reviews: review_id, sentiment, n_train, n_test, term_index, weight
    vocabulary: DataFrame  # term, term_index, df, cf, idf (reloaded from the model store)
    reviews: DataFrame  # review_id, clean_review, sentiment, n_train, n_test
    n_train: int
    n_test: int
    vocabulary_size: int
    model_location: str
    params: tfidf.TfidfParams = field(default_factory=tfidf.TfidfParams)


def split_reviews(
    features: DataFrame, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """One row per review: text, label and its number of train and test copies.

    The result is checkpointed because the sinks and summaries read it more than once.
    """
    return cut_lineage(counted_reviews(features, test_size, seed))


def counted_reviews(features: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """The rows of ``split_reviews``, not yet computed.

    The split runs on the narrow (review_id, sentiment) projection, so text
    cleaning is not repeated by its scans.
    """
    rows = feat.model_input(features)
    split_rows = stratified_split(rows.select("review_id", "sentiment"), "sentiment", "review_id", test_size, seed)
    return tfidf.reviews_with_split(rows, split_rows)


def split_rows(features: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Every feature row with its text, label and split: ``n_train`` or ``n_test`` is 1, the other 0.

    It has the columns of ``counted_reviews``, but copies of a review stay rows of their own, so no text is shuffled.
    """
    rows = stratified_split(feat.model_input(features), "sentiment", "review_id", test_size, seed)
    sides = [(F.col("split") == side).cast("long").alias(f"n_{side}") for side in ("train", "test")]
    return rows.select("review_id", "clean_review", "sentiment", *sides)


def expand_copies(reviews: DataFrame, split: str) -> DataFrame:
    """One row per copy of each review in ``split``: review_id, clean_review, sentiment."""
    n = F.col("n_train") if split == "train" else F.col("n_test")
    return copies(reviews, n, "review_id").select("review_id", "clean_review", "sentiment")


def write_split_table(reviews: DataFrame, layout: Layout, split: str, version: str = "v1") -> DataFrame:
    """Persist a split's text and label as ``<split>_<version>`` and read it back."""
    path = f"{layout.processed}/{split}_{version}"
    expand_copies(reviews, split).write.mode("overwrite").option("compression", "zstd").parquet(path)
    return reviews.sparkSession.read.parquet(path)


def vectorize_stage(
    spark: SparkSession,
    features: DataFrame,
    layout: Layout,
    params: tfidf.TfidfParams = tfidf.TfidfParams(),
    test_size: float = 0.2,
    seed: int = 42,
    version: str = "v1",
    save_test: bool = False,
) -> VectorizeResult:
    """Split, fit TF-IDF on train only, save train table and model, weigh every row."""
    reviews = stored(split_rows(features, test_size, seed), "reviews")
    result = vectorize_reviews(spark, reviews, layout, params, test_size, seed, version, save_test)
    split = F.when(F.col("n_train") > 0, "train").otherwise("test").alias("split")
    result.rows = result.vectors.select("review_id", "sentiment", split, "term_index", "weight")
    return result


def vectorize_reviews(
    spark: SparkSession,
    reviews: DataFrame,
    layout: Layout,
    params: tfidf.TfidfParams = tfidf.TfidfParams(),
    test_size: float = 0.2,
    seed: int = 42,
    version: str = "v1",
    save_test: bool = False,
) -> VectorizeResult:
    """``vectorize_stage`` for reviews that are split already (see ``split_reviews`` and ``split_rows``)."""
    counts = reviews.agg(F.sum("n_train").alias("tr"), F.sum("n_test").alias("te")).collect()[0]
    n_train, n_test = int(counts["tr"] or 0), int(counts["te"] or 0)

    train_table = write_split_table(reviews, layout, "train", version)
    if save_test:
        write_split_table(reviews, layout, "test", version)
    train_rows, train_fp = fingerprint_value(train_table)

    vocabulary = tfidf.fit_on_reviews(reviews, n_train, params)
    location = model_store.save_model(
        spark, layout.models, version, vocabulary, params, n_train, test_size, seed, train_rows,
        train_fp,
    )
    saved = model_store.load_model(spark, layout.models, version)
    scaled = tfidf.scaled_vectors(reviews, saved.vocabulary, ("review_id", "sentiment", "n_train", "n_test"), params=params)
    scaled.write.mode("overwrite").option("compression", "zstd").parquet(f"{layout.processed}/vectors_{version}")
    vectors = saved_vectors(spark, layout, version)
    rows = copies(vectors, F.col("n_train"), "review_id").withColumn("split", F.lit("train")).unionByName(
        copies(vectors, F.col("n_test"), "review_id").withColumn("split", F.lit("test"))
    ).select("review_id", "sentiment", "split", "term_index", "weight")
    size = int(saved.metadata["vocabulary_size"])
    log.info("train rows %s, test rows %s, vocabulary size %s", n_train, n_test, size)
    return VectorizeResult(rows, vectors, saved.vocabulary, reviews, n_train, n_test, size, location, params)


def saved_vectors(spark: SparkSession, layout: Layout, version: str = "v1") -> DataFrame:
    """The vectors that the vectorize stage stored; a review exported twice has two rows."""
    return tfidf.unit_vectors(spark.read.parquet(f"{layout.processed}/vectors_{version}"))


def train_classifier_stage(spark: SparkSession, layout: Layout, version: str = "v1") -> NaiveBayes:
    """Fit the sentiment classifier on the stored train vectors and save it with their model."""
    model = fit_naive_bayes(saved_vectors(spark, layout, version))
    model_store.save_classifier(spark, layout.models, version, model)
    return model


# ---------------------------------------------------------------- all stages

STAGES = ("build_features", "validate", "feature_store", "vectorize")


def _manifest_path(layout: Layout, stage: str) -> str:
    return f"{layout.state}/{stage}.json"


def _current(
    spark: SparkSession, layout: Layout, stage: str, inputs: dict, outputs: list[str], measure: Callable[[], dict]
) -> bool:
    """True when the stage's outputs are complete, were made from ``inputs`` and haven't changed since.

    Otherwise the stage is marked as begun, so that a run stopped before it records its
    outputs never lets a later run take them for those of an earlier manifest.
    """
    recorded = json.loads(read_text_file(spark, _manifest_path(layout, stage)) or "{}")
    if recorded.get("inputs") == inputs and all(is_complete(spark, p) for p in outputs):
        if recorded.get("outputs") == measure():
            return True
    write_text_file(spark, _manifest_path(layout, stage), json.dumps({"begun": inputs}, sort_keys=True))
    return False


def _record(spark: SparkSession, layout: Layout, stage: str, inputs: dict, outputs: dict) -> None:
    """Write the fingerprints of a finished stage's inputs and outputs."""
    write_text_file(
        spark, _manifest_path(layout, stage), json.dumps({"inputs": inputs, "outputs": outputs}, sort_keys=True)
    )


def _fp(df: DataFrame) -> list:
    n, fp = fingerprint_value(df)
    return [n, fp]


def run_all_stages(
    spark: SparkSession,
    raw: RawSource,
    contracts: DataFrame,
    layout: Layout,
    contract_version: str = "v1",
    params: tfidf.TfidfParams = tfidf.TfidfParams(),
    test_size: float = 0.2,
    seed: int = 42,
) -> list[tuple[str, int, str]]:
    """Run build, validate, store and vectorize in order; (stage, ord, status) rows.

    status is ran, skipped (complete outputs made from the same input
    fingerprints and settings), failed, or not_run after a failure. validate
    always runs, and the store is written only after it passes. Manifests are
    written after a stage's outputs are complete, so a run stopped midway
    redoes exactly the unfinished stages.
    """
    statuses: dict[str, str] = {}

    def interim() -> dict:
        return {"interim": _fp(read_interim(spark, layout.interim))}

    def table() -> dict:
        return {"table": _fp(feature_store.load_features(spark, layout.store))}

    def vectorized() -> dict:
        model = model_store.load_model(spark, layout.models, "v1")
        return {"train": _fp(spark.read.parquet(f"{layout.processed}/train_v1")), "vocabulary": _fp(model.vocabulary)}

    raw_fp = _fp(raw.read(spark))
    build_inputs = {"raw": raw_fp, "format": raw.fmt}
    try:
        if _current(spark, layout, "build_features", build_inputs, [layout.interim], interim):
            statuses["build_features"] = "skipped"
        else:
            build_features_stage(spark, raw, layout)
            _record(spark, layout, "build_features", build_inputs, interim())
            statuses["build_features"] = "ran"
    except Exception:
        log.exception("build_features failed")
        statuses["build_features"] = "failed"

    if statuses["build_features"] != "failed":
        try:
            _, passed = validate_stage(spark, raw, contracts, contract_version)
            statuses["validate"] = "ran" if passed else "failed"
        except Exception:
            log.exception("validate failed")
            statuses["validate"] = "failed"

    if statuses.get("validate") == "ran":
        store_inputs = {**interim(), "table": feature_store.DEFAULT_TABLE}
        versions = feature_store.table_versions(spark, layout.store)
        parts = versions[max(versions)].parts if versions else [layout.store]
        try:
            if _current(spark, layout, "feature_store", store_inputs, parts, table):
                statuses["feature_store"] = "skipped"
            else:
                store_stage(spark, raw, layout)
                _record(spark, layout, "feature_store", store_inputs, table())
                statuses["feature_store"] = "ran"
        except Exception:
            log.exception("feature_store failed")
            statuses["feature_store"] = "failed"

    if statuses.get("feature_store") in ("ran", "skipped"):
        features = feature_store.load_features(spark, layout.store)
        vec_inputs = {
            "features": _fp(features),
            "params": json.loads(params.to_json()),
            "test_size": test_size,
            "seed": seed,
        }
        outputs = [f"{layout.processed}/train_v1", f"{model_store.model_location(layout.models, 'v1')}/metadata"]
        try:
            if _current(spark, layout, "vectorize", vec_inputs, outputs, vectorized):
                statuses["vectorize"] = "skipped"
            else:
                vectorize_stage(spark, features, layout, params, test_size, seed)
                _record(spark, layout, "vectorize", vec_inputs, vectorized())
                statuses["vectorize"] = "ran"
        except Exception:
            log.exception("vectorize failed")
            statuses["vectorize"] = "failed"

    return [(stage, i + 1, statuses.get(stage, "not_run")) for i, stage in enumerate(STAGES)]
