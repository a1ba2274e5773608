"""Ready-to-run jobs over a folder of review tables.

Every job takes a SparkSession and ``data_dir``, a folder holding
``hotel_reviews.parquet`` (the raw export), ``review_feed.parquet`` (review
deliveries) and ``feature_contracts.parquet`` (column contracts), and
returns a DataFrame. Jobs that write tables (interim CSV, feature store,
processed splits, models, stream sinks) write them under a fresh run folder
inside the session's shared checkpoint directory.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.functions import labels, text
from reviewlab.operators import features as feat
from reviewlab.operators import folds, outcomes, profiles, similar, sketches, tfidf, validation
from reviewlab.operators.classifier import evaluation, mean_recall, predict_sentiment
from reviewlab.operators.fingerprint import dataset_fingerprint as fingerprint_of
from reviewlab.operators.fingerprint import row_changes
from reviewlab.operators.split import stratified_split as split_rows_by
from reviewlab.plans import pipeline
from reviewlab.plans.pipeline import Layout, RawSource
from reviewlab.sources import feature_store, model_store
from reviewlab.sources.files import add_record, cut_lineage, new_run_dir, records, shared_dir, stored, write_csv
from reviewlab.sources.raw_export import table_path
from reviewlab.streaming import feed as stream_feed

RAW_TABLE = "hotel_reviews"
FEED_TABLE = "review_feed"
CONTRACTS_TABLE = "feature_contracts"
CORRECTIONS_TABLE = "score_corrections"


def raw_source(data_dir: str) -> RawSource:
    return RawSource(table_path(data_dir, RAW_TABLE), "parquet")


def scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export under the scan rules (markers and NaN as null)."""
    return raw_source(data_dir).read(spark)


def stored_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export exactly as stored."""
    return spark.read.parquet(table_path(data_dir, RAW_TABLE))


def contracts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, CONTRACTS_TABLE))


def features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.build_features(scanned(spark, data_dir))


def layout_for(spark: SparkSession, job: str) -> Layout:
    return Layout(new_run_dir(spark, job))


# ---------------------------------------------------------------- text and labels


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature table of the raw export, also written as the interim CSV."""
    return pipeline.build_features_stage(spark, raw_source(data_dir), layout_for(spark, "build"))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.drop_columns(stored_raw(spark, data_dir))


def combine_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.combine_reviews(scanned(spark, data_dir)).select("review_id", "full_review")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of(spark, data_dir).select("review_id", "clean_review")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of(spark, data_dir).select(
        "review_id", text.tokenize("clean_review").alias("tokens")
    )


def clean_and_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of(spark, data_dir).select("review_id", "clean_review", "tokens")


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.label_sentiment(stored_raw(spark, data_dir)).select(
        "review_id", "Reviewer_Score", "sentiment"
    )


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.model_input(features_of(spark, data_dir))


def tokens_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the JSON tokens of the stored feature table."""
    layout = layout_for(spark, "tokens_decode")
    feature_store.save_features(features_of(spark, data_dir), layout.store)
    return feat.decode_tokens(feature_store.load_features(spark, layout.store))


# ---------------------------------------------------------------- profiles


def class_token_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean cleaned-token count per sentiment class."""
    return profiles.class_token_summary(features_of(spark, data_dir))


def hotel_sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.hotel_sentiment_distribution(stored_raw(spark, data_dir))


def nationality_sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.nationality_sentiment_distribution(stored_raw(spark, data_dir))


def duplicate_rows_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.duplicate_rows_profile(stored_raw(spark, data_dir))


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return fingerprint_of(stored_raw(spark, data_dir))


# ---------------------------------------------------------------- validation


def contract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.contract_summary(contracts_table(spark, data_dir))


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    contract = validation.load_contract(contracts_table(spark, data_dir), "v1")
    return validation.check_schema(spark, features_of(spark, data_dir), contract)


def check_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_placeholders(features_of(spark, data_dir))


def check_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_score_range(features_of(spark, data_dir))


def check_empty_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_empty_review(features_of(spark, data_dir))


def check_label_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_label_domain(features_of(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.class_distribution(features_of(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    contract = validation.load_contract(contracts_table(spark, data_dir), "v1")
    return validation.validation_report(features_of(spark, data_dir), contract)


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of features rebuilt from the raw export, with its verdict."""
    report, _ = pipeline.validate_stage(
        spark, raw_source(data_dir), contracts_table(spark, data_dir), "v1"
    )
    return report


# ---------------------------------------------------------------- storage


def interim_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = layout_for(spark, "interim_csv")
    path = write_csv(features_of(spark, data_dir), layout.interim)
    return pipeline.read_interim(spark, path)


def interim_read_or_build(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = layout_for(spark, "interim")
    return pipeline.read_or_build_interim(spark, raw_source(data_dir), layout)


def feature_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features in mode replace; report rows written and table rows."""
    layout = layout_for(spark, "feature_write")
    written = feature_store.save_features(features_of(spark, data_dir), layout.store, mode="replace")
    table_rows = feature_store.load_features(spark, layout.store).count()
    return spark.createDataFrame(
        [("replace", written, table_rows)], "mode string, rows_written bigint, table_rows bigint"
    )


def feature_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = layout_for(spark, "feature_read")
    feature_store.save_features(features_of(spark, data_dir), layout.store, mode="replace")
    return feature_store.load_features(spark, layout.store)


def load_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interim table (built when absent) stored as hotel_review_features."""
    layout = layout_for(spark, "store")
    pipeline.store_stage(spark, raw_source(data_dir), layout)
    return feature_store.load_features(spark, layout.store)


# ---------------------------------------------------------------- split


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feat.model_input(features_of(spark, data_dir)).select("review_id", "sentiment")
    return split_rows_by(rows, "sentiment")


def stratified_split_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stored_raw(spark, data_dir).select("review_id", "Reviewer_Nationality")
    return split_rows_by(rows, "Reviewer_Nationality")


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    split = stratified_split(spark, data_dir)
    counts = split.groupBy("split", "sentiment").agg(F.count(F.lit(1)).alias("n_rows"))
    in_split = F.sum("n_rows").over(Window.partitionBy("split"))
    return counts.select(
        "split", "sentiment", "n_rows", (F.lit(100.0) * F.col("n_rows") / in_split).alias("pct")
    )


def train_split_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = layout_for(spark, "train_sink")
    reviews = pipeline.split_reviews(features_of(spark, data_dir))
    return pipeline.write_split_table(reviews, layout, "train")


def test_split_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = layout_for(spark, "test_sink")
    reviews = pipeline.split_reviews(features_of(spark, data_dir))
    return pipeline.write_split_table(reviews, layout, "test")


# ---------------------------------------------------------------- TF-IDF


def _fit(spark: SparkSession, data_dir: str, params: tfidf.TfidfParams = tfidf.TfidfParams()):
    reviews = stored(pipeline.counted_reviews(features_of(spark, data_dir)), "reviews")
    n_train = int(reviews.agg(F.sum("n_train")).collect()[0][0] or 0)
    # Bounded by max_features; materialised once because weighting reads it again.
    vocabulary = tfidf.require_vocabulary(cut_lineage(tfidf.fit_on_reviews(reviews, n_train, params)))
    return reviews, vocabulary, n_train


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.ngram_counts(feat.model_input(features_of(spark, data_dir)))


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vocabulary, _ = _fit(spark, data_dir)
    return vocabulary.select("term", "term_index", "df", "cf")


def tfidf_vocabulary_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vocabulary, _ = _fit(spark, data_dir, tfidf.TfidfParams(max_features=500))
    return vocabulary.select("term", "term_index", "df", "cf")


def tfidf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vocabulary, n_train = _fit(spark, data_dir)
    return vocabulary.select("term", "term_index", "idf", F.lit(n_train).cast("long").alias("n_train"))


def _split_weights(spark: SparkSession, data_dir: str, copies: str) -> DataFrame:
    reviews, vocabulary, _ = _fit(spark, data_dir)
    vectors = tfidf.vectorized(reviews.where(F.col(copies) > 0), vocabulary, ("review_id", copies))
    return tfidf.long_weights(vectors, copies=copies)


def tfidf_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_weights(spark, data_dir, "n_train")


def tfidf_heldout(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_weights(spark, data_dir, "n_test")


def vectorize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored feature row with its split and sparse TF-IDF vector."""
    return _vectorized(spark, data_dir, "vectorize")[1].rows


def _vectorized(spark: SparkSession, data_dir: str, job: str):
    layout = layout_for(spark, job)
    pipeline.store_stage(spark, raw_source(data_dir), layout)
    features = feature_store.load_features(spark, layout.store)
    result = pipeline.vectorize_stage(spark, features, layout)
    model_store.activate(spark, layout.models, "v1")
    if not _known_model(spark, data_dir):
        add_record(spark, _model_registry(spark, data_dir), layout.root)
    return layout, result


def _model_registry(spark: SparkSession, data_dir: str) -> str:
    """Where the models fitted on this export, with its files as they are now, are recorded."""
    files = spark.read.format("binaryFile").load(table_path(data_dir, RAW_TABLE)).select("path", "length", "modificationTime")
    state = hashlib.md5(repr(sorted(map(tuple, files.collect()))).encode()).hexdigest()
    return f"{shared_dir(spark)}/reviewlab/models-of-exports/{state}"


def _known_model(spark: SparkSession, data_dir: str) -> Layout | None:
    known = records(spark, _model_registry(spark, data_dir))
    return Layout(known[max(known)]) if known else None


def matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, result = _vectorized(spark, data_dir, "matrix_summary")
    per_split = result.rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.size("term_index")).cast("long").alias("n_nonzero"),
        F.count_if(F.size("term_index") == 0).alias("n_zero_vectors"),
    )
    splits = spark.createDataFrame([("train",), ("test",)], "split string")
    return splits.join(per_split, "split", "left").select(
        "split",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_nonzero", F.lit(0)).cast("long").alias("n_nonzero"),
        F.coalesce("n_zero_vectors", F.lit(0)).cast("long").alias("n_zero_vectors"),
        F.lit(result.vocabulary_size).cast("long").alias("vocabulary_size"),
    )


def class_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 terms by mean train TF-IDF weight in each sentiment class."""
    reviews, vocabulary, _ = _fit(spark, data_dir)
    vectors = tfidf.vectorized(reviews.where(F.col("n_train") > 0), vocabulary, ("review_id", "n_train"))
    return tfidf.class_top_terms(vectors, reviews, vocabulary, k=20)


def tfidf_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload; the reloaded vocabulary with idf."""
    layout, result = _vectorized(spark, data_dir, "model_roundtrip")
    saved = model_store.load_model(spark, layout.models, "v1")
    return saved.vocabulary.select("term", "term_index", "df", "cf", "idf")


def model_split_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the saved model's recorded train fingerprint match the stored train table?"""
    layout, _ = _vectorized(spark, data_dir, "pairing")
    saved = model_store.load_model(spark, layout.models, "v1")
    train = spark.read.parquet(f"{layout.processed}/train_v1")
    current = fingerprint_of(train)
    recorded = F.lit(saved.metadata["train_fingerprint"]).cast("decimal(38,0)")
    return current.select(
        F.lit(saved.metadata["model_version"]).alias("model_version"),
        F.col("n_rows").alias("train_rows"),
        (F.col("fingerprint") == recorded).alias("matches"),
    )


def sentiment_classifier_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on train vectors; predict every test row."""
    _, result = _vectorized(spark, data_dir, "classifier")
    return predict_sentiment(result.vectors)


def classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the classifier on the test rows."""
    return evaluation(sentiment_classifier_train(spark, data_dir))


def hotel_top_terms(spark: SparkSession, data_dir: str, min_reviews: int = 50, k: int = 20) -> DataFrame:
    """What guests complain about: the leading terms of each hotel's negative reviews."""
    _, result = _vectorized(spark, data_dir, "hotel_terms")
    hotels = stored_raw(spark, data_dir).groupBy("review_id").agg(F.min("Hotel_Name").alias("Hotel_Name"))
    vectors = result.vectors.join(hotels, "review_id").withColumn("n_rows", F.col("n_train") + F.col("n_test"))
    found = tfidf.group_top_terms(vectors, result.vocabulary, "Hotel_Name", min_reviews, k, labels.NEGATIVE)
    return found.withColumnRenamed("n_labelled", "n_negative")


# ---------------------------------------------------------------- sketches


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = pipeline.split_reviews(features_of(spark, data_dir))
    return sketches.approx_vocabulary_size(reviews)


def approx_token_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_token_quantiles(features_of(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = pipeline.split_reviews(features_of(spark, data_dir))
    return sketches.approx_frequent_terms(reviews)


# ---------------------------------------------------------------- all stages


def repro_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses of one run of build, validate, store and vectorize on a fresh folder."""
    layout = layout_for(spark, "repro")
    statuses = pipeline.run_all_stages(
        spark, raw_source(data_dir), contracts_table(spark, data_dir), layout
    )
    return spark.createDataFrame(statuses, "stage string, ord int, status string")


# ---------------------------------------------------------------- review feed


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery feed of ``data_dir`` as a stream."""
    return stream_feed.read_feed(spark, table_path(data_dir, FEED_TABLE))


def _stream_paths(layout: Layout, name: str) -> tuple[str, str]:
    return f"{layout.streams}/{name}", f"{layout.streams}/_checkpoints/{name}"


def stream_incoming_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurise every delivery as a stream into a feature sink."""
    layout = layout_for(spark, "stream_features")
    sink, ckpt = _stream_paths(layout, "incoming_features")
    return stream_feed.incoming_features(spark, _feed(spark, data_dir), sink, ckpt)


def stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's first delivery, kept as a stream sink."""
    layout = layout_for(spark, "stream_dedup")
    sink, ckpt = _stream_paths(layout, "first_deliveries")
    return stream_feed.first_deliveries(spark, _feed(spark, data_dir), sink, ckpt)


def stream_class_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """First deliveries per submission hour and sentiment class."""
    layout = layout_for(spark, "stream_hourly")
    firsts = stream_feed.first_deliveries(spark, _feed(spark, data_dir), *_stream_paths(layout, "first_deliveries"))
    return stream_feed.hourly_class_counts(firsts)


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retries, late, clock-ahead and untimed deliveries per arrival day."""
    layout = layout_for(spark, "stream_late")
    firsts = stream_feed.first_deliveries(spark, _feed(spark, data_dir), *_stream_paths(layout, "first_deliveries"))
    return stream_feed.late_rows_report(spark, _feed(spark, data_dir), firsts, *_stream_paths(layout, "late_rows"))


def stream_validation_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = layout_for(spark, "stream_checks")
    table, ckpt = _stream_paths(layout, "validation_counters")
    return stream_feed.validation_counters(spark, _feed(spark, data_dir), table, ckpt)


def _export_model(spark: SparkSession, data_dir: str, classifier: bool = False) -> tuple[Layout, model_store.SavedModel]:
    """The model of this export: the saved one, or a new fit when there is none for the export's present files.

    With ``classifier`` the model has one; it is fitted on the stored vectors when first asked for.
    """
    layout = _known_model(spark, data_dir) or _vectorized(spark, data_dir, "export_model")[0]
    model = model_store.load_model(spark, layout.models)
    if classifier and not model.classifier:
        pipeline.train_classifier_stage(spark, layout)
        model = model_store.load_model(spark, layout.models)
    return layout, model


def score_incoming_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of every delivery under the saved model of the export."""
    _, saved = _export_model(spark, data_dir)
    table, ckpt = _stream_paths(layout_for(spark, "score_feed"), "scored_deliveries")
    return stream_feed.score_incoming(
        spark, _feed(spark, data_dir), saved.vocabulary, saved.params, table, ckpt
    )


def feed_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    _, saved = _export_model(spark, data_dir)
    table, ckpt = _stream_paths(layout_for(spark, "feed_coverage"), "coverage_parts")
    return stream_feed.vocabulary_coverage(
        spark, _feed(spark, data_dir), saved.vocabulary, saved.params, table, ckpt
    )


def classify_incoming_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted sentiment of every delivery, appended to a table as the feed is read."""
    _, saved = _export_model(spark, data_dir, classifier=True)
    return stream_feed.classify_incoming(spark, _feed(spark, data_dir), saved, *_stream_paths(layout_for(spark, "classify_feed"), "predictions"))


def stream_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each arrival day's predicted sentiment is from the balance that the classifier was trained on."""
    _, saved = _export_model(spark, data_dir, classifier=True)
    return stream_feed.score_drift(spark, _feed(spark, data_dir), saved, *_stream_paths(layout_for(spark, "score_drift"), "drift_parts"))


def _feed_and_corrections(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tuple(spark.read.parquet(table_path(data_dir, name)) for name in (FEED_TABLE, CORRECTIONS_TABLE))


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered review's prediction next to the label of its last corrected score."""
    return outcomes.prediction_outcomes(classify_incoming_reviews(spark, data_dir), *_feed_and_corrections(spark, data_dir))


def retrain_with_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a second model on the export and the delivered reviews; the one with the better recall becomes active.

    Both are measured on the export's test rows, which neither was fitted on.
    """
    first, _ = _export_model(spark, data_dir, classifier=True)
    layout = layout_for(spark, "retrain")
    model_store.copy_model(spark, first.models, layout.models, "v1")
    feed, corrections = _feed_and_corrections(spark, data_dir)
    texts = stream_feed.featurize_deliveries(feed.select(*stream_feed.FEED_COLUMNS)).select("delivery_id", "clean_review")
    labelled = outcomes.review_outcomes(feed, corrections).join(texts, "delivery_id")
    delivered = labelled.select("review_id", "clean_review", F.col("outcome").alias("sentiment"), F.lit(1).cast("long").alias("n_train"), F.lit(0).cast("long").alias("n_test"))
    exported = pipeline.split_rows(feature_store.load_features(spark, first.store))
    pipeline.vectorize_reviews(spark, stored(exported.unionByName(delivered), "reviews"), layout, version="v2")
    pipeline.train_classifier_stage(spark, layout, "v2")

    found = []
    for version, place in (("v1", first), ("v2", layout)):
        model = model_store.load_model(spark, layout.models, version)
        n, recall = mean_recall(pipeline.saved_vectors(spark, place, version), model.classifier)
        found.append((version, model.metadata["n_train"], model.metadata["vocabulary_size"], n, recall))
    best = max(found, key=lambda row: row[-1])[0]
    model_store.activate(spark, layout.models, best)
    schema = "model_version string, train_rows long, vocabulary_size long, test_rows long, mean_recall double, active boolean"
    return spark.createDataFrame([(*row, row[0] == best) for row in found], schema)


def review_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which score and label every delivered review had from when to when."""
    return outcomes.score_history(*_feed_and_corrections(spark, data_dir))


def match_earlier_complaints(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Is a complaint known? The most similar negative reviews that the hotel had before each new one."""
    layout, _ = _export_model(spark, data_dir)
    feed = spark.read.parquet(table_path(data_dir, FEED_TABLE))
    firsts = stream_feed.first_delivery_rows(feed).where(labels.sentiment_label("Reviewer_Score") == labels.NEGATIVE)
    vectors = score_incoming_reviews(spark, data_dir).select("delivery_id", "term_index", "weight")
    new = firsts.select("delivery_id", "review_id", "Hotel_Name").join(vectors, "delivery_id").drop("delivery_id")
    hotels = stored_raw(spark, data_dir).groupBy("review_id").agg(F.min("Hotel_Name").alias("Hotel_Name"))
    earlier = pipeline.saved_vectors(spark, layout).where(F.col("sentiment") == labels.NEGATIVE).dropDuplicates(["review_id"]).join(hotels, "review_id")
    return similar.most_similar(stored(new, "new_complaints"), stored(earlier.select(*new.columns), "earlier_complaints"), "Hotel_Name", k)


def find_mislabelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose score contradicts their text, judged by models that have not seen them."""
    rows = feat.model_input(features_of(spark, data_dir)).where("sentiment is not null")
    once = rows.groupBy("review_id").agg(F.min(F.struct("sentiment", "clean_review")).alias("_row"))
    return folds.out_of_fold_predictions(once.select("review_id", "_row.*"))


def tune_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the classifier's text settings by cross-validation on the train rows, then fit and save the best."""
    reviews = pipeline.counted_reviews(features_of(spark, data_dir)).where("sentiment is not null and n_train > 0")
    reviews = stored(reviews.withColumn("n_test", F.lit(0).cast("long")), "reviews")
    settings = [tfidf.TfidfParams(ngram_max=n, max_features=most) for n in (1, 2) for most in (5_000, 20_000)]
    found = folds.compare_settings(reviews.withColumnRenamed("n_train", "n"), settings)
    layout = layout_for(spark, "tune")
    pipeline.vectorize_reviews(spark, reviews, layout, next(row["params"] for row in found if row["chosen"]))
    pipeline.train_classifier_stage(spark, layout)
    model_store.activate(spark, layout.models, "v1")
    columns = ["fold", "n_fit", "n_judged", "vocabulary_size", "mean_recall", "chosen"]
    schema = "max_ngram int, max_features int, fold int, n_fit long, n_judged long, vocabulary_size long, mean_recall double, chosen boolean"
    return spark.createDataFrame([(row["params"].ngram_max, row["params"].max_features, *[row[c] for c in columns]) for row in found], schema)


def _store_with_feed(spark: SparkSession, data_dir: str, job: str) -> Layout:
    layout = layout_for(spark, job)
    pipeline.store_stage(spark, raw_source(data_dir), layout)
    feed = spark.read.parquet(table_path(data_dir, FEED_TABLE))
    firsts = stream_feed.first_delivery_rows(feed)
    incoming = stream_feed.featurize_deliveries(firsts).select(*feat.FEATURE_COLUMNS)
    feature_store.save_features(incoming, layout.store, mode="append")
    return layout


def append_feed_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of the export plus one appended row per delivered review."""
    return feature_store.load_features(spark, _store_with_feed(spark, data_dir, "append_feed").store)


def feature_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in the feature table from one release to the next.

    v1 holds the export, v2 adds the delivered reviews, v3 applies score corrections, and v4 is v1 restored.
    """
    layout = _store_with_feed(spark, data_dir, "table_versions")
    corrections = spark.read.parquet(table_path(data_dir, CORRECTIONS_TABLE))
    feature_store.save_features(feat.with_corrected_scores(feature_store.load_features(spark, layout.store), corrections), layout.store)
    current = feature_store.restore_features(spark, layout.store, 1)
    before = feature_store.load_features(spark, layout.store, version=1).limit(0)
    found = []
    for number in feature_store.table_versions(spark, layout.store):
        now = feature_store.load_features(spark, layout.store, version=number)
        found.append(row_changes(before, now, "review_id").select(F.lit(f"v{number}").alias("version"), "*", F.lit(number == current).alias("current")))
        before = now
    return reduce(DataFrame.union, found)


def apply_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table after every review got its last corrected score and the label that follows."""
    layout = _store_with_feed(spark, data_dir, "score_corrections")
    before = feature_store.load_features(spark, layout.store)
    corrections = spark.read.parquet(table_path(data_dir, CORRECTIONS_TABLE))
    feature_store.save_features(feat.with_corrected_scores(before, corrections), layout.store, mode="replace")
    return feature_store.load_features(spark, layout.store)
