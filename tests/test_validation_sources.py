"""Validation faults, CSV and feature-store round trips, fingerprints."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_dir
from reviewlab.operators import features as feat
from reviewlab.operators import validation
from reviewlab.operators.fingerprint import dataset_fingerprint, row_changes
from reviewlab.plans import jobs
from reviewlab.sources import feature_store
from reviewlab.sources.files import new_run_dir, write_csv
from reviewlab.sources.raw_export import RAW_SCHEMA, read_raw_export


@pytest.fixture(scope="module")
def features(spark):
    return jobs.features_of(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def contract(spark):
    return validation.load_contract(jobs.contracts_table(spark, data_dir("sf0.001")), "v1")


def _report(df, contract) -> dict:
    return {(r.check, r.column): r for r in validation.validation_report(df, contract).collect()}


def test_verdict_counts_failed_error_findings(features, contract):
    report = _report(features, contract)
    failed = [r for r in report.values() if r.severity == "error" and not r.passed]
    assert report[("verdict", None)].n_rows == len(failed)
    assert report[("verdict", None)].passed == (not failed)
    assert validation.schema_findings(features.schema, contract) == []


def test_table_of_valid_rows_passes(features, contract):
    valid = features.where(F.col("Reviewer_Score").between(2.5, 10.0))
    report = _report(valid, contract)
    assert report[("verdict", None)].passed and report[("verdict", None)].n_rows == 0


def test_missing_score_column_fails_once_and_skips_score_checks(features, contract):
    report = _report(features.drop("Reviewer_Score"), contract)
    assert report[("missing_column", "Reviewer_Score")].passed is False
    assert not any(check.startswith("score_") for check, _ in report)
    assert report[("verdict", None)].n_rows == 1


def test_extra_and_mistyped_columns(features, contract):
    extra = features.withColumn("extra", F.lit(1))
    assert validation.schema_findings(extra.schema, contract) == [(1, "unexpected", "extra")]
    typed = features.withColumn("Reviewer_Score", F.col("Reviewer_Score").cast("int"))
    assert validation.schema_findings(typed.schema, contract) == [(1, "mistyped", "Reviewer_Score")]


def test_score_and_label_faults_are_counted_exactly(spark, contract, features):
    # Made-up faulty rows: out-of-range, infinite and NaN scores, bad labels.
    faults = features.limit(8).withColumn(
        "Reviewer_Score",
        F.element_at(
            F.array(*[F.lit(v) for v in [2.4, 10.1, float("inf"), float("-inf"), float("nan"), 2.5, 10.0, None]]),
            F.row_number().over(Window.orderBy("review_id")).cast("int"),
        ).cast("double"),
    ).withColumn("sentiment", F.lit("positive"))
    report = _report(faults, contract)
    assert report[("score_missing", "Reviewer_Score")].n_rows == 2
    assert report[("score_below_floor", "Reviewer_Score")].n_rows == 2
    assert report[("score_above_ceiling", "Reviewer_Score")].n_rows == 2
    assert report[("label_outside_domain", "sentiment")].n_rows == 8
    assert report[("verdict", None)].n_rows == 4 and not report[("verdict", None)].passed


def test_empty_table_passes_with_zero_classes(spark, features, contract):
    report = _report(features.limit(0), contract)
    assert report[("verdict", None)].passed
    shares = {r.sentiment: (r.n_rows, r.pct) for r in validation.class_distribution(features.limit(0)).collect()}
    assert shares == {"NEGATIVE": (0, 0.0), "NEUTRAL": (0, 0.0), "POSITIVE": (0, 0.0)}


def test_unknown_kind_contract_is_rejected(spark):
    contracts = jobs.contracts_table(spark, data_dir("sf0.001"))
    with pytest.raises(validation.ContractError):
        validation.load_contract(contracts, "v3_draft")


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up export rows with quotes, commas, line breaks, a trailing
    # backslash, padding and missing markers, columns in reversed order.
    values = [
        (1, 'He said ""hi""', "a, b", "line\none\r\ntwo", 9.5),
        (2, "ends with \\", "  padded  ", "NA", float("inf")),
        (3, "", "nan", "null", None),
    ]
    df = spark.createDataFrame(
        values, "review_id long, Hotel_Name string, Positive_Review string, Negative_Review string, Reviewer_Score double"
    )
    path = write_csv(df.select(*reversed(df.columns)), f"{new_run_dir(spark, 'test_csv')}/export")
    back = read_raw_export(spark, path, "csv")
    assert back.columns == ["review_id", "Hotel_Name", "Negative_Review", "Positive_Review", "Reviewer_Score"]
    got = {r.review_id: r for r in back.collect()}
    assert got[1].Hotel_Name == 'He said ""hi""' and got[1].Positive_Review == "a, b"
    assert got[1].Negative_Review == "line\none\r\ntwo"
    assert got[2].Hotel_Name == "ends with \\" and got[2].Positive_Review == "  padded  "
    assert got[2].Negative_Review is None and got[2].Reviewer_Score == float("inf")
    assert got[3].Hotel_Name is None and got[3].Positive_Review is None and got[3].Negative_Review is None
    assert dict((f.name, f.dataType) for f in RAW_SCHEMA.fields)["review_id"] == back.schema["review_id"].dataType


def test_feature_store_modes(spark, features):
    root = new_run_dir(spark, "test_store")
    n = features.count()
    assert feature_store.save_features(features, root, "t", "replace") == n
    assert feature_store.save_features(features, root, "t", "append") == n
    assert feature_store.load_features(spark, root, "t").count() == 2 * n
    with pytest.raises(feature_store.TableExistsError):
        feature_store.save_features(features, root, "t", "fail")
    with pytest.raises(feature_store.SchemaMismatchError):
        feature_store.save_features(features.withColumn("x", F.lit(1)), root, "t", "append")
    assert feature_store.load_features(spark, root, "t").count() == 2 * n
    assert feature_store.save_features(features, root, "t", "replace") == n
    assert_same_rows(feature_store.load_features(spark, root, "t").collect(), features.collect(), "replace")


def test_stopped_writes_leave_the_table_and_versions_can_be_restored(spark):
    root = new_run_dir(spark, "test_versions")
    feature_store.save_features(spark.range(3), root, "t")
    failing = spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")))
    with pytest.raises(Exception, match="stopped"):
        feature_store.save_features(failing, root, "t")
    assert feature_store.load_features(spark, root, "t").count() == 3
    # A table may be replaced by what is read from it.
    assert feature_store.save_features(feature_store.load_features(spark, root, "t").where("id > 0"), root, "t") == 2
    feature_store.save_features(spark.range(10, 14), root, "t", "append")
    assert [feature_store.load_features(spark, root, "t", v).count() for v in (1, 2, 3)] == [3, 2, 6]
    assert feature_store.restore_features(spark, root, 1, "t") == 4
    assert sorted(r.id for r in feature_store.load_features(spark, root, "t").collect()) == [0, 1, 2]
    with pytest.raises(FileNotFoundError):
        feature_store.load_features(spark, root, "t", 9)
    with pytest.raises(FileNotFoundError):
        feature_store.load_features(spark, root, "other")


def test_changes_between_tables_are_counted_per_key(spark):
    schema = "k long, a string, b string"
    old = spark.createDataFrame([(1, "x", None), (2, "x", ""), (3, "x", "y"), (3, "x", "y"), (4, "x", "y"), (None, "n", "n")], schema)
    new = spark.createDataFrame([(1, "x", None), (2, "x", None), (3, "x", "y"), (5, "x", "y"), (None, "n", "n")], schema)
    assert tuple(row_changes(old, new, "k").first()) == (5, 1, 1, 2, 2)
    assert tuple(row_changes(old.limit(0), new.limit(0), "k").first()) == (0, 0, 0, 0, 0)


def test_released_versions_of_the_feature_table(spark):
    rows = {r.version: r for r in jobs.feature_table_versions(spark, data_dir("odd")).collect()}
    ids = {t: spark.read.parquet(f"{data_dir('odd')}/{t}.parquet").select("review_id").distinct() for t in ("hotel_reviews", "review_feed")}
    exported, delivered = (df.count() for df in ids.values())
    assert (rows["v1"].n_added, rows["v1"].n_removed, rows["v1"].n_changed, rows["v1"].n_same) == (exported, 0, 0, 0)
    assert rows["v2"].n_added + rows["v2"].n_changed == delivered
    assert rows["v3"].n_added == rows["v3"].n_removed == 0 < rows["v3"].n_changed
    assert rows["v4"].n_rows == rows["v1"].n_rows
    assert rows["v4"].n_removed == rows["v2"].n_added
    assert [v for v, r in rows.items() if r.current] == ["v4"]


def test_fingerprint_ignores_order_and_sees_every_change(spark):
    raw = jobs.stored_raw(spark, data_dir("sf0.001"))
    base = dataset_fingerprint(raw).first()
    assert dataset_fingerprint(raw.repartition(5).orderBy(F.rand(7))).first() == base
    first = raw.limit(1)
    assert dataset_fingerprint(raw.unionByName(first)).first() != base
    edited = raw.withColumn(
        "Tags", F.when(F.col("review_id") == first.first().review_id, F.lit("")).otherwise(F.col("Tags"))
    )
    assert dataset_fingerprint(edited).first().fingerprint != base.fingerprint
    blank = spark.createDataFrame([("",)], "s string")
    null = spark.createDataFrame([(None,)], "s string")
    assert dataset_fingerprint(blank).first().fingerprint != dataset_fingerprint(null).first().fingerprint
    assert base.n_rows == raw.count()
