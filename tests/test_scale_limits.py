"""Exact results beyond what the test tables reach, and restarts of the stage runner."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from reviewlab import validate
from reviewlab.operators import split
from reviewlab.operators.features import with_corrected_scores
from reviewlab.operators.fingerprint import fingerprint_value, row_changes
from reviewlab.plans import jobs, pipeline
from reviewlab.sources import feature_store
from reviewlab.sources.files import new_run_dir


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 500_000_000, "b": 1_250_000_000, "c": 3_250_000_000},
        {"a": 20_000_000_001, "b": 50_000_000_002, "c": 129_999_999_997},
        {"a": 1_500_000_002, "b": 499_999_999},
    ],
)
def test_quotas_are_exact_for_billions_of_rows(spark, sizes):
    counts = spark.createDataFrame(list(sizes.items()), "label string, c long")
    got = {r.label: r.quota for r in split.split_quotas(counts, "label", 0.2).collect()}
    assert got == split.quota_table(sum(sizes.values()), sizes, 0.2)


def test_split_with_many_strata_is_the_same(spark, monkeypatch):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 3 > 0, F.lit("big")).otherwise((F.col("id") % 50).cast("string")).alias("s"))
    expected = split.stratified_split(rows, "s", "id").collect()
    monkeypatch.setattr(split, "BROADCAST_STRATA", 0)
    assert sorted(split.stratified_split(rows, "s", "id").collect()) == sorted(expected)


def test_fingerprint_sees_microseconds_and_ignores_the_time_zone(spark):
    def of(text: str) -> tuple[int, str]:
        instant = F.timestamp_micros(F.unix_micros(F.to_timestamp(F.lit(text + "Z"))))
        return fingerprint_value(spark.range(1).select(instant.alias("at"), F.lit(text).cast("timestamp_ntz").alias("local")))

    first = of("2024-01-01 12:00:00.123456")
    assert first != of("2024-01-01 12:00:00.123457")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert of("2024-01-01 12:00:00.123456") == first
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_append_checks_the_schema_without_a_marker(spark):
    store = new_run_dir(spark, "test_append")
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/t")
    with pytest.raises(feature_store.SchemaMismatchError):
        feature_store.save_features(spark.range(3).withColumnRenamed("id", "other"), store, "t", "append")
    assert feature_store.save_features(spark.range(2), store, "t", "append") == 2


def test_stage_stopped_before_its_manifest_runs_again(spark, monkeypatch):
    valid = jobs.stored_raw(spark, data_dir("sf0.001")).where(F.col("Reviewer_Score").between(2.5, 10.0))
    folder = new_run_dir(spark, "test_inputs")
    valid.write.parquet(f"{folder}/all.parquet")
    valid.limit(400).write.parquet(f"{folder}/some.parquet")
    everything, some = (pipeline.RawSource(f"{folder}/{x}.parquet", "parquet") for x in ("all", "some"))
    contracts = jobs.contracts_table(spark, data_dir("sf0.001"))
    layout = pipeline.Layout(new_run_dir(spark, "test_restart"))

    def statuses(raw):
        return [s for _, _, s in pipeline.run_all_stages(spark, raw, contracts, layout)]

    assert statuses(everything) == ["ran", "ran", "ran", "ran"]

    def stopped(*_args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(pipeline, "_record", stopped)
        with pytest.raises(KeyboardInterrupt):
            statuses(some)
    assert statuses(everything) == ["ran", "ran", "skipped", "skipped"]
    assert pipeline.read_interim(spark, layout.interim).count() == valid.count()
    other = f"{folder}/five"
    feature_store.load_features(spark, layout.store).limit(5).write.parquet(other)
    feature_store.save_features(spark.read.parquet(other), layout.store)
    assert statuses(everything)[2] == "ran"


def test_validation_ends_with_a_status(spark):
    folder = data_dir("sf0.001")
    contracts = f"{folder}/feature_contracts.parquet"
    assert validate.main([f"{folder}/hotel_reviews.parquet", contracts, "--format", "parquet"]) == 1
    valid = f"{new_run_dir(spark, 'test_status')}/valid.parquet"
    jobs.stored_raw(spark, folder).where(F.col("Reviewer_Score").between(2.5, 10.0)).write.parquet(valid)
    assert validate.main([valid, contracts, "--format", "parquet"]) == 0


def test_versions_are_corrected_and_compared_without_shuffling_texts(spark):
    columns = "review_id long, full_review string, Reviewer_Score double, sentiment string"
    features = spark.createDataFrame([(1, "good", 9.0, "POSITIVE"), (2, "bad", 3.0, "NEGATIVE"), (None, "none", 7.0, "NEUTRAL")], columns)
    corrections = spark.createDataFrame([(1, 1, 5.0, 1), (2, 1, 6.5, 2), (3, 9, 8.0, 1)], "correction_id long, review_id long, Reviewer_Score double, corrected_at int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if both tables were large
    try:
        corrected = with_corrected_scores(features, corrections)
        assert "SortMergeJoin" not in corrected._jdf.queryExecution().executedPlan().toString()
        assert sorted(r[1:] for r in corrected.collect()) == [("bad", 3.0, "NEGATIVE"), ("good", 6.5, "NEUTRAL"), ("none", 7.0, "NEUTRAL")]
        changes = row_changes(features, corrected, "review_id")
        assert tuple(changes.first()) == (3, 0, 0, 1, 2)
        compared = row_changes(features, features.where("review_id = 1"), "review_id")
        assert compared._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
