"""Lineage cuts and scan spreading."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlab.sources.files import cut_lineage, new_run_dir
from reviewlab.sources.raw_export import spread_scan


def _partitioning(df) -> str:
    return df._jdf.queryExecution().executedPlan().outputPartitioning().toString()


def test_cut_lineage_keeps_hash_partitioning_and_the_adaptive_setting(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    grouped = spark.range(1000).withColumn("k", F.col("id") % 7).groupBy("k").count()
    cut = cut_lineage(grouped)
    assert spark.conf.get("spark.sql.adaptive.enabled") == before
    assert _partitioning(cut).startswith("hashpartitioning(k")
    assert sorted(r["count"] for r in cut.collect()) == sorted(r["count"] for r in grouped.collect())
    plan = cut.groupBy("k").agg(F.sum("count"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_spread_scan_only_spreads_under_partitioned_scans(spark):
    folder = new_run_dir(spark, "test_spread")
    spark.range(100).coalesce(1).write.parquet(f"{folder}/one")
    one = spark.read.parquet(f"{folder}/one")
    spread = spread_scan(one)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread.collect()) == list(range(100))
    cores = spark.sparkContext.defaultParallelism
    spark.range(0, 100, 1, cores * 2).write.parquet(f"{folder}/many")
    many = spark.read.option("maxPartitionBytes", "1").parquet(f"{folder}/many")
    assert spread_scan(many) is many
