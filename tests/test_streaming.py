"""Feed streams: restarting on a checkpoint gives the batch result, each row once."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_dir
from reviewlab.plans import jobs
from reviewlab.sources.files import local_path, new_run_dir


def _deliveries_in_parts(spark, parts: int):
    """The odd feed split by arrival order into ``parts`` files, and its folder."""
    table = spark.read.parquet(f"{data_dir('odd')}/review_feed.parquet")
    order = Window.orderBy("received_at", "delivery_id")
    ordered = table.withColumn("_part", F.ntile(parts).over(order))
    folder = new_run_dir(spark, "test_feed")
    for part in range(1, parts + 1):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{folder}/part={part:02d}")
    return table, folder


def _stage(spark, src: str, dst: str, part: int, step: int | None = None) -> None:
    """Deliver one part: copy its file into the feed folder the stream reads."""
    source = local_path(f"{src}/part={part:02d}")
    os.makedirs(local_path(dst), exist_ok=True)
    for name in sorted(os.listdir(source)):
        if name.endswith(".parquet"):
            target = os.path.join(local_path(dst), f"p{part:02d}-{name}")
            shutil.copy(os.path.join(source, name), target)
            # The stream picks up files in modification-time order: make it the arrival order.
            stamp = 1_700_000_000 + (part if step is None else step) * 60
            os.utime(target, (stamp, stamp))


def _feed_in(spark, name: str, rows) -> str:
    folder = new_run_dir(spark, name)
    rows.write.parquet(f"{folder}/review_feed.parquet")
    return folder


def test_feed_may_be_a_file_a_folder_or_empty_but_not_missing(spark):
    whole = data_dir("odd")
    table = spark.read.parquet(f"{whole}/review_feed.parquet")
    parts = _feed_in(spark, "test_feed_folder", table.repartition(3))
    empty = _feed_in(spark, "test_feed_empty", table.limit(0))
    for job in (jobs.stream_dedup_feed, jobs.stream_class_counts_hourly, jobs.stream_late_rows, jobs.stream_incoming_features):
        expected = job(spark, whole).collect()
        assert expected
        assert_same_rows(job(spark, parts).collect(), expected, job.__name__)
        assert job(spark, empty).collect() == []
    with pytest.raises(FileNotFoundError):
        jobs.stream_dedup_feed(spark, new_run_dir(spark, "test_feed_missing"))
