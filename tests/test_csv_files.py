"""CSV exports: headers in any order, and large files read in splits."""

from __future__ import annotations

import csv
import gzip
import random

import pytest
from pyspark.sql import functions as F

from reviewlab.sources.csv_files import read_csv_text, split_records
from reviewlab.sources.raw_export import read_raw_export

COLUMNS = ["review_id", "Positive_Review", "Negative_Review", "note"]


def made_rows(n: int) -> list[tuple]:
    """Made-up reviews with quotes, commas and line breaks; a few run over many lines."""
    pick = random.Random(n)
    parts = ["nice", '"quoted"', ",", "\n", "\r\n", " ", "\\", '""', "é", "x" * 50]
    rows = [(k, *("".join(pick.choice(parts) for _ in range(pick.randrange(1, 6))) for _ in range(3))) for k in range(n)]
    rows[n // 2] = (n // 2, "\n".join(f'line "{k}", of many' for k in range(900)), "b", "c")
    return rows


def write(path, rows, columns=COLUMNS, end="\n", opener=open) -> str:
    with opener(path, "wt", newline="", encoding="utf-8") as out:
        table = csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator=end)
        table.writerow(columns)
        table.writerows([[r[COLUMNS.index(c)] for c in columns] for r in rows])
    return str(path)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_large_file_is_read_in_splits(spark, tmp_path, small_splits, end):
    rows = made_rows(300)
    path = write(tmp_path / "export [1].csv", rows, end=end)
    pattern = str(tmp_path / "*.csv")
    got = read_csv_text(spark, pattern, large_file=1000)
    assert sorted((int(r[0]), *r[1:]) for r in got.collect()) == rows
    records = split_records(spark, [path])
    assert records.count() == len(rows)
    lines = spark.read.option("lineSep", "\n").text(pattern).select("_metadata.file_block_start").distinct().count()
    assert lines > 5
    if end == "\r\n":
        return  # read whole, such a file loses the carriage returns inside its fields
    whole = read_raw_export(spark, pattern, "csv").collect()
    assert sorted(whole, key=repr) == sorted(read_raw_export(spark, pattern, "csv", large_file=1000).collect(), key=repr)


def test_each_file_is_bound_by_its_own_header(spark, tmp_path, small_splits):
    rows = made_rows(90)
    write(tmp_path / "a.csv", rows[:20])
    write(tmp_path / "b.csv", rows[20:50], COLUMNS[::-1])
    write(tmp_path / "c.csv.gz", rows[50:70], COLUMNS[::-1], opener=gzip.open)
    write(tmp_path / "d.csv", rows[70:], ["note", "review_id"])
    (tmp_path / "empty.csv").write_text("")
    for large in (1000, 1 << 30):
        got = read_csv_text(spark, str(tmp_path), large_file=large)
        assert got.columns == COLUMNS
        want = [(str(k), *(texts if k < 70 else (None, None, texts[2]))) for k, *texts in rows]
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_export_without_rows(spark, tmp_path):
    write(tmp_path / "a.csv", [])
    assert read_raw_export(spark, str(tmp_path), "csv").select(F.count("*")).first()[0] == 0
