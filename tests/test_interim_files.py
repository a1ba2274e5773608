"""The interim CSV takes little disk and can be read by many tasks."""

from pyspark.sql import functions as F

from reviewlab.plans import pipeline
from reviewlab.sources.files import new_run_dir, write_csv


def test_interim_files_are_compressed_and_small(spark):
    path = write_csv(spark.range(250_000).select(F.col("id").alias("review_id")).coalesce(1), f"{new_run_dir(spark, 'test_files')}/rows")
    files = spark.read.format("binaryFile").load(path).select("path").collect()
    assert len(files) == 3 and all(f.path.endswith(".csv.gz") for f in files)
    assert pipeline.read_csv_by_name(spark, path, spark.range(1).withColumnRenamed("id", "review_id").schema).distinct().count() == 250_000
