"""Check a raw review export: ``python -m reviewlab.validate EXPORT CONTRACTS [--format csv|parquet]``.

Logs every finding and ends with status 0 when the export passes and 1 when it fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reviewlab.plans.pipeline import RawSource, validate_stage


def main(args: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reviewlab.validate")
    parser.add_argument("export", help="path of the raw review export")
    parser.add_argument("contracts", help="Parquet table of column contracts")
    parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    parser.add_argument("--version", default="v1", help="contract version to check against")
    given = parser.parse_args(args)
    spark = SparkSession.builder.appName("reviewlab-validate").getOrCreate()
    contracts = spark.read.parquet(given.contracts)
    _, passed = validate_stage(spark, RawSource(given.export, given.format), contracts, given.version)
    return 0 if passed else 1


if __name__ == "__main__":
    sys.exit(main())
