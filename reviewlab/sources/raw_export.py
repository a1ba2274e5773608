"""The raw hotel-review export: its declared schema and how to scan it.

The export arrives as CSV (header line, double-quoted fields, doubled quotes,
quoted commas and line breaks, columns in any order) or as Parquet. Both paths
bind columns by *name*, turn whole-field missing markers into nulls and type
the columns from the declared schema, so they return identical tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.functions.text import null_if_missing
from reviewlab.sources.csv_files import LARGE_FILE, read_csv_text

# Declared types of the export's columns, in the platform's column order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("Hotel_Address", T.StringType()),
        T.StructField("Additional_Number_of_Scoring", T.LongType()),
        T.StructField("Review_Date", T.StringType()),
        T.StructField("Average_Score", T.DoubleType()),
        T.StructField("Hotel_Name", T.StringType()),
        T.StructField("Reviewer_Nationality", T.StringType()),
        T.StructField("Negative_Review", T.StringType()),
        T.StructField("Review_Total_Negative_Word_Counts", T.LongType()),
        T.StructField("Total_Number_of_Reviews", T.LongType()),
        T.StructField("Positive_Review", T.StringType()),
        T.StructField("Review_Total_Positive_Word_Counts", T.LongType()),
        T.StructField("Total_Number_of_Reviews_Reviewer_Has_Given", T.LongType()),
        T.StructField("Reviewer_Score", T.DoubleType()),
        T.StructField("Tags", T.StringType()),
        T.StructField("days_since_review", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ]
)


def typed_from_text(c: Column, dtype: T.DataType) -> Column:
    """Missing marker to null, then cast text to ``dtype``; NaN becomes null.

    ``try_cast`` keeps a malformed number from failing the whole scan (it reads
    as null, like a missing marker); infinities written as ``inf``,
    ``Infinity`` or ``-inf`` parse to +/-infinity.
    """
    v = null_if_missing(c)
    if isinstance(dtype, T.StringType):
        return v
    typed = v.try_cast(dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        typed = F.when(F.isnan(typed), F.lit(None).cast(dtype)).otherwise(typed)
    return typed


def normalize_typed(df: DataFrame, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Apply the scan rules to an already typed table (e.g. Parquet).

    Text columns lose missing markers, floating columns lose NaN, and columns
    are cast by name to the declared types. Columns outside ``schema`` keep
    their values; declared columns absent from ``df`` are not invented.
    """
    declared = {f.name: f.dataType for f in schema.fields}
    out = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        dtype = declared.get(name)
        if dtype is None:
            out.append(c)
        elif isinstance(dtype, T.StringType):
            out.append(null_if_missing(c.cast("string")).alias(name))
        elif isinstance(dtype, (T.DoubleType, T.FloatType)):
            v = c.cast(dtype)
            out.append(F.when(F.isnan(v), F.lit(None).cast(dtype)).otherwise(v).alias(name))
        else:
            out.append(c.cast(dtype).alias(name))
    return df.select(*out)


def read_csv_by_name(
    spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True, large_file: int = LARGE_FILE
) -> DataFrame:
    """Scan CSV with a declared schema, binding columns by header name.

    Values are converted by name: markers to null, text to the declared types. Columns in
    the header but not in ``schema`` are kept as text, after the declared ones.
    ``multi_line`` keeps quoted line breaks inside one record.
    """
    raw = read_csv_text(spark, path, multi_line, large_file)
    declared = {f.name: f.dataType for f in schema.fields}
    if not raw.columns:
        return spark.createDataFrame([], schema)
    ordered = [n for n in declared if n in raw.columns] + [n for n in raw.columns if n not in declared]
    return raw.select(
        *[
            typed_from_text(F.col(f"`{n}`"), declared.get(n, T.StringType())).alias(n)
            for n in ordered
        ]
    )


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A single-file export (one Parquet row group, or a CSV file too small to
    be read in splits) is read by one task, and every per-row text step
    after it would run in that task too. Such a scan is spread over all
    cores by the hash of each row's position in the scan: evenly, even when
    one key repeats on many rows (hashing by the key would send all of its
    rows to one task), and without the local sort that a round-robin
    repartition performs to stay deterministic. Positions are recomputed
    identically when a task is retried, as the file is read in the same
    order. Exports of many files already scan in parallel and are left
    untouched, so at scale this adds no shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, F.monotonically_increasing_id())


def read_raw_export(
    spark: SparkSession, path: str, fmt: str = "csv", multi_line: bool = True, large_file: int = LARGE_FILE
) -> DataFrame:
    """Scan the raw review export (CSV or Parquet) under the export's rules."""
    if fmt == "csv":
        return spread_scan(read_csv_by_name(spark, path, RAW_SCHEMA, multi_line, large_file))
    if fmt == "parquet":
        return spread_scan(normalize_typed(spark.read.parquet(path), RAW_SCHEMA))
    raise ValueError(f"unsupported export format: {fmt!r}")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
