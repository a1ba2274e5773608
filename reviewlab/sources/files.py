"""File-system helpers: run folders, completion markers and CSV output.

Paths may be on any Hadoop-compatible file system (local, HDFS, object
stores); existence checks go through the session's Hadoop configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# CSV writer options matching CSV_READ_OPTIONS: values are written unchanged
# (Spark trims them by default), empty strings as "" and nulls as nothing.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    # Compressed files are read whole, so each one stays small.
    "maxRecordsPerFile": "100000",
}


def fs_path(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark job finished writing ``path`` (its _SUCCESS marker exists).

    A stopped or failed write leaves no marker, so it never counts as done.
    """
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def has_parquet_files(spark: SparkSession, path: str) -> bool:
    """True when a folder itself holds Parquet files, whether or not a marker says it is complete."""
    fs, p = fs_path(spark, path)
    return fs.exists(p) and any(f.isFile() and f.getPath().getName().endswith(".parquet") for f in fs.listStatus(p))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder: the session's checkpoint directory.

    When none is configured and Spark runs in local mode, a fresh local folder
    is made and set as the checkpoint directory; on a cluster a configured
    shared folder is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job's outputs")
    folder = tempfile.mkdtemp(prefix="reviewlab-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/reviewlab/{job}-{uuid.uuid4().hex[:12]}"


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV files with a header, replacing earlier output.

    Parent folders are created by the writer; the output counts as complete
    only once Spark's commit writes the _SUCCESS marker. Returns ``path``.
    """
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python's own file functions can use the path."""
    return path[len("file:") :] if path.startswith("file:") else path


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file (a manifest) through the Hadoop file system."""
    fs, p = fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by ``write_text_file``; None when absent."""
    fs, p = fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def records(spark: SparkSession, folder: str) -> dict[int, str]:
    """The numbered records of a folder, in order; the last one holds."""
    fs, p = fs_path(spark, folder)
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    return {n: read_text_file(spark, f"{folder}/{n}") or "" for n in sorted(int(name) for name in names if name.isdigit())}


def add_record(spark: SparkSession, folder: str, text: str) -> int:
    """Add ``text`` as the next record of a folder and return its number.

    It is written under another name first, so readers see either the whole record or none.
    """
    number = max(records(spark, folder), default=0) + 1
    draft = f"{folder}/_{uuid.uuid4().hex}"
    write_text_file(spark, draft, text)
    fs, source = fs_path(spark, draft)
    target = fs_path(spark, f"{folder}/{number}")[1]
    if fs.exists(target) or not fs.rename(source, target):
        raise RuntimeError(f"another writer added record {number} to {folder}")
    return number


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a large intermediate table once, compressed, to a fresh run folder and read it from there.

    It takes a fraction of the disk of ``cut_lineage``, but forgets how the rows are partitioned.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise an intermediate table in the shared checkpoint folder.

    Used for tables that several later steps read (per-stratum summaries, the
    per-review split table): a lost executor then re-reads the checkpoint
    instead of recomputing the scan behind it. The rows are persisted while
    the checkpoint is written, so the plan runs once rather than once for the
    action and again for the checkpoint write.

    The checkpoint is planned without adaptive execution: an adaptive plan
    reports no output partitioning, so the checkpoint would forget that its
    rows are hash-partitioned (by ``review_id``, say) and every later
    aggregation or join on that key would shuffle again. Planned statically,
    the partitioning is recorded and reused.
    """
    spark = df.sparkSession
    shared_dir(spark)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # A new Dataset, so its plan is made now, under the static setting.
        static = df.select("*")
        static.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return static.checkpoint(eager=True)
        finally:
            static.unpersist()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
