"""Reading quoted CSV files of any size as text columns under their header names.

Each file is bound by its own header, so files of one export may have their columns in
different orders. A file of ordinary size is read by one task. A large one is cut into
splits that are read at the same time: a line break ends a record exactly when an even
number of quotes stands before it in the file, and running counts of quotes, summed per
split first, tell that without reading the file from its start.
"""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.sources.files import fs_path

# CSV dialect shared by every CSV read and write in the library: RFC-4180
# quoting, quotes escaped by doubling, values kept byte for byte.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

#: Files above this size are read in splits.
LARGE_FILE = 256 << 20


def _open_header(spark: SparkSession, path: str) -> tuple[tuple[str, ...], bool]:
    """A file's column names, and whether it is compressed (and so can't be split)."""
    jvm = spark.sparkContext._jvm
    fs, p = fs_path(spark, path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(p)
    stream = fs.open(p)
    try:
        plain = codec.createInputStream(stream) if codec else stream
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(plain, "UTF-8"))
        header = line = lines.readLine()
        while line is not None and header.count('"') % 2:
            line = lines.readLine()
            header += f"\n{line or ''}"
    finally:
        stream.close()
    names = next(csv.reader([(header or "").removeprefix("\ufeff")]), [])
    # Unnamed and repeated columns are told apart by their place, as Spark's own reader does.
    return tuple(f"_c{i}" if not n else f"{n}{i}" if names.count(n) > 1 else n for i, n in enumerate(names)), codec is not None


def _exact(path: str) -> str:
    """A path as a pattern that matches it alone."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _text_schema(names: tuple[str, ...]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def split_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The records of large CSV files, without their headers, as one text each (``record``).

    A split's lines are put in order within one task; a record that runs on into
    later splits is joined again. Records end with a line feed or a carriage return and line feed.
    """
    text = spark.read.option("lineSep", "\n").text([_exact(p) for p in paths])
    quotes = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).cast("long")
    lines = text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), quotes.alias("quotes"), "value",
    )
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(F.sum("quotes").alias("quotes"))
    splits = splits.select("file", "split", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("carried"))
    in_split = Window.partitionBy("file", "split").orderBy("row")
    counted = lines.withColumns({"line": F.row_number().over(in_split), "upto": F.sum("quotes").over(in_split)}).join(splits, ["file", "split"])
    before = F.col("carried") + F.col("upto") - F.col("quotes")
    # A record is named by the split and line where it starts. Lines before a split's first start have no name yet.
    start = F.when(before % 2 == 0, F.struct("split", "line"))
    named = counted.withColumn("start", F.last(start, ignorenulls=True).over(in_split))
    own_line = (before % 2 == 0) & (F.col("quotes") % 2 == 0)
    body = ~((F.col("start.split") == 0) & (F.col("start.line") == 1))

    whole = named.filter(own_line & body).select("value")
    parts = named.filter(~own_line).select("file", "split", "line", "value", "start")
    last_start = named.groupBy("file", "split").agg(F.max("start").alias("last"))
    last_start = last_start.select("file", "split", F.last("last", ignorenulls=True).over(earlier).alias("open"))
    parts = parts.join(last_start, ["file", "split"]).withColumn("start", F.coalesce("start", "open"))
    in_order = F.array_sort(F.collect_list(F.struct("split", "line", "value")))
    joined = parts.filter(body).groupBy("file", "start").agg(F.array_join(F.transform(in_order, lambda part: part["value"]), "\n").alias("value"))
    record = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    return whole.union(joined.select("value")).select(record.alias("record")).filter("record != ''")


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True, large_file: int = LARGE_FILE) -> DataFrame:
    """All columns of the CSV files at ``path`` (a file, folder or pattern) as text, matched by header name.

    The columns come in the order of the first file's header; one that a file lacks is null there.
    If records end with carriage return and line feed, Spark's reader turns such pairs inside the
    fields of files that it reads whole into line feeds.
    """
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("path", "length").orderBy("path").collect()
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda f: _open_header(spark, f.path), files))
    options = dict(CSV_READ_OPTIONS, multiLine=str(multi_line).lower())
    if not files:
        return spark.createDataFrame([], T.StructType([]))
    found = []
    for names in dict.fromkeys(h[0] for h in headers):
        own = [(f, packed) for f, (header, packed) in zip(files, headers) if header == names]
        large = [f.path for f, packed in own if multi_line and not packed and f.length > large_file]
        small = [f.path for f, _ in own if f.path not in large]
        if small:
            everything = len(small) == len(files)
            found.append(spark.read.options(**options).schema(_text_schema(names)).csv(path if everything else [_exact(p) for p in small]))
        if large:
            parsed = F.from_csv("record", ", ".join(f"c{i} string" for i in range(len(names))), options)
            found.append(split_records(spark, large).select(parsed.alias("r")).select(*[F.col(f"r.c{i}").alias(n) for i, n in enumerate(names)]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
