"""Reading the corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.sources.files import new_run_dir

BUSY_KEYS = 10_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: after a lost executor, later steps read these files again
    instead of repeating what made them.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined_apart(rows: DataFrame, facts: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Join the saved table ``rows`` to ``facts``, which has each key once and in ``count`` its number of rows.

    A key that holds more than a ten-thousandth of all rows would keep one task busy long
    after the others. There are fewer than 10,000 of them, so they are sent to all tasks.
    """
    most = rows.count() / BUSY_KEYS
    busy = facts.filter(F.col(count) > most)
    others = rows.join(F.broadcast(busy.select(*keys)), keys, "left_anti").join(facts.filter(F.col(count) <= most), keys)
    return rows.join(F.broadcast(busy), keys).unionByName(others)


def with_columns_of(df: DataFrame, column: str, further: str) -> T.StructType:
    """The schema of ``column`` followed by the columns declared in ``further``; names may hold any characters."""
    return T.StructType([df.schema[column], *T._parse_datatype_string(further).fields])


def row_key() -> Column:
    """A key for joining results back to rows with ``doc_id`` and ``text``.

    Rows that repeat share it, and so does their result; rows that have the
    same ``doc_id`` but different texts, or no ``doc_id``, stay apart.
    """
    return F.xxhash64(F.col("doc_id"), F.col("text"), F.col("text").isNull())
