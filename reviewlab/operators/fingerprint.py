"""Order-insensitive content fingerprint of a table.

Each row is encoded unambiguously as JSON of a struct of all its columns
(field names delimit values; a null field is omitted, so null and '' differ;
timestamps are written to the microsecond in UTC, whatever the session's zone),
hashed with MD5, and the first 15 hex digits (60 bits) are read as an integer.
The fingerprint is the sum of these integers as decimal(38,0): it ignores row
order and partitioning, and unlike XOR it changes when a row is repeated.
It is one global aggregate with partial sums in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": _MICROSECONDS, "timestampNTZFormat": _MICROSECONDS}


def row_hash(df: DataFrame) -> F.Column:
    """60-bit integer hash of every column of the row."""
    encoded = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), _JSON_OPTIONS)
    return F.conv(F.substring(F.md5(encoded), 1, 15), 16, 10).cast("decimal(38,0)")


def dataset_fingerprint(df: DataFrame) -> DataFrame:
    """One row: n_rows (with repeats) and fingerprint decimal(38,0)."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(row_hash(df)), F.lit(0).cast("decimal(38,0)"))
        .cast("decimal(38,0)")
        .alias("fingerprint"),
    )


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row that tells how a table changed: n_rows now, and how many keys were added, removed, changed or stayed the same.

    A key's rows are compared by their number and the sum of their hashes, so their order and
    the partitioning don't matter, and a key repeated on many rows is summed before the shuffle.
    A missing key is told by a column of its own, so the join takes the sums as they are partitioned.
    """

    def summed(df: DataFrame, name: str) -> DataFrame:
        content = F.struct(F.count(F.lit(1)).alias("n"), F.sum("hash").alias("hash")).alias(name)
        keys = F.isnull(key).alias("missing"), F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key")
        return df.select(*keys, row_hash(df).alias("hash")).groupBy("missing", "key").agg(content)

    old, new = summed(before, "old"), summed(after, "new")
    both = old.join(new, ["missing", "key"], "full").select("old", "new")
    gone, come = F.col("new").isNull(), F.col("old").isNull()
    return both.agg(
        F.coalesce(F.sum("new.n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count_if(come).alias("n_added"),
        F.count_if(gone).alias("n_removed"),
        F.count_if(~come & ~gone & (F.col("old") != F.col("new"))).alias("n_changed"),
        F.count_if(~come & ~gone & (F.col("old") == F.col("new"))).alias("n_same"),
    )


def fingerprint_value(df: DataFrame) -> tuple[int, str]:
    """(n_rows, fingerprint as text) for recording in manifests."""
    row = dataset_fingerprint(df).collect()[0]
    return int(row["n_rows"]), str(row["fingerprint"])
