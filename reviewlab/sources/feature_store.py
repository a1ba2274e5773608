"""Named feature tables with versions, stored as Parquet folders under a store root.

Every write adds a folder of rows to the table and then, once that is complete, a record
that names the folders of the new version. Readers follow the last record, so a write that
is stopped leaves the table as it was, a table can be replaced while it is read, and
every earlier version can still be read or restored. Nothing is deleted.

Modes: ``replace`` (the new version holds exactly this write's rows), ``append``
(adds rows after checking that column names and types match, writing
nothing otherwise) and ``fail`` (refuses when the table exists). The row
count of a write comes from ``DataFrame.observe`` during the write itself,
so the input is not computed twice.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.sources.files import add_record, has_parquet_files, records

DEFAULT_TABLE = "hotel_review_features"
MODES = ("replace", "append", "fail")


class TableExistsError(RuntimeError):
    """Mode ``fail`` and the table already exists."""


class SchemaMismatchError(ValueError):
    """Append refused: the table's column names or types differ."""


@dataclass(frozen=True)
class Version:
    """One version of a table: the folders that hold its rows, and its columns."""

    parts: list[str]
    schema: dict

    @property
    def columns(self) -> T.StructType:
        return T.StructType.fromJson(self.schema)


def table_location(store_root: str, table: str) -> str:
    return f"{store_root.rstrip('/')}/{table}"


def table_versions(spark: SparkSession, store_root: str, table: str = DEFAULT_TABLE) -> dict[int, Version]:
    """All versions of a table by number, the current one last; none when the table does not exist.

    A plain folder of Parquet files that another program wrote is version 0.
    """
    location = table_location(store_root, table)
    found = {number: Version(**json.loads(text)) for number, text in records(spark, f"{location}/versions").items()}
    if has_parquet_files(spark, location):
        plain = f"{location}/*.parquet"
        found = {0: Version([plain], json.loads(spark.read.parquet(plain).schema.json())), **found}
    return found


def _release(spark: SparkSession, store_root: str, table: str, version: Version) -> int:
    return add_record(spark, f"{table_location(store_root, table)}/versions", json.dumps(asdict(version)))


def _schema_signature(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def save_features(
    df: DataFrame, store_root: str, table: str = DEFAULT_TABLE, mode: str = "replace"
) -> int:
    """Write ``df`` to the named table as its new version; return the rows this write added."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}")
    spark = df.sparkSession
    versions = table_versions(spark, store_root, table)
    current = list(versions.values())[-1] if versions else None
    if mode == "fail" and current:
        raise TableExistsError(f"table {table!r} already exists")
    if mode == "append" and current and _schema_signature(current.columns) != _schema_signature(df.schema):
        raise SchemaMismatchError(
            f"cannot append to {table!r}: columns {_schema_signature(df.schema)} "
            f"differ from the table's {_schema_signature(current.columns)}"
        )
    part = f"{table_location(store_root, table)}/rows/{uuid.uuid4().hex}"
    observation = Observation(f"rows_written_{table}")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.option("compression", "zstd").parquet(part)
    kept = current.parts if current and mode == "append" else []
    _release(spark, store_root, table, Version([*kept, part], json.loads(df.schema.json())))
    return int(observation.get["rows"])


def load_features(spark: SparkSession, store_root: str, table: str = DEFAULT_TABLE, version: int | None = None) -> DataFrame:
    """Read a named table, or an earlier version of it, with the names and types it was written with."""
    versions = table_versions(spark, store_root, table)
    if not versions or version is not None and version not in versions:
        raise FileNotFoundError(f"no table {table!r} in {store_root}" if not versions else f"table {table!r} has no version {version}")
    found = versions[max(versions) if version is None else version]
    return spark.read.schema(found.columns).parquet(*found.parts)


def restore_features(spark: SparkSession, store_root: str, version: int, table: str = DEFAULT_TABLE) -> int:
    """Make the rows of an earlier version current again, as a new version; return its number."""
    return _release(spark, store_root, table, table_versions(spark, store_root, table)[version])
