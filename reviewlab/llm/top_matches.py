"""Exact nearest vectors by inner product, in tiles of queries and rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm.tables import saved

TOP = 5
TILE_ROWS = 4096
#: Top lists that one merge puts together.
FAN_IN = 16

_TILE = "dims int, ids binary, vectors binary"


def whole_numbers(vector: str) -> Column:
    """floor(256 * x) of every component, null for vectors with a missing or non-finite one."""
    scaled = F.transform(vector, lambda x: F.floor(F.lit(256.0) * x.cast("double")).cast("long"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(sound, F.lit(False)), scaled)


def _tiles(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Pack vectors of equal length into matrices of at most ``rows`` rows."""
    waiting: dict[int, list] = {}

    def packed(dims: int) -> pa.RecordBatch:
        ids, vectors = zip(*waiting.pop(dims))
        return pa.RecordBatch.from_arrays(
            [pa.array([dims], pa.int32()), pa.array([np.concatenate(ids).tobytes()]), pa.array([np.concatenate(vectors).tobytes()])], names=["dims", "ids", "vectors"]
        )

    for batch in batches:
        ids, lists = batch.column("id").to_numpy(zero_copy_only=False), batch.column("vector")
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        flat, starts = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths) - lengths
        for dims in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == dims)
            for part in np.array_split(own, -(-len(own) // rows)):
                waiting.setdefault(dims, []).append((ids[part], flat[starts[part][:, None] + np.arange(dims)]))
                if sum(len(x) for x, _ in waiting[dims]) >= rows:
                    yield packed(dims)
    for dims in list(waiting):
        yield packed(dims)


def _best(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """The ``top`` best rows of each tile for each query of the other."""
    for batch in batches:
        for dims, query_ids, queries, ids, vectors in zip(*(batch.column(c).to_pylist() for c in ("dims", "query_ids", "queries", "ids", "vectors"))):
            query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
            a, b = np.frombuffer(queries, np.int64).reshape(len(query_ids), dims), np.frombuffer(vectors, np.int64).reshape(len(ids), dims)
            for start in range(0, len(a), 512):
                own = a[start : start + 512]
                exact = dims * float(np.abs(own).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2**53
                scores = (own.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if exact else own @ b.T
                of = query_ids[start : start + 512]
                least = np.iinfo(np.int64).min
                scores[of[:, None] == ids] = least
                bar = np.partition(scores, max(0, len(ids) - top), 1)[:, max(0, len(ids) - top)]
                row, col = np.nonzero((scores >= bar[:, None]) & (scores > least))
                order = np.lexsort((ids[col], -scores[row, col], row))
                row, col = row[order], col[order]
                keep = np.arange(len(row)) - np.searchsorted(row, row) < top
                row, col = row[keep], col[keep]
                yield pa.RecordBatch.from_arrays([pa.array(of[row]), pa.array(ids[col]), pa.array(scores[row, col])], names=["query_id", "vec_id", "score"])


def _met(shards: DataFrame, asked: DataFrame) -> DataFrame:
    """Every shard of vectors next to every tile of queries of equal length.

    Shards are dealt out over all tasks, and each tile of the stated queries is copied to every
    task, so the products are spread however alike the vectors' lengths are.
    """
    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = F.col("dims").cast("long") * tasks
    # The shard's partition and its place there: the id alone repeats in every partition.
    place = F.spark_partition_id() + F.monotonically_increasing_id() % 2**33
    shards = shards.withColumn("slot", slot + place % tasks)
    asked = asked.withColumn("slot", F.explode(F.sequence(slot, slot + tasks - 1)))
    asked = asked.select("slot", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    # A stated number keeps adaptive execution from merging partitions that are small but take long.
    return shards.repartition(tasks, "slot").join(asked.repartition(tasks, "slot"), "slot").drop("slot")


def top_matches(queries: DataFrame, rows: DataFrame, top: int = TOP) -> DataFrame:
    """For every query, the ``top`` rows with the highest inner product, the query's own id left out.

    Both tables have ``id`` and ``vector`` (whole numbers). Returns query_id, rank from 1,
    vec_id and score; ties go to the smaller id. Null vectors take no part, and vectors of
    different lengths are not compared; a query with fewer candidates gets all of them, and
    an empty table gives no rows. Ids are expected once; further columns are ignored.
    Each matrix product leaves ``top`` rows per query, and lists are merged ``FAN_IN`` at
    a time, so no task gathers all lists of a query.
    """
    met = _met(*(df.filter("vector is not null").select("id", "vector").mapInArrow(partial(_tiles, rows=TILE_ROWS), _TILE) for df in (rows, queries)))
    found = met.mapInArrow(partial(_best, top=top), "query_id long, vec_id long, score long")
    entry = F.struct((-F.col("score")).alias("cost"), "vec_id")
    merged = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, top).alias("best")
    lists = found.withColumn("node", F.spark_partition_id()).groupBy("query_id", "node").agg(F.slice(F.array_sort(F.collect_list(entry)), 1, top).alias("best"))
    lists = saved(lists, "top-lists")
    last = lists.agg(F.max("node")).first()[0] or 0
    while last:
        last //= FAN_IN
        lists = lists.groupBy("query_id", F.floor(F.col("node") / FAN_IN).cast("int").alias("node")).agg(merged)
    ranked = lists.select("query_id", F.posexplode("best").alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.cost")).alias("score"))


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every embedding whose vec_id is divisible by 50, among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = vectors.select(F.col("vec_id").alias("id"), whole_numbers("embedding").alias("vector"))
    return top_matches(vectors.filter("id % 50 = 0"), vectors)
