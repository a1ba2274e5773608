"""Cut a corpus into contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm.running import with_running_sum
from reviewlab.llm.tables import documents

SHARDS = 16


def byte_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign every row a shard from 0 to ``shards`` - 1, in the order of doc_id.

    A row's size is the UTF-8 length of its text plus 1 for the separator; null text has
    none. A global running sum of the sizes is cut at equal targets, where a row belongs
    to the shard that holds its middle byte; so no shard is off its target by more than
    one row. Returns doc_id, size, text_crc32, shard and slot, the row's place in its
    shard. Repeated rows each get a slot; an empty table gives an empty result.
    """
    sized = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = with_running_sum(sized, "size", ["doc_id", "text_crc32", "size"])
    total = placed.agg(F.sum("size").alias("total"))
    middle = F.col("before") * 2 + F.col("size")
    shard = F.expr(f"least(cast(cast(middle as decimal(38, 0)) * {int(shards)} div (2 * total) as int), {int(shards) - 1})")
    cut = placed.withColumn("middle", middle).join(F.broadcast(total)).withColumn("shard", shard)
    firsts = cut.groupBy("shard").agg(F.min("place").alias("first"))
    return cut.join(F.broadcast(firsts), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size."""
    cut = byte_shards(documents(spark, data_dir))
    return cut.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
