"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.llm.running import with_running_sum
from reviewlab.llm.tables import documents, saved

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEED = 42
#: Expected copies are whole numbers of this fraction, so running sums are exact.
UNIT = 1 << 24


def word_count() -> Column:
    """Number of words ``[^\\x20\\x09-\\x0D]+`` in ``text``; null has none."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Share the whole size among sources by weight, none above ``most`` times its own size.

    ``sizes`` has source and source_size. Weights repeat over the sources in code-point
    order, null last. What a capped source leaves is shared by weight among the others:
    with sources in the order of cap by weight, all before some source are capped and all
    from it on get one size per weight. The table holds one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    capped = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    level = capped.withColumn("level", (total - before) / rest)
    free = F.min(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(Window.partitionBy())
    return level.select("source", "source_size", F.least("cap", F.coalesce(free["level"] * F.col("weight"), "cap")).alias("target"))


def _copies(expected: Column, offset: Column) -> Column:
    """Whole numbers that the running sum of expected copies crosses at the row's place."""
    step = F.coalesce(F.round(expected * UNIT), F.lit(0)).cast("long")
    return F.shiftright(offset + (F.col("place") + 1) * step, 24) - F.shiftright(offset + F.col("place") * step, 24)


def mixed_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """How many copies of each row the mix takes, so that sources meet their targets.

    A running sum of the expected copies, from one random offset per source, crosses whole
    numbers; a row is taken once for each. Texts above a twentieth of their source's target
    come first, and the expected copies of the others make up for what those take, so one
    very long text doesn't carry its source past the target. Within both, rows run by
    length, so each length gets its share. No row is taken more than ``most`` times.

    Returns doc_id, content (a key of the text), source, size in words, source_size, target
    and copies. The choice depends on the rows and the seed alone. Null text has size 0; a
    null source is a source of its own.
    """
    slim = saved(docs.select("source", word_count().alias("size"), "doc_id", F.xxhash64("text").alias("content"), F.lit(1).alias("one")), "document-sizes")
    targets = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    targets = saved(targets.withColumnRenamed("source", "of"), "source-targets")
    is_long = F.col("size") * 20 > F.col("target")
    sized = slim.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("long", is_long)
    sized = sized.withColumn("length", F.when(F.col("long"), -F.col("size")).otherwise(F.col("size")))
    placed = with_running_sum(sized, "one", ["length", "doc_id", "content"], ["source", "long"])
    placed = placed.withColumn("whole", F.when(F.col("long"), _copies(F.col("target") / F.col("source_size"), F.lit(0))))
    sums = placed.filter("long").groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("long_size"), F.sum(F.col("whole") * F.col("size")).alias("long_taken"))
    known = placed.join(sums, F.col("source").eqNullSafe(F.col("of")), "left").fillna(0, ["long_size", "long_taken"])
    expected = (F.col("target") - F.col("long_taken")) / F.nullif(F.col("source_size") - F.col("long_size"), F.lit(0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(UNIT))
    copies = F.coalesce("whole", _copies(F.least(F.greatest(expected, F.lit(0.0)), F.lit(float(most))), offset))
    return known.select("doc_id", "source", "size", "content", "source_size", "target", copies.alias("copies"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents takes from each of them."""
    taken = mixed_sources(documents(spark, data_dir))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, in the columns of ``docs``.

    Of rows that repeat, the first takes the copies of all.
    """
    key = ["doc_id", "source", "content"]
    taken = mixed_sources(docs).groupBy(*key).agg(F.sum("copies").alias("copies")).filter("copies > 0")
    keyed = docs.select(F.struct("*").alias("doc"), *[F.col(k).alias(f"own_{k}") for k in key[:2]], F.xxhash64("text").alias("own_content"))
    same = F.lit(True)
    for k in key:
        same &= F.col(f"own_{k}").eqNullSafe(F.col(k))
    once = keyed.join(taken, same).dropDuplicates(key)
    return once.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
