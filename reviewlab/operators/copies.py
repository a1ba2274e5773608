"""Give back the repeats of rows that were reduced to one row with a count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Repeats of one row that one task makes; more are dealt out over all tasks.
AT_ONCE = 10_000


def dealt_copies(rows: DataFrame, times: Column, by: str) -> DataFrame:
    """Each row ``times`` times (a long), made in blocks that are dealt out by ``by`` and block."""
    blocks = F.sequence(F.lit(0).cast("long"), F.expr(f"(_times - 1) div {AT_ONCE}"))
    counted = rows.withColumn("_times", times).where("_times > 0").withColumn("_block", F.explode(blocks))
    here = F.least(F.lit(AT_ONCE), F.col("_times") - F.col("_block") * AT_ONCE)
    # A stated number keeps adaptive execution from merging partitions that are small only before copying.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = counted.repartition(tasks, by, "_block").withColumn("_copy", F.explode(F.array_repeat(F.lit(1), here.cast("int"))))
    return dealt.select(*[F.col(f"`{c}`") for c in rows.columns])


def copies(rows: DataFrame, times: Column, by: str) -> DataFrame:
    """Each row ``times`` times, without a shuffle for rows that repeat at most ``AT_ONCE`` times.

    ``times`` should be made of columns that filters can reach early, because the rows
    that repeat more often are selected by it from the same input.
    """
    few = rows.where((times > 0) & (times <= AT_ONCE))
    few = few.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times.cast("int")))).drop("_copy")
    return few.unionByName(dealt_copies(rows.where(times > AT_ONCE), times, by))
