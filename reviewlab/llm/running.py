"""Running sums over a whole ordered table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.llm.tables import saved


def with_running_sum(df: DataFrame, value: str, order: list[str], group: list[str] | None = None) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the rows that come earlier in the group, and ``place``, their number.

    Rows are put in order over many partitions, so a group of any size is split. Each
    partition reports its totals per group; their sums give every partition its start.
    """
    group = group or []
    ordered = df.repartitionByRange(*group, *order).withColumn("part", F.spark_partition_id())
    ordered = saved(ordered, "ordered-rows")
    totals = ordered.groupBy("part", *group).agg(F.sum(value).alias("sum"), F.count("*").alias("rows"))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select(
        F.col("part").alias("of"), *[F.col(g).alias(f"of_{g}") for g in group],
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("begin"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("begin_place"),
    )
    within = Window.partitionBy("part", *group).orderBy(*order)
    same: Column = F.col("part") == F.col("of")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"of_{g}"))
    summed = ordered.withColumns({"before": F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, -1)), "place": F.row_number().over(within) - 1})
    return summed.join(begins, same).select(
        *df.columns, (F.coalesce("before", F.lit(0)) + F.col("begin")).alias("before"), (F.col("place") + F.col("begin_place")).alias("place")
    )
