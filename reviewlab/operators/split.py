"""Exact, seeded, stratified train/test split.

Quotas follow the usual stratified rule: with n rows, n_test = ceil(t * n)
and n_train = n - n_test; a stratum of c rows gets floor(c * n_train / n)
train rows and the leftover train rows go one each to the strata with the
largest fractional parts (ties by stratum ascending, null first). Inside a
stratum, rows are ranked by md5("<seed>:<key>") and then the key; the first
``quota`` rows are train.

At scale a window partitioned by stratum would put a whole class (65% of
the rows for POSITIVE) into one task. Instead:

1. every row gets a bucket from the first hex digits of its hash; rows are
   counted per (stratum, bucket) with map-side partial aggregation;
2. quotas and each stratum's *cut bucket* (where the running count crosses
   the quota) are computed from that small table inside Spark;
3. rows in earlier buckets are train and rows in later buckets are test
   without any ranking; only the distinct rows of each stratum's cut bucket
   (about 1/65536 of the stratum, copies of a key counted once) are ranked
   with a window.

The big table is scanned, never shuffled. The result is identical to the
plain window ranking, and it does not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.operators.copies import dealt_copies
from reviewlab.sources.files import cut_lineage

TRAIN, TEST = "train", "test"

# Hex digits of the row hash used as a bucket: 16**4 = 65,536 buckets.
BUCKET_HEX_DIGITS = 4

# The cut table is broadcast up to this many strata; beyond, rows are joined on
# the stratum and one of so many parts of it, so no stratum lands in one task.
BROADCAST_STRATA = 100_000
STRATUM_PARTS = 64


class SplitError(ValueError):
    """The requested split cannot give every stratum a train and a test row."""


def split_order_hash(key: str, seed: int) -> F.Column:
    """Lower-case hex MD5 of ``"<seed>:<key>"``, the within-stratum order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def split_quotas(counts: DataFrame, stratum: str, test_size: float) -> DataFrame:
    """Per-stratum train quotas from per-stratum row counts ``c``.

    ``counts`` has one row per stratum, so the unpartitioned windows here see
    as many rows as there are strata. Fractional parts are compared exactly as
    the integer remainders of c * n_train modulo n.
    """
    everything = Window.partitionBy()
    n = F.sum("c").over(everything)
    with_n = counts.withColumn("_n", n)
    # ceil(t * n) in double precision, as the quota rule is defined.
    n_test = F.ceil(F.lit(float(test_size)) * F.col("_n")).cast("long")
    with_n = with_n.withColumn("_n_test", n_test).withColumn("_n_train", F.col("_n") - F.col("_n_test"))
    # As decimals, since the product of two row counts outgrows a long.
    product = F.col("c").cast("decimal(19,0)") * F.col("_n_train").cast("decimal(19,0)")
    with_floor = with_n.withColumn("_product", product).withColumns(
        {"_floor": F.expr("_product div _n"), "_rem": F.expr("_product % _n")}
    )
    leftover = F.col("_n_train") - F.sum("_floor").over(everything)
    order = Window.orderBy(F.col("_rem").desc(), F.col(stratum).asc_nulls_first())
    ranked = with_floor.withColumn("_left", leftover).withColumn("_rank", F.row_number().over(order))
    quota = F.col("_floor") + F.when(F.col("_rank") <= F.col("_left"), F.lit(1)).otherwise(F.lit(0))
    return ranked.select(
        stratum, "c", quota.cast("long").alias("quota"), "_n", "_n_train", "_n_test"
    )


def _check_split(quotas: DataFrame, stratum: str) -> int:
    """Raise SplitError for an impossible split; return the number of strata."""
    row = quotas.agg(
        F.count(F.lit(1)).alias("k"),
        F.min("c").alias("min_c"),
        F.first("_n_train").alias("n_train"),
        F.first("_n_test").alias("n_test"),
    ).collect()[0]
    k = int(row["k"])
    if k == 0:
        return 0
    if row["min_c"] < 2:
        raise SplitError(f"a stratum of {stratum!r} has fewer than 2 rows")
    if row["n_train"] < k or row["n_test"] < k:
        raise SplitError(
            f"train ({row['n_train']}) and test ({row['n_test']}) rows must each be at least "
            f"the number of strata ({k})"
        )
    return k


def stratified_split(
    df: DataFrame,
    stratum: str = "sentiment",
    key: str = "review_id",
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """``df`` with a ``split`` column ('train' / 'test'); one output row per input row.

    Rows that share a key (copies) rank next to each other; which copy falls
    on which side of a cut does not change the output as a multiset.
    """
    if not 0.0 < test_size < 1.0:
        raise SplitError("test_size must be between 0 and 1")
    keyed = df.withColumn("_h", split_order_hash(key, seed)).withColumn(
        "_b", F.conv(F.substring("_h", 1, BUCKET_HEX_DIGITS), 16, 10).cast("int")
    )
    s = F.col(stratum)
    # Small table: at most strata x 65,536 rows, whatever the input size.
    bucket_counts = cut_lineage(
        keyed.groupBy(s.alias(stratum), "_b").agg(F.count(F.lit(1)).alias("_bc"))
    )
    per_stratum = bucket_counts.groupBy(stratum).agg(F.sum("_bc").alias("c"))
    quotas = cut_lineage(split_quotas(per_stratum, stratum, test_size))
    n_strata = _check_split(quotas, stratum)

    # Running counts per stratum find the bucket where the quota is crossed.
    running = Window.partitionBy(stratum).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = bucket_counts.withColumn("_cum", F.sum("_bc").over(running))
    q = quotas.select(F.col(stratum).alias("_qs"), "quota")
    joined = cum.join(q, cum[stratum].eqNullSafe(q["_qs"]))
    crossing = joined.where(
        (F.col("_cum") - F.col("_bc") < F.col("quota")) & (F.col("_cum") >= F.col("quota"))
    ).select(
        F.col("_qs").alias("_cs"),
        F.col("_b").alias("_cut"),
        (F.col("_cum") - F.col("_bc")).alias("_before"),
    )
    # Strata with a zero quota have no crossing bucket: everything is test.
    cuts = q.join(crossing, q["_qs"].eqNullSafe(crossing["_cs"]), "left").select(
        F.col("_qs").alias("_cs"),
        F.coalesce(F.col("_cut"), F.lit(-1)).alias("_cut"),
        F.coalesce(F.col("_before"), F.lit(0)).alias("_before"),
        "quota",
    )
    cuts = cut_lineage(cuts)
    same = F.col(stratum).eqNullSafe(F.col("_cs"))
    if n_strata <= BROADCAST_STRATA:
        located = keyed.join(F.broadcast(cuts), same, "left")
    else:
        parts = cuts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(STRATUM_PARTS - 1))))
        located = keyed.join(parts, same & (F.col("_b") % STRATUM_PARTS == F.col("_part")), "left")
    decided = located.where(F.col("_b") != F.col("_cut")).withColumn(
        "split", F.when(F.col("_b") < F.col("_cut"), F.lit(TRAIN)).otherwise(F.lit(TEST))
    )
    # In the cut buckets, identical rows (copies of one key) are counted once
    # with map-side partial aggregation, so a key repeated on a third of all
    # rows is still one row in the ranking; the copies are generated back.
    in_cut = located.where(F.col("_b") == F.col("_cut"))
    others = [c for c in df.columns if c not in (key, stratum)]
    distinct_rows = in_cut.groupBy(*df.columns, "_cs", "_h", "_before", "quota").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    order = Window.partitionBy("_cs").orderBy("_h", key, *others).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    upto = F.sum("_copies").over(order)
    ranked = distinct_rows.withColumn("_prior", F.col("_before") + upto - F.col("_copies"))
    n_train = F.least(F.col("_copies"), F.greatest(F.lit(0), F.col("quota") - F.col("_prior")))
    sides = F.explode(
        F.array(
            F.struct(F.lit(TRAIN).alias("split"), n_train.alias("times")),
            F.struct(F.lit(TEST).alias("split"), (F.col("_copies") - n_train).alias("times")),
        )
    )
    sided = ranked.select(*df.columns, sides.alias("_side")).select(*df.columns, "_side.split", "_side.times")
    expanded = dealt_copies(sided, F.col("times"), key)
    out_cols = [*df.columns, "split"]
    return decided.select(*out_cols).unionByName(expanded.select(*out_cols))


def split_by_window(
    df: DataFrame,
    stratum: str = "sentiment",
    key: str = "review_id",
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Reference form of the split: rank whole strata with one window.

    Same result as ``stratified_split`` but a stratum is sorted inside one
    task; kept as the executable statement of the rule for tests.
    """
    counts = df.groupBy(F.col(stratum).alias(stratum)).agg(F.count(F.lit(1)).alias("c"))
    quotas = split_quotas(counts, stratum, test_size)
    _check_split(quotas, stratum)
    keyed = df.withColumn("_h", split_order_hash(key, seed))
    q = quotas.select(F.col(stratum).alias("_qs"), "quota")
    joined = keyed.join(q, keyed[stratum].eqNullSafe(q["_qs"]), "left")
    rank = F.row_number().over(Window.partitionBy("_qs").orderBy("_h", key))
    return joined.withColumn(
        "split", F.when(rank <= F.col("quota"), F.lit(TRAIN)).otherwise(F.lit(TEST))
    ).select(*df.columns, "split")


def quota_table(n: int, class_sizes: dict, test_size: float) -> dict:
    """Train quotas in plain Python, the statement of the rule used by tests."""
    n_test = math.ceil(test_size * n)
    n_train = n - n_test
    floors = {k: (c * n_train) // n for k, c in class_sizes.items()}
    rems = {k: (c * n_train) % n for k, c in class_sizes.items()}
    left = n_train - sum(floors.values())
    order = sorted(class_sizes, key=lambda k: (-rems[k], k is not None, k))
    for k in order[:left]:
        floors[k] += 1
    return floors
