"""A Merkle tree over a dataset: one digest names all of it, and a short proof ties each row to that digest.

The rows of each source form a tree of their own, whose root is a leaf of the tree of sources.
A node is the digest of up to three nodes below it. Only every third level is kept, in
stretches of 27 neighbouring nodes. A stretch holds all that the levels above it are made
of, so proofs make those again, take the siblings and let the rest go. No step handles more
than one stretch at a time, however large a source is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.running import with_running_sum
from reviewlab.llm.tables import saved

FAN = 3
#: Levels from one kept level to the next.
STEP = 3
STRETCH = FAN**STEP


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, each written as its byte count, a colon and its text, or as ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to; another root than the dataset's shows a changed row."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column | str) -> Column:
    """All digests of a proof in order, as one string."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _with_levels(stretches: DataFrame) -> DataFrame:
    """Make the levels above each stretch's nodes again: level0 to level3, the last with a single node.

    A tree ends as soon as one node is left, so the only stretch of a tree may need fewer levels.
    """
    found = stretches.withColumn("level0", F.transform("nodes", lambda node: node["digest"]))
    for k in range(STEP):
        found = found.withColumn(f"level{k + 1}", F.when(_goes_on(f"level{k}"), _joined_runs(f"level{k}")).otherwise(F.col(f"level{k}")))
    return found


def _joined_runs(level: str) -> Column:
    """The digest of every three neighbouring nodes; the last run may have fewer."""
    runs = F.sequence(F.lit(0), F.expr(f"cast((size({level}) - 1) div {FAN} as int)"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(level, run * FAN + 1, FAN), ""), 256))


def _siblings_at(k: int, node: Column) -> Column:
    """What stands before and after the ``node``-th lowest node's own in its run of level ``k``; null above the root."""
    place = F.floor(node / FAN**k).cast("int")
    inner = place % FAN
    before, after = F.slice(f"level{k}", place - inner + 1, inner), F.slice(f"level{k}", place + 2, FAN - 1 - inner)
    return F.when(_goes_on(f"level{k}"), F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after")))


def _goes_on(level: str) -> Column:
    return (F.size(level) > 1) | ~F.col("alone")


def _kept_levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The kept levels of every tree of ``nodes`` (tree, place, digest, row), and the trees' roots (tree, digest)."""
    kept, roots = [], []
    while True:
        in_order = F.array_sort(F.collect_list(F.struct("place", "digest", "row")), lambda a, b: (a["place"] - b["place"]).cast("int"))
        stretches = nodes.groupBy("tree", F.expr(f"place div {STRETCH}").alias("stretch")).agg(in_order.alias("nodes"))
        # Only a tree's first stretch can be its only one, so no large tree meets itself in this join.
        longer = nodes.filter(F.col("place") == STRETCH).select("tree", F.lit(0).cast("long").alias("stretch"), F.lit(True).alias("longer"))
        alone = (F.col("stretch") == 0) & F.col("longer").isNull()
        stretches = stretches.join(longer, ["tree", "stretch"], "left").withColumn("alone", alone).drop("longer")
        whole = _with_levels(stretches).select("tree", "stretch", "alone", "nodes", F.col(f"level{STEP}")[0].alias("top"))
        kept.append(saved(whole, "merkle-level"))
        roots.append(kept[-1].filter("alone").select("tree", F.col("top").alias("digest")))
        nodes = kept[-1].filter("not alone").select("tree", F.col("stretch").alias("place"), F.col("top").alias("digest"), F.lit(None).cast("string").alias("row"))
        if nodes.isEmpty():
            return kept, reduce(DataFrame.union, roots)


def _proofs(kept: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every lowest node's row and proof, from the top down.

    ``roots`` has each tree's ``upper`` proof and its ``crown``, what is known above it.
    """
    above = None
    for level in reversed(kept):
        found = level.filter("alone").join(roots, "tree")
        if above is not None:
            found = found.unionByName(level.filter("not alone").join(above, ["tree", "stretch"]))
        proved = F.transform("nodes", lambda node, at: F.struct(node.alias("node"), F.concat(F.array_compact(F.array(*[_siblings_at(k, at) for k in range(STEP)])), "upper").alias("proof")))
        found = _with_levels(found).select("tree", "crown", F.inline(proved)).select("tree", F.col("node.place").alias("stretch"), "node.digest", "node.row", F.col("proof").alias("upper"), "crown")
        above = found.select("tree", "stretch", "upper", "crown")
    return found


def proved_rows(leaves: DataFrame) -> DataFrame:
    """Build the tree over ``leaves`` (source, doc_id, leaf) and prove that each belongs to it.

    Returns ``row`` (the leaf's whole row, further columns included), its source's
    ``subroot``, the dataset's ``root`` and ``proof``: for every level the digests that
    stand before and after the row's own (see ``folded``). Rows go by doc_id, null first, then by
    digest, and sources by name, null first. Rows that repeat are leaves of their own. A
    lone leaf is its source's root; an empty table has no root and gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")
    named = leaves.select(tree, F.col("doc_id").alias("id"), F.col("leaf").alias("digest"), F.struct("*").alias("row"), F.lit(1).alias("one"))
    placed = saved(with_running_sum(named, "one", ["id", "digest"], ["tree"]).select("tree", "place", "digest", "row"), "merkle-leaves")
    kept, subroots = _kept_levels(placed)

    sources = subroots.select("tree", "digest", F.lit(1).alias("one"))
    sources = saved(with_running_sum(sources, "one", ["tree"]).select(F.lit("").alias("tree"), "place", "digest", F.col("tree").alias("row")), "merkle-sources")
    kept_sources, root = _kept_levels(sources)
    step = "struct<before string, after string>"
    top = root.select("tree", F.array().cast(f"array<{step}>").alias("upper"), F.col("digest").alias("crown"))
    crowns = _proofs(kept_sources, top).select(F.col("row").alias("tree"), "upper", F.struct(F.col("digest").alias("subroot"), F.col("crown").alias("root")).alias("crown"))
    return _proofs(kept, crowns).select("row", "crown.subroot", "crown.root", F.col("upper").alias("proof"))
