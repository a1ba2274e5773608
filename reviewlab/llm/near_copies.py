"""Join documents whose sets of five-word shingles are at least 0.8 alike.

MinHash signatures are cut into bands; texts that share a band's hash are linked as
candidates through the smallest of them, so a large group costs a row per member and
not one per pair. Candidates that hang together then meet with their full shingle sets,
in blocks of bounded size, where every pair is measured and only sums leave the task.
Copies of one text count as one member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm import strings
from reviewlab.llm.components import connected_components
from reviewlab.llm.tables import documents, saved

SHINGLE = 5
SIMILARITY = 0.8
#: Share of the pairs of just that similarity that the bands find.
RECALL = 0.9995
BAND_ROWS = 5
#: Texts of a candidate group that one side of a comparison holds, on average.
BLOCK = 512

_SEEDS = np.random.default_rng(11).integers(0, 2**64, 1024, dtype=np.uint64) | np.uint64(1)


def bands_for(similarity: float, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """How many bands of ``rows`` hashes find pairs of that similarity with that recall."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _shingles(column: pa.Array, width: int) -> list[np.ndarray]:
    """Names of each text's shingles; fewer words make one shingle, none an empty list."""
    words, bounds = strings.word_names(column)
    shingles = strings.lengthened(words, 1, width)
    return [
        shingles[a : b - width + 1] if b - a >= width else strings.lengthened(words[a:b], 1, b - a)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())
    ]


def _band_rows(batches: Iterator[pa.RecordBatch], width: int, bands: int) -> Iterator[pa.RecordBatch]:
    """The hash of every band of every text."""
    for batch in batches:
        for part in strings.blocks(batch):
            found = _shingles(part.column("text"), width)
            full = np.flatnonzero([len(x) for x in found])
            if not len(full):
                continue
            starts = np.cumsum([0, *[len(found[k]) for k in full[:-1]]])
            shingles = np.concatenate([found[k] for k in full])
            hashes = []
            for band in range(bands):
                name = np.full(len(full), band, np.uint64)
                for seed in _SEEDS[band * BAND_ROWS : (band + 1) * BAND_ROWS]:
                    name = strings.paired(name, np.minimum.reduceat(shingles * seed, starts))
                hashes.append(name)
            nodes = part.column("node").to_numpy(zero_copy_only=False)[full]
            yield pa.RecordBatch.from_arrays([pa.array(np.tile(nodes, bands)), strings.as_long(np.concatenate(hashes))], names=["node", "band"])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    sizes = [len(x) for x in sets]
    codes, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    common = count == len(sets)
    shared += common.sum()
    column = np.full(len(codes), -1)
    some = np.flatnonzero((count > 1) & ~common)
    column[some] = np.arange(len(some))
    place = column[place]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    for start in range(0, len(some), 4096):
        a, b = np.searchsorted(place, [start, start + 4096])
        tile = np.zeros((len(sets), min(4096, len(some) - start)), np.float32)
        tile[owner[a:b], place[a:b] - start] = 1
        shared += tile @ tile.T
    return shared


def _linked(table: pa.Table, width: int, similarity: float) -> pa.Table:
    """Each text's links within two blocks, and the smallest text that it hangs together with."""
    table = table.combine_chunks().sort_by("node")
    batch = table.to_batches()[0]
    nodes, copies, block, i, j = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("node", "copies", "block", "i", "j"))
    sets = [np.unique(x) for x in _shingles(batch.column("text"), width)]
    shared, size = _overlaps(sets), np.array([len(x) for x in sets])
    alike = shared >= similarity * (size[:, None] + size - shared) - 1e-3
    np.fill_diagonal(alike, False)
    if i[0] != j[0]:
        alike &= block[:, None] != block
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label, np.where(alike, label, len(nodes)).min(1))
        least = least[least]
        if (least == label).all():
            break
        label = least
    return pa.table({"node": nodes, "links": alike @ copies, "linked": nodes[label]})


def near_copy_links(docs: DataFrame, similarity: float = SIMILARITY, width: int = SHINGLE) -> DataFrame:
    """Join documents with a Jaccard similarity of their word shingles of at least ``similarity``.

    Returns every row's doc_id, node (a key of its text), component (a key of its class,
    null for texts without words), class_id (the smallest doc_id
    that it hangs together with over such links) and n_links (other documents that are
    that similar, copies included). Texts under ``width`` words are one shingle; null
    texts and those without words link to none and keep their own doc_id; further columns
    are ignored.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("node"))
    worded = texts.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    counts = saved(worded.groupBy("node").agg(F.count("*").alias("copies")), "text-copies")
    sketches = partial(_band_rows, width=width, bands=bands_for(similarity))
    bands = saved(worded.select("node", "text").mapInArrow(sketches, "node long, band long").distinct(), "minhash-bands")
    buckets = bands.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("n")).filter("n > 1")
    groups = connected_components(bands.join(buckets, "band").select(F.col("node").alias("a"), "b"))
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (
        groups.join(sizes, "component")
        .join(counts, "node")
        .withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int"))
    )
    with_text = worded.select("node", "text").join(members, "node").dropDuplicates(["node"])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = with_text.select("*", other).withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    measured = pairs.select("component", "i", "j", "node", "copies", "block", "text").groupBy("component", "i", "j")

    def linked(table: pa.Table) -> pa.Table:
        return _linked(table, width, similarity)

    found = saved(measured.applyInArrow(linked, "node long, links long, linked long"), "near-copy-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    known = counts.join(links, "node", "left").join(classes, "node", "left")
    known = known.select(
        "node", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    rows = saved(texts.select("doc_id", "node").join(known, "node", "left"), "near-copy-rows")
    least = rows.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return rows.join(least, "component", "left").select(
        "doc_id", "node", "component", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return near_copy_links(documents(spark, data_dir)).drop("node", "component")


def one_of_each(docs: DataFrame) -> DataFrame:
    """Keep one document of every class of near copies: the one with the smallest doc_id.

    Rows without doc_id come after all others; rows without words are kept once each.
    """
    id_or_last = F.coalesce("doc_id", F.lit(2**63 - 1))
    alone = F.when(F.col("component").isNull(), id_or_last)
    firsts = near_copy_links(docs).groupBy("component", alone).agg(F.min(F.struct(id_or_last.alias("id"), "node")).alias("first"))
    keyed = docs.select(F.struct("*").alias("doc"), id_or_last.alias("id"), F.xxhash64("text").alias("node"))
    return keyed.join(firsts.select("first.*"), ["id", "node"]).dropDuplicates(["id", "node"]).select("doc.*")
