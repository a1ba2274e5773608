"""Remove byte strings that occur more than once, by refining buckets of suffixes.

A suffix array of the whole corpus would sort every byte position. Here positions
are put into buckets by the 32 bytes at an anchor, and only buckets with several
members go on. A deeper bucket's name is made from the names of shallower buckets at
later offsets, so that 32 bytes become 64, 128 and 200 without reading text again.

1. All windows of 200 bytes that share an anchor (their least 32-byte name) form one
   cell. Equal windows have equal anchors, so they lie in the same bucket.
2. Cells whose whole stretch of text repeats are settled. Of those that share a bucket
   but differ, one copy of each goes on, as a slice of text.
3. Slices are cut into pieces of 16 windows around the part that all 16 share; pieces
   that differ although that part is equal are decided window by window.

No step gathers a bucket in one place: buckets are counted and joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm import strings
from reviewlab.llm.tables import documents, row_key, saved

LENGTH = 200
ANCHOR = 32
PIECE = 16

_CELLS = "row long, at int, lo int, n int, key long, span long"


def _cells(raw: np.ndarray, bounds: np.ndarray, length: int, piece: int | None):
    """Runs of window starts with one anchor, as first start, count, bucket and stretch name.

    With ``piece``, runs are cut at multiples of it before the anchor, and the bucket
    is the text that all windows of a piece have in common.
    """
    none = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    if len(raw) < length:
        return none
    anchors = strings.lengthened(strings.byte_names(raw), 1, ANCHOR)
    whole = strings.lengthened(anchors, ANCHOR, length)
    core = strings.lengthened(anchors, ANCHOR, length - piece + 1) if piece else None
    bits = np.uint64(int(len(raw)).bit_length())
    order = strings.mixed(anchors) >> bits << bits
    order |= np.arange(len(order), dtype=np.uint64)
    anchor = strings.sliding_min(order, length - ANCHOR + 1) & ((np.uint64(1) << bits) - np.uint64(1))
    group = anchor.astype(np.int64)
    if piece:
        group = group * LENGTH + (group - np.arange(len(group))) // piece
    cut = np.ones(len(group) + 1, bool)
    cut[1:-1] = group[1:] != group[:-1]
    starts, ends = bounds[:-1], bounds[1:]
    cut[starts[starts < len(cut)]] = True
    beyond = ends[ends - starts >= length] - length + 1
    cut[beyond] = True
    edges = np.flatnonzero(cut)
    lo, hi = edges[:-1], edges[1:]
    inside = lo + length <= ends[np.searchsorted(bounds, lo, "right") - 1]
    lo, hi = lo[inside], hi[inside]
    if piece:
        pivot = anchor[lo].astype(np.int64)
        key = core[pivot - (pivot - lo) // piece * piece]
    else:
        key = anchors[anchor[lo].astype(np.int64)]
    span = strings.paired(whole[lo], whole[hi - 1]) + (hi - lo).astype(np.uint64)
    return lo, hi - lo, key, span


def _cell_rows(batches: Iterator[pa.RecordBatch], length: int, piece: int | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in strings.blocks(batch):
            raw, bounds = strings.text_bytes(part.column("text"))
            lo, n, key, span = _cells(raw, bounds, length, piece)
            of = np.searchsorted(bounds, lo, "right") - 1
            row = part.column("row").to_numpy(zero_copy_only=False)[of]
            at = part.column("at").to_numpy(zero_copy_only=False)[of]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row), pa.array(at), pa.array((lo - bounds[of] + at).astype(np.int32)), pa.array(n.astype(np.int32)), strings.as_long(key), strings.as_long(span)],
                names=["row", "at", "lo", "n", "key", "span"],
            )


def _window_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row for each window start in ``open``, named by all of its bytes."""
    for batch in batches:
        for part in strings.blocks(batch):
            raw, bounds = strings.text_bytes(part.column("text"))
            whole = strings.lengthened(strings.byte_names(raw), 1, length)
            rows, ats, los, keys = [], [], [], []
            for k, (row, at, ranges) in enumerate(zip(part.column("row").to_pylist(), part.column("at").to_pylist(), part.column("open").to_pylist())):
                lo = np.concatenate([np.arange(r["lo"], r["lo"] + r["n"]) for r in ranges])
                rows.append(np.full(len(lo), row, np.int64))
                ats.append(np.full(len(lo), at, np.int32))
                los.append(lo)
                keys.append(whole[bounds[k] + lo - at])
            if rows:
                lo, key = np.concatenate(los).astype(np.int32), strings.as_long(np.concatenate(keys))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(rows)), pa.array(np.concatenate(ats)), pa.array(lo), pa.array(np.ones(len(lo), np.int32)), key, key],
                    names=["row", "at", "lo", "n", "key", "span"],
                )


def _slices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text under each row's open ranges; ranges that touch make one slice."""
    for batch in batches:
        rows, ats, texts = [], [], []
        for row, text, ranges in zip(batch.column("row").to_pylist(), batch.column("text"), batch.column("open").to_pylist()):
            raw = text.cast(pa.binary()).as_buffer()
            end = -1
            for r in [*sorted(ranges, key=lambda r: r["lo"]), None]:
                if r and r["lo"] == end:
                    end += r["n"]
                    continue
                if end >= 0:
                    rows.append(row)
                    ats.append(lo)
                    texts.append(raw[lo : end + length - 1].to_pybytes())
                if r:
                    lo, end = r["lo"], r["lo"] + r["n"]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(ats, pa.int32()), pa.array(texts, pa.binary())], names=["row", "at", "text"])


def _settled(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells whose stretch occurs more than once, and those still open.

    Open are the first copies of each stretch in buckets that hold different ones.
    """
    spans = cells.groupBy("key", "span").agg(F.count("*").alias("copies"), F.min(F.struct("row", "lo")).alias("first"))
    kinds = spans.groupBy("key").agg(F.count("*").alias("kinds"))
    known = cells.join(spans, ["key", "span"]).join(kinds, "key")
    at_first = F.struct("row", "lo") == F.col("first")
    return known.filter("copies > 1").select("row", "lo", "n"), known.filter((F.col("kinds") > 1) & at_first).select("row", "at", "lo", "n")


def _ranges(cells: DataFrame, *by: str) -> DataFrame:
    return cells.groupBy(*by).agg(F.collect_set(F.struct("lo", "n")).alias("open"))


def repeated_starts(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Ranges of window starts ``(row, lo, n)`` whose ``length`` bytes also start elsewhere.

    ``texts`` has ``row`` and ``text``; ``length`` is at least 64.
    """
    cells = saved(texts.withColumn("at", F.lit(0)).mapInArrow(partial(_cell_rows, length=length, piece=None), _CELLS), "suffix-cells")
    shared = cells.groupBy("key").count().filter("count > 1").select("key")
    cells = saved(cells.join(shared, "key"), "shared-suffix-cells")
    repeated, left = _settled(cells)
    slices = texts.join(_ranges(left, "row"), "row").mapInArrow(partial(_slices, length=length), "row long, at int, text binary")
    slices = saved(slices.distinct(), "suffix-slices")
    pieces = saved(slices.mapInArrow(partial(_cell_rows, length=length, piece=PIECE), _CELLS), "suffix-pieces")
    repeated_pieces, left = _settled(pieces)
    windows = slices.join(_ranges(left, "row", "at"), ["row", "at"]).mapInArrow(partial(_window_rows, length=length), _CELLS)
    windows = saved(windows, "suffix-windows")
    twice = windows.groupBy("key").count().filter("count > 1").select("key")
    return repeated.union(repeated_pieces).union(windows.join(twice, "key").select("row", "lo", "n"))


def covered(lo: np.ndarray, n: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that windows of ``length`` from these starts cover: starts and ends."""
    order = np.argsort(lo, kind="stable")
    first, end = lo[order], np.maximum.accumulate((lo + n)[order] + length - 1)
    new = np.ones(len(first), bool)
    new[1:] = first[1:] > end[:-1]
    return first[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)] if len(end) else end


def _without(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, runs, sizes = [], [], [], []
        for text, ranges in zip(batch.column("text"), batch.column("open")):
            raw = text.cast(pa.binary()).as_py() or b""
            sizes.append(len(raw))
            if ranges.is_valid:
                lo, n = (ranges.values.field(x).to_numpy().astype(np.int64) for x in ("lo", "n"))
                first, end = covered(lo, n, length)
                edges = [0, *np.stack([first, end], 1).ravel().tolist(), len(raw)]
                raw = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                runs.append(len(first))
            else:
                runs.append(0)
            removed.append(sizes[-1] - len(raw))
            kept.append(raw)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
        )


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Take out every byte covered by a ``length``-byte string that also starts elsewhere.

    Returns doc_id, kept (the bytes left), n_bytes, n_removed and n_spans (maximal runs
    taken out), a row for each row of ``docs``. Strings are judged on the input: all
    copies go, the first too. Null text counts as empty; texts under ``length`` bytes
    stay whole; repeated rows are copies of each other. Further columns are ignored.
    """
    texts = docs.select("doc_id", "text", row_key().alias("row"))
    ranges = _ranges(repeated_starts(texts.select("row", "text"), length), "row")
    joined = texts.join(ranges, "row", "left").select("doc_id", "text", "open")
    return joined.mapInArrow(partial(_without, length=length), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_bytes_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document what removing its repeated 200-byte strings leaves, as a hash."""
    kept = remove_repeated_bytes(documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
