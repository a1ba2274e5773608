"""Remove long passages that an earlier document already has, by recompression.

Recompression shortens a text in rounds: a run of one word becomes a symbol, then
pairs of neighbouring symbols become symbols, where a coin drawn from each symbol's
name says which pairs join. A name is a hash of what the symbol stands for, so all
tasks name symbols alike, and equal passages get equal symbols except near their ends.

1. Every window of 50 words is filed under a symbol well inside it: its longest one,
   extended to 11 words. Neighbouring windows that share it form one cell.
2. Cells that share the symbol are compared by all their words. Those that an earlier
   document repeats in full are settled; one copy of each differing cell goes on.
3. These are cut into pieces of eight windows around the words that all eight share,
   and last into single windows.

No step gathers a symbol's rows in one place: they are counted and joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm import strings
from reviewlab.llm.suffix_buckets import covered
from reviewlab.llm.tables import documents, joined_apart, row_key, saved, with_columns_of

WORDS = 50
PIECE = 8
#: Most words in a pair symbol, by round.
ROUNDS = (2, 4)
#: Within this distance from its ends, a passage's symbols depend on what surrounds it.
MARGIN = 1 + sum(ROUNDS)
CONTEXT = MARGIN + ROUNDS[-1]

_CELLS = "row long, earliest long, at int, lo int, n int, key long, span long"


def symbols(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and name of every symbol after the last round."""
    new = np.ones(len(words), bool)
    new[1:] = words[1:] != words[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(words)))
    name = np.where(size > 1, strings.paired(words[first], np.full(len(first), 1, np.uint64)), words[first])
    opens = np.zeros(len(words) + 1, bool)
    opens[bounds] = True
    for turn, most in enumerate(ROUNDS):
        coin = (strings.mixed(name + np.uint64(turn)) & np.uint64(1)).astype(bool)
        joins = ~coin[:-1] & coin[1:] & (size[:-1] + size[1:] <= most) & ~opens[first[1:]]
        left = np.flatnonzero(joins)
        name[left] = strings.paired(name[left], name[left + 1])
        size[left] += size[left + 1]
        stays = np.ones(len(first), bool)
        stays[left + 1] = False
        first, size, name = first[stays], size[stays], name[stays]
    return first, size, name


def _cells(words: np.ndarray, bounds: np.ndarray, length: int, piece: int | None):
    """Runs of windows filed under one symbol: first window, count, key and name of all their words."""
    if len(words) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    first, size, name = symbols(words, bounds)
    bits = np.uint64(int(len(words)).bit_length())
    order = np.full(len(words), 7 << 61, np.uint64)
    rank = (ROUNDS[-1] - np.minimum(size, ROUNDS[-1])).astype(np.uint64)
    order[first] = (rank << np.uint64(61)) | (strings.mixed(name) >> np.uint64(3) >> bits << bits)
    order |= np.arange(len(order), dtype=np.uint64)
    mask = (np.uint64(1) << bits) - np.uint64(1)
    windows = len(words) - length + 1
    choice = strings.sliding_min(order[MARGIN:], length - MARGIN - CONTEXT + 1)[:windows]
    pivot = (choice & mask).astype(np.int64)
    part = (pivot - np.arange(windows)) // (piece or length)
    cut = np.ones(windows + 1, bool)
    cut[1:-1] = (pivot[1:] != pivot[:-1]) | (part[1:] != part[:-1])
    starts, ends = bounds[:-1], bounds[1:]
    cut[starts[starts < windows]] = True
    cut[ends[ends - starts >= length] - length + 1] = True
    edges = np.flatnonzero(cut)
    lo, hi = edges[:-1], edges[1:]
    inside = lo + length <= ends[np.searchsorted(bounds, lo, "right") - 1]
    lo, hi = lo[inside], hi[inside]
    whole = strings.lengthened(words, 1, length)
    if piece:
        key = strings.lengthened(words, 1, length - piece + 1)[pivot[lo] - part[lo] * piece]
    else:
        key = strings.lengthened(words, 1, CONTEXT)[pivot[lo]]
    return lo, hi - lo, key, strings.paired(whole[lo], whole[hi - 1]) + (hi - lo).astype(np.uint64)


def _cell_batch(part: pa.RecordBatch, of: np.ndarray, lo: np.ndarray, n: np.ndarray, key: np.ndarray, span: np.ndarray) -> pa.RecordBatch:
    row, earliest = (part.column(x).to_numpy(zero_copy_only=False)[of] for x in ("row", "earliest"))
    at = part.column("at").to_numpy(zero_copy_only=False)[of]
    return pa.RecordBatch.from_arrays(
        [pa.array(row), pa.array(earliest), pa.array(at), pa.array((lo + at).astype(np.int32)), pa.array(n.astype(np.int32)), strings.as_long(key), strings.as_long(span)],
        names=["row", "earliest", "at", "lo", "n", "key", "span"],
    )


def _text_cells(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in strings.blocks(batch):
            words, bounds = strings.word_names(part.column("text"))
            lo, n, key, span = _cells(words, bounds, length, None)
            of = np.searchsorted(bounds, lo, "right") - 1
            yield _cell_batch(part, of, lo - bounds[of], n, key, span)


def _names(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    raw, bounds = strings.text_bytes(part.column("words"))
    return np.frombuffer(raw.tobytes(), np.uint64), bounds // 8


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in strings.blocks(batch, "words"):
            words, bounds = _names(part)
            lo, n, key, span = _cells(words, bounds, length, PIECE)
            of = np.searchsorted(bounds, lo, "right") - 1
            yield _cell_batch(part, of, lo - bounds[of], n, key, span)


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in strings.blocks(batch, "words"):
            words, bounds = _names(part)
            whole = strings.lengthened(words, 1, length)
            ats = part.column("at").to_pylist()
            los = [np.concatenate([np.arange(r["lo"], r["lo"] + r["n"]) for r in ranges]) - at for at, ranges in zip(ats, part.column("open").to_pylist())]
            of = np.repeat(np.arange(len(los)), [len(x) for x in los])
            lo = np.concatenate(los)
            key = whole[bounds[of] + lo]
            yield _cell_batch(part, of, lo, np.ones(len(lo), np.int64), key, key)


def _slices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The word names under each row's open ranges; ranges that touch make one slice."""
    for batch in batches:
        out: dict[str, list] = {"row": [], "earliest": [], "at": [], "words": []}
        for part in strings.blocks(batch):
            words, bounds = strings.word_names(part.column("text"))
            for k, (row, earliest, ranges) in enumerate(zip(part.column("row").to_pylist(), part.column("earliest").to_pylist(), part.column("open"))):
                lo, n = (ranges.values.field(x).to_numpy().astype(np.int64) for x in ("lo", "n"))
                for first, end in zip(*covered(lo, n, 1)):
                    out["row"].append(row)
                    out["earliest"].append(earliest)
                    out["at"].append(first)
                    out["words"].append(words[bounds[k] + first : bounds[k] + end + length - 1].tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(out["row"], pa.int64()), pa.array(out["earliest"], pa.int64()), pa.array(out["at"], pa.int32()), pa.array(out["words"], pa.binary())], names=list(out)
        )


def _settled(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells that an earlier document repeats in full, and those still open.

    Open are the earliest copies of each cell whose key also stands for different words.
    """
    spans = saved(cells.groupBy("key", "span").agg(F.min("earliest").alias("least"), F.count("*").alias("copies")), "passage-spans")
    kinds = spans.groupBy("key").agg(F.count("*").alias("kinds"))
    known = joined_apart(cells, joined_apart(spans, kinds, ["key"], "kinds"), ["key", "span"], "copies")
    return known.filter("earliest > least").select("row", "lo", "n"), known.filter("earliest = least and kinds > 1").select("row", "at", "lo", "n")


def _ranges(cells: DataFrame, *by: str) -> DataFrame:
    return cells.groupBy(*by).agg(F.collect_set(F.struct("lo", "n")).alias("open"))


def repeated_windows(texts: DataFrame, length: int = WORDS) -> DataFrame:
    """Ranges ``(row, lo, n)`` of windows that also start in a text of smaller ``earliest``.

    ``texts`` has ``row``, ``earliest`` and ``text``; ``length`` is at least 30 words.
    """
    cells = saved(texts.withColumn("at", F.lit(0)).mapInArrow(partial(_text_cells, length=length), _CELLS), "passage-cells")
    shared = cells.groupBy("key").agg(F.min("earliest").alias("a"), F.max("earliest").alias("b"), F.count("*").alias("n_key")).filter("a < b")
    cells = saved(joined_apart(cells, shared.select("key", "n_key"), ["key"], "n_key").drop("n_key"), "shared-passage-cells")
    repeated, left = _settled(cells)
    slices = texts.join(_ranges(left, "row"), "row").mapInArrow(partial(_slices, length=length), "row long, earliest long, at int, words binary")
    slices = saved(slices, "passage-slices")
    pieces = saved(slices.mapInArrow(partial(_pieces, length=length), _CELLS), "passage-pieces")
    repeated_pieces, left = _settled(pieces)
    windows = slices.join(_ranges(left, "row", "at"), ["row", "at"]).mapInArrow(partial(_windows, length=length), _CELLS)
    repeated_single, _ = _settled(saved(windows, "passage-windows"))
    return repeated.union(repeated_pieces).union(repeated_single)


def _without(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in strings.blocks(batch):
            raw, bounds = strings.text_bytes(part.column("text"))
            first, _ = strings.word_spans(raw, bounds)
            edge = np.searchsorted(first, bounds)
            removed, kept = np.zeros(part.num_rows, np.int64), part.column("text").to_pylist()
            for k, ranges in enumerate(part.column("open")):
                if ranges.is_valid:
                    lo, n = (ranges.values.field(x).to_numpy().astype(np.int64) for x in ("lo", "n"))
                    start, end = covered(lo, n, length)
                    removed[k] = (end - start).sum()
                    at = np.append(first[edge[k] : edge[k + 1]], bounds[k + 1])
                    cuts = [bounds[k], *np.stack([at[start], at[end]], 1).ravel(), bounds[k + 1]]
                    kept[k] = b"".join(raw[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2])).decode()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), pa.array(kept, pa.string()), pa.array(np.diff(edge)), pa.array(removed)], names=["doc", "kept", "n_words", "n_removed"]
            )


def remove_repeated_passages(docs: DataFrame, length: int = WORDS) -> DataFrame:
    """Take out every word covered by a ``length``-word window that a smaller doc_id also has.

    Returns doc (a struct of the row's columns but text), kept (the text left, with its
    own white space), n_words and n_removed, a row for each row of ``docs``. Windows are
    judged on the input. Null text stays null and has no words; shorter texts stay whole;
    rows without doc_id come after all others; rows that share a doc_id take nothing from
    each other.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    keyed = docs.select(rest.alias("doc"), "text", row_key().alias("row"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("earliest"))
    ranges = _ranges(repeated_windows(keyed.select("row", "earliest", "text"), length), "row")
    joined = keyed.join(ranges, "row", "left").select("doc", "text", "open")
    return joined.mapInArrow(partial(_without, length=length), with_columns_of(joined, "doc", "kept string, n_words long, n_removed long"))


def repeated_passages_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document what removing passages of earlier documents leaves, as a hash of its words."""
    found = remove_repeated_passages(documents(spark, data_dir).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("kept", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc.doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
