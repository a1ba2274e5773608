"""Keep documents whose characters and common words are spread as in their language.

A reference for each language is counted over all documents. A document goes when its own
histogram lies too far from it, measured by Jensen-Shannon distance, or when simple rules
for length and repetition fail. A short text's few common words lie far from the reference by
chance alone, so their distance is judged against that of texts of like length and language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.llm import strings
from reviewlab.llm.tables import documents, saved, with_columns_of

MIN_WORDS = 50
MAX_REPEATED = 0.5
#: Largest Jensen-Shannon distance (0 to 1) to the language's characters.
MAX_CHARACTER_DISTANCE = 0.3
#: Most that the squared distance to the language's common words may exceed the usual one. Squared
#: distances add up: one part comes from the text's length, the rest from how it is written.
MAX_WORD_EXCESS = 0.04
#: Documents that a length needs for a usual distance of its own; with fewer, that of shorter texts holds.
ENOUGH = 20
LENGTHS = 64

#: Common words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it as was with be by on not he this are or his from at which but have an had they "
    "de la le et les des en un du une que est pour qui dans par au pas sur ne se ce il sont avec plus "
    "der die und den von zu das mit sich auf für ist im dem nicht ein eine als auch es "
    "el y los del las por con no su para al lo como más o pero sus si ya"
).split()
SYMBOLS = "#*$%&|<>"

_LETTERS = np.full(256, 7, np.int64)  # UTF-8 bytes after a character's first
_LETTERS[0xC0:] = 6
_LETTERS[:128] = 4
for _kind, _chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\v\f\r")):
    _LETTERS[[ord(c) for c in _chars]] = _kind
_LETTERS[[ord(c) for c in SYMBOLS]] = 5
_KINDS = 7
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_COMMON = strings.word_names(pa.array([" ".join(dict.fromkeys(COMMON_WORDS))]))[0]
_COMMON_ORDER = np.sort(_COMMON)


class Texts:
    """The words, characters and histograms of a block of texts."""

    def __init__(self, column: pa.Array):
        self.raw, self.bounds = strings.text_bytes(column)
        self.count = len(self.bounds) - 1
        self.first, self.end = strings.word_spans(self.raw, self.bounds)
        self.edge = np.searchsorted(self.first, self.bounds)
        self.n_words = np.diff(self.edge)
        self.of_byte = np.repeat(np.arange(self.count), np.diff(self.bounds))
        self.of_word = np.repeat(np.arange(self.count), self.n_words)
        kinds = np.bincount(self.of_byte * 8 + _LETTERS[self.raw], minlength=self.count * 8)
        self.characters = kinds.reshape(-1, 8)[:, :_KINDS]

    def common_words(self) -> np.ndarray:
        """How often each common word stands in each text, and last all other words."""
        names = strings.string_names(_LOWER[self.raw], self.first, self.end)
        place = np.searchsorted(_COMMON_ORDER, names)
        place[_COMMON_ORDER[np.minimum(place, len(_COMMON) - 1)] != names] = len(_COMMON)
        width = len(_COMMON) + 1
        return np.bincount(self.of_word * width + place, minlength=self.count * width).reshape(-1, width)

    def repeated_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        breaks = np.flatnonzero(self.raw == 10)
        starts = np.unique(np.concatenate([self.bounds[:-1][np.diff(self.bounds) > 0], breaks + 1]))
        starts = starts[starts < len(self.raw)]
        ends = np.minimum(np.append(starts[1:], len(self.raw)), np.append(breaks, len(self.raw))[np.searchsorted(breaks, starts)])
        worded = np.searchsorted(self.first, ends) > np.searchsorted(self.first, starts)
        starts, ends = starts[worded], ends[worded]
        return self._repeats(strings.string_names(self.raw, starts, ends), self.of_byte[starts])[1]

    def repeated_words(self) -> np.ndarray:
        """Words in three-word windows that their text holds more than once."""
        windows = strings.lengthened(strings.string_names(self.raw, self.first, self.end), 1, 3)
        at = np.flatnonzero(self.of_word[2:] == self.of_word[:-2])
        again = at[self._repeats(windows[at], self.of_word[at])[0]]
        hit = np.zeros(len(self.first), bool)
        for k in range(3):
            hit[again + k] = True
        return np.bincount(self.of_word[hit], minlength=self.count)

    def _repeats(self, names: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which items their text holds more than once, and per text how many repeat an earlier one."""
        _, place, count = np.unique(strings.paired(names, of.astype(np.uint64)), return_inverse=True, return_counts=True)
        again = np.bincount(of, minlength=self.count) - np.bincount(of, weights=1 / count[place], minlength=self.count).round().astype(np.int64)
        return count[place] > 1, again


def _profile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed histograms of each language in a partition."""
    sums: dict[str | None, np.ndarray] = {}
    for batch in batches:
        for part in strings.blocks(batch):
            texts = Texts(part.column("text"))
            both = np.concatenate([texts.characters, texts.common_words()], 1)
            langs = np.array(part.column("lang").to_pylist(), object)
            for lang in set(langs.tolist()):
                sums[lang] = sums.get(lang, 0) + both[langs == lang].sum(0)
    for lang, counts in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), pa.array(np.arange(len(counts), dtype=np.int32)), pa.array(counts)], names=["lang", "place", "n"])


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) between each row's shares and its reference's."""
    p, q = (x / np.maximum(x.sum(1, keepdims=True), 1) for x in (counts, reference))
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        return (a * np.log2(np.where(a > 0, a, 1) / np.where(middle > 0, middle, 1))).sum(1)

    return np.sqrt(np.maximum(0, (divergence(p) + divergence(q)) / 2))


class Measures:
    """Distances of a block of texts to their languages, and which texts the simple rules reject."""

    def __init__(self, part: pa.RecordBatch):
        self.texts = texts = Texts(part.column("text"))
        reference = np.array([x or [0] * (_KINDS + len(_COMMON) + 1) for x in part.column("reference").to_pylist()])
        self.characters = distance(texts.characters, reference[:, :_KINDS])
        self.common = distance(texts.common_words(), reference[:, _KINDS:])
        self.repeated = texts.repeated_words()
        self.failed = (texts.n_words < MIN_WORDS) | (self.repeated > MAX_REPEATED * texts.n_words)
        self.passed = ~self.failed & (self.characters <= MAX_CHARACTER_DISTANCE)
        #: Texts of one length differ by less than half in their number of words.
        self.length = (2 * np.log2(np.maximum(texts.n_words, 1))).astype(np.int32)


def _distance_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many otherwise good texts of each language and length have which word distance, in thousandths."""
    sums: Counter[tuple[str | None, int, int]] = Counter()
    for batch in batches:
        for part in strings.blocks(batch):
            found = Measures(part)
            langs = part.column("lang").filter(pa.array(found.passed)).to_pylist()
            sums.update(zip(langs, found.length[found.passed].tolist(), np.rint(1000 * found.common[found.passed]).astype(int).tolist()))
    if sums:
        langs, lengths, distances = zip(*sums)
        columns = [pa.array(langs, pa.string()), pa.array(lengths, pa.int32()), pa.array(distances, pa.int32()), pa.array(list(sums.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "length", "distance", "n"])


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in strings.blocks(batch):
            found = Measures(part)
            texts, characters, common, repeated, failed = found.texts, found.characters, found.common, found.repeated, found.failed
            usual = np.array([x or [None] * LENGTHS for x in part.column("usual").to_pylist()], float).reshape(-1, LENGTHS)
            kept = found.passed & (common**2 - usual[np.arange(texts.count), found.length] ** 2 <= MAX_WORD_EXCESS)
            word_chars = texts.characters.sum(1) - texts.characters[:, 3]
            columns = {
                "doc": part.column("doc"), "n_words": texts.n_words, "word_chars": word_chars, "n_symbols": texts.characters[:, 5], "n_dup_lines": texts.repeated_lines(),
                "n_repeat_words": repeated, "character_distance": characters, "word_distance": common, "base_failed": failed, "kept": kept,
            }
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(np.ascontiguousarray(x)) for x in columns.values()], names=list(columns))


def _usual_distances(measured: DataFrame) -> DataFrame:
    """The median word distance of each length, as an array for each language (``known``)."""
    median = measured.groupBy("lang", "length").agg(F.percentile("distance", 0.5, F.col("n")).alias("median"), F.sum("n").alias("n"))
    shorter = Window.partitionBy("lang").orderBy("length")
    usual = F.coalesce(F.last(F.when(F.col("n") >= ENOUGH, F.col("median")), ignorenulls=True).over(shorter), F.col("median")) / 1000
    found = median.select("lang", "length", usual.alias("usual")).groupBy(F.col("lang").alias("known")).agg(F.map_from_entries(F.collect_list(F.struct("length", "usual"))).alias("usual"))
    return found.select("known", F.transform(F.sequence(F.lit(0), F.lit(LENGTHS - 1)), lambda k: F.col("usual")[k]).alias("usual"))


def judged_documents(docs: DataFrame) -> DataFrame:
    """Measure every document and decide whether it is kept.

    Returns ``doc`` (the whole row), n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, the two distances, base_failed (fewer than 50 words, or more than half
    of them in repeated three-word windows) and kept. Null text has no words and fails; a
    null language is a language of its own. The references hold a row per language. Rows that
    repeat count each time and stay; an empty table gives no rows.
    """
    counts = docs.select("text", "lang").mapInArrow(_profile_rows, "lang string, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))
    profile = F.transform(F.array_sort(F.collect_list(F.struct("place", "n"))), lambda x: x["n"]).alias("reference")
    references = saved(counts.groupBy(F.col("lang").alias("of")).agg(profile), "language-references")
    same = F.col("lang").eqNullSafe(F.col("of"))
    measured = docs.select("text", "lang").join(references, same, "left").mapInArrow(_distance_rows, "lang string, length int, distance int, n long")
    measured = measured.groupBy("lang", "length", "distance").agg(F.sum("n").alias("n"))
    references = saved(references.join(_usual_distances(measured), F.col("of").eqNullSafe(F.col("known")), "left").drop("known"), "language-distances")
    whole = docs.select(F.struct("*").alias("doc"), "text", "lang").join(references, same, "left").drop("of", "lang")
    longs = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    measures = f"{longs}, character_distance double, word_distance double, base_failed boolean, kept boolean"
    return whole.mapInArrow(_judged, with_columns_of(whole, "doc", measures))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    return judged_documents(docs).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance")
