"""Language identification with a string kernel.

Two pieces of text are alike by the share of byte strings, one to four bytes long, that both
hold. A few hundred pieces of known language serve as landmarks (the Nyström method): a
piece is described by its likeness to each of them, and kernel ridge regression of one
language against the rest turns these numbers into scores. Texts of any length are read
whole, in pieces of about 2,000 bytes whose scores are averaged by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.llm import strings
from reviewlab.llm.tables import documents

#: Most texts per language, and in all, that the classifier is fitted on; each gives one piece.
TEXTS_PER_LANGUAGE = 500
TEXTS = 8_000
LANDMARKS = 256
PIECE_BYTES = 2_000
LONGEST = 4
#: Byte strings are told apart by this many bits of a hash.
BITS = 13
RIDGE = 1.0
#: Pieces that one matrix product scores.
AT_ONCE = 512
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _split(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into pieces of nearly equal length: where each piece starts (and the last ends), and its text."""
    sizes = np.diff(bounds)
    count = np.maximum(1, np.rint(sizes / PIECE_BYTES).astype(np.int64))
    of = np.repeat(np.arange(len(sizes)), count)
    place = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    return np.append(bounds[of] + place * sizes[of] // count[of], bounds[-1]), of


def _presence(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which byte strings each piece holds, a row per piece of length 1; an empty piece has none."""
    held = np.zeros((len(starts) - 1, 1 << BITS), np.float32)
    of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    letters = _LOWER[raw[starts[0] : starts[-1]]]
    codes = letters
    for size in range(1, LONGEST + 1):
        if size > 1:
            codes = codes[:-1] * np.uint64(256) + letters[size - 1 :]
        inside = of[: len(codes)] == of[size - 1 :]
        slots = ((codes | np.uint64(size << 32)) * _SPREAD) >> np.uint64(64 - BITS)
        held[of[: len(codes)][inside], slots[inside].astype(np.int64)] = 1
    held /= np.sqrt(np.maximum(held.sum(1, keepdims=True), 1))
    return held


@dataclass
class Languages:
    """A fitted classifier: the landmarks' byte strings, and what likeness to each says for every language."""

    names: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """A row per text with a score per language, about 1 for the text's own and -1 for others."""
        raw, bounds = strings.text_bytes(column)
        starts, of = _split(bounds)
        found = np.concatenate([
            _presence(raw, starts[at : at + AT_ONCE + 1]) @ self.landmarks.T @ self.weights for at in range(0, len(of), AT_ONCE)
        ])
        share = np.diff(starts) / np.maximum(np.diff(bounds), 1)[of]
        total = np.zeros((len(column), len(self.names)))
        np.add.at(total, of, found * share[:, None])
        return total


def fit_languages(labelled: DataFrame) -> Languages:
    """Fit the classifier on ``labelled`` (text, lang).

    Of every language it takes up to 500 texts, 8,000 in all, chosen by a hash of the text, and from
    each a piece of up to 2,000 characters at a place that the hash picks. Rows without text
    or language are left out, and texts that repeat count once. Without any row the classifier knows no language.
    """
    known = labelled.filter("text is not null and lang is not null").select("lang", F.xxhash64("text").alias("order"), "text")
    # Every task reports one hash per language and slot; texts are read only for the few that win.
    slots = known.groupBy("lang", F.pmod("order", F.lit(TEXTS_PER_LANGUAGE)).alias("slot")).agg(F.min("order").alias("order"))
    chosen = slots.orderBy("slot", "lang").limit(TEXTS)
    at = F.pmod("order", F.greatest(F.length("text") - PIECE_BYTES + 1, F.lit(1))) + 1
    piece = F.substring("text", at.cast("int"), F.lit(PIECE_BYTES))
    rows = known.join(F.broadcast(chosen), ["lang", "order"]).groupBy("slot", "lang").agg(F.min(piece).alias("text")).orderBy("slot", "lang").collect()
    names = sorted({r.lang for r in rows})
    if not rows:
        return Languages(names, np.zeros((0, 1 << BITS), np.float32), np.zeros((0, 0), np.float32))
    raw, bounds = strings.text_bytes(pa.array([r.text for r in rows]))
    held = _presence(raw, bounds)
    # Languages take turns in the sample, so each has its share of the landmarks.
    landmarks = held[:LANDMARKS]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    sound = values > 1e-6 * values.max()
    if not sound.any():
        return Languages(names, landmarks, np.zeros((len(landmarks), len(names)), np.float32))
    basis = vectors[:, sound] / np.sqrt(values[sound])
    features = held @ landmarks.T @ basis
    target = np.where(np.array([r.lang for r in rows])[:, None] == np.array(names), 1.0, -1.0)
    fitted = np.linalg.solve(features.T @ features + RIDGE * np.eye(features.shape[1]), features.T @ target)
    return Languages(names, landmarks, (basis @ fitted).astype(np.float32))


def _identified(batches: Iterator[pa.RecordBatch], languages: Languages) -> Iterator[pa.RecordBatch]:
    names = np.array([*languages.names, UNKNOWN], object)
    for batch in batches:
        for part in strings.blocks(batch):
            best, score = np.full(part.num_rows, len(names) - 1), np.zeros(part.num_rows)
            if languages.names:
                scores = languages.scores(part.column("text"))
                worded = part.column("worded").to_numpy(zero_copy_only=False)
                best = np.where(worded, scores.argmax(1), best)
                score = np.where(worded, np.clip((scores.max(1) + 1) / 2, 0, 1), 0)
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(names[best], pa.string()), pa.array(score)], names=["doc", "lang_pred", "score"])


def with_language(docs: DataFrame, languages: Languages) -> DataFrame:
    """Each row's ``doc`` (the whole row), ``lang_pred`` and ``score`` from 0 to 1; only ``text`` is looked at.

    Texts that are null or have no letter are ``und`` with score 0. A text as likely in two
    languages gets the one whose name comes first. Repeated rows stay, each with the same result.
    """
    worded = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    whole = docs.select(F.struct("*").alias("doc"), "text", worded.alias("worded"))
    schema = T.StructType([whole.schema["doc"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return whole.mapInArrow(partial(_identified, languages=languages), schema)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, data_dir)
    languages = fit_languages(docs.filter(~_held_out()).select("text", "lang"))
    found = with_language(docs.select("doc_id", "text"), languages)
    return found.select("doc.doc_id", "lang_pred", "score").select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
