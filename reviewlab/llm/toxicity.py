"""Score texts for toxicity by how much better a toxic dictionary compresses them.

Two zstandard dictionaries are made, one trained on ordinary texts and one of the windows of
toxic texts that recur there far more often than in ordinary texts. A window is a word, or
32 bytes of a longer one. If the toxic dictionary holds it whole, it gains by as many bytes
as that dictionary compresses it shorter than the ordinary one. Thresholds on the gains are weighed by a logistic model that is
fitted on other labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm import strings
from reviewlab.llm.tables import documents

#: Most labelled texts of each kind that the model is fitted on, and their greatest length.
SAMPLE = {1: 3000, 0: 6000}
SAMPLE_CHARS = 50_000
WINDOW = 32
#: Toxic texts that must share a window before the dictionary learns it.
RECURS = 3
#: How many times as often toxic texts must hold it as ordinary ones.
TIMES = 10
ORDINARY_BYTES = 16384
THRESHOLDS = (2, 4, 8)
#: Most compressed bytes of a window that is a single match.
WHOLE = 16
REMEMBERED = 500_000


def _wide(raw: bytes) -> bytes:
    """Two bytes for each: a match then saves enough to show in a window of one short word."""
    return raw.decode("latin-1").encode("utf-16-le")


def _windows(text: str) -> list[bytes]:
    words = text.lower().encode().split()
    return [b" " + word[k : k + WINDOW] + b" " for word in words for k in range(0, len(word), WINDOW)]


def _telling(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Windows that toxic texts hold much more often than ordinary ones, the most telling last.

    Among so many windows some recur by chance. One is taken if its number of toxic texts is
    less likely than one in as many as there are windows (Chernoff's bound).
    """
    found, usual = (Counter(w for text in texts for w in set(_windows(text))) for texts in (toxic, ordinary))
    evidence = {}
    for window, count in found.items():
        expected = (usual[window] + 1) * len(toxic) / max(1, len(ordinary))
        if count >= RECURS and count >= TIMES * expected:
            evidence[window] = count * np.log(count / expected) - count + expected
    return sorted((w for w, x in evidence.items() if x > np.log(len(found))), key=lambda w: (evidence[w], w))


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    try:
        return _wide(zstandard.train_dictionary(size, samples).as_bytes())
    except zstandard.ZstdError:  # too few or too short samples to choose from
        return _wide(b"".join(samples)[-size:])


@dataclass
class Model:
    """Both dictionaries and the weights of the thresholds' counts."""

    toxic: bytes
    ordinary: bytes
    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        scaled = np.column_stack([(features - self.middle) / self.spread, np.ones(len(features))])
        return 1 / (1 + np.exp(-np.clip(scaled @ self.weights, -50, 50)))


class Gains:
    """Measures texts with two dictionaries and remembers the windows it has seen."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.known: dict[bytes, int] = {}
        self.toxic, self.ordinary = self._compressor(toxic), self._compressor(ordinary)

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        """Looks through all places that start alike, so that of words with one stem the right one is found."""
        options = zstandard.ZstdCompressionParameters.from_level(3, min_match=6, strategy=zstandard.STRATEGY_LAZY, search_log=10, chain_log=16, write_content_size=False, write_checksum=False, write_dict_id=False)
        return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=options)

    def features(self, text: str) -> np.ndarray:
        """Per threshold how many windows gain that much and their share; the best gain; the length."""
        windows = _windows(text)
        if len(self.known) > REMEMBERED:
            self.known = {}
        for window in set(windows).difference(self.known):
            wide = _wide(window)
            size = len(self.toxic.compress(wide))
            self.known[window] = len(self.ordinary.compress(wide)) - size if size <= WHOLE else 0
        gains = np.array([0, *map(self.known.__getitem__, windows)])
        counts = np.array([(gains >= least).sum() for least in THRESHOLDS])
        return np.array([*np.log1p(counts), *(100 * counts / len(gains)), gains.max() / 10, np.log(len(gains))])


def fit(toxic: list[str], ordinary: list[str], toxic_share: float) -> Model:
    """Train the dictionaries on two thirds of the texts and the thresholds on the rest."""
    a, b = (sorted(set(texts)) for texts in (toxic, ordinary))
    order = np.random.default_rng(3)
    for texts in (a, b):
        order.shuffle(texts)
    lowered = [text.lower().encode() for text in b[: len(b) * 2 // 3]]
    plain = _dictionary(ORDINARY_BYTES, [raw[k : k + 256] for raw in lowered for k in range(0, len(raw), 256)])
    focused = _wide(b"".join(_telling(a[: len(a) * 2 // 3], b[: len(b) * 2 // 3])))
    gains = Gains(focused, plain)
    rest = [(text, label) for texts, label in ((a, 1), (b, 0)) for text in texts[len(texts) * 2 // 3 :]]
    features = np.array([gains.features(text) for text, _ in rest] or [gains.features("")])
    labels = np.array([label for _, label in rest] or [0])
    shares = np.where(labels == 1, toxic_share / max(1, labels.sum()), (1 - toxic_share) / max(1, (1 - labels).sum())) * len(labels)
    middle, deviation = features.mean(0), features.std(0) + 1e-9
    model = Model(focused, plain, middle, deviation, np.zeros(features.shape[1] + 1))
    scaled = np.column_stack([(features - middle) / deviation, np.ones(len(features))])
    for _ in range(50):
        guess = model.score(features)
        slope = scaled.T @ (shares * (guess - labels)) + model.weights
        bend = (scaled.T * (shares * guess * (1 - guess))) @ scaled + np.eye(scaled.shape[1])
        model.weights = model.weights - np.linalg.solve(bend, slope)
    return model


def _scored(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    gains = Gains(model.toxic, model.ordinary)
    for batch in batches:
        for part in strings.blocks(batch):
            features = np.array([gains.features(text or "") for text in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(features))], names=["doc_id", "score"])


def held_out() -> Column:
    """Whether a document belongs to the fifth whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the model on a bounded sample of the labelled documents that aren't held out.

    ``labels`` has doc_id and toxic (0, 1 or null). At most ``SAMPLE`` texts of each label are
    brought to the driver, picked by a hash of doc_id; texts beyond ``SAMPLE_CHARS`` are
    left out of the sample. Without labels of both kinds all texts get one score.
    """
    usable = labels.filter(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    counts = dict(usable.groupBy("toxic").count().collect())
    picks = [usable.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label, most in SAMPLE.items()]
    texts = docs.filter(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text").join(F.broadcast(picks[0].union(picks[1])), "doc_id")
    rows = texts.select("text", "toxic").collect()
    toxic, ordinary = ([r.text for r in rows if r.toxic == label] for label in (1, 0))
    return fit(toxic, ordinary, counts.get(1, 0) / max(1, sum(counts.values())))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text from 0 to 1; returns doc_id and score. Null text counts as empty."""
    return docs.select("doc_id", "text").mapInArrow(partial(_scored, model=model), "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents by a model that learned from four fifths of the labels."""
    docs = documents(spark, data_dir)
    scored = score_toxicity(docs, learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
