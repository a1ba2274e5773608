"""Three-class sentiment classifier on sparse TF-IDF vectors.

Multinomial naive Bayes over TF-IDF weights, written as joins and
aggregations so that fitting and scoring run on any number of executors:

* fit: per (label, term) sums of train weights -- at most
  labels x vocabulary rows, broadcast to the scoring side up to a checked size;
* score: for a row with weights w_t,
  score(c) = log prior(c) + sum_t w_t * log theta(c, t),
  theta(c, t) = (s(c, t) + alpha) / (S(c) + alpha * V).
  Terms a class never saw contribute w_t * log(alpha / (S(c) + alpha * V)), so
  only the row's terms that the class did see need a join; no row is ever
  paired with every label by a cross join.

Class priors are uniform by default, which evens out recall across
unbalanced classes (most reviews are positive).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.functions import labels
from reviewlab.operators.copies import copies
from reviewlab.operators.tfidf import BROADCAST_TERMS, map_batches
from reviewlab.sources.files import cut_lineage

ALPHA = 1.0


@dataclass
class NaiveBayes:
    """A fitted classifier: ``ratios`` (sentiment, term_index, r), and per label its train rows, prior and log_denominator."""

    ratios: DataFrame
    classes: dict[str, dict]
    alpha: float
    n_terms: int


def fit_naive_bayes(vectors: DataFrame, alpha: float = ALPHA, uniform_prior: bool = True) -> NaiveBayes:
    """Fit on the train copies of labelled reviews.

    ``vectors`` has sentiment, n_train, term_index and weight, one row per review; reviews
    without train copies or label have no part.
    """
    labelled = vectors.where(F.col("sentiment").isin(*labels.SENTIMENT_LABELS) & (F.col("n_train") > 0))
    entries = labelled.select("sentiment", "n_train", F.explode(F.arrays_zip("term_index", "weight")).alias("_e"))
    sums = entries.groupBy("sentiment", F.col("_e.term_index").alias("term_index")).agg(
        F.sum(F.col("_e.weight") * F.col("n_train")).alias("s")
    )
    sums = cut_lineage(sums)
    stats = {r["sentiment"]: r["S"] for r in sums.groupBy("sentiment").agg(F.sum("s").alias("S")).collect()}
    last = sums.agg(F.max("term_index")).collect()[0][0]
    n_terms = 1 if last is None else last + 1
    class_rows = {
        r["sentiment"]: r["n"]
        for r in labelled.groupBy("sentiment").agg(F.sum("n_train").alias("n")).collect()
    }
    total_rows = sum(class_rows.values())
    classes = {}
    for lab in labels.SENTIMENT_LABELS:
        n_c = class_rows.get(lab, 0)
        prior = float("-inf") if n_c == 0 else 0.0 if uniform_prior else math.log(n_c / total_rows)
        classes[lab] = {"n_rows": n_c, "prior": prior, "log_denominator": math.log((stats.get(lab) or 0.0) + alpha * n_terms)}
    ratios = sums.select(
        "sentiment", "term_index", (F.log(F.col("s") + F.lit(alpha)) - F.lit(math.log(alpha))).alias("r")
    )
    return NaiveBayes(ratios, classes, alpha, n_terms)


def predict(rows: DataFrame, model: NaiveBayes, key: str = "review_id") -> DataFrame:
    """``rows`` (``key``, term_index, weight and more, one per key) with their ``predicted`` label.

    Scores are rounded, so that equal vectors get equal labels however their sums were split up.
    """
    if model.n_terms <= BROADCAST_TERMS:
        return _predict_batches(rows, model)
    ratios = model.ratios
    keyed = rows.withColumn("_w", F.aggregate("weight", F.lit(0.0), lambda a, x: a + x))
    entries = keyed.select(key, F.explode(F.arrays_zip("term_index", "weight")).alias("_e"))
    contrib = entries.join(ratios, F.col("_e.term_index") == ratios["term_index"]).select(
        key, "sentiment", (F.col("_e.weight") * F.col("r")).alias("_x")
    )
    per_row = contrib.groupBy(key).agg(
        *[F.sum(F.when(F.col("sentiment") == lab, F.col("_x"))).alias(f"_m_{lab}") for lab in labels.SENTIMENT_LABELS]
    )
    scored = keyed.join(per_row, key, "left")
    scores = []
    for lab in labels.SENTIMENT_LABELS:
        c = model.classes[lab]
        base = F.lit(c["prior"]) + F.col("_w") * F.lit(math.log(model.alpha) - c["log_denominator"])
        score = base + F.coalesce(F.col(f"_m_{lab}"), F.lit(0.0))
        # round() fails on infinite numbers, which a label without train rows has.
        score = F.round(score, 9) if c["n_rows"] else F.lit(float("-inf"))
        scores.append(F.struct(score.alias("score"), F.lit(lab).alias("label")))
    # Highest score wins; ties go to the label that sorts last, deterministically.
    best = F.array_max(F.array(*scores))["label"]
    return scored.withColumn("predicted", best).drop("_w", *[f"_m_{lab}" for lab in labels.SENTIMENT_LABELS])


def _predict_batches(rows: DataFrame, model: NaiveBayes) -> DataFrame:
    """``predict`` within batches of rows; every task holds the model."""
    # Of equal scores argmax takes the first, which is the label that sorts last.
    names = sorted(labels.SENTIMENT_LABELS, reverse=True)
    ratios = np.zeros((len(names), model.n_terms))
    fitted = model.ratios.where(F.col("sentiment").isin(names)).toArrow()
    ratios[[names.index(name) for name in fitted["sentiment"].to_pylist()], fitted["term_index"].to_numpy()] = fitted["r"].to_numpy()
    classes, n_terms, least = [model.classes[name] for name in names], model.n_terms, math.log(model.alpha)

    def best(batch: pa.RecordBatch) -> tuple:
        terms, weights = batch.column("term_index"), batch.column("weight").flatten().to_numpy()
        row = np.repeat(np.arange(len(batch)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
        term = terms.flatten().to_numpy()
        # A term beyond the last one that the classifier was fitted on has no ratio.
        known = term < n_terms
        total = np.bincount(row, weights, len(batch))
        scores = np.full((len(names), len(batch)), -np.inf)
        for i, c in enumerate(classes):
            if c["n_rows"]:
                seen = np.bincount(row[known], weights[known] * ratios[i, term[known]], len(batch))
                scores[i] = np.round(c["prior"] + total * (least - c["log_denominator"]) + seen, 9)
        return (pa.array(names).take(pa.array(scores.argmax(axis=0))),)

    return map_batches(rows, rows.columns, "predicted string", best)


def predict_sentiment(vectors: DataFrame, uniform_prior: bool = True) -> DataFrame:
    """Fit on the train copies of labelled reviews; predict every test copy."""
    model = fit_naive_bayes(vectors, uniform_prior=uniform_prior)
    # Copied first: a filter on the number of copies does not reach through a prediction, which would then run twice.
    tested = copies(vectors.where(F.col("n_test") > 0), F.col("n_test"), "review_id")
    return predict(tested, model).select("review_id", "sentiment", "predicted")


def mean_recall(vectors: DataFrame, model: NaiveBayes) -> tuple[int, float]:
    """Labelled test rows, copies included, and the mean recall over the classes that have any."""
    tested = predict(vectors.where((F.col("n_test") > 0) & F.col("sentiment").isNotNull()), model)
    hits = F.sum(F.when(F.col("predicted") == F.col("sentiment"), F.col("n_test")).otherwise(0))
    rows = tested.groupBy("sentiment").agg(F.sum("n_test").alias("n"), hits.alias("hits")).collect()
    return sum(r.n for r in rows), sum(r.hits / r.n for r in rows) / len(rows) if rows else 0.0


def evaluation(predictions: DataFrame) -> DataFrame:
    """Confusion counts, precision, recall and F1 of each class, over rows with a true label.

    A class without rows has zero counts; a measure whose divisor is zero is null.
    """
    names = labels.SENTIMENT_LABELS
    pairs = predictions.where(F.col("sentiment").isNotNull()).groupBy("sentiment", "predicted").count()
    count = {(a, p): F.coalesce(F.sum(F.when((F.col("sentiment") == a) & (F.col("predicted") == p), F.col("count"))), F.lit(0)) for a in names for p in names}
    rows = [
        F.struct(
            F.lit(name).alias("sentiment"),
            sum(count[name, p] for p in names).alias("n_actual"),
            *[count[name, p].alias(f"predicted_{p.lower()}") for p in names],
            sum(count[a, name] for a in names).alias("n_predicted"),
            count[name, name].alias("hits"),
        )
        for name in names
    ]
    table = pairs.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))

    def share(hits: Column, of: Column) -> Column:
        return hits / F.nullif(of, F.lit(0))

    return table.select(
        "*",
        share(F.col("hits"), F.col("n_predicted")).alias("precision"),
        share(F.col("hits"), F.col("n_actual")).alias("recall"),
        share(2 * F.col("hits"), F.col("n_actual") + F.col("n_predicted")).alias("f1"),
    ).drop("hits")
