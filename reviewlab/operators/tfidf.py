"""Unigram + bigram TF-IDF fitted on train rows only.

Terms: the tokens of cleaned text with at least two letters (one-letter
tokens are dropped *before* pairing), plus each pair of consecutive kept
words joined by one space. Vocabulary: terms in at least ``min_df`` train
rows, then the ``max_features`` with the highest total count (ties by term),
numbered 0.. in term order. idf = ln((1 + N) / (1 + df)) + 1 with N the train
rows. Weight = (1 + ln tf) * idf, divided by the row's L2 norm over its
vocabulary terms; terms outside the vocabulary are ignored.

Plan shape. Each row of text carries how many train and test rows it stands for: the
copies of a review may be reduced to one row, which shuffles text, or stay as they are,
which does not. From there a row's terms are counted,
looked up in the vocabulary (sent to every task up to a checked size) and
weighed inside the batch of rows that holds its text. No table of all term
occurrences is grouped by review, so memory and spill don't grow with a task's
input. Fitting the vocabulary shuffles term statistics by term after map-side
partial aggregation, so even a term found in every review is pre-summed in each task.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.operators.copies import copies as copies_of


#: Largest vocabulary that is broadcast; a million terms take about 50 MB.
BROADCAST_TERMS = 1_000_000


class EmptyVocabularyError(ValueError):
    """No term survives pruning, so there is nothing to weight."""


@dataclass(frozen=True)
class TfidfParams:
    """TF-IDF settings; the defaults are the pipeline's."""

    min_df: int = 5
    max_features: int = 20_000
    ngram_min: int = 1
    ngram_max: int = 2
    sublinear_tf: bool = True

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)


def words(clean: Column | str) -> Column:
    """Words of cleaned text: its space-separated tokens of at least two letters, in order.

    Cleaned text holds only a-z and single inner spaces, so a split on the
    space character (a plain string split, no regex) gives its tokens.
    """
    clean = F.col(clean) if isinstance(clean, str) else clean
    return F.filter(F.split(clean, " "), lambda w: F.length(w) >= 2)


def ngram_terms(word_list: Column | str, params: TfidfParams = TfidfParams()) -> Column:
    """Array of every n-gram occurrence of a word list: the words, then their pairs.

    Bigrams pair two slices of the list; ``greatest(size - 1, 0)`` keeps the
    slice length valid for lists of zero or one word. A term is a bigram
    exactly when it holds a space.
    """
    w = F.col(word_list) if isinstance(word_list, str) else word_list
    parts = []
    if params.ngram_min <= 1 <= params.ngram_max:
        parts.append(w)
    if params.ngram_min <= 2 <= params.ngram_max:
        n = F.greatest(F.size(w) - 1, F.lit(0))
        parts.append(
            F.zip_with(F.slice(w, 1, n), F.slice(w, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))
        )
    if not parts or params.ngram_max > 2:
        raise ValueError("only unigrams and bigrams are supported")
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def ngram_order(term: Column | str) -> Column:
    """1 for a unigram, 2 for a bigram (terms are letters joined by single spaces)."""
    term = F.col(term) if isinstance(term, str) else term
    return F.when(F.instr(term, " ") > 0, F.lit(2)).otherwise(F.lit(1))


def explode_terms(
    docs: DataFrame,
    text_col: str,
    keep: tuple[str, ...],
    params: TfidfParams = TfidfParams(),
    outer: bool = False,
) -> DataFrame:
    """One row per n-gram occurrence: ``keep`` columns and ``term``.

    With ``outer`` a text without terms keeps one row whose term is null.

    The word list is built in its own projection; Catalyst keeps that
    projection separate (the list is used four times and is not cheap), so
    each text is split once.
    """
    with_words = docs.select(*keep, words(text_col).alias("_w"))
    explode = F.explode_outer if outer else F.explode
    return with_words.select(*keep, explode(ngram_terms("_w", params)).alias("term"))


def batch_terms(texts: pa.Array, params: TfidfParams) -> tuple[np.ndarray, pa.Array]:
    """Every n-gram occurrence of a batch of cleaned texts: its text's place in the batch, and the term.

    The terms are those of ``ngram_terms`` over ``words``.
    """
    tokens = pc.split_pattern(pc.fill_null(texts, ""), " ")
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(tokens).to_numpy(zero_copy_only=False))
    kept = pc.greater_equal(pc.utf8_length(tokens.flatten()), 2)
    found, owner = tokens.flatten().filter(kept), owner[kept.to_numpy(zero_copy_only=False)]
    owners, terms = [], []
    if params.ngram_min <= 1 <= params.ngram_max:
        owners, terms = [owner], [found]
    if params.ngram_min <= 2 <= params.ngram_max:
        paired = owner[1:] == owner[:-1]
        left, right = found[: len(paired)].filter(pa.array(paired)), found[1:].filter(pa.array(paired))
        owners.append(owner[1:][paired])
        terms.append(pc.binary_join_element_wise(left, right, " "))
    if not terms or params.ngram_max > 2:
        raise ValueError("only unigrams and bigrams are supported")
    return np.concatenate(owners), pa.concat_arrays(terms)


def _tally(owner: np.ndarray, term: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each owner has each term (below ``size``), ordered by owner and term."""
    pairs, times = np.unique(owner * size + term, return_counts=True)
    return *np.divmod(pairs, max(size, 1)), times


def map_batches(rows: DataFrame, keep: Iterable[str], added: str, make: Callable[[pa.RecordBatch], tuple]) -> DataFrame:
    """The columns ``keep`` of ``rows`` with those that ``make`` adds for each batch of rows.

    ``make`` returns the added columns; when it returns one value more, that comes first and
    tells the place of the row that each result belongs to.
    """
    keep, types = list(keep), T.StructType.fromDDL(added)
    schema = T.StructType([*[rows.schema[c] for c in keep], *types.fields])
    names = schema.names

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = make(batch)
            own = batch.select(keep)
            if len(made) > len(names) - len(keep):
                own, made = own.take(pa.array(made[0])), made[1:]
            yield pa.RecordBatch.from_arrays([*own.columns, *made], names=names)

    return rows.mapInArrow(each, schema)


def term_counts(
    docs: DataFrame,
    key: str = "review_id",
    text_col: str = "clean_review",
    carry: tuple[str, ...] = (),
    params: TfidfParams = TfidfParams(),
) -> DataFrame:
    """(key, *carry, term, ngram, tf) for docs that hold one row per key.

    Each text is counted within its batch of rows, so nothing is grouped by key.
    """

    def count(batch: pa.RecordBatch) -> tuple:
        owner, terms = batch_terms(batch.column(text_col), params)
        coded = terms.dictionary_encode()
        row, place, tf = _tally(owner, coded.indices.to_numpy(), len(coded.dictionary))
        order = pc.add(pc.match_substring(coded.dictionary, " ").cast(pa.int32()), pa.scalar(1, pa.int32()))
        place = pa.array(place)
        return row, coded.dictionary.take(place), order.take(place), pa.array(tf.astype(np.int32))

    return map_batches(docs.select(key, *carry, text_col), (key, *carry), "term string, ngram int, tf int", count)


def fit_on_reviews(reviews: DataFrame, n_train: int, params: TfidfParams = TfidfParams()) -> DataFrame:
    """The vocabulary of ``fit_vocabulary``, from rows with a ``clean_review`` that stand for ``n_train`` train rows each.

    Terms are summed within each batch of rows, so that no count of a single row leaves it.
    """

    def count(batch: pa.RecordBatch) -> tuple:
        owner, terms = batch_terms(batch.column("clean_review"), params)
        coded = terms.dictionary_encode()
        row, place, tf = _tally(owner, coded.indices.to_numpy(), len(coded.dictionary))
        times = batch.column("n_train").to_numpy()[row]
        df, cf = (np.bincount(place, n, len(coded.dictionary)).astype(np.int64) for n in (times, times * tf))
        return coded.dictionary, pa.array(df), pa.array(cf)

    train = reviews.where(F.col("n_train") > 0).select("clean_review", "n_train")
    parts = map_batches(train, (), "term string, df long, cf long", count)
    return choose_terms(parts.groupBy("term").agg(F.sum("df").alias("df"), F.sum("cf").alias("cf")), n_train, params)


def distinct_reviews(rows: DataFrame, key: str = "review_id", text_col: str = "clean_review") -> DataFrame:
    """One row per key with its text (copies share a key and carry equal text)."""
    return rows.groupBy(key).agg(F.first(text_col).alias(text_col))


def ngram_counts(model_rows: DataFrame, params: TfidfParams = TfidfParams()) -> DataFrame:
    """(review_id, term, ngram, tf) of every review; copies count once."""
    return term_counts(distinct_reviews(model_rows), params=params)


def review_copies(split_rows: DataFrame, key: str = "review_id") -> DataFrame:
    """Per review: its label and how many of its rows are train and test."""
    return split_rows.groupBy(key).agg(
        F.first("sentiment").alias("sentiment"),
        F.count_if(F.col("split") == "train").cast("long").alias("n_train"),
        F.count_if(F.col("split") == "test").cast("long").alias("n_test"),
    )


def reviews_with_split(model_rows: DataFrame, split_rows: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per review: text, label and train/test copy counts.

    Both sides are aggregated by the key, so the join reuses their
    hash partitioning (no further exchange).
    """
    return distinct_reviews(model_rows, key).join(review_copies(split_rows, key), key)


def fit_vocabulary(train_terms: DataFrame, n_train: int, params: TfidfParams = TfidfParams()) -> DataFrame:
    """Vocabulary with df, cf and idf from per-review term counts.

    ``train_terms`` has (term, tf, n_train) where ``n_train`` is the number of
    train copies of the review (copies count each time). The top-k cut runs
    as TakeOrderedAndProject (k rows per task), and numbering sees only the
    k kept terms.
    """
    stats = train_terms.where(F.col("n_train") > 0).groupBy("term").agg(
        F.sum("n_train").cast("long").alias("df"),
        F.sum(F.col("tf") * F.col("n_train")).cast("long").alias("cf"),
    )
    return choose_terms(stats, n_train, params)


def choose_terms(stats: DataFrame, n_train: int, params: TfidfParams = TfidfParams()) -> DataFrame:
    """The vocabulary of terms whose ``df`` and ``cf`` over ``n_train`` rows are known."""
    kept = (
        stats.where(F.col("df") >= params.min_df)
        .orderBy(F.col("cf").desc(), F.col("term").asc())
        .limit(params.max_features)
    )
    idf = F.log((F.lit(1.0) + F.lit(float(n_train))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    numbered = kept.withColumn(
        "term_index", (F.row_number().over(Window.orderBy("term")) - 1).cast("int")
    )
    return numbered.select("term", "term_index", "df", "cf", idf.alias("idf"))


def known_terms(occurrences: DataFrame, vocabulary: DataFrame, params: TfidfParams, how: str = "inner") -> DataFrame:
    """Term occurrences joined with the vocabulary.

    A vocabulary of at most ``BROADCAST_TERMS`` terms is sent to every task; for a larger
    one Spark chooses the join.
    """
    small = params.max_features <= BROADCAST_TERMS
    return occurrences.join(F.broadcast(vocabulary) if small else vocabulary, "term", how)


def weigh(
    docs: DataFrame,
    vocabulary: DataFrame,
    key: str = "review_id",
    carry: tuple[str, ...] = (),
    params: TfidfParams = TfidfParams(),
) -> DataFrame:
    """Per key: sorted ``term_index`` and unit-length ``weight`` arrays of its ``clean_review``.

    ``docs`` holds one row per key. Keys without a vocabulary term are absent here;
    callers left-join to keep them as empty vectors. Terms are counted before
    they meet the vocabulary, which leaves fewer rows to look up. This form takes a
    vocabulary of any size; ``vectorized`` is the one for vocabularies that fit in a task.
    """
    exploded = explode_terms(docs, "clean_review", (key, *carry), params)
    counted = exploded.groupBy(key, *carry, "term").agg(F.count(F.lit(1)).alias("tf"))
    known = known_terms(counted, vocabulary.select("term", "term_index", "idf"), params)
    tf = F.col("tf").cast("double")
    scaled_tf = (F.lit(1.0) + F.log(tf)) if params.sublinear_tf else tf
    raw = known.select(key, *carry, "term_index", (scaled_tf * F.col("idf")).alias("_raw"))
    entries = F.array_sort(F.collect_list(F.struct("term_index", "_raw")))
    # The norm is aggregated next to the entries, so the lambda below divides
    # by a column instead of re-summing the array for every element.
    grouped = raw.groupBy(key, *carry).agg(
        entries.alias("_e"), F.sqrt(F.sum(F.col("_raw") * F.col("_raw"))).alias("_norm")
    )
    return grouped.select(
        key,
        *carry,
        F.transform("_e", lambda e: e["term_index"]).alias("term_index"),
        F.transform("_e", lambda e: e["_raw"] / F.col("_norm")).alias("weight"),
    )


def vectorized(docs: DataFrame, vocabulary: DataFrame, keep: tuple[str, ...], key: str = "review_id", params: TfidfParams = TfidfParams()) -> DataFrame:
    """The columns ``keep`` of each row of ``docs`` with the vector of its ``clean_review``, empty without a known term.

    The vectors are those of ``weigh``. Each is made within its batch of rows from a vocabulary that
    every task holds; one of more than ``BROADCAST_TERMS`` terms is joined instead.
    """
    return unit_vectors(scaled_vectors(docs, vocabulary, keep, key, params))


def unit_vectors(scaled: DataFrame) -> DataFrame:
    """Vectors of unit length from those of ``scaled_vectors``."""
    others = [c for c in scaled.columns if c not in ("scaled", "norm")]
    return scaled.select(*others, F.transform("scaled", lambda x: x / F.col("norm")).alias("weight"))


def scaled_vectors(docs: DataFrame, vocabulary: DataFrame, keep: tuple[str, ...], key: str = "review_id", params: TfidfParams = TfidfParams()) -> DataFrame:
    """``vectorized`` with each vector's length (``norm``) apart from its weights (``scaled``).

    A scaled weight depends only on the term and its count, so the same few values come back
    in all rows, and a stored table takes less than half the space of one with unit-length weights.
    """
    if params.max_features > BROADCAST_TERMS:
        joined = docs.join(weigh(docs, vocabulary, key, params=params), key, "left").select(*keep, *empty_vector_columns())
        return joined.withColumnRenamed("weight", "scaled").withColumn("norm", F.lit(1.0))
    known = vocabulary.select("term", "term_index", "idf").orderBy("term_index").toArrow().combine_chunks()
    terms, numbers, idf = known["term"].combine_chunks(), known["term_index"].to_numpy(), known["idf"].to_numpy()

    def vectors(batch: pa.RecordBatch) -> tuple:
        owner, found = batch_terms(batch.column("clean_review"), params)
        place = pc.index_in(found, value_set=terms)
        held = place.is_valid().to_numpy(zero_copy_only=False)
        row, place, tf = _tally(owner[held], place.drop_null().to_numpy(), len(terms))
        raw = (1.0 + np.log(tf) if params.sublinear_tf else tf) * idf[place]
        norm = np.sqrt(np.bincount(row, raw * raw, len(batch)))
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(batch)))]).astype(np.int32)
        return *(pa.ListArray.from_arrays(ends, x) for x in (numbers[place], raw)), pa.array(norm)

    return map_batches(docs.select(*dict.fromkeys((*keep, "clean_review"))), keep, "term_index array<int>, scaled array<double>, norm double", vectors)


def covered_terms(docs: DataFrame, vocabulary: DataFrame, keep: tuple[str, ...], key: str, params: TfidfParams = TfidfParams()) -> DataFrame:
    """The columns ``keep`` of each row of ``docs``, its number of term occurrences and how many of them are in the vocabulary."""
    if params.max_features > BROADCAST_TERMS:
        occurrences = explode_terms(docs, "clean_review", tuple(dict.fromkeys((key, *keep))), params, outer=True)
        known = known_terms(occurrences, vocabulary.select("term", "term_index"), params, "left")
        return known.groupBy(*dict.fromkeys((key, *keep))).agg(F.count("term").alias("n_terms"), F.count("term_index").alias("n_known")).select(*keep, "n_terms", "n_known")
    terms = vocabulary.select("term").toArrow()["term"].combine_chunks()

    def count(batch: pa.RecordBatch) -> tuple:
        owner, found = batch_terms(batch.column("clean_review"), params)
        held = pc.is_in(found, value_set=terms).to_numpy(zero_copy_only=False)
        return tuple(pa.array(np.bincount(x, minlength=len(batch))) for x in (owner, owner[held]))

    return map_batches(docs.select(*dict.fromkeys((*keep, "clean_review"))), keep, "n_terms long, n_known long", count)


def empty_vector_columns() -> list[Column]:
    return [
        F.coalesce(F.col("term_index"), F.array().cast("array<int>")).alias("term_index"),
        F.coalesce(F.col("weight"), F.array().cast("array<double>")).alias("weight"),
    ]


def long_weights(vectors: DataFrame, copies: str, key: str = "review_id") -> DataFrame:
    """(key, term_index, weight) rows of vectors that stand for ``copies`` rows each."""
    repeated = copies_of(vectors, F.col(copies), key)
    entries = repeated.select(key, F.explode(F.arrays_zip("term_index", "weight")).alias("_e"))
    return entries.select(key, "_e.term_index", "_e.weight")


def require_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Raise EmptyVocabularyError when no term survived pruning."""
    if vocabulary.limit(1).count() == 0:
        raise EmptyVocabularyError("no term survives min_df; the vocabulary is empty")
    return vocabulary


def class_top_terms(
    train_vectors: DataFrame, reviews: DataFrame, vocabulary: DataFrame, k: int = 20
) -> DataFrame:
    """Per label, the ``k`` terms with the highest mean train weight.

    mean_weight = (sum of the term's weights over the class's train rows) /
    (train rows of the class); rows lacking the term count as 0 and copies
    count each time. Ranking windows are partitioned by label and hold at
    most one row per vocabulary term, so their size is bounded by the
    vocabulary.
    """
    labelled = reviews.where(F.col("sentiment").isNotNull()).select("review_id", "sentiment")
    class_rows = reviews.where(F.col("sentiment").isNotNull()).groupBy("sentiment").agg(
        F.sum("n_train").alias("_rows")
    )
    entries = train_vectors.join(labelled, "review_id").select(
        "sentiment", "n_train", F.explode(F.arrays_zip("term_index", "weight")).alias("_e")
    )
    sums = entries.groupBy("sentiment", F.col("_e.term_index").alias("term_index")).agg(
        F.sum(F.col("_e.weight") * F.col("n_train")).alias("_sum")
    )
    terms = vocabulary.select("term_index", "term")
    means = sums.join(F.broadcast(class_rows), "sentiment").join(terms, "term_index").select(
        "sentiment", "term", (F.col("_sum") / F.col("_rows")).alias("mean_weight")
    )
    order = Window.partitionBy("sentiment").orderBy(F.col("mean_weight").desc(), F.col("term").asc())
    ranked = means.where(F.col("mean_weight") > 0).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "sentiment", F.col("rank").cast("int").alias("rank"), "term", "mean_weight"
    )


def group_top_terms(vectors: DataFrame, vocabulary: DataFrame, group: str, min_rows: int, k: int, label: str) -> DataFrame:
    """Per group with at least ``min_rows`` rows, the ``k`` terms with the highest mean weight in its rows of ``label``.

    ``vectors`` has one row per review with the group, sentiment, n_rows (rows it stands
    for), term_index and weight. Rows that lack a term count as 0. Ranking sees at most
    the vocabulary per group.
    """
    own = F.when(F.col("sentiment") == label, F.col("n_rows"))
    sizes = vectors.groupBy(group).agg(F.sum("n_rows").alias("_all"), F.sum(own).alias("n_labelled"))
    sizes = sizes.where((F.col("_all") >= min_rows) & (F.col("n_labelled") > 0)).drop("_all")
    entries = vectors.where(F.col("sentiment") == label).select(group, "n_rows", F.explode(F.arrays_zip("term_index", "weight")).alias("_e"))
    sums = entries.groupBy(group, "_e.term_index").agg(F.sum(F.col("_e.weight") * F.col("n_rows")).alias("_sum"))
    means = sums.join(sizes, group).join(vocabulary.select("term_index", "term"), "term_index")
    means = means.withColumn("mean_weight", F.round(F.col("_sum") / F.col("n_labelled"), 9)).where("mean_weight > 0")
    order = Window.partitionBy(group).orderBy(F.col("mean_weight").desc(), "term")
    return means.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(group, "rank", "term", "mean_weight", "n_labelled")
