"""Language identification by string kernels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from conftest import data_dir
from made_documents import docs, no_docs, texts

from reviewlab.llm import language_id

__all__ = ["docs", "no_docs", "texts"]  # fixtures


def test_held_out_documents_get_their_language(spark):
    folder = data_dir("sf0.1")
    found = language_id.document_languages(spark, folder)
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = found.filter("held_out").join(known, "doc_id").collect()
    assert len(rows) > 2000
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.99
    assert all(0 <= r.score <= 1 for r in rows)
    assert found.count() == known.count()


def test_texts_without_letters_and_odd_rows(spark, docs, no_docs):
    languages = language_id.fit_languages(docs)
    assert languages.names == ["en", "fr"]
    rows = language_id.with_language(docs.withColumn("a.b", docs.n).withColumn("web-host", docs.row), languages).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.doc.text or ""))
    marks = spark.createDataFrame([("12 34 !?",), ("é",), ("語",), (None,), ("",)], "text string")
    assert [r.lang_pred == "und" for r in language_id.with_language(marks, languages).collect()] == [True, False, False, True, True]
    unlearned = language_id.fit_languages(no_docs)
    assert {r.lang_pred for r in language_id.with_language(docs, unlearned).collect()} == {"und"}
    assert language_id.with_language(no_docs, languages).count() == 0


def test_likeness_is_the_share_of_common_byte_strings():
    texts = ["abcab", "ABX", "", "é b"]
    raw, bounds = language_id.strings.text_bytes(pa.array(texts))
    held = language_id._presence(raw, bounds)
    grams = [{x[i : i + n] for n in range(1, 5) for i in range(len(x) - n + 1)} for x in (t.lower().encode() for t in texts)]
    want = [[len(a & b) / max(1, len(a) * len(b)) ** 0.5 for b in grams] for a in grams]
    assert np.allclose(held @ held.T, want, atol=1e-5)


def test_long_texts_are_read_whole():
    bounds = np.array([0, 0, 5, 10_005, 10_008])
    starts, of = language_id._split(bounds)
    assert of.tolist() == [0, 1, 2, 2, 2, 2, 2, 3]
    assert np.diff(starts).tolist() == [0, 5, 2000, 2000, 2000, 2000, 2000, 3]
