"""Removal of repeated bytes and passages, and near copies, against brute force."""

from __future__ import annotations

import re
from collections import Counter

from made_documents import docs, no_docs, texts
from pyspark.sql import functions as F

from reviewlab.llm.components import connected_components
from reviewlab.llm.near_copies import near_copy_links, one_of_each
from reviewlab.llm.recompression import remove_repeated_passages
from reviewlab.llm.suffix_buckets import remove_repeated_bytes

__all__ = ["docs", "no_docs", "texts"]  # fixtures

LAST = 2**63 - 1


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_bytes(docs, texts, no_docs):
    seen = Counter(raw[k : k + 200] for _, text, *_ in texts for raw in [(text or "").encode()] for k in range(len(raw) - 199))
    want = []
    for doc_id, text, *_ in texts:
        raw = (text or "").encode()
        gone, end = set(), 0
        for k in range(len(raw) - 199):
            if seen[raw[k : k + 200]] > 1:
                gone.update(range(max(k, end), k + 200))
                end = k + 200
        runs = sum(k - 1 not in gone for k in gone)
        want.append((doc_id, bytes(b for k, b in enumerate(raw) if k not in gone), len(raw), len(gone), runs))
    got = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_bytes(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(r[3] for r in want) > 1000
    assert remove_repeated_bytes(no_docs).count() == 0


def test_repeated_passages(docs, texts, no_docs):
    first = {}
    order = sorted(texts, key=lambda r: LAST if r[0] is None else r[0])
    for doc_id, text, *_ in order:
        own = words(text)
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k : k + 50]), LAST if doc_id is None else doc_id)
    want = []
    for doc_id, text, *_ in texts:
        own = words(text)
        at = LAST if doc_id is None else doc_id
        gone = {j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < at for j in range(k, k + 50)}
        want.append((doc_id, [w for k, w in enumerate(own) if k not in gone], len(own), len(gone)))
    found = remove_repeated_passages(docs).collect()
    assert sorted([(r.doc.doc_id, words(r.kept), r.n_words, r.n_removed) for r in found], key=repr) == sorted(want, key=repr)
    assert all(r.kept is None for r in found if r.n_words == 0 and r.doc.n_chars == 0 and r.kept != "")
    assert sum(r[3] for r in want) > 200
    assert remove_repeated_passages(no_docs).count() == 0


def test_near_copies(docs, texts, no_docs):
    sets = [frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else None for _, text, *_ in texts for w in [words(text)]]
    alike = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    want = []
    for i, (doc_id, *_) in enumerate(texts):
        group, todo = {i}, [i]
        while todo:
            new = set(alike[todo.pop()]) - group
            group |= new
            todo += new
        ids = [texts[j][0] for j in group if texts[j][0] is not None]
        want.append((doc_id, min(ids, default=None), len(alike[i])))
    links = near_copy_links(docs).collect()
    assert sorted([(r.doc_id, r.class_id, r.n_links) for r in links], key=repr) == sorted(want, key=repr)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    worded = [r.doc_id for r in kept.collect() if words(r.text)]
    assert sorted(worded) == sorted({c for (_, c, _), s in zip(want, sets) if s})
    assert near_copy_links(no_docs).count() == 0
    assert one_of_each(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    edges = edges.union(spark.createDataFrame([(500, 501), (501, 500), (7, 7)], "a long, b long"))
    got = {(r.node, r.component) for r in connected_components(edges).collect()}
    assert got == {(k, 0) for k in range(200)} | {(500, 500), (501, 500)}
