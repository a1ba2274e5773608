"""The whole document pipeline, and the hashes that the document queries report."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import tiktoken
from conftest import data_dir
from made_documents import docs, no_docs, texts
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlab.llm import byte_bpe, license_notices, mixture, recompression, shards, suffix_buckets
from reviewlab.sources.files import new_run_dir

__all__ = ["docs", "no_docs", "texts"]  # fixtures


def folder_of(spark, table) -> str:
    folder = new_run_dir(spark, "test_documents")
    table.write.parquet(f"{folder}/documents.parquet")
    return folder


def known_encoding() -> tiktoken.Encoding:
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: k for k, t in enumerate(ranks)}, special_tokens={})


def test_pipeline_runs_over_all_documents(spark):
    table = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    ids = corpus_pipeline.run(spark, data_dir("odd"))
    rows = ids.collect()
    kept = {r.doc_id for r in rows}
    assert 0 < len(kept) < table.count()
    assert kept <= {r.doc_id for r in table.select("doc_id").collect()}
    known = known_encoding()
    assert all(known.encode_ordinary(r.text) == np.frombuffer(r.ids, "<u4").tolist() and len(r.ids) == 4 * r.n_tokens for r in rows[:50])


def test_stages_take_columns_with_any_name_and_empty_tables(spark, docs, no_docs):
    for table in (docs, no_docs):
        rows = table.withColumns({"web-host": F.lit("h"), "a.b": F.lit(1), "doc": F.lit("d"), "kept": F.lit(False)})
        size = rows.count()
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, rows, "")
            assert found.columns == rows.columns
            assert found.count() <= 3 * size
        assert corpus_pipeline.encode(spark, rows, "").count() == size
    assert corpus_pipeline.run(spark, folder_of(spark, no_docs)).count() == 0


def test_reported_hashes_equal_brute_force(spark):
    table = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").collect()
    text = {r.doc_id: r.text or "" for r in table}
    folder, known = data_dir("odd"), known_encoding()
    for r in byte_bpe.document_tokens(spark, folder).collect():
        ids = np.array(known.encode_ordinary(text[r.doc_id]), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text[r.doc_id].encode()).hexdigest()

    places = defaultdict(int)
    raw = {i: t.encode() for i, t in text.items()}
    for t in raw.values():
        for k in range(len(t) - 199):
            places[hash(t[k : k + 200])] += 1
    for r in suffix_buckets.repeated_bytes_digest(spark, folder).collect():
        own = raw[r.doc_id]
        gone = np.zeros(len(own), bool)
        for k in range(len(own) - 199):
            if places[hash(own[k : k + 200])] > 1:
                gone[k : k + 200] = True
        rest = bytes(np.frombuffer(own, np.uint8)[~gone])
        assert (r.n_removed, r.kept_sha256) == (gone.sum(), hashlib.sha256(rest).hexdigest())

    first: dict[int, int] = {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in text.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(hash(tuple(words[i][k : k + 50])), i)
    for r in recompression.repeated_passages_digest(spark, folder).collect():
        own = words[r.doc_id]
        gone = {j for k in range(len(own) - 49) if first[hash(tuple(own[k : k + 50]))] < r.doc_id for j in range(k, k + 50)}
        rest = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (r.n_removed, r.kept_sha256) == (len(gone), hashlib.sha256(rest.encode()).hexdigest())


def test_document_queries_return_every_document(spark):
    folder = data_dir("odd")
    size = spark.read.parquet(f"{folder}/documents.parquet").count()
    for query in (shards.document_shards, mixture.document_mixture, license_notices.document_licenses):
        assert query(spark, folder).select("doc_id").count() == size
