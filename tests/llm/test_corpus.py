"""Shards, mixtures, matches, token ids, licenses, quality and toxicity on small rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import tiktoken
from conftest import data_dir
from made_documents import docs, no_docs, texts
from pyspark.sql import functions as F

from reviewlab.llm import byte_bpe, license_notices, mixture, quality, shards, top_matches, toxicity

__all__ = ["docs", "no_docs", "texts"]  # fixtures


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_shards_are_contiguous_and_balanced(docs, texts, no_docs):
    rows = shards.byte_shards(docs, 4).collect()
    want = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in texts]
    assert sorted([(r.doc_id, r.size, r.text_crc32) for r in rows], key=repr) == sorted(want, key=repr)
    held = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.shard, r.slot)):
        held[r.shard].append(r)
    assert all([r.slot for r in part] == list(range(len(part))) for part in held.values())
    ids = [-1 if r.doc_id is None else r.doc_id for part in held.values() for r in part]
    assert ids == sorted(ids)
    total, most = sum(r.size for r in rows), max(r.size for r in rows)
    assert all(abs(sum(r.size for r in part) - total / 4) <= most for part in held.values())
    assert shards.byte_shards(no_docs).count() == 0


def test_targets_are_capped_and_shared_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 90), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixture.source_targets(sizes).collect()}
    # a (weight 5) stops at 30 and c (weight 1) stays below its cap of 270; b has weight 2.
    assert got["a"] == 30
    assert got[None] == 0
    assert math.isclose(got["c"], 270)
    assert math.isclose(got["b"], 800)


def test_mixture_meets_targets(spark, docs, no_docs):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.expr("case when id % 3 = 0 then 'rare' when id % 2 = 0 then 'web' end").alias("source"),
        F.expr("repeat('w ', cast(1 + pmod(xxhash64(id), 90) as int))").alias("text"),
    )
    taken = defaultdict(int)
    target = {}
    for r in mixture.mixed_sources(rows).collect():
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(math.isclose(taken[s], target[s], rel_tol=0.01) for s in target)
    copies = Counter(r.doc_id for r in mixture.mixed_documents(rows).collect())
    assert copies == {r.doc_id: r.copies for r in mixture.mixed_sources(rows).collect() if r.copies}
    assert mixture.mixed_documents(docs).columns == docs.columns
    assert mixture.mixed_documents(docs).count() == sum(r.copies for r in mixture.mixed_sources(docs).collect())
    assert mixture.mixed_sources(no_docs).count() == 0


def test_top_matches(spark):
    pick = random.Random(2)
    rows = [(k, [pick.choice([0.0, 0.5, -0.25, 0.01]) for _ in range(3)]) for k in range(200)]
    rows += [(300, None), (350, [1.0, None, 2.0]), (400, [float("nan"), 1.0, 1.0]), (450, [float("inf"), 0.0, 0.0]), (500, [1.0, 2.0]), (550, [])]
    vectors = spark.createDataFrame(rows, "id long, v array<float>").repartition(20).select("id", top_matches.whole_numbers("v").alias("vector"))
    got = [tuple(r) for r in top_matches.top_matches(vectors.filter("id % 50 = 0"), vectors).collect()]
    whole = {k: np.array([math.floor(256 * float(np.float32(x))) for x in v]) for k, v in rows[:200]}
    want = []
    for q in range(0, 200, 50):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        want += [(q, place + 1, k, -cost) for place, (cost, k) in enumerate(best)]
    assert sorted(got) == sorted(want)


def test_products_are_spread_over_tasks(spark):
    vectors = spark.range(3000).select("id", F.array(F.col("id") % 7, F.col("id") % 11).alias("vector")).repartition(40)
    shards = vectors.mapInArrow(partial(top_matches._tiles, rows=50), top_matches._TILE)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        met = top_matches._met(shards, shards.filter("true")).withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    n = shards.count()
    assert sum(r["count"] for r in met) == n * n
    assert len(met) >= 4
    assert max(r["count"] for r in met) <= n * n / 2


def test_token_ids_match_tiktoken(docs, texts, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(path))}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in byte_bpe.encode_documents(docs).collect()]
    want = [(i, known.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in texts]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert byte_bpe.encode_documents(no_docs).count() == 0


def test_any_text_survives_coding():
    codec = byte_bpe.Codec(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)))
    pick = random.Random(4)
    texts = ["".join(chr(pick.choice([pick.randrange(0x250), pick.randrange(0xE000, 0x1FFFF)])) for _ in range(30)) for _ in range(300)]
    texts += ["<unk>", "\x00", "▁ ▁", "a" * 5000]
    assert [codec.decode(ids).decode() for ids in codec.encode(texts)] == texts


def test_license_phrases_and_notices(spark, docs, no_docs):
    text = "Under the MIT  License; or CC-BY. apache\nlicense! mit license"
    edited = "This program is really free software: you can redistribute it and/or modify it under terms of the GNU General Public Licence"
    rows = [(1, text), (2, edited), (3, None), (4, "mit licenses"), (5, text)]
    got = {r.doc_id: r for r in license_notices.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    one = got[1]
    assert (one.n_words, one.n_base, one.first_word, one.last_word, one.base_labels) == (11, 4, 2, 9, "apache,cc-by,mit")
    assert (got[2].n_base, got[2].base_labels, got[2].labels, got[2].first_word) == (0, "", "gpl", None)
    assert (got[3].n_words, got[3].labels, got[3].score) == (0, "", 0.0)
    assert (got[4].n_base, got[5].n_base) == (0, 4)
    assert license_notices.license_notices(docs).count() == docs.count()
    assert license_notices.license_notices(no_docs).count() == 0


def test_base_columns_of_licenses_equal_brute_force(spark):
    pick = random.Random(8)
    parts = "mit License apache license, cc by GNU general public the é x9 - license".split(" ")
    made = [(k, " ".join(pick.choice(parts) for _ in range(pick.randrange(60)))) for k in range(200)]
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in license_notices.license_notices(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    for doc_id, text in made:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        hits = [(k, label) for phrase, label in license_notices.PHRASES.items() for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in hits]
        assert got[doc_id] == (len(own), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in hits})))


def test_scattered_word_pairs_are_no_notice(spark):
    grant = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
    own = grant.split()
    rows = [
        (1, "We keep all rights. Some rights reserved here"),
        (2, " ".join([*own[:9], "or", "company", *own[9:]])),
        (3, " ".join([*own[10:], *own[:10]])),
        (4, " ".join([*own[:6], "cost", *own[7:]])),
    ]
    got = {r.doc_id: r.labels for r in license_notices.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "", 2: "mit", 3: "", 4: "mit"}


def test_short_rights_notice(spark):
    rows = [(1, "(c) The Authors. All rights reserved."), (2, "All rights of way are reserved."), (3, "all rights")]
    got = {r.doc_id: (r.labels, r.base_labels, r.n_base) for r in license_notices.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("all-rights-reserved", "", 0), 2: ("", "", 0), 3: ("", "", 0)}


def test_quality_measures(docs, texts, no_docs):
    want = []
    for doc_id, text, *_ in texts:
        own, seen, lines = words(text), set(), 0
        for line in (text or "").split("\n"):
            if words(line):
                lines += line in seen
                seen.add(line)
        windows = Counter(zip(own, own[1:], own[2:]))
        again = {j for k, w in enumerate(zip(own, own[1:], own[2:])) if windows[w] > 1 for j in (k, k + 1, k + 2)}
        failed = len(own) < 50 or len(again) > 0.5 * len(own)
        want.append((doc_id, len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(again), failed))
    rows = quality.judged_documents(docs).collect()
    got = [(r.doc.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert not any(r.kept and r.base_failed for r in rows)
    assert quality.judged_documents(no_docs).count() == 0


def test_quality_rejects_symbols_only(spark):
    plain = "the cat and the dog of this house are in a big garden with trees"
    rows = [(k, " ".join(f"{plain} {k} {j} {k * j} end{j}." for j in range(6)), "en") for k in range(40)]
    rows.append((99, " ".join(f"{'#$%'[k % 3] * 5}{k}" for k in range(90)), "en"))
    verdict = {r.doc.doc_id: (r.base_failed, r.kept) for r in quality.judged_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert verdict[99] == (False, False)
    assert all(character <= 1 for character in quality.distance(np.array([[1, 0]]), np.array([[0, 1]])))


def test_quality_agrees_with_labels(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    judged = quality.document_quality(spark, folder).filter("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] <= 0.05
    assert kept[1] >= 0.99


def test_toxicity_on_held_out_texts(spark):
    # Insults and texts are made up for this test.
    pick = random.Random(8)
    plain = ["".join(pick.choice("aeioulnrst") for _ in range(pick.randrange(2, 9))) for _ in range(900)]
    rows = []
    for k in range(1500):
        own = [pick.choice(plain) for _ in range(60)]
        if toxic := k % 4 == 0:
            for at in pick.sample(range(60), 4):
                own[at] = pick.choice(["grumpfhead", "blockwit", "dunderfool"])
        rows.append((k, " ".join(own), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(5000, None, None), (5001, "", None), (None, "blockwit", 1)], table.schema)
    model = toxicity.learn_toxicity(table, table.union(odd))
    held = table.join(toxicity.score_toxicity(table, model), "doc_id").filter(toxicity.held_out()).collect()
    assert len(held) > 200
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())


def test_toxicity_is_found_in_every_language(spark):
    folder = data_dir("sf0.1")
    toxic = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic = 1").join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = toxicity.document_toxicity(spark, folder).filter("held_out").join(toxic, "doc_id")
    found = {r.lang: r.share for r in held.groupBy("lang").agg(F.avg("predicted").alias("share")).collect()}
    assert set(found) == {"en", "fr", "de", "es"}
    assert min(found.values()) >= 0.6


def test_toxicity_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score < 0.6 for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, none)).collect()} == {True}
