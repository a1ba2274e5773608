"""Find license notices by voting along diagonals.

Every pair of neighbouring words in a text is joined to the places where license
templates hold the same pair. Text position minus template position is the pair's
diagonal: a notice piles its pairs up on one, and words put in or left out shift the rest
to a neighbouring one. Diagonals that lie close are merged, and their pairs are verified: they
must stand in the template's order, and a pair is only left out where words were changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.llm.tables import documents

#: Phrases that must stand complete, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Sentences of well-known licenses, and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "all rights reserved": "all-rights-reserved",
    "all rights reserved no part of this publication may be reproduced": "all-rights-reserved",
}
#: Share of a notice's word pairs that must be found, and words that may be put in or left out at once.
COVER = 0.75
SHIFT = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def license_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.filter(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda word: word != "")


def _templates(spark: SparkSession) -> DataFrame:
    """Every pair of neighbouring words of every template, with its place."""
    rows = [
        (f"{a} {b}", place, number, len(words) - 1, label, exact)
        for number, (text, label, exact) in enumerate([(*x, True) for x in PHRASES.items()] + [(*x, False) for x in NOTICES.items()])
        for words in [text.split()]
        for place, (a, b) in enumerate(zip(words, words[1:]))
    ]
    return spark.createDataFrame(rows, "pair string, place int, template int, pairs int, label string, exact boolean").withColumn("hash", F.xxhash64("pair"))


def _in_order(pairs: Column, start: Column) -> Column:
    """How many of the ``pairs`` (place in the template, diagonal) follow the template through the text.

    Neighbouring pairs share a word, so they lie on one diagonal. The diagonal may only
    change over at least one missing pair, and the text must move on with the template.
    Of pairs with the same place the one nearest to the diagonal ``start`` is tried first.
    """
    ordered = F.array_sort(F.transform(pairs, lambda p: F.struct(p["place"].alias("place"), F.abs(p["on"] - start).alias("off"), p["on"].alias("on"))))
    first = F.struct(F.lit(-9).alias("place"), F.lit(0).alias("on"), F.lit(0).alias("n"))

    def follow(last: Column, pair: Column) -> Column:
        step, turn = pair["place"] - last["place"], pair["on"] - last["on"]
        follows = (last["n"] == 0) | ((step > 0) & ((turn == 0) | ((step > 1) & (step + turn > 0))))
        return F.when(follows, F.struct(pair["place"].alias("place"), pair["on"].alias("on"), (last["n"] + 1).alias("n"))).otherwise(last)

    return F.aggregate(ordered, first, follow)["n"]


def license_notices(docs: DataFrame, cover: float = COVER, shift: int = SHIFT) -> DataFrame:
    """Count complete license phrases and label texts that hold a license notice.

    Returns doc_id, n_words, n_base (places where a whole phrase stands), first_word and
    last_word (their smallest and largest first word, from 0, else null), base_labels,
    labels (with those of notices of which at least ``cover`` is found), both distinct,
    sorted and joined by commas, and score, the best cover of any template from 0 to 1.
    A row for each row of ``docs``, repeated ones included; null text counts as empty, and further columns are ignored.
    """
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), license_words(F.col("text")).alias("words"))
    following = F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0)))
    hashes = F.zip_with(F.slice("words", 1, F.size(following)), following, lambda a, b: F.xxhash64(F.concat(a, F.lit(" "), b)))
    # The row's first place stays without a match too, so that every text keeps a row.
    pairs = words.select("doc_id", "row", F.size("words").alias("n_words"), F.posexplode_outer(hashes).alias("at", "hash"))
    hits = pairs.join(F.broadcast(_templates(docs.sparkSession)), "hash", "left").filter("template is not null or coalesce(at, 0) = 0")
    own = ["doc_id", "row", "n_words"]
    diagonals = hits.groupBy(*own, "template", "pairs", "label", "exact", (F.col("at") - F.col("place")).alias("start")).agg(F.collect_set("place").alias("places"))
    near = Window.partitionBy("row", "template").orderBy("start").rangeBetween(-shift, shift)
    merged = _in_order(F.flatten(F.collect_list(F.transform("places", lambda place: F.struct(place.alias("place"), F.col("start").alias("on")))).over(near)), F.col("start")) / F.col("pairs")
    share = F.when(F.col("exact"), (F.size("places") == F.col("pairs")).cast("double")).otherwise(merged)
    found = diagonals.withColumn("share", F.when(F.col("template").isNotNull(), share))
    phrase = F.col("exact") & (F.col("share") == 1)

    def joined(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return found.groupBy(*own).agg(
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"), F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        joined(phrase).alias("base_labels"), joined(F.col("share") >= cover).alias("labels"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).drop("row").withColumn("n_words", F.col("n_words").cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_notices(documents(spark, data_dir))
