"""Documents made up for these tests: copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key long, node string, n int"


def sentence(pick: random.Random, words: int) -> str:
    return " ".join(pick.choice("ab cde the of fgh ijkl mno pq Rst uvw xyz über é 12".split()) + str(pick.randrange(60)) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """(doc_id, text, lang, source) with nulls, ties, repeats and one very long text."""
    pick = random.Random(5)
    passage, base = sentence(pick, 70), sentence(pick, 120).split()
    made: list = [sentence(pick, pick.randrange(1, 160)) for _ in range(30)]
    made += [f"{sentence(pick, 20)}\n{passage}  {sentence(pick, k)}" for k in range(0, 40, 8)]
    made += [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 120, 15)]
    made += [" ".join(base)] * 3 + [sentence(pick, 20_000), "same " * 300, "x" * 700, "ab" * 450, None, None, "", " \n\t ", "one", " "]
    rows = [(k, text, pick.choice(["en", "fr", None]), pick.choice(["s1", "s2", "s3", None])) for k, text in enumerate(made)]
    return rows + [rows[3], rows[40], (None, made[2], "en", "s1"), (None, made[35], None, None)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table whose further columns have names that the operators use too."""
    return spark.createDataFrame([(*r, len(r[1] or ""), "row", 1, "node", 2) for r in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
