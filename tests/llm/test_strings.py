"""Names of strings: equal for equal strings wherever they stand, different for all others."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from reviewlab.llm import quality, recompression, strings


def balanced(size: int, first: str, second: str) -> str:
    """The Thue-Morse sequence in two letters; with the letters exchanged it defeats simple polynomial hashes."""
    return "".join((first, second)[bin(k).count("1") % 2] for k in range(size))


def test_names_equal_python_arithmetic_and_do_not_depend_on_place():
    pick = random.Random(2)
    words = ["".join(pick.choice("abcé") for _ in range(pick.choice([1, 2, 9, 300]))) for _ in range(200)]
    text = "\n".join(words) + " " + " ".join(reversed(words))
    names = strings.word_names(pa.array(["lead", text]))[0][1:].tolist()
    assert names[:200] == names[200:][::-1]
    assert len(set(names)) == len(set(words))
    a, b = np.array([2**61 - 2, 12345678901234567, 3], np.uint64), np.array([2**61 - 2, 98765432109876543, 0], np.uint64)
    assert strings._product(a, b).tolist() == [int(x) * int(y) % (2**61 - 1) for x, y in zip(a, b)]


def test_patterns_that_balance_out_keep_their_own_names(spark):
    for size in (1024, 2048, 4096):
        one, two = balanced(size, "a", "b"), balanced(size, "b", "a")
        names = strings.word_names(pa.array([f"{one} {two} x {one}"]))[0]
        assert names[0] == names[3]
        assert names[0] != names[1]
        assert quality.Texts(pa.array([f"{one}\n{two}\n{one}"])).repeated_lines().tolist() == [1]
    shared = [f"w{k}" for k in range(60)]
    texts = [" ".join([*shared[:30], one, *shared[30:]]), " ".join([*shared[:30], two, *shared[30:]])]
    docs = spark.createDataFrame([(k, t, "en", "s", 1) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.n_removed for r in recompression.remove_repeated_passages(docs).collect()} == {0}
