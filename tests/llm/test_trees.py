"""The conversation trie and the Merkle tree against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from made_documents import docs, no_docs, texts
from pyspark.sql import functions as F

from reviewlab.llm.conversation_trie import conversation_trie
from reviewlab.llm.merkle import folded, proved_rows, row_digest, siblings

__all__ = ["docs", "no_docs", "texts"]  # fixtures

TURNS = "conv_id long, turn long, role string, text string, name string, piece int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def expected_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    # Openings are named by a running hash, which keeps long conversations cheap to compare.
    depth, tokens, above, ending = {}, {}, {}, defaultdict(list)
    for conv, turns in conversations.items():
        name = ""
        for place in range(len(turns) + 1):
            if place:
                up, name = name, sha(name, repr(turns[place - 1]))
                above[name], tokens[name] = up, len(re.findall(r"[^\x20\x09-\x0D]+", turns[place - 1][1]))
            depth[name] = place
            members[name].append(conv)
        ending[name].append(conv)
    for name, up in above.items():
        children[up].append(name)
    rows, leaves, saved = [], {}, {}
    for name in sorted(members, key=depth.get, reverse=True):
        leaves[name] = sum(leaves[x] for x in children[name]) or 1
        saved[name] = (len(members[name]) - 1) * tokens.get(name, 0) + sum(saved[x] for x in children[name])
        parent = min(members[above[name]]) if name else None
        ends = sha(",".join(map(str, sorted(ending[name]))))
        rows.append((min(members[name]), depth[name], parent, len(members[name]), len(children[name]), leaves[name], saved[name], ends))
    return sorted(rows, key=repr)


def in_order(rows):
    """Conversations of (conv_id, turn, role, text) rows as lists of turns."""
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in found.items()}


def test_trie_of_conversations_equals_brute_force(spark):
    # Chat turns made up for this test.
    pick = random.Random(3)
    long = [("user" if k % 2 else "assistant", f"word {k % 7} {pick.randrange(3)}") for k in range(700)]
    rows = []
    for conv, size in enumerate([0, 1, 255, 256, 257, 512, 513, 600, 700, 700]):
        rows += [(conv, k, *long[k]) for k in range(size)]
    rows += [(20, k, *(long[k] if k != 300 else ("user", "other"))) for k in range(520)]
    for conv in range(30, 230):
        rows += [(conv, k, pick.choice(["user", None]), pick.choice(["a", "b c", None, " \n"])) for k in range(pick.randrange(1, 6))]
    rows += [(300, None, "user", "x"), (300, 1, "user", "b"), (300, 1, "user", "a"), (300, 1, "user", "a")]
    table = spark.createDataFrame([(*r, "n", 1) for r in [*rows, (None, 1, "user", "lost")]], TURNS).repartition(5)
    got = sorted(map(tuple, conversation_trie(table).collect()), key=repr)
    assert got == expected_trie(in_order(rows))

    silent = spark.createDataFrame([(0,), (5,), (1000,), (1000,)], "conv_id long")
    got = sorted(map(tuple, conversation_trie(table, silent).collect()), key=repr)
    assert got == expected_trie({**in_order(rows), 0: [], 1000: []})


def test_trie_without_turns(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert conversation_trie(nothing).count() == 0
    root = conversation_trie(nothing, spark.createDataFrame([(7,), (4,)], "conv_id long")).collect()
    assert [tuple(r) for r in root] == [(4, 0, None, 2, 0, 1, 0, sha("4,7"))]


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha(*found[-1][i : i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def path(found, place):
    for nodes in found[:-1]:
        run = place - place % 3
        yield "".join(nodes[run:place]), "".join(nodes[place + 1 : run + 3])
        place //= 3


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected_proofs(rows):
    by_source = defaultdict(list)
    for doc_id, text, _, source in rows:
        by_source[source].append((doc_id is not None, doc_id or 0, sha(written(doc_id), written(source), written(text))))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf for *_, leaf in sorted(by_source[s])]) for s in order}
    top = levels([trees[s][-1][0] for s in order])
    return sorted(
        (leaf, trees[s][-1][0], top[-1][0], "".join(b + a for b, a in [*path(trees[s], i), *path(top, k)]))
        for k, s in enumerate(order) for i, leaf in enumerate(trees[s][0])
    )


def test_merkle_proofs_equal_brute_force(spark, docs, texts, no_docs):
    digest = row_digest("doc_id", "source", "text")
    for rows in (texts, texts[:1], [(k, f"t{k}", "en", "big" if k % 9 else f"s{k}") for k in range(1700)]):
        table = spark.createDataFrame([(i, t, s) for i, t, _, s in rows], "doc_id long, text string, source string").repartition(4)
        proved = proved_rows(table.select("source", "doc_id", digest.alias("leaf"))).select("row.leaf", "subroot", "root", siblings("proof"))
        assert sorted(map(tuple, proved.collect())) == expected_proofs(rows)
    assert proved_rows(no_docs.withColumn("leaf", digest)).count() == 0


def test_changed_rows_do_not_lead_to_the_root(docs):
    leaves = docs.withColumn("leaf", row_digest("doc_id", "text")).withColumn("now", row_digest("doc_id", F.regexp_replace("text", "changed", "altered")))
    proved = proved_rows(leaves).select("row.*", "subroot", F.col("root").alias("top"), "proof")
    judged = proved.select("text", (folded("leaf", "proof") == F.col("top")).alias("same"), (folded("now", "proof") == F.col("top")).alias("still")).collect()
    assert all(r.same for r in judged)
    assert all(r.still == ("changed" not in (r.text or "")) for r in judged)
    assert not all(r.still for r in judged)
