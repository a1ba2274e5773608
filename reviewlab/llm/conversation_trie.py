"""The prefix trie of conversations: which openings they share, and how often.

Conversations are split into pieces of at most 256 turns and dealt out in the order of
their ids. Each task indexes one shard of pieces at a time: for every turn at every place,
a bitmap of the pieces that have it there. Intersecting the bitmap of a node with those of
the turns that follow gives its children, depth first; counting bits gives their members.
Nodes of all shards are then merged by name.

A node's name is the sum of the hashes of its turns, each taken with its place. So a piece in
the middle of a conversation finds its first node without reading what comes before.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.llm.running import with_running_sum
from reviewlab.llm.tables import saved

#: Turns of one conversation that are handled at once.
PIECE = 256
#: Pieces that one index of bitmaps holds.
SHARD = 4096
#: A node with more than this share of all nodes as children is joined apart; there are fewer than its inverse.
BUSY_SHARE = 1e-4

_NAME = pa.decimal128(38, 0)
_START_OF_TEXT = 24  # characters that put turns of equal number and role in order


def _hash_number(text: Column) -> Column:
    """The first 88 bits of a string's MD5 as a whole number; sums of 10^11 of them fit into 38 digits."""
    digits = F.md5(text)
    high, low = (F.conv(F.substring(digits, at, 11), 16, 10).cast("decimal(14,0)") for at in (1, 12))
    return (high * F.lit(2**44).cast("decimal(14,0)") + low).cast("decimal(28,0)")


def _pieces(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Pieces of conversations: conv_id, piece (number), start (name of the node before it), last and turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    narrow = turns.select("conv_id", "turn", role.alias("role"), F.left(text, F.lit(_START_OF_TEXT)).alias("begins"), content.alias("content"), words.alias("words"))
    placed = with_running_sum(narrow, "words", ["turn", "role", "begins", "content"], ["conv_id"])
    step = _hash_number(F.concat_ws(":", "place", "content").cast("binary"))
    in_order = F.array_sort(F.collect_list(F.struct("place", step.alias("step"), "words")))
    pieces = placed.groupBy("conv_id", F.expr(f"place div {PIECE}").alias("piece")).agg(in_order.alias("turns"), F.sum(step).alias("sum"))
    pieces = saved(pieces, "conversation-pieces")

    full = F.size("turns") == PIECE
    short = pieces.filter(~full & (F.col("piece") == 0)).select("conv_id", "piece", F.lit(0).cast("decimal(38,0)").alias("start"), F.lit(True).alias("last"), "turns")
    in_turn = Window.partitionBy("conv_id").orderBy("piece")
    start = F.coalesce(F.sum("sum").over(in_turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("decimal(38,0)")
    long = pieces.filter(full | (F.col("piece") > 0)).select("conv_id", "piece", start.alias("start"), F.lead("piece").over(in_turn).isNull().alias("last"), "turns")
    found = short.union(long)
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().join(pieces.filter("piece = 0").select("conv_id"), "conv_id", "left_anti")
        found = found.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("piece"), F.lit(True).alias("last")), allowMissingColumns=True)
    nothing = F.array().cast(pieces.schema["turns"].dataType)
    return found.select("conv_id", "piece", F.coalesce("start", F.lit(0)).cast("decimal(38,0)").alias("start"), "last", F.coalesce("turns", nothing).alias("turns"))


def _numbers(column: pa.Array) -> list[int]:
    """Whole numbers of a decimal column without nulls, none of them negative."""
    halves = np.frombuffer(column.buffers()[1], "<u8").reshape(-1, 2)[column.offset : column.offset + len(column)]
    return [low | high << 64 for low, high in halves.tolist()]


def _decimals(numbers: list[int]) -> pa.Array:
    data = b"".join(n.to_bytes(16, "little") for n in numbers)
    return pa.Array.from_buffers(_NAME, len(numbers), [None, pa.py_buffer(data)])


class Shard:
    """Bitmaps over some pieces of conversations; bit i stands for piece i, in the order of ids."""

    def __init__(self, batch: pa.RecordBatch):
        turns = batch.column("turns")
        self.offsets = turns.offsets.to_pylist()
        self.first = self.offsets[0]
        flat = turns.flatten()
        self.steps, self.words = _numbers(flat.field("step")), flat.field("words").to_pylist()
        self.piece, self.start = batch.column("piece").to_pylist(), _numbers(batch.column("start"))
        self.having: dict[tuple[int, int, int], int] = defaultdict(int)
        self.ending: dict[tuple[int, int], int] = defaultdict(int)
        for i, piece in enumerate(self.piece):
            bit = 1 << i
            for at in range(self.offsets[i], self.offsets[i + 1]):
                self.having[piece, at - self.offsets[i], self.steps[at - self.first]] |= bit
            self.ending[piece, self.offsets[i + 1] - self.offsets[i]] |= bit

    def nodes(self) -> Iterator[tuple[int, int, int, int, int, int, int, int]]:
        """Each node before its children: name, parent's name, depth, words, members, members that end here, own and parent's number.

        The first node of a later piece is also the last of the piece before; its depth is given as -1.
        """
        begin: dict[tuple[int, int], int] = defaultdict(int)
        for i, key in enumerate(zip(self.piece, self.start)):
            begin[key] |= 1 << i
        stack = [(name, -1, piece, 0, 0, members, -1) for (piece, name), members in begin.items()]
        count = 0
        while stack:
            name, parent, piece, depth, words, members, above = stack.pop()
            ending = members & self.ending[piece, depth]
            yield name, parent, -1 if piece and not depth else piece * PIECE + depth, words, members, ending, count, above
            left = members ^ ending
            while left:
                at = self.offsets[(left & -left).bit_length() - 1] + depth - self.first
                child = left & self.having[piece, depth, self.steps[at]]
                left ^= child
                stack.append((name + self.steps[at], name, piece, depth + 1, self.words[at], child, count))
            count += 1


def _bits(members: int) -> Iterator[int]:
    while members:
        low = members & -members
        yield low.bit_length() - 1
        members ^= low


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SHARD):
            yield batch.slice(at, SHARD)


_NODE = "name decimal(38,0), parent decimal(38,0), depth long, words long, conv_id long, n_convs long, ends_from long, ends string"


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of each shard with their members there and the ids that end at them, in order."""
    for part in _parts(batches):
        ids, last = part.column("conv_id").to_pylist(), part.column("last").to_pylist()
        rows = []
        for name, parent, depth, words, members, ending, _, _ in Shard(part).nodes():
            if depth >= 0:
                over = [ids[i] for i in _bits(ending) if last[i]]
                lowest = ids[(members & -members).bit_length() - 1]
                rows.append((name, max(parent, 0), depth, words, lowest, members.bit_count(), over[0] if over else None, ",".join(map(str, over)) or None))
        names, parents, *others = map(list, zip(*rows)) if rows else [[] for _ in range(8)]
        kinds = [pa.int64()] * 5 + [pa.string()]
        columns = [_decimals(names), _decimals(parents), *[pa.array(x, k) for x, k in zip(others, kinds)]]
        yield pa.RecordBatch.from_arrays(columns, names=["name", "parent", "depth", "words", "conv_id", "n_convs", "ends_from", "ends"])


def _subtree_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of a shard, what the shard's pieces own at it or below: saved words and leaves."""
    for part in _parts(batches):
        own, later = part.column("own").to_pylist(), part.column("later").to_pylist()
        owned = [{x["depth"]: (x["saved"], x["leaf"]) for x in of or ()} for of in own]
        names, depths, above, sums = [], [], [], []
        for name, _, depth, _, members, ending, _, parent in Shard(part).nodes():
            saved_words, leaves = owned[(members & -members).bit_length() - 1].get(depth, (0, 0))
            for i in _bits(ending):
                if later[i]:
                    saved_words, leaves = saved_words + later[i]["saved"], leaves + later[i]["leaf"]
            names.append(name)
            depths.append(depth)
            above.append(parent)
            sums.append([saved_words, leaves])
        for i in range(len(names) - 1, -1, -1):
            if above[i] >= 0:
                sums[above[i]][0] += sums[i][0]
                sums[above[i]][1] += sums[i][1]
        shown = [i for i, depth in enumerate(depths) if depth >= 0]
        columns = [_decimals([names[i] for i in shown]), *[pa.array([sums[i][k] for i in shown], pa.int64()) for k in (0, 1)]]
        yield pa.RecordBatch.from_arrays(columns, names=["name", "saved_tokens", "n_leaves"])


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list of ended conversations, whose parts come in order; one part is read at a time."""
    name, digest = None, hashlib.sha256()
    for batch in batches:
        done: list[tuple] = []
        for now, ends in zip(batch.column("name").to_pylist(), batch.column("ends").to_pylist()):
            if now != name:
                if name is not None:
                    done.append((name, digest.hexdigest()))
                name, digest = now, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], _NAME), pa.array([x[1] for x in done], pa.string())], names=["name", "ends_sha256"])
    if name is not None:
        yield pa.RecordBatch.from_arrays([pa.array([name], _NAME), pa.array([digest.hexdigest()])], names=["name", "ends_sha256"])


def _with_parent_ids(nodes: DataFrame) -> DataFrame:
    """Add each parent's conv_id. The few parents of very many nodes are sent to all tasks, the others shuffled."""
    total = nodes.count()
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    busy = parents.filter(F.col("n_children") > total * BUSY_SHARE).withColumn("busy", F.lit(True)).drop("n_children")
    tried = nodes.filter("depth > 0").join(F.broadcast(busy), "parent", "left")
    others = tried.filter("busy is null").drop("parent_conv_id").join(parents.drop("n_children"), "parent")
    root = nodes.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return tried.filter("busy").drop("busy").unionByName(others.drop("busy")).unionByName(root)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text), from the root without text downwards.

    Returns per node its conv_id (the smallest member), depth, parent_conv_id, n_convs
    (members), n_children, n_leaves (childless nodes at or below it), saved_tokens (words that
    need not be processed again at or below it, if shared turns are processed once) and
    ends_sha256, the digest of the ascending, comma-joined ids of conversations that end there.

    Turns go by number, null first, then by role, the first characters of their text and
    its hash; repeated turns count each time. Null role and text are empty. Rows without conv_id take no part.
    ``conversations`` may name conversations (conv_id) that have no turns and so end at the root. Without any
    conversation there is no node. Further columns are ignored.
    """
    pieces = saved(_pieces(turns.filter("conv_id is not null"), conversations), "trie-pieces")
    # Shards are runs of ids, so the lists of ended conversations only need to be put one after another.
    found = saved(pieces.repartitionByRange("conv_id", "piece").sortWithinPartitions("conv_id", "piece").mapInArrow(_shard_nodes, _NODE), "trie-shards")
    facts = [F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("words").alias("words")]
    merged = found.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), *facts)
    children = found.filter("depth > 0").select("parent", "name").distinct().groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = saved(merged.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")

    # A node's words and leaves are owned by its smallest member; a subtree's sum is what its members own there.
    piece = F.expr(f"greatest(depth - 1, 0) div {PIECE}").alias("piece")
    value = [((F.col("n_convs") - 1) * F.col("words")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf")]
    own = nodes.select("conv_id", piece, F.struct("depth", *value).alias("of")).groupBy("conv_id", "piece")
    own = own.agg(F.collect_list("of").alias("own"), F.sum("of.saved").alias("saved"), F.sum("of.leaf").alias("leaf"))
    weighed = pieces.join(own, ["conv_id", "piece"], "left")
    after = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(1, Window.unboundedFollowing)
    later = F.struct(*[F.coalesce(F.sum(c).over(after), F.lit(0)).alias(c) for c in ("saved", "leaf")])
    whole = (F.col("piece") == 0) & F.col("last")
    columns = ["conv_id", "piece", "start", "turns", "own"]
    alone = weighed.filter(whole).select(*columns, F.lit(None).cast("struct<saved: long, leaf: long>").alias("later"))
    sums = alone.union(weighed.filter(~whole).select(*columns, later.alias("later")))
    sums = sums.sortWithinPartitions("conv_id").mapInArrow(_subtree_sums, "name decimal(38,0), saved_tokens long, n_leaves long").groupBy("name").agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))

    ends = found.filter("ends is not null").select("name", "ends_from", "ends").repartition("name").sortWithinPartitions("name", "ends_from")
    ends = ends.mapInArrow(_end_digests, "name decimal(38,0), ends_sha256 string")
    whole_nodes = _with_parent_ids(nodes).join(sums, "name").join(ends, "name", "left")
    nobody = F.lit(hashlib.sha256().hexdigest())
    return whole_nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
