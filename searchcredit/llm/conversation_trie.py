"""Prefix trie of conversations: which openings are shared, and how many tokens sharing them saves.

Conversations are sorted by their turns and cut into ranges. Each range builds
one ternary search tree over its turns: a node has the next turn of the same
opening below it, and alternatives to its own turn, by their number in the
range's dictionary of turns, to both sides. The middle sequence of a sorted
range is inserted first, so the sides stay balanced.

An opening that lies wholly in one range is finished there. Only the openings
of a range's first and last conversation can go on in a neighbouring range.
These boundary nodes are few, and Spark merges them afterwards. However many
conversations share an opening, none of its members are gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.llm.mixing import word_count
from searchcredit.llm.storage import stored

RANGE_TURNS = 200_000

# A turn is known by two 64-bit hashes of its role and text.
SEQUENCES = "conv_id long, turns array<struct<a: long, b: long, words: long>>"

_NODES = pa.schema(
    [
        *((n, pa.int64()) for n in ("shard", "side", "depth")),
        *((n, pa.binary()) for n in ("key", "parent_key")),
        *((n, pa.int64()) for n in ("conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "words")),
        ("goes_on", pa.bool_()),
        *((n, pa.string()) for n in ("ends", "ends_sha256")),
    ]
)
_NODES_DDL = (
    "shard long, side long, depth long, key binary, parent_key binary, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, words long, goes_on boolean, ends string, ends_sha256 string"
)
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per conversation of a table of turns (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are in order of ``turn`` (null first), equal ones by role and text. A
    null role or text is empty. Rows with a null ``conv_id`` are left out, and
    other columns are not read. The texts themselves are left behind here: a
    conversation has 24 bytes per turn from now on.
    """
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    coded = turns.select(
        "conv_id",
        F.struct(
            place.alias("place"),
            F.xxhash64("role", "text").alias("a"),
            F.xxhash64(F.lit("turn"), "text", "role").alias("b"),
            word_count(F.col("text")).alias("words"),
        ).alias("turn"),
    )
    in_order = F.array_sort(F.collect_list("turn"))
    return coded.groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t.a.alias("a"), t.b.alias("b"), t.words.alias("words"))).alias("turns"))


class TernarySearchTree:
    """Sequences of turn numbers. Node 0 is the opening without turns; every node comes after its parent."""

    def __init__(self):
        self.turn, self.parent, self.depth, self.place = [-1], [-1], [0], [-1]
        self.lower, self.higher, self.below = [0], [0], [0]
        self.range: list[tuple[int, int]] = [(0, 0)]

    def insert(self, turns: list[int], start: int, members: tuple[int, int]) -> None:
        """Adds a sequence with the rows ``members`` that end there; ``start`` is where its turns stand in the range."""
        node = 0
        for offset, turn in enumerate(turns):
            links, at = self.below, node
            other = links[at]
            while other and self.turn[other] != turn:
                links, at = (self.lower if turn < self.turn[other] else self.higher), other
                other = links[at]
            if not other:
                other = links[at] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(node)
                self.depth.append(offset + 1)
                self.place.append(start + offset)
                self.range.append((0, 0))
                for side in (self.lower, self.higher, self.below):
                    side.append(0)
            node = other
        self.range[node] = members

    def path(self, turns: list[int]) -> list[int]:
        """The nodes of a sequence that was inserted, from the top."""
        nodes = [0]
        for turn in turns:
            node = self.below[nodes[-1]]
            while self.turn[node] != turn:
                node = self.lower[node] if turn < self.turn[node] else self.higher[node]
            nodes.append(node)
        return nodes


def range_nodes(shard: int, convs: np.ndarray, firsts: np.ndarray, turns: np.ndarray, words: np.ndarray) -> pa.Table:
    """All nodes of one range of sorted conversations.

    ``turns`` holds the turns of all conversations one after another, two
    numbers each, ``firsts`` where each conversation begins and the last ends.
    Boundary nodes carry a key, and only what their finished branches add up to.
    """
    _, codes = np.unique(turns, axis=0, return_inverse=True)
    codes, bounds = codes.reshape(-1).tolist(), firsts.tolist()
    sequence = lambda row: codes[bounds[row] : bounds[row + 1]]
    heads = [0] + [row for row in range(1, convs.size) if sequence(row) != sequence(row - 1)]
    ends = [*heads[1:], convs.size]

    tree = TernarySearchTree()
    waiting = [(0, len(heads))]
    while waiting:
        low, high = waiting.pop()
        if low < high:
            middle = (low + high) // 2
            tree.insert(sequence(heads[middle]), bounds[heads[middle]], (heads[middle], ends[middle]))
            waiting += [(low, middle), (middle + 1, high)]

    edges = [tree.path(sequence(0)), tree.path(sequence(convs.size - 1))]
    boundary = set(edges[0]) | set(edges[1])
    size = len(tree.turn)
    ids, counts = convs.tolist(), words.tolist()
    least = [min(ids[low:high], default=None) for low, high in tree.range]
    n_convs = [high - low for low, high in tree.range]
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    words_of = [counts[place] if place >= 0 else 0 for place in tree.place]
    for node in range(size - 1, -1, -1):
        if node not in boundary:
            leaves[node] = leaves[node] or 1
            saved[node] += (n_convs[node] - 1) * words_of[node]
        above = tree.parent[node]
        if above >= 0:
            n_convs[above] += n_convs[node]
            least[above] = least[node] if least[above] is None else min(least[above], least[node])
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            children[above] += node not in boundary

    keys = {}
    for edge in edges:
        digest = hashlib.md5()
        for node in edge:
            if node:
                digest.update(turns[tree.place[node]].tobytes())
            keys[node] = digest.digest()
    joined = lambda node: ",".join(map(str, ids[slice(*tree.range[node])]))

    def rows() -> Iterator[tuple]:
        for node in range(size):
            if node not in boundary:
                above = tree.parent[node]
                yield (
                    shard, None, tree.depth[node], None, keys.get(above), least[node], None if above in boundary else least[above],
                    n_convs[node], children[node], leaves[node], saved[node], None, None, None,
                    hashlib.sha256(joined(node).encode()).hexdigest(),
                )
        told = set()
        for side, edge in enumerate(edges):
            for node, following in zip(edge, [*edge[1:], None]):
                new = node not in told  # the second edge repeats the top of the first, to link what is below
                told.add(node)
                yield (
                    shard, side, tree.depth[node], keys[node], keys.get(tree.parent[node]), least[node], None,
                    *((n_convs[node], children[node], leaves[node], saved[node]) if new else (0, 0, 0, 0)), words_of[node],
                    following is not None, joined(node) if new and tree.range[node][1] else None, None,
                )

    columns = zip(*rows())
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODES)], schema=_NODES)


def _range_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows).combine_chunks()
    lists = table.column("turns").combine_chunks()
    firsts = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
    a, b, words = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
    convs = table.column("conv_id").to_numpy()
    yield from range_nodes(TaskContext.get().partitionId(), convs, firsts, np.column_stack([a, b]), words).to_batches(10_000)


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces, joined by commas; the pieces come in order and are not kept."""
    key, digest = None, None
    result = lambda: pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for own, piece in zip(batch.column("key").to_pylist(), batch.column("ends")):
            if own == key:
                digest.update(b",")
            else:
                if digest:
                    yield result()
                key, digest = own, hashlib.sha256()
            digest.update(piece.as_py().encode())
    if digest:
        yield result()


def prefix_trie(sequences: DataFrame, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations in ``sequences`` (see :data:`SEQUENCES`).

    ``conv_id``: the smallest member, a conversation that starts with the
    opening; ``depth``: its number of turns; ``parent_conv_id``: the ``conv_id``
    of the opening that is one turn shorter; ``n_convs``: its members;
    ``n_children``: the distinct openings that are one turn longer;
    ``n_leaves``: childless openings among it and all longer ones;
    ``saved_tokens``: words that need not be read again if each opening among
    these is read once; ``ends_sha256``: SHA-256 of the ids, ascending and joined by
    commas, of the conversations that end with it.

    A conversation may have no turns; it then ends at the top. Ids are unique
    and not null. An empty table gives no rows. A task holds one range of about
    ``range_turns`` turns, and one conversation at least.
    """
    spark = sequences.sparkSession
    sequences = stored(sequences.select("conv_id", "turns"), "turn-sequences")
    turns = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranges = max(-(-turns // range_turns), min(spark.sparkContext.defaultParallelism, -(-turns // 1000)), 1)
    dealt = sequences.repartitionByRange(ranges, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    nodes = stored(dealt.mapInArrow(_range_tries, _NODES_DDL), "range-tries")

    edges = nodes.where("key is not null")
    merged = edges.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.max("parent_key").alias("parent_key"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("words").alias("words"),
        F.max("goes_on").alias("goes_on"),
        F.min(F.struct("shard", "side")).alias("owner"),
    )
    merged = stored(merged, "merged-openings")
    # Each merged node counts on one edge only, for itself and all nodes above it there.
    alone = merged.select(
        "key",
        "owner",
        (~F.col("goes_on") & (F.col("n_children") == 0)).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("own_saved"),
    )
    placed = edges.select("shard", "side", "depth", "key").join(alone, "key")
    owned = (F.col("owner.shard") == F.col("shard")) & (F.col("owner.side") == F.col("side"))
    own = lambda column: F.when(owned, F.col(column)).otherwise(0).alias(column)
    counts = placed.select("shard", "side", "depth", "key", own("leaf"), own("own_saved"), owned.cast("long").alias("owned"))
    edge = Window.partitionBy("shard", "side").orderBy(F.desc("depth"))
    added = counts.select(
        "key",
        F.sum("leaf").over(edge).alias("leaf"),
        F.sum("own_saved").over(edge).alias("own_saved"),
        F.coalesce(F.lag("owned").over(edge), F.lit(0)).alias("child"),
    )
    added = added.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("leaf", "own_saved", "child")))

    pieces = edges.where("ends is not null").select("key", "shard", "ends")
    tasks = max(min(ranges, int(spark.conf.get("spark.sql.shuffle.partitions"))), 1)
    hashed = (
        pieces.repartition(tasks, "key").sortWithinPartitions("key", "shard").select("key", "ends").mapInArrow(_hashed_ends, "key binary, ends_sha256 string")
    )
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    top = (
        merged.join(added, "key")
        .join(hashed, "key", "left")
        .join(above, "parent_key", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            (F.col("n_children") + F.col("child")).alias("n_children"),
            (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
            (F.col("saved_tokens") + F.col("own_saved")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
    # A boundary node can have many finished children. Each range looks its own ones up, which spreads them.
    inner = nodes.where("key is null")
    known = edges.select("shard", "key").distinct().join(merged.select("key", F.col("conv_id").alias("above_conv_id")), "key")
    known = known.withColumnRenamed("key", "parent_key")
    attached = inner.where("parent_key is not null").drop("parent_conv_id").join(known, ["shard", "parent_key"])
    attached = attached.withColumnRenamed("above_conv_id", "parent_conv_id")
    return top.unionByName(inner.where("parent_key is null").select(_RESULT)).unionByName(attached.select(_RESULT))
