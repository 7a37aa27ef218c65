"""Which conversations begin alike, as a tree of their shared openings.

Each turn gets a number of fixed width, so a conversation is a string of bytes
and conversations that begin alike share a prefix. The strings are sorted over
the cluster, and each task files its range in an adaptive radix tree: nodes grow
with their number of branches, and a stretch without a branch is one edge. Only
depths that lie between two turns are nodes of the result.

A node whose conversations lie in several tasks is put together from what each
task saw. Those nodes are prefixes of a range's first or last string, so there
are few. What may be counted once only (the node itself, and whether it has
children) is counted by the task that has the node's last conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.shared import text_or_empty
from termwise.operators.relational import bounded_broadcast
from termwise.sources.sinks import checkpointed

#: Bytes of a turn's number.
WIDTH = 16
_COLUMNS = ("node binary, parent binary, conv long, depth long, parent_conv long, n_convs long, n_children long, "
            "n_leaves long, saved_chars long, run int, ends array<long>")


class Branches:
    """Children by their next byte: a list of up to 16 bytes, then a table of places for up to 48, then one slot a byte."""

    __slots__ = ("keys", "slots")

    def __init__(self) -> None:
        self.keys, self.slots = bytearray(), []

    def get(self, byte: int) -> Edge | None:
        if len(self.slots) == 256:
            return self.slots[byte]
        at = self.keys.find(byte) if len(self.slots) <= 16 else self.keys[byte] - 1
        return self.slots[at] if at >= 0 else None

    def put(self, byte: int, child: Edge) -> None:
        """Adds or replaces the child at ``byte``, in the next larger layout if this one is full."""
        if len(self.slots) == 256:
            self.slots[byte] = child
            return
        at = self.keys.find(byte) if len(self.slots) <= 16 else self.keys[byte] - 1
        if at >= 0:
            self.slots[at] = child
        elif len(self.slots) < 16:
            self.keys.append(byte)
            self.slots.append(child)
        elif len(self.slots) < 48:
            if len(self.slots) == 16:
                places = bytearray(256)
                for place, key in enumerate(self.keys, 1):
                    places[key] = place
                self.keys = places
            self.slots.append(child)
            self.keys[byte] = len(self.slots)
        else:
            self.slots = [self.slots[p - 1] if p else None for p in self.keys]
            self.slots[byte] = child

    def __iter__(self) -> Iterator[Edge]:
        return (child for child in self.slots if child is not None)


class Edge:
    """Bytes ``start`` to ``end`` of the string ``key``, the branches after them, and the rows that end there."""

    __slots__ = ("key", "start", "end", "below", "rows")

    def __init__(self, key: bytes, start: int, end: int) -> None:
        self.key, self.start, self.end, self.below, self.rows = key, start, end, Branches(), []


def _common(a: bytes, b: bytes, start: int, end: int) -> int:
    """Where ``a`` and ``b``, equal up to ``start``, first differ before ``end``."""
    end = min(end, len(a), len(b))
    if a[start:end] == b[start:end]:
        return end
    x, y = (np.frombuffer(s, np.uint8, end - start, start) for s in (a, b))
    return start + int(np.argmax(x != y))


def radix_tree(keys: list[bytes]) -> Edge:
    """The adaptive radix tree of the strings; ``rows`` are their places in the list."""
    root = Edge(b"", 0, 0)
    for row, key in enumerate(keys):
        at = root
        while len(key) > at.end:
            child = at.below.get(key[at.end])
            if child is None:
                child = Edge(key, at.end, len(key))
                at.below.put(key[at.end], child)
            elif (fork := _common(key, child.key, child.start, child.end)) < child.end:
                upper = Edge(child.key, child.start, fork)
                child.start = fork
                upper.below.put(child.key[fork], child)
                at.below.put(key[at.end], upper)
                child = upper
            at = child
        at.rows.append(row)
    return root


@dataclass
class Range:
    """One task's conversations in order, and how many turns its first and its last share with the ranges next to it (-1: none there)."""

    keys: list[bytes]
    convs: list[int]
    chars: list[np.ndarray]
    run: int
    before: int
    after: int

    def nodes(self) -> Iterator[tuple]:
        """One row for each turn-aligned depth of the tree, children before their parents."""
        self.out: list[list] = []
        self.first = self._path_ids(self.keys[0], self.before)
        self.last = self._path_ids(self.keys[-1], self.after)
        seen: dict[int, tuple] = {}
        todo = [(radix_tree(self.keys), False)]
        while todo:
            edge, done = todo.pop()
            if not done:
                todo.append((edge, True))
                todo += ((child, False) for child in edge.below)
                continue
            below = [seen.pop(id(child)) for child in edge.below]
            convs = [self.convs[r] for r in edge.rows]
            state = (len(convs) + sum(b[0] for b in below), min(convs + [b[1] for b in below]),
                     min(edge.rows[:1] + [b[2] for b in below]), max(edge.rows[-1:] + [b[3] for b in below]),
                     sum(b[4] for b in below), sum(b[5] for b in below), [k for b in below for k in b[6]])
            top = edge.start // WIDTH + 1 if edge.end else 0
            for depth in range(edge.end // WIDTH, top - 1, -1):
                state = self._emit(depth, convs if depth * WIDTH == edge.end else [], *state)
            seen[id(edge)] = state
        return map(tuple, self.out)

    @staticmethod
    def _path_ids(key: bytes, depth: int) -> list[bytes]:
        running, ids = xxhash.xxh3_128(), []
        for at in range(depth + 1):
            running.update(key[(at - 1) * WIDTH: at * WIDTH] if at else b"")
            ids.append(running.digest())
        return ids

    def _emit(self, depth: int, ends: list[int], n: int, conv: int, low: int, high: int, leaves: int, saved: int, children: list[int]) -> tuple:
        """Writes the node and returns what its parent has to know of it."""
        goes_on = high == len(self.keys) - 1 and depth <= self.after
        node = self.last[depth] if goes_on else self.first[depth] if low == 0 and depth <= self.before else None
        chars = int(self.chars[low][depth - 1]) if depth else 0
        saved += (n if goes_on else n - 1) * chars
        leaves += not goes_on and len(self.keys[high]) == depth * WIDTH
        for child in children:
            self.out[child][1], self.out[child][4] = node, None if node else conv
        closed = sum(not self.out[child][-1] for child in children)
        self.out.append([node, None, conv, depth, None, n, closed, leaves, saved, self.run, sorted(ends), goes_on])
        return n, conv, low, high, leaves, saved, [len(self.out) - 1]


def _ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = [b for b in batches if len(b)]
    if parts:
        rows = pd.concat(parts)
        found = Range(list(rows.key), rows.conv.tolist(), list(rows.chars), *(int(rows[c].iloc[0]) for c in ("run", "before", "after")))
        names = [c.split()[0] for c in _COLUMNS.split(", ")]
        made = [row[:-1] for row in found.nodes()]
        for at in range(0, len(made), 10_000):
            yield pd.DataFrame(made[at: at + 10_000], columns=names).astype({"parent_conv": "Int64"})


def _edges_of_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    first = last = None
    for batch in batches:
        if len(batch):
            first = batch.iloc[[0]] if first is None else first
            last = batch.iloc[[-1]]
    if first is not None:
        yield pd.DataFrame({"run": first.run.tolist(), "first": first.key.tolist(), "last": last.key.tolist()})


@F.pandas_udf(T.IntegerType())
def _shared_turns(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([-1 if x is None or y is None else _common(x, y, 0, len(x)) // WIDTH for x, y in zip(a, b)], dtype="int32")


@dataclass(frozen=True)
class Trie:
    """``nodes``: one row for each distinct opening, named by its smallest conversation ``conv_id`` and its ``depth`` in turns.
    ``ends``: the conversations that end at a node, as sorted arrays; a node's arrays follow each other by ``run``."""

    nodes: DataFrame
    ends: DataFrame


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> Trie:
    """The tree of all distinct openings of conversations, from the empty one on.

    Nodes have ``parent_conv_id``, the parent's ``conv_id`` (null for the root);
    ``n_convs`` that begin so; ``n_children``; ``n_leaves``, the childless nodes
    from here down; and ``saved_chars``, what storing each opening from here down
    once instead of once a conversation saves.

    Turns are ordered by ``turn``, null first, then by content. Null roles and
    texts are empty. Conversation ids are integers; rows without one are left
    out. ``conversations`` may name ids that have no turns, which end at the
    root. Repeated rows are turns of their own. Empty tables give no nodes. A
    conversation's turns reach one task as 20 bytes each, never as text.
    """
    session = turns.sparkSession
    role, text = text_or_empty(role_col), text_or_empty(text_col)
    turn_id = F.unhex(F.md5(F.concat_ws(":", F.char_length(role), role, text)))
    numbered = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.struct(F.col(turn_col).alias("turn"), turn_id.alias("id"), F.char_length(text).alias("chars")).alias("t"))
    if conversations is not None:
        numbered = numbered.unionByName(conversations.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long").alias("conv")), allowMissingColumns=True)
    whole = numbered.groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("t"))
    key = F.unhex(F.array_join(F.transform("t.id", F.hex), ""))
    keyed = whole.select(F.coalesce(key, F.lit(b"")).alias("key"), "conv", F.col("t.chars").alias("chars"))
    tasks = int(session.conf.get("spark.sql.shuffle.partitions"))
    ordered = checkpointed(keyed.repartitionByRange(tasks, "key", "conv").sortWithinPartitions("key", "conv").withColumn("run", F.spark_partition_id()))

    # Two rows for each task: small enough to be ordered in one.
    line = Window.orderBy("run")
    edges = ordered.select("run", "key").mapInPandas(_edges_of_ranges, "run int, first binary, last binary")
    shared = edges.select("run", F.lag("last").over(line).alias("left"), "first", "last", F.lead("first").over(line).alias("right")).select(
        "run", _shared_turns("left", "first").alias("before"), _shared_turns("last", "right").alias("after"))
    placed = ordered.join(F.broadcast(shared), "run")
    seen = checkpointed(placed.select("key", "conv", "chars", "run", "before", "after").mapInPandas(_ranges, _COLUMNS))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    split = checkpointed(seen.where("node is not null").groupBy("node", "depth").agg(F.min("conv").alias("conv"), F.first("parent").alias("parent"), *sums))
    names = bounded_broadcast(split.select(F.col("node").alias("of"), F.col("conv").alias("named")))
    columns = ["conv", "depth", "parent", "parent_conv", *("n_convs", "n_children", "n_leaves", "saved_chars")]
    nodes = (seen.where("node is null").select(columns).unionByName(split.withColumn("parent_conv", F.lit(None).cast("long")).select(columns))
             .join(names, F.col("parent") == F.col("of"), "left")
             .select(F.col("conv").alias("conv_id"), "depth", F.coalesce("parent_conv", "named").alias("parent_conv_id"), *columns[4:]))
    ends = (seen.where(F.size("ends") > 0).join(names, F.col("node") == F.col("of"), "left")
            .select(F.coalesce("named", "conv").alias("conv_id"), "depth", "run", "ends"))
    return Trie(nodes, ends)


def _running_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest for each run of rows of the same node, without holding its conversations."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conv, depth, ends in zip(batch.conv_id, batch.depth, batch.ends):
            if (conv, depth) != node:
                done += [] if node is None else [(*node, digest.hexdigest())]
                node, digest = (conv, depth), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ends.tolist())).encode())
        yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])


def node_digests(trie: Trie) -> DataFrame:
    """The tree's nodes with ``ends_sha256``, a digest of the ids of the conversations that end there, in ascending order, joined by commas."""
    ends = trie.ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "run")
    digests = ends.mapInPandas(_running_digests, "conv_id long, depth long, ends_sha256 string")
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").fillna({"ends_sha256": hashlib.sha256().hexdigest()})
