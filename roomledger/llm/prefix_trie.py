"""A trie of conversations: which beginnings they share, and what sharing saves.

Conversations are sorted by their turns and cut into shards.  Each shard numbers
its turns with a dictionary of its own and keeps them in a ternary search tree, into
which the sequences go median first, so that it stays balanced.

A node is complete unless it lies on the first or last path of its shard; neighbours
may have a part of those.  They are few, and one pass in order merges them.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.session import shared_dir

#: A turn is known by so many bytes of the SHA-256 of its role and text.
TURN_BYTES = 16
#: A shard ends once it has so many turns.
SHARD_TURNS = 200_000

_COUNTS = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_PARTS = f"{_COUNTS}, ends_sha256 string, parent_conv_id long, parent_part long, part long, turn binary, size long, ends binary"
_NODES = f"{_COUNTS}, ends_sha256 string, parent_part long, part long"


def turn_paths(sequences: DataFrame) -> DataFrame:
    """Each conversation as the joined digests of its turns, with the bytes of their texts."""
    text = lambda turn, name: F.coalesce(turn[name], F.lit(""))
    digest = lambda t: F.substring(F.sha2(F.concat(F.length(text(t, "role")).cast("string"), F.lit(":"), text(t, "role"), text(t, "text")), 256), 1, 2 * TURN_BYTES)
    turns = F.coalesce("turns", F.array().cast(sequences.schema["turns"].dataType))
    return sequences.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.octet_length(text(t, "text")).cast("long")).alias("sizes"),
    )


class SearchTree:
    """A ternary search tree over turn numbers; each node is one of the trie."""

    def __init__(self):
        self.turn, self.low, self.same, self.high, self.parent, self.depth = [-1], [0], [0], [0], [-1], [0]
        self.size, self.convs, self.least = [0], [0], [np.iinfo(np.int64).max]
        self.ends: dict[int, np.ndarray] = {}

    def _new(self, turn: int, size: int, parent: int) -> int:
        for column, value in zip(
            (self.turn, self.low, self.same, self.high, self.parent, self.depth, self.size, self.convs, self.least),
            (turn, 0, 0, 0, parent, self.depth[parent] + 1, size, 0, np.iinfo(np.int64).max),
        ):
            column.append(value)
        return len(self.turn) - 1

    def _child(self, parent: int, turn: int, size: int) -> int:
        """The node of ``turn`` below ``parent``, added if there is none."""
        side, at = self.same, parent  # where the search came from
        while node := side[at]:
            if turn == self.turn[node]:
                return node
            side, at = (self.low if turn < self.turn[node] else self.high), node
        side[at] = self._new(turn, size, parent)
        return side[at]

    def insert(self, turns: list[int], sizes: list[int], conv_ids: np.ndarray) -> list[int]:
        """Add conversations with the same turns; returns the nodes on their path."""
        node, path, least = 0, [0], int(conv_ids.min())
        for turn, size in zip(turns, sizes):
            node = self._child(node, turn, size)
            path.append(node)
        for node in path:
            self.convs[node] += len(conv_ids)
            self.least[node] = min(self.least[node], least)
        self.ends[node] = conv_ids
        return path


def median_first(count: int) -> Iterator[int]:
    """The numbers below ``count``, each before those of its left and right half."""
    ranges = deque([(0, count)])
    while ranges:
        low, high = ranges.popleft()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def decimal_list(conv_ids: np.ndarray) -> bytes:
    return ",".join(map(str, np.sort(conv_ids).tolist())).encode()


def shard_nodes(paths: list[bytes], sizes: list[np.ndarray], conv_ids: np.ndarray, first_part: int) -> list[dict]:
    """The nodes of one shard, whose conversations are sorted by path and id.

    Those on its first and last path come last, in order, and are parts to merge:
    they count what lies below them except for other such parts.
    """
    new = [i for i, p in enumerate(paths) if i == 0 or p != paths[i - 1]]
    groups = list(zip(new, [*new[1:], len(paths)]))
    turns = np.frombuffer(b"".join(paths[i] for i in new), dtype=f"S{TURN_BYTES}")
    names, numbers = np.unique(turns, return_inverse=True)
    cuts = np.concatenate([[0], np.cumsum([len(paths[i]) // TURN_BYTES for i in new])])
    tree, edges = SearchTree(), {}
    for g in median_first(len(groups)):
        a, b = groups[g]
        path = tree.insert(numbers[cuts[g] : cuts[g + 1]].tolist(), sizes[a].tolist(), conv_ids[a:b])
        if g in (0, len(groups) - 1):
            edges[g] = path
    on_edge = dict.fromkeys([*edges[0], *edges[len(groups) - 1]])  # in order, without repeats
    part = {node: first_part + k for k, node in enumerate(on_edge)}

    total = len(tree.turn)
    children, leaves, saved = [0] * total, [0] * total, [0] * total
    for node in range(total - 1, -1, -1):  # a node comes after its parent
        if node in part:
            continue
        parent = tree.parent[node]
        leaves[node] += not children[node]
        saved[node] += (tree.convs[node] - 1) * tree.size[node]
        children[parent] += 1
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]

    def row(node: int) -> dict:
        parent = tree.parent[node]
        ends = decimal_list(tree.ends.get(node, np.zeros(0, np.int64)))
        out = {"conv_id": tree.least[node], "depth": tree.depth[node], "n_convs": tree.convs[node], "n_children": children[node], "n_leaves": leaves[node], "saved_tokens": saved[node]}
        if node in part:
            turn = names[tree.turn[node]].ljust(TURN_BYTES, b"\0") if node else b""
            return out | {"part": part[node], "turn": turn, "size": tree.size[node], "ends": ends}
        known = {"parent_part": part[parent]} if parent in part else {"parent_conv_id": tree.least[parent]}
        return out | known | {"ends_sha256": hashlib.sha256(ends).hexdigest()}

    return [row(node) for node in range(total) if node not in part] + [row(node) for node in on_edge]


@dataclass
class OpenNode:
    """A node whose parts may not all have come yet."""

    turn: bytes
    size: int
    parts: list[int] = field(default_factory=list)
    least: int = np.iinfo(np.int64).max
    sums: np.ndarray = field(default_factory=lambda: np.zeros(4, dtype=np.int64))
    ends: hashlib._hashlib.HASH = field(default_factory=hashlib.sha256)
    ended: bool = False


def merge_parts(parts: Iterator[dict]) -> Iterator[dict]:
    """Join the parts of each node, given in order.

    Each path begins at the root, so a part belongs to the open node at its depth if
    the turn is the same, and else closes all nodes from there on.  There is a row for
    each part with its node's ``conv_id``; the first one of a node has the rest too.
    """
    stack: list[OpenNode] = []

    def close(depth: int) -> Iterator[dict]:
        while len(stack) > depth:
            node = stack.pop()
            convs, children, leaves, saved = node.sums.tolist()
            leaves, saved = leaves + (not children), saved + (convs - 1) * node.size
            above = stack[-1].parts[0] if stack else None
            if stack:
                stack[-1].sums += (0, 1, leaves, saved)
            whole = {"depth": len(stack), "n_convs": convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": node.ends.hexdigest(), "parent_part": above}
            yield {"part": node.parts[0], "conv_id": node.least} | whole
            yield from ({"part": p, "conv_id": node.least} for p in node.parts[1:])

    for part in parts:
        depth = part["depth"]
        if len(stack) <= depth or stack[depth].turn != part["turn"]:
            yield from close(depth)
            stack.append(OpenNode(part["turn"], part["size"]))
        node = stack[depth]
        node.parts.append(part["part"])
        node.least = min(node.least, part["conv_id"])
        node.sums += [part[c] for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
        if part["ends"]:
            node.ends.update(b"," * node.ended + part["ends"])
            node.ended = True
    yield from close(0)


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one on.

    ``sequences`` has ``conv_id`` and ``turns``, an array of structs with ``role`` and
    ``text`` in order.  Null roles and texts are empty, and so are null turns: such a
    conversation belongs to the root alone.  Rows without a ``conv_id`` are left out;
    rows that repeat one count each time.  Without any row there is no node.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (below it, or itself),
    ``saved_tokens`` (bytes of text that need not be repeated, below it and in its own
    last turn) and ``ends_sha256`` (of the ids of conversations that end there).
    """
    shared_dir(sequences.sparkSession)
    schema, merged_schema = _arrow(_PARTS), _arrow(_NODES)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_part = TaskContext.get().partitionId() << 40
        paths, sizes, ids, held = [], [], [], 0

        def shard() -> Iterator[pa.RecordBatch]:
            nonlocal next_part
            rows = shard_nodes(paths, sizes, np.array(ids, dtype=np.int64), next_part)
            next_part = max(r.get("part", 0) for r in rows) + 1
            yield from _batches(iter(rows), schema)

        for batch in batches:
            for path, size, conv_id in zip(*(batch.column(c) for c in ("path", "sizes", "conv_id"))):
                paths.append(path.as_py())
                sizes.append(size.values.to_numpy())
                ids.append(conv_id.as_py())
                held += len(sizes[-1]) + 1
                if held >= SHARD_TURNS:
                    yield from shard()
                    paths, sizes, ids, held = [], [], [], 0
        if paths:
            yield from shard()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(merge_parts(row for batch in batches for row in batch.to_pylist()), merged_schema)

    in_order = turn_paths(sequences).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = in_order.mapInArrow(build, _PARTS).checkpoint()
    # a few for each shard, so one task takes them all; it holds a single path at a time
    parts = found.where(F.col("part").isNotNull()).repartition(1).sortWithinPartitions("part")
    merged = parts.mapInArrow(merge, _NODES).checkpoint()

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = found.where(F.col("part").isNull())
    below = inner.where(F.col("parent_part").isNotNull()).drop("parent_conv_id")
    edge = merged.where(F.col("depth").isNotNull())
    names = merged.select(F.col("part").alias("parent_part"), F.col("conv_id").alias("parent_conv_id"))
    shared = ["parent_part", *(c for c in columns if c != "parent_conv_id")]
    joined = below.select(*shared).unionByName(edge.select(*shared)).join(names, "parent_part", "left")
    return inner.where(F.col("parent_part").isNull()).select(*columns).unionByName(joined.select(*columns))
