"""The tree of conversation openings: which turns conversations share, and what sharing saves.

A node stands for the first turns of one or more conversations, turn by turn from the root,
which has none. Storing the conversations as this tree keeps a turn once where they agree.

Turns become 20-byte codes, so a conversation is a string of codes. Equal conversations are
counted first, then their strings are sorted over ranges. Each range builds a ternary search
tree over turns numbered by a dictionary of its own, its strings inserted medians first to keep
it balanced. A walk from the newest entries back adds up members, leaves and savings. The nodes
that a range shares with its neighbours are the few along its first and last strings; these are
added up over all ranges.

Defined cases: rows without conv_id are left out; a null turn number comes first and equal ones
go by role and text; null roles and texts are empty; extra columns are ignored; no conversations
give no nodes. A conversation's codes, 20 bytes a turn, must fit into a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.text import kept

CODE = 20
# Conversation ids joined into one string before they are sorted, and turns in one range.
IDS_AT_ONCE = 4096
TURNS_PER_RANGE = 50_000

NODES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")


def in_order(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) with turns numbered from 0 and no nulls."""
    blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    turns = turns.where("conv_id is not null").select("conv_id", "turn", blank("role"), blank("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return turns.withColumn("turn", F.row_number().over(order) - 1)


def _code(role: str, text: str) -> Column:
    """A turn's hash and the length of its text, in 40 hex digits."""
    named = F.concat(F.length(role).cast("string"), F.lit(":"), F.col(role), F.col(text))
    return F.concat(F.md5(named), F.lpad(F.hex(F.length(text)), 8, "0"))


def coded(turns: DataFrame) -> DataFrame:
    """(conv_id, path): the codes of each conversation's turns, in order."""
    turns = in_order(turns).select("conv_id", F.struct("turn", _code("role", "text").alias("code")).alias("turn"))
    codes = F.sort_array(F.collect_list("turn"))["code"]
    return turns.groupBy("conv_id").agg(F.unhex(F.array_join(codes, "")).alias("path"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path, with a digest of its conversation ids, from rows sorted by path."""
    schema = pa.schema([("path", pa.binary()), ("n", pa.int64()), ("least", pa.int64()), ("ends", pa.string())])
    rows = (row for batch in batches for row in batch.to_pylist())
    out = []
    for path, parts in groupby(rows, lambda r: r["path"]):
        digest, n, least = hashlib.sha256(), 0, None
        for part in parts:
            digest.update((("," if n else "") + part["ids"]).encode())
            n, least = n + part["n"], part["least"] if least is None else least
        out.append({"path": path, "n": n, "least": least, "ends": digest.hexdigest()})
        if len(out) == 10_000:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    yield pa.RecordBatch.from_pylist(out, schema)


class TernaryTree:
    """A ternary search tree of number sequences; entry 0 is the root, the empty sequence."""

    def __init__(self):
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.lower, self.higher, self.first = [0], [0], [0]

    def _search(self, sequence, add: bool) -> list[int]:
        """The entries along ``sequence``, as far as they are there or added."""
        along = [0]
        for turn in sequence:
            side, at = self.first, along[-1]
            while side[at] and self.turn[side[at]] != turn:
                at = side[at]
                side = self.lower if turn < self.turn[at] else self.higher
            if not side[at]:
                if not add:
                    break
                side[at] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(along[-1])
                self.depth.append(len(along))
                for links in (self.lower, self.higher, self.first):
                    links.append(0)
            along.append(side[at])
        return along

    def insert(self, sequence) -> int:
        return self._search(sequence, True)[-1]

    def find(self, sequence) -> list[int]:
        """The entries of the longest known start of ``sequence``, the root first."""
        return self._search(sequence, False)


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each of the first ``depth`` starts of a path, the empty one first."""
    digest, keys = hashlib.md5(), []
    for i in range(depth):
        keys.append(digest.digest())
        digest.update(path[CODE * i:CODE * (i + 1)])
    return keys


def _range_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one range: whole ones, and parts of those shared with its neighbours."""
    rows = rows.sort_by("path")
    paths, sides, counts, least_ids, digests = (rows[c].to_pylist() for c in ("path", "side", "n", "least", "ends"))
    codes, numbers = np.unique(np.frombuffer(b"".join(paths), f"V{CODE}"), return_inverse=True)
    cuts = np.cumsum([0, *(len(path) // CODE for path in paths)])
    sequences = [numbers[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])]
    own = [i for i, side in enumerate(sides) if side == 0]
    tree, ends = TernaryTree(), {}
    for i in medians_first(len(own)):
        ends[tree.insert(sequences[own[i]])] = own[i]

    # The neighbours' nearest strings show which nodes are theirs too.
    keys, seen, goes_on = {}, set(), -1
    for i, side in enumerate(sides):
        if side:
            along = tree.find(sequences[i])
            keys.update(zip(along, _prefix_keys(paths[i], len(along))))
            if side < 0:
                seen = set(along)
            else:
                goes_on = along[-1]

    size = len(tree.turn)
    lengths = [int.from_bytes(code.tobytes()[16:]) for code in codes]
    members, children, leaves, saved = ([0] * size for _ in range(4))
    least = [None] * size
    for node in reversed(range(size)):
        if node in ends:
            at = ends[node]
            members[node] += counts[at]
            least[node] = least_ids[at] if least[node] is None else min(least[node], least_ids[at])
        if not tree.first[node] and node != goes_on:
            leaves[node] = 1
        if node:
            # A turn is stored once, by the first range that has the node.
            up, new = tree.parent[node], node not in seen
            saved[node] += lengths[tree.turn[node]] * (members[node] - new)
            members[up] += members[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
            children[up] += new
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    return pa.table({
        "node": pa.array([keys.get(i) for i in range(size)], pa.binary()),
        "parent": pa.array([keys.get(up) for up in tree.parent], pa.binary()),
        "depth": pa.array(tree.depth, pa.int64()),
        "conv_id": pa.array(least, pa.int64()),
        "parent_conv_id": pa.array([None if up < 0 or up in keys else least[up] for up in tree.parent], pa.int64()),
        "n_convs": pa.array(members, pa.int64()),
        "n_children": pa.array(children, pa.int64()),
        "n_leaves": pa.array(leaves, pa.int64()),
        "saved_tokens": pa.array(saved, pa.int64()),
        "ends_sha256": pa.array([digests[ends[i]] if i in ends else None for i in range(size)], pa.string()),
    })


def _in_ranges(paths: DataFrame) -> DataFrame:
    """Different paths with their counts, sorted over ranges, and each range's nearest outside it."""
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    parts = paths.groupBy("path", F.shiftright("conv_id", IDS_AT_ONCE.bit_length() - 1)).agg(
        ids.alias("ids"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"))
    parts = kept(parts.select("path", "ids", "n", "least"), "conversations-parts")
    turns = (parts.agg(F.sum(F.length("path"))).first()[0] or 0) // CODE
    ranged = parts.repartitionByRange(turns // TURNS_PER_RANGE + 1, "path").sortWithinPartitions("path", "least")
    ranged = ranged.mapInArrow(_digests, "path binary, n long, least long, ends string")
    ranged = kept(ranged.withColumn("range", F.spark_partition_id()), "conversations-ranged")

    # One row for each range.
    borders = ranged.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("range")
    nearest = F.array(F.struct(F.lit(-1).alias("side"), F.lag("last").over(order).alias("path")),
                      F.struct(F.lit(1).alias("side"), F.lead("first").over(order).alias("path")))
    nearest = borders.select("range", nearest.alias("near")).select("range", F.inline("near")).where("path is not null")
    return ranged.withColumn("side", F.lit(0)).unionByName(nearest, allowMissingColumns=True)


def conversation_tree(turns: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree over (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation that starts with the node's turns and ``n_convs``
    their number. ``n_children`` nodes follow it directly and ``n_leaves`` nodes below or at it
    end without any. ``saved_tokens`` is the text, in code points, that the tree stores once
    instead of once for each conversation, at the node and below. ``ends_sha256`` stands for the
    conversations that end there. ``turnless`` names conversations that count even without turns.
    """
    paths = coded(turns)
    if turnless is not None:
        ids = turnless.where("conv_id is not null").select("conv_id").distinct()
        paths = paths.join(ids, "conv_id", "full").withColumn("path", F.coalesce("path", F.unhex(F.lit(""))))
    nodes = _in_ranges(paths).groupBy("range").applyInArrow(_range_nodes, NODES)
    nodes = kept(nodes, "conversations-nodes")
    shared = nodes.where("node is not null").groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"))
    shared = kept(shared, "conversations-shared")
    single = nodes.where("node is null")
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below_shared = single.where("parent is not null").drop("parent_conv_id").unionByName(shared).join(parents, "parent", "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return single.where("parent is null").select(*columns, ends).unionByName(below_shared.select(*columns, ends))
