"""Which beginnings conversations share, as a tree of turns.

Each distinct sequence of first turns is a node; its members are the
conversations that begin so.  Training or serving members of a node together
reads its turns once instead of once for each.

Conversations are sorted by their turns and cut into ranges of about equal
size, so all but a few nodes lie within one range.  A task builds its range's
tree as a ternary search tree over turn numbers, the middle conversation
first, so that searches stay short, and adds up members, leaves and savings
from the newest node to the oldest.  Only nodes on the way to a range's first
or last conversation can continue in the ranges beside it; these are merged
afterwards.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrends.operators.sizing import broadcast_if_small, materialize

_TURN_CHARS = 20  # a turn's key: 120 bits of its role's and text's digest, in base 64

_NODE = (
    "conv {0}, depth long, parent_conv {0}, parent_key binary, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " ends array<{0}>, key binary, above array<binary>, letters long, tips long"
)


class TernaryTree:
    """A tree of turn numbers.  Node 0 is the root; every other node has a
    turn, a left and a right rival for its place, and a tree of what follows."""

    def __init__(self) -> None:
        self.turn, self.left, self.right, self.down, self.parent = [-1], [0], [0], [0], [0]

    def _add(self, turn: int, parent: int) -> int:
        for values, value in ((self.turn, turn), (self.left, 0), (self.right, 0), (self.down, 0), (self.parent, parent)):
            values.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> list[int]:
        """Add a sequence of turns and return its nodes, from the root on."""
        at, way = 0, [0]
        for turn in turns:
            place, links = at, self.down
            while links[place] and self.turn[links[place]] != turn:
                place = links[place]
                links = self.left if turn < self.turn[place] else self.right
            if not links[place]:
                links[place] = self._add(turn, at)
            at = links[place]
            way.append(at)
        return way


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1: the middle, then the middles of both halves, and so on."""
    ranges = deque([(0, n)])
    while ranges:
        low, high = ranges.popleft()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of conversations (``path, letters, least,
    members, ends``).  Nodes that may continue in another range get a ``key``,
    the same in each, and the keys of the nodes above."""
    if batches := [b for b in batches if b.num_rows]:
        rows = pa.Table.from_batches(batches)
        paths, ids, members = rows["path"].to_pylist(), rows["least"].to_pylist(), rows["members"].to_pylist()
        keys = np.frombuffer("".join(paths).encode(), dtype=f"S{_TURN_CHARS}")
        _, numbers = np.unique(keys, return_inverse=True)
        numbers, letters = numbers.tolist(), rows["letters"].combine_chunks().flatten().to_pylist()
        bounds = np.cumsum([0] + [len(p) // _TURN_CHARS for p in paths]).tolist()

        tree, least, n_convs, length, depth, end = TernaryTree(), [None], [0], [0], [0], {}
        for row in middle_first(len(paths)):
            way = tree.insert(numbers[bounds[row] : bounds[row + 1]])
            for d, node in enumerate(way):
                if node == len(least):
                    least.append(None)
                    n_convs.append(0)
                    length.append(letters[bounds[row] + d - 1])
                    depth.append(d)
                n_convs[node] += members[row]
                if least[node] is None or ids[row] < least[node]:
                    least[node] = ids[row]
            end[way[-1]] = row

        count = len(least)
        children, leaves, saved = [0] * count, [0] * count, [0] * count
        for node in range(count - 1, -1, -1):  # a node is newer than its parent
            leaves[node] = leaves[node] or 1
            saved[node] += (n_convs[node] - 1) * length[node]
            if node:
                parent = tree.parent[node]
                children[parent] += 1
                leaves[parent] += leaves[node]
                saved[parent] += saved[node]

        key, above = {0: b""}, {0: []}
        for row in (0, len(paths) - 1):
            at = 0
            for place, node in enumerate(tree.insert(numbers[bounds[row] : bounds[row + 1]])[1:]):
                turn = paths[row][place * _TURN_CHARS : (place + 1) * _TURN_CHARS].encode()
                key[node], above[node] = blake2b(key[at] + turn, digest_size=16).digest(), [*above[at], key[at]]
                at = node

        parents = [None, *tree.parent[1:]]
        inner = [None if p is None or p in key else least[p] for p in parents]
        ends = rows["ends"].combine_chunks().take(pa.array([end.get(node) for node in range(count)], pa.int64()))
        conv = rows.schema.field("least").type
        table = pa.table(
            {
                "conv": pa.array(least, conv),
                "depth": depth,
                "parent_conv": pa.array(inner, conv),
                "parent_key": pa.array([key.get(p) for p in parents], pa.binary()),
                "n_convs": n_convs,
                "n_children": children,
                "n_leaves": leaves,
                "saved_tokens": saved,
                "ends": ends,
                "key": pa.array([key.get(node) for node in range(count)], pa.binary()),
                "above": pa.array([above.get(node) for node in range(count)], pa.list_(pa.binary())),
                "letters": length,
                "tips": [int(not n) for n in children],
            }
        )
        yield from table.to_batches(max_chunksize=10_000)


def _merged(parts: DataFrame) -> DataFrame:
    """One row for each node that several ranges may have seen a part of.

    Sums over ranges count such a node once for each: as a child, as a leaf of
    ranges in which nothing follows it, and in the turn that even the first
    member has to read.  The surplus is taken from the node and those above.
    """
    sums = {c: F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens", "tips")}
    once = materialize(
        parts.groupBy("key").agg(
            F.min("conv").alias("conv"), *sums.values(), F.count(F.lit(1)).alias("ranges"), F.flatten(F.collect_list("ends")).alias("ends"),
            *(F.first(c).alias(c) for c in ("depth", "parent_key", "above", "letters")),
        )
    )
    shared = once.where("ranges > 1")
    tips = F.col("tips") - (F.col("n_children") == 0).cast("long")
    upward = shared.select(
        F.explode(F.concat("above", F.array("key"))).alias("key"),
        F.lit(0).alias("children"), tips.alias("leaves"), ((F.col("ranges") - 1) * F.col("letters")).alias("read"),
    )
    as_child = shared.where("depth > 0").select(
        F.col("parent_key").alias("key"), (F.col("ranges") - 1).alias("children"), F.lit(0).alias("leaves"), F.lit(0).alias("read")
    )
    surplus = upward.unionByName(as_child).groupBy("key").agg(*(F.sum(c).alias(c) for c in ("children", "leaves", "read")))
    less = lambda c: F.coalesce(F.col(c), F.lit(0))
    return once.join(surplus, "key", "left").withColumns(
        {
            "n_children": F.col("n_children") - less("children"),
            "n_leaves": F.col("n_leaves") - less("leaves"),
            "saved_tokens": F.col("saved_tokens") + less("read"),
        }
    )


def _turn_key(role: Column, text: Column) -> Column:
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    return F.substring(F.base64(digest), 1, _TURN_CHARS)


def conversation_trie(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per node: the smallest member's id, ``depth`` in turns,
    ``parent`` (the parent's smallest member, null for the root), ``n_convs``
    members, ``n_children``, ``n_leaves`` (nodes without children in the
    subtree, itself included), ``saved_tokens`` (code points that members need
    not read again, summed over the subtree) and ``ends``, the conversations
    that end here, in order.

    Turns go by number, null first; turns of equal number go in an order that
    depends on their content.  A null role or text counts as empty; a row whose
    number, role and text are all null is no turn and only keeps its
    conversation as a member of the root.  Rows without a conversation's id are
    left out, and an empty table has no nodes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(turn_col).alias("turn"), _turn_key(role, text).alias("key"), F.length(text).alias("letters"))
    real = F.col(turn_col).isNotNull() | F.col(role_col).isNotNull() | F.col(text_col).isNotNull()
    kind = turns.schema[id_col].dataType.simpleString()
    told = turns.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(F.when(real, turn))).alias("turns"))
    told = told.select("id", F.array_join("turns.key", "").alias("path"), F.col("turns.letters").alias("letters"))
    distinct = told.groupBy("path").agg(
        F.first("letters").alias("letters"), F.min("id").alias("least"), F.count(F.lit(1)).alias("members"), F.sort_array(F.collect_list("id")).alias("ends")
    )
    ranges = distinct.repartitionByRange("path").sortWithinPartitions("path")
    nodes = materialize(ranges.mapInArrow(_range_nodes, _NODE.format(kind)))
    merged = materialize(_merged(nodes.where("key IS NOT NULL")))
    known = broadcast_if_small(merged.select(F.col("key").alias("parent_key"), F.col("conv").alias("merged_conv")), materialized=True)
    columns = ["conv", "depth", "parent_conv", "parent_key", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    whole = merged.withColumn("parent_conv", F.lit(None).cast(kind)).select(*columns)
    return (
        nodes.where("key IS NULL").select(*columns).unionByName(whole).join(known, "parent_key", "left")
        .select(
            F.col("conv").alias(id_col), "depth", F.coalesce("parent_conv", "merged_conv").alias("parent"),
            "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", F.array().cast(f"array<{kind}>")).alias("ends"),
        )
    )
