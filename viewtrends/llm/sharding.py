"""Pack whole groups of equal texts into shards of a fixed capacity.

Groups are placed largest first, each into the shard with the least room that
still holds it.  Shards are kept in a balanced tree by their room, so a
placement takes logarithmic time.  Groups of the same size are interchangeable
and are placed in runs: the plan is made from how many groups there are of each
size, a table whose length does not grow with the data, and Spark then deals
the groups themselves out by their number within their size.
"""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrends.operators.ranking import rank_all
from viewtrends.operators.sizing import materialize

SIZE_BITS = 13  # larger group sizes are rounded up to this many leading bits, at most 1/4096 above

Run = tuple[int, int, int, int]  # size, number of the first and last group of that size, shard


class RoomTree:
    """Shards ordered by (room, shard) in a treap: a search tree that random
    priorities keep balanced."""

    def __init__(self) -> None:
        self._root: list | None = None
        self._random = random.Random(0)

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        """The subtrees below ``key`` and from it on."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        less, node[2] = self._split(node[2], key)
        return less, node

    def _join(self, a: list | None, b: list | None) -> list | None:
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._join(a[3], b)
            return a
        b[2] = self._join(a, b[2])
        return b

    def add(self, room: int, shard: int) -> None:
        less, more = self._split(self._root, (room, shard))
        self._root = self._join(self._join(less, [(room, shard), self._random.random(), None, None]), more)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of ``size`` or more."""
        less, more = self._split(self._root, (size, -1))
        node = more
        while node and node[2]:
            node = node[2]
        if node:
            _, more = self._split(more, (node[0][0], node[0][1] + 1))
        self._root = self._join(less, more)
        return node[0] if node else None


def pack(sizes: Iterable[tuple[int, int]], capacity: int, most: int | None = None, first: int = 0) -> list[Run] | None:
    """Best fit in decreasing order for ``sizes`` (size, number of groups),
    largest first.  Shards are opened as needed, from number ``first``; None
    if that takes more than ``most``.  A group above ``capacity`` gets a
    shard of its own."""
    tree, new, plan = RoomTree(), count(first), []
    for size, groups in sizes:
        done = 0
        while done < groups:
            room, shard = tree.take_tightest(size) or (max(capacity, size), next(new))
            if most is not None and shard >= first + most:
                return None
            fit = min(groups - done, room // size)
            plan.append((size, done + 1, done + fit, shard))
            tree.add(room - fit * size, shard)
            done += fit
    return plan


def pack_evenly(sizes: list[tuple[int, int]], shards: int) -> list[Run]:
    """The same for a given number of shards: the least capacity that does,
    to one part in a million.  Groups larger than an even share of what is
    left get shards of their own first, so that they don't widen the rest."""
    sizes = sorted(sizes, reverse=True)
    total, alone, rest = sum(s * n for s, n in sizes), [], []
    for size, groups in sizes:
        own = 0
        while own < groups and len(alone) < shards - 1 and size * (shards - len(alone)) > total:
            alone.append((size, own + 1, own + 1, len(alone)))
            total -= size
            own += 1
        rest.append((size, own, groups))
    left = shards - len(alone)
    share, slack = -(-total // left), 0
    while True:
        plan = pack([(s, n - own) for s, own, n in rest], share + slack, left, len(alone))
        if plan is not None:
            skipped = {s: own for s, own, _ in rest}
            return alone + [(s, a + skipped[s], b + skipped[s], shard) for s, a, b, shard in plan]
        slack = 2 * slack or max(1, share >> 20)


def _rounded(size: Column) -> Column:
    """``size`` rounded up to its leading bits.  Sizes so rounded have some
    4,000 values for each doubling, so their table stays small."""
    step = F.pow(F.lit(2), F.greatest(F.lit(0), F.length(F.bin(size)) - SIZE_BITS)).cast("long")
    return (F.ceil(size / step) * step).cast("long")


def assign_shards(
    docs: DataFrame, shards: int | None = 16, capacity: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, ``size`` (UTF-8 bytes of the text
    plus 1), ``text_crc32``, ``shard`` and ``slot`` (place in the shard, from
    0 without gaps).

    With ``shards``, that many shards of nearly equal bytes; with ``capacity``
    instead, as few shards of at most that many bytes as best fit finds.
    Equal texts share a shard; null texts count as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("text_key"),
        )
    )
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes")).select("text_key", _rounded(F.col("bytes")).alias("weight"))
    groups = rank_all(groups, ["weight"], [F.col("text_key")], rank_col="number")
    sizes = [(r.weight, r.groups) for r in groups.groupBy("weight").agg(F.count(F.lit(1)).alias("groups")).collect()]
    plan = pack_evenly(sizes, shards) if capacity is None else pack(sorted(sizes, reverse=True), capacity)
    runs = docs.sparkSession.createDataFrame(plan, "weight long, first long, last long, shard int")
    placed = groups.join(F.broadcast(runs), "weight").where(F.col("number").between(F.col("first"), F.col("last")))
    rows = rows.join(placed.select("text_key", "shard"), "text_key")
    return rank_all(rows, ["shard"], [F.col("text_key"), F.col("id")], rank_col="place").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - 1).cast("long").alias("slot")
    )
