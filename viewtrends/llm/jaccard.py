"""Link texts whose sets of word shingles are nearly equal.

Two sets link when their Jaccard similarity reaches a threshold.  Candidates
come from partition signatures: the space of shingle hashes is cut into more
parts than the number ``d`` of shingles in which two similar sets of a size
band can differ, so similar sets hold exactly the same shingles in some parts
and share the signatures of these.  Parts with few shingles or none are alike
in many unrelated texts; each set keeps only its fullest parts, one more than
the shingles in which it can differ from the largest set it links with.  In
either set's order only parts that differ come before the fullest one that two
similar sets have in common, so both keep that one and no pair is lost.

Groups of copies are resolved without comparing all their members.  Equal
texts are one member from the start.  In each group that shares a signature,
all members are compared with the one that shares most signatures overall
(the original of edited copies, as a rule); only members that are still in
different components after that are compared with each other, and only if
the parities of their shingle counts per cell allow the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrends.llm.components import connected_components
from viewtrends.llm.words import mix, shingle_sets, slices
from viewtrends.operators.sizing import broadcast_if_small, materialize

SPARE_PARTS = 8  # one part more for as many differing shingles, to leave out the emptiest

_PROFILE = "node bigint, shingles int, levels array<struct<parts:array<bigint>,parity:array<bigint>>>, level int"


@cache
def size_bands(percent: int, top: int) -> list[int]:
    """Least set size of each band, up to one beyond ``top``: a set links
    only with sets of its own band and the bands beside it."""
    edges = [1]
    while edges[-1] <= top:
        edges.append(edges[-1] * 100 // percent + 1)
    return [*edges, edges[-1] * 100 // percent + 1, (edges[-1] * 100 // percent + 1) * 100 // percent + 1]


def differences(percent: int, total: int) -> int:
    """Most shingles in one but not both of two linked sets with ``total``
    members together."""
    return (100 - percent) * total // (100 + percent)


def _level(shingles: np.ndarray, level: int, edges: list[int], percent: int) -> dict:
    """Signatures of the fullest parts of one set, and the parity of its
    shingle count in each of as many cells as the level's sets have members."""
    most = edges[level + 1] - 1
    differ = differences(percent, 2 * most)
    parts = differ + 1 + -(-differ // SPARE_PARTS)
    kept = differences(percent, len(shingles) + min(most, len(shingles) * 100 // percent)) + 1
    bounds = np.array([i * 2**64 // parts for i in range(parts)], dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)))
    cuts = np.append(np.searchsorted(shingles, bounds), len(shingles))
    own = mix(bounds + np.uint64(level)) + sums[cuts[1:]] - sums[cuts[:-1]]
    cells = 64 * (most // 64 + 1)
    odd = np.bincount((shingles % np.uint64(cells)).astype(np.int64), minlength=cells) & 1
    # Seven bytes: the eighth would only be exchanged.  The lowest bit tells which of a node's two levels a signature is of.
    own = mix(own) & np.uint64(2**56 - 2) | np.uint64(level & 1)
    # Equally full parts are told apart by their signatures, so that all sets order the same parts alike.
    own = own[np.lexsort((own, np.diff(cuts)))[-kept:]]
    return {"parts": own.view(np.int64), "parity": np.packbits(odd.astype(np.uint8)).view(np.int64)}


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Nodes and encoded texts, a few at a time."""
    for part in slices(batches):
        yield part.column(0).to_pylist(), [(t or "").encode() for t in part.column(1).to_pylist()]


def _profiles(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, texts in _slices(batches):
            counts, levels, bands = [], [], []
            for shingles in shingle_sets(texts, size):
                edges = size_bands(percent, 1 << max(4, len(shingles).bit_length()))
                band = int(np.searchsorted(edges, len(shingles), side="right")) - 1
                counts.append(len(shingles))
                bands.append(band)
                levels.append([_level(shingles, band + i, edges, percent) for i in (0, 1)] if len(shingles) else [])
            yield _batch(nodes, counts, levels, bands)

    return run


def _batch(nodes: list, counts: list, levels: list, bands: list) -> pa.RecordBatch:
    def lists(name: str) -> pa.Array:
        arrays = [level[name] for row in levels for level in row]
        ends = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))

    rows = pa.StructArray.from_arrays([lists("parts"), lists("parity")], names=["parts", "parity"])
    ends = np.concatenate(([0], np.cumsum([len(row) for row in levels]))).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array(counts, pa.int32()), pa.ListArray.from_arrays(pa.array(ends), rows), pa.array(bands, pa.int32())],
        names=["node", "shingles", "levels", "level"],
    )


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, texts in _slices(batches):
            sets = [s.view(np.int64) for s in shingle_sets(texts, size)]
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            values = pa.array(np.concatenate([np.zeros(0, np.int64), *sets]))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), values)], names=["node", "members"])

    return run


def _similar_parity(a: str, b: str, percent: int) -> Column:
    """Whether the parities of two sets leave room for a link.  Each cell
    with different parity holds at least one shingle of only one set."""
    differ = F.aggregate(
        F.zip_with(f"{a}.parity", f"{b}.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )
    return differ * (100 + percent) <= (100 - percent) * (F.col(f"{a}.shingles") + F.col(f"{b}.shingles"))


def _same_level(a: str, b: str) -> Column:
    return (F.col(f"{a}.level") == F.col(f"{b}.level")) & (F.col(f"{a}.level") == F.greatest(f"{a}.band", f"{b}.band"))


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole shingle sets reach the threshold."""
    pairs = materialize(pairs.distinct())
    nodes = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    sets = materialize(texts.join(nodes, "node", "left_semi").mapInArrow(_sets(size), "node bigint, members array<bigint>"))
    both = F.size(F.array_intersect("x.members", "y.members"))
    return (
        pairs.join(sets.alias("x"), F.col("a") == F.col("x.node"))
        .join(sets.alias("y"), F.col("b") == F.col("y.node"))
        .where((100 + percent) * both >= percent * (F.size("x.members") + F.size("y.members")))
        .select("a", "b")
    )


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (members of its
    set), ``component_id`` (least id reachable over links) and
    ``links_compared`` (links of its text that were compared to find the
    component; inside a group of near copies it has more).

    Words are runs of characters other than ASCII white space, with A to Z in
    lower case; a text with fewer than ``size`` words is one shingle.  Null,
    empty and blank texts have no shingles and no links.  Equal texts belong
    together; rows that share an id share a component.  Rows without an id
    are left out.  Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("node"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("node IS NOT NULL")
    rows = materialize(texts.select("node", F.unhex(F.sha2("text", 256)).alias("text_key")))
    groups = materialize(rows.groupBy("text_key").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("copies")))
    repeated = rows.join(groups.where("copies > 1"), "text_key").where("node <> first").select("node")
    texts = texts.join(broadcast_if_small(repeated), "node", "left_anti")
    profiles = materialize(texts.mapInArrow(_profiles(size, percent), _PROFILE))
    levels = profiles.select("node", "shingles", F.col("level").alias("band"), F.posexplode("levels").alias("up", "own")).select(
        "node", "shingles", "band", (F.col("band") + F.col("up")).alias("level"), "own.parts", "own.parity"
    )

    signed = levels.select(F.explode("parts").alias("signature"), "node")
    shared = signed.groupBy("signature").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = materialize(signed.join(shared, "signature"))
    reach = shared.groupBy("node").agg(F.sum("members").alias("reach"))
    centres = shared.join(reach, "node").groupBy("signature").agg(F.max(F.struct("reach", "node")).alias("centre"))
    stars = (
        shared.join(centres.select("signature", F.col("centre.node").alias("a")), "signature")
        .where("a <> node")
        .select("a", F.col("node").alias("b"))
        .distinct()
    )
    # A node has the level of its own band and the next; a pair compares parities at the higher of its two bands.
    sketches = materialize(levels.select("node", "shingles", "band", "level", "parity").join(shared.select("node").distinct(), "node", "left_semi"))
    stars = (
        stars.join(sketches.alias("x"), F.col("a") == F.col("x.node"))
        .join(sketches.alias("y"), (F.col("b") == F.col("y.node")) & _same_level("x", "y") & _similar_parity("x", "y", percent))
        .select("a", "b")
    )
    links = materialize(_verified(stars, texts, size, percent))
    found = connected_components(links, "a", "b")

    # What the stars left apart: members of one signature's group in different components.
    named = shared.where("members > 2").join(found, "node", "left").select("signature", "node", F.coalesce("component", "node").alias("component"))
    apart = named.groupBy("signature").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    named = named.join(apart.select("signature"), "signature", "left_semi").join(centres, "signature").where("node <> centre.node")
    # Each node takes along its signatures here (no more than it has parts), so that a pair is told at its least one only.
    odd = F.col("signature").bitwiseAND(1)
    own = named.groupBy("node", odd.alias("odd")).agg(F.collect_set("signature").alias("signatures"))
    of_level = own.join(sketches.withColumn("odd", F.col("level").bitwiseAND(1).cast("long")), ["node", "odd"])
    named = materialize(
        named.withColumn("odd", odd).join(of_level, ["node", "odd"]).select("signature", "signatures", "band", "level", "node", "component", "shingles", "parity")
    )
    x, y = named.alias("x"), named.alias("y")
    rest = x.join(
        y,
        (F.col("x.signature") == F.col("y.signature"))
        & _same_level("x", "y")
        & (F.col("x.node") < F.col("y.node"))
        & (F.col("x.component") != F.col("y.component"))
        & _similar_parity("x", "y", percent)
        & (F.array_min(F.array_intersect("x.signatures", "y.signatures")) == F.col("x.signature")),
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    links = materialize(links.unionByName(_verified(rest, texts, size, percent)).distinct())
    found = connected_components(links, "a", "b")

    ends = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    facts = profiles.select("node", "shingles").join(found, "node", "left").join(ends, "node", "left")
    # An id may be the first of one text and a repeat of another: the facts of a text come from its first row.
    known = groups.join(facts.withColumnRenamed("node", "first"), "first")
    return rows.join(known, "text_key").select(
        F.col("node").alias(id_col),
        F.col("shingles").cast("long").alias("n_shingles"),
        F.when(F.col("shingles") > 0, F.coalesce("component", "first")).otherwise(F.col("node")).alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("links_compared"),
    )
