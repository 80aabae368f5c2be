"""Mix documents of several sources so that each source gives a wanted number
of words.

A source's target divided by its size says how often each of its documents is
wanted: a number of whole copies and a share of one more.  The shares are made
whole in pairs: words of one document's share go to the other's, in a random
direction, until one of the two shares is 0 or 1.  The direction is drawn so
that each document keeps its expected share, and no move changes the words of
the pair together, so a source's total never drifts.

A pair leaves at most one share open, and so does a chunk of documents.  Open
shares of many chunks meet in the next level, until one is left in a source;
that document is cut to its share.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrends.operators.ranking import rank_all
from viewtrends.operators.sizing import broadcast_if_small, materialize

CHUNK_DOCUMENTS = 1_000  # documents, or open shares, that are paired within one task
_WORD = r"[^\x20\x09-\x0D]+"
_NEARLY = 1e-9  # a share this close to 0 or 1 is whole


def source_targets(sources: DataFrame, weights: Sequence[int], most: float) -> DataFrame:
    """``sources`` (``source, source_size``) with ``target``: the sum of all
    sizes, shared by weight.  Weights repeat along the sources in code point
    order, null last.  A target stops at ``most`` times its source's size, and
    the others share the excess until none is above."""
    numbered = rank_all(sources, [], [F.asc_nulls_last("source")], rank_col="number")
    weight = F.array(*map(F.lit, weights))[(F.col("number") - 1) % len(weights)]
    numbered = materialize(numbered.withColumn("weight", weight.cast("long")))
    total = numbered.agg(F.sum("source_size")).first()[0] or 0
    top, capped, level = most * F.col("source_size"), -1, 0.0
    while True:
        above = F.col("weight") * level > top
        now = numbered.agg(
            F.count_if(above).alias("capped"),
            F.coalesce(F.sum(F.when(above, F.col("source_size"))), F.lit(0)).alias("held"),
            F.sum(F.when(~above, F.col("weight"))).alias("weight"),
        ).first()
        if now["capped"] == capped or not now["weight"]:
            return numbered.withColumn("target", F.least(F.col("weight") * F.lit(level), top).cast("double"))
        capped, level = now["capped"], (total - most * now["held"]) / now["weight"]


def settle(size: np.ndarray, share: np.ndarray, chance: np.random.Generator) -> np.ndarray:
    """``share`` of documents of ``size`` words with all but at most one made
    0 or 1, and the sum of ``size * share`` as before."""
    share = share.copy()
    left = np.flatnonzero((share > 0) & (share < 1))
    while len(left) > 1:
        a, b = left[0 : len(left) // 2 * 2 : 2], left[1::2]
        up = np.minimum((1 - share[a]) * size[a], share[b] * size[b])
        down = np.minimum(share[a] * size[a], (1 - share[b]) * size[b])
        gains = chance.random(len(a)) * (up + down) < down
        moved = np.where(gains, up, -down)
        # Whichever share reached its end decides the pair; it is set, not computed.
        a_first = np.where(gains, (1 - share[a]) * size[a] <= up, share[a] * size[a] <= down)
        share[a] = np.where(a_first, gains, share[a] + moved / size[a])
        share[b] = np.where(a_first, share[b] - moved / size[b], ~gains)
        whole = np.rint(share[left])
        share[left] = np.where(np.abs(share[left] - whole) < _NEARLY, whole, share[left])
        left = left[(share[left] > 0) & (share[left] < 1)]
    return share


def _settled(level: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("size", "ascending"), ("share", "ascending")])
        seed = [level, table["number"][0].as_py(), table["chunk"][0].as_py()]
        share = settle(table["size"].to_numpy().astype(float), table["share"].to_numpy(), np.random.default_rng(seed))
        return table.set_column(table.column_names.index("share"), "share", pa.array(share))

    return run


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    most: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its id, ``size`` (words of the text),
    ``source_size``, its source's ``target`` (see :func:`source_targets`) and
    ``taken``, the words of it that the mix takes, repeated copies counted.

    All documents are taken whole, ``most`` times at the most, but for one in
    each source, of which the beginning may be taken.  Null and empty texts
    have no words; a null source is a source of its own.  Draws depend only on
    ids, sizes and sources, so a rerun takes the same.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(_WORD)), F.lit(0)).cast("long")
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size")))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    sources = materialize(source_targets(sources, weights, most)).withColumnRenamed("source", "_source")
    rows = rows.join(broadcast_if_small(sources, materialized=True), F.col("source").eqNullSafe(F.col("_source")))
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.xxhash64("id")
    chunks = F.ceil(F.col("documents") / CHUNK_DOCUMENTS)
    state = rows.select(
        "id", "size", "source_size", "target", "number",
        F.floor(copies).alias("copies"),
        (copies - F.floor(copies)).alias("share"),
        place.alias("place"),
        F.pmod(place, chunks).cast("long").alias("chunk"),
    )
    largest = sources.agg(F.max("documents")).first()[0] or 0
    still_open = (F.col("share") > 0) & (F.col("share") < 1)
    done, level = [], 0
    while True:
        state = materialize(state.groupBy("number", "chunk").applyInArrow(_settled(level), state.schema))
        if largest <= CHUNK_DOCUMENTS:
            break
        done.append(state.where(~still_open))
        state = state.where(still_open).withColumn("chunk", F.floor(F.col("chunk") / CHUNK_DOCUMENTS))
        largest, level = -(-largest // CHUNK_DOCUMENTS), level + 1
    taken = F.col("copies") * F.col("size") + F.round(F.col("share") * F.col("size")).cast("long")
    return reduce(DataFrame.unionByName, [*done, state]).select(
        F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken")
    )
