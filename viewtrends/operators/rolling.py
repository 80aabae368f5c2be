"""The pages with most views in every position of a rolling window.

Time is counted in slots (hours or days).  A page's views in a slot count for
every window that holds the slot, so each row would have to be copied once per
window.  Nearly all pages never come near the top, though, and two bounds tell
which: the views of the ``k`` best pages in blocks that lie wholly within a
window, and the views that a page has in all slots around a row.  Rows whose
page cannot reach a window's top are dropped before anything is copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrends.operators.ranking import top_k
from viewtrends.operators.sizing import broadcast_if_small

_BLOCKS = 4  # a window is about this many blocks long


def _bounds(rows: DataFrame, span: int, k: int) -> tuple[DataFrame, int]:
    """For each ``block`` that can be the last whole one in a window, views
    that at least ``k`` pages reach there; and the blocks' width."""
    width = max(1, span // _BLOCKS)
    whole = (span + 1) // width - 1  # blocks that any window holds wholly
    sums = rows.groupBy(F.floor(F.col("slot") / width).alias("block"), "name").agg(F.sum("n").alias("n"))
    leaders = top_k(sums, ["block"], [F.desc("n")], k)
    spread = leaders.select("name", "n", F.explode(F.sequence("block", F.col("block") + whole - 1)).alias("block"))
    totals = spread.groupBy("block", "name").agg(F.sum("n").alias("n"))
    last = top_k(totals, ["block"], [F.desc("n")], k).where(F.col("rank") == k)
    return last.select("block", F.col("n").alias("bound")), width


def rolling_top(rows: DataFrame, ends: DataFrame, span: int, k: int) -> DataFrame:
    """For every window of ``span`` slots that ends at a ``slot`` of ``ends``
    (distinct), the ``k`` names with most views in it, ties by name: ``slot,
    name, n_view, rank``.

    ``rows`` holds ``slot, name, n`` with ``n`` of 0 or more.  The result is
    exact; a window's pages can lack a row in its last slot.
    """
    bounds, width = _bounds(rows, span, k)
    last_whole = F.floor((F.col("slot") + 1) / width) - 1
    windows = ends.select("slot", last_whole.alias("block")).join(F.broadcast(bounds), "block", "left")
    window = F.struct(F.col("slot").alias("end"), F.coalesce("bound", F.lit(0)).alias("bound"))
    # One row per slot of the calendar, with the windows that hold it.
    holding = windows.select(F.explode(F.sequence(F.col("slot") - span + 1, "slot")).alias("slot"), window.alias("window"))
    holding = broadcast_if_small(holding.groupBy("slot").agg(F.collect_list("window").alias("windows")))
    around = Window.partitionBy("name").orderBy("slot").rangeBetween(1 - span, span - 1)
    near = rows.withColumn("near", F.sum("n").over(around)).join(holding, "slot")
    reached = F.filter("windows", lambda w: w["bound"] <= F.col("near"))
    spread = near.select("name", "n", F.explode(F.transform(reached, lambda w: w["end"])).alias("slot"))
    totals = spread.groupBy("name", "slot").agg(F.sum("n").cast("bigint").alias("n_view"))
    return top_k(totals, ["slot"], [F.desc("n_view"), F.asc("name")], k).select("slot", "name", "n_view", "rank")
