"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrends.operators.sizing import materialize


def _distinct(links: DataFrame) -> DataFrame:
    return links.where(F.col("high") > F.col("low")).distinct()


def _least(links: DataFrame) -> DataFrame:
    """Each node named ``high`` with its least neighbour or itself."""
    return links.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (``node``, ``component``) for every linked node; a component is
    named by its least node.

    Two kinds of rewiring alternate until nothing changes: every node hands
    its larger neighbours to its least one, then every node hands all its
    smaller neighbours to the least of them.  Both are an aggregation and a
    join, so a node with very many links is combined inside each task and
    its rows can be split; the number of rewirings grows with the logarithm
    of the longest chain.  Each state is written to shared storage.
    """
    links = materialize(_distinct(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))))
    state = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        wide = _distinct(
            both.join(_least(both), "high").where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
        )
        near = _least(wide)
        links = materialize(
            _distinct(wide.join(near, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(near.select("high", F.col("least").alias("low"))))
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
