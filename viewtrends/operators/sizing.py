"""Join-side sizing: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrends.session import scratch_path

# Largest side, in rows, that is sent whole to every task.  Deliveries, anchor
# dates and winners of a top-k stay far below it; beyond it a shuffle join is
# planned instead.
MAX_BROADCAST_ROWS = 2_000_000

# Rows of a table of titles that one task sorts or sums by title.
ROWS_PER_TASK = 500_000


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result as Parquet under the checkpoint folder
    and read it back: later stages neither recompute it nor lose it with an
    executor, the planner sees its real size, and no filter of the plan
    that made it is carried over to the other side of a join."""
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, materialized: bool = False) -> DataFrame:
    """Materialize ``df`` (unless it already is), count it, and mark it for
    broadcast only when it holds at most ``max_rows`` rows; otherwise return
    it for a shuffle join."""
    if not materialized:
        df = materialize(df)
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def partition_by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` partitioned by ``key``, ``rows`` (about its number of rows) telling
    how many tasks share it, so that a task's memory does not grow with the table.

    Only few rows are left to adaptive execution: it merges partitions up to a
    size on the network, where similar titles take far less room than in memory.
    """
    if rows <= ROWS_PER_TASK:
        return df.repartition(key)
    return df.repartition(max(-(-rows // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism), key)


def bounded_broadcast(df: DataFrame, bound: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a side whose row count is bounded by construction (for
    example k winners per anchor), when that bound is below ``max_rows``."""
    return F.broadcast(df) if bound <= max_rows else df
