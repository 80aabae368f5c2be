"""Top-k and ranking within groups.

``top_k`` relies on Spark's window group limit: each task keeps only its k
best rows per group before the shuffle, so a group with millions of rows
sends at most k rows per task across the network.

``rank_all`` numbers every row of every group with no cut.  A window
partitioned by the group would put a whole group in one task; instead rows
are range-partitioned on (group, order), so a large group is spread over
many tasks, and each row's position is its offset inside its task plus the
number of rows of its group in earlier tasks.  The numbered rows are
checkpointed, so the numbering cannot change between the two passes that
read it, nor when a lost task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrends.operators.sizing import bounded_broadcast, broadcast_if_small, materialize

_LOCAL_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_all(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    group_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number every row within its group by ``order`` (a total order: no
    two rows of a group may tie), from 1, without moving a group into one
    task.

    ``group_bound`` is an upper bound on the number of groups when the
    caller knows one (anchor dates of a range, for example); the span table
    then has at most ``num_partitions + group_bound`` rows and is broadcast.
    Otherwise the span table is written out and counted before it is
    broadcast.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols]
    sorted_rows = df.repartitionByRange(num_partitions, *keys, *order).sortWithinPartitions(*keys, *order)
    row_id = F.monotonically_increasing_id()
    indexed = sorted_rows.withColumn("_row_id", row_id).select(
        "*",
        F.shiftright("_row_id", _LOCAL_INDEX_BITS).alias("_task"),
        (F.col("_row_id") - F.shiftleft(F.shiftright("_row_id", _LOCAL_INDEX_BITS), _LOCAL_INDEX_BITS)).alias("_index"),
    )
    # Row ids come from one evaluation only: checkpointing fixes them, so
    # both uses below (and any retried task) see the same numbering.
    indexed = materialize(indexed)
    # One row per (task, group): where the group starts in the task and how
    # many of its rows the task holds.  At most tasks + groups rows.
    spans = indexed.groupBy("_task", *group_cols).agg(
        F.min("_index").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    if group_bound is not None:
        spans = bounded_broadcast(spans, bound=num_partitions + group_bound)
    else:
        spans = broadcast_if_small(spans)
    ranked = indexed.join(spans, ["_task", *group_cols])
    return ranked.withColumn(
        rank_col, (F.col("_offset") + F.col("_index") - F.col("_first") + 1).cast("int")
    ).drop("_row_id", "_task", "_index", "_first", "_offset")
