"""Title suggestions for a search box: for what a reader has typed so far, the
most viewed titles that begin with it.

Only beginnings that tell a reader something are listed: one character, or a
text whose own beginning still fits several titles.  How far that goes for a
title is told by its neighbours in alphabetical order, so each title makes a row
for every character it shares with one of them, and one more, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrends.operators.ranking import top_k
from viewtrends.operators.sizing import broadcast_if_small, materialize

SUGGESTIONS = 10


def shared_characters(a: Column, b: Column) -> Column:
    """Number of characters (code points) at the beginning that two different
    texts have in common; 0 if one is null."""
    same = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.coalesce(F.array_position(same, False) - 1, F.lit(0)).cast("int")


def _with_neighbours(titles: DataFrame) -> DataFrame:
    """Distinct titles with the one before and the one after each in byte
    order.  Titles are sorted over all tasks; the first and last of each task
    then tell the neighbours across task borders."""
    parts = int(titles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    titles = materialize(titles.repartitionByRange(parts, "name").withColumn("_task", F.spark_partition_id()))
    borders = titles.groupBy("_task").agg(F.min("name").alias("_first"), F.max("name").alias("_last"))
    tasks = Window.orderBy("_task")  # one row for each task
    borders = borders.select("_task", F.lag("_last").over(tasks).alias("_before"), F.lead("_first").over(tasks).alias("_after"))
    own = Window.partitionBy("_task").orderBy("name")
    return titles.join(broadcast_if_small(borders), "_task").select(
        "name",
        "n_view",
        F.coalesce(F.lag("name").over(own), "_before").alias("before"),
        F.coalesce(F.lead("name").over(own), "_after").alias("after"),
    )


def title_suggestions(daily: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """Per listed text its ``k`` titles with most views over all days (ties by
    title): ``prefix, rank, name, n_view``.  Null views count 0; an empty title
    has no beginning."""
    totals = daily.groupBy("name").agg(F.coalesce(F.sum("n_view"), F.lit(0)).cast("bigint").alias("n_view")).where("name <> ''")
    shared = F.greatest(shared_characters(F.col("name"), F.col("before")), shared_characters(F.col("name"), F.col("after")))
    typed = _with_neighbours(totals).select("name", "n_view", F.explode(F.sequence(F.lit(1), F.least(shared + 1, F.length("name")))).alias("_typed"))
    typed = typed.select(F.substring("name", F.lit(1), F.col("_typed")).alias("prefix"), "name", "n_view")
    return top_k(typed, ["prefix"], [F.desc("n_view"), F.asc("name")], k).select("prefix", "rank", "name", "n_view")
