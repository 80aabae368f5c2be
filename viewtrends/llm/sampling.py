"""Bounded samples of texts to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrends.operators.sizing import broadcast_if_small

_SPARE = 2  # times the wanted number that tasks pass on, so that chance leaves none short


def hashed_sample(rows: DataFrame, size: int, group_col: str, text_col: str) -> DataFrame:
    """``group_col`` and ``text_col`` of up to ``size`` distinct texts of each
    group, chosen by their hash.

    Distinct texts are counted first (estimated), and only hashes below the
    share that is wanted leave a task, so what is gathered does not grow with
    the rows, however many copies a text has.  A rerun chooses the same.
    """
    rows = rows.select(F.col(group_col).alias("group"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    counts = broadcast_if_small(rows.groupBy("group").agg(F.approx_count_distinct("hash").alias("texts")))
    place = F.shiftrightunsigned("hash", 1) / float(1 << 63)
    few = rows.join(counts, "group").where(place * F.col("texts") <= _SPARE * size)
    few = few.groupBy("group", "hash").agg(F.min("text").alias("text"))
    number = F.row_number().over(Window.partitionBy("group").orderBy("hash"))
    return few.withColumn("number", number).where(F.col("number") <= size).select(F.col("group").alias(group_col), F.col("text").alias(text_col))
