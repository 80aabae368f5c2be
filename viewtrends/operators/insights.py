"""Measures over report rows: drop the total, pick a series, sum a series,
flag its extrema, and each page's share of the reported total.

They work on the report frames of :mod:`viewtrends.operators.reports`
(totals: ``date_time, rank, is_total, category, measure``; series: ``...,
category, group, measure``) and, through the key arguments, on saved
snapshots read back by :mod:`viewtrends.operators.snapshots`.  A series is
keyed by its date and rank, never by its label, since labels may repeat.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrends.functions.formats import MIN_LABELLED_ANGLE

SERIES_KEY = ("date_time", "rank")
REPORT_KEY = ("date_time",)


def drop_total_row(report: DataFrame) -> DataFrame:
    """The page rows of a report, without its total."""
    return report.where(~F.col("is_total"))


def select_series(series: DataFrame, group: str = "All", label_col: str = "group") -> DataFrame:
    """The total series (``group='All'``) or every page series labelled
    exactly ``group``; a page may itself be labelled ``All``, so the total
    is told apart by ``is_total``."""
    if group == "All":
        return series.where(F.col("is_total"))
    return series.where(~F.col("is_total") & (F.col(label_col) == group))


def series_sum(series: DataFrame, keys: Sequence[str] = SERIES_KEY, value_col: str = "measure") -> DataFrame:
    """Points and the sum of the measures of every series."""
    return series.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("points"), F.sum(value_col).cast("bigint").alias("total")
    )


def series_extrema(series: DataFrame, keys: Sequence[str] = SERIES_KEY, value_col: str = "measure") -> DataFrame:
    """Adds ``flag``: ``min`` for points equal to their series' minimum,
    else ``max`` for points equal to its maximum (a flat series is all
    ``min``).  A series has at most 30 points, so its window is small."""
    w = Window.partitionBy(*keys)
    value = F.col(value_col)
    flag = F.when(value == F.min(value).over(w), F.lit("min")).when(value == F.max(value).over(w), F.lit("max"))
    return series.withColumn("flag", flag)


def share_of_total(
    pages: DataFrame, keys: Sequence[str] = REPORT_KEY, value_col: str = "measure", min_angle: float = MIN_LABELLED_ANGLE
) -> DataFrame:
    """Adds ``share`` (of the pages' total in the same report; null when
    that total is 0) and ``labelled`` (the pie slice is wider than
    ``min_angle`` radians).  Pass page rows only (see :func:`drop_total_row`)."""
    total = F.sum(value_col).over(Window.partitionBy(*keys))
    share = F.when(total != 0, F.col(value_col) / total).cast("double")
    return pages.withColumn("share", share).withColumn(
        "labelled", F.coalesce(F.col("share") * F.lit(2 * math.pi) > F.lit(min_angle), F.lit(False))
    )


def grand_total(pages: DataFrame, keys: Sequence[str] = REPORT_KEY, value_col: str = "n_view") -> DataFrame:
    """The sum of the reported pages' views per report (not all traffic)."""
    return pages.groupBy(*keys).agg(F.sum(value_col).cast("bigint").alias("measure"))


def bucket_totals(points: DataFrame, keys: Sequence[str] = REPORT_KEY) -> DataFrame:
    """The sum of the reported pages per bucket (hour or day lag)."""
    return points.groupBy(*keys, "category").agg(F.sum("measure").cast("bigint").alias("measure"))
