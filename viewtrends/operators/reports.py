"""Top-page reports of either table, for every date at once.

For each date the ``candidates`` rows with most views (ties by name) are
cut first, then labelled and cleaned (:func:`viewtrends.functions.titles.title_label`),
and the first ``k`` kept rows become ranks 1 to ``k``.  Equal labels are not
merged: a report row is keyed by (date_time, rank), and the total (the sum of
the reported pages only) is rank 0 with ``is_total`` set.

Both window steps are bounded: the first sorts only rows that can be among a
date's ``candidates``, however large the table, the second works on its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrends.functions.formats import csv_field
from viewtrends.functions.titles import title_label
from viewtrends.operators.ranking import top_k
from viewtrends.operators.sizing import materialize
from viewtrends.schemas import HOUR_COLUMNS, LAG_COLUMNS, MODE_BUCKETS, MODE_DAILY, MODE_TRAILING

TOTAL_LABEL = "All"
REPORT_PAGES = 10
REPORT_CANDIDATES = 50


def bucket_columns(mode: str) -> list[str]:
    if mode == MODE_DAILY:
        return HOUR_COLUMNS
    if mode == MODE_TRAILING:
        return LAG_COLUMNS
    raise ValueError(f"mode must be {MODE_DAILY!r} or {MODE_TRAILING!r}, not {mode!r}")


def within_reach(rows: DataFrame, k: int) -> DataFrame:
    """The ``rows`` that can be among their date's ``k`` with most views.

    Titles are dealt into a few parts.  The most viewed rows of ``k`` parts are
    ``k`` rows, so a row with fewer views than all of these is out.  That needs
    one number per date and part, while ranking sorts whatever a task reads.
    """
    part = F.pmod(F.xxhash64("name"), F.lit(4 * k)).alias("part")
    most = rows.groupBy("date_time", part).agg(F.max("n_view").alias("n_view"))
    least = top_k(most, ["date_time"], [F.desc("n_view")], k).where(F.col("rank") == k).select("date_time", F.col("n_view").alias("_least"))
    reached = rows.join(F.broadcast(least), "date_time", "left").where(F.col("_least").isNull() | (F.col("n_view") >= F.col("_least")))
    return reached.select(*rows.columns)


def top_for_date(table: DataFrame, k: int = REPORT_CANDIDATES, rank_col: str = "position") -> DataFrame:
    """The ``k`` rows of every date with most views (ties by name), with
    all their columns and their position from 1.  Works on either table;
    rows with null views are skipped."""
    rows = within_reach(table.where(F.col("n_view").isNotNull()), k)
    return top_k(rows, ["date_time"], [F.desc("n_view"), F.asc("name")], k, rank_col)


def top_clean(table: DataFrame, k: int = REPORT_PAGES, candidates: int | None = REPORT_CANDIDATES) -> DataFrame:
    """The first ``k`` labelled pages of every date among its ``candidates``
    largest rows (all rows when ``candidates`` is None); adds ``label`` and
    ``rank``.  Rows with null views are never candidates."""
    if candidates is not None:
        rows = top_for_date(table, candidates, "_candidate")
        order = [F.asc("_candidate")]
    else:
        rows = table.where(F.col("n_view").isNotNull())
        order = [F.desc("n_view"), F.asc("name")]
    labelled = rows.withColumn("label", title_label("name")).where(F.col("label").isNotNull())
    ranked = top_k(labelled, ["date_time"], order, k, "rank")
    return ranked.drop("_candidate").withColumn("rank", F.col("rank").cast("int"))


def totals_report(table: DataFrame, k: int = REPORT_PAGES, candidates: int | None = REPORT_CANDIDATES, date=None) -> DataFrame:
    """Per date (or for one ``date``): the reported pages (label, views) and
    their total.

    The total is a window sum over the at most ``k`` ranked pages of a date,
    which are already partitioned by date, and is emitted beside rank 1: the
    table is scanned once and no further shuffle is needed.
    """
    return _totals(top_clean(_of_date(table, date), k, candidates))


def _of_date(table: DataFrame, date) -> DataFrame:
    return table if date is None else table.where(F.col("date_time") == F.lit(str(date)).cast("date"))


def _totals(pages: DataFrame) -> DataFrame:
    pages = pages.select(
        "date_time", "rank", F.col("label").alias("category"), F.col("n_view").alias("measure")
    )
    pages = pages.withColumn("_total", F.sum("measure").over(Window.partitionBy("date_time")).cast("bigint"))
    page_row = F.struct(F.col("rank"), F.lit(False).alias("is_total"), F.col("category"), F.col("measure"))
    total_row = F.struct(F.lit(0).alias("rank"), F.lit(True).alias("is_total"), F.lit(TOTAL_LABEL).alias("category"), F.col("_total").alias("measure"))
    rows = F.when(F.col("rank") == 1, F.array(total_row, page_row)).otherwise(F.array(page_row))
    return pages.select("date_time", F.inline(rows)).select(
        "date_time", F.col("rank").cast("int").alias("rank"), "is_total", "category", F.col("measure").cast("bigint").alias("measure")
    )


def series_report(
    table: DataFrame, mode: str, k: int = REPORT_PAGES, candidates: int | None = REPORT_CANDIDATES, date=None
) -> DataFrame:
    """Per date (or for one ``date``): the reported pages' views per bucket (hour or day lag,
    null cells as 0) and the total series, the sum over those pages.

    Each bucket's total is a window sum over the points of one date and
    bucket (at most ``k``), within the date partitioning of the ranking, and
    is emitted beside the rank-1 point: one scan and no further shuffle.
    """
    return _series(top_clean(_of_date(table, date), k, candidates), mode)


def _series(pages: DataFrame, mode: str) -> DataFrame:
    cells = bucket_columns(mode)
    points = F.array(*[F.struct(F.lit(i).alias("category"), F.coalesce(F.col(c), F.lit(0)).alias("measure")) for i, c in enumerate(cells)])
    pages = (
        pages.select("date_time", "rank", F.col("label").alias("group"), F.explode(points).alias("p"))
        .select("date_time", "rank", F.col("p.category").cast("int").alias("category"), "group", F.col("p.measure").cast("bigint").alias("measure"))
    )
    pages = pages.withColumn("_total", F.sum("measure").over(Window.partitionBy("date_time", "category")).cast("bigint"))
    page_row = F.struct(F.col("rank"), F.lit(False).alias("is_total"), F.col("group"), F.col("measure"))
    total_row = F.struct(F.lit(0).alias("rank"), F.lit(True).alias("is_total"), F.lit(TOTAL_LABEL).alias("group"), F.col("_total").alias("measure"))
    rows = F.when(F.col("rank") == 1, F.array(total_row, page_row)).otherwise(F.array(page_row))
    return pages.select("date_time", "category", F.inline(rows)).select(
        "date_time", F.col("rank").cast("int").alias("rank"), "is_total", "category", "group", F.col("measure").cast("bigint").alias("measure")
    )


def trend_episodes(table: DataFrame, k: int = REPORT_PAGES, candidates: int | None = REPORT_CANDIDATES) -> DataFrame:
    """Every unbroken stretch of days that a title stayed in the report: its
    first and last day, their number, the views over them, the best rank and
    the day with most views (the earliest of equals).

    Only reported rows, at most ``k`` a day, reach the second shuffle.  Days in
    a row keep the same distance to their number among the title's days.
    """
    pages = top_clean(table.select("date_time", "name", "n_view"), k, candidates)
    number = F.dense_rank().over(Window.partitionBy("name").orderBy("date_time"))
    runs = pages.withColumn("_run", F.date_sub("date_time", number)).groupBy("name", "_run")
    return runs.agg(
        F.min("date_time").alias("first_day"),
        F.max("date_time").alias("last_day"),
        (F.datediff(F.max("date_time"), F.min("date_time")) + 1).alias("days"),
        F.sum("n_view").cast("bigint").alias("n_view"),
        F.min("rank").alias("best_rank"),
        F.min_by("date_time", F.struct(-F.col("n_view"), "date_time")).alias("peak_day"),
    ).drop("_run")


def _file_path(mode: str, kind: str) -> Column:
    return F.concat(F.date_format("date_time", "yyyy-MM-dd"), F.lit(f"/data{mode}_{kind}.csv"))


def totals_csv_lines(totals: DataFrame, mode: str) -> DataFrame:
    """Lines of the totals file of every date: a header, ``All`` with the
    total written as a float (``12.0``), then each page in rank order."""
    header = F.struct(F.lit(1).alias("line_no"), F.lit("category,measure").alias("line"))
    total_line = F.struct(F.lit(2).alias("line_no"), F.concat(F.lit(f"{TOTAL_LABEL},"), F.col("measure").cast("string"), F.lit(".0")).alias("line"))
    page_line = F.struct((F.col("rank") + 2).alias("line_no"), F.concat(csv_field("category"), F.lit(","), F.col("measure").cast("string")).alias("line"))
    lines = F.when(F.col("is_total"), F.array(header, total_line)).otherwise(F.array(page_line))
    return totals.select(_file_path(mode, "piechart").alias("path"), F.explode(lines).alias("l")).select(
        "path", F.col("l.line_no").cast("int").alias("line_no"), "l.line"
    )


def series_csv_lines(series: DataFrame, mode: str) -> DataFrame:
    """Lines of the series file of every date: a header, the total series
    by bucket, then each page's series by bucket in rank order."""
    buckets = MODE_BUCKETS[mode]
    header = F.struct(F.lit(1).alias("line_no"), F.lit("category,group,measure").alias("line"))
    point_line = F.struct(
        (F.col("rank") * buckets + F.col("category") + 2).alias("line_no"),
        F.concat_ws(",", F.col("category").cast("string"), csv_field("group"), F.col("measure").cast("string")).alias("line"),
    )
    lines = F.when(F.col("is_total") & (F.col("category") == 0), F.array(header, point_line)).otherwise(F.array(point_line))
    return series.select(_file_path(mode, "linechart").alias("path"), F.explode(lines).alias("l")).select(
        "path", F.col("l.line_no").cast("int").alias("line_no"), "l.line"
    )


def report_csv_lines(daily: DataFrame, trailing: DataFrame) -> DataFrame:
    """Every line of the four report files of every date: totals and series
    of the daily table (mode 24hours) and of the trailing table (30days).
    A date and mode with no reported page has no file."""
    parts = []
    for mode, table in ((MODE_DAILY, daily), (MODE_TRAILING, trailing)):
        pages = materialize(top_clean(table))  # at most ten rows per date, for both reports
        parts.append(totals_csv_lines(_totals(pages), mode))
        parts.append(series_csv_lines(_series(pages, mode), mode))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
