"""Saved report snapshots, read back line by line: typed rows, series
drill-down, sums, extrema, shares, shared labels, total checks and hover
labels.

Input is a line table ``path, line_no, line`` where path is
``YYYY-MM-DD/dataMODE_KIND.csv``, line 1 is the header and fields are CSV
with doubled quotes.  A series file of B buckets (24 or 30) holds the total
series in its first B data lines, then each page's series, B lines each.
Every row is typed on its own (the line number fixes its place in the
file), so no file has to be gathered in one task; per-series windows cover
at most B rows.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrends.functions.formats import CSV_OPTIONS, MIN_LABELLED_ANGLE, format_measure, integer_measure
from viewtrends.operators import insights
from viewtrends.schemas import MODE_DAILY

PATH_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})/data(24hours|30days)_(piechart|linechart)\.csv$"
_FIELDS = "f0 STRING, f1 STRING, f2 STRING"


def report_rows(lines: DataFrame) -> DataFrame:
    """Data lines of every report file as typed rows: path, date_time, mode,
    kind, line_no, position (data line number from 1), label (empty stays
    empty), bucket (series files), raw bucket text, measure (``12.0`` reads
    as 12), is_total and series_no (series files; 0 is the total)."""
    fields = F.from_csv(F.col("line"), _FIELDS, CSV_OPTIONS)
    kind = F.regexp_extract("path", PATH_PATTERN, 3)
    mode = F.regexp_extract("path", PATH_PATTERN, 2)
    rows = (
        lines.where(F.col("path").rlike(PATH_PATTERN) & (F.col("line_no") >= 2))
        .select(
            "path",
            F.to_date(F.regexp_extract("path", PATH_PATTERN, 1)).alias("date_time"),
            mode.alias("mode"),
            kind.alias("kind"),
            F.col("line_no").cast("int").alias("line_no"),
            (F.col("line_no") - 1).cast("int").alias("position"),
            fields.alias("f"),
        )
    )
    is_pie = F.col("kind") == "piechart"
    buckets = F.when(F.col("mode") == MODE_DAILY, F.lit(24)).otherwise(F.lit(30))
    series_no = F.floor((F.col("position") - 1) / buckets).cast("int")
    return rows.select(
        "path",
        "date_time",
        "mode",
        "kind",
        "line_no",
        "position",
        F.coalesce(F.when(is_pie, F.col("f.f0")).otherwise(F.col("f.f1")), F.lit("")).alias("label"),
        F.when(~is_pie, F.col("f.f0").try_cast("int")).alias("bucket"),
        F.when(~is_pie, F.col("f.f0")).alias("bucket_text"),
        integer_measure(F.when(is_pie, F.col("f.f1")).otherwise(F.col("f.f2"))).alias("measure"),
        F.when(is_pie, F.col("position") == 1).otherwise(series_no == 0).alias("is_total"),
        F.when(~is_pie, series_no).alias("series_no"),
        buckets.alias("buckets"),
    )


def read_report_snapshots(lines: DataFrame) -> DataFrame:
    """Typed rows of every saved report file."""
    return report_rows(lines).select(
        "date_time", "mode", "kind", "position", "label", "bucket", "measure", "is_total", "series_no"
    )


def _series_points(lines: DataFrame) -> DataFrame:
    return report_rows(lines).where(F.col("kind") == "linechart")


def series_drilldown(lines: DataFrame, group: str = "All") -> DataFrame:
    """The total series (``group='All'``) or every page series labelled
    exactly ``group``, point by point in bucket order."""
    points = _series_points(lines)
    if group == "All":
        points = points.where(F.col("series_no") == 0)
    else:
        points = points.where((F.col("series_no") > 0) & (F.col("label") == group))
    w = Window.partitionBy("date_time", "mode", "series_no").orderBy("bucket", "position")
    return points.select(
        "date_time", "mode", "series_no", "bucket", "measure", F.row_number().over(w).cast("int").alias("point")
    )


_SERIES = ("date_time", "mode", "series_no")


def series_sums(lines: DataFrame) -> DataFrame:
    """Points and the sum of measures of every series of every series file."""
    labelled = _series_points(lines).withColumn(
        "label", F.when(F.col("series_no") == 0, F.lit("All")).otherwise(F.col("label"))
    )
    return insights.series_sum(labelled, keys=(*_SERIES, "label"))


def series_extrema(lines: DataFrame) -> DataFrame:
    """Each point flagged ``min`` when it equals its series' minimum, else
    ``max`` when it equals the maximum; a flat series is all ``min``."""
    flagged = insights.series_extrema(_series_points(lines), keys=_SERIES)
    return flagged.select("date_time", "mode", "series_no", "bucket", "measure", "flag")


def _pages(lines: DataFrame) -> DataFrame:
    return insights.drop_total_row(report_rows(lines).where(F.col("kind") == "piechart"))


def report_shares(lines: DataFrame, min_angle: float = MIN_LABELLED_ANGLE) -> DataFrame:
    """Each reported page's share of the pages' total in its totals file,
    and whether its pie slice is wide enough to carry a label."""
    shared = insights.share_of_total(_pages(lines), keys=("path",), min_angle=min_angle)
    return shared.select("date_time", "mode", "position", "label", "measure", "share", "labelled")


def shared_report_labels(lines: DataFrame) -> DataFrame:
    """Labels carried by two or more pages of one totals file."""
    return (
        _pages(lines)
        .groupBy("path", "label")
        .agg(F.count(F.lit(1)).cast("int").alias("pages"))
        .where(F.col("pages") >= 2)
    )


def snapshot_total_check(lines: DataFrame) -> DataFrame:
    """Per report file: pages, buckets, and how many buckets (or, for a
    totals file, whether the total) differ from the sum of the pages."""
    rows = report_rows(lines)
    per_bucket = rows.groupBy("path", "kind", "buckets", F.coalesce("bucket", F.lit(-1)).alias("_b")).agg(
        F.sum(F.when(F.col("is_total"), F.col("measure"))).alias("_total"),
        F.coalesce(F.sum(F.when(~F.col("is_total"), F.col("measure"))), F.lit(0)).alias("_pages_sum"),
        F.count_if(F.col("is_total")).alias("_total_lines"),
        F.count_if(~F.col("is_total")).alias("_page_lines"),
    )
    is_pie = F.col("kind") == "piechart"
    return per_bucket.groupBy("path", "kind", "buckets").agg(
        F.count_if((F.col("_total_lines") > 0) & ~F.col("_total").eqNullSafe(F.col("_pages_sum"))).alias("_mismatches"),
        F.sum("_page_lines").alias("_page_lines"),
    ).select(
        "path",
        F.when(is_pie, F.col("_page_lines")).otherwise(F.floor(F.col("_page_lines") / F.col("buckets"))).cast("int").alias("pages"),
        F.when(is_pie, F.lit(1)).otherwise(F.col("buckets")).cast("int").alias("buckets"),
        F.col("_mismatches").cast("int").alias("mismatches"),
    )


def format_report_labels(lines: DataFrame) -> DataFrame:
    """Hover text of every data line: ``Label: 1,234`` for totals files,
    ``5h: 1,234`` for hourly series and ``5: 1,234`` for daily series."""
    rows = report_rows(lines)
    text = (
        F.when(F.col("kind") == "piechart", format_measure("label", "measure"))
        .when(F.col("mode") == MODE_DAILY, format_measure("bucket_text", "measure", "h"))
        .otherwise(format_measure("bucket_text", "measure"))
    )
    return rows.select("path", "line_no", text.alias("text"))


def changed_lines(saved: DataFrame, current: DataFrame) -> DataFrame:
    """Lines of report files (``path, line_no, line``) that differ between two
    states, or that only one of them has: ``path, line_no, saved_line,
    current_line``.  Lines compare as exact text."""
    key = ["path", "line_no"]
    both = saved.select(*key, F.col("line").alias("saved_line")).join(current.select(*key, F.col("line").alias("current_line")), key, "full")
    return both.where(~F.col("saved_line").eqNullSafe(F.col("current_line")))
