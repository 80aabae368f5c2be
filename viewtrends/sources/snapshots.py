"""Write report snapshots as CSV files and read them back as line tables.

A snapshot folder holds one sub-folder per date and report file, written by
Spark as ``date_time=YYYY-MM-DD/report=dataMODE_KIND.csv/part-*``: one text
file per report, lines in order, ending with CRLF.  Reading takes each file whole (a report
has at most a few hundred lines) and numbers its lines.  Writing replaces the
reports it writes and leaves every other date untouched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrends.functions.formats import CSV_LINE_END

# Both the folders written here and plain ones: YYYY-MM-DD/dataMODE_KIND.csv.
_DIR_PATTERN = r"(?:date_time=)?([0-9]{4}-[0-9]{2}-[0-9]{2})/(?:report=)?(data[^/]+\.csv)(?:/[^/]+)?$"


def write_report_snapshots(lines: DataFrame, root: str, dates: Sequence[dt.date] = ()) -> None:
    """Write report lines (``path, line_no, line``) under ``root``.

    Each report file is written by one task, in line order, so a report
    becomes exactly one text file; dynamic partition overwrite replaces only
    the reports present in ``lines``.  A report with no lines writes nothing.
    If one has a file from an earlier run and its date is among ``dates``, the
    date's whole folder is overwritten, and the file goes.
    """
    spark = lines.sparkSession
    parts = F.split("path", "/", 2)
    files = (
        lines.select(
            F.get(parts, 0).alias("date_time"), F.get(parts, 1).alias("report"), "line_no", "line"
        )
        .repartition("date_time", "report")
        .sortWithinPartitions("date_time", "report", "line_no")
        .select("date_time", "report", "line")
    )
    text = {"lineSep": CSV_LINE_END, "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    files.write.mode("overwrite").options(partitionOverwriteMode="dynamic", **text).partitionBy("date_time", "report").text(root)
    if dates:
        present = {r["path"] for r in lines.select("path").distinct().collect()}
        days = [d.isoformat() for d in dates if d is not None]
        # One row for each report file of these dates.
        found = _report_files(spark, root).where(F.col("_date").isin(days)).select("_date", "_report").distinct().collect()
        for day in sorted({r["_date"] for r in found if f"{r['_date']}/{r['_report']}" not in present}):
            of_day = files.where(F.col("date_time") == day).drop("date_time")
            folder = f"{root.rstrip('/')}/date_time={day}"
            of_day.write.mode("overwrite").options(partitionOverwriteMode="static", **text).partitionBy("report").text(folder)


def _report_files(spark: SparkSession, root: str) -> DataFrame:
    """Every report file that holds something, with its date and report."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).where("length > 0")
    date, report = (F.regexp_extract("path", _DIR_PATTERN, i) for i in (1, 2))
    return files.withColumns({"_date": date, "_report": report}).where("_date <> ''")


def read_report_snapshots_files(spark: SparkSession, root: str) -> DataFrame:
    """The line table ``path, line_no, line`` of every report file under
    ``root``.  A report file is small (a header and at most a few hundred
    lines), so each is read whole and split into numbered lines."""
    located = _report_files(spark, root).select(
        F.concat_ws("/", "_date", "_report").alias("path"), F.regexp_replace(F.col("content").cast("string"), r"\r?\n$", "").alias("_text")
    )
    return located.select("path", F.posexplode(F.split("_text", "\r?\n", -1)).alias("_pos", "line")).select(
        "path", (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )


def read_snapshot(spark: SparkSession, root: str, mode: str, kind: str, date=None) -> DataFrame:
    """Typed rows of the saved reports of one mode (``24hours`` or
    ``30days``) and kind (``piechart`` or ``linechart``), for one date or
    all dates."""
    from viewtrends.operators.snapshots import read_report_snapshots

    rows = read_report_snapshots(read_report_snapshots_files(spark, root))
    rows = rows.where((F.col("mode") == mode) & (F.col("kind") == kind))
    if date is not None:
        rows = rows.where(F.col("date_time") == F.lit(str(date)).cast("date"))
    return rows
