"""Jobs that load, rebuild, repair and export the stored tables.

Each job takes its input DataFrames and the paths of the stores it writes,
and replaces whole date partitions, so running it again with the same input
leaves the stores unchanged and a stopped run can be started again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtrends import schemas
from viewtrends.functions.dumps import DUMP_PREFIX, file_stamp
from viewtrends.operators import daily as daily_ops
from viewtrends.operators import deliveries, reports, trailing
from viewtrends.operators.sizing import broadcast_if_small, materialize
from viewtrends.operators.snapshots import changed_lines
from viewtrends.plans import storage
from viewtrends.sources.snapshots import read_report_snapshots_files, write_report_snapshots


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def date_range(start, end) -> list[dt.date]:
    s, e = _as_date(start), _as_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def skipped_files(lines: DataFrame) -> DataFrame:
    """Delivered files that are not dump files, one row per name (names
    are made distinct before they are parsed)."""
    return lines.select("file_name").distinct().where(file_stamp("file_name").isNull())


def build_daily_rows(
    lines: DataFrame, on_collision: str = "last", days: list | None = None, counted: DataFrame | None = None
) -> DataFrame:
    """Daily rows from the latest delivery of every dump file (of ``days``
    only, when given): kept lines summed per day and title, hour cells by
    ``on_collision``.  ``counted`` may pass the counted dump lines when the
    caller already selected them."""
    if counted is None:
        counted = deliveries.counted_dump_lines(lines)
    if days is not None:
        counted = counted.where(F.to_date("ts").isin(list(days)))
    kept = deliveries.kept_observations(deliveries.parse_lines(counted))
    return daily_ops.hourly_pivot(kept, on_collision)


def ingest_daily_trends(
    spark: SparkSession,
    lines: DataFrame,
    daily_path: str,
    quarantine_path: str | None = None,
    skipped_path: str | None = None,
    on_collision: str = "last",
    table: str | None = None,
) -> DataFrame:
    """Load delivered files into the daily store.

    Builds a row per day and title from the latest delivery of every dump
    file, and upserts it: it replaces the stored row of the same key, other
    stored rows stay.  Bad lines go to ``quarantine_path`` with their file;
    files that are not dumps are listed in ``skipped_path``.  ``table`` names
    the store's catalog table, if it has one.  Returns the daily store after
    the upsert.
    """
    # One row per file tells which lines count and which files are skipped.  It is written out first: in one
    # plan Spark would check the file name of every line.
    latest = materialize(deliveries.latest_delivery_times(lines))
    counted = deliveries.counted_dump_lines(lines, latest=latest)
    if quarantine_path:
        # The bad lines and the daily rows both come from a small part of the lines, so all lines are read once for both.
        counted = materialize(deliveries.kept_or_unclear_lines(counted))
        deliveries.bad_line_rows(counted).write.mode("overwrite").parquet(quarantine_path)
    if skipped_path:
        skipped_files(latest).write.mode("overwrite").parquet(skipped_path)
    storage.upsert_daily(spark, build_daily_rows(lines, on_collision, counted=counted), daily_path)
    if table:
        storage.show_new_partitions(spark, table)
    return storage.read_daily_store(spark, daily_path)


def backfill_trailing_trends(
    spark: SparkSession,
    daily: DataFrame,
    trailing_path: str,
    start,
    end,
    lookback_days: int = trailing.LOOKBACK_DAYS,
    k: int = trailing.TOP_PAGES,
    table: str | None = None,
) -> DataFrame:
    """Build the trailing top ``k`` of every anchor from ``start`` to
    ``end`` and store each anchor's rows in place of its old ones; anchors
    outside the range are untouched, and an anchor with no rows is left
    empty.  ``table`` names the store's catalog table, if it has one.
    Returns the stored rows of the range."""
    rows = trailing.trailing_trends(daily, start, end, lookback_days, k)
    storage.replace_partitions(spark, rows, trailing_path, schemas.TRAILING, date_range(start, end))
    if table:
        storage.show_new_partitions(spark, table)
    stored = storage.read_trailing_store(spark, trailing_path)
    return stored.where(F.col("date_time").between(F.lit(_as_date(start)), F.lit(_as_date(end))))


def refresh_after_late_files(
    spark: SparkSession,
    lines: DataFrame,
    daily_path: str,
    trailing_path: str,
    cutoff,
    first_anchor,
    last_anchor,
    progress_path: str | None = None,
    lookback_days: int = trailing.LOOKBACK_DAYS,
    k: int = trailing.TOP_PAGES,
) -> DataFrame:
    """Apply the deliveries that landed after ``cutoff``.

    The days those dump files count are rebuilt from the latest delivery of
    every file of those days and replace what files gave before; then the trailing rows of every
    anchor whose window holds a rebuilt day (within ``first_anchor`` to
    ``last_anchor``) are rebuilt and replace their partitions.  Processed
    deliveries are appended to ``progress_path``; deliveries already listed
    there are not new on a restart.  Returns the rebuilt trailing rows.
    """
    cutoff_ts = F.lit(str(cutoff)).cast("timestamp")
    new = lines.where(F.col("file_modification_time") > cutoff_ts).select(*deliveries.DELIVERY_KEY).distinct()
    if progress_path and storage.store_exists(spark, progress_path):
        done = spark.read.parquet(progress_path)
        new = new.join(done, deliveries.DELIVERY_KEY, "left_anti")
    new = new.checkpoint(eager=True)
    # Touched days are calendar days, a short list: plan the rebuild with it.
    touched = sorted(
        r["d"]
        for r in new.select(F.to_date(file_stamp("file_name")).alias("d")).where(F.col("d").isNotNull()).distinct().collect()
    )
    first, last = _as_date(first_anchor), _as_date(last_anchor)
    anchors = sorted(
        {
            d + dt.timedelta(days=i)
            for d in touched
            for i in range(lookback_days + 1)
            if first <= d + dt.timedelta(days=i) <= last
        }
    )
    if touched:
        # The days' file names reach the scan as prefixes, so that other files' lines are not read.
        of_days = reduce(or_, (F.col("file_name").startswith(f"{DUMP_PREFIX}{d:%Y%m%d}") for d in touched))
        storage.upsert_daily(spark, build_daily_rows(lines.where(of_days), "last", touched), daily_path, whole_days=touched)
    rows = None
    if anchors:
        daily = storage.read_daily_store(spark, daily_path)
        rows = trailing.trailing_trends(daily, anchors[0], anchors[-1], lookback_days, k, anchors=anchors)
        storage.replace_partitions(spark, rows, trailing_path, schemas.TRAILING, anchors)
    if progress_path:
        new.write.mode("append").parquet(progress_path)
    stored = storage.read_trailing_store(spark, trailing_path)
    return stored.where(F.col("date_time").isin(anchors)) if anchors else stored.limit(0)


def repair_daily_store(spark: SparkSession, daily_path: str) -> DataFrame:
    """Give null hour cells the value 0, rewriting only the partitions that
    held a null cell.  Rows that are kept beside the store for a refresh to
    bring back are repaired as well.  Returns the repaired store."""
    for path in (daily_path, storage.without_files(daily_path)):
        if path != daily_path and not storage.store_exists(spark, path):
            continue
        stored = storage.read_daily_store(spark, path)
        # A row without a name only marks its date.
        broken = stored.where(daily_ops.has_null_cell() & F.col("name").isNotNull())
        if dates := [r["date_time"] for r in broken.select("date_time").distinct().collect()]:
            fixed = daily_ops.repair_daily_cells(stored.where(F.col("date_time").isin(dates)))
            storage.replace_partitions(spark, fixed, path, schemas.DAILY, dates, present=set(dates), reads_target=False)
    return storage.read_daily_store(spark, daily_path)


def dedupe_trailing_store(spark: SparkSession, trailing_path: str) -> DataFrame:
    """Drop stale repeats from the trailing store, keeping per (date_time,
    name) the row with the greatest n_view, and rewrite the store."""
    stored = storage.read_trailing_store(spark, trailing_path)
    kept = trailing.dedupe_trailing(stored)
    dates = [r["date_time"] for r in stored.select("date_time").distinct().collect()]
    storage.replace_partitions(spark, kept, trailing_path, schemas.TRAILING, dates)
    return storage.read_trailing_store(spark, trailing_path)


def export_report_snapshots(daily: DataFrame, trailing_table: DataFrame, root: str) -> DataFrame:
    """Write the four report files of every date under ``root`` and return
    their lines.  A date whose report has become empty loses its old file."""
    lines = materialize(reports.report_csv_lines(daily, trailing_table))
    dates = daily.select("date_time").unionByName(trailing_table.select("date_time")).distinct()
    write_report_snapshots(lines, root, [r["date_time"] for r in dates.collect()])
    return lines


def publish_report(daily: DataFrame, trailing_table: DataFrame, root: str, date) -> DataFrame:
    """Write the report files of one date under ``root`` and return the
    reports' rows: ``mode, kind, position, rank, bucket, label, measure``.
    Only that date's partition of either table is read."""
    day = F.lit(_as_date(date))
    of_day = {mode: table.where(F.col("date_time") == day) for mode, table in ((reports.MODE_DAILY, daily), (reports.MODE_TRAILING, trailing_table))}
    write_report_snapshots(materialize(reports.report_csv_lines(*of_day.values())), root, [_as_date(date)])
    parts = []
    for mode, table in of_day.items():
        totals = reports.totals_report(table).select("rank", F.lit(None).cast("int").alias("bucket"), F.col("category").alias("label"), "measure")
        series = reports.series_report(table, mode).select("rank", F.col("category").alias("bucket"), F.col("group").alias("label"), "measure")
        parts += [rows.select(F.lit(mode).alias("mode"), F.lit(kind).alias("kind"), "*") for kind, rows in (("piechart", totals), ("linechart", series))]
    place = F.row_number().over(Window.partitionBy("mode", "kind").orderBy("rank", "bucket"))
    return reduce(DataFrame.unionByName, parts).select("mode", "kind", place.alias("position"), "rank", "bucket", "label", "measure")


def reconcile_with_files(lines: DataFrame, daily: DataFrame) -> DataFrame:
    """What loading ``lines`` would add to or change in the daily table, and
    what the table holds without any file's support; nothing is written."""
    return daily_ops.reconcile_daily(daily, materialize(build_daily_rows(lines)))


def rebuild_trend_tables(spark: SparkSession, lines: DataFrame, database: str, location: str, start, end) -> DataFrame:
    """Load both trend tables of ``database`` from all delivered files and list
    what a reader of their names then finds: ``table_name, date_time, titles,
    n_view``.

    The tables are created under ``location`` if absent.  Daily rows are
    upserted; the trailing rows of every anchor from ``start`` to ``end``
    replace the anchor's partition.  A rerun changes nothing.
    """
    daily, trailing_table = storage.DAILY_TABLE, storage.TRAILING_TABLE
    storage.create_trend_tables(spark, database, location)
    root = location.rstrip("/")
    ingest_daily_trends(spark, lines, f"{root}/{daily}", table=f"{database}.{daily}")
    backfill_trailing_trends(
        spark, spark.table(f"{database}.{daily}"), f"{root}/{trailing_table}", start, end, table=f"{database}.{trailing_table}"
    )
    found = [
        spark.table(f"{database}.{name}").groupBy(F.lit(name).alias("table_name"), "date_time").agg(
            F.count(F.lit(1)).alias("titles"), F.sum("n_view").cast("bigint").alias("n_view")
        )
        for name in (daily, trailing_table)
    ]
    return found[0].unionByName(found[1])


def publish_reports_from_dumps(spark: SparkSession, lines: DataFrame, root: str, start, end) -> str:
    """From delivered files to published reports: load the daily store, rank
    the trailing month of every anchor from ``start`` to ``end``, and write the
    report files of every date.

    Everything lies under ``root``: ``daily`` (which may hold rows already),
    ``trailing``, ``bad_lines`` and ``reports``, whose path is returned.  Each
    step replaces what it wrote before, so a run that stopped is simply started
    again.
    """
    root = root.rstrip("/")
    daily = ingest_daily_trends(spark, lines, f"{root}/daily", quarantine_path=f"{root}/bad_lines")
    backfill_trailing_trends(spark, daily, f"{root}/trailing", start, end)
    export_report_snapshots(daily, storage.read_trailing_store(spark, f"{root}/trailing"), f"{root}/reports")
    return f"{root}/reports"


def restore_daily_table(spark: SparkSession, lines: DataFrame, trailing_table: DataFrame, path: str) -> DataFrame:
    """Write a lost daily table anew at ``path``: days with a dump file from
    the files, every other day from what the trailing table tells (totals only,
    hour cells null).  No day mixes both; a rerun changes nothing."""
    files = deliveries.latest_delivery_times(lines).select(F.to_date(file_stamp("file_name")).alias("date_time"))
    days = broadcast_if_small(files.where("date_time IS NOT NULL").distinct())
    told = trailing.daily_views_from_trailing(trailing_table).join(days, "date_time", "left_anti")
    storage.create_store(build_daily_rows(lines).unionByName(told, allowMissingColumns=True), path, schemas.DAILY_COLUMNS)
    return storage.read_daily_store(spark, path)


def stale_report_lines(spark: SparkSession, daily: DataFrame, trailing_table: DataFrame, root: str) -> DataFrame:
    """What publishing again would change in the report files saved under
    ``root``, line by line; nothing is written there."""
    return changed_lines(read_report_snapshots_files(spark, root), reports.report_csv_lines(daily, trailing_table))
