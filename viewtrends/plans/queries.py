"""Queries over a folder of tables: each takes ``(spark, tables_dir)`` and
returns a DataFrame.

The folder holds ``hourly_lines``, ``daily_trends``, ``trailing_trends`` and
``report_csv_lines`` as Parquet (see :mod:`viewtrends.sources.tables`).
Queries that store results write to fresh folders under the session's
checkpoint folder and return what they stored.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from viewtrends.functions.titles import is_article, title_label
from viewtrends.operators import daily as daily_ops
from viewtrends.operators import deliveries, reports, snapshots, traffic
from viewtrends.operators import trailing as trailing_ops
from viewtrends.operators.suggestions import title_suggestions
from viewtrends.plans import jobs, storage
from viewtrends.schemas import DAILY_COLUMNS, MODE_DAILY, MODE_TRAILING, TRAILING_COLUMNS
from viewtrends.session import scratch_path
from viewtrends.sources import tables
from viewtrends.sources.snapshots import read_report_snapshots_files

# The collection span of the hourly files and the anchor range of the
# trailing table.
FIRST_HOUR = "2011-01-01 00:00:00"
LAST_HOUR = "2011-03-31 23:00:00"
FIRST_ANCHOR = "2011-01-14"
LAST_ANCHOR = "2011-03-31"
ANCHOR = "2011-02-15"
LATE_CUTOFF = "2011-03-05 00:00:00"


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.observations(tables.hourly_lines(spark, tables_dir))


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.kept_observations(_obs(spark, tables_dir))


# Titles ------------------------------------------------------------------------


def title_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report label of every stored title, or null (kept false) when the
    report cleaning drops it."""
    names = tables.daily_trends(spark, tables_dir).select("name").distinct()
    label = title_label("name")
    return names.select("name", label.alias("label"), label.isNotNull().alias("kept"))


def article_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every stored title counts as an article for the trailing
    ranking."""
    names = tables.daily_trends(spark, tables_dir).select("name").distinct()
    return names.select("name", is_article("name").alias("is_article"))


# Dump files --------------------------------------------------------------------


def parse_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every good line of the counted dump deliveries as a typed row."""
    return _obs(spark, tables_dir)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bad line of the counted dump deliveries with its reason."""
    return deliveries.bad_lines(tables.hourly_lines(spark, tables_dir))


def latest_file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of the latest delivery of every file name."""
    return deliveries.latest_deliveries(tables.hourly_lines(spark, tables_dir))


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per delivery."""
    return deliveries.file_inventory(tables.hourly_lines(spark, tables_dir))


def missing_hour_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of the collection span with no dump file."""
    return traffic.missing_hour_files(spark, tables.hourly_lines(spark, tables_dir), FIRST_HOUR, LAST_HOUR)


def project_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.project_daily_totals(_obs(spark, tables_dir))


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_traffic(_obs(spark, tables_dir))


def view_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.view_count_histogram(_obs(spark, tables_dir))


def threshold_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.threshold_loss(_obs(spark, tables_dir))


def hourly_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_top_pages(_kept(spark, tables_dir))


def hour_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hour_collisions(_kept(spark, tables_dir))


def page_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.page_first_last_seen(_kept(spark, tables_dir))


def approx_daily_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_daily_distinct_titles(_kept(spark, tables_dir))


def hourly_pivot_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows whose hour cells sum every project, so they add up to the
    daily total."""
    return daily_ops.hourly_pivot(_kept(spark, tables_dir), "sum")


def ingest_daily_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the dump files into a copy of the stored daily table (moved into
    a fresh partitioned store) and return the table after the upsert."""
    daily_path = scratch_path(spark, "daily")
    storage.create_store(tables.daily_trends(spark, tables_dir), daily_path, DAILY_COLUMNS)
    return jobs.ingest_daily_trends(
        spark,
        tables.hourly_lines(spark, tables_dir),
        daily_path,
        quarantine_path=scratch_path(spark, "quarantine"),
        skipped_path=scratch_path(spark, "skipped"),
    )


# Stored daily table ------------------------------------------------------------


def page_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_ops.page_peak_hour(tables.daily_trends(spark, tables_dir))


def daily_hour_sum_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_ops.daily_hour_sum_gaps(tables.daily_trends(spark, tables_dir))


def daily_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_ops.daily_title_counts(tables.daily_trends(spark, tables_dir))


def title_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_ops.title_case_variants(tables.daily_trends(spark, tables_dir))


def approx_daily_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_ops.approx_daily_view_quantiles(tables.daily_trends(spark, tables_dir))


def repair_daily_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null hour cells set to 0 in a partitioned copy of the stored daily
    table; only partitions with a null cell are rewritten."""
    daily_path = scratch_path(spark, "daily")
    storage.create_store(tables.daily_trends(spark, tables_dir), daily_path, DAILY_COLUMNS)
    return jobs.repair_daily_store(spark, daily_path)


# Trailing table ----------------------------------------------------------------


def build_trailing_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trailing top 100 of one anchor, stored in place of the anchor's
    partition of a copy of the stored trailing table."""
    trailing_path = scratch_path(spark, "trailing")
    storage.create_store(tables.trailing_trends(spark, tables_dir), trailing_path, TRAILING_COLUMNS)
    return jobs.backfill_trailing_trends(spark, tables.daily_trends(spark, tables_dir), trailing_path, ANCHOR, ANCHOR)


def backfill_trailing_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trailing top 100 of every anchor of the range, each stored in
    place of its old partition."""
    trailing_path = scratch_path(spark, "trailing")
    storage.create_store(tables.trailing_trends(spark, tables_dir), trailing_path, TRAILING_COLUMNS)
    return jobs.backfill_trailing_trends(
        spark, tables.daily_trends(spark, tables_dir), trailing_path, FIRST_ANCHOR, LAST_ANCHOR
    )


def trailing_true_30_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trailing top 100 of every anchor over exactly 30 days."""
    return trailing_ops.trailing_trends(
        tables.daily_trends(spark, tables_dir), FIRST_ANCHOR, LAST_ANCHOR, lookback_days=29
    )


def rolling_trailing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_ops.rolling_trailing_totals(tables.daily_trends(spark, tables_dir), FIRST_ANCHOR, LAST_ANCHOR)


def approx_trailing_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_ops.approx_trailing_top_pages(tables.daily_trends(spark, tables_dir), FIRST_ANCHOR, LAST_ANCHOR)


def dedupe_trailing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A partitioned copy of the stored trailing table, rewritten without
    stale repeats."""
    trailing_path = scratch_path(spark, "trailing")
    storage.create_store(tables.trailing_trends(spark, tables_dir), trailing_path, TRAILING_COLUMNS)
    return jobs.dedupe_trailing_store(spark, trailing_path)


def trailing_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_ops.trailing_rank_history(tables.trailing_trends(spark, tables_dir))


def trailing_shift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_ops.trailing_shift_check(tables.trailing_trends(spark, tables_dir))


def trailing_daily_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_ops.trailing_daily_agreement(
        tables.trailing_trends(spark, tables_dir), tables.daily_trends(spark, tables_dir)
    )


def trailing_peak_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_ops.trailing_peak_day(tables.trailing_trends(spark, tables_dir))


# Reports -----------------------------------------------------------------------


def daily_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.totals_report(tables.daily_trends(spark, tables_dir))


def trailing_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.totals_report(tables.trailing_trends(spark, tables_dir))


def daily_series_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.series_report(tables.daily_trends(spark, tables_dir), MODE_DAILY)


def trailing_series_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.series_report(tables.trailing_trends(spark, tables_dir), MODE_TRAILING)


def export_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report files of every date to a fresh snapshot folder and
    return their lines as read back from the files."""
    root = scratch_path(spark, "snapshots")
    jobs.export_report_snapshots(tables.daily_trends(spark, tables_dir), tables.trailing_trends(spark, tables_dir), root)
    return read_report_snapshots_files(spark, root)


def report_for_date(spark: SparkSession, tables_dir: str, date: str = "2011-02-14") -> DataFrame:
    """The four reports of one date, written as snapshots and returned."""
    root = scratch_path(spark, "snapshots")
    return jobs.publish_report(tables.daily_trends(spark, tables_dir), tables.trailing_trends(spark, tables_dir), root, date)


# Saved snapshots ---------------------------------------------------------------


def read_report_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.read_report_snapshots(tables.report_csv_lines(spark, tables_dir))


def series_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.series_drilldown(tables.report_csv_lines(spark, tables_dir), "All")


def series_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.series_sums(tables.report_csv_lines(spark, tables_dir))


def series_extrema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.series_extrema(tables.report_csv_lines(spark, tables_dir))


def report_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.report_shares(tables.report_csv_lines(spark, tables_dir))


def shared_report_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.shared_report_labels(tables.report_csv_lines(spark, tables_dir))


def snapshot_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.snapshot_total_check(tables.report_csv_lines(spark, tables_dir))


def format_report_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.format_report_labels(tables.report_csv_lines(spark, tables_dir))


# From files to tables and reports ----------------------------------------------


def last_24_hours_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report kept rolling: the ten most viewed clean pages of the 24
    hours up to every hour with a dump file."""
    return traffic.last_24_hours_report(tables.hourly_lines(spark, tables_dir))


def title_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept count of a day's title by hour and project, to see where and
    when its views arose."""
    return daily_ops.title_hour_counts(_kept(spark, tables_dir))


def project_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published hourly totals per project beside the sums of the page lines,
    to find dump files that lost views."""
    return traffic.project_total_check(tables.hourly_lines(spark, tables_dir))


def reconcile_daily_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a load of the dump files would change in the stored daily table."""
    return jobs.reconcile_with_files(tables.hourly_lines(spark, tables_dir), tables.daily_trends(spark, tables_dir))


def rebuild_trend_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both trend tables, created by name in a fresh database that starts with
    the stored daily table, loaded from the dump files and read by name."""
    location = scratch_path(spark, "tables")
    storage.create_store(tables.daily_trends(spark, tables_dir), f"{location}/{storage.DAILY_TABLE}", DAILY_COLUMNS)
    database = location.rsplit("/", 1)[1].replace("-", "_")
    return jobs.rebuild_trend_tables(spark, tables.hourly_lines(spark, tables_dir), database, location, FIRST_ANCHOR, LAST_ANCHOR)


def publish_reports_from_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report files of every date as one run over the dump files and a copy
    of the stored daily table leaves them, line by line."""
    root = scratch_path(spark, "published")
    storage.create_store(tables.daily_trends(spark, tables_dir), f"{root}/daily", DAILY_COLUMNS)
    reports_path = jobs.publish_reports_from_dumps(spark, tables.hourly_lines(spark, tables_dir), root, FIRST_ANCHOR, LAST_ANCHOR)
    return read_report_snapshots_files(spark, reports_path)


# Titles over time --------------------------------------------------------------


def merge_title_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily table with one row per page and day, whatever the
    spellings of its title."""
    return daily_ops.merge_title_spellings(tables.daily_trends(spark, tables_dir))


def build_title_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title's daily history, stored in a table made for lookups by
    title."""
    path = scratch_path(spark, "histories")
    table = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return storage.write_title_histories(daily_ops.title_histories(tables.daily_trends(spark, tables_dir)), table, path, buckets)


def related_trending_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored trailing page, the page of the same anchor whose views
    rose and fell most like its own."""
    return trailing_ops.related_trending_pages(tables.trailing_trends(spark, tables_dir))


def build_title_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For whatever a reader has typed, the ten most viewed titles that begin
    with it, stored in a table made for lookups by the typed text."""
    path = scratch_path(spark, "suggestions")
    table = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return storage.write_title_suggestions(title_suggestions(tables.daily_trends(spark, tables_dir)), table, path, buckets)


def trend_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unbroken stretch of days a page stayed in the daily report."""
    return reports.trend_episodes(tables.daily_trends(spark, tables_dir))


def restore_daily_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table as rebuilt after a loss, from the dump files and the
    stored trailing table."""
    lines, trailing = tables.hourly_lines(spark, tables_dir), tables.trailing_trends(spark, tables_dir)
    return jobs.restore_daily_table(spark, lines, trailing, scratch_path(spark, "restored"))


# Reference SQL -----------------------------------------------------------------

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """Plain SQL (DuckDB dialect) stating what query ``name`` returns over
    the tables registered as views under their names, or None when the
    result cannot be stated exactly (estimates, stream states).

    A file can take in another one: ``{other}`` stands for its query, and
    ``{other table=name}`` for the same over ``name`` instead of ``table``."""
    path = _SQL_DIR / f"{name}.sql"
    if not path.exists():
        return None

    def included(found: re.Match) -> str:
        sql = reference_sql(found[1])
        for change in found[2].split():
            table, other = change.split("=")
            sql = re.sub(rf"\b{table}\b", other, sql)
        return sql

    return re.sub(r"\{([a-z]\w+)((?: \w+=\w+)*)\}", included, path.read_text())


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def daily_view_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored day, the ten article pages whose views jump most against
    their previous week."""
    return daily_ops.daily_view_spikes(tables.daily_trends(spark, tables_dir))


def page_project_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and title of the dump files, each project's kept views and
    share, to see which language editions drive a trend."""
    return traffic.page_project_shares(_kept(spark, tables_dir))


def daily_title_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored title, its first day in the daily table, its views that
    day and how many days it has a row, to spot new pages that trend."""
    return daily_ops.title_first_seen(tables.daily_trends(spark, tables_dir))


def daily_rank_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored day, the top 100 titles with their rank the day before,
    to see which pages climb or enter the daily chart."""
    return daily_ops.daily_rank_movers(tables.daily_trends(spark, tables_dir))


def project_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and project of the dump files, the ten titles with most kept
    views: the daily chart of each language edition."""
    return traffic.project_top_pages(_kept(spark, tables_dir))


def project_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project, its kept views by hour of day with their share and
    rank: the daily rhythm of each language edition."""
    return traffic.project_hour_profile(_kept(spark, tables_dir))


def hourly_view_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of the dump files, the ten article titles whose views jump
    most against their own previous 24 hours."""
    return traffic.hourly_view_spikes(_kept(spark, tables_dir))


def trailing_first_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title of the stored trailing table, its first anchor there, its
    rank and window views at that anchor and how many anchors it appears at."""
    return trailing_ops.trailing_first_entry(tables.trailing_trends(spark, tables_dir))
