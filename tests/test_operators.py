"""Smaller operators: date spine, bucket unpivot, hourly count lists,
title cleaning, one-day scans, catalog tables and snapshot reads."""

import datetime as dt

from pyspark.sql import functions as F

from tests.test_storage import _daily
from viewtrends import schemas
from viewtrends.functions.formats import date_spine
from viewtrends.functions.titles import clean_titles
from viewtrends.operators import daily, reports
from viewtrends.plans import storage
from viewtrends.schemas import MODE_DAILY
from viewtrends.sources.snapshots import read_snapshot, write_report_snapshots


def test_date_spine(spark):
    days = [r["date_time"] for r in date_spine(spark, "2011-01-30", "2011-02-02").collect()]
    assert days == [dt.date(2011, 1, 30), dt.date(2011, 1, 31), dt.date(2011, 2, 1), dt.date(2011, 2, 2)]
    assert date_spine(spark, "2011-02-02", "2011-02-01").count() == 0


def test_unpivot_and_clean(spark):
    wide = _daily(spark, [(dt.date(2011, 2, 1), "Main_Page", 5), (dt.date(2011, 2, 1), "File:A.png", 7)])
    wide = wide.withColumn("h02", F.lit(None).cast("bigint"))
    points = daily.unpivot_buckets(wide, schemas.HOUR_COLUMNS, ["name"])
    assert points.count() == 48
    assert points.where("bucket = 2").agg(F.sum("measure")).first()[0] == 0
    assert [r["label"] for r in clean_titles(wide).collect()] == ["A.png"]


def test_collect_hourly_counts(spark):
    kept = spark.createDataFrame(
        [("en", "A", 20, dt.datetime(2011, 2, 1, 5)), ("de", "A", 30, dt.datetime(2011, 2, 1, 1)), ("en", "A", 20, dt.datetime(2011, 2, 1, 5))],
        "project string, name string, n_view bigint, ts timestamp_ntz",
    )
    got = daily.collect_hourly_counts(kept).first()["hourly"]
    assert [(p["hour"], p["project"], p["n_view"], p["lines"]) for p in got] == [(1, "de", 30, 1), (5, "en", 40, 2)]


def test_scan_one_day_and_catalog_tables(spark, tmp_path):
    path = str(tmp_path / "store" / "trends_24hours")
    rows = _daily(spark, [(dt.date(2011, 2, 1), "A", 1), (dt.date(2011, 2, 2), "B", 2)])
    storage.create_store(rows, path, schemas.DAILY_COLUMNS)
    one = storage.scan_daily_table(spark, path, "2011-02-02")
    assert [tuple(r) for r in one.collect()] == [(dt.date(2011, 2, 2), "B", 2)]
    assert "PartitionFilters: [isnotnull(date_time" in one._jdf.queryExecution().executedPlan().toString()
    storage.create_trend_tables(spark, "viewtrends_test", str(tmp_path / "store"))
    storage.create_trend_tables(spark, "viewtrends_test", str(tmp_path / "store"))
    spark.sql("MSCK REPAIR TABLE viewtrends_test.trends_24hours")
    assert spark.table("viewtrends_test.trends_24hours").count() == 2


def test_read_snapshot_by_mode_and_date(spark, tmp_path):
    table = _daily(spark, [(dt.date(2011, 2, 1), "Alpha", 5), (dt.date(2011, 2, 2), "Beta", 6)])
    lines = reports.totals_csv_lines(reports.totals_report(table), MODE_DAILY)
    root = str(tmp_path / "snap")
    write_report_snapshots(lines, root)
    got = read_snapshot(spark, root, MODE_DAILY, "piechart", "2011-02-02").orderBy("position").collect()
    assert [(r["label"], r["measure"], r["is_total"]) for r in got] == [("All", 6, True), ("Beta", 6, False)]


def test_scale_settings():
    from viewtrends.session import scale_settings

    conf = scale_settings(100 * 1024**4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 40_000
    assert scale_settings(1024, 8)["spark.sql.shuffle.partitions"] == "16"


def test_daily_rank_movers_and_first_seen(spark):
    d1, d2, d3 = dt.date(2011, 2, 1), dt.date(2011, 2, 2), dt.date(2011, 2, 3)
    rows = [
        ("Alpha", d1, 50), ("Beta", d1, 40), ("Gamma", d1, 30),
        # A repeated key counts once, with its greatest views.
        ("Beta", d2, 60), ("Beta", d2, 5), ("Alpha", d2, 20), ("Delta", d2, None),
        ("Gamma", d3, 99), ("Alpha", d3, 10),
    ]
    table = spark.createDataFrame(rows, "name string, date_time date, n_view bigint")
    got = sorted((r["date_time"], r["rank"], r["name"], r["n_view"], r["previous_rank"], r["change"]) for r in daily.daily_rank_movers(table, k=2).collect())
    assert got == [
        (d1, 1, "Alpha", 50, None, None),
        (d1, 2, "Beta", 40, None, None),
        (d2, 1, "Beta", 60, 2, 1),
        (d2, 2, "Alpha", 20, 1, -1),
        # Gamma ranked on d1 but not on d2: new on the chart again.
        (d3, 1, "Gamma", 99, None, None),
        (d3, 2, "Alpha", 10, 2, 0),
    ]
    first = sorted(tuple(r) for r in daily.title_first_seen(table).select("name", "first_seen", "first_views", "days_seen").collect())
    assert first == [
        ("Alpha", d1, 50, 3),
        ("Beta", d1, 40, 2),
        ("Delta", d2, None, 1),
        ("Gamma", d1, 30, 2),
    ]
