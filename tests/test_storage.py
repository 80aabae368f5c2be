"""Stored tables: upserts, partition rewrites, empty anchors, repairs."""

import datetime as dt

from pyspark.sql import functions as F

from viewtrends import schemas
from viewtrends.plans import jobs, storage

D1, D2 = dt.date(2011, 2, 1), dt.date(2011, 2, 2)


def _daily(spark, rows):
    df = spark.createDataFrame(rows, "date_time date, name string, n_view bigint")
    for h in range(24):
        df = df.withColumn(f"h{h:02d}", F.lit(1).cast("bigint"))
    return df.select(*schemas.DAILY_COLUMNS)


def _trailing(spark, rows):
    df = spark.createDataFrame(rows, "date_time date, name string, n_view bigint")
    for d in range(30):
        df = df.withColumn(f"d{d:02d}", F.lit(0).cast("bigint"))
    return df.select(*schemas.TRAILING_COLUMNS)


def _keyed(df):
    return sorted((r["date_time"], r["name"], r["n_view"]) for r in df.collect())


def test_upsert_replaces_keys_only(spark, tmp_path):
    path = str(tmp_path / "daily")
    storage.create_store(_daily(spark, [(D1, "A", 20), (D1, "B", 30), (D2, "A", 5)]), path, schemas.DAILY_COLUMNS)
    storage.upsert_daily(spark, _daily(spark, [(D1, "B", 40), (D1, "C", 50)]), path)
    assert _keyed(storage.read_daily_store(spark, path)) == [(D1, "A", 20), (D1, "B", 40), (D1, "C", 50), (D2, "A", 5)]


def test_rewrite_replaces_partition(spark, tmp_path):
    path = str(tmp_path / "trailing")
    storage.create_store(_trailing(spark, [(D1, "A", 20), (D1, "B", 30), (D2, "A", 5)]), path, schemas.TRAILING_COLUMNS)
    storage.replace_partitions(spark, _trailing(spark, [(D1, "B", 40)]), path, schemas.TRAILING, [D1])
    assert _keyed(storage.read_trailing_store(spark, path)) == [(D1, "B", 40), (D2, "A", 5)]
    # An anchor whose new result is empty keeps no old rows.
    storage.replace_partitions(spark, _trailing(spark, [(D2, "Z", 1)]).limit(0), path, schemas.TRAILING, [D2])
    assert _keyed(storage.read_trailing_store(spark, path)) == [(D1, "B", 40)]


def test_backfill_rerun_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "trailing")
    daily = _daily(spark, [(D1, "Alpha", 20), (D2, "Alpha", 30), (D2, "Beta", 5)])
    storage.create_store(_trailing(spark, [(dt.date(2011, 3, 1), "Old", 1), (D1, "Gone", 9)]), path, schemas.TRAILING_COLUMNS)
    first = _keyed(jobs.backfill_trailing_trends(spark, daily, path, D1, D2))
    second = _keyed(jobs.backfill_trailing_trends(spark, daily, path, D1, D2))
    assert first == second == [(D1, "Alpha", 20), (D2, "Alpha", 50), (D2, "Beta", 5)]
    outside = storage.read_trailing_store(spark, path).where(F.col("date_time") == dt.date(2011, 3, 1))
    assert _keyed(outside) == [(dt.date(2011, 3, 1), "Old", 1)]


def test_repair_rewrites_only_dates_with_nulls(spark, tmp_path):
    path = str(tmp_path / "daily")
    rows = _daily(spark, [(D1, "A", 20), (D2, "B", 30)])
    rows = rows.withColumn("h05", F.when(F.col("name") == "A", F.lit(None)).otherwise(F.col("h05")))
    storage.create_store(rows, path, schemas.DAILY_COLUMNS)
    untouched = sorted(p.name for p in (tmp_path / "daily" / "date_time=2011-02-02").iterdir())
    fixed = jobs.repair_daily_store(spark, path)
    assert fixed.where(F.col("h05").isNull()).count() == 0
    assert sorted(p.name for p in (tmp_path / "daily" / "date_time=2011-02-02").iterdir()) == untouched


def test_upsert_merges_once_if_every_date_has_a_built_row(spark, tmp_path, monkeypatch):
    known, plain = [], storage.replace_partitions
    monkeypatch.setattr(storage, "replace_partitions", lambda *args, **options: known.append(options["present"]) or plain(*args, **options))
    for whole_days in (None, [D1, D2]):
        storage.upsert_daily(spark, _daily(spark, [(D1, "A", 20)]), str(tmp_path / "daily"), whole_days)
    # No row is known of the second day, so the merged rows have to tell.
    assert known == [{D1}, None]


def test_whole_days_drop_rows_that_files_no_longer_give(spark, tmp_path):
    path = str(tmp_path / "daily")
    storage.create_store(_daily(spark, [(D1, "A", 20), (D1, "B", 30)]), path, schemas.DAILY_COLUMNS)
    first = storage.upsert_daily(spark, _daily(spark, [(D1, "B", 40), (D1, "Gone", 99), (D2, "Gone", 7)]), path)
    assert _keyed(first) == [(D1, "A", 20), (D1, "B", 40), (D1, "Gone", 99), (D2, "Gone", 7)]
    second = storage.upsert_daily(spark, _daily(spark, [(D1, "C", 50)]), path, whole_days=[D1, D2])
    # The stored B that a built row had replaced is back.
    assert _keyed(second) == [(D1, "A", 20), (D1, "B", 30), (D1, "C", 50)]


def test_anchor_without_rows_has_a_partition_in_a_new_store(spark, tmp_path):
    path = str(tmp_path / "trailing")
    assert jobs.backfill_trailing_trends(spark, _daily(spark, [(D1, "Alpha", 1)]).limit(0), path, D1, D2).count() == 0
    assert len(list((tmp_path / "trailing").glob("date_time=*"))) == 2


def test_catalog_tables_show_loaded_rows(spark, tmp_path):
    storage.create_trend_tables(spark, "shown", str(tmp_path))
    jobs.backfill_trailing_trends(spark, _daily(spark, [(D1, "Alpha", 9)]), f"{tmp_path}/trends_30days", D1, D2, table="shown.trends_30days")
    assert spark.table("shown.trends_30days").where("name = 'Alpha'").count() == 2


def test_reports_that_became_empty_lose_their_file(spark, tmp_path):
    from viewtrends.sources.snapshots import read_report_snapshots_files

    root = str(tmp_path / "snapshots")
    daily, trailing = _daily(spark, [(D1, "Alpha", 20)]), _trailing(spark, [(D1, "Alpha", 20)])
    jobs.export_report_snapshots(daily, trailing, root)
    jobs.export_report_snapshots(daily.withColumn("name", F.lit("")), trailing, root)
    # A plain folder of saved reports is read as well.
    plain = tmp_path / "snapshots" / "2011-01-31"
    plain.mkdir()
    (plain / "data24hours_piechart.csv").write_bytes(b"category,measure\r\nAll,3.0\r\nAlpha,3\r\n")
    paths = {r["path"] for r in read_report_snapshots_files(spark, root).select("path").distinct().collect()}
    assert paths == {"2011-01-31/data24hours_piechart.csv", "2011-02-01/data30days_piechart.csv", "2011-02-01/data30days_linechart.csv"}
