"""Rolling windows, related pages, title spellings and lookups, and the daily
store through repairs, refreshes and empty loads, on rows made up here."""

import datetime as dt
import random
from collections import defaultdict
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from tests.test_storage import _daily, _keyed, _trailing
from viewtrends import schemas
from viewtrends.functions.formats import bucket_index, bucket_label
from viewtrends.functions.titles import page_of_title
from viewtrends.operators import daily as daily_ops
from viewtrends.operators.insights import bucket_totals, grand_total
from viewtrends.operators.rolling import rolling_top
from viewtrends.operators.suggestions import title_suggestions
from viewtrends.operators.trailing import daily_views_from_trailing, related_trending_pages
from viewtrends.plans import jobs, storage

D1, D2 = dt.date(2011, 2, 1), dt.date(2011, 2, 2)


@pytest.mark.parametrize("span", [1, 3, 24])
def test_rolling_top_matches_brute_force(spark, span):
    """Many small pages, some large ones, gaps, and windows past the last row."""
    chance = random.Random(span)
    rows = {(chance.randrange(-5, 60), f"p{chance.randrange(200):03d}"): chance.randrange(20) for _ in range(2000)}
    rows |= {(slot, f"big{i}"): 50 + chance.randrange(4) for i in range(6) for slot in range(0, 50, i + 1)}
    ends = sorted(chance.sample(range(0, 90), 40))
    want = []
    for end in ends:
        total = defaultdict(int)
        for (slot, name), n in rows.items():
            if end - span < slot <= end:
                total[name] += n
        want += [(end, name, n, i + 1) for i, (name, n) in enumerate(sorted(total.items(), key=lambda t: (-t[1], t[0]))[:5])]
    table = spark.createDataFrame([(*key, n) for key, n in rows.items()], "slot int, name string, n long")
    got = rolling_top(table, spark.createDataFrame([(e,) for e in ends], "slot int"), span, 5)
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[3])) == want


def test_related_pages_with_ties_and_flat_series(spark):
    rising = [10 * i for i in range(30)]
    series = {
        "Rises": rising,
        "AlsoRises": [3 * v for v in rising],
        "BothRise": [7 * v + 5 for v in rising],
        "Falls": rising[::-1],
        "Flat": [4] * 30,
        "Nothing": [None] * 30,
    }
    rows = [(D1, 900, name, *cells) for name, cells in series.items()] + [(D1, 1, "Flat", *rising), (D2, 5, "Alone", *rising)]
    got = {r["name"]: (r["related"], round(r["correlation"], 9)) for r in related_trending_pages(spark.createDataFrame(rows, schemas.TRAILING)).collect()}
    assert got == {
        "Rises": ("AlsoRises", 1.0),
        "AlsoRises": ("BothRise", 1.0),
        "BothRise": ("AlsoRises", 1.0),
        "Falls": ("AlsoRises", -1.0),
    }


def test_pages_of_title_spellings(spark):
    titles = ["Main%20Page", "Main Page", "%c3%a9", "%C3%A9", "é", "a+b", "%25C3", "100%", "%", "%%41", "%4", "%G1 x", "%FF x", "%C3", "%ED%A0%80", "%F0%9F%98%80", "", "é%41", "%00", "x" * 3000 + "%20" * 1000]
    got = {r[0]: r[1] for r in spark.createDataFrame([(t,) for t in titles], "name string").select("name", page_of_title("name")).collect()}
    for title in titles:
        try:
            page = unquote_to_bytes(title).decode().replace(" ", "_")
        except UnicodeDecodeError:
            page = title
        assert got[title] == page


def test_lookup_of_a_title_reads_one_bucket(spark, tmp_path):
    daily = _daily(spark, [(D1, f"Page_{i}", i) for i in range(300)] + [(D2, "Page_7", 70), (D2, "Page_8", None)])
    for _ in range(2):  # a rerun replaces the table
        stored = storage.write_title_histories(daily_ops.title_histories(daily), "looked_up", str(tmp_path / "histories"), 8)
    assert stored.count() == 300
    found = storage.title_history(spark, "looked_up", "Page_7")
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")  # plans then tell the buckets
    try:
        assert "SelectedBucketsCount: 1 out of 8" in found.select("*")._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    row = found.first()
    assert (row["n_view"], row["peak_day"], [tuple(e) for e in row["history"]]) == (77, D2, [(D1, 7), (D2, 70)])
    assert storage.title_history(spark, "looked_up", "Page_8").first()["peak_day"] == D1
    spark.sql("DROP TABLE looked_up")


def test_refresh_keeps_repairs(spark, tmp_path):
    path = str(tmp_path / "daily")
    stored = _daily(spark, [(D1, "A", 20), (D1, "B", 30)]).withColumn("h05", F.lit(None).cast("long"))
    storage.create_store(stored, path, schemas.DAILY_COLUMNS)
    storage.upsert_daily(spark, _daily(spark, [(D1, "B", 40)]), path)
    jobs.repair_daily_store(spark, path)
    refreshed = storage.upsert_daily(spark, _daily(spark, [(D1, "C", 50)]), path, whole_days=[D1])
    assert _keyed(refreshed) == [(D1, "A", 20), (D1, "B", 30), (D1, "C", 50)]
    assert refreshed.where("h05 IS NULL").count() == 0


def test_empty_load_into_a_new_store(spark, tmp_path):
    lines = spark.createDataFrame([], schemas.HOURLY_LINES)
    assert jobs.ingest_daily_trends(spark, lines, str(tmp_path / "daily")).count() == 0
    assert jobs.ingest_daily_trends(spark, lines, str(tmp_path / "daily")).count() == 0


def test_empty_reports_leave_no_file(spark, tmp_path):
    root = tmp_path / "snapshots"
    daily, trailing = _daily(spark, [(D1, "Alpha", 20), (D2, "Alpha", 20)]), _trailing(spark, [(D1, "Alpha", 20)])
    jobs.export_report_snapshots(daily, trailing, str(root))
    blocked = daily.withColumn("name", F.lit("Main_Page"))
    jobs.export_report_snapshots(blocked, trailing, str(root))
    files = {str(p.parent.relative_to(root)) for p in root.rglob("*") if p.is_file() and not p.name.startswith(".")}
    assert files == {f"date_time=2011-02-01/report=data30days_{kind}.csv" for kind in ("piechart", "linechart")}


def test_a_stopped_publishing_run_is_started_again(spark, tmp_path, monkeypatch):
    lines = [("pagecounts-20110201-000000", dt.datetime(2011, 2, 1, 2), line) for line in ("en Alpha 100 9", "en Beta 30 9", "en Bad line 1 9")]
    lines = spark.createDataFrame(lines, schemas.HOURLY_LINES)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(jobs, "export_report_snapshots", stop)
        with pytest.raises(RuntimeError):
            jobs.publish_reports_from_dumps(spark, lines, str(tmp_path), D1, D2)
    for _ in range(2):
        reports = jobs.publish_reports_from_dumps(spark, lines, str(tmp_path), D1, D2)
        found = spark.read.option("recursiveFileLookup", "true").text(f"{reports}/date_time=2011-02-02/report=data30days_piechart.csv")
        assert [r[0] for r in found.collect()] == ["category,measure", "All,130.0", "Alpha,100", "Beta,30"]
    assert spark.read.parquet(f"{tmp_path}/bad_lines").count() == 1


def test_bucket_names_and_totals(spark):
    named = spark.range(30).select("id", bucket_label("d", "id").alias("label"))
    assert [r["label"] for r in named.orderBy("id").collect()] == schemas.LAG_COLUMNS
    assert named.where(bucket_index("label") != F.col("id")).count() == 0
    pages = spark.createDataFrame([(D1, "A", 3), (D1, "B", 4), (D2, "A", 5)], "date_time date, name string, n_view long")
    assert sorted(tuple(r)[:2] for r in grand_total(pages).collect()) == [(D1, 7), (D2, 5)]
    points = spark.createDataFrame([(D1, 0, 3), (D1, 0, 4), (D1, 1, 5)], "date_time date, category int, measure long")
    assert bucket_totals(points).count() == 2


def test_suggestions_across_task_borders(spark):
    names = ["a", "aa", "aab", "b", "😀x", "😀y", "x" * 2000 + "1", "x" * 2000 + "2", "é", *[f"Page_{i}" for i in range(40)]]
    daily = _daily(spark, [(D1, name, i % 7) for i, name in enumerate(names)] + [(D2, "aa", 100), (D2, "b", None), (D2, "", 5)])
    views = {name: i % 7 + 100 * (name == "aa") for i, name in enumerate(names)}
    want = set()
    for text in {name[:n] for name in names for n in range(1, len(name) + 1)}:
        if len(text) == 1 or sum(name.startswith(text[:-1]) for name in names) > 1:
            best = sorted((name for name in names if name.startswith(text)), key=lambda name: (-views[name], name.encode()))[:10]
            want |= {(text, i, name, views[name]) for i, name in enumerate(best, 1)}
    assert {tuple(r) for r in title_suggestions(daily).collect()} == want


def test_saved_reports_that_would_change(spark, tmp_path):
    daily, trailing = _daily(spark, [(D1, "Alpha", 20), (D2, "Alpha", 20)]), _trailing(spark, [(D1, "Alpha", 20)])
    jobs.export_report_snapshots(daily, trailing, str(tmp_path))
    assert jobs.stale_report_lines(spark, daily, trailing, str(tmp_path)).count() == 0
    later = daily.where(F.col("date_time") == D1).withColumn("n_view", F.lit(21).cast("long"))
    changed = jobs.stale_report_lines(spark, later, trailing, str(tmp_path)).collect()
    assert {tuple(r)[1:] for r in changed if r["path"] == "2011-02-01/data24hours_piechart.csv"} == {(2, "All,20.0", "All,21.0"), (3, "Alpha,20", "Alpha,21")}
    assert all(r["current_line"] is None for r in changed if r["path"].startswith("2011-02-02")) and len(changed) == 2 + 3 + 49


def test_days_told_by_the_trailing_table(spark):
    day = dt.date(2011, 2, 1)
    cells = {c: F.lit(1).cast("long") for c in schemas.LAG_COLUMNS}
    full = _trailing(spark, [(day, "Full", 40)]).withColumns(cells)
    gap = _trailing(spark, [(day, "Gap", 40)]).withColumns(cells | {"d29": F.lit(None).cast("long")})
    later = _trailing(spark, [(day + dt.timedelta(days=1), "Full", 29)]).withColumns(cells | {"d01": F.lit(7).cast("long"), "d00": F.lit(0).cast("long")})
    told = {(r["date_time"], r["name"]): r["n_view"] for r in daily_views_from_trailing(full.unionByName(gap).unionByName(later)).collect()}
    assert told[day, "Full"] == 7 and told[day - dt.timedelta(days=30), "Full"] == 10  # the latest anchor's cell; what the total leaves
    assert (day + dt.timedelta(days=1), "Full") not in told and (day - dt.timedelta(days=30), "Gap") not in told
    assert len(told) == 31 + 29
