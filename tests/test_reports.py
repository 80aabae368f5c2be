"""Reports: candidate cut, shared labels, a page called All, empty dates,
extrema, shares, CSV lines and snapshot round trips."""

import datetime as dt

from pyspark.sql import functions as F

from tests.test_trailing import _daily
from viewtrends.operators import reports, snapshots
from viewtrends.schemas import MODE_DAILY
from viewtrends.sources.snapshots import read_report_snapshots_files, write_report_snapshots

DAY = dt.date(2011, 2, 1)


def _table(spark, rows):
    return _daily(spark, [(n, DAY, v) for n, v in rows])


def test_candidate_cut(spark):
    rows = [(f"%D0{i:03d}", 10_000 - i) for i in range(45)] + [(f"Page_{i:02d}", 100 - i) for i in range(15)]
    got = reports.totals_report(_table(spark, rows)).orderBy("rank").collect()
    assert [r["category"] for r in got] == ["All", "Page_00", "Page_01", "Page_02", "Page_03", "Page_04"]
    assert got[0]["measure"] == sum(r["measure"] for r in got[1:])
    wide = reports.totals_report(_table(spark, rows), candidates=None).where("not is_total").count()
    assert wide == 10


def test_shared_labels_and_page_called_all(spark):
    got = reports.totals_report(_table(spark, [("Alpha", 70), ("Talk:Alpha", 30), ("Portal:All", 50)])).orderBy("rank").collect()
    assert [(r["rank"], r["is_total"], r["category"], r["measure"]) for r in got] == [
        (0, True, "All", 150),
        (1, False, "Alpha", 70),
        (2, False, "All", 50),
        (3, False, "Alpha", 30),
    ]


def test_no_data_gives_no_rows(spark):
    assert reports.totals_report(_table(spark, [("Main_Page", 5)])).count() == 0
    assert reports.series_report(_table(spark, [("Main_Page", 5)]), MODE_DAILY).count() == 0


def test_series_total_is_sum_per_bucket(spark):
    t = _table(spark, [("Alpha", 70), ("Beta", 30)]).withColumn("h03", F.col("n_view"))
    got = reports.series_report(t, MODE_DAILY)
    assert got.count() == 3 * 24
    totals = {r["category"]: r["measure"] for r in got.where("is_total").collect()}
    assert totals[3] == 100 and totals[0] == 0


def _lines(spark, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def test_extrema_and_flat_series(spark):
    header = ["category,group,measure"]
    total = [f"{b},All,{v}" for b, v in enumerate([5, 9, 7, 5, 9] + [6] * 19)]
    flat = [f"{b},Flat,4" for b in range(24)]
    lines = _lines(spark, {"2011-02-01/data24hours_linechart.csv": header + total + flat})
    got = {(r["series_no"], r["bucket"]): r["flag"] for r in snapshots.series_extrema(lines).collect()}
    assert [got[(0, b)] for b in range(5)] == ["min", "max", None, "min", "max"]
    assert {got[(1, b)] for b in range(24)} == {"min"}


def test_shares(spark):
    lines = _lines(spark, {"2011-02-01/data30days_piechart.csv": ["category,measure", "All,1000.0", "A,937", "B,32", "C,31"]})
    got = {r["label"]: (round(r["share"], 3), r["labelled"]) for r in snapshots.report_shares(lines).collect()}
    assert got == {"A": (0.937, True), "B": (0.032, True), "C": (0.031, False)}


def test_csv_round_trip(spark, tmp_path):
    # Labels made up for the test: empty, with a comma and with a quote.
    t = _table(spark, [("Dir/", 30), ("a,b", 20), ('q"x', 10)])
    lines = reports.totals_csv_lines(reports.totals_report(t), MODE_DAILY)
    text = {r["line_no"]: r["line"] for r in lines.collect()}
    assert text == {1: "category,measure", 2: "All,60.0", 3: ",30", 4: '"a,b",20', 5: '"q""x",10'}
    root = str(tmp_path / "snapshots")
    write_report_snapshots(lines, root)
    back = read_report_snapshots_files(spark, root)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, lines.collect()))
    typed = snapshots.read_report_snapshots(back).orderBy("position").collect()
    assert [(r["label"], r["measure"], r["is_total"]) for r in typed] == [
        ("All", 60, True),
        ("", 30, False),
        ("a,b", 20, False),
        ('q"x', 10, False),
    ]
    # A rerun replaces the date's files instead of adding to them.
    write_report_snapshots(lines, root)
    assert read_report_snapshots_files(spark, root).count() == 5


def test_float_total_and_labels(spark):
    lines = _lines(spark, {"2011-02-01/data24hours_piechart.csv": ["category,measure", "All,12.0", "A,12"]})
    typed = snapshots.read_report_snapshots(lines).orderBy("position").collect()
    assert [r["measure"] for r in typed] == [12, 12]
    text = sorted(r["text"] for r in snapshots.format_report_labels(lines).collect())
    assert text == ["A: 12", "All: 12"]
    big = _lines(spark, {"2011-02-01/data24hours_linechart.csv": ["category,group,measure", "5,All,-1234567"]})
    assert snapshots.format_report_labels(big).first()["text"] == "5h: -1,234,567"


def test_insights_on_report_frames(spark):
    from viewtrends.operators import insights

    t = _table(spark, [("Alpha", 937), ("Portal:All", 32), ("Beta", 31)])
    alpha = [5, 9, 7, 5, 9] + [6] * 19
    for h in range(24):
        t = t.withColumn(f"h{h:02d}", F.when(F.col("name") == "Alpha", F.lit(alpha[h])).otherwise(F.lit(4)))
    totals = reports.totals_report(t)
    shares = {r["category"]: (round(r["share"], 3), r["labelled"]) for r in insights.share_of_total(insights.drop_total_row(totals)).collect()}
    assert shares == {"Alpha": (0.937, True), "All": (0.032, True), "Beta": (0.031, False)}
    series = reports.series_report(t, MODE_DAILY)
    assert {r["rank"] for r in insights.select_series(series, "All").collect()} == {0}
    assert {r["rank"] for r in insights.select_series(series, "Alpha").collect()} == {1}
    flags = insights.series_extrema(insights.select_series(series, "Alpha")).orderBy("category").collect()
    assert [r["flag"] for r in flags[:6]] == ["min", "max", None, "min", "max", None]
    flat = insights.series_extrema(series.where("rank = 3")).collect()
    assert {r["flag"] for r in flat} == {"min"}
    sums = {r["rank"]: (r["points"], r["total"]) for r in insights.series_sum(series).collect()}
    assert sums[3] == (24, 4 * 24) and sums[1] == (24, sum(alpha))


def test_top_for_date_keeps_columns_and_cuts_each_date(spark):
    other = DAY + dt.timedelta(days=1)
    rows = [("Beta", DAY, 40), ("Alpha", DAY, 40), ("Gamma", DAY, 90), ("Delta", DAY, None), ("Epsilon", DAY, 5), ("Zeta", other, 7)]
    table = _daily(spark, rows).withColumn("h03", F.col("n_view"))
    got = reports.top_for_date(table, 3).orderBy("date_time", "position").collect()
    assert [(r["date_time"], r["position"], r["name"], r["n_view"], r["h03"]) for r in got] == [
        (DAY, 1, "Gamma", 90, 90),
        (DAY, 2, "Alpha", 40, 40),
        (DAY, 3, "Beta", 40, 40),
        (other, 1, "Zeta", 7, 7),
    ]
    # Brute force over all rows: each date's k largest by (views desc, name).
    for day in (DAY, other):
        want = sorted((r for r in rows if r[1] == day and r[2] is not None), key=lambda r: (-r[2], r[0]))[:3]
        assert [r["name"] for r in got if r["date_time"] == day] == [r[0] for r in want]


def test_report_for_date_holds_that_dates_rows(spark, small_tables):
    from viewtrends.plans import queries

    got = [tuple(r) for r in queries.report_for_date(spark, small_tables).where("kind = 'piechart' AND mode = '30days'").orderBy("position").select("rank", "label", "measure").collect()]
    day = queries.trailing_totals_report(spark, small_tables).where("date_time = '2011-02-14'").orderBy("rank")
    assert got and got == [tuple(r) for r in day.select("rank", "category", "measure").collect()]


def test_one_date_reads_one_partition(spark, tmp_path):
    from viewtrends.operators.reports import totals_report

    path = str(tmp_path / "daily")
    spark.createDataFrame([("2011-02-14", "Alpha", 5)], "date_time string, name string, n_view bigint").withColumn(
        "date_time", F.to_date("date_time")
    ).write.partitionBy("date_time").parquet(path)
    plan = totals_report(spark.read.parquet(path), date="2011-02-14")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_time" in plan


def test_only_rows_near_the_top_of_their_date_are_ranked(spark):
    rows = [(dt.date(2011, 2, 1 + i % 2), f"Page {i}", i // 4) for i in range(4000)]
    rows += [(dt.date(2011, 2, 3), "Only", 1), (dt.date(2011, 2, 3), "Only", 1)]
    table = spark.createDataFrame(rows, "date_time date, name string, n_view long")
    near = {tuple(r) for r in reports.within_reach(table, 5).collect()}
    assert len(near) < 200
    for day in (1, 2, 3):
        of_day = sorted((r for r in rows if r[0].day == day), key=lambda r: (-r[2], r[1]))[:5]
        assert set(of_day) <= near
        got = reports.top_for_date(table, 5).where(F.col("date_time") == of_day[0][0]).orderBy("position").collect()
        assert [tuple(r)[:3] for r in got] == of_day
