"""Raw dump files to observations and daily rows, with bad lines."""

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from viewtrends.operators import daily, deliveries
from viewtrends.plans import jobs, storage
from viewtrends.schemas import HOURLY_LINES
from viewtrends.sources.dump_files import scan_hourly_files

# Dump files and lines made up for the test, including bad lines.
FILES = {
    "pagecounts-20110201-000000": ["de Alpha 40 900", "en Alpha 100 900", "fr Alpha 20 900", "en Beta 10 900", "de Beta 10 900", "en Gamma 11 900"],
    "pagecounts-20110201-230001.gz": ["en Alpha 30 900", 'en Q,"x" 15 900'],
    "pagecounts-20110202-050000": ["en Alpha 3000000000 900", "en alpha 12"],
    "projectcounts-20110201-000000": ["en - 5000 900"],
}
BAD = ["", "en Alpha", "en Two words 50 900", "en Alpha 12.5 900"]


def _write(folder, name, lines):
    data = ("\n".join(lines) + "\n").encode()
    path = folder / name
    if name.endswith(".gz"):
        path.write_bytes(gzip.compress(data))
    else:
        path.write_bytes(data)


@pytest.fixture()
def dump_folder(tmp_path):
    folder = tmp_path / "dumps"
    folder.mkdir()
    for name, lines in FILES.items():
        _write(folder, name, lines)
    return folder


def _cells(row, hours):
    return tuple(row[f"h{h:02d}"] for h in hours)


def test_daily_rows_from_raw_files(spark, dump_folder):
    lines = scan_hourly_files(spark, str(dump_folder))
    kept = deliveries.kept_observations(deliveries.observations(lines))
    for mode, alpha_h00 in (("sum", 160), ("last", 20)):
        rows = {(r["date_time"], r["name"]): r for r in daily.hourly_pivot(kept, mode).collect()}
        assert set(rows) == {
            (dt.date(2011, 2, 1), "Alpha"),
            (dt.date(2011, 2, 1), "Gamma"),
            (dt.date(2011, 2, 1), 'Q,"x"'),
            (dt.date(2011, 2, 2), "Alpha"),
            (dt.date(2011, 2, 2), "alpha"),
        }
        a = rows[(dt.date(2011, 2, 1), "Alpha")]
        assert a["n_view"] == 190 and _cells(a, [0, 5, 23]) == (alpha_h00, 0, 30)
        assert rows[(dt.date(2011, 2, 1), 'Q,"x"')]["h23"] == 15
        assert rows[(dt.date(2011, 2, 2), "Alpha")]["h05"] == 3000000000
        assert rows[(dt.date(2011, 2, 2), "alpha")]["n_view"] == 12
        assert sum(_cells(rows[(dt.date(2011, 2, 1), "Gamma")], range(24))) == 11


def test_bad_lines_are_listed_or_fail(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    _write(folder, "pagecounts-20110203-000000", ["en Good 50 1", "en  20 1"] + BAD)
    lines = scan_hourly_files(spark, str(folder))
    obs = deliveries.observations(lines).collect()
    assert sorted((r["name"], r["n_view"]) for r in obs) == [("", 20), ("Good", 50)]
    bad = sorted((r["line"], r["reason"]) for r in deliveries.bad_lines(lines).collect())
    assert bad == sorted(
        [("", "too_few_fields"), ("en Alpha", "too_few_fields"), ("en Two words 50 900", "bad_count"), ("en Alpha 12.5 900", "bad_count")]
    )
    strict = deliveries.parse_lines(deliveries.dump_lines(lines), on_error="fail")
    with pytest.raises(Exception):
        strict.collect()


def test_later_delivery_replaces_earlier(spark):
    t0, t1 = dt.datetime(2011, 2, 1, 1, 5), dt.datetime(2011, 2, 3, 0, 0)
    rows = [
        ("pagecounts-20110201-000000", t0, "en Alpha 50 1"),
        ("pagecounts-20110201-000000", t0, "en Cut 4"),
        ("pagecounts-20110201-000000", t1, "en Alpha 50 1"),
        ("pagecounts-20110201-000000", t1, "en Alpha 50 1"),
        ("pagecounts-20110201-000000", t1, "en Cut 40 1"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, file_modification_time timestamp, line string")
    got = sorted((r["name"], r["n_view"]) for r in deliveries.observations(lines).collect())
    assert got == [("Alpha", 50), ("Alpha", 50), ("Cut", 40)]


def test_load_reads_the_lines_once_for_bad_lines_and_daily_rows(spark, tmp_path, monkeypatch):
    name, early, late = "pagecounts-20110201-000000", dt.datetime(2011, 2, 1, 1), dt.datetime(2011, 2, 2, 1)
    # Lines made up for the test: odd and missing values, repeats, and a delivery that a later one replaces.
    texts = ["en A 12 1", "en A 12 1", "en A 10 1", "de A 0011 1", "en B +11", "en B -20 1", "en  30 1", "en C 0000000000000000000012 1", "en C 99999999999999999999 1", "en D 12\n", *BAD, *BAD, None]
    rows = [(name, late, text) for text in texts] + [(name, early, "en Gone 50 1"), (None, late, "en A 50 1"), ("pagecounts-20110202-000000", None, "en A 50 1")]
    spark.createDataFrame(rows, "file_name string, file_modification_time timestamp, line string").write.parquet(str(tmp_path / "lines"))
    lines = spark.read.schema(HOURLY_LINES).parquet(str(tmp_path / "lines"))
    bad, built = deliveries.bad_lines(lines).collect(), jobs.build_daily_rows(lines).collect()

    read = []
    for module, function in ((deliveries, "bad_line_rows"), (deliveries, "parse_lines")):
        plain = getattr(module, function)
        monkeypatch.setattr(module, function, lambda dumps, *args, plain=plain: read.append(dumps.inputFiles()) or plain(dumps, *args))
    stored = jobs.ingest_daily_trends(spark, lines, str(tmp_path / "daily"), quarantine_path=str(tmp_path / "bad"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, built))
    assert sorted(map(str, spark.read.parquet(str(tmp_path / "bad")).collect())) == sorted(map(str, bad))
    # Neither takes its lines from the delivered files any more.
    assert len(read) == 2 and not [f for files in read for f in files if f"{tmp_path}/lines" in f]


def test_load_takes_skipped_files_from_the_table_of_deliveries(spark, tmp_path, monkeypatch):
    early, late = dt.datetime(2011, 2, 1, 1), dt.datetime(2011, 2, 2, 1)
    # Deliveries made up for the test: repeated and missing names, a missing time, and a stamp that is no real time.
    files = [("pagecounts-20110201-000000", late), ("md5sums.txt", early), ("md5sums.txt", late), ("pagecounts-20110231-000000", late), ("notes", None), ("", late), (None, late)]
    spark.createDataFrame([(*file, "en A 12 1") for file in files], "file_name string, file_modification_time timestamp, line string").write.parquet(f"{tmp_path}/lines")
    lines, plain, read = spark.read.schema(HOURLY_LINES).parquet(f"{tmp_path}/lines"), jobs.skipped_files, []
    monkeypatch.setattr(jobs, "skipped_files", lambda rows: read.extend(rows.inputFiles()) or plain(rows))
    stored = jobs.ingest_daily_trends(spark, lines, f"{tmp_path}/daily", skipped_path=f"{tmp_path}/skipped")
    skipped = {r["file_name"] for r in spark.read.parquet(f"{tmp_path}/skipped").collect()}
    assert skipped == {r["file_name"] for r in plain(lines).collect()} == {"md5sums.txt", "pagecounts-20110231-000000", "notes", "", None}
    assert [(r["name"], r["n_view"]) for r in stored.collect()] == [("A", 12)]
    assert read and not [f for f in read if f"{tmp_path}/lines" in f]


def test_ingest_upserts_and_reruns_change_nothing(spark, dump_folder, tmp_path):
    store = str(tmp_path / "daily")
    old = spark.createDataFrame(
        [(dt.date(2011, 2, 1), 1, "Alpha"), (dt.date(2011, 2, 1), 7, "Kept"), (dt.date(2011, 1, 31), 9, "Alpha")],
        "date_time date, n_view bigint, name string",
    )
    for h in range(24):
        old = old.withColumn(f"h{h:02d}", F.lit(None).cast("bigint"))
    storage.create_store(old, store, old.columns)
    lines = scan_hourly_files(spark, str(dump_folder))
    first = sorted(tuple(r) for r in jobs.ingest_daily_trends(spark, lines, store).collect())
    again = sorted(tuple(r) for r in jobs.ingest_daily_trends(spark, lines, store).collect())
    assert first == again
    by_key = {(r[0], r[2]): r for r in first}
    assert by_key[(dt.date(2011, 2, 1), "Alpha")][1] == 190
    assert by_key[(dt.date(2011, 2, 1), "Kept")][1] == 7
    assert by_key[(dt.date(2011, 1, 31), "Alpha")][1] == 9
    assert len(first) == 7
