"""The delivery stream: re-deliveries replace their file, late older
deliveries change nothing, restarts do not double count, and the final
state equals the batch build."""

import datetime as dt

from viewtrends.operators import daily, deliveries
from viewtrends.schemas import HOURLY_LINES
from viewtrends.streaming import deliveries as stream

T = dt.datetime
LINES = "file_name string, file_modification_time timestamp, line string"
# Deliveries made up for the test.
NAME = "pagecounts-20110201-030000"
BATCHES = [
    [
        (NAME, T(2011, 2, 1, 4, 10), "en Alpha 50 1"),
        (NAME, T(2011, 2, 1, 4, 10), "de Alpha 30 1"),
        (NAME, T(2011, 2, 1, 4, 10), "en Gone 99 1"),
        ("pagecounts-20110202-000000.gz", T(2011, 2, 2, 1, 0), "en Beta 20 1"),
        ("md5sums.txt", T(2011, 2, 2, 1, 0), "abc pagecounts-20110202-000000.gz"),
    ],
    [
        # A full re-delivery without the line of Gone, and a bad line.
        (NAME, T(2011, 2, 2, 9, 0), "en Alpha 60 1"),
        (NAME, T(2011, 2, 2, 9, 0), "fr Alpha 15 1"),
        (NAME, T(2011, 2, 2, 9, 0), "en Broken"),
        ("pagecounts-20110203-000000", T(2011, 2, 3, 1, 0), "en Gamma 11 1"),
    ],
    [
        # An older delivery of the first file landing last changes nothing.
        (NAME, T(2011, 2, 1, 3, 59), "en Alpha 1000 1"),
        ("pagecounts-20110202-000000.gz", T(2011, 2, 9, 0, 0), "en Beta 25 1"),
    ],
]


def _land(spark, folder, rows, index):
    spark.createDataFrame(rows, HOURLY_LINES).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={index}")


def _batch_build(spark, rows):
    lines = spark.createDataFrame(rows, HOURLY_LINES)
    kept = deliveries.kept_observations(deliveries.observations(lines))
    return sorted(map(tuple, daily.hourly_pivot(kept, "last").collect()))


def test_stream_matches_batch_and_survives_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    stores = stream.StreamStores(str(tmp_path / "stores"))
    options = stream.StreamOptions(hourly_top=True, trailing_anchors=("2011-02-01", "2011-02-05"), k=2)
    # First run sees two landings, the restarted run the third one.
    for i in (0, 1):
        _land(spark, landing, BATCHES[i], i)
    source = stream.line_file_stream(spark, landing + "/*", bytes_per_batch=1)
    stream.run_delivery_stream(spark, source, stores, options).awaitTermination()
    _land(spark, landing, BATCHES[2], 2)
    source = stream.line_file_stream(spark, landing + "/*", bytes_per_batch=1)
    stream.run_delivery_stream(spark, source, stores, options).awaitTermination()

    all_rows = [r for b in BATCHES for r in b]
    got = sorted(map(tuple, stream.stream_output(spark, stores, "daily").collect()))
    assert got == _batch_build(spark, all_rows)
    alpha = [r for r in got if r[2] == "Alpha"][0]
    assert alpha[1] == 75 and alpha[3 + 3] == 15
    assert not [r for r in got if r[2] == "Gone"]

    top = sorted((r["hour_start"], r["rank"], r["name"], r["n_view"]) for r in stream.stream_output(spark, stores, "hourly_top").collect())
    assert top == [
        (T(2011, 2, 1, 3), 1, "Alpha", 75),
        (T(2011, 2, 2, 0), 1, "Beta", 25),
        (T(2011, 2, 3, 0), 1, "Gamma", 11),
    ]
    trailing = {(r["date_time"], r["name"]): r["n_view"] for r in stream.stream_output(spark, stores, "trailing").collect()}
    assert trailing[(dt.date(2011, 2, 3), "Alpha")] == 75
    assert trailing[(dt.date(2011, 2, 3), "Beta")] == 25
    assert (dt.date(2011, 2, 3), "Gamma") not in trailing  # Gamma has 5 characters but ranks third with k=2


def test_late_deliveries_set_aside(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for i, rows in enumerate(BATCHES):
        _land(spark, landing, rows, i)
    stores = stream.StreamStores(str(tmp_path / "stores"))
    options = stream.StreamOptions(daily=False, daily_totals=True, late_after_hours=48)
    stream.run_delivery_stream(spark, stream.line_file_stream(spark, landing + "/*", 1), stores, options).awaitTermination()
    totals = sorted((r["date_time"], r["name"], r["n_view"]) for r in stream.stream_output(spark, stores, "daily_totals").collect())
    # The Beta re-delivery lands a week late: the on-time delivery counts.
    assert totals == [
        (dt.date(2011, 2, 1), "Alpha", 75),
        (dt.date(2011, 2, 2), "Beta", 20),
        (dt.date(2011, 2, 3), "Gamma", 11),
    ]
    late = stream.late_deliveries(spark, stores).collect()
    assert [(r["file_name"], r["late_minutes"]) for r in late] == [("pagecounts-20110202-000000.gz", (7 * 24 - 1) * 60)]


def test_replayed_batch_changes_nothing(spark, tmp_path):
    stores = stream.StreamStores(str(tmp_path / "stores"))
    options = stream.StreamOptions(hourly_top=True)
    first = spark.createDataFrame(BATCHES[0], HOURLY_LINES)
    second = spark.createDataFrame(BATCHES[1], HOURLY_LINES)
    stream.apply_batch(spark, first, 0, stores, options)
    stream.apply_batch(spark, second, 1, stores, options)
    once = sorted(map(tuple, stream.stream_output(spark, stores, "daily").collect()))
    # A failure after the second batch wrote its stores makes it run again.
    stream.apply_batch(spark, second, 1, stores, options)
    again = sorted(map(tuple, stream.stream_output(spark, stores, "daily").collect()))
    assert once == again == _batch_build(spark, BATCHES[0] + BATCHES[1])


def test_redelivery_without_kept_lines_clears_its_file(spark, tmp_path):
    stores = stream.StreamStores(str(tmp_path / "stores"))
    options = stream.StreamOptions(daily_totals=True)
    # Deliveries made up for the test: two files of one day, then the first
    # file again with only a count at or below the threshold.
    first = [
        ("pagecounts-20110204-010000", T(2011, 2, 4, 2, 0), "en Solo 50 1"),
        ("pagecounts-20110204-020000", T(2011, 2, 4, 3, 0), "en Pair 40 1"),
    ]
    again = [("pagecounts-20110204-010000", T(2011, 2, 5, 0, 0), "en Solo 3 1")]
    stream.apply_batch(spark, spark.createDataFrame(first, HOURLY_LINES), 0, stores, options)
    stream.apply_batch(spark, spark.createDataFrame(again, HOURLY_LINES), 1, stores, options)
    totals = sorted((r["date_time"], r["name"], r["n_view"]) for r in stream.stream_output(spark, stores, "daily_totals").collect())
    assert totals == [(dt.date(2011, 2, 4), "Pair", 40)]
    assert sorted(map(tuple, stream.stream_output(spark, stores, "daily").collect())) == _batch_build(spark, first + again)


def test_stored_contributions_are_not_written_again(spark, tmp_path):
    stores = stream.StreamStores(str(tmp_path / "stores"))
    # Two files of one day, made up for the test.
    for i in range(2):
        landed = [(f"pagecounts-20110204-0{i}0000", T(2011, 2, 4, i + 1, 0), "en Solo 50 1")]
        stream.apply_batch(spark, spark.createDataFrame(landed, HOURLY_LINES), i, stores, stream.StreamOptions())
        files = set((tmp_path / "stores" / "contributions").rglob("*.parquet"))
        before = files if i == 0 else before
    assert before and before < files
    assert [r["n_view"] for r in stream.stream_output(spark, stores, "daily").collect()] == [100]


def test_stream_runs_with_the_default_batch_size(spark, tmp_path):
    _land(spark, str(tmp_path / "landing"), BATCHES[0], 0)
    stores = stream.StreamStores(str(tmp_path / "stores"))
    stream.run_delivery_stream(spark, stream.line_file_stream(spark, str(tmp_path / "landing/*")), stores).awaitTermination()
    assert sorted(map(tuple, stream.stream_output(spark, stores, "daily").collect())) == _batch_build(spark, BATCHES[0])


def test_file_names_are_checked_once_per_delivery(spark, tmp_path):
    # Two deliveries of 500 lines each, made up for the test.
    names = "pagecounts-20110204-010000", "md5sums.txt"
    _land(spark, str(tmp_path), [(name, T(2011, 2, 4, 2, 0), f"en Page_{i} 50 1") for name in names for i in range(500)], 0)
    arrived = stream.arrivals(spark.read.schema(HOURLY_LINES).parquet(str(tmp_path / "batch=0")))
    assert [(r["file_name"], r["stamp"]) for r in arrived.collect()] == [(names[0], T(2011, 2, 4, 1, 0))]
    # The plan that checks the names does not read the lines.
    assert not [f for f in arrived.inputFiles() if "batch=0" in f]


def test_bad_lines_and_contributions_share_one_read_of_the_batch(spark, tmp_path, monkeypatch):
    # Deliveries made up for the test, with repeated, odd and missing lines.
    name, time = "pagecounts-20110204-010000", T(2011, 2, 4, 2, 0)
    rows = [(name, time, line) for line in ("en A 12 1", "en A 12 1", "en A 10 1", "de A +0011", "en  30 1", "", "", "en B", "en B 12.5 1", None)]
    spark.createDataFrame(rows + [(None, time, "en A 50 1"), (name, None, "en A 50 1")], LINES).write.parquet(f"{tmp_path}/batch")
    batch, read = spark.read.schema(HOURLY_LINES).parquet(f"{tmp_path}/batch"), []
    bad = sorted(map(str, deliveries.bad_lines(batch).collect()))
    for function in ("bad_line_rows", "parse_lines"):
        plain = getattr(deliveries, function)
        monkeypatch.setattr(deliveries, function, lambda dumps, plain=plain, **options: read.append(dumps.inputFiles()) or plain(dumps, **options))
    stores = stream.StreamStores(f"{tmp_path}/stores")
    stream.apply_batch(spark, batch, 0, stores, stream.StreamOptions())
    assert len(read) == 2 and not [f for files in read for f in files if f"{tmp_path}/batch" in f]
    assert sorted(map(str, spark.read.parquet(stores.path("quarantine/epoch=0")).collect())) == bad
    assert {(r["name"], r["n_view"], r["h01"]) for r in stream.stream_output(spark, stores, "daily").collect()} == {("A", 35, 12), ("", 30, 30)}


def test_bad_lines_are_told_from_lines_that_only_look_odd(spark):
    # Lines made up for the test.
    good = ["en A 12 1", "en  -7 1", "en A 007", "en A +5 x y", "en A 9223372036854775807 1", "en A 0000000000000000000012 1"]
    bad = {"": "too_few_fields", "en A": "too_few_fields", "en A B 12 1": "bad_count", "en A 12.5 1": "bad_count", "en A 1e3": "bad_count",
           "en A 9223372036854775808 1": "bad_count", "en A 12\n": "bad_count", "en A  1": "bad_count"}
    lines = spark.createDataFrame([("f", line) for line in [*good, *bad]], "file_name string, line string")
    assert {r["line"]: r["reason"] for r in deliveries.bad_line_rows(lines).collect()} == bad
