"""Properties: title rules and line parsing against plain Python on
generated strings, hours adding up, the step-by-step daily build,
independence from partitioning, and partition pruning of stored tables."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewtrends import schemas
from viewtrends.functions.titles import REPORT_BLOCKLIST, is_article, title_label
from viewtrends.operators import daily, deliveries, trailing
from viewtrends.plans import storage
from viewtrends.sources import tables

TITLE_CHARS = st.sampled_from(list("aAzZ09:/%_ -.éW") + ["iki", "Wiki", "Main_Page", "%D0", "Search"])
titles = st.lists(TITLE_CHARS, max_size=8).map("".join)


def python_label(name: str):
    def blocked(t):
        return t in REPORT_BLOCKLIST or re.match(r"%[A-Z0-9]{2}", t) is not None

    if blocked(name) or len(name) < 3:
        return None
    parts = re.split("[:/]", name)
    label = parts[-1] if len(parts) <= 3 else parts[-2] + parts[-1]
    return None if blocked(label) else label


def python_article(name: str) -> bool:
    return ":" not in name and "wiki" not in name.lower() and len(name) > 3


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(titles, min_size=1, max_size=60))
def test_title_rules_match_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = df.select("name", title_label("name").alias("l"), is_article("name").alias("a")).collect()
    for r in got:
        assert r["l"] == python_label(r["name"]), r["name"]
        assert r["a"] == python_article(r["name"]), r["name"]


FIELD = st.sampled_from(["en", "Alpha", "12", "007", "-7", "+3", "12.5", "1e3", "", "9223372036854775807", "9223372036854775808", "x y"])
lines = st.lists(FIELD, min_size=0, max_size=5).map(" ".join)


def python_parse(line: str):
    f = line.split(" ")
    if len(f) < 3 or not re.fullmatch(r"[+-]?[0-9]+", f[2]) or not -(2**63) <= int(f[2]) < 2**63:
        return None

    def as_int(t):
        return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63 else None

    return (f[0], f[1], int(f[2]), as_int(f[3]) if len(f) > 3 else None)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines, min_size=1, max_size=60))
def test_line_parsing_matches_python(spark, text):
    rows = [("pagecounts-20110201-000000", dt.datetime(2011, 2, 1, 1), t) for t in text]
    df = spark.createDataFrame(rows, schemas.HOURLY_LINES)
    got = sorted((r["project"], r["name"], r["n_view"], r["bytes"]) for r in deliveries.observations(df).collect())
    want = sorted(p for p in map(python_parse, text) if p is not None)
    assert got == want
    bad = deliveries.bad_lines(df).count()
    assert bad == sum(1 for t in text if python_parse(t) is None)


def test_sum_mode_hours_add_up_and_step_by_step_form(spark, small_tables):
    kept = deliveries.kept_observations(deliveries.observations(tables.hourly_lines(spark, small_tables)))
    built = daily.hourly_pivot(kept, "sum")
    assert built.where(daily.hour_sum() != F.col("n_view")).count() == 0
    last = daily.hourly_pivot(kept, "last")
    stepwise = daily.join_totals_hourly(daily.daily_totals(kept), last.drop("n_view"))
    assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, last.collect()))


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    source = tables.daily_trends(spark, small_tables)
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            ranked = trailing.rolling_trailing_totals(source, "2011-01-14", "2011-01-20")
            results.append(sorted(map(tuple, ranked.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_store_reads_prune_partitions(spark, small_tables, tmp_path):
    path = str(tmp_path / "daily")
    storage.create_store(tables.daily_trends(spark, small_tables), path, schemas.DAILY_COLUMNS)
    built = trailing.trailing_trends(storage.read_daily_store(spark, path), "2011-02-15")
    plan = built._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_time" in plan and "(date_time#" in plan
    assert "ReadSchema: struct<n_view:bigint,name:string>" in plan
