"""Trailing windows: boundaries, ranking without a row on the anchor, true
30-day totals, all anchors at once, and ranks without a top cut."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from viewtrends.operators import sizing, trailing
from viewtrends.operators.ranking import rank_all

D = dt.date
ROWS = [
    ("Alpha", D(2011, 2, 2), 200000),
    ("Alpha", D(2011, 2, 1), 20),
    ("Alpha", D(2011, 1, 3), 200),
    ("Alpha", D(2011, 1, 2), 2000),
    ("Alpha", D(2011, 1, 1), 20000),
    ("Beta", D(2011, 1, 25), 500),
    ("Edge", D(2011, 1, 2), 500),
    ("USA", D(2011, 2, 1), 9000),
    ("Nulls", D(2011, 2, 1), None),
]


def _daily(spark, rows=ROWS):
    df = spark.createDataFrame(rows, "name string, date_time date, n_view bigint")
    for h in range(24):
        df = df.withColumn(f"h{h:02d}", F.lit(0).cast("bigint"))
    return df


def test_window_boundaries(spark):
    got = trailing.trailing_trends(_daily(spark), "2011-02-01").orderBy(F.desc("n_view"), "name").collect()
    assert [(r["name"], r["n_view"]) for r in got] == [("Alpha", 2220), ("Beta", 500), ("Edge", 500), ("Nulls", 0)]
    alpha, beta, edge = got[0], got[1], got[2]
    assert alpha["d00"] == 20 and alpha["d29"] == 200 and sum(alpha[f"d{i:02d}"] for i in range(30)) == 220
    assert beta["d07"] == 500
    assert all(edge[f"d{i:02d}"] == 0 for i in range(30))


def test_true_30_days(spark):
    got = trailing.trailing_trends(_daily(spark), "2011-02-01", lookback_days=29).orderBy(F.desc("n_view"), "name").collect()
    assert [(r["name"], r["n_view"]) for r in got][:2] == [("Beta", 500), ("Alpha", 220)]
    for r in got:
        assert sum(r[f"d{i:02d}"] for i in range(30)) == r["n_view"]


def test_range_equals_each_anchor_alone(spark):
    rnd = random.Random(7)
    names = [f"Page_{i}" for i in range(40)]
    rows = [(n, D(2011, 1, 1) + dt.timedelta(days=rnd.randrange(60)), rnd.randrange(1, 1000)) for n in names for _ in range(8)]
    rows = list({(r[0], r[1]): r for r in rows}.values())
    daily = _daily(spark, rows)
    together = trailing.trailing_trends(daily, "2011-01-20", "2011-02-05", k=5)
    alone = None
    for i in range(17):
        one = trailing.trailing_trends(daily, D(2011, 1, 20) + dt.timedelta(days=i), k=5)
        alone = one if alone is None else alone.unionByName(one)
    assert sorted(map(tuple, together.collect())) == sorted(map(tuple, alone.collect()))


def test_rank_all_matches_window_rank(spark):
    rnd = random.Random(3)
    rows = [(g, f"n{i}", rnd.randrange(50)) for g in range(5) for i in range(rnd.randrange(1, 400))]
    # One group holds far more rows than the others.
    rows += [(9, f"hot{i}", rnd.randrange(1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, name string, v int")
    ranked = rank_all(df, ["g"], [F.desc("v"), F.asc("name")], group_bound=6, num_partitions=7)
    expected = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v"), F.asc("name"))))
    assert sorted(map(tuple, ranked.select("g", "name", "v", "rank").collect())) == sorted(
        map(tuple, expected.select("g", "name", "v", "rank").collect())
    )


def _rows_generated(df):
    """Rows that the plan of ``df`` makes by copying others, counted while it runs."""

    def steps(node):
        yield node
        for i in range(node.children().size()):
            yield from steps(node.children().apply(i))

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return sum(node.metrics().apply("numOutputRows").value() for node in steps(plan) if node.nodeName() == "Generate")


def test_rows_of_titles_below_the_top_are_not_copied_to_every_anchor(spark):
    first = dt.date(2011, 1, 1)
    rows = [(first + dt.timedelta(days=i), f"Leader {j}", 1000 + j) for i in range(60) for j in range(2)]
    rows += [(first + dt.timedelta(days=i % 60), f"Other {i}", 1) for i in range(2000)]
    daily = spark.createDataFrame(rows, "date_time date, name string, n_view long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        top = trailing.trailing_trends(daily, "2011-01-31", "2011-03-01", k=2)
        assert _rows_generated(top) < 5000  # 2,000 titles would give 30,000 and more
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_window_totals_take_two_rows_per_day_however_long_the_window(spark):
    first = dt.date(2011, 1, 1)
    rows = [(first + dt.timedelta(days=(7 * i) % 50), f"Title {i % 9}", i) for i in range(60)]
    rows.append(rows[0])  # a repeated row counts twice
    daily = spark.createDataFrame(rows, "date_time date, name string, n_view long")
    start, anchors = dt.date(2011, 1, 20), 45
    want = {}
    for day, name, n in rows:
        for anchor in (start + dt.timedelta(days=i) for i in range(anchors)):
            if 0 <= (anchor - day).days <= 30:
                total, days = want.get((anchor, name), (0, 0))
                want[anchor, name] = total + n, days + 1
    args = daily, start, start + dt.timedelta(days=anchors - 1)
    assert {(r["date_time"], r["name"]): (r["n_view"], r["days"]) for r in trailing.anchor_totals(*args).collect()} == want
    assert trailing.anchor_totals(*args).count() == len(want)
    assert trailing.window_spans(*args).count() <= 2 * len(rows)


def test_more_rows_are_shared_among_more_tasks(spark, monkeypatch):
    first = dt.date(2011, 1, 1)
    daily = spark.createDataFrame([(first + dt.timedelta(days=i % 30), f"Title {i}", i) for i in range(1000)], "date_time date, name string, n_view long")
    few = trailing.trailing_trends(daily, "2011-01-20", "2011-01-30", k=5).collect()
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    assert trailing.window_rows(daily, "2011-01-20", "2011-01-30").rdd.getNumPartitions() == 20
    assert sorted(trailing.trailing_trends(daily, "2011-01-20", "2011-01-30", k=5).collect()) == sorted(few)
