"""Estimates stay within their error budgets against exact answers."""

import pytest
from pyspark.sql import functions as F

from tests import compare
from viewtrends.plans import queries


@pytest.fixture(scope="module")
def folder(small_tables):
    return small_tables


def test_distinct_titles_within_five_percent(spark, folder):
    est = {r["date_time"]: r["distinct_titles"] for r in queries.approx_daily_distinct_titles(spark, folder).collect()}
    exact = {
        r["date_time"]: r["n"]
        for r in queries.hourly_pivot_sum(spark, folder).groupBy("date_time").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_view_quantiles_rank_error(spark, folder):
    con = compare.duck(folder)
    values = {}
    for day, v in con.sql("SELECT date_time, n_view FROM daily_trends WHERE n_view IS NOT NULL ORDER BY n_view").fetchall():
        values.setdefault(day, []).append(v)
    for r in queries.approx_daily_view_quantiles(spark, folder).collect():
        vals = values[r["date_time"]]
        n = len(vals)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, "estimate must be a value of the day"
            assert min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_trailing_estimates(spark, folder):
    exact = {(r["date_time"], r["name"]): r["n_view"] for r in queries.rolling_trailing_totals(spark, folder).collect()}
    hundredth = {}
    for (day, _), v in exact.items():
        hundredth.setdefault(day, []).append(v)
    got = queries.approx_trailing_top_pages(spark, folder).collect()
    by_day = {}
    for r in got:
        true = exact[(r["date_time"], r["name"])]
        assert abs(r["n_view"] - true) <= 0.01 * true
        by_day.setdefault(r["date_time"], set()).add(r["name"])
    for day, totals in hundredth.items():
        cut = sorted(totals, reverse=True)[min(99, len(totals) - 1)]
        must = {name for (d, name), v in exact.items() if d == day and v >= 1.01 * cut}
        assert must <= by_day[day]
        assert len(by_day[day]) == min(100, len(totals))
