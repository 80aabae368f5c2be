"""Physical plans: no Python in the hot path, filters reach the scan, and
the daily build shuffles once."""

from viewtrends.operators import daily, deliveries, trailing
from viewtrends.plans import queries
from viewtrends.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, small_tables):
    for name in queries.reference_sql_names():
        if name in {"ingest_daily_trends", "repair_daily_cells", "build_trailing_trends", "backfill_trailing_trends",
                    "dedupe_trailing_table", "export_report_csv"}:
            continue
        plan = _plan(getattr(queries, name)(spark, small_tables))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_daily_sum_build_shuffles_once(spark, small_tables):
    lines = tables.hourly_lines(spark, small_tables)
    built = daily.hourly_pivot(deliveries.kept_observations(deliveries.observations(lines)), "sum")
    plan = _plan(built)
    shuffles = plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")
    assert shuffles == 1, plan


def test_trailing_filters_reach_the_scan(spark, small_tables):
    built = trailing.trailing_trends(tables.daily_trends(spark, small_tables), "2011-02-15")
    plan = _plan(built)
    assert "PushedFilters: [IsNotNull(date_time), IsNotNull(name), GreaterThanOrEqual(date_time,2011-01-16)" in plan
    assert "ReadSchema: struct<date_time:date,n_view:bigint,name:string>" in plan


def test_top_k_limits_before_the_shuffle(spark, small_tables):
    from viewtrends.operators import reports

    for df in (
        reports.totals_report(tables.daily_trends(spark, small_tables)),
        trailing.trailing_trends(tables.daily_trends(spark, small_tables), "2011-01-14", "2011-01-31"),
    ):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan, plan


def test_trailing_build_shares_its_title_shuffle(spark, small_tables):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        built = trailing.trailing_trends(tables.daily_trends(spark, small_tables), "2011-01-14", "2011-01-31")
        plan = _plan(built)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert "ReusedExchange" in plan
    assert "BroadcastHashJoin" in plan
    title_shuffles = [line for line in plan.splitlines() if line.lstrip(" :+-*()0123456789").startswith("Exchange hashpartitioning(name")]
    assert len(title_shuffles) == 1, plan
