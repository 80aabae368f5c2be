"""The daily table: build it from observations, and check and repair the
stored one.

The daily table holds one row per calendar day and title: ``n_view`` (views
summed over projects and hours) and ``h00 .. h23``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrends.functions.titles import is_article, page_of_title
from viewtrends.operators.deliveries import with_day_and_hour
from viewtrends.operators.sizing import broadcast_if_small
from viewtrends.operators.traffic import last_project_count
from viewtrends.schemas import DAILY_COLUMNS, HOUR_COLUMNS, HOURS

# Length of the daily chart whose rank moves are followed.
DAILY_CHART_PAGES = 100


def _hour_cells(hour: Column, value: Column) -> list[Column]:
    return [
        F.coalesce(F.sum(F.when(hour == h, value)), F.lit(0)).cast("bigint").alias(HOUR_COLUMNS[h])
        for h in range(HOURS)
    ]


def hourly_pivot(kept: DataFrame, on_collision: str = "sum") -> DataFrame:
    """Daily rows from kept observations: ``n_view`` sums every kept line of
    the day; ``hNN`` is either the sum of the hour's lines (``'sum'``, so the
    hours add up to ``n_view``) or the count of the hour's line with the
    greatest project, ties by the greater count (``'last'``, the cell a
    loader that keeps one project per hour writes).  Hours with no line are 0.

    ``'sum'`` is one aggregation with conditional sums (one shuffle).
    ``'last'`` first reduces each title-hour to its sum and last count, then
    spreads the hours: the first step combines hot titles inside each task.
    """
    obs = with_day_and_hour(kept)
    if on_collision == "sum":
        daily = obs.groupBy("date_time", "name").agg(
            F.sum("n_view").cast("bigint").alias("n_view"), *_hour_cells(F.col("hour"), F.col("n_view"))
        )
    elif on_collision == "last":
        per_hour = obs.groupBy("date_time", "name", "hour").agg(
            F.sum("n_view").alias("hour_views"), last_project_count().alias("last_views")
        )
        daily = per_hour.groupBy("date_time", "name").agg(
            F.sum("hour_views").cast("bigint").alias("n_view"), *_hour_cells(F.col("hour"), F.col("last_views"))
        )
    else:
        raise ValueError(f"on_collision must be 'sum' or 'last', not {on_collision!r}")
    return daily.select(*DAILY_COLUMNS)


def daily_totals(kept: DataFrame) -> DataFrame:
    """Views per calendar day and title, summed over projects and hours."""
    return with_day_and_hour(kept).groupBy("date_time", "name").agg(F.sum("n_view").cast("bigint").alias("n_view"))


def repair_daily_cells(daily: DataFrame) -> DataFrame:
    """Hours with no recorded value become 0; everything else stays."""
    return daily.select(
        "date_time", "n_view", "name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in HOUR_COLUMNS]
    )


def has_null_cell(cols=HOUR_COLUMNS) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _cell_extreme(cols: list[str], pick) -> Column:
    """(index, value) struct of the greatest or smallest non-null cell,
    ties by the smallest index; null when every cell is null."""
    cells = F.array(*[F.struct(F.col(c).alias("v"), F.lit(i).alias("i")) for i, c in enumerate(cols)])
    present = F.filter(cells, lambda x: x["v"].isNotNull())
    if pick == "max":
        # Greatest value first, then smallest index: negate the index.
        keyed = F.transform(present, lambda x: F.struct(x["v"].alias("v"), (-x["i"]).alias("i")))
        best = F.array_max(keyed)
        return F.when(F.size(present) > 0, F.struct((-best["i"]).alias("i"), best["v"].alias("v")))
    best = F.array_min(present)
    return F.when(F.size(present) > 0, F.struct(best["i"].alias("i"), best["v"].alias("v")))


def page_peak_hour(daily: DataFrame) -> DataFrame:
    """Per stored row: the hour with the most views (ties: earliest) and
    its count; both null when every cell is null."""
    peak = _cell_extreme(HOUR_COLUMNS, "max")
    return daily.select(
        "date_time", "name", peak["i"].cast("int").alias("peak_hour"), peak["v"].cast("bigint").alias("peak_views")
    )


def hour_sum() -> Column:
    total = F.lit(0).cast("bigint")
    for c in HOUR_COLUMNS:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total


def null_cells(cols=HOUR_COLUMNS) -> Column:
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNull().cast("int")
    return total


def daily_hour_sum_gaps(daily: DataFrame) -> DataFrame:
    """Stored rows whose hour cells (nulls as 0) do not add up to n_view."""
    return (
        daily.where(F.col("n_view").isNotNull())
        .select("date_time", "name", "n_view", hour_sum().alias("hour_sum"), null_cells().cast("int").alias("null_cells"))
        .where(F.col("hour_sum") != F.col("n_view"))
        .select("date_time", "name", "n_view", "hour_sum", (F.col("n_view") - F.col("hour_sum")).alias("gap"), "null_cells")
    )


def daily_title_counts(daily: DataFrame) -> DataFrame:
    """Per stored day: rows and views, and rows and views of article titles."""
    article = is_article("name")
    return daily.groupBy("date_time").agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum("n_view").cast("bigint").alias("views"),
        F.count_if(article).alias("articles"),
        F.sum(F.when(article, F.col("n_view"))).cast("bigint").alias("article_views"),
    )


def title_case_variants(daily: DataFrame) -> DataFrame:
    """Titles that differ only in letter case, with their total views.

    Titles are first reduced to one row each (partial aggregation), then
    counted per lower-cased form with a window (a form holds only the case
    variants of one title), so the table is read once.
    """
    from pyspark.sql import Window

    names = daily.groupBy("name").agg(F.sum("n_view").cast("bigint").alias("n_view")).withColumn("folded", F.lower("name"))
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return names.withColumn("_names", variants).where(F.col("_names") >= 2).select("folded", "name", "n_view")


def approx_daily_view_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per stored day: approximate median, 90th and 99th percentile of the
    titles' daily views (values present that day; rank error about
    1/accuracy of the day's rows)."""
    q = F.percentile_approx("n_view", [0.5, 0.9, 0.99], accuracy)
    return (
        daily.where(F.col("n_view").isNotNull())
        .groupBy("date_time")
        .agg(q.alias("_q"))
        .select(
            "date_time",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


SPIKE_MIN_VIEWS = 1_000
SPIKE_PRIOR_DAYS = 7


def daily_view_spikes(
    daily: DataFrame, k: int = 10, min_views: int = SPIKE_MIN_VIEWS, prior_days: int = SPIKE_PRIOR_DAYS
) -> DataFrame:
    """Per day, the ``k`` article titles whose views jump most against their
    own previous ``prior_days`` days: ``spike = n_view / (prior_avg + 1)``,
    where ``prior_avg`` averages the title's views over those days (days
    without a row count 0).  Only rows with at least ``min_views`` views
    rank; ties by name.

    The look-back is a range window per title over day numbers; a title has
    at most one row per day, so no window group outgrows the calendar.
    """
    from pyspark.sql import Window

    from viewtrends.operators.ranking import top_k

    rows = daily.where(F.col("n_view").isNotNull() & is_article("name")).withColumn(
        "_day", F.datediff("date_time", F.lit("1970-01-01").cast("date"))
    )
    prior = Window.partitionBy("name").orderBy("_day").rangeBetween(-prior_days, -1)
    scored = rows.select(
        "date_time",
        "name",
        "n_view",
        (F.coalesce(F.sum("n_view").over(prior), F.lit(0)) / F.lit(float(prior_days))).alias("prior_avg"),
    ).withColumn("spike", F.col("n_view") / (F.col("prior_avg") + F.lit(1.0)))
    ranked = top_k(scored.where(F.col("n_view") >= min_views), ["date_time"], [F.desc("spike"), F.asc("name")], k)
    return ranked.select("date_time", F.col("rank").cast("int"), "name", "n_view", "prior_avg", "spike")


def title_first_seen(daily: DataFrame) -> DataFrame:
    """Per title, the first day it has a row in the daily table
    (``first_seen``), its views that day (``first_views``: the greatest
    stored ``n_view`` of that day, null when none is stored) and the number
    of days with a row (``days_seen``).  Titles whose first day is recent
    and whose first views are high are new pages that start trending.

    The rows are hash-partitioned by title once; the per-day step and the
    per-title step both run inside that partitioning, so the plan has one
    shuffle and two hash aggregates.  A title has at most one row per day
    after the first step, so no group outgrows the calendar.
    """
    per_day = (
        daily.where(F.col("name").isNotNull())
        .select("name", "date_time", "n_view")
        .repartition("name")
        .groupBy("name", "date_time")
        .agg(F.max("n_view").alias("n_view"))
    )
    return per_day.groupBy("name").agg(
        F.min("date_time").alias("first_seen"),
        F.min_by("n_view", "date_time").cast("bigint").alias("first_views"),
        F.count(F.lit(1)).cast("bigint").alias("days_seen"),
    )


def daily_rank_movers(daily: DataFrame, k: int = DAILY_CHART_PAGES) -> DataFrame:
    """Per stored day, the ``k`` titles with most views (ties by name) with
    their rank, their rank on the day before among that day's ``k``
    (``previous_rank``, null for a title new on the chart) and ``change``
    (``previous_rank - rank``, positive when it climbed).

    Repeated rows of a (day, title) count once, with their greatest views;
    rows without views are skipped.  That step is one aggregation combined
    inside each task; the ranking then keeps at most ``k`` rows per day in
    each task before its shuffle.  The day before is a one-day range window
    per title over the ranked list itself (at most ``k`` rows per day, one
    per title and day), so the table is scanned and shuffled once.
    """
    from pyspark.sql import Window

    from viewtrends.operators.ranking import top_k

    per_key = (
        daily.where(F.col("name").isNotNull() & F.col("n_view").isNotNull())
        .groupBy("date_time", "name")
        .agg(F.max("n_view").alias("n_view"))
    )
    ranked = top_k(per_key, ["date_time"], [F.desc("n_view"), F.asc("name")], k).withColumn(
        "_day", F.datediff("date_time", F.lit("1970-01-01").cast("date"))
    )
    day_before = Window.partitionBy("name").orderBy("_day").rangeBetween(-1, -1)
    moved = ranked.withColumn("previous_rank", F.max("rank").over(day_before))
    return moved.select(
        "date_time",
        F.col("rank").cast("int").alias("rank"),
        "name",
        F.col("n_view").cast("bigint").alias("n_view"),
        F.col("previous_rank").cast("int").alias("previous_rank"),
        (F.col("previous_rank") - F.col("rank")).cast("int").alias("change"),
    )


def collect_hourly_counts(kept: DataFrame) -> DataFrame:
    """Per day and title, its kept views by hour and project, in hour then
    project order: ``hourly`` holds (hour, project, n_view, lines), where
    repeated and same-project lines of an hour are summed and counted.

    Lines are first combined per hour and project (partial aggregation), so
    a list is bounded by 24 times the number of projects however many lines
    a popular title has.
    """
    from viewtrends.operators.deliveries import with_day_and_hour

    per_project = with_day_and_hour(kept).groupBy("date_time", "name", "hour", "project").agg(
        F.sum("n_view").cast("bigint").alias("n_view"), F.count(F.lit(1)).cast("int").alias("lines")
    )
    return per_project.groupBy("date_time", "name").agg(
        F.sort_array(F.collect_list(F.struct("hour", "project", "n_view", "lines"))).alias("hourly")
    )


def unpivot_buckets(wide: DataFrame, cells: list[str], ids: list[str]) -> DataFrame:
    """Cells such as ``h00 .. h23`` turned into (bucket, measure) rows,
    zeros included and nulls as 0."""
    points = F.array(*[F.struct(F.lit(i).alias("bucket"), F.coalesce(F.col(c), F.lit(0)).alias("measure")) for i, c in enumerate(cells)])
    return wide.select(*ids, F.inline(points)).withColumn("bucket", F.col("bucket").cast("int"))


def join_totals_hourly(totals: DataFrame, hourly: DataFrame) -> DataFrame:
    """Daily totals joined with hour cells of the same day and title (a
    full outer join keeping one copy of the keys); the step-by-step form of
    :func:`hourly_pivot`, which computes both in one aggregation."""
    return totals.join(hourly, ["date_time", "name"], "full").select(*DAILY_COLUMNS)


def title_hour_counts(kept: DataFrame) -> DataFrame:
    """Per day and title its kept views, and ``counts``: an entry (hour,
    project, n_view) for every kept line, in that order, repeated lines
    included.

    Equal lines are counted first, by all their fields, so a popular title is
    dealt over many tasks and its list is gathered from distinct entries; the
    repeats are written out only in the finished list.
    """
    lines = with_day_and_hour(kept).groupBy("date_time", "name", "hour", "project", "n_view").agg(F.count(F.lit(1)).cast("int").alias("lines"))
    entry = F.struct("hour", "project", "n_view", "lines")
    titles = lines.groupBy("date_time", "name").agg(
        F.sum(F.col("n_view") * F.col("lines")).cast("bigint").alias("n_view"), F.sort_array(F.collect_list(entry)).alias("entries")
    )
    repeated = F.transform("entries", lambda e: F.array_repeat(F.struct(e["hour"].alias("hour"), e["project"].alias("project"), e["n_view"].alias("n_view")), e["lines"]))
    return titles.select("date_time", "name", "n_view", F.flatten(repeated).alias("counts"))


def merge_title_spellings(daily: DataFrame) -> DataFrame:
    """Daily rows with percent-encoded, raw and spaced spellings of a title
    merged into one row, named for the page (:func:`page_of_title`).  Views are
    summed, nulls as 0; ``spellings`` counts the merged rows of the day."""
    sums = [F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in ("n_view", *HOUR_COLUMNS)]
    merged = daily.groupBy("date_time", page_of_title("name").alias("name")).agg(*sums, F.count(F.lit(1)).alias("spellings"))
    return merged.select(*DAILY_COLUMNS, "spellings")


def title_histories(daily: DataFrame) -> DataFrame:
    """Per title its views over all days (nulls as 0), the day with most (the
    earliest if tied) and ``history``: date and views of every stored row, in
    order of date.  A title has at most one row a day, so a history is no longer
    than the calendar."""
    views = F.coalesce(F.col("n_view"), F.lit(0))
    by_views = F.struct(views, -F.datediff("date_time", F.lit("1970-01-01").cast("date")))
    return daily.groupBy("name").agg(
        F.sum(views).cast("bigint").alias("n_view"),
        F.max_by("date_time", by_views).alias("peak_day"),
        F.sort_array(F.collect_list(F.struct("date_time", views.alias("n_view")))).alias("history"),
    )


def reconcile_daily(stored: DataFrame, built: DataFrame) -> DataFrame:
    """What differs between the stored daily table and rows built from files,
    on the days that the files reach.

    ``status`` is ``missing`` for a title that only the files give,
    ``unsupported`` for one that only the table holds, and ``changed`` where
    both have a row but not the same values; then ``changed_hours`` counts the
    hours that differ.  Null equals only null.  ``built`` is read twice.
    """
    days = broadcast_if_small(built.select("date_time").distinct())
    stored = stored.join(days, "date_time", "left_semi")
    values = F.struct("n_view", *HOUR_COLUMNS)
    sides = [rows.select("date_time", "name", values.alias(side)) for side, rows in (("stored", stored), ("built", built))]
    both = sides[0].join(sides[1], ["date_time", "name"], "full")
    changed = sum((~F.col(f"stored.{c}").eqNullSafe(F.col(f"built.{c}"))).cast("int") for c in HOUR_COLUMNS)
    status = F.when(F.col("stored").isNull(), "missing").when(F.col("built").isNull(), "unsupported").otherwise("changed")
    return both.where(~F.col("stored").eqNullSafe(F.col("built"))).select(
        "date_time", "name", status.alias("status"), F.col("stored.n_view").alias("stored_n_view"), F.col("built.n_view").alias("built_n_view"),
        F.when(F.col("stored").isNotNull() & F.col("built").isNotNull(), changed).alias("changed_hours"),
    )
