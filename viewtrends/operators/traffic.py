"""Audits of the dump traffic: totals by hour, day and project, the count
distribution, threshold losses, per-hour leaders, hour collisions, coverage
of hours and first and last sightings of titles.

All take typed observations (see :mod:`viewtrends.operators.deliveries`)
unless noted, and aggregate with partial (map-side) aggregation, so a hot
title, project or file is combined inside each task before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrends.functions.dumps import TOTALS_PREFIX, VIEW_THRESHOLD, file_stamp
from viewtrends.functions.titles import title_label
from viewtrends.operators.deliveries import counted_dump_lines, kept_observations, latest_delivery_times, observations, parse_lines
from viewtrends.operators.ranking import top_k
from viewtrends.operators.reports import REPORT_CANDIDATES, REPORT_PAGES
from viewtrends.operators.rolling import rolling_top
from viewtrends.operators.sizing import broadcast_if_small, materialize


def _kept(n_view_col: str = "n_view", threshold: int = VIEW_THRESHOLD):
    return F.col(n_view_col) > threshold


def project_daily_totals(obs: DataFrame) -> DataFrame:
    """Per day and project code: good lines (repeats included) and their
    views, before any threshold."""
    return obs.groupBy(F.to_date("ts").alias("date_time"), "project").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("n_view").cast("bigint").alias("views")
    )


def hourly_traffic(obs: DataFrame, threshold: int = VIEW_THRESHOLD) -> DataFrame:
    """Per dump stamp: good lines, their views, and the views of kept lines."""
    return obs.groupBy(F.col("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("n_view").cast("bigint").alias("views"),
        F.coalesce(F.sum(F.when(_kept(threshold=threshold), F.col("n_view"))), F.lit(0)).cast("bigint").alias("kept_views"),
    )


def count_bucket(n_view) -> F.Column:
    """floor(log2(count)) for counts of 1 and more, exactly (from the
    binary length), and -1 for counts of 0 and below."""
    n = F.col(n_view) if isinstance(n_view, str) else n_view
    return F.when(n >= 1, F.length(F.bin(n)) - 1).otherwise(F.lit(-1)).cast("int")


def view_count_histogram(obs: DataFrame) -> DataFrame:
    """Good lines and views per power-of-two bucket of the line count."""
    return obs.groupBy(count_bucket("n_view").alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("n_view").cast("bigint").alias("views")
    )


def threshold_loss(obs: DataFrame, threshold: int = VIEW_THRESHOLD) -> DataFrame:
    """Per day: good lines and views, those the threshold keeps, and lines
    exactly at the threshold."""
    kept = _kept(threshold=threshold)
    return obs.groupBy(F.to_date("ts").alias("date_time")).agg(
        F.count(F.lit(1)).alias("good_lines"),
        F.sum("n_view").cast("bigint").alias("good_views"),
        F.count_if(kept).alias("kept_lines"),
        F.coalesce(F.sum(F.when(kept, F.col("n_view"))), F.lit(0)).cast("bigint").alias("kept_views"),
        F.count_if(F.col("n_view") == threshold).alias("at_threshold_lines"),
    )


def hourly_name_totals(kept: DataFrame) -> DataFrame:
    """Kept views per dump stamp and title, summed over projects."""
    return kept.groupBy(F.col("ts").alias("hour_start"), "name").agg(F.sum("n_view").cast("bigint").alias("n_view"))


def hourly_top_pages(kept: DataFrame, k: int = 10) -> DataFrame:
    """The k titles with most kept views in every dump hour, ties by name."""
    ranked = top_k(hourly_name_totals(kept), ["hour_start"], [F.desc("n_view"), F.asc("name")], k)
    return ranked.select("hour_start", F.col("rank").cast("int"), "name", "n_view")


def last_project_count() -> F.Column:
    """Aggregate: the count of the line whose project is greatest in byte
    order, ties by the greater count -- the cell a loader that keeps one
    project per hour would have written."""
    return F.max(F.struct("project", "n_view"))["n_view"]


def hour_collisions(kept: DataFrame) -> DataFrame:
    """Title-hours with two or more kept lines, with the summed count and
    the count of the last project."""
    return (
        kept.groupBy(F.col("ts").alias("hour_start"), "name")
        .agg(
            F.count(F.lit(1)).cast("int").alias("lines"),
            F.sum("n_view").cast("bigint").alias("summed"),
            last_project_count().alias("last"),
        )
        .where(F.col("lines") >= 2)
    )


def page_first_last_seen(kept: DataFrame) -> DataFrame:
    """Per title: first and last stamp with a kept line, distinct stamps and
    kept views.  Two steps (title-hour, then title) keep every aggregate
    partial."""
    per_hour = kept.groupBy("name", "ts").agg(F.sum("n_view").alias("n_view"))
    return per_hour.groupBy("name").agg(
        F.min("ts").alias("first_hour"),
        F.max("ts").alias("last_hour"),
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.sum("n_view").cast("bigint").alias("n_view"),
    )


# Base-2 logarithm of the sketch's registers.  Days with few titles are listed
# in the sketch and counted exactly; large days are within about 0.7% per
# standard deviation.
DISTINCT_TITLES_LOG2 = 14


def approx_daily_distinct_titles(kept: DataFrame, log2_registers: int = DISTINCT_TITLES_LOG2) -> DataFrame:
    """Per day, a sketched estimate of the titles with a kept line:
    one pass, partial sketches merged per day, no title list kept."""
    return kept.groupBy(F.to_date("ts").alias("date_time")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", log2_registers)).cast("double").alias("distinct_titles")
    )


def _ntz(value) -> F.Column:
    text = value.strftime("%Y-%m-%d %H:%M:%S") if isinstance(value, (dt.datetime, dt.date)) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def missing_hour_files(spark: SparkSession, lines: DataFrame, first_hour, last_hour) -> DataFrame:
    """Hours from ``first_hour`` to ``last_hour`` (both included) with no
    dump file.  Only file names are read, and each distinct name is parsed
    once; the hour spine grows with the span, not with the data."""
    spine = spark.range(1).select(
        F.explode(
            F.sequence(
                _ntz(first_hour),
                _ntz(last_hour),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour_start")
    )
    present = (
        lines.select("file_name")
        .distinct()
        .select(F.date_trunc("hour", file_stamp("file_name")).cast("timestamp_ntz").alias("hour_start"))
        .where(F.col("hour_start").isNotNull())
        .distinct()
    )
    return spine.join(present, "hour_start", "left_anti")


def page_project_shares(kept: DataFrame) -> DataFrame:
    """Per day, title and project: the project's kept views and its share
    of the title's views that day, with the project's rank among the
    title's projects (by views, then project code).

    Views are summed per (day, title, project) with partial aggregation;
    the share and rank are windows over one title-day, whose size is
    bounded by the number of projects.
    """
    from pyspark.sql import Window

    per_project = kept.groupBy(F.to_date("ts").alias("date_time"), "name", "project").agg(
        F.sum("n_view").cast("bigint").alias("n_view")
    )
    page = Window.partitionBy("date_time", "name")
    ordered = page.orderBy(F.desc("n_view"), F.asc("project"))
    total = F.sum("n_view").over(page)
    return per_project.select(
        "date_time",
        "name",
        "project",
        "n_view",
        F.when(total != 0, F.col("n_view") / total).cast("double").alias("share"),
        F.row_number().over(ordered).cast("int").alias("project_rank"),
    )


def project_top_pages(kept: DataFrame, k: int = 10) -> DataFrame:
    """Per day and project, the ``k`` titles with most kept views (ties by
    name): the chart of one language edition, where the daily table merges
    all projects into one page.

    Views are summed per (day, project, title) with partial aggregation, so
    a project holding a large share of the lines is combined inside each
    task; the ranking then keeps at most ``k`` rows per (day, project) in
    each task before its shuffle, so no project's rows meet in one task.
    """
    per_page = kept.groupBy(F.to_date("ts").alias("date_time"), "project", "name").agg(
        F.sum("n_view").cast("bigint").alias("n_view")
    )
    ranked = top_k(per_page, ["date_time", "project"], [F.desc("n_view"), F.asc("name")], k)
    return ranked.select("date_time", "project", F.col("rank").cast("int").alias("rank"), "name", "n_view")


def project_hour_profile(kept: DataFrame) -> DataFrame:
    """Per project and hour of day, the kept views summed over every day,
    their share of the project's kept views and the hour's rank within the
    project (by views, then hour): when each language edition is read.

    One aggregation with partial aggregation inside each task, so a project
    holding a large share of the lines is combined before the shuffle; the
    result has at most 24 rows per project, and the share and rank windows
    work on those.
    """
    from pyspark.sql import Window

    per_hour = kept.groupBy("project", F.hour("ts").alias("hour")).agg(F.sum("n_view").cast("bigint").alias("n_view"))
    project = Window.partitionBy("project")
    total = F.sum("n_view").over(project)
    return per_hour.select(
        "project",
        F.col("hour").cast("int").alias("hour"),
        "n_view",
        F.when(total != 0, F.col("n_view") / total).cast("double").alias("share"),
        F.row_number().over(project.orderBy(F.desc("n_view"), F.asc("hour"))).cast("int").alias("hour_rank"),
    )


# Smallest hourly views that can rank as a spike, and the hours before an
# hour that its spike is measured against.
HOURLY_SPIKE_MIN_VIEWS = 1_000
HOURLY_SPIKE_PRIOR_HOURS = 24


def hourly_view_spikes(
    kept: DataFrame, k: int = 10, min_views: int = HOURLY_SPIKE_MIN_VIEWS, prior_hours: int = HOURLY_SPIKE_PRIOR_HOURS
) -> DataFrame:
    """Per hour of the dump files, the ``k`` article titles whose kept views
    jump most against their own previous ``prior_hours`` hours:
    ``spike = n_view / (prior_avg + 1)``, where ``prior_avg`` averages the
    title's views over those hours (hours without views count 0).  Only
    hours with at least ``min_views`` views rank; ties by name.

    Views are summed per (hour, title) with partial aggregation; the look-back
    is a range window per title over hour numbers, whose group is bounded by
    the hours of the collection span; the top ``k`` per hour keeps at most
    ``k`` rows per hour in each task before its shuffle.
    """
    from pyspark.sql import Window

    from viewtrends.functions.titles import is_article

    totals = hourly_name_totals(kept.where(is_article("name")))
    hour_no = F.datediff(F.to_date("hour_start"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("hour_start")
    prior = Window.partitionBy("name").orderBy("_hour").rangeBetween(-prior_hours, -1)
    scored = (
        totals.withColumn("_hour", hour_no)
        .select(
            "hour_start",
            "name",
            "n_view",
            (F.coalesce(F.sum("n_view").over(prior), F.lit(0)) / F.lit(float(prior_hours))).alias("prior_avg"),
        )
        .withColumn("spike", F.col("n_view") / (F.col("prior_avg") + F.lit(1.0)))
    )
    ranked = top_k(scored.where(F.col("n_view") >= min_views), ["hour_start"], [F.desc("spike"), F.asc("name")], k)
    return ranked.select("hour_start", F.col("rank").cast("int").alias("rank"), "name", "n_view", "prior_avg", "spike")


def last_24_hours_report(lines: DataFrame, k: int = REPORT_PAGES, candidates: int = REPORT_CANDIDATES) -> DataFrame:
    """For every hour with a dump file, the ``k`` clean pages with most kept
    views in the 24 hours that end with it.  As in the other reports, the
    ``candidates`` largest titles are cut first, then labelled and cleaned.

    Lines are summed per title and hour once; of these sums, only those of
    titles that can reach an hour's top are spread over the hours they count
    for (:mod:`viewtrends.operators.rolling`).
    """
    epoch, hours = F.lit("1970-01-01").cast("date"), 24
    slot = F.datediff(F.to_date("ts"), epoch) * hours + F.hour("ts")
    files = latest_delivery_times(lines).select(file_stamp("file_name").alias("ts")).where(F.col("ts").isNotNull())
    kept = kept_observations(observations(lines))
    rows = materialize(kept.groupBy(slot.alias("slot"), "name").agg(F.sum("n_view").cast("bigint").alias("n")))
    top = rolling_top(rows, files.select(slot.alias("slot")).distinct(), hours, candidates)
    labelled = top.withColumn("label", title_label("name")).where(F.col("label").isNotNull()).withColumnRenamed("rank", "candidate")
    day = F.date_add(epoch, F.floor(F.col("slot") / hours).cast("int")).cast("timestamp_ntz")
    return top_k(labelled, ["slot"], [F.asc("candidate")], k).select(
        (day + F.make_dt_interval(hours=F.pmod("slot", F.lit(hours)).cast("int"))).cast("timestamp_ntz").alias("hour_start"),
        F.col("rank").cast("int").alias("rank"), "name", "label", "n_view",
    )


def project_total_check(lines: DataFrame) -> DataFrame:
    """Each hour's published views of a project beside the views that the
    hour's page lines add up to.

    Totals come from the latest deliveries of ``projectcounts`` files; a
    repeated line counts once.  ``has_dump`` tells whether the hour has a page
    file at all; ``lost_views`` is what the page lines lack, or less than 0.
    """
    totals_files = lines.where(F.col("file_name").startswith(TOTALS_PREFIX))
    totals = parse_lines(counted_dump_lines(totals_files, TOTALS_PREFIX))
    hour = F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start")
    published = totals.groupBy(hour, "project").agg(F.max("n_view").alias("published_views"))
    counted = observations(lines).groupBy(hour, "project").agg(F.sum("n_view").cast("bigint").alias("counted_views"))
    files = latest_delivery_times(lines).select(file_stamp("file_name").alias("ts")).where(F.col("ts").isNotNull())
    dumps = broadcast_if_small(files.select(hour).distinct().withColumn("has_dump", F.lit(True)))
    checked = published.join(counted, ["hour_start", "project"], "left").join(dumps, "hour_start", "left")
    views = F.coalesce(F.col("counted_views"), F.lit(0))
    return checked.select(
        "hour_start", "project", "published_views", views.alias("counted_views"),
        F.coalesce("has_dump", F.lit(False)).alias("has_dump"), (F.col("published_views") - views).alias("lost_views"),
    )
