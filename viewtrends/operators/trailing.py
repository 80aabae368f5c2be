"""The trailing table: for every anchor date, the article titles with most
views over the anchor day and the ``lookback_days`` days before it, with the
views of each of the last 30 days as ``d00 .. d29`` (``d00`` is the anchor).

With the default ``lookback_days=30`` the total covers 31 days but only 30
cells are kept, so the total can exceed the cells' sum; ``lookback_days=29``
gives a true 30-day total.

All anchors of a range come out of one plan, from rows partitioned by title.
A title has at most one row per day, so that partitioning cannot be skewed by a
hot title.  Copying each row to all anchors whose window holds it would multiply
what a task keeps, so only titles that can reach a top list are spread that way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrends.functions.formats import date_spine, day_lag
from viewtrends.functions.titles import is_article
from viewtrends.operators.ranking import rank_all, top_k
from viewtrends.operators.rolling import rolling_top
from viewtrends.operators.sizing import bounded_broadcast, broadcast_if_small, materialize, partition_by_key
from viewtrends.schemas import LAG_COLUMNS, LAGS, TRAILING_COLUMNS

LOOKBACK_DAYS = 30
TOP_PAGES = 100
TOTALS_PER_TASK = 2_000_000  # window totals that one task sorts when all are ranked
SAME_CORRELATION = 1e-9  # correlations closer than this count as equal


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.to_date(F.lit(str(value)))


def _days(start, end) -> int:
    s = dt.date.fromisoformat(str(start)[:10])
    e = dt.date.fromisoformat(str(end)[:10])
    return max((e - s).days + 1, 0)


def window_rows(daily: DataFrame, start, end, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Article rows that fall in the window of some anchor from ``start`` to
    ``end``, as (name, date_time, n) with null views as 0, partitioned by
    title.  The date bounds reach the scan as pushed (or partition) filters.
    The rows within them are counted first, to share them among enough tasks."""
    first_day = F.date_sub(_date(start), lookback_days)
    reached = daily.where(F.col("date_time").between(first_day, _date(end)))
    rows = reached.where(is_article("name")).select("name", "date_time", F.coalesce(F.col("n_view"), F.lit(0)).cast("bigint").alias("n"))
    return partition_by_key(rows, "name", reached.count())


def window_spans(daily: DataFrame, start, end, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Spans of anchors over which an article title's window holds the same
    rows: ``name``, the ``first`` and ``last`` anchor of the span, and there
    the window total (``n_view``) and the number of rows (``days``).

    A row enters the window on its own day and leaves it ``lookback_days + 1``
    days later, so it takes part as two changes, whatever the window's length.
    """
    rows = window_rows(daily, start, end, lookback_days)
    enters = F.struct(F.col("date_time").alias("day"), F.col("n").alias("n"), F.lit(1).alias("rows"))
    leaves = F.struct(F.date_add("date_time", lookback_days + 1).alias("day"), (-F.col("n")).alias("n"), F.lit(-1).alias("rows"))
    by_day = Window.partitionBy("name").orderBy("day")  # changes of the same day count together
    spans = rows.select("name", F.inline(F.array(enters, leaves))).select(
        "name",
        F.greatest("day", _date(start)).alias("first"),
        F.least(F.date_sub(F.lead("day").over(by_day), 1), _date(end)).alias("last"),
        F.sum("n").over(by_day).cast("bigint").alias("n_view"),
        F.sum("rows").over(by_day).cast("int").alias("days"),
    )
    return spans.where((F.col("days") > 0) & (F.col("first") <= F.col("last")))


def spread_to_anchors(spans: DataFrame) -> DataFrame:
    """Each span of :func:`window_spans` once per anchor (``date_time``)."""
    return spans.select(F.explode(F.sequence("first", "last")).alias("date_time"), "name", "n_view", "days")


def anchor_totals(daily: DataFrame, start, end, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per anchor and article title with a row in its window: the window
    total (``n_view``) and the number of rows (``days``)."""
    return spread_to_anchors(window_spans(daily, start, end, lookback_days))


def top_titles(rows: DataFrame, anchors: DataFrame, lookback_days: int = LOOKBACK_DAYS, k: int = TOP_PAGES) -> DataFrame:
    """Per ``date_time`` of ``anchors`` the ``k`` titles of :func:`window_rows`
    with the greatest window totals (``n_view``), then by name in byte order.

    Titles that cannot reach any anchor's top are left out before their rows
    are spread over the anchors (:mod:`viewtrends.operators.rolling`), and
    these are nearly all.
    """
    epoch = F.lit("1970-01-01").cast("date")
    slot = F.datediff("date_time", epoch).alias("slot")
    top = rolling_top(rows.select(slot, "name", "n"), anchors.select(slot), lookback_days + 1, k)
    return top.select(F.date_add(epoch, F.col("slot")).alias("date_time"), "name", "n_view")


def trailing_trends(
    daily: DataFrame,
    start,
    end=None,
    lookback_days: int = LOOKBACK_DAYS,
    k: int = TOP_PAGES,
    anchors: list | None = None,
) -> DataFrame:
    """The trailing table for every anchor from ``start`` to ``end`` (one
    anchor when ``end`` is omitted; only the dates of ``anchors`` when
    given): per anchor the top ``k`` article titles by window total, then
    name in byte order, with cells ``d00 .. d29``.

    Titles are ranked on totals alone; the day cells are then built only for
    the winners (at most ``k`` per anchor, so a bounded broadcast) from the
    same title-partitioned rows.  A title can rank with no row on the anchor.
    """
    end = start if end is None else end
    rows = window_rows(daily, start, end, lookback_days)
    n_anchors = _days(start, end) if anchors is None else len(anchors)
    if _days(start, end) == 1:  # every row counts for the one anchor, so none is copied
        totals = rows.groupBy("name").agg(F.sum("n").alias("n_view")).withColumn("date_time", _date(end))
        winners = top_k(totals, ["date_time"], [F.desc("n_view"), F.asc("name")], k)
    else:
        dates = date_spine(daily.sparkSession, str(start), str(end))
        winners = top_titles(rows, dates if anchors is None else dates.where(F.col("date_time").isin(list(anchors))), lookback_days, k)
    winners = winners.select(F.col("date_time").alias("anchor"), "name")
    winners = bounded_broadcast(winners, bound=k * n_anchors)
    lag = day_lag(F.col("anchor"), F.col("date_time"))
    joined = rows.join(winners, "name").where((lag >= 0) & (lag <= lookback_days)).withColumn("lag", lag)
    cells = [
        F.coalesce(F.sum(F.when(F.col("lag") == i, F.col("n"))), F.lit(0)).cast("bigint").alias(LAG_COLUMNS[i])
        for i in range(LAGS)
    ]
    built = joined.groupBy(F.col("anchor").alias("date_time"), "name").agg(
        F.sum("n").cast("bigint").alias("n_view"), *cells
    )
    return built.select(*TRAILING_COLUMNS)


def rolling_trailing_totals(daily: DataFrame, start, end, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Every article title's window total, row count and rank (by total,
    then name) at every anchor from ``start`` to ``end``, with no top cut.
    Ranks are computed without gathering an anchor in one task, in as many
    tasks as the number of totals asks for."""
    spans = materialize(window_spans(daily, start, end, lookback_days))
    n_totals = spans.agg(F.sum(F.datediff("last", "first") + 1)).first()[0] or 0
    tasks = max(int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_totals // TOTALS_PER_TASK))
    order = [F.desc("n_view"), F.asc("name")]
    ranked = rank_all(spread_to_anchors(spans), ["date_time"], order, group_bound=_days(start, end), num_partitions=tasks)
    return ranked.select("date_time", "name", "n_view", "days", "rank")


def approx_trailing_top_pages(daily: DataFrame, start, end, lookback_days: int = LOOKBACK_DAYS, k: int = TOP_PAGES) -> DataFrame:
    """Top ``k`` titles per anchor by window total, without day cells.  The
    totals are exact, which is within any error budget."""
    rows = window_rows(daily, start, end, lookback_days)
    top = top_titles(rows, date_spine(daily.sparkSession, str(start), str(end)), lookback_days, k)
    return top.select("date_time", "name", F.col("n_view").cast("double").alias("n_view"))


# Stored trailing table -------------------------------------------------------------


def dedupe_trailing(trailing: DataFrame) -> DataFrame:
    """One row per (date_time, name): the stored row with the greatest
    n_view, all columns unchanged (rows equal in n_view are copies).

    The pick is an aggregation (greatest struct led by n_view), so copies of
    one key are combined inside each task before the shuffle, however many
    there are.
    """
    row = F.struct("n_view", *LAG_COLUMNS)
    best = trailing.groupBy("date_time", "name").agg(F.max(row).alias("_best"))
    return best.select("date_time", "_best.n_view", "name", *[F.col(f"_best.{c}").alias(c) for c in LAG_COLUMNS])


def trailing_rank_history(trailing: DataFrame) -> DataFrame:
    """Rank of every stored top title per anchor, its rank on the previous
    day and the change (positive when it moved up); entrants have null
    previous rank.  Ranks are computed without gathering an anchor in one
    task, whatever the stored table holds per anchor."""
    rows = dedupe_trailing(trailing).select("date_time", "name", "n_view")
    ranked = rank_all(rows, ["date_time"], [F.desc("n_view"), F.asc("name")])
    # The rank on the day before, from a one-day range window per title (one
    # row per title and anchor), so the numbered rows are read once.
    day_before = Window.partitionBy("name").orderBy("_day").rangeBetween(-1, -1)
    moved = ranked.withColumn("_day", F.datediff("date_time", F.lit("1970-01-01").cast("date"))).withColumn(
        "previous_rank", F.when(F.col("name").isNotNull(), F.max("rank").over(day_before))
    )
    return moved.select(
        "date_time", "name", "n_view", "rank", F.col("previous_rank").cast("int").alias("previous_rank"),
        (F.col("previous_rank") - F.col("rank")).cast("int").alias("change"),
    )


def trailing_first_entry(trailing: DataFrame) -> DataFrame:
    """Per title of the stored trailing table, the first anchor at which it
    has a row (``first_anchor``), its rank and window views there (ranks as
    in :func:`trailing_rank_history`) and the number of anchors it appears
    at (``anchors``): when a page first trended over a month.

    Ranks come from :func:`rank_all`, which never gathers an anchor in one
    task; the per-title step is one aggregation (a title has one row per
    anchor after the dedupe).
    """
    rows = dedupe_trailing(trailing).select("date_time", "name", "n_view")
    ranked = rank_all(rows, ["date_time"], [F.desc("n_view"), F.asc("name")])
    first = F.min_by(F.struct("rank", "n_view"), "date_time")
    return (
        ranked.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("date_time").alias("first_anchor"), first.alias("_first"), F.count(F.lit(1)).alias("anchors"))
        .select(
            "name",
            "first_anchor",
            F.col("_first.rank").cast("int").alias("rank"),
            F.col("_first.n_view").cast("bigint").alias("n_view"),
            F.col("anchors").cast("bigint").alias("anchors"),
        )
    )


def trailing_shift_check(trailing: DataFrame) -> DataFrame:
    """Cells that fail to shift by one day between consecutive anchors:
    dNN at anchor A against d(NN-1) at A-1, for NN 1 to 29, null-aware."""
    rows = dedupe_trailing(trailing).withColumn("_day", F.datediff("date_time", F.lit("1970-01-01").cast("date")))
    # The row of the anchor before, from a one-day range window per title:
    # after the dedupe a title has one row per anchor, so the frame holds at
    # most one row and the table is read once.  A present row gives a
    # non-null struct even when all its cells are null.
    day_before = Window.partitionBy("name").orderBy("_day").rangeBetween(-1, -1)
    previous = F.first(F.struct(*LAG_COLUMNS)).over(day_before)
    shifted = rows.withColumn("_prev", previous).where(F.col("_prev").isNotNull() & F.col("name").isNotNull())
    pairs = F.array(
        *[
            F.struct(
                F.lit(i).alias("lag"),
                F.col(LAG_COLUMNS[i]).alias("value"),
                F.col(f"_prev.{LAG_COLUMNS[i - 1]}").alias("previous_value"),
            )
            for i in range(1, LAGS)
        ]
    )
    differing = F.filter(pairs, lambda p: ~p["value"].eqNullSafe(p["previous_value"]))
    return shifted.select("date_time", "name", F.explode(differing).alias("p")).select(
        "date_time", "name", F.col("p.lag").cast("int").alias("lag"), "p.value", "p.previous_value"
    )


def trailing_daily_agreement(trailing: DataFrame, daily: DataFrame) -> DataFrame:
    """Stored trailing rows whose anchor-day cell (null as 0) differs from
    the stored daily views of that title on the anchor (0 when absent)."""
    rows = dedupe_trailing(trailing).select("date_time", "name", F.coalesce("d00", F.lit(0)).alias("d00"))
    # Only daily rows on a trailing key are needed; the key side is small.
    days = daily.select("date_time", "name", "n_view").join(rows.select("date_time", "name"), ["date_time", "name"], "left_semi")
    days = days.groupBy("date_time", "name").agg(F.sum("n_view").alias("daily_n_view"))
    return (
        rows.join(days, ["date_time", "name"], "left")
        .withColumn("daily_n_view", F.coalesce(F.col("daily_n_view"), F.lit(0)).cast("bigint"))
        .where(F.col("d00") != F.col("daily_n_view"))
        .select("date_time", "name", "d00", "daily_n_view")
    )


def trailing_peak_day(trailing: DataFrame) -> DataFrame:
    """Per stored row: the lag of the greatest and of the smallest non-null
    cell (ties: smallest lag) with their values."""
    from viewtrends.operators.daily import _cell_extreme

    peak = _cell_extreme(LAG_COLUMNS, "max")
    low = _cell_extreme(LAG_COLUMNS, "min")
    return dedupe_trailing(trailing).select(
        "date_time",
        "name",
        peak["i"].cast("int").alias("peak_lag"),
        peak["v"].cast("bigint").alias("peak_views"),
        low["i"].cast("int").alias("low_lag"),
        low["v"].cast("bigint").alias("low_views"),
    )


def related_trending_pages(trailing: DataFrame) -> DataFrame:
    """For every page of an anchor, the page of that anchor whose day cells
    correlate best with its own (``related``; of equals the first by name) and
    the correlation.  Pages with the same views every day take no part.

    Each page's cells are brought to mean 0 and length 1, so the correlation of
    two pages is the sum of 30 products.  Only the best value of each page
    leaves a task; the pairs are computed again to name the page that has it,
    which is cheaper than passing them on.  An anchor holds the pages of one
    top list, which bounds its pairs.
    """
    cells = [F.coalesce(F.col(c), F.lit(0)).cast("double") for c in LAG_COLUMNS]
    rows = dedupe_trailing(trailing).where(F.least(*cells) < F.greatest(*cells))
    mean = sum(cells) / LAGS
    rows = rows.select("date_time", "name", *[(cell - mean).alias(c) for cell, c in zip(cells, LAG_COLUMNS)])
    length = F.sqrt(sum(F.col(c) * F.col(c) for c in LAG_COLUMNS))
    pages = materialize(rows.select("date_time", "name", *[(F.col(c) / length).alias(c) for c in LAG_COLUMNS]))
    others = pages.select("date_time", F.col("name").alias("related"), *[F.col(c).alias(f"other_{c}") for c in LAG_COLUMNS])
    product = sum(F.col(c) * F.col(f"other_{c}") for c in LAG_COLUMNS)
    pairs = pages.join(broadcast_if_small(others), "date_time").where(F.col("name") != F.col("related"))
    pairs = pairs.select("date_time", "name", "related", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), product)).alias("correlation"))
    best = pairs.groupBy("date_time", "name").agg(F.max("correlation").alias("best"))
    named = pairs.join(broadcast_if_small(best), ["date_time", "name"]).where(F.col("correlation") >= F.col("best") - SAME_CORRELATION)
    return named.groupBy("date_time", "name").agg(F.min("related").alias("related"), F.max("best").alias("correlation"))


def daily_views_from_trailing(trailing: DataFrame) -> DataFrame:
    """What a trailing table still tells of single days: ``date_time, name,
    n_view`` for every day and title with views.

    A day cell tells its day; if anchors disagree, the latest counts.  The day
    before the last cell is what the total leaves beside the 30 cells, if none
    of these is null; it counts only where no cell tells that day.
    """
    cells = [F.col(c) for c in LAG_COLUMNS]
    last = F.struct(F.lit(len(cells)).alias("lag"), (F.col("n_view") - sum(cells[1:], cells[0])).alias("views"), F.lit(False).alias("is_cell"))
    told = F.array(*[F.struct(F.lit(i).alias("lag"), c.alias("views"), F.lit(True).alias("is_cell")) for i, c in enumerate(cells)], last)
    days = dedupe_trailing(trailing).select("date_time", "name", F.inline(told)).where("views IS NOT NULL")
    best = F.max_by("views", F.struct("is_cell", "date_time")).alias("n_view")
    return days.groupBy(F.date_sub("date_time", F.col("lag")).alias("date_time"), "name").agg(best).where("n_view > 0")
