"""Delivered files and their lines: latest deliveries, typed observations,
bad lines and per-delivery audits.

Input is the line table ``file_name, file_modification_time, line``, one row
per text line of one delivery of a file.  A later delivery of a name
replaces the earlier ones, as a file written again to the same path does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrends.functions.dumps import (
    DUMP_PREFIX,
    PLAIN_LINE_PATTERN,
    VIEW_THRESHOLD,
    bad_line_reason,
    file_stamp,
    integer_field,
    line_fields,
)
from viewtrends.operators.sizing import broadcast_if_small

DELIVERY_KEY = ["file_name", "file_modification_time"]


def latest_delivery_times(lines: DataFrame) -> DataFrame:
    """One row per file name with the modification time of its latest
    delivery (partial aggregation: a small table of files)."""
    return lines.groupBy("file_name").agg(F.max("file_modification_time").alias("file_modification_time"))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Keep the rows of the latest delivery of every file name, repeated
    rows included.

    The latest modification time per name is a small table (one row per file
    name); the lines are semi-joined against it without being shuffled.
    """
    return lines.join(broadcast_if_small(latest_delivery_times(lines)), DELIVERY_KEY, "left_semi")


def dump_lines(lines: DataFrame) -> DataFrame:
    """Lines of dump files only, each with its hour stamp ``ts`` (parsed
    per line; prefer :func:`counted_dump_lines`, which parses each file name
    once)."""
    return lines.withColumn("ts", file_stamp("file_name")).where(F.col("ts").isNotNull())


def counted_dump_lines(lines: DataFrame, prefix: str = DUMP_PREFIX, latest: DataFrame | None = None) -> DataFrame:
    """Lines of the latest delivery of every dump file (or other stamped file
    whose name begins with ``prefix``), with ``ts``.

    File names are checked and their stamps parsed once per file, on the
    small table of latest deliveries, which then joins the lines as a
    broadcast: the lines are neither shuffled nor parsed for their file.
    ``latest`` may pass the :func:`latest_delivery_times` of ``lines`` when the
    caller already wrote them out.
    """
    latest = latest_delivery_times(lines) if latest is None else latest
    files = latest.withColumn("ts", file_stamp("file_name", prefix)).where(F.col("ts").isNotNull())
    return lines.join(broadcast_if_small(files), DELIVERY_KEY, "inner")


def parse_lines(dumps: DataFrame, on_error: str = "drop", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed observations from dump lines that carry ``ts``.

    ``on_error='drop'`` leaves bad lines out (list them with
    :func:`bad_lines`); ``'fail'`` stops the job at the first bad line.
    Titles are kept byte for byte; fields after the fourth are ignored.
    Columns named in ``keep`` are carried along.

    The line is split once; the typed fields are read from that array, and
    the good-line test is folded into ``n_view``.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    carried = ["file_name", "ts", *keep]
    split = dumps.select(*carried, "line", line_fields("line").alias("_f"))
    count = F.when(F.size("_f") >= 3, integer_field(F.get(F.col("_f"), 2)))
    if on_error == "fail":
        count = F.coalesce(
            count,
            F.raise_error(F.concat(F.lit("bad dump line in "), F.col("file_name"), F.lit(": "), F.col("line"))).cast("bigint"),
        )
    fields = F.struct(
        F.get(F.col("_f"), 0).alias("project"),
        F.get(F.col("_f"), 1).alias("name"),
        count.alias("n_view"),
        integer_field(F.get(F.col("_f"), 3)).alias("bytes"),
    )
    # The fields come out of a one-element generator: later filters on
    # them stay above it instead of re-splitting the line below it.
    typed = split.select(*carried, F.inline(F.array(fields)))
    return typed.select("file_name", "ts", "project", "name", "n_view", "bytes", *keep).where(F.col("n_view").isNotNull())


def observations(lines: DataFrame) -> DataFrame:
    """Every good line of the counted dump deliveries as a typed row."""
    return parse_lines(counted_dump_lines(lines))


def kept_observations(obs: DataFrame, threshold: int = VIEW_THRESHOLD) -> DataFrame:
    """Observations whose count is strictly above the threshold, line by
    line, before any summing."""
    return obs.where(F.col("n_view") > threshold)


def with_day_and_hour(obs: DataFrame) -> DataFrame:
    return obs.withColumn("date_time", F.to_date("ts")).withColumn("hour", F.hour("ts"))


def kept_or_unclear_lines(dumps: DataFrame, threshold: int = VIEW_THRESHOLD) -> DataFrame:
    """Dump lines without the good ones whose count is not above the threshold,
    which are most lines of a dump.  What is left gives the same kept
    observations and the same bad lines."""
    count = F.regexp_extract("line", PLAIN_LINE_PATTERN, 1).try_cast("bigint")
    return dumps.where(F.coalesce(count > threshold, F.lit(True)))


def bad_line_rows(dumps: DataFrame) -> DataFrame:
    """The bad lines among already selected dump lines, with the reason.  Only
    lines that are not good at a glance are split to find it."""
    unclear = dumps.where(~F.coalesce(F.col("line").rlike(PLAIN_LINE_PATTERN), F.lit(False)))
    return unclear.select("file_name", "line", bad_line_reason("line").alias("reason")).where(F.col("reason").isNotNull())


def bad_lines(lines: DataFrame) -> DataFrame:
    """Bad lines of counted dump deliveries, as often as they occur, with
    the reason: ``too_few_fields`` or ``bad_count``."""
    return bad_line_rows(counted_dump_lines(lines))


def file_inventory(lines: DataFrame, threshold: int = VIEW_THRESHOLD) -> DataFrame:
    """One row per delivery: its stamp, lateness, whether it is a dump and
    the latest of its name, and its good, bad and kept line counts.

    Lines are aggregated per delivery first (partial aggregation, so a huge
    file costs no more than many small ones); the rest works on that small
    table.
    """
    # One count per line (null for a bad line), computed once before the
    # aggregation reads it three times.
    split = lines.select(*DELIVERY_KEY, line_fields("line").alias("_f"))
    counted = split.select(
        *DELIVERY_KEY, F.when(F.size("_f") >= 3, integer_field(F.get(F.col("_f"), 2))).alias("_count")
    )
    count = F.col("_count")
    good = count.isNotNull()
    kept = count > threshold
    per_delivery = counted.groupBy(*DELIVERY_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(good).alias("good_lines"),
        F.count_if(kept).alias("kept_lines"),
        F.coalesce(F.sum(F.when(kept, count)), F.lit(0)).cast("bigint").alias("kept_views"),
    )
    stamp = file_stamp("file_name")
    stamp_utc = F.make_timestamp(
        F.year("stamp"), F.month("stamp"), F.dayofmonth("stamp"),
        F.hour("stamp"), F.minute("stamp"), F.second("stamp"), F.lit("UTC"),
    )
    late_micros = F.unix_micros("file_modification_time") - F.unix_micros(stamp_utc) - F.lit(3_600_000_000)
    newest = F.max("file_modification_time").over(Window.partitionBy("file_name"))
    return per_delivery.select(
        "file_name",
        "file_modification_time",
        stamp.isNotNull().alias("is_dump"),
        stamp.alias("stamp"),
        (F.col("file_modification_time") == newest).alias("is_latest"),
        "lines",
        "good_lines",
        (F.col("lines") - F.col("good_lines")).alias("bad_lines"),
        "kept_lines",
        "kept_views",
    ).withColumn(
        "late_minutes",
        F.when(F.col("stamp").isNotNull(), F.floor(late_micros / F.lit(60_000_000)).cast("bigint")),
    )
