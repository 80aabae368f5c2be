"""Bucket names, report labels, CSV fields and date helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A pie slice is labelled when its angle exceeds this many radians.
MIN_LABELLED_ANGLE = 0.2
MIN_LABELLED_SHARE = MIN_LABELLED_ANGLE / (2 * math.pi)

# CSV dialect of the report snapshots: quote only fields that need it and
# double the quotes inside; lines end with CRLF.
CSV_OPTIONS = {"quote": '"', "escape": '"'}
CSV_LINE_END = "\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_label(prefix: str, index) -> Column:
    """Bucket number to a column name such as ``h05`` or ``d05``."""
    return F.format_string(f"{prefix}%02d", _col(index))


def bucket_index(label) -> Column:
    """Column name such as ``h05`` back to 5."""
    return F.substring(_col(label), 2, 2).cast("int")


def thousands(measure) -> Column:
    """An integer with a comma between groups of three digits: ``-1,234``."""
    return F.format_number(_col(measure).cast("bigint"), 0)


def format_measure(category, measure, suffix: str = "") -> Column:
    """Hover label ``Title: 1,234`` or, with suffix ``h``, ``5h: 1,234``."""
    return F.concat(_col(category), F.lit(f"{suffix}: "), thousands(measure))


def csv_field(text) -> Column:
    """A value as a CSV field: quoted, with quotes doubled, when it holds a
    comma, a quote, CR or LF; written bare otherwise, null as nothing."""
    t = F.coalesce(_col(text).cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(t, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(t.rlike('[,"\r\n]'), quoted).otherwise(t)


def integer_measure(text) -> Column:
    """A report measure read as BIGINT; a float form such as ``12.0`` reads
    as 12."""
    t = F.trim(_col(text))
    return F.coalesce(t.try_cast("bigint"), F.floor(t.try_cast("decimal(38,6)")).cast("bigint"))


def day_lag(anchor, day) -> Column:
    """Whole days from a day to the anchor (0 on the anchor day)."""
    return F.datediff(_col(anchor), _col(day))


def date_spine_column(start, end) -> Column:
    """An array of every day from start to end, both included; empty when
    end is before start."""
    s, e = _col(start), _col(end)
    return F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))


def date_spine(spark, start: str, end: str):
    """One row per day from ``start`` to ``end`` (ISO dates), both included;
    no row when ``end`` is before ``start``.  The spine grows with the span
    only."""
    return spark.range(1).select(
        F.explode(date_spine_column(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date_time")
    )
