"""Expressions over delivered dump files and their lines.

A dump file is named ``pagecounts-YYYYMMDD-HHMMSS`` (optionally ``.gz``); the
stamp is the start of the hour it counts.  A dump line is
``project title count bytes`` separated by single spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DUMP_PREFIX = "pagecounts-"
TOTALS_PREFIX = "projectcounts-"  # files of the same stamps with one total per project
STAMP_PATTERN = r"[0-9]{8}-[0-9]{6}(\.gz)?\z"
# An optional sign and digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Lines that are good at a glance: their third field, the group, is a count of so few digits that it surely fits.
PLAIN_LINE_PATTERN = r"^[^ ]*+ [^ ]*+ ([+-]?[0-9]{1,18})(?: |\z)"

# Lines with a count strictly above this are kept for the trend tables.
VIEW_THRESHOLD = 10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_stamp(file_name, prefix: str = DUMP_PREFIX) -> Column:
    """The hour stamp of a dump file name as a zone-less timestamp, or null
    when the name is not a dump file or its stamp is not a real time.
    ``prefix`` tells files of another kind, stamped alike."""
    f = _col(file_name)
    shift = len(prefix)

    def part(pos: int, length: int) -> Column:
        return F.substring(f, shift + pos, length).try_cast("int")

    stamp = F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2)
    )
    return F.when(f.rlike(f"^{prefix}{STAMP_PATTERN}"), stamp)


def line_fields(line) -> Column:
    """Fields of a line split at each single space, empty fields kept."""
    return F.split(_col(line), " ", -1)


def integer_field(text) -> Column:
    """A field read as a signed 64-bit integer: an optional sign and digits
    that fit, else null."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def line_count(line) -> Column:
    """The view count of a line (field 3), null when the line is bad."""
    return integer_field(F.get(line_fields(line), 2))


def bad_line_reason(line) -> Column:
    """Why a line is bad, or null for a good line."""
    return (
        F.when(F.size(line_fields(line)) < 3, F.lit("too_few_fields"))
        .when(line_count(line).isNull(), F.lit("bad_count"))
    )
