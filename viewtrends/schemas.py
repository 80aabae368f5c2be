"""Declared schemas of every dataset the jobs read or write."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

HOURS = 24
LAGS = 30

HOUR_COLUMNS = [f"h{h:02d}" for h in range(HOURS)]
LAG_COLUMNS = [f"d{d:02d}" for d in range(LAGS)]

# Lines of the delivered files, one row per text line of one delivery.
HOURLY_LINES = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("file_modification_time", TimestampType(), False),
        StructField("line", StringType(), False),
    ]
)

# One typed row per good dump line.
OBSERVATIONS = StructType(
    [
        StructField("file_name", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("project", StringType()),
        StructField("name", StringType()),
        StructField("n_view", LongType()),
        StructField("bytes", LongType()),
    ]
)

DAILY = StructType(
    [
        StructField("date_time", DateType(), False),
        StructField("n_view", LongType()),
        StructField("name", StringType(), False),
    ]
    + [StructField(c, LongType()) for c in HOUR_COLUMNS]
)

TRAILING = StructType(
    [
        StructField("date_time", DateType(), False),
        StructField("n_view", LongType()),
        StructField("name", StringType(), False),
    ]
    + [StructField(c, LongType()) for c in LAG_COLUMNS]
)

REPORT_LINES = StructType(
    [
        StructField("path", StringType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("line", StringType(), False),
    ]
)

TOTALS_REPORT = StructType(
    [
        StructField("date_time", DateType()),
        StructField("rank", IntegerType()),
        StructField("is_total", BooleanType()),
        StructField("category", StringType()),
        StructField("measure", LongType()),
    ]
)

SERIES_REPORT = StructType(
    [
        StructField("date_time", DateType()),
        StructField("rank", IntegerType()),
        StructField("is_total", BooleanType()),
        StructField("category", IntegerType()),
        StructField("group", StringType()),
        StructField("measure", LongType()),
    ]
)

DAILY_COLUMNS = [f.name for f in DAILY.fields]
TRAILING_COLUMNS = [f.name for f in TRAILING.fields]

# Report modes: the daily table gives hourly buckets, the trailing table daily lags.
MODE_DAILY = "24hours"
MODE_TRAILING = "30days"
MODE_BUCKETS = {MODE_DAILY: HOURS, MODE_TRAILING: LAGS}
