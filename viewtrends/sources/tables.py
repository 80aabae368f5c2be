"""Read the four datasets of the page-view domain from a folder of Parquet
tables (``<folder>/<table>.parquet``) with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtrends import schemas

HOURLY_LINES = "hourly_lines"
DAILY_TRENDS = "daily_trends"
TRAILING_TRENDS = "trailing_trends"
REPORT_CSV_LINES = "report_csv_lines"

_SCHEMAS = {
    HOURLY_LINES: schemas.HOURLY_LINES,
    DAILY_TRENDS: schemas.DAILY,
    TRAILING_TRENDS: schemas.TRAILING,
    REPORT_CSV_LINES: schemas.REPORT_LINES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, columns bound by name to the declared schema."""
    schema = _SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.fieldNames())


def hourly_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HOURLY_LINES)


def daily_trends(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DAILY_TRENDS)


def trailing_trends(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRAILING_TRENDS)


def report_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REPORT_CSV_LINES)
