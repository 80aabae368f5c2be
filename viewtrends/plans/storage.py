"""Stored tables as date-partitioned Parquet, with whole-partition writes.

Upserts and rewrites replace complete ``date_time`` partitions (dynamic
partition overwrite), so a rerun with the same input changes nothing and a
stopped job can simply be run again.  Dynamic overwrite swaps partitions
only when the write commits, so a plan may read the partitions it replaces;
rows that are used more than once are checkpointed to the shared checkpoint
folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtrends import schemas
from viewtrends.operators.sizing import materialize


def read_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table read with its declared schema (columns by name)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_daily_store(spark: SparkSession, path: str) -> DataFrame:
    return read_store(spark, path, schemas.DAILY)


def read_trailing_store(spark: SparkSession, path: str) -> DataFrame:
    return read_store(spark, path, schemas.TRAILING)


def store_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def write_partitions(df: DataFrame, path: str, columns: list[str]) -> None:
    """Replace exactly the ``date_time`` partitions that ``df`` holds rows
    for; other dates stay as they are.

    Rows are rebalanced by date: adaptive execution splits a large date
    over several writing tasks and packs small dates together, so a date
    holding a third of the rows neither lands in one task nor leaves many
    tiny files behind.
    """
    (
        df.select(*columns)
        .hint("rebalance", "date_time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date_time")
        .parquet(path)
    )


def create_store(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write a whole table as the initial content of a store (for example
    an existing table moved into the partitioned layout)."""
    write_partitions(df, path, columns)


def without_files(path: str) -> str:
    """The store beside the daily store at ``path`` that keeps what its dates
    held before files reached them."""
    return f"{path.rstrip('/')}_without_files"


def _rows_without_files(spark: SparkSession, path: str, dates: list) -> DataFrame:
    """The rows that the daily store at ``path`` held for ``dates`` before
    rows built from files first reached them.

    They are kept in a store beside it, written when a date is first touched.
    A row without a name marks each date there, so that a date that had no
    rows is known too.
    """
    beside = without_files(path)
    known = set()
    if store_exists(spark, beside):
        kept = read_daily_store(spark, beside).where(F.col("date_time").isin(dates))
        known = {r["date_time"] for r in kept.select("date_time").distinct().collect()}
    if first := [d for d in dates if d not in known]:
        rows = spark.createDataFrame([(d,) for d in first], "date_time date")
        rows = rows.select(*(F.col(c) if c == "date_time" else F.lit(None).cast(schemas.DAILY[c].dataType).alias(c) for c in schemas.DAILY_COLUMNS))
        if store_exists(spark, path):
            rows = rows.unionByName(read_daily_store(spark, path).where(F.col("date_time").isin(first)))
        write_partitions(rows, beside, schemas.DAILY_COLUMNS)
    return read_daily_store(spark, beside).where(F.col("date_time").isin(dates) & F.col("name").isNotNull())


def upsert_daily(spark: SparkSession, built: DataFrame, path: str, whole_days: list | None = None) -> DataFrame:
    """Upsert built daily rows into the daily store at ``path``.

    A built row replaces the stored row of the same (date_time, name); other
    stored rows, nulls included, stay.  ``whole_days`` lists dates for which
    ``built`` has every row that the files give: rows built earlier that are
    no longer among them go, and stored rows that those had replaced return.
    Only dates with a built row, and ``whole_days``, are read and rewritten.
    Returns the store's rows of these dates.
    """
    built = materialize(built.select(*schemas.DAILY_COLUMNS))
    # Touched dates are calendar days: a short list that prunes the stored partitions at planning time.
    with_rows = {r["date_time"] for r in built.select("date_time").distinct().collect()}
    touched = sorted(with_rows | set(whole_days or ()))
    if not touched:
        if not store_exists(spark, path):
            write_partitions(built, path, schemas.DAILY_COLUMNS)  # a store without rows
        return built
    before = _rows_without_files(spark, path, touched)
    if whole_days is not None or not store_exists(spark, path):
        stored = before
    else:
        stored = read_daily_store(spark, path).where(F.col("date_time").isin(touched))
    merged = stored.join(built.select("date_time", "name"), ["date_time", "name"], "left_anti").unionByName(built)
    # Dynamic overwrite replaces the touched partitions only when the job commits, after every task has
    # read them, so the merged rows may be written straight from a plan that reads the store.
    # A date with a built row holds rows; the merge runs a second time only to find out about other dates.
    present = with_rows if with_rows.issuperset(touched) else None
    replace_partitions(spark, merged, path, schemas.DAILY, touched, present=present, reads_target=False)
    return read_daily_store(spark, path).where(F.col("date_time").isin(touched))


def replace_partitions(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: StructType,
    dates: list,
    present: set | None = None,
    reads_target: bool = True,
) -> set:
    """Make the ``date_time`` partitions of ``dates`` hold exactly ``rows``.

    Dates with rows are replaced by one dynamic overwrite.  A date of
    ``dates`` with no row left keeps an empty partition: its folder is
    written with an empty file of the table's schema.
    ``dates`` is a bounded list (anchor dates of a run), so the dates found
    in ``rows`` are collected to plan those writes, unless the caller knows
    them (``present``).  ``reads_target=False`` says that ``rows`` does not
    read the store being replaced, so its lineage need not be cut first.
    Returns the dates that hold rows.
    """
    columns = schema.fieldNames()
    rows = rows.select(*columns)
    if reads_target:
        rows = rows.checkpoint(eager=True)
    if present is None:
        present = {r["date_time"] for r in rows.select("date_time").distinct().collect()}
    if present:
        write_partitions(rows, path, columns)
    data_schema = StructType([f for f in schema.fields if f.name != "date_time"])
    for day in sorted(set(dates) - present):
        folder = f"{path.rstrip('/')}/date_time={day.isoformat()}"
        spark.createDataFrame([], data_schema).coalesce(1).write.mode("overwrite").parquet(folder)
    return present


def scan_daily_table(spark: SparkSession, path: str, date) -> DataFrame:
    """``date_time, name, n_view`` of one day of the daily store; the date
    reaches the scan as a partition filter."""
    return read_daily_store(spark, path).where(F.col("date_time") == F.lit(str(date)).cast("date")).select(
        "date_time", "name", "n_view"
    )


DAILY_TABLE, TRAILING_TABLE = "trends_24hours", "trends_30days"


def create_trend_tables(spark: SparkSession, database: str, location: str) -> None:
    """Register the daily and trailing stores under ``location`` as catalog
    tables of ``database`` (both created only when absent), partitioned by
    ``date_time``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table, schema in ((DAILY_TABLE, schemas.DAILY), (TRAILING_TABLE, schemas.TRAILING)):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{table} ({columns}) USING parquet "
            f"PARTITIONED BY (date_time) LOCATION '{location.rstrip('/')}/{table}'"
        )


def show_new_partitions(spark: SparkSession, table: str) -> None:
    """Let readers of a catalog table see partitions written to its folder."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


def write_title_histories(histories: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Store one row per ``name`` as catalog table ``table`` at ``path``, in
    place of what it held, laid out for lookups by name: names are dealt into
    ``buckets`` files and sorted there, so a lookup opens one file and, by the
    file's statistics, reads a small part of it.  Choose ``buckets`` so that a
    file takes some hundred megabytes."""
    (
        histories.repartition(buckets, "name")
        .write.mode("overwrite").option("path", path).bucketBy(buckets, "name").sortBy("name").saveAsTable(table)
    )
    return histories.sparkSession.table(table)


def title_history(spark: SparkSession, table: str, name: str) -> DataFrame:
    """The row of one title in a table of :func:`write_title_histories`."""
    return spark.table(table).where(F.col("name") == F.lit(name))


def write_title_suggestions(suggestions: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Store title suggestions as :func:`write_title_histories` does histories,
    by the typed text: a lookup opens one file."""
    (
        suggestions.repartition(buckets, "prefix")
        .write.mode("overwrite").option("path", path).bucketBy(buckets, "prefix").sortBy("prefix", "rank").saveAsTable(table)
    )
    return suggestions.sparkSession.table(table)
