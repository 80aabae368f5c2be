"""Keep the daily table, the hourly leaders and the trailing table current
while delivered files land.

The stream carries rows of the line table (``file_name,
file_modification_time, line``), any number of deliveries per micro-batch.
Each micro-batch is applied with ``foreachBatch``:

1. The latest delivery of each dump file in the batch is compared with a
   small registry of the latest delivery seen per file name; a re-delivery
   replaces every earlier line of its file, including lines it no longer
   holds, and an older delivery arriving late changes nothing.
2. The kept lines of the new deliveries are reduced to one contribution row
   per (file, stamp, title): their views and the count of the greatest
   project.  Contributions are added to a store partitioned by day, tagged
   with the micro-batch that wrote them; what is stored is not written again.
3. Only the days the batch touches are rebuilt from the contributions of the
   latest deliveries and replace their partitions in the outputs.

A replayed micro-batch first drops the contributions it added before its
failure, and outputs are replaced by whole partitions, so restarts never double
count.  Stream progress lives in the checkpoint location.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from viewtrends import schemas
from viewtrends.functions.dumps import file_stamp
from viewtrends.operators import deliveries
from viewtrends.operators import trailing as trailing_ops
from viewtrends.operators.ranking import top_k
from viewtrends.operators.sizing import broadcast_if_small, materialize
from viewtrends.plans import storage

REGISTRY = StructType(
    [
        StructField("file_name", StringType()),
        StructField("file_modification_time", TimestampType()),
        StructField("ts", TimestampNTZType()),
    ]
)

CONTRIBUTIONS = StructType(
    [
        StructField("date_time", DateType()),
        StructField("file_name", StringType()),
        StructField("file_modification_time", TimestampType()),
        StructField("ts", TimestampNTZType()),
        StructField("name", StringType()),
        StructField("views", LongType()),
        StructField("last_project", StringType()),
        StructField("last_views", LongType()),
        StructField("epoch", LongType()),
    ]
)

HOURLY_TOP = StructType(
    [
        StructField("date_time", DateType()),
        StructField("hour_start", TimestampNTZType()),
        StructField("rank", IntegerType()),
        StructField("name", StringType()),
        StructField("n_view", LongType()),
    ]
)

DAILY_TOTALS = StructType(
    [
        StructField("date_time", DateType()),
        StructField("name", StringType()),
        StructField("n_view", LongType()),
    ]
)

LATE = StructType(
    [
        StructField("file_name", StringType()),
        StructField("file_modification_time", TimestampType()),
        StructField("stamp", TimestampNTZType()),
        StructField("late_minutes", LongType()),
    ]
)


@dataclass
class StreamStores:
    """Where a delivery stream keeps its state and outputs (all under one
    shared root)."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("_stream_checkpoint")


@dataclass
class StreamOptions:
    """Which outputs a delivery stream maintains.

    ``late_after_hours``: when set, a delivery landing more than this many
    hours after the end of its hour is set aside (listed in ``late``) and
    never counted.  ``trailing_anchors``: when set, the (first, last) anchor
    range whose trailing rows are rebuilt as days change.
    """

    daily: bool = True
    daily_totals: bool = False
    hourly_top: bool = False
    quarantine: bool = True
    late_after_hours: float | None = None
    trailing_anchors: tuple | None = None
    lookback_days: int = trailing_ops.LOOKBACK_DAYS
    k: int = trailing_ops.TOP_PAGES
    hourly_k: int = 10


def read_state(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if storage.store_exists(spark, path):
        return storage.read_store(spark, path, schema)
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _stamp_utc(col: str):
    c = F.col(col)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c), F.lit("UTC"))


def contributions(dumps: DataFrame, epoch_id: int) -> DataFrame:
    """Kept views per delivery, stamp and title, with the count of the
    greatest project (ties: greatest count), tagged with the micro-batch."""
    kept = deliveries.kept_observations(deliveries.parse_lines(dumps, keep=("file_modification_time",)))
    grouped = kept.groupBy("file_name", "file_modification_time", "ts", "name").agg(
        F.sum("n_view").alias("views"), F.max(F.struct("project", "n_view")).alias("_last")
    )
    return grouped.select(
        F.to_date("ts").alias("date_time"),
        "file_name",
        "file_modification_time",
        "ts",
        "name",
        F.col("views").cast("bigint").alias("views"),
        F.col("_last.project").alias("last_project"),
        F.col("_last.n_view").cast("bigint").alias("last_views"),
        F.lit(epoch_id).cast("bigint").alias("epoch"),
    )


def daily_from_contributions(contrib: DataFrame) -> DataFrame:
    """Daily rows (hour cells keep the greatest project's count) from the
    contributions of the current deliveries."""
    per_hour = contrib.groupBy("date_time", "name", F.hour("ts").alias("hour")).agg(
        F.sum("views").alias("hour_views"), F.max(F.struct("last_project", "last_views"))["last_views"].alias("last_views")
    )
    cells = [
        F.coalesce(F.sum(F.when(F.col("hour") == h, F.col("last_views"))), F.lit(0)).cast("bigint").alias(c)
        for h, c in enumerate(schemas.HOUR_COLUMNS)
    ]
    return per_hour.groupBy("date_time", "name").agg(F.sum("hour_views").cast("bigint").alias("n_view"), *cells).select(
        *schemas.DAILY_COLUMNS
    )


def hourly_top_from_contributions(contrib: DataFrame, k: int) -> DataFrame:
    totals = contrib.groupBy("date_time", F.col("ts").alias("hour_start"), "name").agg(F.sum("views").cast("bigint").alias("n_view"))
    ranked = top_k(totals, ["hour_start"], [F.desc("n_view"), F.asc("name")], k)
    return ranked.select("date_time", "hour_start", F.col("rank").cast("int"), "name", "n_view")


def add_contributions(spark: SparkSession, rows: DataFrame, path: str, days: list, epoch_id: int) -> None:
    """Add a micro-batch's contributions, all of ``days``, to the store at
    ``path``.  Only if the micro-batch ran before are these days written anew,
    without what it added then."""
    stored = read_state(spark, path, CONTRIBUTIONS).where(F.col("date_time").isin(days))
    if not stored.where(F.col("epoch") >= epoch_id).isEmpty():
        storage.replace_partitions(spark, stored.where(F.col("epoch") < epoch_id), path, CONTRIBUTIONS, days)
    rows.hint("rebalance", "date_time").write.mode("append").partitionBy("date_time").parquet(path)


def arrivals(batch: DataFrame) -> DataFrame:
    """The deliveries of dump files in a batch of lines, with the ``stamp`` of
    their hour.

    File names are checked and parsed once per delivery, not per line.  The
    deliveries are written out first: in one plan Spark would check the names
    before it makes them distinct.
    """
    delivered = materialize(batch.select(*deliveries.DELIVERY_KEY).distinct())
    return delivered.withColumn("stamp", file_stamp("file_name")).where(F.col("stamp").isNotNull())


def apply_batch(spark: SparkSession, batch: DataFrame, epoch_id: int, stores: StreamStores, options: StreamOptions) -> None:
    """Apply one micro-batch of delivered lines to the stores."""
    arrived = arrivals(batch)
    if options.late_after_hours is not None:
        lateness = F.unix_micros("file_modification_time") - F.unix_micros(_stamp_utc("stamp")) - F.lit(3_600_000_000)
        limit = int(options.late_after_hours * 3_600_000_000)
        arrived = arrived.withColumn("_late_micros", lateness)
        late = arrived.where(F.col("_late_micros") > limit).select(
            "file_name", "file_modification_time", "stamp", F.floor(F.col("_late_micros") / 60_000_000).cast("bigint").alias("late_minutes")
        )
        late.write.mode("overwrite").parquet(stores.path(f"late/epoch={epoch_id}"))
        arrived = arrived.where(F.col("_late_micros") <= limit).drop("_late_micros")

    # 1. Registry of the latest delivery per file name, one version per
    #    micro-batch: a replayed batch rewrites its own version only.
    previous = stores.path(f"registry/epoch={epoch_id - 1}")
    old_registry = read_state(spark, previous, REGISTRY)
    registry = (
        old_registry.unionByName(arrived.select("file_name", "file_modification_time", F.col("stamp").alias("ts")))
        .groupBy("file_name")
        .agg(F.max("file_modification_time").alias("file_modification_time"), F.max("ts").alias("ts"))
    )
    current_path = stores.path(f"registry/epoch={epoch_id}")
    registry.select(*REGISTRY.fieldNames()).write.mode("overwrite").parquet(current_path)
    registry = storage.read_store(spark, current_path, REGISTRY)
    touched = sorted(
        r["date_time"]
        for r in arrived.select(F.to_date("stamp").alias("date_time")).distinct().collect()
        if r["date_time"] is not None
    )
    if not touched:
        return

    # 2. Add the contributions of the new deliveries.  A delivery split over
    #    batches sums its parts; superseded deliveries stay stored, but no
    #    longer count.
    current = broadcast_if_small(registry, materialized=True)
    new_lines = batch.join(current, ["file_name", "file_modification_time"], "inner")
    if options.quarantine:  # the small part of the batch that both the contributions and the bad lines come from
        new_lines = materialize(deliveries.kept_or_unclear_lines(new_lines))
    contrib_path = stores.path("contributions")
    add_contributions(spark, contributions(new_lines, epoch_id), contrib_path, touched, epoch_id)

    # 3. Rebuild the touched days of every output from the contributions.
    contrib = read_state(spark, contrib_path, CONTRIBUTIONS).where(F.col("date_time").isin(touched))
    contrib = contrib.join(current.select("file_name", "file_modification_time"), ["file_name", "file_modification_time"], "left_semi")
    present = {r["date_time"] for r in contrib.select("date_time").distinct().collect()}
    rebuild = dict(present=present, reads_target=False)
    if options.daily:
        storage.replace_partitions(spark, daily_from_contributions(contrib), stores.path("daily"), schemas.DAILY, touched, **rebuild)
    if options.daily_totals:
        totals = contrib.groupBy("date_time", "name").agg(F.sum("views").cast("bigint").alias("n_view"))
        storage.replace_partitions(spark, totals, stores.path("daily_totals"), DAILY_TOTALS, touched, **rebuild)
    if options.hourly_top:
        storage.replace_partitions(
            spark, hourly_top_from_contributions(contrib, options.hourly_k), stores.path("hourly_top"), HOURLY_TOP, touched, **rebuild
        )
    if options.quarantine:
        deliveries.bad_line_rows(new_lines).write.mode("overwrite").parquet(stores.path(f"quarantine/epoch={epoch_id}"))
    if options.trailing_anchors is not None:
        first, last = (dt.date.fromisoformat(str(a)[:10]) for a in options.trailing_anchors)
        anchors = sorted(
            {
                d + dt.timedelta(days=i)
                for d in touched
                for i in range(options.lookback_days + 1)
                if first <= d + dt.timedelta(days=i) <= last
            }
        )
        if anchors:
            daily = read_state(spark, stores.path("daily"), schemas.DAILY)
            rows = trailing_ops.trailing_trends(daily, anchors[0], anchors[-1], options.lookback_days, options.k, anchors=anchors)
            storage.replace_partitions(spark, rows, stores.path("trailing"), schemas.TRAILING, anchors)


def run_delivery_stream(
    spark: SparkSession,
    source: DataFrame,
    stores: StreamStores,
    options: StreamOptions | None = None,
    available_now: bool = True,
):
    """Start the stream over ``source`` (a streaming DataFrame of delivered
    lines).  With ``available_now`` it processes what has landed and stops;
    otherwise it keeps running.  Returns the started query."""
    options = options or StreamOptions()

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        apply_batch(spark, batch, epoch_id, stores, options)

    writer = source.writeStream.foreachBatch(on_batch).option("checkpointLocation", stores.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def line_file_stream(spark: SparkSession, folder: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """A stream of delivered lines from Parquet files landing in ``folder``
    (schema ``file_name, file_modification_time, line``), oldest first.  A
    micro-batch rewrites the days it touches, so it should hold as much as the
    cluster can take at once."""
    return (
        spark.readStream.schema(schemas.HOURLY_LINES)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(folder)
        .select(*schemas.HOURLY_LINES.fieldNames())
    )


def stream_output(spark: SparkSession, stores: StreamStores, name: str) -> DataFrame:
    """The current content of one output of a delivery stream."""
    schema = {
        "daily": schemas.DAILY,
        "daily_totals": DAILY_TOTALS,
        "hourly_top": HOURLY_TOP,
        "trailing": schemas.TRAILING,
    }[name]
    return read_state(spark, stores.path(name), schema)


def late_deliveries(spark: SparkSession, stores: StreamStores) -> DataFrame:
    """Deliveries the stream set aside as late."""
    path = stores.path("late")
    return spark.read.schema(LATE).parquet(path) if storage.store_exists(spark, path) else spark.createDataFrame([], LATE)
