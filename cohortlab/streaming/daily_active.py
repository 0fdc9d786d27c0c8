"""Daily active accounts kept current while the event log arrives as a stream.

Events land as Parquet files in any order and any folder layout. Every row
counts on the date of its event time, however late it comes, and a row dated
in the future changes nothing for the others: the stream has no watermark and
keeps no state in memory.

Each micro-batch appends its own totals per account and day, stamped with the
batch id, to the ``partials`` table, then sums up just the dates it touched
and appends them, stamped alike, to the ``daily`` table; the current daily
table is the newest version of each date. Nothing is ever deleted. A batch
that runs again after a failure writes the same values under the same id, and
each batch counts once, so no row is lost or counted twice; the checkpoint lets
the stream stop and restart where it left off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class DailyActiveStreamPaths:
    """Where the stream keeps its state and tables (all under a shared folder)."""

    checkpoint: str
    partials: str
    daily: str

    @classmethod
    def under(cls, root: str) -> DailyActiveStreamPaths:
        root = root.rstrip("/")
        return cls(f"{root}/checkpoint", f"{root}/partials", f"{root}/daily")


def account_day_totals(events: DataFrame) -> DataFrame:
    """Events and payments per event day and account (NULL accounts kept as a key)."""
    return events.groupBy(F.to_date("event_time").alias("event_date"), "account_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("pay_amount").alias("pay_total"),
    )


def daily_from_partials(partials: DataFrame) -> DataFrame:
    """Daily rows from the totals of all batches, each batch counted once."""
    # One shuffle by account and day serves both aggregations.
    once = partials.repartition("event_date", "account_id").groupBy("event_date", "account_id", "batch_id").agg(
        F.max(F.struct("events", "pay_total")).alias("t")
    )
    accounts = once.groupBy("event_date", "account_id").agg(
        F.sum("t.events").alias("events"),
        F.sum("t.pay_total").alias("pay_total"),
    )
    return accounts.groupBy("event_date").agg(
        F.count("account_id").alias("dau"),
        F.sum("events").cast("long").alias("events"),
        F.sum("pay_total").alias("pay_total"),
    )


_PARTIALS_SCHEMA = "account_id string, events bigint, pay_total double, batch_id bigint, event_date date"


def write_batch(batch: DataFrame, batch_id: int, paths: DailyActiveStreamPaths) -> None:
    """Add one batch of events to the tables; the same batch may be written again."""
    spark = batch.sparkSession
    stamp = F.lit(batch_id).cast("long").alias("batch_id")
    # Computed once: the totals feed both the append and the list of touched dates.
    totals = account_day_totals(batch).select("*", stamp).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Few files for a small date, several tasks for a large one.
        totals.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(paths.partials)
        dates = [r.event_date for r in totals.select("event_date").distinct().collect()]
    finally:
        totals.unpersist()
    if not dates:
        return
    # Read just the touched date folders instead of listing the whole table.
    folders = [f"{paths.partials}/event_date={d.isoformat() if d else '__HIVE_DEFAULT_PARTITION__'}" for d in dates]
    partials = spark.read.schema(_PARTIALS_SCHEMA).option("basePath", paths.partials).parquet(*folders)
    # One row per date.
    daily_from_partials(partials).select("*", stamp).coalesce(1).write.mode("append").parquet(paths.daily)


def start_daily_active_stream(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    paths: DailyActiveStreamPaths,
    max_files_per_trigger: int = 64,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream over Parquet event files under ``source``."""
    events = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .option("recursiveFileLookup", "true")
        .parquet(source)
    )
    writer = (
        events.select("event_time", "account_id", "pay_amount")
        .writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, paths))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_daily_table(spark: SparkSession, paths: DailyActiveStreamPaths) -> DataFrame:
    """The current daily table (newest version of each date): ``event_date, dau, events, pay_total``."""
    try:
        versions = spark.read.parquet(paths.daily)
    except AnalysisException:  # no batch has written a day yet
        return spark.createDataFrame([], "event_date date, dau bigint, events bigint, pay_total double")
    latest = versions.groupBy("event_date").agg(
        F.max_by(F.struct("dau", "events", "pay_total"), "batch_id").alias("v")
    )
    return latest.select("event_date", "v.dau", "v.events", "v.pay_total")


def catch_up(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    paths: DailyActiveStreamPaths,
    max_files_per_trigger: int = 256,
) -> DataFrame:
    """Process every file that has arrived, then return the daily table."""
    query = start_daily_active_stream(spark, source, schema, paths, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_daily_table(spark, paths)
