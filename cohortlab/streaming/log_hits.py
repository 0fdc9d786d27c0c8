"""Identifier hit counts kept current as CSV export files land in a folder.

New files are picked up once each (the file source records what it has
read in the checkpoint). Every file is parsed and searched exactly as the
batch search does; the stream keeps one running count per identifier, event
label and column, and after every micro-batch the sink appends the complete
counts as a new version of the hit table (stamped with the batch id); readers
take the newest version. Restarting from the checkpoint neither skips nor
recounts a file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortlab.operators.search import (
    ids_frame,
    add_not_found,
    cell_hits_inline,
    clean_ids,
    count_hits,
)
from cohortlab.sources.csv_exports import CSV_GLOB, export_cells, export_records, with_cells


@dataclass(frozen=True)
class LogHitStreamPaths:
    checkpoint: str
    hits: str

    @classmethod
    def under(cls, root: str) -> LogHitStreamPaths:
        root = root.rstrip("/")
        return cls(f"{root}/checkpoint", f"{root}/hits")


def _file_hits(files: DataFrame, ids: Sequence[str]) -> DataFrame:
    exports = files.select(F.xxhash64("path").alias("file_id"), "body")
    records = export_records(exports, ("file_id",))
    cells = export_cells(with_cells(records), ("file_id",))
    return count_hits(cell_hits_inline(cells, ids))


def _start_with_partitions(spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer`` with ``state_partitions`` shuffle partitions (default: one per core)."""
    name = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(name)
    spark.conf.set(name, str(state_partitions or max(spark.sparkContext.defaultParallelism, 1)))
    try:
        return writer.start()
    finally:
        spark.conf.set(name, previous)


def start_log_hit_stream(
    spark: SparkSession,
    source: str,
    ids: Sequence[str],
    paths: LogHitStreamPaths,
    glob: str = CSV_GLOB,
    max_files_per_trigger: int = 1,
    available_now: bool = False,
    processing_time: str = "1 minute",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start counting hits of ``ids`` in files arriving under ``source``.

    ``state_partitions`` fixes the number of state partitions of a new
    checkpoint (by default one per core).
    """
    id_list = clean_ids(ids)
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .load(source)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
            "batch_id"
        ).parquet(paths.hits)

    writer = (
        _file_hits(files, id_list)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return _start_with_partitions(spark, writer, state_partitions)


def read_hit_table(spark: SparkSession, paths: LogHitStreamPaths, ids: Sequence[str]) -> DataFrame:
    """Current hits with a NOT FOUND row for each identifier not seen yet."""
    id_list = clean_ids(ids)
    schema = "target_id string, event_name string, column_name string, hits long"
    try:
        versions = spark.read.parquet(paths.hits)
    except AnalysisException:  # no batch has completed yet
        hits = spark.createDataFrame([], schema)
    else:
        newest = versions.agg(F.max("batch_id")).first()[0]
        # A replayed batch may have written its rows twice; they are identical.
        hits = versions.where(F.col("batch_id") == newest).select("target_id", "event_name", "column_name", "hits").distinct()
    return add_not_found(hits, ids_frame(spark, id_list))


def catch_up(
    spark: SparkSession,
    source: str,
    ids: Sequence[str],
    paths: LogHitStreamPaths,
    glob: str = CSV_GLOB,
    max_files_per_trigger: int = 8,
) -> DataFrame:
    """Process every file that has arrived, then return the hit table."""
    query = start_log_hit_stream(spark, source, ids, paths, glob, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_hit_table(spark, paths, ids)
