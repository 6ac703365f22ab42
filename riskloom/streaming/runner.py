"""Helpers for reading event logs as streams and writing streams to tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import cached
from riskloom.session import (
    filter_unset_settings,
    get_local_settings,
    temporary_settings,
)
from riskloom.sources.folders import Folder
from riskloom.sources.logs import EventLog

# RocksDB keeps streaming state on executor disks and in the checkpoint instead of on the JVM heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# The default Parquet timestamp type (INT96) has no min/max statistics, so a time filter would have to scan every file.
_TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and micro-batch size options for a streaming query.

    ``every`` is a processing-time trigger interval, such as ``"30 seconds"``; by default the query stops once caught up.
    ``files_per_batch`` limits the files per micro-batch; by default batch size scales with the cluster's parallelism.
    """

    every: str | None = None
    files_per_batch: int | None = None


def read_event_stream(
    spark: SparkSession, data_dir: str, log: EventLog, options: StreamOptions
) -> DataFrame:
    """Read the log's Parquet files as a stream, without deduplication."""
    if options.files_per_batch:
        rate_limit_options = {"maxFilesPerTrigger": options.files_per_batch}
    else:
        rate_limit_options = {
            "maxBytesPerTrigger": spark.sparkContext.defaultParallelism
            * _BATCH_BYTES_PER_CORE
        }
    schema = spark.read.parquet(f"{data_dir}/{log.table}.parquet").schema
    # A plain path must be a directory; using a glob also allows the table to be a single file.
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit_options)
        .parquet(f"{data_dir}/{{{log.table}.parquet}}")
    )


def events(
    spark: SparkSession,
    data_dir: str,
    log: EventLog,
    options: StreamOptions,
    *columns: str,
) -> DataFrame:
    """Stream each deduplicated event's key, time and ``columns``. No watermark is set, so late events are kept."""
    dedup_cols = [log.key, log.time]
    return (
        read_event_stream(spark, data_dir, log, options)
        .select(*dedup_cols, *columns)
        .dropDuplicates(dedup_cols)
    )


def reading_once(store: BatchWriter) -> BatchWriter:
    """Wrap a batch writer to cache its micro-batch, so that multiple actions compute the batch only once."""

    def write_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_df.count()
            store(batch_df, batch_id)

    return write_cached_batch


def run_stream(
    stream_df: DataFrame,
    store: BatchWriter,
    output: Folder,
    options: StreamOptions,
    output_mode: str = "append",
) -> None:
    """Run the streaming query until it terminates, calling ``store`` with each micro-batch and its batch ID.

    After a restart Spark replays the uncommitted batch with the same ID. Table writes are idempotent per
    batch ID, so no row is lost or duplicated.
    """
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(store)
    )
    spark = output.spark
    with temporary_settings(
        spark,
        filter_unset_settings(
            spark,
            _STATE_STORE_SETTINGS
            | _TIMESTAMP_PUSHDOWN_SETTINGS
            | get_local_settings(spark),
        ),
    ):
        query = writer.option(
            "checkpointLocation", (output / "checkpoint").path
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
