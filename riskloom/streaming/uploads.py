"""Streaming upserts into the merged payment table from CSV uploads, corrections and late-arriving identity records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.schema import AMOUNT_COL, ID_COL, LABEL_COL
from riskloom.sources import uploads
from riskloom.sources.folders import resolve_output_folder
from riskloom.sources.logs import UPLOAD_LOG
from riskloom.sources.sinks import AppendLog
from riskloom.streaming.buckets import BatchKeys, with_id_bucket, bucketed_upsert_table
from riskloom.streaming.runner import (
    StreamOptions,
    read_event_stream,
    reading_once,
    run_stream,
)


def stream_upsert_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert uploaded records into the wide ``merged`` table, and return a subset of its columns.

    The ``winners`` table holds the latest valid record per ID and file kind, so arrival order does not matter: an
    identity record is retained until its transaction arrives. Rejected lines are written only to ``quarantine``.
    """
    output = resolve_output_folder(spark, output_dir, "upload-upserts")
    latest_table, merged_table = (
        bucketed_upsert_table(output / name, ID_COL) for name in ("winners", "merged")
    )
    quarantine_log = AppendLog(output / "quarantine")

    @reading_once
    def write_batch(validated_df: DataFrame, batch_id: int) -> None:
        quarantine_log.append(uploads.rejected_lines(validated_df), batch_id)
        versions_df = uploads.versions(validated_df.where(col("verdict") == "ok"))
        if latest_table.exists(before=batch_id):
            versions_df = versions_df.unionByName(
                BatchKeys(versions_df, ID_COL).among(latest_table.read(before=batch_id))
            )
        latest_table.upsert(
            with_id_bucket(uploads.latest_versions(versions_df), ID_COL), batch_id
        )
        merged_table.upsert(
            with_id_bucket(
                uploads.merged_records(latest_table.changes.read_batch(batch_id)),
                ID_COL,
            ),
            batch_id,
        )

    run_stream(
        uploads.check_lines(read_event_stream(spark, data_dir, UPLOAD_LOG, options)),
        write_batch,
        output,
        options,
    )
    return merged_table.read().select(
        ID_COL,
        LABEL_COL,
        AMOUNT_COL,
        "transaction_line_id",
        "id_01",
        "deviceinfo",
        "identity_line_id",
    )
