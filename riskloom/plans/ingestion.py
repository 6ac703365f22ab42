"""Jobs that ingest raw uploads into typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import materialised
from riskloom.session import run_in_parallel
from riskloom.sources import uploads
from riskloom.sources.folders import resolve_output_folder
from riskloom.sources.sinks import Table
from riskloom.sources.tables import read_payments, read_upload_lines


def ingest_csv_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded CSV lines into typed tables, and return the ingestion status of each record.

    Writes the ``transaction`` and ``identity`` tables. Records that fail schema validation go to ``quarantine``
    with their file name and raw text, so that a malformed line never blocks an upload.
    """
    output = resolve_output_folder(spark, output_dir, "uploads")
    validated_df = materialised(uploads.check_lines(read_upload_lines(spark, data_dir)))
    tables = {kind: uploads.typed_rows(validated_df, kind) for kind in uploads.SCHEMAS}
    tables["quarantine"] = uploads.rejected_lines(validated_df)
    run_in_parallel(
        spark,
        [partial(Table(output / name).replace, df) for name, df in tables.items()],
    )
    return uploads.line_receipts(validated_df)


def csv_numeric_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-numeric values in the numeric columns of uploaded transactions, with an example per column."""
    return uploads.numeric_audit(read_upload_lines(spark, data_dir))


def merge_identities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = "train",
    file_format: str = "parquet",
) -> DataFrame:
    """Left-join transactions to identities and write the result as Parquet, CSV or JSON."""
    merged_df = read_payments(spark, data_dir, dataset).merged()
    return Table(
        resolve_output_folder(spark, output_dir, "merged") / f"{dataset}_merged",
        file_format,
    ).replace(merged_df)
