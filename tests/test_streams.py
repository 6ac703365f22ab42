"""Tests that streaming jobs produce the same final result regardless of arrival order or interruptions."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.schema import TRANSACTION_SCHEMA
from riskloom.streaming import predictions, service, uploads
from riskloom.streaming.runner import StreamOptions
from tests.support import at, append_table_file, make_df, collect_sorted, to_pandas

ACCESS_LOG_SCHEMA = "entry_id bigint, requested_at timestamp, latency_s double"


def test_quantiles_are_interpolated_within_histogram_bucket(spark, tmp_path):
    requests = [(n, at(1), 0.5 if n < 90 else 1.0) for n in range(100)] + [
        (100, at(300), 60.0)
    ]
    append_table_file(
        tmp_path, "access_log", make_df(spark, ACCESS_LOG_SCHEMA, requests)
    )
    result_df = service.stream_latency_quantiles(spark, str(tmp_path))
    assert collect_sorted(result_df, "p95_ms", "p95_band") == [
        (750.0, "yellow"),
        (5000.0, "red"),
    ]


def test_late_arriving_rows_are_not_dropped(spark, tmp_path):
    options = StreamOptions(files_per_batch=1)
    for requests in ([(1, at(0), 0.1), (2, at(3000 * 86_400), 0.1)], [(3, at(1), 0.1)]):
        append_table_file(
            tmp_path, "access_log", make_df(spark, ACCESS_LOG_SCHEMA, requests)
        )
        result_df = service.stream_latency_histogram(
            spark, str(tmp_path), f"{tmp_path}/output", options
        )
    assert [
        count for _, count in collect_sorted(result_df, "window_start", "n_requests")
    ] == [2, 1]


def corrupt_parquet_rows(folder) -> None:
    """Corrupt the row data of the folder's Parquet files so that reading it fails, leaving the footers intact."""
    files = [
        file for file in folder.rglob("*.parquet") if pq.read_metadata(file).num_rows
    ]
    for file in files:
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
        )
        file.with_name(f".{file.name}.crc").write_bytes(b"")
    assert files


def test_running_totals_update_incrementally_without_rereading_history(spark, tmp_path):
    def append_and_get_totals(*offsets_s: int) -> list[int]:
        rows = [(offset_s, at(offset_s), 0.1) for offset_s in offsets_s]
        append_table_file(
            tmp_path,
            "prediction_log",
            make_df(
                spark, "prediction_id long, scored_at timestamp, score double", rows
            ),
        )
        result_df = predictions.stream_prediction_volume(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        return [
            total
            for _, total in collect_sorted(
                result_df.where("window_minutes = 10"), "window_start", "running_total"
            )
        ]

    assert append_and_get_totals(0, 1, 600) == [2, 3]
    corrupt_parquet_rows(tmp_path / "output/panes")
    assert append_and_get_totals(86_400, 90_000) == [2, 3, 4, 5]
    assert append_and_get_totals(86_470) == [2, 3, 5, 6]


def test_upsert_reads_only_affected_id_buckets(spark, tmp_path):
    def upsert_and_get_amounts(*payments: tuple[int, int]) -> list[tuple]:
        empty_fields = "," * (len(TRANSACTION_SCHEMA) - 4)
        lines = [
            (n, "day.csv", "transaction", at(n), f"{key},0,1,{n}{empty_fields}")
            for key, n in payments
        ]
        schema = "line_id long, file_name string, file_kind string, delivered_at timestamp, line_text string"
        append_table_file(tmp_path, "upload_lines", make_df(spark, schema, lines))
        merged_df = uploads.stream_upsert_uploads(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        return collect_sorted(merged_df, "transactionid", "transactionamt")

    assert upsert_and_get_amounts((5, 1), (70_000, 2), (140_000, 3)) == [
        (5, 1),
        (70_000, 2),
        (140_000, 3),
    ]
    corrupt_parquet_rows(tmp_path / "output/winners/batch=0/id_bucket=1")
    assert upsert_and_get_amounts((5, 4), (140_000, 0), (140_001, 6)) == [
        (5, 4),
        (70_000, 2),
        (140_000, 3),
        (140_001, 6),
    ]
