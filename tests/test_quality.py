"""Tests for data quality checks, schema contract validation and the CLI that enforces them."""

import json
import os

import pytest

from riskloom import cli
from riskloom.operators.training import FULL_SETTINGS
from riskloom.plans.quality import (
    check_schema_contract,
    validate_csv_deliveries,
    validate_merged_tables,
)
from riskloom.schema import IDENTITY_SCHEMA, TRANSACTION_SCHEMA
from tests.support import collect_sorted


def test_custom_contract_is_applied_and_missing_table_only_warns(
    spark, payments_dir, tmp_path
):
    contract = {
        "train_identity": {"required": ["id_01"], "text": ["devicetype"]},
        "refunds": {"min_rows": 1},
    }
    (tmp_path / "contract.json").write_text(json.dumps(contract))
    result_df = check_schema_contract(
        spark, payments_dir, str(tmp_path), str(tmp_path / "contract.json"), True
    )
    assert collect_sorted(result_df, "subject", "overall_status") == [
        ("devicetype", "PASS"),
        ("id_01", "PASS"),
    ]
    assert json.loads((tmp_path / "schema_report.json").read_text())["warnings"] == [
        "Table refunds is absent"
    ]


def test_csv_validation_uses_latest_record_per_key(spark, tmp_path):
    def write_csv(name: str, schema, mtime_days: int, *records: dict) -> None:
        lines = [
            schema.names,
            *(
                [str(record.get(field, 1)) for field in schema.names]
                for record in records
            ),
        ]
        (tmp_path / name).write_text("".join(",".join(line) + "\n" for line in lines))
        os.utime(tmp_path / name, (86_400 * mtime_days,) * 2)

    older = [
        {"transactionid": 1, "c1": "many"},
        {"transactionid": 2, "isfraud": "yes", "d2": '"12,50"', "v9": "x"},
    ]
    newer = [
        {"transactionid": 1, "c2": "?"},
        {"transactionid": 1, "isfraud": "1.0", "transactionamt": " -3e0 "},
    ]
    write_csv(
        "t2.csv", TRANSACTION_SCHEMA, 1, *older, {"transactionid": "x", "c3": "?"}
    )
    write_csv(
        "t1.csv",
        TRANSACTION_SCHEMA,
        2,
        *newer,
        {"transactionid": 3, "isfraud": 0, "transactionamt": "-inf"},
    )
    write_csv(
        "i1.csv",
        IDENTITY_SCHEMA,
        1,
        {"transactionid": 3, "id_02": "nan", "id_12": ""},
        {"transactionid": 9},
    )
    result_df = validate_csv_deliveries(spark, str(tmp_path), None, "t*.csv", "i*.csv")
    assert {
        row[0]: row[1:4]
        for row in collect_sorted(result_df.where("dataset_status = 'FAIL'"))
    } == {
        "min_rows": (3, "ERROR", ""),
        "required_columns": (0, "PASS", ""),
        "missing_values": (2, "WARNING", "id_02,id_12"),
        "numeric_types": (2, "WARNING", "transactionamt,d2"),
        "negative_amount": (1, "WARNING", ""),
        "label_binary": (1, "ERROR", ""),
        "fraud_rate": (0.5, "PASS", ""),
    }


@pytest.mark.usefixtures("spark")
def test_cli_fails_on_validation_errors_but_still_writes_report(
    payments_dir, tmp_path, capsys
):
    assert (
        cli.main(
            ["validate_merged_tables", payments_dir, "--output-dir", str(tmp_path)]
        )
        == 1
    )
    assert "test: Expected at least 1000 rows; found 400" in capsys.readouterr().err
    reports = [
        json.loads((tmp_path / f"{name}_validation.json").read_text())
        for name in ("train", "test")
    ]
    assert [report["status"] for report in reports] == ["PASS", "FAIL"]
    assert cli.main(["validate_merged_tables", payments_dir, "--min-rows", "400"]) == 0
    assert cli.main(["check_schema_contract", payments_dir]) == 1


def test_cli_options_map_to_job_kwargs_and_default_to_full_settings():
    parser = cli.build_parser()
    job_kwargs = cli.build_job_kwargs(
        parser.parse_args(
            ["full_run", "data", "--min-auc-roc", "0.7", "--serving-dir", "s"]
        )
    )
    assert (job_kwargs["gate"].min_auc_roc, job_kwargs["gate"].min_recall) == (
        0.7,
        0.75,
    )
    assert (job_kwargs["serving_dir"], job_kwargs["settings"]) == ("s", FULL_SETTINGS)
    args = parser.parse_args(
        ["threshold_for_recall", "data", "--target-pcts", "70", "90"]
    )
    assert cli.build_job_kwargs(args) == {"target_pcts": [70, 90]}
