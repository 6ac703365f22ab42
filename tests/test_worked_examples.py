"""Tests of jobs against hand-computed results on small tables. All payments, scores and alerts are synthetic."""

import json
import math
from datetime import date

import pytest
from riskloom.plans import drift, evaluation, features, ingestion, quality
from riskloom.schema import TRANSACTION_SCHEMA
from tests.support import NAN, at, append_table_file, make_df, collect_sorted

PAYMENT_SCHEMA = (
    "transactionid bigint, isfraud int, transactiondt bigint, transactionamt double, card1 bigint, "
    "p_emaildomain string"
)
PREDICTION_SCHEMA = "prediction_id bigint, scored_at timestamp, model_name string, score double, isfraud int"
DAY_SECONDS = 86_400


@pytest.fixture(scope="module")
def few_payments(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("few")
    train_rows = [(1, 0, 8 * DAY_SECONDS + 7200, 0.0, 7, "b"), (2, 1, 10, NAN, 7, "a")]
    train_rows += [(3, 0, 10, -2.0, None, "nan"), (4, 1, 5, 9.0, 8, "b")]
    test_rows = [
        (5, None, 0, 1.0, 7, "b"),
        (6, None, 0, 1.0, 7, "c"),
        (7, None, 0, 1.0, 7, ""),
    ]
    for dataset, rows in (("train", train_rows), ("test", test_rows)):
        identity_df = make_df(
            spark, "transactionid bigint, id_01 double", [(1, 5.0), (1, 5.0), (99, 6.0)]
        )
        append_table_file(
            data_dir, f"{dataset}_transaction", make_df(spark, PAYMENT_SCHEMA, rows)
        )
        append_table_file(data_dir, f"{dataset}_identity", identity_df)
    return str(data_dir)


def test_identity_join_table_stats_and_column_profile(spark, few_payments):
    merged_df = ingestion.merge_identities(spark, few_payments)
    assert collect_sorted(merged_df, "transactionid", "id_01") == [
        (1, 5.0),
        (2, None),
        (3, None),
        (4, None),
    ]
    train_stats_df = quality.merged_table_stats(spark, few_payments).where(
        "dataset = 'train'"
    )
    assert collect_sorted(train_stats_df) == [
        ("train", 4, 7, 100 * 6 / 28, 2, 2, 0.5, 3, 1, 1, 0.25)
    ]
    missing_counts = collect_sorted(
        quality.column_profile(spark, few_payments), "column_no", "n_missing"
    )
    assert missing_counts == list(enumerate([0, 0, 0, 1, 1, 1, 3]))


def test_target_encoding_smooths_halfway_to_prior_at_five_observations(spark, tmp_path):
    domains = [("risky", 1)] * 5 + [(f"domain{n}", 0) for n in range(15)]
    schema = "transactionid bigint, r_emaildomain string, isfraud int"
    for dataset, rows in (
        ("train", domains),
        ("test", [("risky", None), ("new", None)]),
    ):
        append_table_file(
            tmp_path,
            f"{dataset}_transaction",
            make_df(spark, schema, [(n, *row) for n, row in enumerate(rows)]),
        )
        append_table_file(
            tmp_path,
            f"{dataset}_identity",
            make_df(spark, "transactionid bigint, id_01 double", []),
        )
    encoded_df = features.target_encode(spark, str(tmp_path))
    assert collect_sorted(encoded_df, "transactionid", "n_train", "encoded") == [
        (0, 5, 0.625),
        (1, 0, 0.25),
    ]


def test_drift_metrics_when_all_late_period_values_fall_in_top_bin(spark, tmp_path):
    data_dir = str(tmp_path)
    schema = "transactionid bigint, transactiondt bigint, isfraud int, c1 double"
    rows = [(n, n, int(n >= 30), float(min(n, 19))) for n in range(40)]
    append_table_file(tmp_path, "train_transaction", make_df(spark, schema, rows))
    expected_psi = pytest.approx(
        0.9 * math.log(10) + 9 * (0.1 - 0.0001) * math.log(1000)
    )
    assert collect_sorted(drift.feature_psi(spark, data_dir, 0.5, features=["c1"])) == [
        ("c1", 20, 20, 10, expected_psi)
    ]
    assert collect_sorted(drift.drift_report(spark, data_dir, early_share=0.5)) == [
        (20, 20, 0, 0.5, 1, 1, 1, 0, 0, "c1", True)
    ]
    late_histogram_df = drift.clipped_histograms(spark, data_dir, 0.5).where(
        "period_name = 'B' AND n_values > 0"
    )
    assert collect_sorted(
        late_histogram_df, "bin_no", "bin_low", "n_values", "density"
    ) == [(25, 19.0, 20, 50.0)]

    for dataset, split_rows in (("train", rows[:20]), ("test", rows[20:])):
        append_table_file(
            tmp_path / "apart",
            f"{dataset}_transaction",
            make_df(spark, schema, split_rows),
        )
        append_table_file(
            tmp_path / "apart",
            f"{dataset}_identity",
            make_df(spark, "transactionid bigint, id_01 double", []),
        )
    drift_df = drift.train_test_drift(spark, f"{data_dir}/apart").where(
        "feature = 'c1'"
    )
    assert collect_sorted(drift_df, "psi", "ks_stat", "drift_level") == [
        (expected_psi, 0.95, "HIGH")
    ]


def test_cost_and_ranking_metrics_for_four_labelled_scores(spark, tmp_path):
    schema = "transactionid bigint, run_date date, model_name string, isfraud int, score double"
    scored_rows = enumerate([(0, 0.1), (0, 0.5), (1, 0.35), (1, 0.8), (None, 0.9)])
    append_table_file(
        tmp_path,
        "holdout_scores",
        make_df(
            spark, schema, [(n, date(2025, 1, 1), "m", *row) for n, row in scored_rows]
        ),
    )
    costs_df = evaluation.confusion_and_cost(spark, str(tmp_path))
    assert collect_sorted(
        costs_df, "tp", "fp", "fn", "tn", "f1", "total_cost", "net_cost"
    ) == [(1, 1, 1, 1, 0.5, 205, 155)]
    ranking_df = evaluation.ranking_metrics(spark, str(tmp_path))
    assert collect_sorted(ranking_df, "auc_roc", "auc_pr") == [
        (0.75, pytest.approx(5 / 6))
    ]


def test_csv_ingestion_rejects_and_reports_malformed_amount(spark, tmp_path):
    empty_fields = "," * (len(TRANSACTION_SCHEMA) - 4)
    amounts = enumerate(["5.5", "$40", "nan"])
    lines = [
        (n, "day.csv", "transaction", at(0), f"{n},0,1,{amount}{empty_fields}")
        for n, amount in amounts
    ]
    schema = "line_id bigint, file_name string, file_kind string, delivered_at timestamp, line_text string"
    append_table_file(tmp_path, "upload_lines", make_df(spark, schema, lines))
    line_status_df = ingestion.ingest_csv_uploads(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert collect_sorted(line_status_df, "line_id", "verdict") == [
        (0, "ok"),
        (1, "bad_number"),
        (2, "ok"),
    ]
    parsed_df = spark.read.parquet(str(tmp_path / "out/transaction"))
    assert collect_sorted(parsed_df, "transactionid", "transactionamt") == [
        (0, 5.5),
        (2, None),
    ]
    audit_df = ingestion.csv_numeric_type_audit(spark, str(tmp_path)).where(
        "outcome = 'WARNING'"
    )
    assert collect_sorted(audit_df) == [("transactionamt", 1, 1, 1, "$40", "WARNING")]
