"""Tests for model evaluation metrics, their edge cases and the deployment registry."""

import json
from datetime import date

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import evaluation, stages
from riskloom.operators.trees import Node, TreeModel, with_margins
from riskloom.plans import evaluation as jobs
from riskloom.plans import evaluation_sql
from riskloom.sources.folders import Folder
from riskloom.sources.sinks import AppendLog
from tests.support import (
    assert_matches_sql,
    append_table_file,
    make_df,
    pairwise_auc,
    collect_sorted,
)

HOLDOUT_SCHEMA = (
    "transactionid bigint, run_date date, model_name string, isfraud int, score double"
)
PERFECT_SCORES = [(0, 0.1), (1, 0.9)]
MIXED_SCORES = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]


def make_holdout_df(spark, *candidates):
    rows = [
        (n, date(2025, 1, day), model_name, label, score)
        for day, model_name, labelled_scores in candidates
        for n, (label, score) in enumerate(labelled_scores)
    ]
    return make_df(spark, HOLDOUT_SCHEMA, rows)


def test_leaderboard_matches_hand_computed_metrics(spark):
    scores_df = make_holdout_df(
        spark, (1, "m", [*MIXED_SCORES, (None, 0.9), (2, 0.9), (1, None)])
    )
    leaderboard_df = evaluation.build_leaderboard(scores_df).select(
        "auc_roc", "auc_pr", "threshold", "precision", "net_cost"
    )
    assert tuple(leaderboard_df.first()) == pytest.approx(
        (0.75, 5 / 6, 0.35, 2 / 3, 5 - 100)
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.roc_pr_curves, evaluation_sql.CURVE_POINTS),
        (jobs.model_leaderboard, evaluation_sql.MODEL_LEADERBOARD),
        (jobs.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP),
        (jobs.cost_sensitive_gain, evaluation_sql.WEIGHTING_GAIN),
        (jobs.publish_model_metrics, evaluation_sql.CURRENT_METRICS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_match_sql_with_ties_and_missing_classes(spark, tmp_path, job, statement):
    scores_df = make_holdout_df(
        spark,
        (1, "b_plain", MIXED_SCORES),
        (1, "a_weighted", MIXED_SCORES),
        (1, "all_tied", [(0, 0.5), (1, 0.5), (0, 0.5)]),
        (1, "equal_precision", [*[(1, 0.9), (0, 0.9)] * 5, (1, 0.1), (0, 0.1)]),
        (2, "no_fraud_plain", [(0, 0.2), (0, 0.7)]),
        (3, "only_fraud", [(1, 0.0), (1, 1.0)]),
    )
    append_table_file(tmp_path, "holdout_scores", scores_df)
    assert_matches_sql(job(spark, str(tmp_path)), statement, tmp_path)


def test_rejected_model_or_rerun_leaves_active_model_unchanged(spark, tmp_path):
    registry_dir = tmp_path / "registry"

    def run_deployment(*candidates):
        append_table_file(
            tmp_path, "holdout_scores", make_holdout_df(spark, *candidates)
        )
        history_df = jobs.deploy_passing_models(spark, str(tmp_path), str(registry_dir))
        return [
            active_model
            for _, active_model in collect_sorted(
                history_df, "run_date", "active_model"
            )
        ]

    assert run_deployment((1, "weak", MIXED_SCORES)) == [None]
    assert not (registry_dir / "active_model.json").exists()
    assert run_deployment((2, "good", PERFECT_SCORES)) == [None, "good"]
    active_model_json = (registry_dir / "active_model.json").read_text()
    assert (
        run_deployment((3, "weak", MIXED_SCORES))
        == run_deployment()
        == [None, "good", "good"]
    )
    assert (registry_dir / "active_model.json").read_text() == active_model_json
    assert json.loads(active_model_json)["best_model"] == "good"
    reasons = collect_sorted(
        AppendLog(Folder(spark, str(registry_dir / "decisions"))).read(), "reason"
    )
    assert reasons[0] == (
        "AUC-ROC 0.7500 misses the limit of 0.9; recall 1.0000 meets the limit of 0.8",
    )


def test_publishing_overwrites_previous_metrics(spark, tmp_path):
    for candidate in ((1, "old", PERFECT_SCORES), (2, "new", MIXED_SCORES)):
        append_table_file(tmp_path, "holdout_scores", make_holdout_df(spark, candidate))
        metrics_df = jobs.publish_model_metrics(
            spark, str(tmp_path), str(tmp_path / "metrics")
        )
    assert collect_sorted(metrics_df, "model_name") == [("new",)] * 8
    assert (
        len(
            json.loads((tmp_path / "metrics/current_metrics.json").read_text())[
                "metrics"
            ]
        )
        == 8
    )


def test_binned_auc_is_within_tolerance_when_all_scores_share_a_bin(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 500)
    spread_scores = (rng.random(500) + 0.5 * labels) / 1.5
    scores_by_model = {"spread": spread_scores, "crowded": 0.3 + spread_scores * 1e-9}
    scores_df = make_holdout_df(
        spark,
        *(
            (1, name, zip(labels.tolist(), scores.tolist()))
            for name, scores in scores_by_model.items()
        ),
    )
    actual = dict(
        collect_sorted(
            evaluation.binned_auc(scores_df, ["model_name"], 0.002),
            "model_name",
            "auc_roc",
        )
    )
    assert actual == pytest.approx(
        {
            name: pairwise_auc(labels, scores)
            for name, scores in scores_by_model.items()
        },
        abs=0.002,
    )


def test_weekly_live_auc_is_within_tolerance(spark, data_dir):
    predictions = (
        pd.read_parquet(f"{data_dir}/prediction_log.parquet")
        .drop_duplicates()
        .query("isfraud in (0, 1)")
    )
    week_starts = (
        predictions["scored_at"]
        - pd.to_timedelta(predictions["scored_at"].dt.weekday, unit="D")
    ).dt.date
    weekly_groups = dict(iter(predictions.groupby(["model_name", week_starts])))
    results = jobs.live_auc_approx(spark, data_dir).collect()
    assert len(results) == len(weekly_groups)
    for model_name, week_start, n_fraud, n_legit, auc_roc in results:
        group = weekly_groups[model_name, week_start]
        assert (n_fraud, n_fraud + n_legit) == (group["isfraud"].sum(), len(group))
        exact_auc = (
            pairwise_auc(group["isfraud"], group["score"])
            if n_fraud and n_legit
            else None
        )
        assert auc_roc == pytest.approx(exact_auc, abs=0.002)


@pytest.mark.parametrize("range_rows", [200, 1_000_000])
def test_staged_average_precision_is_exact_with_about_one_curve_point_per_fraud(
    spark, monkeypatch, range_rows
):
    stumps = [
        [Node(f"x{n}", 0.5, 1, 2, 1), Node(leaf_value=0.0), Node(leaf_value=0.6**n)]
        for n in range(10)
    ]
    feature_exprs = (f"DOUBLE(pmod(hash(id, {n}), 2)) AS x{n}" for n in range(10))
    df = spark.range(1000).selectExpr("INT(id % 50 = 0) AS isfraud", *feature_exprs)
    models = [TreeModel("stumps", stumps)]
    point_counts = []

    def counted_curve_spy(points_df, keys):
        point_counts.extend(
            count for _, count in points_df.groupBy(keys).count().collect()
        )
        return evaluation.counted_curve(points_df, keys)

    monkeypatch.setattr(stages, "ROWS_PER_RANGE", range_rows)
    monkeypatch.setattr(stages, "counted_curve", counted_curve_spy)
    actual = [
        auc_pr
        for _, auc_pr in collect_sorted(stages.average_precision_by_stage(df, models))
    ]
    labels, margins = map(
        np.array,
        zip(
            *collect_sorted(with_margins(df, models, staged=True), "isfraud", "margins")
        ),
    )
    expected = [
        np.mean(
            [
                labels[stage_margins >= score].mean()
                for score in stage_margins[labels == 1]
            ]
        )
        for stage_margins in margins.T
    ]
    assert actual == pytest.approx(expected, abs=1e-12) and max(point_counts) <= 20 + 5
