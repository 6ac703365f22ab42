"""Tests that large datasets train the random forest on binned features and match MLlib's feature importances."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from riskloom.operators import binning, forest, training
from riskloom.operators.matrix import FeatureMatrix
from riskloom.plans.training import explain_trained_model, forest_select
from tests.support import SMALL_MODEL_SETTINGS, to_pandas
from tests.test_binned_training import make_mixed_matrix, uniform


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(training, "MAX_ROWS_PER_TASK", 6000)
    monkeypatch.setattr(training, "release_unused_files", lambda _: None)


def forbid_mllib_forest(monkeypatch) -> None:
    monkeypatch.setattr(
        training,
        "RandomForestClassifier",
        lambda **_: pytest.fail("many rows were made vectors"),
    )


def assert_ranking_matches_mllib(matrix, settings, monkeypatch) -> dict[str, float]:
    expected = training.compute_forest_importances(
        training.Examples.of(matrix), settings
    )
    forbid_mllib_forest(monkeypatch)
    binned_examples, _ = training.materialize_training_data(
        training.MODEL_SUITE, matrix, matrix, settings
    )
    assert training.compute_forest_importances(
        binned_examples, settings
    ) == pytest.approx(expected, abs=1e-9)
    return expected


@pytest.mark.parametrize("n_trees, bins", [(1, 300), (3, 32), (40, 32)])
def test_binned_importances_match_mllib(spark, monkeypatch, n_trees, bins):
    monkeypatch.setattr(binning, "BLOCK_ROWS", 2000)
    settings = replace(SMALL_MODEL_SETTINGS, forest_trees=n_trees, bins=bins)
    assert (
        assert_ranking_matches_mllib(
            make_mixed_matrix(spark, 0, 16_000), settings, monkeypatch
        )["flat"]
        == 0
    )


def test_split_tie_breaking_matches_mllib(spark, monkeypatch):
    step_features = {
        f"steps_{n}": f"DOUBLE(floor({n} * {uniform(0)}))" for n in (1, 2, 4, 8)
    }
    label_expr = f"INT({uniform(0)} + 2 * {uniform(1)} > 1)"
    features_expr = f"array({', '.join(step_features.values())})"
    df = (
        spark.range(16_000)
        .selectExpr("id", label_expr, features_expr)
        .toDF("transactionid", "isfraud", "features")
    )
    assert_ranking_matches_mllib(
        FeatureMatrix(df, list(step_features)),
        replace(SMALL_MODEL_SETTINGS, forest_trees=20),
        monkeypatch,
    )


def test_nodes_over_memory_limit_are_deferred_to_next_job(spark, monkeypatch):
    monkeypatch.setattr(forest, "CELLS_PER_JOB", 2**17)
    monkeypatch.setattr(
        training,
        "RandomForestClassifier",
        partial(training.RandomForestClassifier, maxMemoryInMB=1),
    )
    assert_ranking_matches_mllib(
        make_mixed_matrix(spark, 0, 16_000),
        replace(SMALL_MODEL_SETTINGS, forest_trees=40, bins=200),
        monkeypatch,
    )


def test_forest_without_splits_has_zero_importances(spark, monkeypatch):
    df = spark.range(7000).selectExpr(
        "id AS transactionid", "INT(id % 9 = 0) AS isfraud", "array(0D) AS features"
    )
    assert assert_ranking_matches_mllib(
        FeatureMatrix(df, ["flat"]), SMALL_MODEL_SETTINGS, monkeypatch
    ) == {"flat": 0}


def test_feature_selection_uses_binned_forest_for_large_input(
    spark, payments_dir, monkeypatch
):
    monkeypatch.setattr(training, "MAX_ROWS_PER_TASK", 1000)
    forbid_mllib_forest(monkeypatch)
    ranking = (
        forest_select(spark, payments_dir, settings=SMALL_MODEL_SETTINGS)
        .orderBy("feature_rank")
        .collect()
    )
    assert ranking[0]["feature"] in ("c1", "c2") and sum(
        row["importance"] for row in ranking
    ) == pytest.approx(1)


def test_binned_model_explains_every_payment_in_large_input(
    spark, payments_dir, monkeypatch
):
    monkeypatch.setattr(training, "MAX_ROWS_PER_TASK", 1000)
    forbid_mllib_forest(monkeypatch)
    explanations = to_pandas(
        explain_trained_model(spark, payments_dir, settings=SMALL_MODEL_SETTINGS)
    )
    assert sorted(explanations.transactionid) == list(range(1, 1501))
    np.testing.assert_allclose(
        1 / (1 + np.exp(-explanations.base_value - explanations.phi_sum)),
        explanations.fraud_probability,
        atol=1e-8,
    )
