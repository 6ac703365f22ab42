"""Tests that large datasets train on compact blocks of binned features and produce the same trees as MLlib."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from riskloom.operators import boosting, training
from riskloom.operators.matrix import FeatureMatrix
from riskloom.operators.sampling import ClassSizes
from riskloom.session import get_shared_root
from riskloom.sources.folders import Folder
from tests.support import SMALL_MODEL_SETTINGS


def uniform(seed: int) -> str:
    return f"(xxhash64(id, {seed}) / {2.0**63}D)"


def make_mixed_matrix(spark, first_id: int, n_rows: int) -> FeatureMatrix:
    """Build a synthetic matrix with continuous, sparse, low-cardinality, duplicate and constant features."""
    a, b, c, d, noise = map(uniform, range(5))
    feature_exprs = {
        "a": a,
        "gappy": f"IF({d} > 0.3, {b}, 0)",
        "few": f"rint(2 * {c})",
        "copy": a,
        "flat": "1D",
        "d": d,
    }
    df = spark.range(first_id, first_id + n_rows, numPartitions=2).selectExpr(
        "IF(id % 4 > 0, id, NULL) AS transactionid",
        "IF(id % 4 > 0, NULL, id + 1) AS synthetic_no",
        f"INT({a} + {b} + {c} + 2 * {noise} > 1.2) AS isfraud",
        f"array({', '.join(feature_exprs.values())}) AS features",
    )
    return FeatureMatrix(df, list(feature_exprs))


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(training, "MAX_ROWS_PER_TASK", 6000)
    monkeypatch.setattr(training, "release_unused_files", lambda _: None)


def assert_fit_matches_mllib(
    recipe, train_matrix, validation_matrix, settings
) -> training.Fit:
    binned_fit = training.fit(
        recipe,
        *training.materialize_training_data(
            training.MODEL_SUITE, train_matrix, validation_matrix, settings
        ),
        settings,
    )
    mllib_fit = training.fit(
        recipe,
        training.Examples.of(train_matrix),
        training.Examples.of(validation_matrix),
        settings,
    )
    assert binned_fit.offered == mllib_fit.offered
    for actual_tree, expected_tree in zip(
        binned_fit.model.trees, mllib_fit.model.trees, strict=True
    ):
        assert [node[:5] for node in actual_tree] == [
            node[:5] for node in expected_tree
        ]
        node_stats = (
            [(node.leaf_value or 0.0, node.cover) for node in tree]
            for tree in (actual_tree, expected_tree)
        )
        np.testing.assert_allclose(*node_stats, rtol=1e-9, atol=1e-8)
    return binned_fit


@pytest.mark.parametrize(
    "recipe", [training.BOOST_PLAIN, training.HYBRID], ids=lambda recipe: recipe.name
)
def test_binned_trees_match_mllib(spark, monkeypatch, recipe):
    monkeypatch.setattr(boosting, "TREES_PER_CACHE", 2)
    assert_fit_matches_mllib(
        recipe,
        make_mixed_matrix(spark, 0, 16_000),
        make_mixed_matrix(spark, 20_000, 100),
        SMALL_MODEL_SETTINGS,
    )


def test_early_stopping_matches_mllib_with_hundreds_of_bins(spark):
    settings = replace(SMALL_MODEL_SETTINGS, trees=12, depth=2, rate=0.9, bins=300)
    matrices = make_mixed_matrix(spark, 0, 7000), make_mixed_matrix(spark, 20_000, 100)
    assert (
        len(
            assert_fit_matches_mllib(
                training.EARLY_WEIGHTED, *matrices, settings
            ).model.trees
        )
        < 12
    )


def test_large_fit_stores_about_one_byte_per_feature_value(
    spark, tmp_path, monkeypatch
):
    n_rows, n_features = 200_000, 20
    features_expr = f"array({', '.join(map(uniform, range(n_features)))}) AS features"
    df = spark.range(n_rows).selectExpr(
        "id AS transactionid", "INT(id % 2) AS isfraud", features_expr
    )
    shared_root = Path(urlparse(get_shared_root(spark)).path)
    existing_files = set(shared_root.rglob("part-*"))

    def abort_with_sizes(_, examples, *__):
        raise InterruptedError(
            examples.sizes,
            sum(
                f.stat().st_size
                for f in set(shared_root.rglob("part-*")) - existing_files
            ),
        )

    monkeypatch.setattr(training, "MAX_ROWS_PER_TASK", 100_000)
    monkeypatch.setattr(training, "fit", abort_with_sizes)
    matrix = FeatureMatrix(df, [f"v{i}" for i in range(n_features)])
    with pytest.raises(InterruptedError) as exc_info:
        training.fit_and_save(
            [training.HYBRID],
            matrix,
            None,
            SMALL_MODEL_SETTINGS,
            Folder(spark, str(tmp_path)),
        )
    class_sizes, stored_bytes = exc_info.value.args
    assert (
        class_sizes == ClassSizes(100_000, 100_000)
        and 0 < stored_bytes < 1.5 * n_rows * n_features
    )
