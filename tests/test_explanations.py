"""Tests for tree scoring and Shapley values against reference implementations, and for their derived tables."""

import itertools
import json
import math

import numpy as np
import pandas as pd
import pytest
from riskloom.operators.trees import Node, TreeModel, with_score
from riskloom.plans.drift import model_feature_drift
from riskloom.sources.folders import Folder
from riskloom.sources.sinks import Table
from tests.support import NAN, make_df, to_pandas


def coalition_value(tree, row, coalition, node_index=0) -> float:
    node = tree[node_index]
    if node.split_feature is None:
        return node.leaf_value
    if node.split_feature not in coalition:
        children = (node.yes_node, node.no_node)
        return (
            sum(
                tree[child].cover * coalition_value(tree, row, coalition, child)
                for child in children
            )
            / node.cover
        )
    value = row[node.split_feature]
    child = (
        node.missing_node
        if pd.isna(value)
        else node.yes_node if value < node.threshold else node.no_node
    )
    return coalition_value(tree, row, coalition, child)


def brute_force_shapley(model: TreeModel, row) -> list[float]:
    shap_values = dict.fromkeys(model.features, 0.0)
    for tree in model.trees:
        features = TreeModel("", [tree]).features
        coalitions = [
            frozenset(subset)
            for size in range(len(features) + 1)
            for subset in itertools.combinations(features, size)
        ]
        coalition_values = {
            coalition: coalition_value(tree, row, coalition) for coalition in coalitions
        }
        for coalition in coalitions:
            for feature in coalition:
                marginal_contribution = (
                    coalition_values[coalition]
                    - coalition_values[coalition - {feature}]
                )
                shap_values[feature] += marginal_contribution / (
                    len(coalition) * math.comb(len(features), len(coalition))
                )
    return list(shap_values.values())


def make_random_tree(rng, depth: int) -> list[Node]:
    """Build a random tree that may split on the same feature several times along one path."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append(Node(leaf_value=rng.normal(), cover=float(rng.integers(1, 50))))
        if remaining_depth and (node_index == 0 or rng.random() < 0.8):
            yes_node = build_subtree(remaining_depth - 1)
            no_node = build_subtree(remaining_depth - 1)
            feature = "abcdef"[rng.integers(6)]
            threshold = float(rng.integers(1, 4))
            cover = nodes[yes_node].cover + nodes[no_node].cover
            nodes[node_index] = Node(
                feature,
                threshold,
                yes_node,
                no_node,
                (yes_node, no_node)[rng.integers(2)],
                cover=cover,
            )
        return node_index

    build_subtree(depth)
    return nodes


@pytest.fixture(scope="module")
def small_case(spark):
    rng = np.random.default_rng(6)
    model = TreeModel(
        "made_up", [make_random_tree(rng, depth) for depth in (0, 1, 3, 6, 6)]
    )
    values = [0.0, 1.0, 2.0, 3.0, None, NAN]
    rows = [
        {"transactionid": n} | {name: values[rng.integers(6)] for name in "abcdef"}
        for n in range(25)
    ]
    return (
        model,
        rows,
        make_df(
            spark,
            "transactionid bigint, " + ", ".join(f"{name} double" for name in "abcdef"),
            rows,
        ),
    )


def test_model_save_load_round_trip(spark, small_case, tmp_path):
    small_case[0].save(Folder(spark, str(tmp_path)))
    assert TreeModel.load(Folder(spark, str(tmp_path))) == small_case[0]
