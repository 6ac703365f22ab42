"""Gradient-boosted trees stored as flat node arrays, with monotonic constraints, which MLlib does not support."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_N_BINS = 64
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees, one per array row, in heap order: node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its ``feature`` value exceeds the node's ``threshold``, which is infinite for nodes that do
    not split. The log-odds of label 1 are ``base`` plus the sum of the ``leaf`` values reached.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 per row. Traversal is level by level, vectorized over rows and trees."""
        tree_idx = np.arange(len(self.leaf))
        n_internal = self.feature.shape[1]
        nodes = np.zeros((len(features), len(tree_idx)), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(features, self.feature[tree_idx, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.threshold[tree_idx, nodes])
        return sigmoid(self.base + self.leaf[tree_idx, nodes - n_internal].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_monotonic_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    n_trees: int,
    depth: int,
    rate: float,
) -> FlatTrees:
    """Fit trees by Newton boosting of the logistic loss on quantile histograms.

    Predictions are non-decreasing in features with constraint 1 and non-increasing in those with -1; 0 means
    unconstrained. Unless both classes are present, no trees are fitted and the model predicts the base score.
    """
    base_score = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n_trees = n_trees if 0 < labels.sum() < len(labels) else 0
    n_internal = 2**depth - 1
    shape = (n_trees, n_internal)
    trees = FlatTrees(
        base_score,
        np.zeros(shape, np.int64),
        np.full(shape, np.inf),
        np.zeros((n_trees, n_internal + 1)),
    )
    if not n_trees:
        return trees

    bin_edges = np.array([_compute_bin_edges(column) for column in features.T])
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, features.T, strict=True)]
    )
    log_odds = np.full(len(labels), base_score)
    for i in range(n_trees):
        probs = sigmoid(log_odds)
        split_feature, split_bin, leaf_values, leaf_idx = _grow(
            bins, labels - probs, probs * (1 - probs), np.array(constraints), depth
        )
        trees.feature[i], trees.threshold[i], trees.leaf[i] = (
            split_feature,
            bin_edges[split_feature, split_bin],
            rate * leaf_values,
        )
        log_odds += rate * leaf_values[leaf_idx]
    return trees


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: half quantiles, half evenly spaced so that splits can also fall between clusters."""
    fractions = np.arange(1, _N_BINS // 2) / (_N_BINS // 2)
    low, high = np.quantile(values, [0.001, 0.999])
    return np.sort(
        [
            *np.quantile(values, fractions),
            *(low + fractions * (high - low)),
            high,
            np.inf,
        ]
    )


def _grow(
    bins: np.ndarray,
    residuals: np.ndarray,
    weights: np.ndarray,
    constraints: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level. Return its split features, split bins, leaf values and each row's leaf index.

    A split on a constrained feature must order its child values according to the constraint. Their midpoint then
    bounds the values in both subtrees, so that deeper splits cannot violate monotonicity.
    """
    n_rows, n_features = bins.shape
    row_node = np.zeros(n_rows, np.int64)
    lower = np.array([-np.inf])
    upper = np.array([np.inf])
    split_features, split_bins = [], []
    for level in range(depth):
        nodes = np.arange(2**level)
        shape = (2**level, n_features, _N_BINS)
        hist_idx = (
            (row_node[:, None] * n_features + np.arange(n_features)) * _N_BINS + bins
        ).ravel()
        child_sums = []
        for stat in (residuals, weights):
            left_sum = (
                np.bincount(hist_idx, np.repeat(stat, n_features), np.prod(shape))
                .reshape(shape)
                .cumsum(axis=2)
            )
            child_sums.append(np.stack([left_sum, left_sum[:, :, -1:] - left_sum]))
        residual_sum = child_sums[0]
        hessian_sum = child_sums[1] + _L2_REGULARIZATION
        values = np.clip(
            residual_sum / hessian_sum, lower[:, None, None], upper[:, None, None]
        )
        gains = (2 * residual_sum * values - hessian_sum * values**2).sum(axis=0)
        is_invalid = (constraints[:, None] * (values[1] - values[0]) < 0) | (
            hessian_sum < 2 * _L2_REGULARIZATION
        ).any(axis=0)
        # The last bin sends every row left. It represents "no split" and is always allowed.
        is_invalid[:, :, -1] = False
        gains = np.where(is_invalid, -np.inf, gains)

        best_feature = gains.max(axis=2).argmax(axis=1)
        gains = gains[nodes, best_feature]
        # Splits separated only by empty bins tie on gain; pick the middle one to leave a margin on both sides.
        best_bin = np.array(
            [
                np.quantile(np.flatnonzero(row == row.max()), 0.5, method="higher")
                for row in gains
            ]
        )
        values = values[:, nodes, best_feature, best_bin]
        direction = constraints[best_feature] * (best_bin < _N_BINS - 1)
        child_sign = np.stack([-direction, direction])
        lower = np.where(child_sign > 0, values.mean(axis=0), lower).T.ravel()
        upper = np.where(child_sign < 0, values.mean(axis=0), upper).T.ravel()
        row_node = 2 * row_node + (
            bins[np.arange(n_rows), best_feature[row_node]] > best_bin[row_node]
        )
        split_features.append(best_feature)
        split_bins.append(best_bin)
    return (
        np.concatenate(split_features),
        np.concatenate(split_bins),
        values.T.ravel(),
        row_node,
    )
