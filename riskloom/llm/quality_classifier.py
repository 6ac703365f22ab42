"""A quality classifier trained by positive-unlabelled (PU) learning on trusted and unlabelled text.

Unlabelled text is a mixture of positives (good) and negatives (bad). Given the class *prior*, the fraction of
positives, the risk on negatives can be estimated as the loss on unlabelled text minus the prior times the loss on
trusted text. Keeping this estimate non-negative prevents overfitting to the trusted rows (Kiryo et al., 2017).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, floor, lit

from riskloom.llm.boosting import sigmoid
from riskloom.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from riskloom.llm.statistics import (
    FEATURE_NAMES,
    bounded_sample,
    collect_example_matrix,
    text_statistics,
)

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4
_SCORE_BINS = 1000
_PRIOR_CONFIDENCE_DELTA = 0.1


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic model over the text features in ``FEATURE_NAMES``, with the class ``prior`` used to fit it."""

    weights: tuple[float, ...]
    intercept: float
    prior: float

    def probability(self, features: Column) -> Column:
        """Return the probability that a text with this feature array is good."""
        log_odds = sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the ``score`` column, a value from 0 to 1.

        The score depends only on the full text, so identical texts score the same. A null text is scored as empty.
        """
        df = alias_passthrough_columns(
            docs, features=text_statistics(text_col)["features"]
        )
        return restore_passthrough_columns(
            df, docs, {"score": self.probability(col("features"))}
        )


def fit_quality_classifier(
    trusted: DataFrame, unlabelled: DataFrame, max_rows: int = 50_000
) -> QualityClassifier:
    """Fit a classifier by minimising the non-negative PU risk on two materialised tables of ``id`` and ``features``.

    The weights are fitted on a hash-based sample of at most ``max_rows`` from each table. The prior is estimated from
    all rows. If either table is empty, nothing can be learnt and the model scores every text 0.5.
    """
    trusted, unlabelled = (
        df.select("id", "features").dropna(subset="features")
        for df in (trusted, unlabelled)
    )
    x_pos, x_unl = (
        collect_example_matrix(
            bounded_sample(df, max_rows, salt).select("features"), len(FEATURE_NAMES)
        )
        for salt, df in (("trusted", trusted), ("unlabelled", unlabelled))
    )
    if not len(x_pos) or not len(x_unl):
        return QualityClassifier((0.0,) * len(FEATURE_NAMES), 0.0, 0.5)

    def logistic_loss_grad(
        pos_logits: np.ndarray, unl_logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return sigmoid(pos_logits) - 1, sigmoid(unl_logits)

    prior = _estimate_prior(
        QualityClassifier(*_descend(x_pos, x_unl, logistic_loss_grad), 0.5),
        trusted,
        unlabelled,
    )

    def non_negative_risk_grad(
        pos_logits: np.ndarray, unl_logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        negative_class_risk = (
            np.logaddexp(0, unl_logits).mean()
            - prior * np.logaddexp(0, pos_logits).mean()
        )
        if negative_class_risk < 0:
            return prior * sigmoid(pos_logits), -sigmoid(unl_logits)
        return np.full(len(pos_logits), -prior), sigmoid(unl_logits)

    return QualityClassifier(*_descend(x_pos, x_unl, non_negative_risk_grad), prior)


def _descend(
    x_pos: np.ndarray, x_unl: np.ndarray, loss_grad: Callable
) -> tuple[tuple[float, ...], float]:
    """Fit the weights and intercept with Adam on standardised features.

    ``loss_grad`` returns the gradient of the loss with respect to the logits of the positive and unlabelled rows.
    """
    mean = x_unl.mean(axis=0)
    std = np.maximum(x_unl.std(axis=0), 0.01)
    x_pos, x_unl = (
        np.column_stack([(x - mean) / std, np.ones(len(x))]) for x in (x_pos, x_unl)
    )
    weights, first_moment, second_moment = np.zeros((3, x_pos.shape[1]))
    for step in range(1, _TRAINING_STEPS + 1):
        pos_grad, unl_grad = loss_grad(x_pos @ weights, x_unl @ weights)
        gradient = pos_grad @ x_pos / len(x_pos) + unl_grad @ x_unl / len(x_unl)
        gradient[:-1] += _WEIGHT_DECAY * weights[:-1]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * update
    raw_weights = weights[:-1] / std
    return tuple(raw_weights.tolist()), float(weights[-1] - raw_weights @ mean)


def _estimate_prior(
    ranker: QualityClassifier, trusted: DataFrame, unlabelled: DataFrame
) -> float:
    """Estimate the fraction of positives among the unlabelled rows by best-bin estimation (Garg et al., 2021).

    Above a score threshold that almost no negatives reach, the fraction of unlabelled rows equals the prior times the
    fraction of trusted rows. The chosen threshold minimises the upper confidence bound of that ratio.
    """
    score_bin = floor(ranker.probability(col("features")) * _SCORE_BINS).alias("bin")
    binned = trusted.select(lit(0).alias("side"), score_bin).union(
        unlabelled.select(lit(1), score_bin)
    )
    counts = np.zeros((2, _SCORE_BINS + 1))
    for source, bin_idx, count in binned.groupBy("side", "bin").count().collect():
        counts[source, bin_idx] = count
    totals = counts.sum(axis=1, keepdims=True)
    tail_fractions = counts[:, ::-1].cumsum(axis=1) / totals
    pos_tail, unl_tail = tail_fractions[:, tail_fractions[0] > 0]
    margin = np.sqrt(np.log(4 / _PRIOR_CONFIDENCE_DELTA) / (2 * totals)).sum()
    return float(
        np.clip(
            (unl_tail / pos_tail)[np.argmin((unl_tail + margin) / pos_tail)], 0.01, 0.99
        )
    )
