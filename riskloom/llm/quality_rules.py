"""Quality filtering with two fixed thresholds, followed by boosted trees over document statistics."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, explode

from riskloom.frames import materialised
from riskloom.llm.boosting import FlatTrees, fit_monotonic_trees
from riskloom.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from riskloom.llm.statistics import (
    COUNT_NAMES,
    FEATURE_NAMES,
    bounded_sample,
    collect_example_matrix,
    text_statistics,
)
from riskloom.operators.lookup import materialise_for_join

# The score is non-increasing (-1) or non-decreasing (1) in each of these features.
MONOTONIC_CONSTRAINTS = {
    "symbols": -1,
    "capitals": -1,
    "exclamations": -1,
    "repeat_words": -1,
    "dup_lines": -1,
    "stop_words": 1,
}


@dataclass(frozen=True)
class QualityRules:
    """Fitted quality rules. A text must pass both thresholds and get a tree score of at least ``min_score``."""

    trees: FlatTrees
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5

    def judge(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the count columns, ``base_failed``, ``score`` and ``kept``.

        Each text is evaluated independently and in full, without a shuffle. Null or blank texts have no words and fail.
        """
        result_cols = {name: col("found")[name] for name in COUNT_NAMES}
        result_cols |= {name: col(name) for name in ("base_failed", "score", "kept")}
        return restore_passthrough_columns(
            self._judged(docs, text_col), docs, result_cols
        )

    def keep(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the rows that ``judge`` marks as kept, with their original columns."""
        return restore_passthrough_columns(
            self._judged(docs, text_col).where("kept"), docs, {}
        )

    def _judged(self, docs: DataFrame, text_col: str) -> DataFrame:
        # Wrap the statistics in a generator (explode) so they are computed once, however often later filters use them.
        df = alias_passthrough_columns(
            docs,
            found=explode(array(text_statistics(text_col, self.trees.probability))),
        )
        n_words, n_repeats, score = (
            col("found")[name] for name in ("n_words", "n_repeat_words", "score")
        )
        failed = (n_words < self.min_words) | (
            100 * n_repeats > self.max_repeat_percent * n_words
        )
        return df.withColumns(
            {
                "base_failed": failed,
                "score": score,
                "kept": ~failed & (score >= self.min_score),
            }
        )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    monotonic_constraints: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    max_rows: int = 50_000,
    n_trees: int = 40,
    max_depth: int = 3,
    learning_rate: float = 0.3,
) -> QualityRules:
    """Fit the rules on a hash-based sample of at most ``max_rows`` labelled documents. Label 1 is good and 0 is bad.

    Other labels and null ids are ignored, and an id with conflicting labels is treated as bad. If there are no labels,
    the trees accept every text and only the fixed thresholds apply.
    """
    valid = labels.where(col(label_col).isin(0, 1))
    valid = valid.groupBy(col(id_col).alias("id")).agg(
        F.min(label_col).cast("double").alias("label")
    )
    texts = docs.select(id_col, text_col).toDF("id", "text")
    sampled = materialise_for_join(
        bounded_sample(
            materialised(valid.join(texts, "id", "left_semi")),
            max_rows,
            "quality rules",
        )
    )
    features_df = texts.join(sampled, "id").select(
        "id", "label", text_statistics("text")["features"].alias("features")
    )
    examples = bounded_sample(
        materialised(features_df.distinct()), max_rows, "repeated ids"
    )
    matrix = collect_example_matrix(
        examples.select(array_append("features", col("label"))), len(FEATURE_NAMES) + 1
    )
    signs = [int(np.sign(monotonic_constraints.get(name, 0))) for name in FEATURE_NAMES]
    return QualityRules(
        fit_monotonic_trees(
            matrix[:, :-1], matrix[:, -1], signs, n_trees, max_depth, learning_rate
        )
    )
