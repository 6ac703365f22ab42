"""Exact average precision after each boosting stage (tree) of a model.

With hundreds of stages there are far more scores than rows, so scores are packed into arrays and shuffled by stage
and score range. Recall only increases at the score of a fraud row, so the curve is reduced to those thresholds.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx, posexplode

from riskloom.frames import materialised
from riskloom.functions.arrow import to_matrix
from riskloom.functions.draws import SEED
from riskloom.operators.evaluation import average_precision, counted_curve
from riskloom.operators.trees import TreeModel, with_margins
from riskloom.schema import LABEL_COL

ROWS_PER_RANGE = 1_000_000

_SAMPLES_PER_RANGE = 100
_BATCHES_PER_CHUNK = 4
_PACKED_SCHEMA = (
    "stage int, range_no int, score array<double>, frauds array<int>, legit array<int>"
)
_POINTS_SCHEMA = "stage int, score double, frauds bigint, legit bigint"


def average_precision_by_stage(
    labelled_df: DataFrame, models: Sequence[TreeModel]
) -> DataFrame:
    """Return ``(stage, auc_pr)`` for rows labelled 0 or 1. Stages are numbered from 0 across all the models' trees."""
    margins_df = with_margins(labelled_df, models, staged=True).select(
        (col(LABEL_COL) == 1).alias("is_fraud"), "margins"
    )
    packed = margins_df.mapInArrow(
        partial(_pack_score_counts, _compute_range_boundaries(labelled_df, models)),
        _PACKED_SCHEMA,
    )
    curve_points = materialised(
        packed.groupBy("stage", "range_no").applyInArrow(
            _compute_recall_steps, _POINTS_SCHEMA
        )
    )
    return (
        counted_curve(curve_points, ["stage"])
        .groupBy("stage")
        .agg(average_precision().alias("auc_pr"))
    )


def _compute_range_boundaries(
    labelled_df: DataFrame, models: Sequence[TreeModel]
) -> dict[int, list[float]]:
    """Estimate each stage's score quantiles from a sample. They only affect task sizes, never the result."""
    n_ranges = math.ceil(labelled_df.count() / ROWS_PER_RANGE)
    if n_ranges < 2:
        return {}
    sample_df = with_margins(
        labelled_df.sample(_SAMPLES_PER_RANGE / ROWS_PER_RANGE, SEED),
        models,
        staged=True,
    )
    quantiles = percentile_approx("score", [i / n_ranges for i in range(1, n_ranges)])
    return dict(
        sample_df.select(posexplode("margins").alias("stage", "score"))
        .groupBy("stage")
        .agg(quantiles)
        .collect()
    )


def _pack_score_counts(
    cuts: Mapping[int, list[float]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each chunk of batches, emit one row per stage and score range with its distinct scores and class counts."""
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        is_fraud = np.concatenate(
            [batch["is_fraud"].to_numpy(zero_copy_only=False) for batch in chunk]
        )
        for stage, batch_margins in enumerate(
            zip(*(to_matrix(batch["margins"]).T for batch in chunk if len(batch)))
        ):
            margins = np.concatenate(batch_margins)
            has_score = ~np.isnan(margins)
            scores, counts = np.unique(margins[has_score], return_counts=True)
            fraud_counts = np.bincount(
                np.searchsorted(scores, margins[has_score & is_fraud]),
                minlength=len(scores),
            )
            range_ids, offsets = np.unique(
                np.searchsorted(cuts.get(stage, []), scores), return_index=True
            )
            to_list_array = partial(
                pa.ListArray.from_arrays,
                np.append(offsets, len(scores)).astype(np.int32),
            )
            yield pa.record_batch(
                {
                    "stage": np.full(len(range_ids), stage, np.int32),
                    "range_no": range_ids.astype(np.int32),
                    "score": to_list_array(scores),
                    "frauds": to_list_array(fraud_counts.astype(np.int32)),
                    "legit": to_list_array((counts - fraud_counts).astype(np.int32)),
                }
            )


def _compute_recall_steps(packed: pa.Table) -> pa.Table:
    """Aggregate one score range into curve points, using its fraud scores and its minimum score as thresholds.

    Each row is counted at the highest threshold that does not exceed its score.
    """
    scores, fraud_counts, legit_counts = (
        pc.list_flatten(packed[name]).to_numpy()
        for name in ("score", "frauds", "legit")
    )
    thresholds = np.unique(np.append(scores[fraud_counts > 0], scores.min()))
    threshold_indices = np.searchsorted(thresholds, scores, side="right") - 1
    return pa.table(
        {
            "stage": pa.repeat(packed["stage"][0], len(thresholds)),
            "score": thresholds,
            "frauds": np.bincount(threshold_indices, fraud_counts).astype(np.int64),
            "legit": np.bincount(threshold_indices, legit_counts).astype(np.int64),
        }
    )
