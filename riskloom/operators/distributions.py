"""Compute the distributions of many numeric columns at once, as counts per ``(feature, value)``.

Counts are pre-aggregated before the shuffle, so a heavily skewed value costs one row per task. Exact
percentiles are then derived from cumulative counts, and no task ever holds an entire column.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    expr,
    lit,
    transform,
)

from riskloom.frames import materialised, union_all
from riskloom.functions.arrow import to_matrix
from riskloom.functions.wide import (
    typed_array,
    as_double,
    string_array_literal,
    split_column_batches,
)

DECILES = 10

Tables = DataFrame | Sequence[DataFrame]


def _pack_features(
    tables: Tables, features: Sequence[str]
) -> Iterator[tuple[DataFrame, list[int]]]:
    """Yield each batch of features as a DataFrame with one ``cells`` array, along with their indices in ``features``."""
    for df in [tables] if isinstance(tables, DataFrame) else tables:
        columns = set(df.columns)
        for feature_indices in split_column_batches(
            [idx for idx, name in enumerate(features) if name in columns]
        ):
            yield df.select(
                typed_array(as_double(features[idx]) for idx in feature_indices).alias(
                    "cells"
                )
            ), feature_indices


def cells(tables: Tables, features: Sequence[str]) -> DataFrame:
    """Unpivot to one ``(place, value)`` row per non-missing value, where ``place`` is the index in ``features``.

    The features may be spread across several tables.
    """
    exploded_df = union_all(
        packed_df.selectExpr("posexplode(cells) AS (offset, value)").selectExpr(
            f"CAST(array({', '.join(map(str, feature_indices))}) AS ARRAY<INT>)[offset] AS place",
            "value",
        )
        for packed_df, feature_indices in _pack_features(tables, features)
    )
    return exploded_df.where("value IS NOT NULL AND NOT isnan(value)")


def feature_name(features: Sequence[str]) -> Column:
    """Return a ``feature`` column that maps the ``place`` index to its feature name."""
    return string_array_literal(features)[col("place")].alias("feature")


def value_counts(
    datasets: Mapping[str, Tables], features: Sequence[str], rank_error: float = 0.0
) -> DataFrame:
    """Return one row per ``(feature, value)``, with a count column for each named dataset.

    With a nonzero ``rank_error``, each task first merges adjacent values and emits at most about ``1 / rank_error``
    per feature. Totals stay exact, and the error in the empirical CDF is bounded by ``rank_error``.
    """

    def build_weighted_values(dataset_name: str, tables: Tables) -> DataFrame:
        values_df = (
            _build_quantile_summaries(tables, features, rank_error)
            if rank_error
            else cells(tables, features)
        )
        weight = col("weight") if rank_error else lit(1)
        return values_df.select(
            "place",
            "value",
            *(
                (weight if name == dataset_name else lit(0)).alias(name)
                for name in datasets
            ),
        )

    counts_df = (
        union_all(
            build_weighted_values(name, tables) for name, tables in datasets.items()
        )
        .groupBy("place", "value")
        .agg(*(F.sum(name).alias(name) for name in datasets))
    )
    return counts_df.select(feature_name(features), "value", *datasets)


def _compress_weighted_values(
    values: np.ndarray, weights: np.ndarray, rank_error: float
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted, weighted values into buckets of equal weight and represent each bucket by its median."""
    total_weight = int(weights.sum())
    bucket_size = 2 * int(rank_error * total_weight) + 1
    if len(values) * bucket_size <= total_weight or bucket_size == 1:
        return values, weights
    starts = np.arange(0, total_weight, bucket_size)
    bucket_weights = np.minimum(bucket_size, total_weight - starts)
    return (
        values[
            np.searchsorted(
                np.cumsum(weights), starts + bucket_weights // 2, side="right"
            )
        ],
        bucket_weights,
    )


def _build_quantile_summaries(
    tables: Tables, features: Sequence[str], rank_error: float
) -> DataFrame:
    """Build ``(place, value, weight)`` summaries, splitting the error budget evenly between batches and the per-task merge."""

    def make_summariser(feature_indices: Sequence[int]):
        def summarise_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries_by_feature = [[] for _ in feature_indices]
            for batch in batches:
                for column, batch_summaries in zip(
                    to_matrix(batch["cells"]).T.copy(), summaries_by_feature
                ):
                    values_and_counts = np.unique(
                        column[~np.isnan(column)], return_counts=True
                    )
                    batch_summaries.append(
                        _compress_weighted_values(*values_and_counts, rank_error / 2)
                    )
            for feature_idx, batch_summaries in zip(
                feature_indices, summaries_by_feature
            ):
                if batch_summaries:
                    values, weights = map(np.concatenate, zip(*batch_summaries))
                    order = np.argsort(values)
                    values, weights = _compress_weighted_values(
                        values[order], weights[order], rank_error / 2
                    )
                    index_column = np.full(len(values), feature_idx, np.int32)
                    yield pa.record_batch(
                        {"place": index_column, "value": values, "weight": weights}
                    )

        return summarise_partition

    summaries_df = union_all(
        packed_df.mapInArrow(
            make_summariser(feature_indices), "place int, value double, weight bigint"
        )
        for packed_df, feature_indices in _pack_features(tables, features)
    )
    # Materialise the result: a recomputed task may read its rows in a different order and select different values.
    return materialised(summaries_df)


def percentiles(
    percents: Iterable[int], cumulative_count: str, total: str, whole: int = 100
) -> Column:
    """Return an aggregate expression for an array of exact, linearly interpolated percentiles of ``value``.

    ``cumulative_count`` counts the values up to and including the current row's, and ``total`` counts all values.
    ``whole`` is the denominator for ``percents``, e.g. 10 for deciles.
    """

    def build_percentile_sql(percent: int) -> str:
        scaled_rank = f"(({total} - 1) * {percent})"
        low = f"min(IF({total} > 0 AND {cumulative_count} > {scaled_rank} DIV {whole}, value, NULL))"
        high = f"min(IF({total} > 0 AND {cumulative_count} > ({scaled_rank} + {whole - 1}) DIV {whole}, value, NULL))"
        return f"{low} + ({high} - {low}) * ((max({total}) - 1) * {percent} % {whole} / {whole}D)"

    return typed_array(map(build_percentile_sql, percents))


def bin_edges(cumulative_count: str, total: str, n_bins: int = DECILES) -> Column:
    """Return an aggregate expression for distinct quantile bin edges, rounded so float error cannot split tied values."""
    edges = array_compact(
        percentiles(range(n_bins + 1), cumulative_count, total, whole=n_bins)
    )
    return array_distinct(transform(edges, lambda edge: F.round(edge, 9)))


def with_bin_index(df: DataFrame, n_bins: int = DECILES) -> DataFrame:
    """Round ``value`` to the same precision as ``edges`` and add the index of its ``[low, high)`` bin as ``bin_no``.

    The last bin includes its upper edge. ``bin_no`` is null for out-of-range values.
    """
    bin_index_sql = " + ".join(
        f"IF({idx} < size(edges) - 1 AND value >= get(edges, {idx}), 1, 0)"
        for idx in range(1, n_bins)
    )
    bin_no = expr(
        f"IF(value >= get(edges, 0) AND value <= try_element_at(edges, -1), {bin_index_sql or 0}, NULL)"
    )
    return df.withColumn("value", F.round("value", 9)).withColumn("bin_no", bin_no)
