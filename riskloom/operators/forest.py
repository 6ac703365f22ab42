"""Random forest on binned rows (Breiman, 2001), matching the splits and sampling of MLlib's ``RandomForestClassifier``.

All trees are trained in parallel. Each Spark job builds per-block weighted class histograms for the pending nodes,
shuffles and sums them by tree, and collects only the best splits. Floating-point rounding decides between equally good
splits, so blocks are always summed in storage order, making the forest independent of the cluster and task scheduling.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_first,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from riskloom.operators.binning import BinnedExamples, Bins, ClassWeights
from riskloom.operators.boosting import (
    Path,
    histogram_task_count,
    sample_feature_subsets,
)

# Maximum number of histogram cells per block (256 MB). Remaining nodes are deferred to the next job.
CELLS_PER_JOB = 2**25

_DRAWS_PER_BATCH = 100_000
# Sampled positions are sent modulo this value, since both the JVM and Python cache such small integers. Positions are
# recovered from the deltas: the probability of this many consecutive unsampled positions is below 1e-55.
_CYCLE = 128


class _SplitRequest(NamedTuple):
    """A node awaiting a split, with its candidate features."""

    path: Path
    masses: Sequence[float]
    offered: list[int]


class _Split(NamedTuple):
    """A split after a feature's ``last_cell``. ``sides`` holds the class totals of the left and right children."""

    gain: float
    place: int
    last_cell: int
    sides: list[list[float]]


@dataclass
class _Branch:
    """A decision tree node. For non-root nodes, ``masses`` holds the total weight of each class."""

    path: Path = ()
    masses: Sequence[float] = ()
    split: _Split | None = None
    children: list["_Branch"] = field(default_factory=list)

    def add_gains(self, gains: np.ndarray) -> set[int]:
        """Accumulate per-feature gains of splits that can change the prediction, and return the leaf predictions."""
        if not self.children:
            return {np.argmax(self.masses)} if self.masses else set()
        predictions = set().union(*(child.add_gains(gains) for child in self.children))
        if len(predictions) > 1:
            gains[self.split.place] += self.split.gain
        return predictions


class _Packed(NamedTuple):
    """A zstd-compressed NumPy array."""

    content: bytes
    shape: tuple[int, ...]
    kind: np.dtype

    @classmethod
    def of(cls, matrix: np.ndarray) -> "_Packed":
        return cls(
            pa.compress(matrix.tobytes(), "zstd", asbytes=True),
            matrix.shape,
            matrix.dtype,
        )

    def matrix(self) -> np.ndarray:
        content = pa.decompress(
            self.content, math.prod(self.shape) * self.kind.itemsize, "zstd"
        )
        return np.frombuffer(content, self.kind).reshape(self.shape)


def _draw_bootstrap_counts(blocks: DataFrame, n_trees: int, seed: int) -> DataFrame:
    """Return each partition's bootstrap counts (``times``) per row and tree, omitting trailing zeros."""
    spark = blocks.sparkSession
    jvm = blocks.sparkSession._jvm
    rows = blocks.select(explode(sequence(lit(1), length("labels"))))._jdf
    # Split the query plan, or Spark would hold a block's entire output from both explodes in memory at once.
    rows = DataFrame(
        spark._jsparkSession.createDataFrame(rows.javaRDD(), rows.schema()), spark
    )
    candidates = rows.select(
        explode(array_repeat(lit(0), n_trees)), monotonically_increasing_id() % _CYCLE
    )
    # The JVM's sampleByKey is the only Spark sampler that selects the same rows as MLlib.
    encoders = jvm.org.apache.spark.sql.Encoders
    keyed_rdd = getattr(candidates._jdf, "as")(
        encoders.tuple(encoders.INT(), encoders.LONG())
    ).javaRDD()
    sampled_rdd = jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(
        keyed_rdd
    ).sampleByKey(True, {0: 1.0}, seed + 1)

    def count_samples(
        partition_id: int, positions: Iterable[int]
    ) -> Iterator[tuple[int, bytes, int]]:
        counts, positions = bytearray(1), iter(positions)
        while batch := bytes(islice(positions, _DRAWS_PER_BATCH)):
            deltas = (
                np.diff(
                    np.frombuffer(batch, np.uint8),
                    prepend=np.uint8((len(counts) - 1) % _CYCLE),
                )
                % _CYCLE
            )
            batch_counts = np.bincount(deltas.cumsum(dtype=np.intp)).astype(np.uint8)
            batch_counts[0] += counts.pop()
            counts += batch_counts.tobytes()
        yield partition_id, pa.compress(counts, "zstd", asbytes=True), len(counts)

    counts_rdd = RDD(
        jvm.SerDeUtil.javaToPython(sampled_rdd.values()), spark.sparkContext
    ).mapPartitionsWithIndex(count_samples)
    return spark.createDataFrame(counts_rdd, "task int, times binary, n_times bigint")


def _attach_bootstrap_counts(
    stored: Iterable[Row],
    bins: Bins,
    places: Sequence[int],
    weights: ClassWeights,
    n_trees: int,
) -> Iterator[tuple[int, _Packed, _Packed]]:
    """Yield each block's number, cells per feature and bootstrap counts per tree. A cell is ``2 * bin + label``."""
    cuts = bins.cuts[weights]
    cell_dtype = np.min_scalar_type(2 * max(map(len, cuts)) + 1)
    code_to_cell = [
        2 * feature_cuts.searchsorted(np.append(edges, np.nan)).astype(cell_dtype)
        for feature_cuts, edges in zip(cuts, bins.edges)
    ]
    for row in stored:
        if row["times"] is not None:
            remaining_counts = _Packed(
                row["times"], (row["n_times"],), np.dtype(np.uint8)
            ).matrix()
            continue
        labels, codes = bins.unpack(row)
        cells = np.array(
            [
                code_to_cell[feature_idx].take(codes[feature_idx])
                for feature_idx in places
            ]
        )
        cells += labels.astype(cell_dtype)
        block_counts, remaining_counts = np.split(
            remaining_counts, [len(labels) * n_trees]
        )
        counts = np.pad(
            block_counts, (0, len(labels) * n_trees - len(block_counts))
        ).reshape(-1, n_trees)
        yield row["block_no"], _Packed.of(cells), _Packed.of(
            np.ascontiguousarray(counts.T)
        )


@contextmanager
def _cache_bagged_blocks(
    training: BinnedExamples, n_trees: int, seed: int
) -> Iterator[RDD]:
    """Yield the blocks with their bootstrap counts, cached until the context exits."""
    partition_id = spark_partition_id().alias("task")
    blocks = training.blocks.select(
        partition_id, monotonically_increasing_id().alias("block_no"), "labels", "codes"
    )
    counts_df = _draw_bootstrap_counts(training.blocks, n_trees, seed)
    partitioned_df = blocks.unionByName(
        counts_df, allowMissingColumns=True
    ).repartitionById(histogram_task_count(training), "task")
    sorted_rdd = partitioned_df.sortWithinPartitions(
        "task", asc_nulls_first("block_no")
    ).rdd
    weights = training.sizes.balanced_weights
    attach_counts = partial(
        _attach_bootstrap_counts,
        bins=training.bins,
        places=training.places,
        weights=weights,
        n_trees=n_trees,
    )
    bagged_rdd = sorted_rdd.mapPartitions(attach_counts).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        yield bagged_rdd
    finally:
        bagged_rdd.unpersist(blocking=True)
        sorted_rdd.cleanShuffleDependencies(blocking=True)


def _compute_histograms(
    block: tuple[int, _Packed, _Packed],
    questions: Mapping[int, Sequence[_SplitRequest]],
    widths: Sequence[int],
    weights: ClassWeights,
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield the concatenated weighted histograms of each pending node's candidate features, keyed by tree and block."""
    block_no, cells, counts = block[0], *(list(packed.matrix()) for packed in block[1:])
    row_weights = np.take(weights, cells[0] % 2)
    for tree_no, requests in questions.items():
        rows_by_path = {(): np.flatnonzero(counts[tree_no] > 0)}
        histograms = []
        for path, _, candidate_features in requests:
            for depth, (feature_idx, last_cell, goes_left) in enumerate(path):
                if path[: depth + 1] not in rows_by_path:
                    rows = rows_by_path[path[:depth]]
                    rows_by_path[path[: depth + 1]] = rows.compress(
                        (cells[feature_idx].take(rows) <= last_cell) == goes_left
                    )
            rows = rows_by_path[path]
            sample_weights = counts[tree_no].take(rows) * row_weights.take(rows)
            histograms += [
                np.bincount(
                    cells[feature_idx].take(rows), sample_weights, widths[feature_idx]
                )
                for feature_idx in candidate_features
            ]
        yield (tree_no, block_no), np.concatenate(histograms, dtype=float)


def _gini_impurity(class_totals: np.ndarray) -> np.ndarray:
    """Compute Gini impurity from the total weight of each class."""
    proportions = class_totals / class_totals.sum(axis=-1, keepdims=True)
    return (
        1
        - proportions[..., 0] * proportions[..., 0]
        - proportions[..., 1] * proportions[..., 1]
    )


def _best_split(
    histograms: Sequence[np.ndarray],
    request: _SplitRequest,
    weights: ClassWeights,
    min_leaf_rows: int,
) -> _Split | None:
    """Return the split with the largest impurity decrease, if any. Ties go to the first candidate."""
    padded = np.zeros((len(histograms), max(map(len, histograms)), 2))
    for padded_row, histogram in zip(padded, histograms):
        padded_row[: len(histogram)] = histogram
    left = padded.cumsum(axis=1)
    child_totals = np.array([left, left[:, -1:] - left])
    candidate_indices, bin_indices = np.nonzero(
        np.rint(child_totals / weights).sum(axis=-1).min(axis=0) >= min_leaf_rows
    )
    if not len(candidate_indices):
        return None
    first_splittable = next(
        i for i, histogram in enumerate(histograms) if len(histogram) > 1
    )
    parent_totals = np.array(
        request.masses or child_totals[:, first_splittable, 0].sum(axis=0)
    )
    child_totals = child_totals[:, candidate_indices, bin_indices]
    child_weights = child_totals.sum(axis=-1)
    weighted_impurity = (
        child_weights / child_weights.sum(axis=0) * _gini_impurity(child_totals)
    )
    gains = _gini_impurity(parent_totals) - weighted_impurity[0] - weighted_impurity[1]
    if gains[best := gains.argmax()] <= 0:
        return None
    feature_idx = request.offered[candidate_indices[best]]
    last_cell = 2 * int(bin_indices[best]) + 1
    return _Split(
        float(gains[best] * parent_totals.sum()),
        feature_idx,
        last_cell,
        child_totals[:, best].tolist(),
    )


def _find_best_splits(
    by_tree_and_block: Iterable[tuple[tuple[int, int], np.ndarray]],
    questions: Mapping[int, Sequence[_SplitRequest]],
    widths: Sequence[int],
    weights: ClassWeights,
    min_leaf_rows: int,
) -> Iterator[tuple[tuple[int, Path], _Split | None]]:
    """Yield the best split for each pending node, keyed by tree and path."""
    for tree_no, records in groupby(by_tree_and_block, lambda record: record[0][0]):
        remaining = sum(histograms for _, histograms in records).reshape(-1, 2)
        for request in questions[tree_no]:
            *histograms, remaining = np.split(
                remaining,
                np.cumsum(
                    [widths[feature_idx] // 2 for feature_idx in request.offered]
                ),
            )
            yield (tree_no, request.path), _best_split(
                histograms, request, weights, min_leaf_rows
            )


def _take_node_batch(
    node_stack: list[tuple[int, _Branch]],
    feature_subsets: Iterator[list[int]],
    widths: Sequence[int],
) -> dict[int, list[tuple[_Branch, list[int]]]]:
    """Pop as many nodes as fit in one job, and return them with their candidate features, grouped by tree."""
    batch, n_cells = defaultdict(list), 0
    while node_stack:
        candidate_features = next(feature_subsets)
        n_cells += sum(widths[feature_idx] for feature_idx in candidate_features)
        if batch and n_cells > CELLS_PER_JOB:
            break
        tree_no, node = node_stack.pop()
        batch[tree_no].append((node, candidate_features))
    return batch


def _grow(
    training: BinnedExamples, n_trees: int, depth: int, min_leaf_rows: int, seed: int
) -> list[_Branch]:
    spark = training.blocks.sparkSession
    weights = training.sizes.balanced_weights
    widths = [
        2 * (len(training.bins.cuts[weights][feature_idx]) + 1)
        for feature_idx in training.places
    ]
    subset_size = math.ceil(math.sqrt(len(widths))) if n_trees > 1 else len(widths)
    feature_subsets = sample_feature_subsets(spark, len(widths), subset_size, seed)
    roots = [_Branch() for _ in range(n_trees)]
    n_partitions = training.blocks.rdd.getNumPartitions()
    node_stack = list(enumerate(roots)) if depth else []
    with _cache_bagged_blocks(training, n_trees, seed) as blocks:
        while nodes := _take_node_batch(node_stack, feature_subsets, widths):
            requests = {
                tree_no: [
                    _SplitRequest(node.path, node.masses, candidate_features)
                    for node, candidate_features in tree_nodes
                ]
                for tree_no, tree_nodes in nodes.items()
            }
            shared_kwargs = {
                "questions": requests,
                "widths": widths,
                "weights": weights,
            }
            histograms = blocks.flatMap(partial(_compute_histograms, **shared_kwargs))
            by_tree = histograms.repartitionAndSortWithinPartitions(
                min(n_partitions, n_trees), itemgetter(0)
            )
            find_splits = partial(
                _find_best_splits, **shared_kwargs, min_leaf_rows=min_leaf_rows
            )
            splits = by_tree.mapPartitions(find_splits).collectAsMap()
            # Feature subsets are sampled sequentially, so visit the trees in Scala Map iteration order, as MLlib does.
            tree_order = (
                spark._jvm.PythonUtils.toScalaMap(dict.fromkeys(sorted(nodes), 0))
                .keys()
                .mkString(" ")
            )
            for tree_no in map(int, tree_order.split()):
                for node, _ in nodes[tree_no]:
                    if split := splits[tree_no, node.path]:
                        paths = [
                            (*node.path, (split.place, split.last_cell, goes_left))
                            for goes_left in (True, False)
                        ]
                        node.split, node.children = split, list(
                            map(_Branch, paths, split.sides)
                        )
                    node_stack += [
                        (tree_no, child)
                        for child in node.children
                        if len(child.path) < depth and all(child.masses)
                    ]
    return roots


def compute_feature_importances(
    training: BinnedExamples, n_trees: int, depth: int, min_leaf_rows: int, seed: int
) -> np.ndarray:
    """Compute normalised Gini importances, using balanced class weights and equal weight for each tree that splits."""
    importances = np.zeros(len(training.names))
    for root in _grow(training, n_trees, depth, min_leaf_rows, seed):
        root.add_gains(gains := np.zeros_like(importances))
        importances += gains / (gains.sum() or 1)
    return importances / (importances.sum() or 1)
