"""Gradient boosting on binned rows (Friedman, 2002), matching the loss, splits and sampling of MLlib's ``GBTClassifier``.

Each tree level is one Spark job that aggregates histograms. Only the smaller of two sibling nodes is counted, and
each feature's most frequent bin is skipped; the rest is derived by histogram subtraction. All sums are integers, so
neither subtraction nor task completion order affects the model.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from functools import cache, partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Row, SparkSession

from riskloom.operators.binning import (
    ROWS_PER_BATCH,
    BinnedExamples,
    Bins,
    ClassWeights,
)
from riskloom.operators.trees import Node, Tree

ROWS_PER_TASK = 1_000_000
# Margins are recomputed at every level from the trees added since they were last cached.
TREES_PER_CACHE = 10

_RESIDUAL_UNIT = 2.0**-30
_SUMS_PER_MERGE = 32

_Block = dict[str, Any]
_ColumnReader = Callable[[int], np.ndarray]
# Root-to-node path. Each split is (feature index, highest bin code that goes left, whether the path goes left).
Path = tuple[tuple[int, int, bool], ...]


@dataclass
class _Branch:
    """A node of a tree under construction."""

    path: Path = ()
    value: float = 0.0
    cover: float = 0.0
    n_rows: int = 0
    children: list["_Branch"] = field(default_factory=list)

    def values(self, read_column: _ColumnReader) -> np.ndarray | float:
        if not self.children:
            return self.value
        feature_idx, code, _ = self.children[0].path[-1]
        return np.where(
            read_column(feature_idx) <= code,
            *(child.values(read_column) for child in self.children),
        )

    def nodes(self, examples: BinnedExamples, node_idx: int = 0) -> list[Node]:
        if not self.children:
            return [Node(leaf_value=self.value, cover=self.cover)]
        feature_idx, code, _ = self.children[0].path[-1]
        left = self.children[0].nodes(examples, left_idx := node_idx + 1)
        right = self.children[1].nodes(examples, right_idx := left_idx + len(left))
        feature = examples.names[examples.places.index(feature_idx)]
        threshold = float(examples.bins.edges[feature_idx][code])
        split = Node(
            feature,
            math.nextafter(threshold, math.inf),
            left_idx,
            right_idx,
            left_idx if threshold >= 0 else right_idx,
            cover=self.cover,
        )
        return [split, *left, *right]


def _index_block(stored: Row, bins: Bins, learns: bool) -> _Block:
    """Index a block for per-feature reads. For training blocks (``learns``), also list each row's histogram ``cells``."""
    labels, codes = bins.unpack(stored)
    columns = [pa.compress(column.tobytes(), "zstd", asbytes=True) for column in codes]
    block = {
        "labels": labels,
        "columns": columns,
        "code_type": codes.dtype,
        "margins": 0.0,
    }
    if not learns:
        return block
    bin_offsets = bins.starts.astype(np.min_scalar_type(bins.starts[-1]))[:-1]
    mode_codes = np.array(bins.commonest_codes, codes.dtype)
    cells = []
    lengths = []
    for start in range(0, len(labels), ROWS_PER_BATCH):
        batch_codes = np.ascontiguousarray(codes[:, start : start + ROWS_PER_BATCH].T)
        non_mode_mask = batch_codes != mode_codes
        cells.append((batch_codes + bin_offsets).take(np.flatnonzero(non_mode_mask)))
        lengths.append(non_mode_mask.sum(1, np.int32))
    return {
        **block,
        "draws": np.frombuffer(stored["draws"], np.uint8).reshape(
            -1, math.ceil(len(labels) / 8)
        ),
        "cells": np.concatenate(cells),
        "lengths": np.concatenate(lengths),
    }


def _make_column_reader(block: _Block) -> _ColumnReader:
    code_type = block["code_type"]
    n_bytes = len(block["labels"]) * code_type.itemsize
    return cache(
        lambda feature_idx: np.frombuffer(
            pa.decompress(block["columns"][feature_idx], n_bytes, "zstd"), code_type
        )
    )


def _compute_margins(
    block: _Block, read_column: _ColumnReader, recent: Sequence[_Branch]
) -> np.ndarray | float:
    return sum((tree.values(read_column) for tree in recent), block["margins"])


def _compute_histograms(
    block: _Block,
    recent: Sequence[_Branch],
    tree_no: int,
    paths: Sequence[Path],
    n_cells: int,
) -> np.ndarray:
    """Return row counts and residual sums per path, class and cell. An extra final cell holds the totals."""
    labels = block["labels"]
    cells = block["cells"]
    lengths = block["lengths"]
    read_column = _make_column_reader(block)
    signs = 2.0 * labels - 1
    residuals = (
        4 * signs / (1 + np.exp(signs * _compute_margins(block, read_column, recent)))
        if tree_no
        else signs
    )
    residuals = np.rint(residuals / _RESIDUAL_UNIT)
    offsets = np.append(0, lengths.cumsum() * cells.itemsize)
    cells_by_row = pa.Array.from_buffers(
        pa.large_binary(),
        len(labels),
        [None, pa.py_buffer(offsets), pa.py_buffer(cells)],
    )
    histograms = np.zeros((len(paths), 2, 2, n_cells + 1))
    for path, (counts, residual_sums) in zip(paths, histograms):
        node_mask = np.unpackbits(block["draws"][tree_no], count=len(labels)).view(bool)
        for feature_idx, code, goes_left in path:
            node_mask &= (
                read_column(feature_idx) <= code
                if goes_left
                else read_column(feature_idx) > code
            )
        for label in (0, 1):
            row_indices = np.flatnonzero(node_mask & (labels == label))
            counts[label, -1], residual_sums[label, -1] = (
                len(row_indices),
                residuals[row_indices].sum(),
            )
            for start in range(0, len(row_indices), ROWS_PER_BATCH):
                batch_indices = row_indices[start : start + ROWS_PER_BATCH]
                weights = residuals[batch_indices].repeat(lengths[batch_indices])
                batch_cells = np.frombuffer(
                    cells_by_row.take(batch_indices).buffers()[2],
                    cells.dtype,
                    len(weights),
                ).astype(np.intp)
                counts[label] += np.bincount(batch_cells, minlength=n_cells + 1)
                residual_sums[label] += np.bincount(batch_cells, weights, n_cells + 1)
    return histograms.astype(np.int64)


def _compute_class_losses(block: _Block, recent: Sequence[_Branch]) -> np.ndarray:
    """Return the total logistic loss for each class."""
    losses = np.logaddexp(
        0,
        (1 - 2.0 * block["labels"])
        * _compute_margins(block, _make_column_reader(block), recent),
    )
    return np.bincount(block["labels"], np.rint(losses / _RESIDUAL_UNIT), 2).astype(
        np.int64
    )


def histogram_task_count(examples: BinnedExamples) -> int:
    """Return the number of tasks per pass over the blocks, rounded up to a multiple of the core count."""
    n_cores = examples.blocks.sparkSession.sparkContext.defaultParallelism
    return n_cores * math.ceil(sum(examples.sizes) / ROWS_PER_TASK / n_cores)


class _ScoredBlocks:
    """Cached blocks scored by the trees trained so far."""

    def __init__(self, examples: BinnedExamples, learns: bool = True):
        self.tasks = histogram_task_count(examples)
        blocks_rdd = examples.blocks.coalesce(self.tasks).rdd
        indexed_rdd = blocks_rdd.map(
            partial(_index_block, bins=examples.bins, learns=learns)
        )
        self.blocks = indexed_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        self.recent = []

    def total(self, block_fn: Callable[..., np.ndarray], **kwargs: Any) -> np.ndarray:
        """Apply ``block_fn`` to every block and sum the results."""
        results_rdd = self.blocks.map(partial(block_fn, recent=self.recent, **kwargs))
        return results_rdd.treeReduce(
            np.add, max(math.ceil(math.log(self.tasks, _SUMS_PER_MERGE)), 1)
        )

    def add(self, tree: _Branch) -> None:
        """Add a tree to the margins, refreshing the cache every ``TREES_PER_CACHE`` trees."""
        self.recent = recent = [*self.recent, tree]
        if len(recent) == TREES_PER_CACHE:
            updated_rdd = self.blocks.map(
                lambda block: {
                    **block,
                    "margins": _compute_margins(
                        block, _make_column_reader(block), recent
                    ),
                }
            )
            updated_rdd.persist(StorageLevel.MEMORY_AND_DISK).count()
            self.close()
            self.blocks, self.recent = updated_rdd, []

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self.blocks.unpersist(blocking=True)


def sample_feature_subsets(
    spark: SparkSession, n_features: int, n_offered: int, seed: int
) -> Iterator[list[int]]:
    """Yield the candidate split features for each successive node, matching MLlib's sampling."""
    jvm = spark._jvm
    reservoir_sample = (
        jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount
    )
    features = jvm.scala.collection.immutable.Range.Exclusive(0, n_features, 1)
    class_tag = jvm.scala.reflect.ClassTag.Int()
    rng = jvm.java.util.Random(seed)
    array_to_string = jvm.java.util.Arrays.toString
    while True:
        yield json.loads(
            array_to_string(
                reservoir_sample(
                    features.iterator(), n_offered, rng.nextLong(), class_tag
                )._1()
            )
        )


class Booster:
    """Fits regression trees to the residuals of the logistic loss. The first tree is fitted directly to the labels."""

    def __init__(
        self,
        training: BinnedExamples,
        weights: ClassWeights,
        depth: int,
        rate: float,
        feature_fraction: float,
        min_leaf_rows: int,
        seed: int,
    ):
        self.training = training
        self.weights = weights
        self.depth = depth
        self.rate = rate
        self.feature_share = feature_fraction
        self.min_leaf_rows = min_leaf_rows
        self.seed = seed
        bins = training.bins
        threshold_masks = [
            np.append(np.isin(edges, cuts), False)
            for edges, cuts in zip(bins.edges, bins.cuts[weights])
        ]
        self._is_cut = np.concatenate(threshold_masks)
        self._starts = bins.starts[:-1]
        self._place_of = np.repeat(np.arange(len(bins.edges)), np.diff(bins.starts))

    def fit(
        self,
        n_trees: int,
        validation: BinnedExamples | None = None,
        validation_fraud_weight: float = 1.0,
    ) -> list[Tree]:
        """Train up to ``n_trees`` trees. If the ``validation`` loss increases, stop early and return the best iteration."""
        if validation and not sum(validation.sizes):
            n_trees, validation = 1, None
        trees, losses = [], []
        with ExitStack() as stack:
            training_blocks = stack.enter_context(closing(_ScoredBlocks(self.training)))
            validation_blocks = (
                stack.enter_context(closing(_ScoredBlocks(validation, learns=False)))
                if validation
                else None
            )
            for tree_no in range(n_trees):
                training_blocks.add(tree := self._grow(training_blocks, tree_no))
                trees.append(tree.nodes(self.training))
                if validation_blocks:
                    validation_blocks.add(tree)
                    losses.append(
                        np.dot(
                            validation_blocks.total(_compute_class_losses),
                            (1.0, validation_fraud_weight),
                        )
                    )
                    if losses[-1] > min(losses):
                        break
        return trees[: np.argmin(losses) + 1] if validation else trees

    def _grow(self, training_blocks: _ScoredBlocks, tree_no: int) -> _Branch:
        spark = self.training.blocks.sparkSession
        scale = 2 * (self.rate if tree_no else 1.0)
        n_features = len(self.training.names)
        feature_subsets = sample_feature_subsets(
            spark,
            n_features,
            math.ceil(self.feature_share * n_features),
            self.seed + tree_no,
        )

        def aggregate_histograms(paths: Sequence[Path]) -> np.ndarray:
            sums = training_blocks.total(
                _compute_histograms,
                tree_no=tree_no,
                paths=paths,
                n_cells=len(self._is_cut),
            )
            mode_bin_sums = sums[..., -1:] - np.add.reduceat(
                sums[..., :-1], self._starts, axis=-1
            )
            sums[..., self._starts + self.training.bins.commonest_codes] = mode_bin_sums
            return sums

        def build_node(path: Path, sums: np.ndarray) -> _Branch:
            cover, residual = map(float, self._weighted(sums))
            return _Branch(
                path,
                scale * residual * _RESIDUAL_UNIT / cover if cover else 0.0,
                cover,
                sums[0].sum(),
            )

        (root_histogram,) = aggregate_histograms([()])
        root = build_node((), root_histogram[..., -1])
        level = [(root, root_histogram)]
        for depth in range(1, self.depth + 1):
            parents = []
            for (node, histogram), feature_subset in zip(level, feature_subsets):
                if split := self._best_split(histogram, feature_subset):
                    feature_idx, code, child_sums = split
                    paths = [
                        (*node.path, (feature_idx, code, goes_left))
                        for goes_left in (True, False)
                    ]
                    node.children = list(map(build_node, paths, child_sums))
                    if any(
                        splittable := [
                            tree_no > 0 or sums[0].all() for sums in child_sums
                        ]
                    ):
                        parents.append((node, histogram, splittable))
            if depth == self.depth or not parents:
                break
            smaller_children = [
                min(node.children, key=lambda child: child.n_rows)
                for node, *_ in parents
            ]
            smaller_histograms = aggregate_histograms(
                [child.path for child in smaller_children]
            )
            level = [
                (
                    child,
                    (
                        smaller_histogram
                        if child is smaller_child
                        else histogram - smaller_histogram
                    ),
                )
                for (
                    node,
                    histogram,
                    splittable,
                ), smaller_child, smaller_histogram in zip(
                    parents, smaller_children, smaller_histograms
                )
                for child, can_split in zip(node.children, splittable)
                if can_split
            ][::-1]
        return root

    def _weighted(self, sums: np.ndarray) -> np.ndarray:
        return sums[:, 0] * self.weights[0] + sums[:, 1] * self.weights[1]

    def _best_split(
        self, histogram: np.ndarray, feature_subset: Sequence[int]
    ) -> tuple[int, int, list[np.ndarray]] | None:
        """Return the split that most reduces squared error, with its left and right sums, or None if none does.

        Ties are broken by the order of ``feature_subset``.
        """
        totals = histogram[..., -1:]
        left = histogram[..., :-1].copy()
        left[..., self._starts[1:]] -= totals
        left = left.cumsum(axis=-1)
        right = totals - left
        subset_ranks = np.full(len(self._starts), -1)
        subset_ranks[np.take(self.training.places, feature_subset)] = range(
            len(feature_subset)
        )
        subset_ranks = subset_ranks[self._place_of]
        meets_min_leaf_rows = (
            np.minimum(left[0].sum(axis=0), right[0].sum(axis=0)) >= self.min_leaf_rows
        )
        candidates = np.flatnonzero(
            self._is_cut & meets_min_leaf_rows & (subset_ranks >= 0)
        )
        candidates = candidates[subset_ranks[candidates].argsort(kind="stable")]
        (left_cover, left_sum), (right_cover, right_sum) = (
            self._weighted(side[..., candidates]) for side in (left, right)
        )
        mean_diffs = left_sum / left_cover - right_sum / right_cover
        # A difference in means of less than one residual unit is rounding error.
        gains = np.where(abs(mean_diffs) < 1, 0, mean_diffs**2) * (
            left_cover * right_cover
        )
        if not gains.any():
            return None
        best_cell = candidates[gains.argmax()]
        feature_idx = int(self._place_of[best_cell])
        return (
            feature_idx,
            int(best_cell - self._starts[feature_idx]),
            [left[..., best_cell], right[..., best_cell]],
        )
