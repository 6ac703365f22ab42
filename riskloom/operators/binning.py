"""Encode labelled rows as compressed blocks of bin indices, the only input that tree training needs.

Each feature takes one byte instead of eight, and even synthetic rows compress well. Binning and random sampling
match an MLlib fit on the same rows, so the storage format does not affect the model.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from riskloom.frames import materialised
from riskloom.functions.arrow import to_matrix
from riskloom.functions.wide import typed_array, constant
from riskloom.operators.matrix import FEATURES_COL, FeatureMatrix
from riskloom.operators.sampling import ClassSizes
from riskloom.schema import ID_COL, LABEL_COL

SAMPLE_ROWS = 10_000
BLOCK_ROWS = 120_000
ROWS_PER_BATCH = 2_000

# Weights of the (legitimate, fraud) classes.
ClassWeights = tuple[float, float]

_BLOCK_SCHEMA = "labels binary, codes binary, draws binary"


def get_id_columns(df: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a real or synthetic row."""
    return [name for name in (ID_COL, "synthetic_no") if name in df.columns]


def _compute_split_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, n_bins: int
) -> np.ndarray:
    """Return midpoints between sampled values that split them into bins of roughly equal weight.

    Zero, the fill value for missing data, is assigned the part of ``expected_weight`` not covered by nonzero values.
    """
    is_nonzero = values != 0
    distinct, inverse = np.unique(values[is_nonzero], return_inverse=True)
    value_weights = np.bincount(inverse, weights[is_nonzero])
    if (
        zero_weight := expected_weight - value_weights.sum()
    ) > 100 * sys.float_info.epsilon * len(inverse):
        zero_idx = np.searchsorted(distinct, 0)
        distinct = np.insert(distinct, zero_idx, 0)
        value_weights = np.insert(value_weights, zero_idx, zero_weight)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints
    midranks = (value_weights.cumsum() - value_weights / 2)[1:]
    steps = np.arange(2 * n_bins)
    nearest_indices = np.searchsorted(
        midranks, (steps + 1) * expected_weight / n_bins, "right"
    )
    split_indices = np.maximum.accumulate(nearest_indices - steps) + steps
    return midpoints[split_indices[split_indices < len(midpoints)]]


def _sample_rows(
    df: DataFrame, n_partitions: int, fraction: float, seed: int
) -> pa.Table:
    """Sample a fraction of the rows by partition and position, shuffling only the ID columns."""
    spark = df.sparkSession
    id_cols = get_id_columns(df)
    ids = (
        df.select(id_cols)
        .repartition(n_partitions, *id_cols)
        .sortWithinPartitions(*id_cols)
    )
    ids = ids.withColumn("digest", xxhash64(*id_cols))._jdf
    # Use the JVM RDD sampler: the DataFrame and Python RDD samplers would select different rows from MLlib.
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_ids = spark._jsparkSession.createDataFrame(
        ids.javaRDD().sample(False, fraction, sample_seed), ids.schema()
    )
    id_rows = DataFrame(sampled_ids, spark).collect()
    digests = ", ".join(f"{row['digest']}L" for row in id_rows)
    is_sampled = expr(f"xxhash64({', '.join(id_cols)}) IN ({digests})")
    matched = (
        df.where(is_sampled)
        .select(*id_cols, LABEL_COL, FEATURES_COL)
        .dropDuplicates(id_cols)
        .toArrow()
    )
    index_by_id = {
        key: idx
        for idx, key in enumerate(zip(*(matched[name].to_pylist() for name in id_cols)))
    }
    return matched.take([index_by_id[row[:-1]] for row in id_rows])


@dataclass(frozen=True)
class Bins:
    """Per-feature split thresholds (``cuts``) for several sets of class weights.

    ``edges`` is the union of each feature's thresholds. A value's bin code is the number of edges below it.
    """

    cuts: Mapping[ClassWeights, list[np.ndarray]]
    edges: list[np.ndarray]
    commonest_codes: list[int]

    @classmethod
    def fit(
        cls,
        sample: pa.Table,
        expected_counts: Sequence[float],
        weight_sets: Iterable[ClassWeights],
        n_bins: int,
    ) -> "Bins":
        """Fit bins to a sample, given its expected row count for each class."""
        columns = np.ascontiguousarray(to_matrix(sample[FEATURES_COL]).T)
        labels = sample[LABEL_COL].to_numpy().astype(int)
        cuts = {
            weights: [
                _compute_split_thresholds(
                    column,
                    np.take(weights, labels),
                    np.dot(weights, expected_counts),
                    n_bins,
                )
                for column in columns
            ]
            for weights in set(weight_sets)
        }
        edges = [
            np.unique(np.concatenate(feature_cuts))
            for feature_cuts in zip(*cuts.values())
        ]
        return cls(
            cuts,
            edges,
            [
                int(np.bincount(col_edges.searchsorted(col)).argmax())
                for col_edges, col in zip(edges, columns)
            ],
        )

    @property
    def code_type(self) -> np.dtype:
        """The smallest dtype that can hold every bin code."""
        return np.min_scalar_type(max(map(len, self.edges)))

    @property
    def starts(self) -> np.ndarray:
        """Each feature's start offset in the flattened bin index, followed by the total bin count."""
        return np.cumsum([0, *(len(col_edges) + 1 for col_edges in self.edges)])

    def codes(self) -> Column:
        """Return a binary column that encodes each row's features as bin codes."""
        edges, code_type = self.edges, self.code_type

        @arrow_udf("binary")
        def encode_features(features: pa.Array) -> pa.Array:
            values = to_matrix(features)
            codes = np.empty(values.shape, code_type)
            for start in range(0, len(values), ROWS_PER_BATCH):
                batch_slice = slice(start, start + ROWS_PER_BATCH)
                columns = zip(np.ascontiguousarray(values[batch_slice].T), edges)
                codes[batch_slice] = np.transpose(
                    [
                        (column > col_edges[:, None]).sum(0, code_type)
                        for column, col_edges in columns
                    ]
                )
            row_type = pa.binary(len(edges) * code_type.itemsize)
            return pa.Array.from_buffers(
                row_type, len(codes), [None, pa.py_buffer(codes)]
            ).cast(pa.binary())

        return encode_features(FEATURES_COL)

    def blocks(self, encoded_df: DataFrame) -> DataFrame:
        """Pack each partition's ``(label, codes, draws)`` rows, in order, into materialised blocks of bounded size."""
        code_type = self.code_type

        def build_block(table: pa.Table) -> pa.RecordBatch:
            codes = np.frombuffer(
                b"".join(table["codes"].to_pylist()), code_type
            ).reshape(len(table), -1)
            return pa.record_batch(
                {
                    "labels": [table["label"].to_numpy().tobytes()],
                    "codes": [pa.compress(codes.T.tobytes(), "zstd", asbytes=True)],
                    "draws": [
                        np.packbits(to_matrix(table["draws"]).T, axis=1).tobytes()
                    ],
                }
            )

        def pack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            for batch in batches:
                buffer.append(batch)
                if sum(map(len, buffer)) >= BLOCK_ROWS:
                    yield build_block(pa.Table.from_batches(buffer))
                    buffer = []
            if buffer:
                yield build_block(pa.Table.from_batches(buffer))

        return materialised(
            encoded_df.toDF("label", "codes", "draws").mapInArrow(
                pack_partition, _BLOCK_SCHEMA
            )
        )

    def unpack(self, block: Mapping[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Decode a block into its labels and a matrix of bin codes with one row per feature."""
        labels = np.frombuffer(block["labels"], np.int8)
        code_type = self.code_type
        codes = pa.decompress(
            block["codes"], len(labels) * len(self.edges) * code_type.itemsize, "zstd"
        )
        return labels, np.frombuffer(codes, code_type).reshape(-1, len(labels))


@dataclass(frozen=True)
class BinnedExamples:
    """Labelled rows as materialised ``blocks``. ``places`` holds the index in ``bins`` of each feature in ``names``."""

    blocks: DataFrame
    bins: Bins
    names: list[str]
    places: list[int]
    sizes: ClassSizes

    @classmethod
    def of(
        cls,
        matrix: FeatureMatrix,
        sizes: ClassSizes,
        n_partitions: int,
        weight_sets: Iterable[ClassWeights],
        n_bins: int,
        n_trees: int,
        subsampling_rate: float,
        seed: int,
    ) -> "BinnedExamples":
        """Fit bins to a fixed-size sample, then encode every row before shuffling into ``n_partitions`` partitions."""
        df = matrix.rows
        id_cols = get_id_columns(matrix.rows)
        n_bins = min(n_bins, sum(sizes))
        fraction = min(max(n_bins**2, SAMPLE_ROWS) / sum(sizes), 1.0)
        bins = Bins.fit(
            _sample_rows(df, n_partitions, fraction, seed),
            [fraction * size for size in sizes],
            weight_sets,
            n_bins,
        )
        encoded_df = df.select(*id_cols, LABEL_COL, bins.codes().alias("codes"))
        partitioned_df = encoded_df.repartition(
            n_partitions, *id_cols
        ).sortWithinPartitions(*id_cols)
        subsample_mask = typed_array(
            (
                f"rand({seed + i}L) < {constant(subsampling_rate)}"
                for i in range(1, n_trees + 1)
            ),
            "BOOLEAN",
        )
        blocks = bins.blocks(
            partitioned_df.select(
                F.col(LABEL_COL).cast("tinyint"), "codes", subsample_mask
            )
        )
        return cls(blocks, bins, matrix.names, list(range(len(matrix.names))), sizes)

    def like(self, matrix: FeatureMatrix) -> "BinnedExamples":
        """Encode other rows with the same bins. They are only used to evaluate loss, so skip shuffling and subsampling."""
        encoded_df = matrix.rows.select(
            F.col(LABEL_COL).cast("tinyint"),
            self.bins.codes(),
            typed_array([], "BOOLEAN"),
        )
        return replace(
            self, blocks=self.bins.blocks(encoded_df), sizes=ClassSizes.of(matrix.rows)
        )

    def only(self, names: Sequence[str]) -> "BinnedExamples":
        """Return the same rows restricted to the given features."""
        return replace(
            self,
            names=list(names),
            places=[self.places[self.names.index(name)] for name in names],
        )
