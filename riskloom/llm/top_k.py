"""Exact top-k search by integer inner product, implemented as a Voronoi kNN join (based on Lu et al., 2012).

Data vectors are partitioned into *cells* by nearest pivot, and queries into *groups* using a subset of the same
pivots. A vector at distance ``d`` from pivot ``p`` scores within ``|q| d`` of ``q . p``. Summarising each cell by a
few vectors near its pivot therefore gives each query a lower bound (``floor``) on its k-th best score, and each
(group, cell) pair a minimum distance. Vectors closer to the pivot than that cannot be in the top k of any query in
the group, so they are pruned before the shuffle. The remaining candidates are scored in tiles of bounded size, even
when cells are skewed or vectors are duplicated.

Pruning effectiveness depends on how well the vectors cluster. Without clusters, every tile is needed and the cost is
that of a cross join between queries and data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from riskloom.frames import materialised
from riskloom.functions.draws import SEED
from riskloom.llm.columns import get_shuffle_partitions
from riskloom.llm.ragged import row_indices, ranges
from riskloom.operators.lookup import materialise_for_join

MAX_PIVOTS = 1024
MIN_TILE_SIDE = 1024
MAX_TILE_SIDE = 65_536
TILE_SIDE_BYTES = 32 * 1024 * 1024

_SAMPLE_ROWS_PER_PIVOT = 16
_KMEANS_ITERATIONS = 5
_QUERIES_PER_BATCH = 128
_SCORES_PER_BATCH = 2**20
# Bounds are relaxed by this fraction of the maximum possible score, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_MATCHES_SCHEMA = "query_id bigint, query_key bigint, vec_id bigint, score bigint"


def quantise_vector(vector_col: str, scale: float) -> Column:
    """Quantise each component ``x`` to ``floor(scale * x)``. Null, non-finite and out-of-range values become null."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < float(2**62), floor(scaled))

    return transform(vector_col, quantise_component)


def top_k_by_inner_product(
    queries_df: DataFrame,
    data_df: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    tile_queries: int | None = None,
    tile_rows: int | None = None,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` highest-scoring data rows per query.

    Vectors are integer arrays. Ties are broken by the smaller id, and rows with the query's own id are excluded.
    Duplicate data rows are separate candidates, while queries are deduplicated. Shorter vectors are zero-padded.
    Rows are dropped if their id, vector or any component is null, or if their squared norm exceeds 2**62, which
    prevents score overflow. Other columns are ignored, and an empty input gives an empty result.
    ``tile_queries`` and ``tile_rows`` control task size and never affect the result. They default to the value from
    ``compute_tile_side``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df, data_df = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (queries_df, data_df)
    )
    tiled_queries_df, tiled_data_df = route_to_tiles(
        queries_df.distinct(), data_df, k, tile_queries, tile_rows
    )
    tile_keys = ["group", "query_lane", "data_lane"]
    tiles = (
        tiled_queries_df.withColumn("key", xxhash64("vector"))
        .groupBy(tile_keys)
        .cogroup(tiled_data_df.groupBy(tile_keys))
    )
    matches_df = tiles.applyInArrow(
        lambda queries, data: _top_k_in_tile(queries, data, k), _MATCHES_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_key").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def compute_tile_side(n_pairs: int, row_width: int, n_tasks: int) -> int:
    """Return the number of rows per tile on each side (queries and data), given ``row_width`` eight-byte values a row.

    Each row is replicated once per tile along the other side. To minimise replication, tiles are square and as large
    as the memory budget and full task parallelism allow.
    """
    side_for_parallelism = min(
        max(isqrt(n_pairs // n_tasks), MIN_TILE_SIDE), MAX_TILE_SIDE
    )
    return max(min(side_for_parallelism, TILE_SIDE_BYTES // (8 * row_width)), 1)


def route_to_tiles(
    queries_df: DataFrame,
    data_df: DataFrame,
    k: int,
    tile_queries: int | None,
    tile_rows: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Replicate query and data ``(id, vector)`` rows to the ``(group, query_lane, data_lane)`` tiles that need them."""
    n_queries, (n_rows, width) = (
        queries_df.count(),
        data_df.agg(count("*"), F.max(size("vector"))).first(),
    )
    tile_side = compute_tile_side(
        n_queries * n_rows, max(width or 0, k), get_shuffle_partitions(data_df)
    )
    tile_queries = tile_queries or tile_side
    tile_rows = tile_rows or tile_side

    pivots = _choose_pivots(data_df, n_rows, width or 1)
    data_df = materialised(
        data_df.withColumn("place", _assign_nearest_pivot(pivots)).select(
            "id", "vector", "place.*"
        )
    )
    cells = _Cells.summarise(data_df, pivots, k)
    n_groups = max(n_queries // tile_queries, 1)
    queries_df = materialised(
        queries_df.select(
            "*",
            _assign_nearest_pivot(pivots[:n_groups])["cell"].alias("group"),
            cells.floors(),
        )
    )

    min_distances_df = queries_df.mapInArrow(
        cells.least_distances, "group int, cell int, least double"
    )
    min_distances_df = materialise_for_join(
        min_distances_df.groupBy("group", "cell").agg(F.min("least").alias("least"))
    )
    candidates_df = (
        data_df.join(min_distances_df, "cell")
        .where("distance >= least")
        .select("group", "id", "vector")
    )

    def count_buckets(df: DataFrame, bucket_size: int, side: str) -> DataFrame:
        return df.groupBy("group").agg(
            ceil(count("*") / bucket_size).alias(f"{side}_lanes")
        )

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64("id", "vector"), col(f"{side}_lanes")).alias(
            f"{side}_lane"
        )
        other_salts = explode(sequence(lit(0), col(f"{other_side}_lanes") - 1)).alias(
            f"{other_side}_lane"
        )
        return df.join(bucket_counts_df, "group").select(*df.columns, salt, other_salts)

    bucket_counts_df = materialise_for_join(
        count_buckets(queries_df, tile_queries, "query").join(
            count_buckets(candidates_df, tile_rows, "data"), "group"
        )
    )
    return salt_and_replicate(queries_df, "query", "data"), salt_and_replicate(
        candidates_df, "data", "query"
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        col(id_col).cast("bigint"), col(vector_col).cast("array<bigint>")
    ).toDF("id", "vector")
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return materialised(
        df.where(col("id").isNotNull() & (squared_norm <= float(2**62)))
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded or truncated to ``width``. Values are represented exactly."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(initial=0), width or 0)))
    matrix[row_indices(sizes), ranges(0, sizes)] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _parts(n_rows: int, n_cols: int) -> list[slice]:
    """Split the rows of an ``n_rows`` by ``n_cols`` score matrix into batches small enough to fit in memory."""
    batch_size = max(_SCORES_PER_BATCH // n_cols, 1)
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]


def _nearest_pivot_indices(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_norms = (pivots**2).sum(axis=1)
    batches = _parts(len(matrix), len(pivots))
    return np.concatenate(
        [
            (squared_norms - 2 * matrix[batch] @ pivots.T).argmin(axis=1)
            for batch in batches
        ]
    )


def _choose_pivots(data_df: DataFrame, n_rows: int, width: int) -> np.ndarray:
    """Choose about ``sqrt(n_rows)`` pivots by k-means on a bounded sample. The choice never affects correctness."""
    if not n_rows:
        return np.zeros((1, 1))
    n_pivots = min(int(np.sqrt(n_rows)), MAX_PIVOTS)
    sample_df = data_df.orderBy(xxhash64(lit(SEED), "id", "vector")).limit(
        _SAMPLE_ROWS_PER_PIVOT * n_pivots
    )
    sample = _to_padded_matrix(sample_df.toArrow()["vector"], width)
    pivots = sample[:n_pivots]
    for _ in range(_KMEANS_ITERATIONS):
        cells = _nearest_pivot_indices(sample, pivots)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _assign_nearest_pivot(pivots: np.ndarray) -> Column:
    """Return a struct column with the ``cell`` of each vector's nearest pivot and the ``distance`` to that pivot."""

    def assign_cells(vectors: pa.Array) -> pa.Array:
        matrix = _to_padded_matrix(vectors, pivots.shape[1])
        cells = _nearest_pivot_indices(matrix, pivots)
        distances = np.linalg.norm(matrix - pivots[cells], axis=1)
        return pa.StructArray.from_arrays(
            [cells.astype(np.int32), distances], ["cell", "distance"]
        )

    return arrow_udf(assign_cells, "struct<cell: int, distance: double>")("vector")


@dataclass(frozen=True)
class _Cells:
    """Summary of the Voronoi cells: their pivots and radii, plus the cell and pivot distance of each witness.

    *Witnesses* are up to ``k + 1`` representative rows per cell, used to compute score lower bounds. They have
    distinct ids, so at most one can be a query's own row. The radius of an empty cell is NaN.
    """

    k: int
    pivots: np.ndarray
    radii: np.ndarray
    witness_cells: np.ndarray
    witness_distances: np.ndarray

    @classmethod
    def summarise(cls, data_df: DataFrame, pivots: np.ndarray, k: int) -> "_Cells":
        radii = np.full(len(pivots), np.nan)
        for cell, radius in data_df.groupBy("cell").agg(F.max("distance")).collect():
            radii[cell] = radius
        # Taking the nearest row per hash bucket allows partial aggregation and avoids sorting each cell.
        hash_buckets = data_df.groupBy("cell", pmod(xxhash64("id"), lit(k + 1)))
        nearest = hash_buckets.agg(
            F.min("distance").alias("distance"), min_by("id", "distance").alias("id")
        ).toArrow()
        _, unique_indices = np.unique(nearest["id"].to_numpy(), return_index=True)
        return cls(
            k,
            pivots,
            radii,
            *(
                nearest[name].to_numpy()[unique_indices]
                for name in ("cell", "distance")
            ),
        )

    def floors(self) -> Column:
        """Return the ``floor`` column: a per-query score lower bound that ``k + 1`` witnesses are guaranteed to meet."""

        def compute_lower_bounds(vectors: pa.Array) -> pa.Array:
            lower_bounds = np.full(len(vectors), -np.inf)
            if len(self.witness_cells) > self.k:
                max_data_norm = np.nanmax(
                    np.linalg.norm(self.pivots, axis=1) + self.radii
                )
                for batch, pivot_scores, norms in self._against_pivots(vectors):
                    witness_bounds = pivot_scores[:, self.witness_cells] - norms * (
                        self.witness_distances + _ROUNDING_TOLERANCE * max_data_norm
                    )
                    lower_bounds[batch] = np.partition(
                        witness_bounds, -self.k - 1, axis=1
                    )[:, -self.k - 1]
            return pa.array(lower_bounds)

        return arrow_udf(compute_lower_bounds, "double")("vector").alias("floor")

    def least_distances(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield, per (group, cell), the minimum pivot distance at which a vector can reach any query's lower bound."""
        min_distances = np.full((len(self.pivots), len(self.pivots)), np.inf)
        for queries in batches:
            groups = queries["group"].to_numpy()
            lower_bounds = queries["floor"].to_numpy()
            for batch, pivot_scores, norms in self._against_pivots(queries["vector"]):
                np.minimum.at(
                    min_distances,
                    groups[batch],
                    (lower_bounds[batch, None] - pivot_scores) / np.maximum(norms, 1),
                )
        groups, cells = (
            indices.astype(np.int32)
            for indices in np.nonzero(min_distances <= self.radii)
        )
        yield pa.record_batch(
            {"group": groups, "cell": cells, "least": min_distances[groups, cells]}
        )

    def _against_pivots(
        self, vectors: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each query batch's slice, its inner products with the pivots, and its norms as a column vector."""
        for start in range(0, len(vectors), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            matrix = _to_padded_matrix(vectors[batch], self.pivots.shape[1])
            yield batch, matrix @ self.pivots.T, np.linalg.norm(
                matrix, axis=1, keepdims=True
            )


def _top_k_in_tile(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` matches within a tile, dropping those that score below its lower bound."""
    data = data.sort_by("id")
    data_matrix, data_ids = _to_padded_matrix(data["vector"]), data["id"].to_numpy()
    query_matrix, query_ids = (
        _to_padded_matrix(queries["vector"], data_matrix.shape[1]),
        queries["id"].to_numpy(),
    )
    if (
        np.prod(
            [
                np.linalg.norm(matrix, axis=1).max(initial=0)
                for matrix in (query_matrix, data_matrix)
            ]
        )
        >= 2**52
    ):
        query_matrix, data_matrix = query_matrix.astype(np.int64), data_matrix.astype(
            np.int64
        )

    batch_results = [np.zeros((3, 0), np.int64)]
    excluded_score = np.iinfo(np.int64).min
    effective_k = min(k, len(data_ids))
    for batch in _parts(len(query_matrix), len(data_ids)) if effective_k else []:
        scores = (query_matrix[batch] @ data_matrix.T).astype(np.int64)
        scores[query_ids[batch, None] == data_ids] = excluded_score
        kth_score = np.partition(scores, -effective_k, axis=1)[:, -effective_k, None]
        above_kth = scores > kth_score
        tied = (scores == kth_score) & (kth_score > excluded_score)
        tied &= tied.cumsum(axis=1) <= effective_k - above_kth.sum(
            axis=1, keepdims=True
        )
        query_idx, data_idx = np.nonzero(above_kth | tied)
        batch_results.append(
            np.stack([batch.start + query_idx, data_idx, scores[query_idx, data_idx]])
        )
    query_idx, data_idx, match_scores = np.concatenate(batch_results, axis=1)
    query_keys = queries["key"].to_numpy()
    matches = pa.table(
        {
            "query_id": query_ids[query_idx],
            "query_key": query_keys[query_idx],
            "vec_id": data_ids[data_idx],
            "score": match_scores,
        }
    )
    return matches.filter(match_scores >= queries["floor"].to_numpy()[query_idx])
