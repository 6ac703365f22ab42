"""Tests that the on-disk size of a feature matrix scales linearly with its row count."""

from riskloom.operators.matrix import FeatureMatrix
from riskloom.sources.folders import Folder


def test_bytes_per_row_does_not_grow_with_partition_size(spark, tmp_path):
    low_cardinality_exprs = [
        f"sqrt(pmod(xxhash64(id, {i}), 4) + {i}.5D)" for i in range(30)
    ]
    features_expr = (
        f"array(sin(id), cos(id), {', '.join(low_cardinality_exprs)}) AS features"
    )

    def measure_bytes_per_row(n_rows: int) -> float:
        df = spark.range(n_rows, numPartitions=1).selectExpr(features_expr)
        output_dir = tmp_path / str(n_rows)
        saved_matrix = FeatureMatrix(df, [f"v{i}" for i in range(32)]).save(
            Folder(spark, str(output_dir))
        )
        assert saved_matrix.rows.count() == n_rows
        return (
            sum(file.stat().st_size for file in output_dir.glob("*.parquet")) / n_rows
        )

    assert measure_bytes_per_row(200_000) < 1.02 * measure_bytes_per_row(20_000)
