"""Tests that shuffling resampled rows in batches gives the same partitioning and order as a single shuffle."""

from pyspark.sql.functions import spark_partition_id

from riskloom.frames import materialised
from riskloom.operators import training
from riskloom.operators.matrix import FeatureMatrix


def test_batched_shuffle_of_synthetic_rows_matches_single_repartition(
    spark, monkeypatch
):
    df = spark.range(1800).selectExpr(
        "IF(id < 1000, id, NULL) AS transactionid",
        "IF(id < 1000, NULL, id - 999) AS synthetic_no",
        "INT(id >= 900) AS isfraud",
        "array(DOUBLE(id)) AS features",
    )
    batch_sizes = []

    def materialise_spy(batch_df):
        materialised_df = materialised(batch_df)
        batch_sizes.append(materialised_df.count())
        return materialised_df

    def get_partition_layout(features_df) -> list[tuple[int, float]]:
        return [
            (partition_id, vector[0])
            for partition_id, vector in features_df.select(
                spark_partition_id(), "features"
            ).collect()
        ]

    monkeypatch.setattr(training, "MAX_ROWS_PER_TASK", 100)
    monkeypatch.setattr(training, "materialised", materialise_spy)
    examples = training.Examples.of(FeatureMatrix(df, ["a"]))
    key_columns = ["transactionid", "synthetic_no"]
    assert get_partition_layout(examples.vectors) == get_partition_layout(
        df.repartition(18, *key_columns).sortWithinPartitions(*key_columns)
    )
    assert examples.vectors.schema["features"].metadata == {"ml_attr": {"num_attrs": 1}}
    assert sum(batch_sizes) == 1800 and max(batch_sizes) < 600
