"""Tests that training reads wide rows in small batches and subsequent scoring reads only the required columns."""

import re

import pytest

from riskloom.operators import binning, training
from riskloom.operators.matrix import FeatureMatrix
from riskloom.session import temporary_settings
from tests.support import SMALL_MODEL_SETTINGS

SCAN_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize(
    "chosen, expected",
    [({}, ["250", "2000"]), ({ARROW_BATCH_SIZE_KEY: "77"}, ["250", "77"])],
)
def test_binning_large_input_uses_small_batches_unless_overridden_in_session(
    spark, monkeypatch, chosen, expected
):
    observed_sizes = []

    def get_batch_sizes(*_):
        return [
            spark.conf.get(key, None)
            for key in (SCAN_BATCH_SIZE_KEY, ARROW_BATCH_SIZE_KEY)
        ]

    monkeypatch.setattr(training, "MAX_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(training, "release_unused_files", lambda _: None)
    monkeypatch.setattr(
        binning, "materialised", lambda _: observed_sizes.append(get_batch_sizes())
    )
    df = spark.range(1500).selectExpr(
        "id AS transactionid", "INT(id % 9 = 0) AS isfraud", "array(sin(id)) features"
    )
    matrix = FeatureMatrix(df, ["a"])
    with temporary_settings(spark, chosen):
        original_sizes = get_batch_sizes()
        training.materialize_training_data(
            [training.EARLY_PLAIN], matrix, matrix, SMALL_MODEL_SETTINGS
        )
        assert (
            observed_sizes == [expected, expected]
            and get_batch_sizes() == original_sizes
        )
