"""Tests that large jobs clean up their shuffle files as they run."""

import time
from contextlib import suppress
from pathlib import Path

import pytest

from riskloom.operators import training
from riskloom.operators.matrix import FeatureMatrix
from riskloom.sources.folders import Folder
from tests.support import SMALL_MODEL_SETTINGS

# Spark may retain the shuffle of its most recent query, e.g. a count, which holds one number per task.
COUNT_SHUFFLE_BYTES = 500


@pytest.fixture
def bytes_left(spark, monkeypatch):
    """Return a function that measures leftover shuffle bytes after cleanup. Inputs over 1,000 rows count as large."""
    monkeypatch.setattr(training, "MAX_ROWS_PER_TASK", 1000)
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    def get_shuffle_bytes() -> int:
        total = 0
        for path in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                total += path.stat().st_size
        return total

    def get_shuffle_bytes_after_cleanup() -> int:
        deadline = time.monotonic() + 30
        while get_shuffle_bytes() > COUNT_SHUFFLE_BYTES and time.monotonic() < deadline:
            time.sleep(0.2)
        return get_shuffle_bytes()

    existing_files = list_shuffle_files()
    return get_shuffle_bytes_after_cleanup


def test_fit_cleans_up_histogram_shuffle_files(spark, tmp_path, bytes_left):
    df = spark.range(1500).selectExpr(
        "id AS transactionid", "INT(id % 9 = 0) AS isfraud", "array(sin(id)) features"
    )
    matrix = FeatureMatrix(df, ["a"])
    training.fit_and_save(
        [training.HYBRID],
        matrix,
        None,
        SMALL_MODEL_SETTINGS,
        Folder(spark, str(tmp_path)),
    )
    assert bytes_left() <= COUNT_SHUFFLE_BYTES
