"""SparkSession configuration and utilities."""

import gc
import tempfile
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# Spark's default batch sizes suit narrow tables. With hundreds of columns, a batch no longer fits in the CPU cache.
WIDE_ROW_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "250",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in filter_unset_settings(spark, get_local_settings(spark)).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode overrides: one shuffle partition per core instead of 200. Clusters get no overrides."""
    return (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the subset of ``settings`` that is not explicitly configured on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskloom-"))
    return configured_dir or sc.getCheckpointDir()


def release_unused_files(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files and checkpoints that are no longer referenced by any DataFrame.

    Spark only detects them when the driver JVM runs garbage collection, which can be rare on a mostly idle driver.
    """
    gc.collect()
    # Py4J releases JVM references on a background thread, which may have a large backlog. Wait for it to drain.
    finalizer_queue = getattr(
        spark.sparkContext._gateway._gateway_client, "finalizer_deque", ()
    )
    for _ in range(30):
        is_drained = not finalizer_queue
        time.sleep(0.5)
        if is_drained:
            break
    spark._jvm.System.gc()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Use Parquet and Arrow batch sizes tuned for wide tables within a ``with`` block, unless already configured."""
    settings = filter_unset_settings(spark, WIDE_ROW_SETTINGS)
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        # Unset rather than restore: restoring could leak values set by a concurrent block in another thread.
        for key in settings:
            spark.conf.unset(key)


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently to improve executor utilization."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
