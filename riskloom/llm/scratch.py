"""Temporary tables for intermediate results, stored in the cluster's shared directory."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.folders import temporary_folder

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to Parquet and reads it back. The tables are deleted on exit.

    Like a checkpoint, a table survives executor loss. It also gives Spark an actual size for planning downstream
    tasks and joins, whereas size estimates compound across successive checkpoints.
    """
    with temporary_folder(spark, purpose) as folder:
        table_ids = count()

        def materialize(df: DataFrame) -> DataFrame:
            path = (folder / str(next(table_ids))).path
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize
