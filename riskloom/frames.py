"""General DataFrame helpers."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.session import get_shared_root

Record = dict[str, Any]

ROWS_PER_HASH_TABLE = 250_000


def materialised(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared checkpoint directory so that the result survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def prepare_shuffle_hash_side(
    rows: DataFrame, key: str, n_rows: int, n_partitions: int = 0
) -> DataFrame:
    """Partition the narrow build side of a ``shuffle_hash`` join, which avoids sorting and spilling the wide side.

    The hash table cannot spill, so the partition count is raised above ``n_partitions`` (by default the session's
    shuffle partition count) when ``n_rows`` requires it.
    """
    min_partitions = math.ceil(n_rows / ROWS_PER_HASH_TABLE)
    if not n_partitions and min_partitions <= int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return rows
    return rows.repartition(max(min_partitions, n_partitions), key)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), tables)


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame of summary rows (one per column, rule or model) from tuples or dicts keyed by column name."""
    struct_type = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_records(summary_df: DataFrame) -> list[Record]:
    """Collect rows to the driver as dicts. Use only for results whose size does not grow with the data."""
    return [row.asDict(recursive=True) for row in summary_df.collect()]
