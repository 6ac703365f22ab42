"""A reproducible shuffle of any table into equally long shards, from built-in functions alone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from riskloom.frames import materialised
from riskloom.functions.draws import SEED
from riskloom.llm.columns import (
    integer_divide,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from riskloom.llm.permutation import permute_index, with_hash_slice, with_prefix_sums


def assign_shards(
    rows: DataFrame, n_shards: int, key: Sequence[str] = ("doc_id",), seed: int = SEED
) -> DataFrame:
    """Every row with its ``row_number``, ``shard`` and ``slot``, in place of any columns of those names.

    Shards differ by at most one row, and each one's slots count from 0 without a gap. Rows are numbered by their
    ``key`` columns, whatever the table's order, its partitions or the seed. Nulls are keys like any other. Rows with
    equal keys each get a place of their own, in no fixed order among themselves. An empty table stays empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keyed = with_hash_slice(
        alias_passthrough_columns(
            rows, order=xxhash64(*key), tie=struct(*key), rows_here=lit(1)
        ),
        "order",
    )
    slices = materialised(keyed.groupBy("slice").agg(count("*").alias("rows_here")))
    n_rows = slices.agg(F.sum("rows_here")).first()[0] or 1
    number = col("rows_here_before")
    results = {"row_number": number, **shard_and_slot(number, n_rows, n_shards, seed)}
    return restore_passthrough_columns(
        with_prefix_sums(keyed, slices, [], ["order", "tie"]), rows, results
    )


def shard_and_slot(
    row_number: Column, n_rows: int, n_shards: int, seed: int = SEED
) -> dict[str, Column]:
    """The ``shard`` and ``slot`` of a row number. Another seed reshuffles numbered rows without moving them."""
    place = permute_index(
        row_number, lit(n_rows).cast("bigint"), lit(seed).cast("bigint")
    )
    return {
        "shard": (place % n_shards).cast("int"),
        "slot": integer_divide(place, n_shards),
    }


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows that have a ``shard`` and a ``slot`` to a new folder, one Parquet file per shard in slot order."""
    rows.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
