"""Skew-resistant joins to summary tables and fitted lookup tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from riskloom.frames import prepare_shuffle_hash_side, materialised
from riskloom.functions.wide import quoted

BROADCAST_BYTES = 32 * 1024 * 1024
BROADCAST_THRESHOLD_BYTES = 8 * 1024 * 1024
ROWS_PER_LANE = 250_000
MAX_HOT_KEYS = 20_000


def materialise_for_join(summary_df: DataFrame) -> DataFrame:
    """Materialise a narrow table in preparation for joining it to a large one.

    It is broadcast if its estimated size is at most ``BROADCAST_THRESHOLD_BYTES``. Otherwise it joins as a plain scan,
    which lets Spark split skewed partitions on the other side. Spark cannot do that directly after an aggregation.
    """
    return broadcast_if_small(materialised(summary_df))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to an already materialised table if it fits within ``BROADCAST_THRESHOLD_BYTES``."""
    return broadcast(df) if estimate_size_bytes(df) <= BROADCAST_THRESHOLD_BYTES else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size: 8 bytes per row and per field, plus string, binary and nested data."""
    row_size = lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        column = col(quoted(field.name))
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_size += 4 * zeroifnull(octet_length(to_json(column))).cast("bigint")
        elif isinstance(field.dataType, (StringType, BinaryType)):
            row_size += zeroifnull(octet_length(column))
    return df.agg(F.sum(row_size)).first()[0] or 0


def lookup_join(
    df: DataFrame, key: Column, lookup_df: DataFrame, table_bytes: int, row_id: str
) -> DataFrame:
    """Left join ``lookup_df``, matching its unique ``key`` column against the ``key`` expression.

    Small lookup tables are broadcast. Otherwise the hot keys of ``df``, including null, are salted by a hash of
    ``row_id``, and their lookup rows are replicated for every salt value. Any other key is left unsalted, as it
    has at most ``ROWS_PER_LANE`` rows or ``1 / MAX_HOT_KEYS`` of all rows.
    """
    lookup_df = lookup_df.withColumnRenamed("key", "_key")
    keyed_df = df.withColumn("_key", key)
    if table_bytes <= BROADCAST_BYTES:
        return keyed_df.join(broadcast(lookup_df), "_key", "left").drop("_key")

    key_hash = xxhash64("_key")
    hot_keys = materialised(
        keyed_df.groupBy(key_hash.alias("_digest"))
        .agg(ceil(count("*") / ROWS_PER_LANE).alias("_lanes"))
        .where("_lanes > 1")
        .orderBy(desc("_lanes"))
        .limit(MAX_HOT_KEYS)
    )

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            broadcast(hot_keys), key_hash == col("_digest"), "left"
        )
        return joined_df.withColumn("_lane", salt).drop("_digest", "_lanes")

    n_salts = coalesce("_lanes", lit(1))
    salted_df = with_salt(keyed_df, pmod(xxhash64(row_id), n_salts))
    replicated_df = with_salt(
        lookup_df, explode(sequence(lit(0).cast("bigint"), n_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), ["_key", "_lane"], "left").drop(
        "_key", "_lane"
    )


class LookupSpec(NamedTuple):
    """The join key, lookup table and table size for one ``lookup_join`` call."""

    key: Column
    table: DataFrame
    table_bytes: int


def lookup_join_all(
    df: DataFrame, lookups: Sequence[LookupSpec], row_id: str
) -> DataFrame:
    """Apply several lookup joins to a wide DataFrame with a unique ``row_id``, shuffling it at most once.

    Tables too large to broadcast are joined to a materialised projection of the ids and join keys. The results are
    joined back by id, which avoids shuffling rows that are already partitioned by it.
    """
    large_lookups = [
        lookup for lookup in lookups if lookup.table_bytes > BROADCAST_BYTES
    ]
    if large_lookups:
        keys_df = materialised(
            df.select(
                row_id,
                *(
                    lookup.key.alias(f"_key{i}")
                    for i, lookup in enumerate(large_lookups)
                ),
            )
        )
        n_rows = keys_df.count()
        for i, (_, lookup_df, table_bytes) in enumerate(large_lookups):
            values_df = lookup_join(
                keys_df, col(f"_key{i}"), lookup_df, table_bytes, row_id
            ).drop(*keys_df.columns[1:])
            df = df.join(
                prepare_shuffle_hash_side(values_df, row_id, n_rows).hint(
                    "shuffle_hash"
                ),
                row_id,
                "left",
            )
    for lookup in lookups:
        if lookup.table_bytes <= BROADCAST_BYTES:
            df = lookup_join(df, *lookup, row_id)
    return df
