"""Tables partitioned by ID bucket, so that a micro-batch reads only the partitions containing its IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright

from riskloom.operators.lookup import materialise_for_join
from riskloom.sources.folders import Folder
from riskloom.sources.sinks import UpsertTable

BUCKET_COL = "id_bucket"
N_BUCKETS = 1024
# IDs mostly increase over time, so bucketing by contiguous range keeps each batch within a few buckets.
ID_RANGE_BITS = 16


def with_id_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add a bucket column derived from the integer ``key`` column."""
    return df.withColumn(
        BUCKET_COL, pmod(shiftright(key, ID_RANGE_BITS), lit(N_BUCKETS)).cast("int")
    )


def bucketed_upsert_table(folder: Folder, key: str) -> UpsertTable:
    """Return an upsert table partitioned by bucket, for rows prepared with ``with_id_bucket``."""
    return UpsertTable(folder, [BUCKET_COL, key], partition_by=[BUCKET_COL])


class BatchKeys:
    """The distinct IDs in a micro-batch."""

    def __init__(self, batch_df: DataFrame, key: str):
        self._key = key
        self._ids = materialise_for_join(batch_df.select(key).distinct())
        self._buckets = [
            row[BUCKET_COL]
            for row in with_id_bucket(self._ids, key)
            .select(BUCKET_COL)
            .distinct()
            .collect()
        ]

    def among(self, stored_df: DataFrame) -> DataFrame:
        """Filter ``stored_df`` to this batch's IDs, using partition pruning to skip other buckets."""
        return (
            stored_df.where(col(BUCKET_COL).isin(self._buckets))
            .join(self._ids, self._key, "left_semi")
            .drop(BUCKET_COL)
        )
