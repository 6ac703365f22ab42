"""Sinks that store results as plain Parquet, CSV or JSON folders using Spark's built-in readers and writers."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from riskloom.sources.folders import Folder

BATCH_COL = "batch"

_SCHEMA_FILE = "_schema.json"
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class _FileTable:
    folder: Folder
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    rows_per_group: int | None = None

    def _write(self, df: DataFrame, folder: Folder) -> None:
        writer = df.write.format(self.file_format).options(
            **_FORMAT_OPTIONS[self.file_format]
        )
        if self.rows_per_group:
            writer = writer.option("parquet.block.row.count.limit", self.rows_per_group)
        writer.save(folder.path, partitionBy=list(self.partition_by) or None)

    def _read(self, folder: Folder, schema: StructType | None) -> DataFrame:
        reader = folder.spark.read.format(self.file_format).options(
            **_FORMAT_OPTIONS[self.file_format]
        )
        return reader.load(folder.path, schema=schema)

    @contextmanager
    def _drafted(self, df: DataFrame) -> Iterator[Folder]:
        """Write ``df`` to a hidden sibling staging folder and yield it, so it can be committed with one rename."""
        with self.folder.parent.scratch("_draft") as staging_folder:
            self._write(df, staging_folder)
            yield staging_folder


@dataclass(frozen=True)
class Table(_FileTable):
    """The output table of a batch job."""

    def exists(self) -> bool:
        """Return whether the table has been fully written."""
        return self.folder.has(_SCHEMA_FILE)

    def read(self) -> DataFrame:
        """Read the table using the schema it was written with."""
        return self._read(
            self.folder, StructType.fromJson(self.folder.read_json(_SCHEMA_FILE))
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame that reads the stored data.

        Once the new data is written, any previous version is archived in the sibling ``_replaced`` folder, never deleted.
        """
        if self.folder.exists():
            with self._drafted(df) as staging_folder:
                archive_suffix = (
                    f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
                )
                self.folder.move_to(
                    self.folder.parent
                    / "_replaced"
                    / f"{self.folder.name}-{archive_suffix}"
                )
                staging_folder.move_to(self.folder)
        else:
            self._write(df, self.folder)
        self.folder.write_json(_SCHEMA_FILE, df.schema.jsonValue())
        return self._read(self.folder, df.schema)


@dataclass(frozen=True)
class AppendLog(_FileTable):
    """An append-only table partitioned by ``batch``. Batch IDs are consecutive and start at 0."""

    def exists(self, before: int | None = None) -> bool:
        """Return whether any batch has been committed, optionally considering only IDs below ``before``."""
        return before != 0 and self._partition(0).exists()

    def n_batches(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        return next(
            batch_id for batch_id in count() if not self._partition(batch_id).exists()
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Atomically append ``df`` as batch ``batch_id``.

        The write is idempotent: an existing batch is left unchanged. ``df`` is still evaluated, because a stream
        replaying a micro-batch only commits its state by executing it.
        """
        if batch_id == 0:
            self.folder.write_json(_SCHEMA_FILE, df.schema.jsonValue())
        with self._drafted(df) as staging_folder:
            if not self._partition(batch_id).exists():
                staging_folder.move_to(self._partition(batch_id))

    def numbered(self, before: int | None = None) -> DataFrame:
        """Read all batches, or those with IDs below ``before``, including the ``batch`` column."""
        schema = StructType.fromJson(self.folder.read_json(_SCHEMA_FILE)).add(
            BATCH_COL, "long"
        )
        df = self._read(self.folder, schema)
        df = df.select(schema.names) if self.partition_by else df
        return df if before is None else df.where(col(BATCH_COL) < before)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or those with IDs below ``before``, without the ``batch`` column."""
        return self.numbered(before).drop(BATCH_COL)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._read(
            self._partition(batch_id),
            StructType.fromJson(self.folder.read_json(_SCHEMA_FILE)),
        )

    def _partition(self, batch_id: int) -> Folder:
        return self.folder / f"{BATCH_COL}={batch_id}"


class UpsertTable:
    """A keyed streaming sink backed by a changelog. Reads return the latest row per key if it is ``live``.

    Filters on key columns are pushed down to the file scan, so lookups can skip unrelated keys.
    """

    def __init__(
        self, folder: Folder, key: Sequence[str], partition_by: Sequence[str] = ()
    ):
        self.changes = AppendLog(folder, partition_by=partition_by)
        self.key = list(key)

    def exists(self, before: int | None = None) -> bool:
        """Return whether any batch has been committed, optionally considering only IDs below ``before``."""
        return self.changes.exists(before)

    def upsert(
        self, df: DataFrame, batch_id: int, retract: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key. Keys in ``retract`` are deleted with tombstones, unless they also appear in ``df``."""
        df = df.withColumn("live", lit(True))
        if retract is not None:
            df = df.unionByName(
                retract.select(*self.key, lit(False).alias("live")),
                allowMissingColumns=True,
            )
        self.changes.append(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before batch ``before``."""
        latest_first_window = Window.partitionBy(self.key).orderBy(
            desc(BATCH_COL), desc("live")
        )
        ranked_df = self.changes.numbered(before).withColumn(
            "_age", row_number().over(latest_first_window)
        )
        return ranked_df.where("_age = 1 AND live").drop("_age", "live", BATCH_COL)
