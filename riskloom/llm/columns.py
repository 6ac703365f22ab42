"""Column helpers shared by the corpus operators."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    lit,
    regexp_count,
    zeroifnull,
)

from riskloom.llm.ragged import bounded_slices
from riskloom.session import filter_unset_settings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1024 * 1024

# Each task holds several off-heap copies of a batch, in the JVM and in Python. Buffer sizes are rounded up to a
# power of two, so keep the batch limit just below one.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7680k"}


def word_count(text_col: str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return zeroifnull(regexp_count(text_col, lit(WORD_PATTERN))).cast("bigint")


def utf8_bytes(text_col: str | Column) -> Column:
    """Encode text as UTF-8 bytes. Null becomes an empty byte string."""
    return coalesce(
        (col(text_col) if isinstance(text_col, str) else text_col).cast("binary"),
        lit(b""),
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def release_memory() -> None:
    """Release a task's freed memory to the operating system.

    Python workers are reused across tasks, and the Arrow and NumPy allocators would otherwise retain peak memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def apply_text_udf(
    text_col: str | Column,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply an Arrow UDF to whole texts, passed as binary arrays with null treated as empty.

    ``make_transform`` runs once per task and returns the function to apply. To bound its memory use, that function
    receives about ``chunk_bytes`` at a time, or a single text if it is longer. Unless the session already sets the
    Arrow batch size, this also sets it to a value suited to large rows.
    """
    spark = SparkSession.active()
    for name, value in filter_unset_settings(spark, _SMALL_ARROW_BATCH_CONF).items():
        spark.conf.set(name, value)

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        release_memory()
        for texts in batches:
            for chunk_slice in bounded_slices(
                pc.binary_length(texts).to_numpy(), chunk_bytes
            ):
                yield transform(texts[chunk_slice].cast(pa.binary()))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from transform_batches(batches)
        release_memory()

    return arrow_udf(apply, return_type)(utf8_bytes(text_col))


def alias_passthrough_columns(
    input_df: DataFrame, without: str = "", **working_cols: Column
) -> DataFrame:
    """Add ``working_cols`` and alias the input columns by position to avoid name collisions, dropping ``without``."""
    passthrough_cols = [
        f"_carried{i}"
        for i, name in enumerate(input_df.columns)
        if name.lower() != without.lower()
    ]
    aliases = [f"_carried{i}" for i in range(len(input_df.columns))]
    return (
        input_df.select("*", *working_cols.values())
        .toDF(*aliases, *working_cols)
        .select(*passthrough_cols, *working_cols)
    )


def restore_passthrough_columns(
    aliased_df: DataFrame, original_df: DataFrame, result_cols: Mapping[str, Column]
) -> DataFrame:
    """Undo ``alias_passthrough_columns`` and add ``result_cols``, which replace original columns of the same name."""
    pending_cols = {
        name.lower(): column.alias(name) for name, column in result_cols.items()
    }
    result_names, output_cols = set(pending_cols), []
    for i, name in enumerate(original_df.columns):
        if name.lower() not in result_names:
            output_cols.append(col(f"_carried{i}").alias(name))
        elif name.lower() in pending_cols:
            output_cols.append(pending_cols.pop(name.lower()))
    return aliased_df.select(*output_cols, *pending_cols.values())
