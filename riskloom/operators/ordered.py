"""Running totals, forward fills and row numbers over groups of any size.

A standard window sends a whole group to one task. Here the rows are range-partitioned into slices, the window runs
within each slice, and the carry-over between slices is joined back. Only groups that cross a slice boundary need a
carry-over, so the joined table has at most two rows per slice regardless of data size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from riskloom.frames import materialised
from riskloom.functions.wide import typed_array

_SLICE_COL = "_slice"
_UNBOUNDED_PRECEDING = Window.unboundedPreceding


@dataclass(frozen=True)
class OrderedRows:
    """Rows sorted by ``order`` within each group of ``keys``. The sort key must be unique within a group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    descending: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        descending: bool = False,
    ) -> "OrderedRows":
        """Range-partition the rows and materialise them, since recomputation could choose different boundaries."""
        partitioned_df = df.repartitionByRange(
            *keys, *_sort_columns(order_by, descending)
        )
        return cls(
            materialised(partitioned_df.withColumn(_SLICE_COL, spark_partition_id())),
            keys,
            order_by,
            descending,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, without the internal slice id."""
        return self.sliced.drop(_SLICE_COL)

    def with_sums(
        self, running: Mapping[str, str], totals: Mapping[str, str] | None = None
    ) -> "OrderedRows":
        """Add inclusive running sums and group totals, each given as ``{output name: non-null input column}``."""
        totals = totals or {}
        input_cols = dict.fromkeys([*running.values(), *totals.values()])
        carry_exprs = {
            name: F.sum(column).over(self._earlier_slices())
            for name, column in running.items()
        }
        carry_exprs |= {
            name: F.sum(column).over(Window.partitionBy(*self.keys))
            for name, column in totals.items()
        }
        joined_df = self._with_carry(
            [F.sum(column).alias(column) for column in input_cols], carry_exprs
        )

        running_window = self._inside_slice().rowsBetween(
            _UNBOUNDED_PRECEDING, Window.currentRow
        )
        full_window = self._inside_slice().rowsBetween(
            _UNBOUNDED_PRECEDING, Window.unboundedFollowing
        )
        carry = col("_carry")
        output_cols = {
            name: F.sum(column).over(running_window) + coalesce(carry[name], lit(0))
            for name, column in running.items()
        }
        output_cols |= {
            name: coalesce(carry[name], F.sum(column).over(full_window))
            for name, column in totals.items()
        }
        return replace(self, sliced=joined_df.withColumns(output_cols).drop("_carry"))

    def with_latest(
        self, name: str, value: Column, skip_own_row: bool = False
    ) -> "OrderedRows":
        """Forward-fill the last non-null ``value`` into ``name``, excluding the current row if ``skip_own_row``."""
        sort_key = when(value.isNotNull(), struct(*self.order))
        last_in_slice = (min_by if self.descending else max_by)(value, sort_key)
        joined_df = self._with_carry(
            [last_in_slice.alias(name)],
            {name: last(name, ignorenulls=True).over(self._earlier_slices())},
        )
        running_window = self._inside_slice().rowsBetween(
            _UNBOUNDED_PRECEDING, -1 if skip_own_row else Window.currentRow
        )
        latest = coalesce(
            last(value, ignorenulls=True).over(running_window), col("_carry")[name]
        )
        return replace(self, sliced=joined_df.withColumn(name, latest).drop("_carry"))

    def _inside_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE_COL, *self.keys).orderBy(
            *_sort_columns(self.order, self.descending)
        )

    def _earlier_slices(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE_COL)
            .rowsBetween(_UNBOUNDED_PRECEDING, -1)
        )

    def _with_carry(
        self, slice_aggs: Sequence[Column], carry_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Add the ``_carry`` struct to the rows of groups that span more than one slice."""
        join_key = struct(_SLICE_COL, *self.keys)
        carry_df = (
            self.sliced.groupBy(_SLICE_COL, *self.keys)
            .agg(*slice_aggs)
            .select(
                join_key.alias("_place"),
                struct(*(expr.alias(name) for name, expr in carry_exprs.items())).alias(
                    "_carry"
                ),
                count("*").over(Window.partitionBy(*self.keys)).alias("_slices"),
            )
            .where("_slices > 1")
            .drop("_slices")
        )
        return self.sliced.join(
            broadcast(carry_df), join_key == col("_place"), "left"
        ).drop("_place")


def _sort_columns(order_by: Sequence[str], descending: bool) -> list[Column]:
    return [desc(name) if descending else asc(name) for name in order_by]


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str = "row_no"
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number in a total order, using one shuffle. Return the DataFrame and its row count."""
    sliced_df = materialised(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {_SLICE_COL: spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    slice_stats = (
        sliced_df.groupBy(_SLICE_COL)
        .agg(F.min(name).alias("first"), count("*").alias("size"))
        .collect()
    )
    slices = sorted(slice_stats, key=lambda row: row[_SLICE_COL])
    starts = list(accumulate((row["size"] for row in slices), initial=1))
    offsets = {
        row[_SLICE_COL]: start - row["first"] for row, start in zip(slices, starts)
    }
    offset_array = typed_array(
        (
            f"{offsets.get(slice_id, 0)}L"
            for slice_id in range(max(offsets, default=0) + 1)
        ),
        "BIGINT",
    )
    return (
        sliced_df.withColumn(name, col(name) + offset_array[col(_SLICE_COL)]).drop(
            _SLICE_COL
        ),
        starts[-1] - 1,
    )
