"""Sliding and multi-length window aggregates, rolled up from short tumbling windows (panes).

Spark's built-in sliding window copies every event into each window that contains it. Here an event updates one pane,
and only the few pane rows near a change are re-aggregated into windows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    unix_seconds,
    window,
)

from riskloom.functions.measures import time_bucket_start
from riskloom.sources.folders import Folder
from riskloom.sources.sinks import UpsertTable
from riskloom.streaming.runner import StreamOptions, reading_once, run_stream


def panes(
    stream_df: DataFrame,
    time_col: str,
    pane_seconds: int,
    group_cols: Sequence[Column | str],
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate the stream by ``group_cols`` and epoch-aligned pane, identified by its ``window_start``."""
    aggregated_df = stream_df.groupBy(
        window(time_col, f"{pane_seconds} seconds"), *group_cols
    ).agg(*agg_exprs)
    return aggregated_df.select(
        col("window.start").alias("window_start"), *aggregated_df.columns[1:]
    )


def upsert_aggregates(
    updates_df: DataFrame,
    key_cols: Sequence[str],
    output: Folder,
    options: StreamOptions,
) -> DataFrame:
    """Upsert a streaming aggregate's changed rows into the ``results`` table, and return that table."""
    results_table = UpsertTable(output / "results", key_cols)
    run_stream(updates_df, results_table.upsert, output, options, "update")
    return results_table.read()


class ChangedTimeRange:
    """The range from the earliest to the latest pane start time updated by a micro-batch."""

    def __init__(self, updated_panes_df: DataFrame):
        pane_start = unix_seconds("window_start")
        min_start, max_start = updated_panes_df.agg(
            F.min(pane_start), F.max(pane_start)
        ).first()
        self._first = lit(min_start).cast("bigint")
        self._last = lit(max_start).cast("bigint")

    def near(self, time_col: str, before: int = 0, after: int = 0) -> Column:
        """Return a predicate for timestamps within the range, extended by ``before`` and ``after`` seconds."""
        return col(time_col).between(
            timestamp_seconds(self._first - before),
            timestamp_seconds(self._last + after),
        )

    def onwards(self, time_col: str, window_seconds: int) -> Column:
        """Return a predicate for timestamps in or after the first changed epoch-aligned window of the given length."""
        return col(time_col) >= timestamp_seconds(
            self._first - pmod(self._first, lit(window_seconds))
        )


def maintain_rollup(
    pane_updates_df: DataFrame,
    pane_key_cols: Sequence[str],
    recompute_windows: Callable[[DataFrame, ChangedTimeRange], DataFrame],
    result_key_cols: Sequence[str],
    output: Folder,
    options: StreamOptions,
) -> DataFrame:
    """Incrementally update the ``panes`` table and the derived ``results`` table, and return the results.

    ``recompute_windows`` takes all panes and the changed time range, and returns the result rows that may have changed.
    """
    panes_table = UpsertTable(output / "panes", pane_key_cols)
    results_table = UpsertTable(output / "results", result_key_cols)

    @reading_once
    def write_batch(updated_panes_df: DataFrame, batch_id: int) -> None:
        panes_table.upsert(updated_panes_df, batch_id)
        results_table.upsert(
            recompute_windows(panes_table.read(), ChangedTimeRange(updated_panes_df)),
            batch_id,
        )

    run_stream(pane_updates_df, write_batch, output, options, "update")
    return results_table.read()


def rollup_tumbling_counts(
    minute_panes_df: DataFrame,
    window_minutes: Sequence[int],
    group_cols: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Sum per-minute counts into tumbling windows of each length in ``window_minutes``, and add the per-second rate."""
    window_structs = [
        struct(
            lit(minutes).alias("window_minutes"),
            time_bucket_start("minute", 60 * minutes).alias("window_start"),
        )
        for minutes in window_minutes
    ]
    return (
        minute_panes_df.withColumnRenamed("window_start", "minute")
        .select(inline(array(*window_structs)), *group_cols, count_col)
        .groupBy("window_minutes", "window_start", *group_cols)
        .agg(F.sum(count_col).alias(count_col))
        .withColumn("per_second", col(count_col) / (60 * col("window_minutes")))
    )
