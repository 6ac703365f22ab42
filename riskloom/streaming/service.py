"""Streaming traffic, latency and error metrics for the scoring service, computed from its access log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnan,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from riskloom.functions.measures import band, is_server_error
from riskloom.schema import HOUR_SECONDS
from riskloom.sources.folders import resolve_output_folder
from riskloom.sources.logs import ACCESS_LOG
from riskloom.streaming.rollups import (
    ChangedTimeRange,
    rollup_tumbling_counts,
    upsert_aggregates,
    maintain_rollup,
    panes,
)
from riskloom.streaming.runner import StreamOptions, events

# Inclusive upper bounds of the latency histogram buckets, in milliseconds.
LATENCY_BUCKETS_MS = (10, 50, 100, 250, 500, 1000, 2500, 5000)
WINDOW_SECONDS = 300
REFRESH_SECONDS = 15


def stream_request_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count requests per minute and per hour by method, endpoint and status; dropped requests get status 0."""
    group_cols = ["http_method", "endpoint", "status_code"]
    requests_df = events(spark, data_dir, ACCESS_LOG, options, *group_cols).fillna(
        {"status_code": 0}
    )
    minute_panes_df = panes(
        requests_df, ACCESS_LOG.time, 60, group_cols, count("*").alias("n_requests")
    )

    def recompute_windows(
        panes_df: DataFrame, changed_range: ChangedTimeRange
    ) -> DataFrame:
        nearby_panes_df = panes_df.where(
            changed_range.near("window_start", HOUR_SECONDS, HOUR_SECONDS)
        )
        return rollup_tumbling_counts(
            nearby_panes_df, (1, 60), group_cols, "n_requests"
        ).where(changed_range.near("window_start", HOUR_SECONDS))

    output = resolve_output_folder(spark, output_dir, "request-rates")
    pane_key_cols = ["window_start", *group_cols]
    return maintain_rollup(
        minute_panes_df,
        pane_key_cols,
        recompute_windows,
        ["window_minutes", *pane_key_cols],
        output,
        options,
    )


def _aggregate_latency_histograms(
    spark: SparkSession, data_dir: str, options: StreamOptions
) -> DataFrame:
    latency = col("latency_s")
    latencies_df = events(spark, data_dir, ACCESS_LOG, options, "latency_s").where(
        latency.isNotNull() & ~isnan(latency)
    )
    bucket_counts = [
        count_if(latency <= upper_ms / 1000).alias(f"le_{upper_ms}ms")
        for upper_ms in LATENCY_BUCKETS_MS
    ]
    totals = [count("*").alias("n_requests"), F.sum(latency).alias("latency_sum_s")]
    return panes(
        latencies_df, ACCESS_LOG.time, WINDOW_SECONDS, [], *bucket_counts, *totals
    )


def stream_latency_histogram(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a cumulative latency histogram per 5-minute window."""
    output = resolve_output_folder(spark, output_dir, "latency-histogram")
    return upsert_aggregates(
        _aggregate_latency_histograms(spark, data_dir, options),
        ["window_start"],
        output,
        options,
    )


def latency_percentile_ms(percentile: int) -> Column:
    """Estimate a latency percentile from a histogram row by linear interpolation within the matching bucket."""
    scaled_rank = percentile * col("n_requests")
    candidates = []
    lower_ms = 0
    prev_scaled_count = lit(0)
    for upper_ms in LATENCY_BUCKETS_MS:
        scaled_count = 100 * col(f"le_{upper_ms}ms")
        candidates.append(
            when(
                scaled_count >= scaled_rank,
                lower_ms
                + (upper_ms - lower_ms)
                * (scaled_rank - prev_scaled_count)
                / (scaled_count - prev_scaled_count),
            )
        )
        lower_ms = upper_ms
        prev_scaled_count = scaled_count
    return coalesce(*candidates, lit(float(lower_ms)))


def stream_latency_quantiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain p50, p95 and p99 latency per 5-minute window, with a status band for p95."""
    quantiles_df = _aggregate_latency_histograms(spark, data_dir, options).select(
        "window_start",
        "n_requests",
        *(latency_percentile_ms(p).alias(f"p{p}_ms") for p in (50, 95, 99)),
    )
    banded_df = quantiles_df.withColumn("p95_band", band(col("p95_ms"), (500, 1000)))
    return upsert_aggregates(
        banded_df,
        ["window_start"],
        resolve_output_folder(spark, output_dir, "latency-quantiles"),
        options,
    )


def stream_error_ratio(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the server error ratio over a 5-minute window that slides every 15 seconds, with a status band."""
    agg_exprs = [
        count("*").alias("n_requests"),
        count_if(is_server_error(col("status_code"))).alias("n_errors"),
    ]
    pane_updates_df = panes(
        events(spark, data_dir, ACCESS_LOG, options, "status_code"),
        ACCESS_LOG.time,
        REFRESH_SECONDS,
        [],
        *agg_exprs,
    )

    def recompute_windows(
        panes_df: DataFrame, changed_range: ChangedTimeRange
    ) -> DataFrame:
        pane_start = unix_seconds("window_start")
        window_ends = sequence(
            pane_start + REFRESH_SECONDS,
            pane_start + WINDOW_SECONDS,
            lit(REFRESH_SECONDS),
        )
        return (
            panes_df.where(
                changed_range.near("window_start", WINDOW_SECONDS, WINDOW_SECONDS)
            )
            .withColumn("end", explode(window_ends))
            .groupBy(timestamp_seconds("end").alias("window_end"))
            .agg(
                F.sum("n_requests").alias("n_requests"),
                F.sum("n_errors").alias("n_errors"),
            )
            .where(changed_range.near("window_end", after=WINDOW_SECONDS))
            .withColumn("error_ratio", col("n_errors") / col("n_requests"))
            .withColumn("band", band(col("error_ratio"), (0.01, 0.05)))
        )

    output = resolve_output_folder(spark, output_dir, "error-ratio")
    return maintain_rollup(
        pane_updates_df,
        ["window_start"],
        recompute_windows,
        ["window_end"],
        output,
        options,
    )
