"""Streaming metrics for model predictions and model health gauges."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    isnan,
    posexplode,
    row_number,
    struct,
    when,
)

from riskloom.frames import create_summary_df
from riskloom.functions.measures import HIGHER_IS_BETTER, band, time_bucket_index
from riskloom.functions.payments import DEFAULT_THRESHOLD
from riskloom.operators.episodes import is_score_shift
from riskloom.operators.ordered import OrderedRows
from riskloom.schema import DAY_SECONDS, HOUR_SECONDS
from riskloom.sources.folders import resolve_output_folder
from riskloom.sources.logs import PREDICTION_LOG, METRIC_LOG
from riskloom.sources.sinks import AppendLog, UpsertTable
from riskloom.streaming.rollups import (
    ChangedTimeRange,
    rollup_tumbling_counts,
    upsert_aggregates,
    maintain_rollup,
    panes,
)
from riskloom.streaming.runner import (
    StreamOptions,
    read_event_stream,
    events,
    reading_once,
    run_stream,
)

HIGH_CONFIDENCE_SCORE = 0.8


def stream_prediction_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count fraud and legitimate predictions in 1-minute and 10-minute tumbling windows, with running totals."""
    prediction = (
        when(col("score") >= DEFAULT_THRESHOLD, "fraud")
        .otherwise("legitimate")
        .alias("prediction")
    )
    scores_df = events(spark, data_dir, PREDICTION_LOG, options, "score")
    minute_panes_df = panes(
        scores_df,
        PREDICTION_LOG.time,
        60,
        [prediction],
        count("*").alias("n_predictions"),
    )

    output = resolve_output_folder(spark, output_dir, "prediction-volume")
    panes_table = UpsertTable(output / "panes", ["window_start", "prediction"])
    results_table = UpsertTable(
        output / "results", ["window_minutes", *panes_table.key]
    )
    totals_log = AppendLog(output / "totals")

    def collect_class_counts(counts_df: DataFrame) -> Counter:
        return Counter(
            dict(counts_df.groupBy("prediction").sum("n_predictions").collect())
        )

    @reading_once
    def write_batch(updated_panes_df: DataFrame, batch_id: int) -> None:
        """Recompute windows from the earliest change, offset by the previous totals minus those windows' old counts."""
        is_affected = ChangedTimeRange(updated_panes_df).onwards("window_start", 600)
        prior_counts = Counter()
        if totals_log.exists(before=batch_id):
            prior_counts = collect_class_counts(
                totals_log.read_batch(batch_id - 1)
            ) - collect_class_counts(panes_table.read(batch_id).where(is_affected))
        panes_table.upsert(updated_panes_df, batch_id)
        affected_panes_df = panes_table.read().where(is_affected)
        new_totals = (prior_counts + collect_class_counts(affected_panes_df)).items()
        totals_log.append(
            create_summary_df(
                spark, new_totals, "prediction string, n_predictions bigint"
            ),
            batch_id,
        )

        windows_df = rollup_tumbling_counts(
            affected_panes_df, (1, 10), ["prediction"], "n_predictions"
        )
        ordered_windows = OrderedRows.of(
            windows_df, ["window_minutes", "prediction"], ["window_start"]
        )
        offset = when(col("prediction") == "fraud", prior_counts["fraud"]).otherwise(
            prior_counts["legitimate"]
        )
        running_totals_df = ordered_windows.with_sums(
            {"running_total": "n_predictions"}
        ).rows
        results_table.upsert(
            running_totals_df.withColumn(
                "running_total", offset + col("running_total")
            ),
            batch_id,
        )

    run_stream(minute_panes_df, write_batch, output, options, "update")
    return results_table.read()


def stream_score_histogram(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a cumulative score histogram per model and 5-minute window, with a bucket width of 0.1."""
    bucket_counts = array(
        *(count_if(col("score") <= tenths / 10) for tenths in range(11))
    ).alias("counts")
    scores_df = events(spark, data_dir, PREDICTION_LOG, options, "model_name", "score")
    histogram_df = (
        panes(scores_df, PREDICTION_LOG.time, 300, ["model_name"], bucket_counts)
        .select(
            "model_name",
            "window_start",
            posexplode("counts").alias("bucket_no", "n_at_or_below"),
        )
        .withColumn("upper_bound", col("bucket_no") / 10)
    )
    key_cols = ["model_name", "window_start", "bucket_no"]
    output = resolve_output_folder(spark, output_dir, "score-histogram")
    return upsert_aggregates(
        histogram_df.select(*key_cols, "upper_bound", "n_at_or_below"),
        key_cols,
        output,
        options,
    )


def stream_score_shift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Compare each model's hourly mean score with its trailing 24-hour mean, which includes that hour."""
    scores_df = events(spark, data_dir, PREDICTION_LOG, options, "model_name", "score")
    agg_exprs = [count("*").alias("n_1h"), F.sum("score").alias("score_sum")]
    hourly_panes_df = panes(
        scores_df, PREDICTION_LOG.time, HOUR_SECONDS, ["model_name"], *agg_exprs
    )

    def recompute_windows(
        panes_df: DataFrame, changed_range: ChangedTimeRange
    ) -> DataFrame:
        trailing_24h = (
            Window.partitionBy("model_name")
            .orderBy(time_bucket_index("window_start", HOUR_SECONDS))
            .rangeBetween(-23, 0)
        )
        return (
            panes_df.where(changed_range.near("window_start", DAY_SECONDS, DAY_SECONDS))
            .select(
                "model_name",
                col("window_start").alias("hour_start"),
                "n_1h",
                (col("score_sum") / col("n_1h")).alias("mean_1h"),
                F.sum("n_1h").over(trailing_24h).alias("n_24h"),
                (
                    F.sum("score_sum").over(trailing_24h)
                    / F.sum("n_1h").over(trailing_24h)
                ).alias("mean_24h"),
            )
            .where(changed_range.near("hour_start", after=DAY_SECONDS))
            .withColumn("score_gap", F.abs(col("mean_1h") - col("mean_24h")))
            .withColumn("shifted", is_score_shift(col("score_gap")))
        )

    output = resolve_output_folder(spark, output_dir, "score-shift")
    return maintain_rollup(
        hourly_panes_df,
        ["model_name", "window_start"],
        recompute_windows,
        ["model_name", "hour_start"],
        output,
        options,
    )


def stream_recent_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    n_recent: int = 1000,
) -> DataFrame:
    """Maintain statistics over each model's latest ``n_recent`` predictions.

    The ``recent`` log is the only state needed: a duplicate of an evicted prediction is too old to re-enter the top N.
    """
    output = resolve_output_folder(spark, output_dir, "recent-stats")
    recent_log = AppendLog(output / "recent")
    results_table = UpsertTable(output / "results", ["model_name"])
    score = col("score")
    recency_rank = row_number().over(
        Window.partitionBy("model_name").orderBy(
            desc("scored_at"), desc("prediction_id")
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = (
            batch_df.unionByName(recent_log.read_batch(batch_id - 1))
            if recent_log.exists(before=batch_id)
            else batch_df
        )
        # For limits up to this threshold, each task keeps only its top N rows per model before the shuffle.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.windowGroupLimitThreshold", n_recent
        )
        recent_log.append(
            candidates_df.distinct()
            .withColumn("age", recency_rank)
            .where(col("age") <= n_recent)
            .drop("age"),
            batch_id,
        )
        agg_exprs = [
            count("*").alias("n_recent"),
            F.min("scored_at").alias("oldest_at"),
            F.max("scored_at").alias("newest_at"),
            avg((score >= DEFAULT_THRESHOLD).cast("int")).alias("flag_rate"),
            avg(score).alias("mean_score"),
            count_if(score > HIGH_CONFIDENCE_SCORE).alias("n_high_confidence"),
        ]
        results_table.upsert(
            recent_log.read_batch(batch_id).groupBy("model_name").agg(*agg_exprs),
            batch_id,
        )

    scores_df = read_event_stream(spark, data_dir, PREDICTION_LOG, options).select(
        "prediction_id", "scored_at", "model_name", score
    )
    run_stream(scores_df, write_batch, output, options)
    return results_table.read()


def stream_health_gauges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the latest reading per model and gauge, with status bands for recall and false positive rate."""
    key_cols = ["model_name", "metric_name"]
    reading = col("reading")
    metric_name = col("metric_name")
    status_band = when(
        metric_name == "recall", band(reading, (0.75, 0.85), HIGHER_IS_BETTER)
    ).when(metric_name == "false_positive_rate", band(reading, (0.10, 0.15)))
    # The max is unaffected by duplicates and late-arriving older samples, so one state row per gauge is enough.
    latest_df = (
        read_event_stream(spark, data_dir, METRIC_LOG, options)
        .where(col("model_name").isNotNull() & reading.isNotNull() & ~isnan(reading))
        .groupBy(*key_cols)
        .agg(F.max(struct("sampled_at", "pod_name", reading)).alias("newest"))
        .select(*key_cols, "newest.reading", "newest.sampled_at", "newest.pod_name")
    )
    return upsert_aggregates(
        latest_df.withColumn("band", status_band),
        key_cols,
        resolve_output_folder(spark, output_dir, "gauges"),
        options,
    )
