"""Validation, scoring and drift monitoring for the stream of JSON scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    when,
)

from riskloom.frames import cached
from riskloom.functions.measures import utc_date
from riskloom.functions.payments import confidence
from riskloom.functions.wide import string_array_literal
from riskloom.operators import drift
from riskloom.operators.deployment import ACTIVE, Scorer
from riskloom.operators.distributions import value_counts, with_bin_index
from riskloom.operators.training import FULL_SETTINGS, TrainingSettings
from riskloom.operators.trees import load_model, with_score
from riskloom.plans.scoring import SERVED_MODEL
from riskloom.plans.training import fit_scorer
from riskloom.schema import (
    AMOUNT_COL,
    CARD_COL,
    DAY_SECONDS,
    PRODUCT_COL,
    REQUEST_FEATURES,
)
from riskloom.session import temporary_settings
from riskloom.sources.folders import Folder, resolve_output_folder
from riskloom.sources.logs import REQUEST_LOG
from riskloom.sources.requests import (
    RequestReader,
    declared_fields_present,
    extra_fields,
    rejected_requests,
)
from riskloom.sources.sinks import AppendLog, Table, UpsertTable
from riskloom.sources.tables import read_labelled_payments, read_table
from riskloom.streaming.rollups import panes
from riskloom.streaming.runner import StreamOptions, events, reading_once, run_stream

# Whole-stage codegen would fuse hundreds of feature expressions over one narrow row into a method too large for the JVM.
_NO_CODEGEN_SETTINGS = {"spark.sql.codegen.wholeStage": "false"}
_PROVENANCE_COLUMNS = ("model_name", "release", "threshold")
_PINNED_RELEASE_FILE = "served_release.json"


def stream_validate_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Route requests to a typed ``accepted`` table or to ``quarantine``, and return each one's validation result."""
    output = resolve_output_folder(spark, output_dir, "request-validation")
    accepted_log = AppendLog(output / "accepted")
    quarantine_log = AppendLog(output / "quarantine")
    reader = RequestReader()

    @reading_once
    def write_batch(validated_df: DataFrame, batch_id: int) -> None:
        enriched_df = validated_df.withColumns(
            {"n_declared": declared_fields_present(), "extras": extra_fields()}
        )
        accepted_log.append(
            reader.accepted(enriched_df, "n_declared", "extras"), batch_id
        )
        quarantine_log.append(rejected_requests(validated_df), batch_id)

    run_stream(
        reader.check(events(spark, data_dir, REQUEST_LOG, options, "payload")),
        write_batch,
        output,
        options,
    )
    accepted_df = accepted_log.read().select(
        "request_id",
        lit("ok").alias("verdict"),
        AMOUNT_COL,
        CARD_COL,
        PRODUCT_COL,
        "n_declared",
    )
    return accepted_df.unionByName(
        quarantine_log.read().select("request_id", "verdict"), allowMissingColumns=True
    )


def score_accepted_requests(
    scorer: Scorer, accepted_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return a prediction for each accepted request, with the model, release and threshold that produced it."""
    score, model = col("score"), scorer.model
    return with_score(
        scorer.prepare(
            accepted_df, "requested_at", *passthrough_cols, row_id="request_id"
        ),
        model,
    ).select(
        "request_id",
        "requested_at",
        *passthrough_cols,
        F.round(score, 4).alias("fraud_probability"),
        (score >= model.threshold).alias("is_fraud"),
        confidence(score).alias("confidence"),
        lit(model.name).alias("model_name"),
        lit(scorer.release).cast("string").alias("release"),
        lit(model.threshold).alias("threshold"),
    )


def get_prediction_log(output: Folder) -> AppendLog:
    """Return the log that ``run_scoring_stream`` appends its predictions to."""
    return AppendLog(output / "predictions")


def run_scoring_stream(
    scorer: Scorer, data_dir: str, output: Folder, options: StreamOptions
) -> DataFrame:
    """Score new requests into the ``predictions`` log, quarantine invalid ones, and return all logged predictions."""
    prediction_log = get_prediction_log(output)
    quarantine_log = AppendLog(output / "quarantine")
    reader = RequestReader(*scorer.inputs)

    def write_batch(requests_df: DataFrame, batch_id: int) -> None:
        with temporary_settings(requests_df.sparkSession, _NO_CODEGEN_SETTINGS), cached(
            reader.check(requests_df)
        ) as validated_df:
            quarantine_log.append(rejected_requests(validated_df), batch_id)
            prediction_log.append(
                score_accepted_requests(
                    scorer, reader.accepted(validated_df), AMOUNT_COL
                ),
                batch_id,
            )

    run_stream(
        events(output.spark, data_dir, REQUEST_LOG, options, "payload"),
        write_batch,
        output,
        options,
    )
    return prediction_log.read()


def load_pinned_model(data_dir: str, output: Folder, model_name: str) -> Scorer:
    """Load a stored model, copying it to the job's ``serving`` folder on the first run so that restarts reuse it."""
    serving_folder = output / "serving"
    output.pin(model_name=model_name)
    if not serving_folder.has(ACTIVE):
        model = load_model(
            read_table(output.spark, data_dir, "model_trees"), model_name
        )
        Scorer(model).publish(serving_folder, {"source": "stored"})
    return Scorer.load(serving_folder)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Score valid requests with a stored model, returning the fraud probability, fraud flag and confidence level."""
    output = resolve_output_folder(spark, output_dir, "request-scoring")
    return run_scoring_stream(
        load_pinned_model(data_dir, output, model_name), data_dir, output, options
    ).drop(*_PROVENANCE_COLUMNS)


def stream_score_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    serving_dir: str | None = None,
    settings: TrainingSettings = FULL_SETTINGS,
    switch_release: bool = False,
) -> DataFrame:
    """Score valid requests with the active model and preprocessing from the serving folder.

    If there is no active release, a class-weighted model is first trained on the labelled payments and published.
    A resumed stream stays pinned to its release unless ``switch_release`` is set, which pins the currently active one.
    """
    output = resolve_output_folder(spark, output_dir, "request-scoring")
    serving_folder = (
        output / "serving" if serving_dir is None else Folder(spark, str(serving_dir))
    )
    if not serving_folder.has(ACTIVE):
        fit_scorer(
            read_labelled_payments(spark, data_dir), settings, output, engineered=False
        ).publish(serving_folder)
    if switch_release or not output.has(_PINNED_RELEASE_FILE):
        output.write_json(_PINNED_RELEASE_FILE, serving_folder.read_json(ACTIVE))
    scorer = Scorer.load(serving_folder, output.read_json(_PINNED_RELEASE_FILE))
    return run_scoring_stream(scorer, data_dir, output, options).drop(
        "requested_at", *_PROVENANCE_COLUMNS
    )


def stream_request_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the daily per-feature PSI of valid requests against the training transactions.

    The ``baseline`` bins are computed on the first run and persisted, so that PSI is comparable across days.
    """
    output = resolve_output_folder(spark, output_dir, "request-drift")
    baseline_table = Table(output / "baseline")
    results_table = UpsertTable(output / "results", ["request_date", "feature"])
    if not baseline_table.exists():
        counts_df = value_counts(
            {"n": read_table(spark, data_dir, "train_transaction")}, REQUEST_FEATURES
        )
        baseline_table.replace(
            drift.compute_baseline_bins(counts_df, ["feature"]).where(
                col("n_a") >= drift.MIN_VALUES
            )
        )
    bins_df = broadcast(baseline_table.read())

    reader = RequestReader()
    feature_map = when(
        col("verdict") == "ok",
        map_from_arrays(string_array_literal(reader.numbers), "numbers"),
    )
    feature_values_df = (
        reader.check(events(spark, data_dir, REQUEST_LOG, options, "payload"))
        .select(REQUEST_LOG.time, explode(feature_map).alias("feature", "value"))
        .where(col("value").isNotNull())
        .join(bins_df.select("feature", "edges"), "feature")
    )
    agg_exprs = [count("*").alias("n_b"), drift.bin_counts().alias("bins_b")]
    daily_panes_df = panes(
        with_bin_index(feature_values_df),
        REQUEST_LOG.time,
        DAY_SECONDS,
        ["feature"],
        *agg_exprs,
    )

    def write_batch(updated_panes_df: DataFrame, batch_id: int) -> None:
        psi_df = (
            updated_panes_df.where(col("n_b") >= drift.MIN_VALUES)
            .join(bins_df, "feature")
            .select(
                utc_date("window_start").alias("request_date"),
                "feature",
                col("n_b").alias("n_values"),
                drift.population_stability_index().alias("psi"),
            )
        )
        results_table.upsert(
            psi_df.withColumn("drift_level", drift.drift_level(col("psi"))), batch_id
        )

    run_stream(daily_panes_df, write_batch, output, options, "update")
    return results_table.read()
