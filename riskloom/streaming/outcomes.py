"""Streaming join of served predictions to their ground-truth outcomes, regardless of arrival order."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from riskloom.frames import cached, create_summary_df
from riskloom.functions.payments import is_labelled
from riskloom.operators.evaluation import with_metrics
from riskloom.plans.scoring import SERVED_MODEL
from riskloom.schema import LABEL_COL
from riskloom.sources.folders import resolve_output_folder
from riskloom.sources.logs import OUTCOME_LOG, REQUEST_LOG
from riskloom.sources.requests import RequestReader, rejected_requests
from riskloom.sources.sinks import AppendLog, UpsertTable
from riskloom.streaming.buckets import (
    BUCKET_COL,
    BatchKeys,
    with_id_bucket,
    bucketed_upsert_table,
)
from riskloom.streaming.requests import score_accepted_requests, load_pinned_model
from riskloom.streaming.runner import (
    StreamOptions,
    read_event_stream,
    events,
    reading_once,
    run_stream,
)

_REQUEST_ID_COL = REQUEST_LOG.key
_VERDICTS = ("tp", "fp", "fn", "tn")


def stream_match_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Score every valid request, join each prediction to its latest outcome and assign a ``verdict``.

    Predictions are appended to ``answers`` immediately. The job also maintains ``matches`` (predictions with their
    outcomes), ``confirmed`` (labelled requests with features, for retraining) and ``health`` (current recall and false
    positive rate). A later outcome updates all three. Each micro-batch reads only the ID buckets it touches.
    """
    output_folder = resolve_output_folder(spark, output_dir, "outcomes")
    scorer = load_pinned_model(data_dir, output_folder, model_name)
    reader = RequestReader(*scorer.inputs)
    feature_cols = [*reader.numbers, *reader.texts, "payload"]
    predictions_log = AppendLog(output_folder / "answers", partition_by=[BUCKET_COL])
    quarantine_log = AppendLog(output_folder / "quarantine")
    outcomes_table, matches_table, confirmed_table = (
        bucketed_upsert_table(output_folder / name, _REQUEST_ID_COL)
        for name in ("findings", "matches", "confirmed")
    )
    health_table = UpsertTable(output_folder / "health", ["model_name"])

    @reading_once
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests_df = batch_df.where(col(OUTCOME_LOG.key).isNull()).select(
            _REQUEST_ID_COL, REQUEST_LOG.time, "payload"
        )
        with cached(reader.check(requests_df)) as validated_df:
            quarantine_log.append(rejected_requests(validated_df), batch_id)
            predictions_log.append(
                with_id_bucket(
                    score_accepted_requests(
                        scorer, reader.accepted(validated_df, "payload"), *feature_cols
                    ),
                    _REQUEST_ID_COL,
                ),
                batch_id,
            )

        batch_keys, verdict_counts = BatchKeys(batch_df, _REQUEST_ID_COL), Counter()
        outcomes_df = batch_df.where(is_labelled()).select(
            _REQUEST_ID_COL,
            struct(OUTCOME_LOG.time, OUTCOME_LOG.key, LABEL_COL).alias("finding"),
        )
        if health_table.exists(before=batch_id):
            outcomes_df = outcomes_df.unionByName(
                batch_keys.among(outcomes_table.read(before=batch_id))
            )
            verdict_counts = Counter(
                health_table.changes.read_batch(batch_id - 1)
                .select(*_VERDICTS)
                .first()
                .asDict()
            )
            verdict_counts -= _count_verdicts(
                batch_keys.among(matches_table.read(before=batch_id))
            )
        outcomes_table.upsert(
            with_id_bucket(
                outcomes_df.groupBy(_REQUEST_ID_COL).agg(
                    F.max("finding").alias("finding")
                ),
                _REQUEST_ID_COL,
            ),
            batch_id,
        )

        latest_outcomes_df = outcomes_table.changes.read_batch(batch_id).select(
            _REQUEST_ID_COL, "finding.*"
        )
        joined_df = batch_keys.among(predictions_log.read()).join(
            latest_outcomes_df, _REQUEST_ID_COL, "left"
        )
        matches_table.upsert(
            with_id_bucket(_judged(joined_df), _REQUEST_ID_COL), batch_id
        )
        labelled_df = joined_df.where(is_labelled()).select(
            _REQUEST_ID_COL, REQUEST_LOG.time, LABEL_COL, *feature_cols
        )
        confirmed_table.upsert(with_id_bucket(labelled_df, _REQUEST_ID_COL), batch_id)

        verdict_counts += _count_verdicts(matches_table.changes.read_batch(batch_id))
        confusion_rows = [
            (model_name, *(verdict_counts[verdict] for verdict in _VERDICTS))
        ]
        confusion_df = create_summary_df(
            spark,
            confusion_rows,
            "model_name string, tp bigint, fp bigint, fn bigint, tn bigint",
        )
        health_table.upsert(with_metrics(confusion_df), batch_id)

    outcome_stream = read_event_stream(spark, data_dir, OUTCOME_LOG, options).select(
        _REQUEST_ID_COL, OUTCOME_LOG.key, OUTCOME_LOG.time, LABEL_COL
    )
    combined_stream = events(
        spark, data_dir, REQUEST_LOG, options, "payload"
    ).unionByName(outcome_stream, allowMissingColumns=True)
    run_stream(combined_stream, process_batch, output_folder, options)
    return matches_table.read().drop(BUCKET_COL)


def _judged(predictions_df: DataFrame) -> DataFrame:
    predicted_fraud = col("is_fraud")
    label = col(LABEL_COL)
    verdict_if_fraud = when(predicted_fraud, "tp").otherwise("fn")
    verdict_if_legit = when(predicted_fraud, "fp").otherwise("tn")
    return predictions_df.select(
        *(
            _REQUEST_ID_COL,
            REQUEST_LOG.time,
            "model_name",
            "threshold",
            "fraud_probability",
            "is_fraud",
        ),
        label.alias("confirmed_label"),
        OUTCOME_LOG.time,
        when(label == 1, verdict_if_fraud)
        .when(label == 0, verdict_if_legit)
        .otherwise("open")
        .alias("verdict"),
    )


def _count_verdicts(matches_df: DataFrame) -> Counter:
    return Counter(dict(matches_df.groupBy("verdict").count().collect()))
