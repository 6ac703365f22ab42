"""Backtesting jobs that evaluate models on payments made after their training period."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from riskloom.frames import Record, collect_records, create_summary_df
from riskloom.functions.payments import elapsed_time_units
from riskloom.operators import evaluation
from riskloom.operators.matrix import FeatureMatrix
from riskloom.operators.sampling import (
    EARLY_PERIOD_FRACTION,
    ClassSizes,
    in_early_period,
)
from riskloom.operators.training import (
    BOOST_WEIGHTED,
    FULL_SETTINGS,
    Fit,
    MissingClass,
    TrainingSettings,
    fit_and_save,
    max_concurrent_fits,
    task_count,
)
from riskloom.operators.trees import TreeModel, score_models
from riskloom.schema import DAY_SECONDS, TIME_COL, WEEK_SECONDS, get_numeric_features
from riskloom.session import run_in_parallel
from riskloom.sources.folders import resolve_output_folder
from riskloom.sources.tables import read_labelled_payments, read_table

_ROUND_SCHEMA = (
    "round_no int, first_day bigint, n_train bigint, n_rows bigint, n_fraud bigint, recall double, "
    "auc_roc double, stale_recall double, stale_auc_roc double"
)


def out_of_time_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = FULL_SETTINGS,
    early_share: float = EARLY_PERIOD_FRACTION,
) -> DataFrame:
    """Train class-weighted boosted trees on the early period and evaluate them on each week of the later period."""
    is_early = in_early_period(
        read_table(spark, data_dir, "train_transaction"), early_share
    )
    payments = read_labelled_payments(spark, data_dir)
    train_payments = payments.where(is_early)
    test_payments = payments.where(~is_early)
    train_df = train_payments.merged(task_count(train_payments.transactions.count()))
    train_matrix = FeatureMatrix.pack(train_df, get_numeric_features(train_df))
    (fit,) = fit_and_save(
        [BOOST_WEIGHTED],
        train_matrix,
        None,
        settings,
        resolve_output_folder(spark, output_dir, "backtest"),
    )
    scores_df = score_models(
        test_payments.merged(),
        [fit.model],
        elapsed_time_units(WEEK_SECONDS).alias("week_no"),
    )
    return evaluation.evaluate_operating_points(
        scores_df, ["week_no"], evaluation.point_at_threshold()
    ).select(
        "week_no",
        (col("n_fraud") + col("n_legit")).alias("n_rows"),
        *("n_fraud", "tp", "fp"),
        try_divide("tp", "n_fraud").alias("recall"),
        col("total_cost").alias("business_cost"),
        "auc_roc",
    )


def periodic_retraining_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = FULL_SETTINGS,
    replay_days: int = 60,
    refit_days: int = 14,
) -> DataFrame:
    """Run a walk-forward backtest over the last ``replay_days`` days, retraining every ``refit_days`` days.

    Each retrained model is compared with the first round's model. Every round's model and result are
    checkpointed, so an interrupted run resumes with the pending rounds.
    """
    output = resolve_output_folder(spark, output_dir, "periodic-backtest")
    payments_df = read_labelled_payments(spark, data_dir).merged()
    day = elapsed_time_units(DAY_SECONDS)
    last_day = payments_df.agg(F.max(day)).first()[0]
    output.pin(
        last_day=last_day,
        replay_days=replay_days,
        refit_days=refit_days,
        **vars(settings),
    )
    start_days = (
        []
        if last_day is None
        else range(last_day + 1 - replay_days, last_day + 1, refit_days)
    )
    round_names = {start: f"from_day_{start}" for start in start_days}
    pending_starts = [
        start
        for start in start_days
        if not (output / round_names[start]).has("result.json")
    ]

    def load_or_fit_model(start: int) -> TreeModel | None:
        if Fit.is_saved(output / round_names[start]):
            return Fit.load(output / round_names[start]).model
        model_spec = BOOST_WEIGHTED._replace(name=round_names[start])
        try:
            return fit_and_save(
                [model_spec], feature_matrix.where(day < start), None, settings, output
            )[0].model
        except MissingClass:
            return None

    def evaluate_round(start: int) -> None:
        test_matrix = feature_matrix.where(day.between(start, start + refit_days - 1))
        result = {
            "round_no": start_days.index(start),
            "first_day": start,
            "n_train": payments_df.where(day < start).count(),
            **_compare_fresh_and_stale_models(
                test_matrix, models[start], models[start_days[0]]
            ),
        }
        (output / round_names[start]).write_json("result.json", result)

    if pending_starts:
        feature_matrix = FeatureMatrix.pack(
            payments_df, get_numeric_features(payments_df), keep=[TIME_COL]
        ).materialised()
        required_starts = sorted({start_days[0], *pending_starts})
        max_workers = max_concurrent_fits(spark, payments_df.count())
        models = dict(
            zip(
                required_starts,
                run_in_parallel(
                    spark,
                    [partial(load_or_fit_model, start) for start in required_starts],
                    max_workers,
                ),
            )
        )
        run_in_parallel(
            spark, [partial(evaluate_round, start) for start in pending_starts]
        )
    return create_summary_df(
        spark,
        [(output / name).read_json("result.json") for name in round_names.values()],
        _ROUND_SCHEMA,
    )


def _compare_fresh_and_stale_models(
    test_matrix: FeatureMatrix,
    fresh_model: TreeModel | None,
    stale_model: TreeModel | None,
) -> Record:
    """Return row counts and, if both classes are present, the recall and AUC-ROC of each available model."""
    class_sizes = ClassSizes.of(test_matrix.rows)
    result = {"n_rows": sum(class_sizes), "n_fraud": class_sizes.fraud}
    models = {
        model.name: model for model in (fresh_model, stale_model) if model is not None
    }
    if min(class_sizes) == 0 or not models:
        return result
    metrics_df = evaluation.evaluate_operating_points(
        score_models(test_matrix, list(models.values())),
        ["model_name"],
        evaluation.point_at_threshold(),
    )
    metrics_by_model = {row["model_name"]: row for row in collect_records(metrics_df)}
    for prefix, model in (("", fresh_model), ("stale_", stale_model)):
        if model is not None:
            result |= {
                prefix + metric: metrics_by_model[model.name][metric]
                for metric in ("recall", "auc_roc")
            }
    return result
