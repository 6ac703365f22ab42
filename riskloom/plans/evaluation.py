"""Jobs that evaluate models from their logged scores, gate deployments and publish metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, date_sub, desc, lit, weekday

from riskloom.functions.measures import utc_date
from riskloom.functions.payments import DEFAULT_THRESHOLD, confidence, is_labelled
from riskloom.operators import evaluation
from riskloom.operators.deployment import Gate, publish_metrics, register_decisions
from riskloom.operators.evaluation import TARGET_RECALL, CostMatrix
from riskloom.schema import LABEL_COL
from riskloom.sources.folders import resolve_output_folder
from riskloom.sources.logs import PREDICTION_LOG
from riskloom.sources.tables import read_table

CANDIDATE_KEY = ["run_date", "model_name"]


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def confusion_and_cost(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    costs: CostMatrix = CostMatrix(),
) -> DataFrame:
    """Compute each candidate's confusion matrix, classification metrics and business costs at ``threshold``."""
    return evaluation.compute_confusion_matrix(
        _read_holdout_scores(spark, data_dir), CANDIDATE_KEY, threshold, costs
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's ROC and precision-recall curves, with a point for every distinct score."""
    return evaluation.compute_roc_pr_curves(
        evaluation.build_score_curve(
            _read_holdout_scores(spark, data_dir), CANDIDATE_KEY
        ),
        CANDIDATE_KEY,
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates of each training run by exact AUC-ROC, and report their average precision."""
    metrics_df = evaluation.compute_ranking_metrics(
        evaluation.build_score_curve(
            _read_holdout_scores(spark, data_dir), CANDIDATE_KEY
        ),
        CANDIDATE_KEY,
    )
    return evaluation.with_model_rank(metrics_df, ["run_date"])


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    target_recall: float = TARGET_RECALL,
    costs: CostMatrix = CostMatrix(),
) -> DataFrame:
    """Compare the candidates of each training run, evaluating each at its own tuned threshold."""
    leaderboard_df = evaluation.build_leaderboard(
        _read_holdout_scores(spark, data_dir), ["run_date"], target_recall, costs
    )
    metric_cols = [
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        "precision",
        "recall",
        "f1",
        "total_cost",
        "net_cost",
    ]
    return leaderboard_df.select(
        *CANDIDATE_KEY, "model_rank", "auc_roc", "auc_pr", *metric_cols
    )


def threshold_for_recall(
    spark: SparkSession, data_dir: str, target_pcts: tuple[int, ...] = (82, 85)
) -> DataFrame:
    """Find each candidate's highest-precision threshold that meets each target recall percentage."""
    operating_points = [
        evaluation.point_at_recall(percent / 100) for percent in target_pcts
    ]
    return evaluation.evaluate_operating_points(
        _read_holdout_scores(spark, data_dir), CANDIDATE_KEY, *operating_points
    ).select(
        *CANDIDATE_KEY,
        lit(list(target_pcts))[col("point_no")].alias("target_pct"),
        "threshold",
        (col("tp") + col("fp")).alias("n_flagged"),
        "precision",
        "recall",
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, costs: CostMatrix = CostMatrix()
) -> DataFrame:
    """Compute each candidate's recall, precision and cost at 50 thresholds from 0.1 to 0.9."""
    sweep_df = evaluation.sweep_thresholds(
        _read_holdout_scores(spark, data_dir), CANDIDATE_KEY, costs=costs
    )
    return sweep_df.select(
        *CANDIDATE_KEY,
        "step_no",
        "threshold",
        "tp",
        "fp",
        "fn",
        "recall",
        "precision",
        "total_cost",
    )


def cost_sensitive_gain(
    spark: SparkSession,
    data_dir: str,
    target_recall: float = TARGET_RECALL,
    costs: CostMatrix = CostMatrix(),
) -> DataFrame:
    """Compute the recall gain and cost saving from class weighting for each training run."""
    metrics_df = evaluation.evaluate_operating_points(
        _read_holdout_scores(spark, data_dir),
        CANDIDATE_KEY,
        evaluation.point_at_recall(target_recall),
        costs=costs,
    )
    return evaluation.compute_weighting_gain(metrics_df, ["run_date"])


def _get_candidates_with_auc(
    spark: SparkSession, data_dir: str, target_recall: float
) -> DataFrame:
    leaderboard_df = evaluation.build_leaderboard(
        _read_holdout_scores(spark, data_dir), ["run_date"], target_recall
    )
    return leaderboard_df.where(col("auc_roc").isNotNull())


def deploy_passing_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gate: Gate = Gate(),
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Apply the deployment gate to each training run's best model, and report the active model after each run.

    ``output_dir`` is the model registry. Each run is recorded in the registry history once, with the reason for
    the decision. Only a run that passes the gate changes the active model.
    """
    decisions_df = gate.decisions(
        _get_candidates_with_auc(spark, data_dir, target_recall), "run_date"
    )
    history_df = register_decisions(
        decisions_df, resolve_output_folder(spark, output_dir, "registry")
    )
    return history_df.drop("min_auc_roc", "min_recall", "reason")


def publish_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Publish the metrics of the latest run's best model as a table and as a JSON file."""
    candidates_df = _get_candidates_with_auc(spark, data_dir, target_recall)
    latest_best_df = candidates_df.orderBy(desc("run_date"), "model_rank").limit(1)
    return publish_metrics(
        latest_best_df, resolve_output_folder(spark, output_dir, "metrics")
    )


def prediction_summary(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count each live model's total predictions, flagged predictions and predictions per confidence band."""
    n_flagged = count_if(col("score") >= threshold)
    band_counts = [
        count_if(confidence(col("score")) == band).alias(f"n_{band}")
        for band in ("high", "medium", "low")
    ]
    return (
        PREDICTION_LOG.read(spark, data_dir, "model_name", "score")
        .groupBy("model_name")
        .agg(
            count("*").alias("n_predictions"),
            lit(float(threshold)).alias("threshold"),
            n_flagged.alias("n_flagged"),
            (n_flagged / count("*")).alias("flag_rate"),
            *band_counts,
        )
    )


def live_auc_approx(
    spark: SparkSession, data_dir: str, tolerance: float = 0.002
) -> DataFrame:
    """Approximate each live model's weekly AUC-ROC to within ``tolerance``, without sorting the prediction log."""
    score_date = utc_date("scored_at")
    labelled_df = (
        PREDICTION_LOG.read(
            spark, data_dir, "model_name", "scored_at", "score", LABEL_COL
        )
        .where(is_labelled())
        .withColumn("week_start", date_sub(score_date, weekday(score_date)))
    )
    return evaluation.binned_auc(labelled_df, ["model_name", "week_start"], tolerance)
