"""Jobs that measure feature and score drift and evaluate retraining policies."""

from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_from_unix_date, least, row_number, when

from riskloom.frames import Record, materialised, collect_records, create_summary_df
from riskloom.functions.draws import SEED
from riskloom.functions.measures import time_bucket_index
from riskloom.operators import policies
from riskloom.operators.distributions import DECILES
from riskloom.operators.drift import MIN_VALUES, DistributionComparison, drift_level
from riskloom.operators.explanations import importance
from riskloom.operators.policies import PolicyLimits
from riskloom.operators.sampling import (
    EARLY_PERIOD_FRACTION,
    in_early_period,
    simulate_fraud_wave,
)
from riskloom.operators.shapley import with_contributions
from riskloom.operators.trees import TreeModel, load_model
from riskloom.plans.scoring import SERVED_MODEL
from riskloom.schema import (
    DAY_SECONDS,
    LABEL_COL,
    MONITORED_FEATURES,
    get_numeric_features,
)
from riskloom.session import run_in_parallel
from riskloom.sources.folders import Folder, resolve_output_folder
from riskloom.sources.logs import PREDICTION_LOG
from riskloom.sources.sinks import Table
from riskloom.sources.tables import read_payments, read_table, read_transactions

# Recommend retraining when the number of HIGH-drift features or the percentage of drifted features exceeds its limit.
MAX_HIGH_DRIFT_FEATURES = 3
MAX_DRIFTED_PCT = 30

_REPORT_SCHEMA = (
    "n_period_a bigint, n_period_b bigint, fraud_rate_a double, fraud_rate_b double, n_checked int, n_drifted int, "
    "n_high int, n_medium int, n_low int, top_features string, retrain_recommended boolean"
)


def _split_periods(
    transactions_df: DataFrame, early_share: float
) -> tuple[DataFrame, DataFrame]:
    is_early = in_early_period(transactions_df, early_share)
    return transactions_df.where(is_early), transactions_df.where(~is_early)


def _compare_training_periods(
    spark: SparkSession,
    data_dir: str,
    early_share: float,
    features: Sequence[str] = MONITORED_FEATURES,
) -> DistributionComparison:
    return DistributionComparison(
        *_split_periods(read_table(spark, data_dir, "train_transaction"), early_share),
        features,
    )


def feature_psi(
    spark: SparkSession,
    data_dir: str,
    early_share: float = EARLY_PERIOD_FRACTION,
    open_ends: bool = False,
    features: Sequence[str] = MONITORED_FEATURES,
    n_bins: int = DECILES,
) -> DataFrame:
    """Compute each monitored feature's population stability index (PSI), using the early period as the baseline.

    With ``open_ends``, values outside the baseline range are counted in the outermost bins instead of left unbinned.
    """
    return (
        _compare_training_periods(spark, data_dir, early_share, features)
        .measures(open_ends, n_bins)
        .drop("ks_stat")
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    early_share: float = EARLY_PERIOD_FRACTION,
    features: Sequence[str] = MONITORED_FEATURES,
    n_bins: int = DECILES,
) -> DataFrame:
    """Test each monitored feature for drift using PSI and Kolmogorov-Smirnov, and assign a drift level and rank."""
    return _compare_training_periods(spark, data_dir, early_share, features).verdicts(
        n_bins
    )


def compute_drift_and_importance(
    baseline_df: DataFrame,
    current_df: DataFrame,
    model: TreeModel,
    features: Sequence[str],
    n_bins: int = DECILES,
) -> DataFrame:
    """Compute each feature's PSI between two periods and its mean absolute SHAP value in each period."""
    drift_level_col = when(
        least("n_a", "n_b") >= MIN_VALUES, drift_level(col("psi"))
    ).alias("drift_level")
    report_df = (
        DistributionComparison(baseline_df, current_df, features)
        .measures(n_bins=n_bins)
        .drop("ks_stat")
        .select("*", drift_level_col)
    )
    for period, period_df in zip("ab", (baseline_df, current_df)):
        importance_df = importance(with_contributions(period_df, [model]), [model])
        importance_df = importance_df.select(
            "feature", col("mean_abs_phi").alias(f"importance_{period}")
        )
        report_df = report_df.join(importance_df, "feature", "left").fillna(
            {f"importance_{period}": 0.0}
        )
    rank_windows = {
        period: Window.orderBy(F.round(f"importance_{period}", 9).desc(), "feature")
        for period in "ab"
    }
    return report_df.withColumns(
        {
            f"rank_{period}": row_number().over(window)
            for period, window in rank_windows.items()
        }
    )


def model_feature_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = SERVED_MODEL,
    features: Sequence[str] = (),
    n_bins: int = 20,
    early_share: float = EARLY_PERIOD_FRACTION,
    models_dir: str | None = None,
) -> DataFrame:
    """Report feature drift and changes in feature importance for a saved model.

    ``features`` defaults to the features the model splits on. Also writes the report as JSON.
    """
    model = load_model(
        read_table(spark, models_dir or data_dir, "model_trees"), model_name
    )
    periods = _split_periods(
        read_table(spark, data_dir, "train_transaction"), early_share
    )
    report_df = materialised(
        compute_drift_and_importance(
            *periods, model, features or model.features, n_bins
        )
    )
    report = {
        "model_name": model.name,
        "n_bins": n_bins,
        "features": collect_records(report_df.orderBy("rank_b")),
    }
    resolve_output_folder(spark, output_dir, "model-drift").write_json(
        "model_drift_report.json", report
    )
    return report_df


def stress_drift(
    spark: SparkSession,
    data_dir: str,
    early_share: float = EARLY_PERIOD_FRACTION,
    growth: float = 2.5,
    seed: int = SEED,
) -> DataFrame:
    """Run the drift tests with a simulated fraud spike in the later period."""
    baseline_df, current_df = _split_periods(
        read_table(spark, data_dir, "train_transaction"), early_share
    )
    return DistributionComparison(
        baseline_df,
        simulate_fraud_wave(current_df, growth, seed=seed),
        MONITORED_FEATURES,
    ).verdicts()


def clipped_histograms(
    spark: SparkSession,
    data_dir: str,
    early_share: float = EARLY_PERIOD_FRACTION,
    n_features: int = 6,
) -> DataFrame:
    """Compute per-period histograms of the most drifted features, with outliers clipped."""
    comparison = _compare_training_periods(spark, data_dir, early_share)
    top_drifted_df = (
        comparison.verdicts().where("drifted").orderBy("psi_rank").limit(n_features)
    )
    return comparison.histograms(
        [row["feature"] for row in collect_records(top_drifted_df)]
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every numeric feature for drift between the training and test sets."""
    train_dfs, test_dfs = (
        read_payments(spark, data_dir, dataset).column_groups()
        for dataset in ("train", "test")
    )
    drift_df = DistributionComparison(
        train_dfs, test_dfs, get_numeric_features(*train_dfs)
    ).verdicts()
    return drift_df.withColumnsRenamed({"n_a": "n_train", "n_b": "n_test"}).drop(
        "psi_rank"
    )


def drift_screen_approx(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Approximate each numeric feature's train/test Kolmogorov-Smirnov statistic to within ``tolerance``."""
    train_df, test_df = (
        read_table(spark, data_dir, f"{dataset}_transaction")
        for dataset in ("train", "test")
    )
    distances_df = DistributionComparison(
        train_df, test_df, get_numeric_features(train_df), rank_error=tolerance / 2
    ).distances()
    return distances_df.withColumnsRenamed({"n_a": "n_train", "n_b": "n_test"})


def write_drift_report(
    transactions_df: DataFrame, early_share: float, output: Folder, keep_periods: bool
) -> Record:
    """Write the drift report as JSON and return it. With ``keep_periods``, also write both periods as tables."""
    periods = dict(zip("ab", _split_periods(transactions_df, early_share)))

    def summarise_period(name: str) -> Record:
        period_df = (
            Table(output / f"period_{name}").replace(periods[name])
            if keep_periods
            else periods[name]
        )
        n_rows, fraud_rate = period_df.agg(F.count("*"), avg(LABEL_COL)).first()
        return {f"n_period_{name}": n_rows, f"fraud_rate_{name}": fraud_rate}

    def run_drift_tests() -> list[Record]:
        results = collect_records(
            DistributionComparison(*periods.values(), MONITORED_FEATURES).verdicts()
        )
        return sorted(results, key=lambda row: row["psi_rank"])

    results, baseline_stats, current_stats = run_in_parallel(
        output.spark,
        [run_drift_tests, *(partial(summarise_period, name) for name in periods)],
    )
    level_counts = Counter(row["drift_level"] for row in results)
    n_drifted = sum(row["drifted"] for row in results)
    top_features = [
        {**row, "psi": round(row["psi"], 4), "ks_stat": round(row["ks_stat"], 4)}
        for row in results[:10]
    ]
    report = {
        **baseline_stats,
        **current_stats,
        "n_checked": len(results),
        "n_drifted": n_drifted,
        **{
            f"n_{level.lower()}": level_counts[level]
            for level in ("HIGH", "MEDIUM", "LOW")
        },
        "level_shares": {
            level: count / len(results) for level, count in level_counts.items()
        },
        "retrain_recommended": level_counts["HIGH"] > MAX_HIGH_DRIFT_FEATURES
        or 100 * n_drifted > MAX_DRIFTED_PCT * len(results),
        "top_features": top_features,
    }
    output.write_json("drift_report.json", report)
    return report


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    early_share: float = EARLY_PERIOD_FRACTION,
) -> DataFrame:
    """Return a one-row summary of drift between the early and later periods, with a retraining recommendation.

    Writes both periods as tables and the report as JSON.
    """
    output = resolve_output_folder(spark, output_dir, "drift")
    report = write_drift_report(
        read_transactions(spark, data_dir, "train"),
        early_share,
        output,
        keep_periods=True,
    )
    feature_names = ",".join(row["feature"] for row in report["top_features"])
    return create_summary_df(
        spark, [{**report, "top_features": feature_names}], _REPORT_SCHEMA
    )


def _compute_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df = PREDICTION_LOG.read(
        spark, data_dir, "model_name", "scored_at", "score", LABEL_COL
    )
    return policies.daily_health(
        predictions_df.withColumn("day", time_bucket_index("scored_at", DAY_SECONDS))
    )


def daily_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live model's daily recall and false positive rate, and its score PSI against its first week."""
    return _compute_daily_health(spark, data_dir).select(
        "model_name",
        date_from_unix_date(col("day").cast("int")).alias("score_date"),
        *(
            "day_no",
            "n_predictions",
            "n_fraud",
            "n_legit",
            "recall",
            "false_positive_rate",
            "score_psi",
        ),
    )


def retraining_schedule(
    spark: SparkSession, data_dir: str, limits: PolicyLimits = PolicyLimits()
) -> DataFrame:
    """List the days on which the threshold, periodic and hybrid policies would have retrained each live model."""
    return policies.retrains(
        materialised(_compute_daily_health(spark, data_dir)), limits
    )


def write_policy_report(
    health_df: DataFrame, limits: PolicyLimits, output: Folder
) -> DataFrame:
    """Write the retraining policy scorecard as a table and as JSON, and return the table."""
    scorecard_df = Table(output / "scorecard").replace(
        policies.scorecard(health_df, limits)
    )
    rows = collect_records(scorecard_df)
    recommended = {
        row["model_name"]: row["policy"] for row in rows if row["recommended"]
    }
    output.write_json(
        "retraining_report.json", {"recommended": recommended, "policies": rows}
    )
    return scorecard_df


def retraining_policy_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: PolicyLimits = PolicyLimits(),
) -> DataFrame:
    """Compare the three retraining policies on each live model's history, and recommend one in a JSON report."""
    return write_policy_report(
        _compute_daily_health(spark, data_dir),
        limits,
        resolve_output_folder(spark, output_dir, "policies"),
    )
