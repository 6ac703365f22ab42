"""Trial runs of every job that trains a model, using the full dataset but only a few shallow boosted trees.

Use them to smoke-test a new data directory or cluster end to end in seconds, before spending hours on full training.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.training import TrainingSettings
from riskloom.plans import backtests, comparisons, releases, training, workflow
from riskloom.streaming import feedback, requests

TRIAL_SETTINGS = TrainingSettings(trees=8, depth=4, bins=32)


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train unweighted boosted trees with trial settings."""
    return training.train_boosted(spark, data_dir, settings=TRIAL_SETTINGS)


def train_early_stopped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees using early stopping, with trial settings."""
    return training.train_early_stopped(spark, data_dir, settings=TRIAL_SETTINGS)


def train_cost_sensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train class-weighted boosted trees with trial settings."""
    return training.train_cost_sensitive(spark, data_dir, settings=TRIAL_SETTINGS)


def train_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on features selected by a random forest, with trial settings."""
    return training.train_hybrid(spark, data_dir, settings=TRIAL_SETTINGS)


def forest_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features using a random forest, with trial settings."""
    return training.forest_select(spark, data_dir, settings=TRIAL_SETTINGS)


def train_model_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the five candidate models with trial settings."""
    return training.train_model_suite(spark, data_dir, settings=TRIAL_SETTINGS)


def explain_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and explain a model with trial settings."""
    return training.explain_trained_model(spark, data_dir, settings=TRIAL_SETTINGS)


def predict_test_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with trial settings and score the test transactions."""
    return training.predict_test_transactions(spark, data_dir, settings=TRIAL_SETTINGS)


def compare_imbalance_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class imbalance strategies with trial settings."""
    return comparisons.compare_imbalance_strategies(
        spark, data_dir, settings=TRIAL_SETTINGS
    )


def compare_cost_sensitive_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unweighted and class-weighted models with trial settings."""
    return comparisons.compare_cost_sensitive_training(
        spark, data_dir, settings=TRIAL_SETTINGS
    )


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the out-of-time backtest with trial settings."""
    return backtests.out_of_time_backtest(spark, data_dir, settings=TRIAL_SETTINGS)


def periodic_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the periodic retraining backtest with trial settings."""
    return backtests.periodic_retraining_backtest(
        spark, data_dir, settings=TRIAL_SETTINGS
    )


def train_and_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retraining and deployment workflow with trial settings."""
    return workflow.train_and_deploy(spark, data_dir, settings=TRIAL_SETTINGS)


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline with trial settings."""
    return workflow.full_run(spark, data_dir, settings=TRIAL_SETTINGS)


def batch_score_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an initial release with trial settings and use it for batch scoring."""
    return releases.batch_score_release(spark, data_dir, settings=TRIAL_SETTINGS)


def evaluate_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an initial release with trial settings and evaluate it."""
    return releases.evaluate_release(spark, data_dir, settings=TRIAL_SETTINGS)


def explain_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an initial release with trial settings and explain it."""
    return releases.explain_release(spark, data_dir, settings=TRIAL_SETTINGS)


def export_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with trial settings and export its trees as a table."""
    return releases.export_trained_model(spark, data_dir, settings=TRIAL_SETTINGS)


def stream_score_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with trial settings and score the request stream."""
    return requests.stream_score_trained_model(spark, data_dir, settings=TRIAL_SETTINGS)


def monitor_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one monitoring and retraining cycle with trial settings."""
    return feedback.monitor_and_retrain(spark, data_dir, settings=TRIAL_SETTINGS)
