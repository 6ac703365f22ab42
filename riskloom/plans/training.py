"""Jobs that train fraud models.

Each job takes ``settings``, defaulting to production sizes. Results always come from the model reloaded from storage.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.frames import materialised, collect_records, create_summary_df
from riskloom.operators import entities, evaluation, explanations, training, trees
from riskloom.operators.deployment import Scorer
from riskloom.operators.matrix import FeatureMatrix
from riskloom.operators.preparation import Engineering, Preparation
from riskloom.operators.sampling import VALIDATION_FRACTION, held_out, split_name
from riskloom.operators.shapley import with_contributions
from riskloom.operators.training import (
    FULL_SETTINGS,
    Fit,
    ModelSpec,
    TrainingSettings,
    fit_and_save,
)
from riskloom.schema import ID_COL, LABEL_COL, get_numeric_features
from riskloom.session import run_in_parallel
from riskloom.sources.folders import Folder, resolve_output_folder
from riskloom.sources.sinks import Table
from riskloom.sources.tables import Payments, read_labelled_payments, read_payments


@dataclass(frozen=True)
class SplitPayments:
    """The ``labelled`` training payments, their merged ``rows`` and the predicate that selects the validation split."""

    labelled: Payments
    rows: DataFrame
    is_held_out: Column

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, seed: int) -> "SplitPayments":
        """Read the payments and compute the train/validation split, which needs only their ids and labels."""
        labelled_payments = read_labelled_payments(spark, data_dir)
        n_tasks = training.task_count(
            int((1 - VALIDATION_FRACTION) * labelled_payments.transactions.count())
        )
        return cls(
            labelled_payments,
            labelled_payments.merged(n_tasks),
            held_out(labelled_payments.transactions, seed=seed),
        )

    @property
    def validation(self) -> DataFrame:
        """The held-out payments."""
        return self.rows.where(self.is_held_out)

    def numeric_matrices(self) -> tuple[FeatureMatrix, FeatureMatrix]:
        """Return the training and validation numeric feature matrices, with missing values filled with 0."""
        matrix = FeatureMatrix.pack(self.rows, get_numeric_features(self.rows))
        return matrix.where(~self.is_held_out), matrix.where(self.is_held_out)


def _fit_single_model(
    spark: SparkSession,
    data_dir: str,
    output: Folder,
    spec: ModelSpec,
    settings: TrainingSettings,
) -> tuple[SplitPayments, Fit]:
    payments = SplitPayments.read(spark, data_dir, settings.seed)
    return (
        payments,
        fit_and_save([spec], *payments.numeric_matrices(), settings, output)[0],
    )


def _fit_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    spec: ModelSpec,
    settings: TrainingSettings,
) -> DataFrame:
    """Fit one model and return each labelled payment with its split, fraud probability and training metadata."""
    payments, fit = _fit_single_model(
        spark,
        data_dir,
        resolve_output_folder(spark, output_dir, "training"),
        spec,
        settings,
    )
    return trees.with_score(payments.rows, fit.model).select(
        ID_COL,
        LABEL_COL,
        split_name(payments.is_held_out),
        lit(fit.fraud_weight).alias("fraud_weight"),
        lit(len(fit.offered)).alias("n_selected"),
        col("score").alias("fraud_probability"),
        lit(len(fit.model.trees)).alias("n_trees"),
    )


def train_boosted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = FULL_SETTINGS,
) -> DataFrame:
    """Fit and save boosted trees on the numeric features, and score the training and validation rows."""
    scored_df = _fit_and_score(
        spark, data_dir, output_dir, training.BOOST_PLAIN, settings
    )
    return scored_df.drop("fraud_weight", "n_selected")


def train_early_stopped(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = FULL_SETTINGS,
) -> DataFrame:
    """Fit and save boosted trees with early stopping on the validation loss."""
    scored_df = _fit_and_score(
        spark, data_dir, output_dir, training.EARLY_PLAIN, settings
    )
    return scored_df.drop("fraud_weight", "n_selected").withColumn(
        "max_trees", lit(settings.trees)
    )


def train_cost_sensitive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = FULL_SETTINGS,
) -> DataFrame:
    """Fit and save class-weighted boosted trees, giving the fraud and legitimate classes equal total weight."""
    return _fit_and_score(
        spark, data_dir, output_dir, training.BOOST_WEIGHTED, settings
    ).drop("n_selected")


def train_hybrid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = FULL_SETTINGS,
) -> DataFrame:
    """Select features with a random forest, fit weighted boosted trees on them, and save both as one model."""
    return _fit_and_score(spark, data_dir, output_dir, training.HYBRID, settings).drop(
        "n_trees"
    )


def forest_select(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = FULL_SETTINGS,
) -> DataFrame:
    """Rank the numeric features by importance with a class-balanced random forest, and save the top half."""
    labelled_payments = read_labelled_payments(spark, data_dir)
    merged_df = labelled_payments.merged(
        training.task_count(labelled_payments.transactions.count())
    )
    matrix = FeatureMatrix.pack(merged_df, get_numeric_features(merged_df))
    train_data, _ = training.materialize_training_data(
        [training.HYBRID], matrix, None, replace(settings, trees=0)
    )
    importances = training.compute_forest_importances(train_data, settings)
    selected_features = training.select_top_half_features(importances)
    resolve_output_folder(spark, output_dir, "selection").write_json(
        "selected_features.json", selected_features
    )
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    return create_summary_df(
        spark,
        [
            (name, importances[name], rank, name in selected_features)
            for rank, name in enumerate(ranked_features, 1)
        ],
        "feature string, importance double, feature_rank int, selected boolean",
    )


def fit_model_suite(
    train_matrix: FeatureMatrix,
    validation_matrix: FeatureMatrix,
    settings: TrainingSettings,
    output: Folder,
) -> list[Fit]:
    """Fit and save the five candidate models, along with their ordered feature list and training metadata."""
    fits = fit_and_save(
        training.MODEL_SUITE, train_matrix, validation_matrix, settings, output
    )
    output.write_json("feature_names.json", train_matrix.names)
    output.write_json(
        "training_record.json",
        {"settings": vars(settings), "models": [fit.summary() for fit in fits]},
    )
    return fits


def train_model_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = FULL_SETTINGS,
) -> DataFrame:
    """Fit and save the five candidate models on one split, and report each with its validation AUC-ROC."""
    payments = SplitPayments.read(spark, data_dir, settings.seed)
    fits = fit_model_suite(
        *payments.numeric_matrices(),
        settings,
        resolve_output_folder(spark, output_dir, "model-suite"),
    )
    scores_df = trees.score_models(payments.validation, [fit.model for fit in fits])
    metrics_df = evaluation.compute_ranking_metrics(
        evaluation.build_score_curve(scores_df, ["model_name"]), ["model_name"]
    )
    auc_roc_by_model = {
        row["model_name"]: row["auc_roc"] for row in collect_records(metrics_df)
    }
    return create_summary_df(
        spark,
        [
            {**fit.summary(), "auc_roc": auc_roc_by_model.get(fit.model.name)}
            for fit in fits
        ],
        "model_name string, n_train bigint, n_fraud_train bigint, fraud_weight double, n_features int, "
        "n_trees int, auc_roc double",
    )


def explain_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = FULL_SETTINGS,
) -> DataFrame:
    """Fit the hybrid model and return each labelled payment's top SHAP feature. Writes all ``attributions``."""
    output = resolve_output_folder(spark, output_dir, "explained-model")
    payments, fit = _fit_single_model(
        spark, data_dir, output, training.HYBRID, settings
    )
    scored_df = trees.with_score(
        payments.rows.select(ID_COL, LABEL_COL, *fit.model.features), fit.model
    )
    shap_df = materialised(
        with_contributions(scored_df, [fit.model]).select(
            ID_COL, LABEL_COL, "score", "inputs", "phis"
        )
    )
    Table(output / "attributions").replace(explanations.long_form(shap_df, fit.model))
    return explanations.with_strongest_reason(shap_df, fit.model, fit.offered).select(
        ID_COL,
        LABEL_COL,
        col("score").alias("fraud_probability"),
        *("base_value", "phi_sum", "abs_phi_sum", "top_feature", "top_phi"),
    )


def fit_scorer(
    labelled_payments: Payments,
    settings: TrainingSettings,
    output: Folder,
    engineered: bool,
) -> Scorer:
    """Fit preprocessing, optional feature engineering and weighted boosted trees on all labelled payments."""
    merged_df = labelled_payments.merged(
        training.task_count(labelled_payments.transactions.count())
    )
    preparation, engineering = run_in_parallel(
        output.spark,
        [
            lambda: Preparation.fit(labelled_payments),
            lambda: Engineering.fit(merged_df) if engineered else None,
        ],
    )
    train_matrix = preparation.apply(
        merged_df, entities.INPUT_COLUMNS, learned_from=lit(True)
    )
    if engineered:
        train_matrix = engineering.apply(train_matrix)
    (fit,) = fit_and_save(
        [training.BOOST_WEIGHTED], train_matrix, None, settings, output
    )
    return Scorer(fit.model, preparation, engineering)


def predict_test_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = FULL_SETTINGS,
) -> DataFrame:
    """Train on all labelled payments and predict every test payment.

    The fitted artifacts are saved under ``serving`` and reloaded for scoring. Writes ``predictions`` as CSV, and
    their statistics as JSON.
    """
    output = resolve_output_folder(spark, output_dir, "prediction")
    fit_scorer(
        read_labelled_payments(spark, data_dir), settings, output, engineered=True
    ).publish(output / "serving")
    scorer = Scorer.load(output / "serving")
    prepared = scorer.prepare(read_payments(spark, data_dir, "test").merged())
    return trees.write_predictions(
        trees.predictions(prepared, scorer.model).drop("margin"), scorer.model, output
    )[0]
