"""Jobs that fit feature transforms on the training payments and apply them to new data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from riskloom.frames import create_summary_df
from riskloom.functions.draws import SEED
from riskloom.functions.payments import is_labelled, build_row_features
from riskloom.operators import entities
from riskloom.operators.categories import CategoryEncoder, category_counts, fill_plan
from riskloom.operators.entities import EntityStatistics
from riskloom.operators.matrix import FEATURES_COL, FeatureMatrix
from riskloom.operators.numeric import NumericRules, moments, summarise
from riskloom.operators.preparation import Engineering, Preparation, prepare_split
from riskloom.operators.rebalancing import rebalanced
from riskloom.operators.sampling import VALIDATION_FRACTION, held_out
from riskloom.schema import (
    ID_COL,
    LABEL_COL,
    get_numeric_features,
    get_categorical_features,
)
from riskloom.session import run_in_parallel
from riskloom.sources.folders import Folder, resolve_output_folder
from riskloom.sources.sinks import Table
from riskloom.sources.tables import (
    read_labelled_payments,
    read_payments,
    read_table,
    read_transactions,
)


def derive_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the log amount, hour, day, week and card-email key for each training transaction."""
    transactions_df = read_table(spark, data_dir, "train_transaction")
    feature_exprs = build_row_features(transactions_df.columns)
    return transactions_df.select(
        ID_COL, *(expr.alias(name) for name, expr in feature_exprs.items())
    )


def entity_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-card and per-billing-address amount aggregates to each training transaction."""
    transactions_df = read_table(spark, data_dir, "train_transaction").select(
        ID_COL, *entities.INPUT_COLUMNS
    )
    entity_stats = EntityStatistics.fit(transactions_df)
    return entity_stats.attach(transactions_df).select(ID_COL, *entity_stats.names)


def impute_median(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing numeric values in the test payments with exact training medians, and summarise each feature.

    Saves the fill values and writes the ``filled`` table.
    """
    output = resolve_output_folder(spark, output_dir, "median-fill")
    train_payments, test_payments = (
        read_payments(spark, data_dir, dataset) for dataset in ("train", "test")
    )
    features = get_numeric_features(*train_payments.column_groups())
    train_stats, test_stats, n_test = run_in_parallel(
        spark,
        [
            partial(summarise, train_payments.column_groups(), features),
            partial(moments, test_payments.column_groups(), features),
            test_payments.transactions.count,
        ],
    )
    NumericRules.median_fill(train_stats).save(output)
    Table(output / "filled").replace(
        NumericRules.load(output).apply(test_payments.merged())
    )
    rows = []
    for name, stats in train_stats.items():
        test_mean = (
            test_stats[name].filled(n_test, stats.median).mean if n_test else None
        )
        rows.append(
            (name, stats.n, stats.median, n_test - test_stats[name].n, test_mean)
        )
    schema = "feature string, n_train_values bigint, fill_value double, n_filled bigint, test_mean double"
    return create_summary_df(spark, rows, schema)


def impute_median_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate median fill values within ``rank_error``, shuffling only a small summary per task."""
    payments = read_payments(spark, data_dir, "train")
    tables = payments.column_groups()
    train_stats, n_rows = run_in_parallel(
        spark,
        [
            partial(summarise, tables, get_numeric_features(*tables), rank_error),
            payments.transactions.count,
        ],
    )
    rows = [
        (name, stats.n, n_rows - stats.n, stats.median)
        for name, stats in train_stats.items()
    ]
    return create_summary_df(
        spark,
        rows,
        "feature string, n_values bigint, n_missing bigint, fill_value double",
    )


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the test transactions with the training mean and standard deviation, and report the scaled ranges.

    Saves the scaling parameters and writes the ``scaled`` table.
    """
    output = resolve_output_folder(spark, output_dir, "scaling")
    train_df, test_df = (
        read_table(spark, data_dir, f"{dataset}_transaction")
        for dataset in ("train", "test")
    )
    features = get_numeric_features(train_df)
    train_stats, test_stats = run_in_parallel(
        spark, [partial(moments, df, features) for df in (train_df, test_df)]
    )
    NumericRules.standard_scale(train_stats).save(output)
    scaler = NumericRules.load(output)
    Table(output / "scaled").replace(
        scaler.apply(read_transactions(spark, data_dir, "test"))
    )
    rows = []
    for name, (_, centre, divisor) in scaler.rules.items():
        bounds = [
            None if x is None else (x - centre) / divisor
            for x in (test_stats[name].least, test_stats[name].most)
        ]
        rows.append((name, centre, divisor, *bounds))
    return create_summary_df(
        spark,
        rows,
        "feature string, centre double, divisor double, test_min double, test_max double",
    )


def categorical_fill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a fill value for each categorical feature, and an encoder based on its cardinality."""
    merged_df = read_payments(spark, data_dir, "train").merged()
    features = get_categorical_features(merged_df)
    plan_df = fill_plan(category_counts(merged_df, features), features)
    return plan_df.select(
        "feature", "n_missing", "fill_value", "fill_count", "n_distinct", "encoder"
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the test transactions' low-cardinality features using the sorted training vocabulary."""
    train_df, test_df = (
        read_table(spark, data_dir, f"{dataset}_transaction")
        for dataset in ("train", "test")
    )
    encoder = CategoryEncoder.fit(
        train_df, get_categorical_features(train_df), folds=False
    )
    feature_structs = [
        struct(lit(name), encoder.code(name), lit(len(vocabulary)))
        for name, vocabulary in encoder.vocabularies.items()
        if vocabulary
    ]
    encoded = array(*feature_structs).cast(
        "array<struct<feature string, category_code int, n_known int>>"
    )
    is_unseen = col("category_code") == col("n_known")
    return test_df.select(ID_COL, inline(encoded)).select(
        ID_COL, "feature", "category_code", is_unseen.alias("unseen")
    )


def target_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode the test payments' high-cardinality features using smoothed training fraud rates.

    Saves the fitted encoder.
    """
    output = resolve_output_folder(spark, output_dir, "target-encoding")
    merged_dfs = [
        read_payments(spark, data_dir, dataset).merged()
        for dataset in ("train", "test")
    ]
    train_df, test_df = (
        df.withColumns(build_row_features(df.columns)) for df in merged_dfs
    )
    CategoryEncoder.fit(
        train_df.where(is_labelled()), get_categorical_features(train_df), folds=False
    ).save(output)
    encoder = CategoryEncoder.load(output)
    feature_structs = [
        struct(lit(name), f"{name}.n_train", f"{name}.encoded")
        for name in encoder.rate_bytes
    ]
    encoded = array(*feature_structs).cast(
        "array<struct<feature string, n_train bigint, encoded double>>"
    )
    return encoder.with_rates(test_df.select(ID_COL, *encoder.rate_bytes)).select(
        ID_COL, inline(encoded)
    )


def _with_feature_count(matrix: FeatureMatrix, *leading_cols: str) -> DataFrame:
    return matrix.rows.select(
        *leading_cols, lit(len(matrix.names)).alias("n_features"), FEATURES_COL
    )


def preprocess_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validation_fraction: float = VALIDATION_FRACTION,
    imbalance: str | None = None,
    seed: int = SEED,
    out_of_fold: bool = True,
    neighbour_tolerance: float = 0.0,
) -> DataFrame:
    """Split the labelled payments, fit imputation, encoding and scaling on the training split, and transform both.

    Training rows use out-of-fold target encoding unless ``out_of_fold`` is false. Saves the fitted preprocessing
    and writes the ``prepared`` matrix. With an ``imbalance`` strategy, such as smote or undersample, also writes the
    resampled training split as ``rebalanced``. SMOTE uses exact neighbours unless ``neighbour_tolerance`` is set.
    """
    output = resolve_output_folder(spark, output_dir, "preprocessing")
    labelled_payments = read_labelled_payments(spark, data_dir)
    is_held_out = held_out(labelled_payments.transactions, validation_fraction, seed)
    prepared = prepare_split(labelled_payments, is_held_out, output, out_of_fold)
    if imbalance:
        rebalanced(
            prepared.where(~is_held_out), imbalance, seed, neighbour_tolerance
        ).save(output / "rebalanced")
        output.write_json(
            "rebalancing.json",
            {"imbalance": imbalance, "neighbour_tolerance": neighbour_tolerance},
        )
    return _with_feature_count(prepared, ID_COL, LABEL_COL, "split_name")


def preprocess_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit imputation, encoding and scaling on all labelled payments, and apply them to the test payments.

    Saves the fitted preprocessing and writes the ``prepared`` matrix.
    """
    output = resolve_output_folder(spark, output_dir, "preprocessing")
    Preparation.fit(read_labelled_payments(spark, data_dir)).save(output)
    prepared = Preparation.load(output).apply(
        read_payments(spark, data_dir, "test").merged()
    )
    return _with_feature_count(prepared.save(output / "prepared"), ID_COL)


def engineer_train_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add card and address statistics, drop low-variance and correlated features, and report each feature's status.

    Saves the feature contract and the statistics, and writes the ``engineered_train`` table.
    """
    output = resolve_output_folder(spark, output_dir, "engineering")
    engineering, engineered = Engineering.fit_and_apply(
        read_payments(spark, data_dir, "train").merged()
    )
    engineering.save(output)
    Table(output / "engineered_train").replace(engineered.unpack(ID_COL, LABEL_COL))
    contract = engineering.contract
    feature_indices = {name: index for index, name in enumerate(contract.kept)}
    rows = [
        (
            name,
            variance,
            contract.verdict(name),
            contract.correlated_with.get(name),
            feature_indices.get(name),
        )
        for name, variance in contract.variances.items()
    ]
    schema = "feature string, pop_variance double, verdict string, correlated_with string, feature_no int"
    return create_summary_df(spark, rows, schema)


def engineer_test_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contract_dir: str | None = None,
) -> DataFrame:
    """Build the test payments' model input from the saved feature contract and training statistics.

    ``contract_dir`` is the output of ``engineer_train_features``; if omitted, both are fitted first. Writes the
    ``engineered_test`` table in the training column order.
    """
    output = resolve_output_folder(spark, output_dir, "engineering")
    if contract_dir is None:
        Engineering.fit(read_payments(spark, data_dir, "train").merged()).save(output)
    engineering = Engineering.load(
        output if contract_dir is None else Folder(spark, str(contract_dir))
    )
    engineered = engineering.apply_raw(
        read_payments(spark, data_dir, "test").merged()
    ).materialised()
    Table(output / "engineered_test").replace(engineered.unpack(ID_COL))
    return _with_feature_count(engineered, ID_COL, "card_seen")
