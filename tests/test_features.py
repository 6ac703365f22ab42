"""Tests for fitted feature transforms against hand-computed examples and pandas reference implementations."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from riskloom.functions.payments import confidence, build_row_features
from riskloom.operators.entities import EntityStatistics
from riskloom.operators.numeric import NumericRules, moments, summarise
from riskloom.plans import features
from riskloom.sources.folders import Folder
from riskloom.sources.sinks import Table
from tests.support import NAN, make_df, read_merged, collect_sorted, to_pandas


def test_row_features_edge_cases(spark):
    df = make_df(
        spark,
        "transactiondt bigint, transactionamt double, card1 double, p_emaildomain string",
        [
            (-1, -1.0, None, ""),
            (90_000, 0.0, 12.0, " A.example"),
            (604_800 * 52, NAN, NAN, None),
        ],
    )
    assert collect_sorted(
        df.withColumns(build_row_features(df.columns)).drop(*df.columns[1:])
    ) == [
        (-1, None, 23, 6, 51, "nan_nan"),
        (90_000, 0.0, 1, 1, 0, "12_ A.example"),
        (604_800 * 52, None, 0, 0, 0, "nan_nan"),
    ]
    assert list(build_row_features(["transactionamt", "card1"])) == [
        "transactionamt_log"
    ]


def test_confidence_bands_use_double_precision_arithmetic(spark):
    bands_df = spark.range(1).select(
        *(confidence(lit(score)) for score in (0.8, 0.2, 0.6))
    )
    assert tuple(bands_df.first()) == ("high", "medium", "low")


def test_median_imputation_and_population_stddev_scaling(spark):
    df = make_df(
        spark,
        "x double, flat double, void double",
        [(x, 0.1, None) for x in (1, 2, 3, 10, None, NAN)],
    )
    fill_rules = NumericRules.median_fill(summarise(df, df.columns)).rules
    assert {name: rule.fill for name, rule in fill_rules.items()} == {
        "x": 2.5,
        "flat": 0.1,
        "void": 0.0,
    }
    scaler = NumericRules.standard_scale(moments(df, df.columns))
    assert scaler.rules == {
        "x": (None, 4.0, pytest.approx(3.535534)),
        "flat": (None, 0.1, 1),
        "void": (None, 0, 1),
    }
    assert scaler.apply(df).where("x IS NULL AND flat = 0").count() == 2


def test_null_keys_get_null_entity_statistics(spark):
    schema = "transactionid int, card1 bigint, transactionamt double"
    df = make_df(
        spark, schema, [(1, 5, 10.0), (2, None, 3.0), (3, None, 4.0), (4, 6, NAN)]
    )
    statistics = EntityStatistics.fit(df)
    assert collect_sorted(
        statistics.attach(df), "transactionid", *statistics.names
    ) == [
        (1, 1, 10.0, None, 0.0),
        (2, None, None, None, None),
        (3, None, None, None, None),
        (4, 0, None, None, None),
    ]


def preprocess_with_pandas(
    train_pdf: pd.DataFrame, input_pdf: pd.DataFrame
) -> pd.DataFrame:
    def get_categoricals(pdf: pd.DataFrame) -> pd.DataFrame:
        categoricals = pdf.select_dtypes("object").mask(
            lambda values: values.isin(["", "nan"])
        )
        card = pdf["card1"].map(lambda number: f"{number:.0f}")
        return categoricals.assign(
            card1_email=card + "_" + categoricals["p_emaildomain"].fillna("nan")
        )

    numeric_pdf = train_pdf.drop(columns="isfraud").select_dtypes("number")
    medians = (
        numeric_pdf.dropna(axis=1, how="all")
        .median()
        .reindex(numeric_pdf.columns, fill_value=0)
    )
    imputed_pdf = numeric_pdf.fillna(medians)
    scales = imputed_pdf.std(ddof=0).where(imputed_pdf.nunique() > 1, 1)
    result = dict(
        (
            (input_pdf[numeric_pdf.columns].fillna(medians) - imputed_pdf.mean())
            / scales
        ).items()
    )
    result["transactionamt_log"] = np.log1p(
        input_pdf["transactionamt"].where(lambda amount: amount > -1)
    ).fillna(0)
    for name, unit_seconds, period in (
        ("txn_hour", 3600, 24),
        ("txn_day", 86_400, 7),
        ("txn_week", 604_800, 52),
    ):
        result[name] = input_pdf["transactiondt"] // unit_seconds % period
    prior = train_pdf["isfraud"].mean()
    input_categoricals = get_categoricals(input_pdf)
    for name, train_values in get_categoricals(train_pdf).items():
        train_values, input_values = train_values.fillna(
            train_values.mode()[0]
        ), input_categoricals[name].fillna(train_values.mode()[0])
        if train_values.nunique() <= 10:
            result[name] = input_values.map(
                {value: n for n, value in enumerate(sorted(set(train_values)))}
            ).fillna(train_values.nunique())
        else:
            groups = train_pdf["isfraud"].groupby(train_values)
            smoothing_weight = 1 / (1 + np.exp((5 - groups.size()) / 10))
            result[name] = input_values.map(
                prior + smoothing_weight * (groups.mean() - prior)
            ).fillna(prior)
    return pd.DataFrame(result)


def assert_features_close(actual: pd.DataFrame, expected: pd.DataFrame):
    assert sorted(actual["transactionid"]) == list(expected.index)
    np.testing.assert_allclose(
        np.stack(actual["features"]), expected.loc[actual["transactionid"]], atol=1e-8
    )


def test_preprocessing_is_fitted_on_train_split_only(spark, data_dir, tmp_path):
    actual = to_pandas(
        features.preprocess_train(spark, data_dir, str(tmp_path), out_of_fold=False)
    )
    labelled_pdf = read_merged(data_dir, "train").query("isfraud in (0, 1)")
    expected = preprocess_with_pandas(
        labelled_pdf.loc[actual.query("split_name == 'train'")["transactionid"]],
        labelled_pdf,
    )
    feature_names = json.loads((tmp_path / "prepared/_feature_names.json").read_text())
    assert sorted(feature_names) == sorted(expected.columns)
    assert_features_close(actual, expected[feature_names])


def test_fitted_preprocessing_is_applied_to_test_set(spark, payments_dir, tmp_path):
    actual = to_pandas(features.preprocess_test(spark, payments_dir, str(tmp_path)))
    expected = preprocess_with_pandas(
        read_merged(payments_dir, "train"), read_merged(payments_dir, "test")
    )
    assert_features_close(
        actual,
        expected[json.loads((tmp_path / "prepared/_feature_names.json").read_text())],
    )


def engineer_features_with_pandas(
    train_pdf: pd.DataFrame, input_pdf: pd.DataFrame
) -> pd.DataFrame:
    entity_features = {
        f"{key}_txn_{statistic}": input_pdf[key].map(
            train_pdf.groupby(key)["transactionamt"].agg(statistic)
        )
        for key, statistics in (
            ("card1", ["count", "mean", "std"]),
            ("addr1", ["count", "mean"]),
        )
        for statistic in statistics
    }
    entity_features["amt_deviation_from_card_mean"] = (
        input_pdf["transactionamt"] - entity_features["card1_txn_mean"]
    ).abs()
    numeric_pdf = input_pdf[
        train_pdf.drop(columns="isfraud").select_dtypes("number").columns
    ]
    return pd.concat([numeric_pdf, pd.DataFrame(entity_features)], axis=1).fillna(0)


def test_feature_contract_is_fitted_on_train_and_applied_to_test(
    spark, data_dir, tmp_path
):
    selection_report = to_pandas(
        features.engineer_train_features(spark, data_dir, str(tmp_path))
    ).set_index("feature")
    train_pdf = read_merged(data_dir, "train")
    candidates = engineer_features_with_pandas(train_pdf, train_pdf)
    np.testing.assert_allclose(
        selection_report["pop_variance"][candidates.columns],
        candidates.var(ddof=0),
        atol=1e-12,
    )
    high_variance_features = list(candidates.columns[candidates.var(ddof=0) > 0.01])
    is_correlated = (
        np.abs(np.corrcoef(candidates[high_variance_features].to_numpy().T)) > 0.98
    )
    correlated_with = {
        name: high_variance_features[is_correlated[n].argmax()]
        for n, name in enumerate(high_variance_features)
        if is_correlated[n, :n].any()
    }
    selected_features = [
        name for name in high_variance_features if name not in correlated_with
    ]
    assert (
        selection_report["correlated_with"].dropna().to_dict() == correlated_with != {}
    )
    assert (
        list(
            selection_report.query("verdict == 'kept'").sort_values("feature_no").index
        )
        == selected_features
    )
    assert Table(Folder(spark, f"{tmp_path}/engineered_train")).read().columns == [
        "transactionid",
        "isfraud",
        *selected_features,
    ]

    test_features = to_pandas(
        features.engineer_test_features(spark, data_dir, contract_dir=str(tmp_path))
    )
    test_pdf = read_merged(data_dir, "test")
    assert_features_close(
        test_features,
        engineer_features_with_pandas(train_pdf, test_pdf)[selected_features],
    )
    card_seen = test_pdf["card1"].isin(train_pdf["card1"].dropna())
    assert list(test_features["card_seen"]) == list(
        card_seen[test_features["transactionid"]]
    )


def test_approximate_medians_are_within_rank_error(spark, data_dir):
    train_pdf = read_merged(data_dir, "train")
    results = features.impute_median_approx(spark, data_dir).collect()
    assert len(results) == 401
    for name, n_values, n_missing, fill_value in results:
        values = train_pdf[name].dropna()
        assert (n_values, n_missing) == (len(values), len(train_pdf) - len(values))
        assert min((values <= fill_value).sum(), (values >= fill_value).sum()) >= int(
            0.499 * n_values
        )
