"""Tests for drift metrics and retraining policies against hand-computed examples."""

import numpy as np
import pandas as pd
import pytest
from riskloom.operators.distributions import value_counts
from riskloom.operators.drift import DistributionComparison
from riskloom.plans import drift as jobs
from riskloom.session import temporary_settings
from tests.support import NAN, make_df, collect_sorted, to_pandas


def table(spark, **columns):
    n_rows = max(map(len, columns.values()))
    padded_columns = [
        [*map(float, values), *[None] * (n_rows - len(values))]
        for values in columns.values()
    ]
    return make_df(
        spark,
        ", ".join(f"{name} double" for name in columns),
        list(zip(*padded_columns)),
    )


def exact_ks_distance(left, right) -> float:
    left, right = (
        np.sort(np.asarray(sample)[~np.isnan(sample)]) for sample in (left, right)
    )
    if not len(left) or not len(right):
        return 0.0
    points = np.concatenate([left, right])
    ecdfs = [
        np.searchsorted(sample, points, side="right") / len(sample)
        for sample in (left, right)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


@pytest.fixture(scope="module")
def worked(spark):
    baseline_df = table(
        spark,
        far=range(100),
        flat=[7] * 20,
        overlap=[1, 2, 3, 4],
        gone=range(20),
        void=[NAN],
    )
    current_df = table(
        spark, far=[1000] * 10, flat=[8] * 20, overlap=[3, 4, 5, 6], gone=[], void=[]
    )
    return DistributionComparison(baseline_df, current_df, baseline_df.columns)


def test_psi_and_ks_statistic_edge_cases(worked):
    metrics = {
        row["feature"]: (row["n_bins"], row["psi"], row["ks_stat"])
        for row in worked.measures().collect()
    }
    assert metrics["far"] == (10, pytest.approx(6.900848), 1.0)
    assert metrics["flat"] == (0, 0.0, 1.0)
    assert metrics["gone"] == metrics["void"] == (0, 0.0, 0.0)
    assert metrics["overlap"][2] == 0.5


def test_open_ended_outer_bins_include_outliers(worked):
    psi = worked.measures(open_ends=True).where("feature = 'far'").first()["psi"]
    assert psi == pytest.approx(0.9 * 6.900848 + 0.9 * np.log(10))


def test_drift_classification_skips_features_with_too_few_samples(worked):
    drift_results = collect_sorted(
        worked.verdicts(), "psi_rank", "feature", "drift_level", "drifted"
    )
    assert drift_results == [(1, "far", "HIGH", True), (2, "flat", "LOW", True)]


def test_histogram_range_is_widened_for_constant_feature(worked):
    bins = to_pandas(worked.histograms(["flat"])).query("period_name == 'A'")
    assert (len(bins), bins["bin_low"].min(), bins["bin_high"].max()) == (50, 6.5, 7.5)
    assert bins.query("n_values > 0")[
        ["bin_no", "n_values", "density"]
    ].values.tolist() == [[25, 20, 50]]


def test_approximate_value_counts_are_compact_and_within_rank_error(spark):
    rng = np.random.default_rng(8)
    columns = {
        "smooth": rng.normal(size=30_000),
        "rising": np.arange(30_000.0),
        "lumpy": np.where(rng.random(30_000) < 0.4, 1.0, rng.pareto(0.5, 30_000)),
        "binary": (rng.random(30_000) < 0.003).astype(float),
    }
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}
    ):
        counts = to_pandas(
            value_counts(
                {"n": table(spark, **columns).coalesce(3)},
                list(columns),
                rank_error=0.01,
            )
        )
    for name, values in columns.items():
        feature_counts = counts[counts["feature"] == name]
        assert len(feature_counts) <= 3 * 101 and feature_counts["n"].sum() == len(
            values
        )
        assert (
            exact_ks_distance(
                values,
                np.repeat(feature_counts["value"].to_numpy(), feature_counts["n"]),
            )
            <= 0.01
        )


def test_approximate_drift_screen_is_within_tolerance(spark, data_dir):
    train_pdf, test_pdf = (
        pd.read_parquet(f"{data_dir}/{name}_transaction.parquet")
        for name in ("train", "test")
    )
    results = jobs.drift_screen_approx(spark, data_dir).collect()
    assert len(results) == 378
    for name, n_train, n_test, ks_distance in results:
        assert (n_train, n_test) == (train_pdf[name].count(), test_pdf[name].count())
        assert ks_distance == pytest.approx(
            exact_ks_distance(train_pdf[name], test_pdf[name]), abs=0.01
        )


def test_stress_scenario_changes_psi_only_for_perturbed_features(spark, payments_dir):
    baseline_psi, stressed_psi = (
        dict(collect_sorted(job(spark, payments_dir), "feature", "psi"))
        for job in (jobs.feature_drift, jobs.stress_drift)
    )
    assert {
        name for name in baseline_psi if baseline_psi[name] != stressed_psi[name]
    } == {"transactionamt", "c1", "c2"}
