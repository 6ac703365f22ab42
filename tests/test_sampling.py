"""Tests that samples, splits and cohorts are exactly sized, uniform and independent of partitioning."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from riskloom.operators import sampling
from riskloom.operators.sampling import ClassSizes
from riskloom.sources.sinks import Table
from tests.support import make_df, collect_sorted, to_pandas


def make_labelled_df(spark, legit, fraud, unknown=0):
    labels = [0] * legit + [1] * fraud + [None, 2] * unknown
    rows = [(3_000_000_000 + n, label, (n * 37) % 4) for n, label in enumerate(labels)]
    return make_df(
        spark, "transactionid bigint, isfraud int, transactiondt bigint", rows
    )


@pytest.fixture(scope="module")
def training(payments_dir):
    return pd.read_parquet(f"{payments_dir}/train_transaction.parquet").set_index(
        "transactionid"
    )


@pytest.mark.parametrize(
    ("population", "expected"), [(0, 0), (5, 2), (15, 4), (1000, 300)]
)
def test_sample_size_rounds_half_to_even(spark, population, expected):
    sample_df, population_size = sampling.uniform_sample(
        make_labelled_df(spark, population, 0), 0.3
    )
    assert (sample_df.count(), population_size) == (expected, population)


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = make_labelled_df(spark, 20_000, 0)

    def get_sampled_ids(input_df, seed):
        return [
            row[0]
            for row in collect_sorted(
                sampling.uniform_sample(input_df, n_rows=2000, seed=seed)[0]
            )
        ]

    sampled_ids = get_sampled_ids(df, 42)
    assert (
        sampled_ids
        == get_sampled_ids(df.orderBy(desc("transactionid")).repartition(7), 42)
        != get_sampled_ids(df, 43)
    )
    decile_counts = np.bincount((np.array(sampled_ids) - 3_000_000_000) // 2000)
    assert (
        len(sampled_ids) == 2000
        and decile_counts.min() > 150
        and decile_counts.max() < 250
    )


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ((0, 0), [0, 0]),
        ((10, 5), [2, 1]),
        ((2, 2), [1, 0]),
        ((1, 3), [0, 1]),
        ((482, 18), [96, 4]),
    ],
)
def test_validation_quotas_use_largest_remainder_method(sizes, quotas):
    assert sampling.validation_quotas(ClassSizes(*sizes), 0.2) == quotas


def test_early_period_breaks_timestamp_ties_by_id(spark):
    df = make_labelled_df(spark, 90, 0)
    early_df = df.where(sampling.in_early_period(df))
    assert (
        collect_sorted(early_df, "transactiondt", "transactionid")
        == collect_sorted(df, "transactiondt", "transactionid")[:62]
    )


def test_single_class_yields_empty_balanced_sample_and_null_weights(spark):
    df = make_labelled_df(spark, 4, 0, unknown=1)
    assert sampling.balanced_sample(df)[0].count() == 0
    assert (
        collect_sorted(
            sampling.with_class_weights(df), "cost_weight", "balanced_weight"
        )
        == [(None, None)] * 4
    )


@pytest.mark.parametrize(
    ("legit", "fraud", "expected"),
    [(10, 30, (10, 30)), (90, 4, (36, 4)), (20, 50, (20, 10))],
)
def test_fraud_enriched_sample_class_sizes(spark, legit, fraud, expected):
    sample_df = sampling.fraud_enriched_sample(
        make_labelled_df(spark, legit, fraud, unknown=3), 40
    )
    assert ClassSizes.of(sample_df) == expected and sample_df.count() == sum(expected)
