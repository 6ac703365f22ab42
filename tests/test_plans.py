"""The physical plans keep the properties that let them scale."""

import re

import pytest
from riskloom.operators import lookup, sampling, training
from riskloom.operators.trees import Node, TreeModel, score_models
from riskloom.plans.evaluation import threshold_sweep
from riskloom.plans.features import entity_amount_features
from riskloom.plans.quality import merged_table_stats
from riskloom.plans.training import (
    forest_select,
    predict_test_transactions,
    train_hybrid,
)
from riskloom.session import temporary_settings
from riskloom.sources.tables import Payments, read_table

STUMP = TreeModel(
    "stump",
    [
        [
            Node("c1", 1.0, 1, 2, 1, cover=2.0),
            Node(leaf_value=-1.0),
            Node(leaf_value=1.0),
        ]
    ],
)


@pytest.fixture
def plan_of(capsys):
    def explain(result) -> str:
        result.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def transactions(spark, tiny_data_dir):
    return read_table(spark, tiny_data_dir, "train_transaction")


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_scoring_reads_only_split_features_and_runs_the_model_once(
    transactions, plan_of
):
    plan = plan_of(score_models(transactions, [STUMP]).where("score > 0.5"))
    assert get_scanned_columns(plan) == [{"isfraud", "c1"}]
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1 and "Exchange" not in plan


def test_samples_and_periods_are_plain_filters(transactions, plan_of):
    assert "Exchange" not in plan_of(sampling.stratified_sample(transactions, 0.3)[0])
    plan = plan_of(transactions.where(sampling.in_early_period(transactions)))
    assert "Exchange" not in plan and re.search(
        r"PushedFilters: .*LessThan\w*\(transactiondt", plan
    )


def test_identity_statistics_read_only_the_ids_of_the_wide_table(
    spark, tiny_data_dir, transactions, plan_of
):
    _, matched = Payments(
        transactions, read_table(spark, tiny_data_dir, "train_identity")
    ).column_groups()
    assert get_scanned_columns(plan_of(matched.select("id_01"))) == [
        {"transactionid", "id_01"},
        {"transactionid"},
    ]


@pytest.mark.parametrize(
    "job", [entity_amount_features, threshold_sweep], ids=lambda job: job.__name__
)
def test_grouped_statistics_use_neither_windows_nor_cross_joins(
    spark, tiny_data_dir, plan_of, job
):
    assert not re.search(
        "Window|Cartesian|NestedLoop|EvalPython", plan_of(job(spark, tiny_data_dir))
    )


def test_table_statistics_broadcast_no_ids(spark, payments_dir):
    with temporary_settings(spark, {"spark.sql.maxBroadcastTableSize": "1"}):
        stats = (
            merged_table_stats(spark, payments_dir)
            .select("dataset", "n_rows", "n_with_identity")
            .collect()
        )
    assert sorted(stats) == [("test", 400, 100), ("train", 1500, 375)]


@pytest.mark.parametrize(
    "job",
    [predict_test_transactions, train_hybrid, forest_select],
    ids=lambda job: job.__name__,
)
def test_one_shuffle_both_merges_the_rows_and_lays_them_out_for_a_fit(
    spark, payments_dir, plan_of, monkeypatch, job
):
    def stop_with_plan(rows):
        raise InterruptedError(plan_of(rows))

    monkeypatch.setattr(training, "materialised", stop_with_plan)
    monkeypatch.setattr(training, "MIN_ROWS_PER_TASK", 200)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with pytest.raises(InterruptedError) as stop:
            job(spark, payments_dir)
    assert (
        len(re.findall(r"\) Exchange\nInput .*\b(?:c1|features)#", stop.value.args[0]))
        == 1
    )
