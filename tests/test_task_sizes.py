"""Tests that per-task input size stays bounded as tables grow."""

import re

import pytest
from pyspark.sql.functions import count, spark_partition_id

from riskloom import frames
from riskloom.operators import training
from riskloom.plans.backtests import out_of_time_backtest
from riskloom.session import temporary_settings
from riskloom.sources.tables import Payments


def test_join_partitions_stay_small_when_identities_are_sparse(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_HASH_TABLE", 1000)
    identity_df = spark.range(10).selectExpr("id AS transactionid", "1D AS id_01")
    merged_df = Payments(
        spark.range(12_000).toDF("transactionid"), identity_df
    ).merged()
    partition_stats = (
        merged_df.groupBy(spark_partition_id())
        .agg(count("*"), count("id_01"))
        .collect()
    )
    _, row_counts, match_counts = zip(*partition_stats)
    assert (sum(row_counts), sum(match_counts)) == (12_000, 10) and max(
        row_counts
    ) < 1200


def test_backtest_join_and_training_partitioning_share_one_shuffle(
    spark, payments_dir, monkeypatch, capsys
):
    def explain_and_raise(df):
        df.explain("formatted")
        raise InterruptedError

    monkeypatch.setattr(training, "materialised", explain_and_raise)
    monkeypatch.setattr(training, "MIN_ROWS_PER_TASK", 200)
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), pytest.raises(InterruptedError):
        out_of_time_backtest(spark, payments_dir)
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*\b(?:c1|features)#", capsys.readouterr().out
            )
        )
        == 1
    )
