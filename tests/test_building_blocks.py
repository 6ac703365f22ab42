"""Tests for range-partitioned windows, rank selection and skew-safe joins against naive implementations."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    desc,
    lag,
    last,
    spark_partition_id,
)

from riskloom.operators import lookup, selection
from riskloom.operators.ordered import OrderedRows, number_rows
from riskloom.session import temporary_settings
from tests.support import make_df, collect_sorted


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with one hot key, some null keys and many single-row keys."""
    rng = random.Random(1)
    keys = [rng.choice(["hot", "hot", "hot", None, f"rare{n}"]) for n in range(600)]
    rows = [
        (key, n * 7919 % 600, rng.randrange(5), n if n % 97 == 0 else None)
        for n, key in enumerate(keys)
    ]
    return make_df(spark, "key string, position int, amount int, mark int", rows)


@pytest.mark.parametrize("descending", [False, True])
def test_range_partitioned_sums_forward_fill_and_lag_match_native_window(
    spark, skewed, descending
):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        ordered = OrderedRows.of(skewed, ["key"], ["position"], descending)
    assert ordered.sliced.where("key = 'hot'").select("_slice").distinct().count() > 4
    result = (
        ordered.with_sums({"so_far": "amount"}, {"total": "amount"})
        .with_latest("latest", col("mark"))
        .with_latest("previous", col("amount"), skip_own_row=True)
    )
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy(desc("position") if descending else "position")
    expected_df = skewed.select(
        "*",
        F.sum("amount").over(ordered_window).alias("so_far"),
        F.sum("amount").over(key_window).alias("total"),
        last("mark", ignorenulls=True).over(ordered_window).alias("latest"),
        lag("amount").over(ordered_window).alias("previous"),
    )
    assert collect_sorted(result.rows) == collect_sorted(expected_df)


@pytest.mark.parametrize("descending", [False, True])
def test_range_boundaries_handle_nulls_special_floats_and_microseconds(
    spark, descending
):
    special_values = (
        "array(NULL, double('-inf'), 0d, 1e-320d, double('inf'), double('nan'))"
    )
    df = spark.range(60).selectExpr(
        f"{special_values}[id % 6] AS value", "timestamp_micros(id * 317) AS at", "id"
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        ordered = OrderedRows.of(df, [], ["value", "at"], descending)
    window = Window.orderBy(*map(desc if descending else asc, ["value", "at"]))
    expected_df = df.withColumn("so_far", F.sum("id").over(window))
    assert collect_sorted(
        ordered.with_sums({"so_far": "id"}).rows, "id", "so_far"
    ) == collect_sorted(expected_df, "id", "so_far")


def test_running_sums_handle_empty_input(skewed):
    ordered = OrderedRows.of(skewed.where("position < 0"), ["key"], ["position"])
    assert collect_sorted(ordered.with_sums({"so_far": "amount"}).rows) == []


def test_row_numbers_are_consecutive(skewed):
    numbered_df, count = number_rows(skewed, ["position"])
    assert count == 600
    assert collect_sorted(numbered_df, "position", "row_no") == [
        (n, n + 1) for n in range(600)
    ]


def test_row_numbering_handles_empty_input(skewed):
    numbered_df, count = number_rows(skewed.where("position < 0"), ["position"])
    assert (numbered_df.count(), count) == (0, 0)


def test_rank_finder_handles_ties_and_extreme_values(spark, monkeypatch):
    monkeypatch.setattr(selection, "HISTOGRAM_BITS", 3)
    values = sorted([-(2**63), 2**63 - 1, *[5] * 40, *range(-30, 90, 3)])
    finder = selection.RankFinder(
        make_df(spark, "x bigint", [(value,) for value in [None, *values]]), col("x")
    )
    assert finder.size() == len(values)
    for rank in (1, 9, 30, len(values)):
        value = values[rank - 1]
        assert finder.find({0: rank}) == {
            0: (value, values.index(value), values.count(value))
        }


def test_large_lookup_salts_hot_keys_and_matches_left_join(spark, skewed, monkeypatch):
    monkeypatch.setattr(lookup, "ROWS_PER_LANE", 10)
    lookup_df = make_df(
        spark,
        "key string, found int",
        [("hot", -1), *((f"rare{n}", n) for n in range(300))],
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_df, salted_df = (
            lookup.lookup_join(skewed, col("key"), lookup_df, size, "position")
            for size in (0, 2**40)
        )
        assert (
            collect_sorted(salted_df)
            == collect_sorted(broadcast_df)
            == collect_sorted(skewed.join(lookup_df, "key", "left"))
        )
        partition_counts_df = (
            salted_df.withColumn("task", spark_partition_id())
            .groupBy("key")
            .agg(count_distinct("task"))
        )
        assert {key for key, count in partition_counts_df.collect() if count > 1} == {
            "hot",
            None,
        }
