"""Tests for per-source targets, tree-based shard assignment and the resulting data mix."""

from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, count, lit

from riskloom.llm import jobs
from riskloom.llm.columns import word_count
from riskloom.llm.mixing import (
    MixConfig,
    assign_blocks_to_shards,
    sample_mix,
    sample_hypergeometric,
    mix_sources,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, read_pandas_table, split_words
from tests.support import make_df, collect_sorted, to_pandas


def reference_mix_targets(sizes: dict, config: MixConfig) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: config.weights[i % len(config.weights)]
        for i, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = config.budget * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        uncapped_sources = [source for source in sizes if source not in capped_targets]
        targets = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, uncapped_sources))
            for source in uncapped_sources
        }
        limits = {
            source: config.max_repeats * sizes[source] for source in uncapped_sources
        }
        if not (
            newly_capped := {
                source: limit
                for source, limit in limits.items()
                if targets[source] > limit
            }
        ):
            return capped_targets | targets
        capped_targets |= newly_capped


@pytest.mark.parametrize(
    ("pool", "marked", "draws"),
    [(10, 4, 5), (2000, 1500, 700), (9, 9, 4), (6, 5, 4), (0, 0, 0)],
)
def test_samples_follow_hypergeometric_distribution(spark, pool, marked, draws):
    size_cols = (lit(size).cast("bigint") for size in (pool, marked, draws))
    samples = to_pandas(
        spark.range(4000).select(
            sample_hypergeometric(*size_cols, col("id")).alias("n")
        )
    )["n"]
    expected_pmf = [
        comb(marked, n) * comb(pool - marked, draws - n) / comb(pool, draws)
        for n in range(draws + 1)
    ]
    assert (
        abs(
            np.cumsum(np.bincount(samples, minlength=draws + 1) / 4000 - expected_pmf)
        ).max()
        < 0.03
    )


def test_assigns_each_block_once_with_random_shuffle_variance(spark):
    quotas = {"a": 2000, "b": 999, "c": 2, "d": 0}
    sources_df = make_df(spark, "source string, quota bigint", quotas.items())
    assignments = to_pandas(
        assign_blocks_to_shards(sources_df, MixConfig([1], block_size=1, shard_size=10))
    )
    assert assignments.groupby("source")["block"].apply(sorted).to_dict() == {
        s: [*range(n)] for s, n in quotas.items() if n
    }
    assert sorted(set(assignments["shard"])) == list(range(301)) and set(
        assignments["shard"].value_counts()
    ) == {9, 10}
    assert (assignments["source"] == "a").groupby(
        assignments["shard"]
    ).sum().var() == pytest.approx(10 * 2 / 9, rel=0.25)


def test_mix_respects_named_weights_regardless_of_partitioning(spark):
    rows = [
        (n, ["web", "web", "web", "books", "spam", None][n % 6], 5 + n % 7, "mine")
        for n in range(600)
    ]
    docs_df = make_df(
        spark, "doc_id bigint, source string, size int, order string", rows
    )
    config = MixConfig(
        {"web": 1, "books": 3, None: 0.5},
        budget=0.9,
        max_repeats=2.5,
        block_size=50,
        shard_size=1000,
    )
    mixed_df = mix_sources(docs_df, config, col("size"))
    assert collect_sorted(mixed_df) == collect_sorted(
        mix_sources(docs_df.repartition(7), config, col("size"))
    )

    mixed_pdf = to_pandas(mixed_df).fillna({"source": "none"})
    source_stats = mixed_pdf.groupby("source").agg(
        taken=("size", "sum"), target=("target", "max"), own=("source_size", "max")
    )
    assert list(source_stats.index) == ["books", "none", "web"] and set(
        mixed_pdf["order"]
    ) == {"mine"}
    assert source_stats["target"].sum() == pytest.approx(
        0.9 * sum(row[2] for row in rows)
    )
    books_target, null_source_target, web_target = source_stats["target"]
    assert (books_target, null_source_target) == pytest.approx(
        (2.5 * source_stats["own"]["books"], web_target / 2)
    )
    assert (source_stats["taken"] - source_stats["target"]).abs().max() <= 11 / 2
    assert set(mixed_pdf.query("source == 'books'")["doc_id"].value_counts()) == {2, 3}
    for _, shard in mixed_pdf.groupby("shard"):
        assert shard["slot"].tolist() == list(range(len(shard)))
        assert (shard["source"] != shard["source"].shift()).mean() > 0.3


def test_handles_edge_case_rows_and_budget_above_repeat_limits(spark):
    rows = [
        (1, "a", 3),
        (1, "a", 3),
        (None, "a", 10**12),
        (2, "a", None),
        (3, "empty", 0),
        (4, None, 1),
    ]
    docs_df = make_df(spark, "doc_id bigint, source string, n bigint", rows)
    sampled_df = sample_mix(
        docs_df,
        MixConfig([5, 2, 1], budget=9, block_size=10**11, shard_size=10**12),
        col("n"),
    )
    counts_df = sampled_df.groupBy("doc_id", "source", "source_row").agg(
        count("shard").alias("copies")
    )
    assert collect_sorted(counts_df, "doc_id", "copies") == [
        (None, 2),
        (1, 2),
        (1, 2),
        (2, 0),
        (3, 0),
        (4, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            make_df(spark, DOCUMENT_SCHEMA, []), jobs.TRAINING_MIX, word_count("text")
        ).count()
        == 0
    )


def test_job_meets_source_targets_within_half_a_document(spark, data_dir):
    docs_pdf = read_pandas_table(data_dir, "documents")
    word_counts = dict(
        zip(docs_pdf["doc_id"], (len(split_words(text)) for text in docs_pdf["text"]))
    )
    ids_by_source = {
        name: [
            doc_id
            for doc_id, doc_source in zip(word_counts, docs_pdf["source"])
            if doc_source == name
        ]
        for name in set(docs_pdf["source"])
    }
    sizes = {
        source: sum(map(word_counts.get, doc_ids))
        for source, doc_ids in ids_by_source.items()
    }
    result = jobs.mix_documents(spark, data_dir).collect()
    rows_by_id = {row.doc_id: row for row in result}
    assert len(result) == len(docs_pdf) and all(
        row.taken in (0, row.size, 2 * row.size) for row in result
    )
    for source, target in reference_mix_targets(sizes, jobs.TRAINING_MIX).items():
        rows = [rows_by_id[doc_id] for doc_id in ids_by_source[source]]
        assert all(
            row[1:4] == (word_counts[row.doc_id], sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
