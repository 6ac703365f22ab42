"""Tests for text statistics against a pure Python reference, and for both quality models on held-out data."""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from riskloom.llm import jobs
from riskloom.llm.boosting import fit_monotonic_trees
from riskloom.llm.quality_classifier import fit_quality_classifier
from riskloom.llm.quality_rules import fit_quality_rules
from riskloom.llm.statistics import FEATURE_NAMES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    read_pandas_table,
    make_texts_df,
    split_words,
)
from tests.support import make_df, pairwise_auc, collect_sorted, to_pandas

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
EXAMPLE_SCHEMA = "id bigint, features array<double>"
LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_rules_handle_edge_case_texts_without_valid_labels(spark):
    texts = [*EDGE_CASE_TEXTS, "a b", "c a b", "c", "a a a a", "x\n \nx\n \nx \nx\r\nx"]
    texts += [generate_prose(1), generate_prose(1), generate_prose(2, 200_000)]
    docs_df = make_texts_df(spark, texts).selectExpr(
        "*", "'old' AS kept", "1 AS counts"
    )
    rules = fit_quality_rules(
        docs_df, make_df(spark, LABEL_SCHEMA, [(None, 1), (0, None), (1, 7)])
    )
    result_df = rules.judge(docs_df)
    assert collect_sorted(result_df, "doc_id", *BASE_COLUMNS) == [
        (doc_id, *reference_base_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert result_df.where("kept = base_failed OR counts != 1").isEmpty()
    assert collect_sorted(rules.keep(docs_df)) == collect_sorted(docs_df)[-3:]
    assert rules.judge(docs_df.limit(0)).count() == 0


def test_trees_enforce_monotonic_constraints_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + 3 * features[:, 0]
        - 3 * features[:, 1]
        + np.cos(9 * features[:, 2])
        > 0
    ).astype(float)
    model = fit_monotonic_trees(
        features[:3000], labels[:3000], [1, -1, 0], n_trees=30, depth=4, rate=0.3
    )
    assert pairwise_auc(labels[3000:], model.probability(features[3000:])) > 0.93

    def compute_deltas(feature_index: int) -> np.ndarray:
        perturbed_samples = [
            np.where(np.arange(3) == feature_index, value, features[:200])
            for value in np.linspace(-0.1, 1.1, 80)
        ]
        return np.diff(
            [model.probability(sample) for sample in perturbed_samples], axis=0
        )

    assert (
        compute_deltas(0).min() > -1e-12
        and compute_deltas(1).max() < 1e-12
        and compute_deltas(2).min() < 0 < compute_deltas(2).max()
    )


@pytest.fixture(scope="module")
def with_hidden_labels(data_dir, tmp_path_factory):
    """Copy the dataset with a fifth of its labels held out, and return its directory and the held-out labels."""
    output_dir = tmp_path_factory.mktemp("hidden")
    labels = pd.read_parquet(f"{data_dir}/labels.parquet").dropna(subset="quality")
    is_held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels["doc_id"]]
    )
    pd.read_parquet(f"{data_dir}/documents.parquet").to_parquet(
        output_dir / "documents.parquet"
    )
    labels[~is_held_out].to_parquet(output_dir / "labels.parquet", index=False)
    return str(output_dir), labels[is_held_out]


def test_rules_match_reference_counts_and_generalize_to_held_out_documents(
    spark, with_hidden_labels
):
    train_dir, held_out_labels = with_hidden_labels
    result_df = jobs.quality_verdicts(spark, train_dir)
    docs_pdf = read_pandas_table(train_dir, "documents")
    expected = sorted(
        (doc_id, *reference_base_counts(text))
        for doc_id, text in zip(docs_pdf["doc_id"], docs_pdf["text"])
    )
    assert collect_sorted(result_df, "doc_id", *BASE_COLUMNS) == expected
    assert result_df.where("base_failed AND kept").isEmpty()
    predictions = to_pandas(result_df).merge(held_out_labels).query("not base_failed")
    assert (
        predictions["kept"] == (predictions["quality"] == 1)
    ).mean() > 0.95 and not predictions["kept"].all()


def test_classifier_predicts_held_out_labels_without_leakage(
    spark, data_dir, with_hidden_labels
):
    train_dir, held_out_labels = with_hidden_labels
    result_df = jobs.quality_scores(spark, data_dir)
    assert collect_sorted(result_df) == collect_sorted(
        jobs.quality_scores(spark, train_dir)
    )
    scores = to_pandas(result_df)
    assert (
        scores["score"].between(0, 1).all()
        and (scores["predicted"] == (scores["score"] >= 0.3)).all()
    )
    held_out = scores.merge(held_out_labels)
    assert (
        held_out["held_out"].all()
        and pairwise_auc(held_out["quality"], held_out["score"]) > 0.97
    )
    assert (held_out["predicted"] == held_out["quality"]).mean() > 0.95


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_estimates_class_prior_without_negative_labels(spark, prior):
    rng = np.random.default_rng(1)

    def generate_examples(positive_rate: float):
        features = rng.normal(size=(5000, len(FEATURE_NAMES))) + 1.5 * (
            rng.random((5000, 1)) < positive_rate
        )
        return make_df(
            spark, EXAMPLE_SCHEMA, [*enumerate(features.tolist()), (None, None)]
        )

    assert fit_quality_classifier(
        generate_examples(1), generate_examples(prior), max_rows=2000
    ).prior == pytest.approx(prior, abs=0.04)


def test_score_defaults_to_one_half_without_training_examples(spark):
    empty_df = make_df(spark, EXAMPLE_SCHEMA, [])
    model = fit_quality_classifier(empty_df, empty_df)
    docs_df = make_texts_df(spark, EDGE_CASE_TEXTS * 2)
    assert (
        collect_sorted(
            model.score(docs_df.selectExpr("*", "'x' AS score", "0 AS counts")), "score"
        )
        == [(0.5,)] * docs_df.count()
    )
    assert model.score(docs_df.limit(0)).count() == 0
