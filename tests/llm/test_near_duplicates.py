"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm import jobs, jobs_sql
from riskloom.llm.components import connected_components
from riskloom.llm.minhash import MinHashConfig
from riskloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from riskloom.llm.scratch import scratch_tables
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, make_texts_df, split_words
from tests.support import assert_matches_sql, make_df, collect_sorted


def components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_clusters(texts) -> list[tuple]:
    tokenized_texts = [
        [word.encode().lower() for word in split_words(text)] for text in texts
    ]
    shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for words in tokenized_texts
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in components(range(len(shingles)), edges).items()
    ]


@pytest.fixture(scope="module")
def awkward_texts():
    """Return texts that are hard to cluster.

    Includes variants on both sides of the similarity threshold, a chain of overlapping texts, pages dominated
    by shared boilerplate, and two copies of each edge case text.
    """
    rng = random.Random(3)
    base_words = generate_prose(1, 120).split()
    boilerplate = generate_prose(2, 60)
    texts = [
        " ".join(f"v{n}" if rng.random() < 0.025 else word for word in base_words)
        for n in range(60)
    ]
    texts += [
        " ".join(generate_prose(3, 400).split()[start : start + 100])
        for start in range(0, 300, 12)
    ]
    texts += [
        f"{boilerplate} {generate_prose(100 + n, rng.randint(3, 40))}"
        for n in range(50)
    ]
    texts += [
        generate_prose(4, 34),
        generate_prose(4, 44),
        generate_prose(5, 34),
        generate_prose(5, 45),
        "ONE two",
        "one\ttwo",
        "É x",
        "é x",
    ]
    texts += EDGE_CASE_TEXTS * 2 + [
        generate_prose(6, 20_000),
        generate_prose(6, 19_000),
        generate_prose(6, 500),
    ]
    rng.shuffle(texts)
    return texts


def make_colliding_minhash() -> MinHashConfig:
    """Return a worst-case MinHash config that gives every text the same signature."""

    class ConstantMinHashConfig(MinHashConfig):
        def signer(self):
            return lambda shingle_hashes: np.zeros(1, np.uint64)

    return ConstantMinHashConfig(bands=1, band_rows=1)


@pytest.mark.parametrize(
    "minhash", [MinHashConfig(), make_colliding_minhash()], ids=["bands", "one bucket"]
)
def test_clusters_match_brute_force(spark, awkward_texts, minhash):
    result_df = near_duplicate_groups(
        make_texts_df(spark, awkward_texts), minhash=minhash
    )
    assert collect_sorted(result_df) == brute_force_clusters(awkward_texts)


def test_signature_match_rate_approximates_jaccard_similarity():
    signer = MinHashConfig(bands=1000).signer()
    shingle_hashes = np.random.default_rng(0).integers(0, 2**63, 4000).astype(np.uint64)
    assert (
        signer(shingle_hashes[:3500]) == signer(shingle_hashes[500:])
    ).mean() == pytest.approx(0.75, abs=0.03)


def test_sets_larger_than_universe_match_only_on_shared_shingles():
    signer = MinHashConfig(bands=1000, universe=2**12).signer()
    shingle_hashes = (
        np.random.default_rng(0).integers(0, 2**63, 40_000).astype(np.uint64)
    )
    assert not (
        signer(shingle_hashes[:20_000]) == signer(shingle_hashes[20_000:])
    ).any()
    assert (
        signer(shingle_hashes[:35_000]) == signer(shingle_hashes[5_000:][::-1])
    ).mean() == pytest.approx(0.75, abs=0.03)


def test_signature_matches_circulant_minhash_reference():
    minhash = MinHashConfig(bands=5, universe=64)
    rng = np.random.default_rng(minhash.seed)
    initial_perm = rng.permutation(64)
    circulant_perm = rng.permutation(64)
    shingle_hashes = rng.integers(0, 10_000, 30).tolist()
    expected = [
        min(
            (circulant_perm[(initial_perm[h % 64] + k) % 64], h) for h in shingle_hashes
        )[1]
        for k in range(20)
    ]
    assert minhash.signer()(np.array(shingle_hashes, np.uint64)).tolist() == expected


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (300, 300),
        (401, 400),
        (400, 401),
    ]
    labels = components({node for edge in edges for node in edge}, edges)
    expected = sorted((node, label) for node, label in labels.items() if label < node)
    with scratch_tables(spark, "components") as store:
        assert (
            collect_sorted(
                connected_components(make_df(spark, "a bigint, b bigint", edges), store)
            )
            == expected
        )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (5, generate_prose(1), 1),
        (5, generate_prose(1), 1),
        (7, generate_prose(1, 79), 2),
        (None, generate_prose(1), 3),
        (8, None, 4),
        (9, "", None),
    ]
    docs_df = make_df(spark, "doc_id bigint, text string, id int", rows).selectExpr(
        "*", "'x' AS kept", "0 AS digest"
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_sorted(result_df, "doc_id", "id") == [
        (None, 3),
        (5, 1),
        (8, 4),
        (9, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_texts_df(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.near_duplicates(spark, data_dir), jobs_sql.NEAR_DUPLICATE_GROUPS, data_dir
    )
