"""Tests for suffix sorting and passage deduplication against a brute-force sliding window."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import jobs
from riskloom.llm.passages import remove_repeated_passages
from riskloom.llm.suffix_sort import suffix_ranks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    read_pandas_table,
    make_texts_df,
)
from tests.support import make_df, collect_sorted


def brute_force_passage_dedup(rows, window_size: int) -> list[tuple]:
    """Return the expected ``(doc_id, n_bytes, removed_spans, kept_bytes)`` for each row."""
    encoded_docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank_by_window, expected = {}, []
    for doc_id, rank, text_bytes in sorted(encoded_docs, key=lambda row: row[1]):
        removal_mask = bytearray(len(text_bytes))
        for start in range(len(text_bytes) - window_size + 1):
            if (
                first_rank_by_window.setdefault(
                    text_bytes[start : start + window_size], rank
                )
                < rank
            ):
                removal_mask[start : start + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        expected.append(
            (
                doc_id,
                len(text_bytes),
                spans,
                bytes(
                    b
                    for b, is_removed in zip(text_bytes, removal_mask)
                    if not is_removed
                ),
            )
        )
    return expected


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(2, 60),
    st.sampled_from([0.0, 0.01, 0.05, 0.5]),
    st.sampled_from([0, 16]),
)
def test_suffix_ranks_match_naive_sort(seed, depth, noise_rate, shallow_depth):
    rng = np.random.default_rng(seed)
    data = np.resize(rng.integers(0, 256, rng.integers(1, 90)), 400)
    data = np.where(
        rng.random(400) < noise_rate, rng.integers(0, 256, 400), data
    ).astype(np.uint8)
    starts = np.arange(len(data) - depth + 1)
    groups = rng.integers(0, 2, len(starts))
    sort_keys = [
        (group, data[start : start + depth].tobytes())
        for group, start in zip(groups, starts)
    ]
    assert suffix_ranks(data, starts, groups, depth, shallow_depth).tolist() == list(
        map(sorted(sort_keys).index, sort_keys)
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 9_000, "crowded_runs": 3},
        {"length": 7, "block_bytes": 30_000, "crowded_runs": 20},
    ],
    ids=["defaults", "crowded anchors", "short windows"],
)
def test_removed_bytes_match_brute_force(spark, options):
    rng = random.Random(1)
    boilerplate = generate_prose(0, 30)
    texts = [
        f"{generate_prose(seed, 20)} {boilerplate[rng.randrange(60) :]} {generate_prose(-seed, 9)}"
        for seed in range(1, 60)
    ]
    texts += [
        "".join(rng.choices("ab", k=300)) for _ in range(10)
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 51,
        "é" * 40 + "à",
        "è" + "é" * 40 + "á",
        generate_prose(99, 30_000),
    ]
    texts += [
        generate_prose(99, 30_000)[70_000:140_000],
        boilerplate[:25],
        boilerplate[25:55],
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 50, text) for i, text in enumerate(texts)]
    rows += [
        (None, boilerplate),
        (None, generate_prose(77)),
        (None, generate_prose(77)),
        (1000, generate_prose(78)),
        (1000, generate_prose(78)),
    ]
    result_df = remove_repeated_passages(
        make_df(spark, "doc_id bigint, text string", rows), **options
    )
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
        for r in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_passage_dedup(rows, options.get("length", 50)), key=repr
    )


def test_removes_whole_characters_and_preserves_other_columns(spark):
    shared_passage = "\N{GREEK SMALL LETTER ALPHA}" * 30
    rows = [
        (1, f"é{shared_passage}à", "a", 7, [1]),
        (2, f"1©{shared_passage}á2", "b", 8, None),
        (3, None, None, None, []),
    ]
    docs_df = make_df(
        spark,
        "doc_id bigint, text string, block string, n_bytes int, body array<int>",
        rows,
    )
    result_df = remove_repeated_passages(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_spans", "kept_bytes"]
    expected = [
        (1, rows[0][1], "a", 64, [1]),
        (2, "12", "b", 66, None),
        (3, None, None, 0, []),
    ]
    assert collect_sorted(result_df, *docs_df.columns) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_texts_df(spark, [])).count() == 0


def test_job_matches_brute_force_for_every_document(spark, tiny_data_dir):
    docs_pdf = read_pandas_table(tiny_data_dir, "documents")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_passage_dedup(
            zip(docs_pdf["doc_id"], docs_pdf["text"]), 50
        )
    ]
    assert collect_sorted(jobs.repeated_passages(spark, tiny_data_dir)) == expected
    assert any(row[2] for row in expected)
