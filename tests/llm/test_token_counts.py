"""Tests for token counts against the Hugging Face ``tokenizers`` library."""

import random

import pytest
from tokenizers import Tokenizer

from riskloom.llm import jobs
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    read_pandas_table,
    make_texts_df,
)
from tests.support import collect_sorted


def reference_token_counts(tokenizer_file: str, texts) -> list[tuple[int, int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_file)))
    texts = [text or "" for text in texts]
    return [
        (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        for text in texts
    ]


@pytest.mark.parametrize("name", [jobs.BPE_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    fragments = [
        *"aaeeinst!.'-0 \n ́Σİ語🙂",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "!" * 777,
        generate_prose(1, 3000).replace(" ", ""),
        generate_prose(2, 50_000),
    ]
    docs_df = make_texts_df(spark, texts).selectExpr("*", "'old' AS n_tokens")
    actual = collect_sorted(
        count_tokens(docs_df, resolve_tokenizer_path(name)),
        "doc_id",
        "n_bytes",
        "n_tokens",
    )
    assert [row[1:] for row in actual] == reference_token_counts(name, texts)


@pytest.mark.parametrize("texts", [[], [None], ["<|endoftext|>"]])
def test_handles_input_with_no_bpe_merges(spark, texts):
    counts_df = count_tokens(
        make_texts_df(spark, texts), resolve_tokenizer_path(jobs.BPE_TOKENIZER_FILE)
    )
    assert collect_sorted(counts_df, "n_bytes", "n_tokens") == reference_token_counts(
        jobs.BPE_TOKENIZER_FILE, texts
    )


def test_job_counts_tokens_for_every_document(spark, data_dir):
    docs_pdf = read_pandas_table(data_dir, "documents")
    counts = reference_token_counts(jobs.BPE_TOKENIZER_FILE, docs_pdf["text"])
    expected = sorted(
        (doc_id, *doc_counts, doc_counts[1] > 2048)
        for doc_id, doc_counts in zip(docs_pdf["doc_id"], counts)
    )
    assert collect_sorted(jobs.token_counts(spark, data_dir)) == expected
