"""Tests for n-best segmentation against exhaustive enumeration, and for lossless encode/decode round trips."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import inline
from sentencepiece import SentencePieceProcessor

from riskloom.llm import jobs
from riskloom.llm.pieces import PieceModel, encode_pieces
from riskloom.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    read_pandas_table,
    make_texts_df,
)
from tests.support import make_df, collect_sorted


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE))
    )


def enumerate_segmentations(tokenizer, text: str) -> list[list[int]]:
    if not text:
        return [[]]
    prefix_ids = {
        length: [tokenizer.piece_to_id(text[:length])]
        for length in range(1, len(text) + 1)
    }
    prefix_ids = {
        length: ids for length, ids in prefix_ids.items() if ids != [tokenizer.unk_id()]
    }
    prefix_ids.setdefault(
        1, [tokenizer.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()]
    )
    return [
        ids + suffix_ids
        for length, ids in prefix_ids.items()
        for suffix_ids in enumerate_segmentations(tokenizer, text[length:])
    ]


@pytest.mark.parametrize("n_best", [1, 3, 40])
def test_returns_n_best_segmentations_in_cost_order(spark, model, library, n_best):
    texts = [
        "a",
        "\n",
        "tokenizers",
        "to be or no",
        "in in in in",
        "  ab  c ",
        "né\U0010ffff語 x",
        "thenan erth",
    ]
    encoded_df = encode_pieces(make_texts_df(spark, texts), model, n_best)
    for _, text, paths in collect_sorted(encoded_df):
        all_segmentations = enumerate_segmentations(
            library, f" {text}".replace(" ", "\N{LOWER ONE EIGHTH BLOCK}")
        )
        costs = sorted(model.trie.costs[ids].sum() for ids in all_segmentations)[
            :n_best
        ]
        assert [model.trie.costs[path.ids].sum() for path in paths] == costs
        assert [path.score / paths[0].score for path in paths] == pytest.approx(
            [cost / costs[0] for cost in costs]
        )
        assert len(
            {tuple(path.ids) for path in paths} & set(map(tuple, all_segmentations))
        ) == len(costs)


def test_every_segmentation_decodes_to_original_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<s> </s> <unk> <0x41>",
        " " * 100,
        generate_prose(1, 100_000),
    ]
    docs_df = make_texts_df(spark, texts).selectExpr("*", "0 AS segmentations")
    segmentations_df = encode_pieces(docs_df, model, 3).select(
        "doc_id", inline("segmentations")
    )
    decoded_df = segmentations_df.select(
        "doc_id", model.decoded("ids").alias("text")
    ).distinct()
    assert collect_sorted(decoded_df) == [
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    ]
    assert encode_pieces(docs_df.limit(0), model).count() == 0


def test_handles_null_text_and_invalid_token_ids(spark, model, library):
    assert collect_sorted(
        encode_pieces(make_texts_df(spark, [None]), model, 2), "segmentations"
    ) == [([(0.0, [])],)]
    edge_case_ids = [
        library.bos_id(),
        *library.encode("ok"),
        None,
        -1,
        10**6,
        library.piece_to_id("<0xC3>"),
    ]
    ids_df = make_df(spark, "ids array<int>", [(None,), ([],), (edge_case_ids,)])
    assert collect_sorted(ids_df.select(model.decoded("ids").alias("text"))) == [
        (None,),
        ("",),
        ("ok�",),
    ]


def test_job_output_decodes_with_sentencepiece_and_has_similar_token_count(
    spark, data_dir, library
):
    docs_pdf = read_pandas_table(data_dir, "documents").sort_values("doc_id")
    texts = [text or "" for text in docs_pdf["text"]]
    rows = jobs.piece_encodings(spark, data_dir).orderBy("doc_id").collect()
    assert [library.decode(row.ids) for row in rows] == texts and all(
        row.round_trip for row in rows
    )
    assert sum(row.n_tokens for row in rows) == pytest.approx(
        sum(map(len, library.encode(texts))), rel=0.02
    )


def test_encoded_documents_include_ids_for_every_segmentation(spark, library):
    texts = ["tokenizers", " to be or no", "né\U0010ffff語 x", "", None]
    for row, text in zip(
        jobs.encode_documents(make_texts_df(spark, texts), 2)
        .orderBy("doc_id")
        .collect(),
        texts,
    ):
        paths = [path.ids for path in row.segmentations]
        assert len(set(map(tuple, paths))) == (2 if text else 1) and paths[0] == row.ids
        assert {library.decode(ids) for ids in paths if ids} == (
            {text} if text else set()
        ) and row.round_trip
        assert (row.scores, row.lengths) == (
            [path.score for path in row.segmentations],
            list(map(len, paths)),
        )


def test_round_trip_fails_when_second_best_segmentation_decodes_incorrectly(
    spark, model, library, monkeypatch
):
    # Deliberately corrupt the vocabulary so that the piece "a" decodes to "b".
    corrupted_spellings = tuple(
        b"b" if piece_id == library.piece_to_id("a") else piece_bytes
        for piece_id, piece_bytes in enumerate(model.spellings)
    )
    monkeypatch.setattr(
        PieceModel, "load", lambda _: replace(model, spellings=corrupted_spellings)
    )
    (row,) = jobs.encode_documents(make_texts_df(spark, ["a"])).collect()
    assert [path.round_trip for path in row.segmentations] == [
        True,
        False,
    ] and not row.round_trip
