"""End-to-end pipeline tests on a synthetic corpus with low-quality text, duplicates and repeated passages."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from riskloom.llm.jobs import SENTENCEPIECE_MODEL_FILE
from riskloom.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_prose
from tests.support import append_table_file, make_df, collect_sorted

OUTPUT_SCHEMA = f"{DOCUMENT_SCHEMA}, kept string, size string, shard string, removed_spans string, ids string"
SHARED_PASSAGE = generate_prose(500, 60)
CLEAN_DOCS = {doc_id: generate_prose(doc_id) for doc_id in range(40)} | {
    40: f"{generate_prose(40)} {SHARED_PASSAGE}",
    41: generate_prose(41, 30_000),
}
LOW_QUALITY_DOCS = {
    doc_id: generate_prose(doc_id).replace(" ", "### ") for doc_id in range(50, 80)
} | {80: None, 81: "", 82: "buy now " * 60}
DUPLICATE_DOCS = {90: generate_prose(1), 91: generate_prose(2, 78)}
OVERLAPPING_DOCS = {
    92: f"{SHARED_PASSAGE}\n{generate_prose(92, 90)}",
    93: generate_prose(3) + generate_prose(4),
}


def table(spark, docs):
    rows = [
        (
            doc_id,
            text,
            None,
            ["a", "b", None][(doc_id or 0) % 3],
            len(text or ""),
            *"mine!",
        )
        for doc_id, text in docs
    ]
    return make_df(spark, OUTPUT_SCHEMA, rows)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    docs = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | OVERLAPPING_DOCS).items(),
        (5, CLEAN_DOCS[5]),
        (None, generate_prose(99)),
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        if doc_id % 4
    ]
    append_table_file(output_dir, "documents", table(spark, docs))
    append_table_file(
        output_dir, "labels", make_df(spark, "doc_id bigint, quality int", labels)
    )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    encoded_df = corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path))
    filtered_df, deduped_df, passage_deduped_df, mixed_df = (
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        df.dtypes == table(spark, []).dtypes
        for df in (filtered_df, deduped_df, passage_deduped_df, mixed_df)
    )
    assert set(
        collect_sorted(mixed_df, "kept", "size", "shard", "removed_spans", "ids")
    ) == {tuple("mine!")}

    unchanged_docs = [(None, generate_prose(99)), *CLEAN_DOCS.items()]
    assert (
        dict(collect_sorted(filtered_df, "doc_id", "text"))
        == dict(unchanged_docs) | DUPLICATE_DOCS | OVERLAPPING_DOCS
    )
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        *unchanged_docs,
        *OVERLAPPING_DOCS.items(),
    ]
    remaining_docs = [*unchanged_docs, (92, f"\n{generate_prose(92, 90)}")]
    assert collect_sorted(passage_deduped_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in remaining_docs
    ]

    sampled_docs = collect_sorted(mixed_df, "doc_id", "text")
    assert (
        set(sampled_docs) == set(remaining_docs)
        and max(map(sampled_docs.count, remaining_docs)) == 2
    )
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )
    assert [
        (doc_id, tokenizer.decode(ids))
        for doc_id, ids in collect_sorted(encoded_df, "doc_id", "ids")
    ] == sampled_docs


@pytest.mark.parametrize(
    ("stage", "n_kept"), [*zip(corpus_pipeline.STAGES, [0, 2, 2, 0, 2])]
)
def test_stages_handle_empty_input_and_null_text(spark, corpus_dir, stage, n_kept):
    _, run_stage = stage
    assert run_stage(spark, table(spark, []), corpus_dir).collect() == []
    assert (
        len(
            run_stage(
                spark, table(spark, [(1, None), (None, "")]), corpus_dir
            ).collect()
        )
        == n_kept
    )
