"""Training corpus pipeline: quality filtering, document and passage deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the columns of ``docs``, including any extra ones. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from riskloom.llm.columns import (
    WORD_PATTERN,
    restore_passthrough_columns,
    alias_passthrough_columns,
    word_count,
)
from riskloom.llm.jobs import (
    TRAINING_MIX,
    encode_documents,
    learn_quality_rules,
    read_documents,
)
from riskloom.llm.mixing import mix_sources
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.passages import remove_repeated_passages
from riskloom.sources.folders import resolve_output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with quality rules learned from the labels in ``sf_dir``. Null and blank texts are dropped."""
    return learn_quality_rules(spark, sf_dir).keep(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents and recompute ``n_chars``.

    A document is dropped if the removal leaves it with no words. Null and empty texts pass through unchanged.
    """
    deduped_df = remove_repeated_passages(
        alias_passthrough_columns(
            docs, without="text", doc_id=col("doc_id"), text=col("text")
        )
    )
    deduped_df = deduped_df.where(
        (size("removed_spans") == 0) | col("text").rlike(WORD_PATTERN)
    )
    cleaned_df = restore_passthrough_columns(deduped_df, docs, {"text": col("text")})
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and shuffle the training mix, with one row per draw. Documents with no words are never sampled."""
    aliased_df = alias_passthrough_columns(
        docs, doc_id=col("doc_id"), source=col("source"), n_words=word_count("text")
    )
    return restore_passthrough_columns(
        mix_sources(aliased_df, TRAINING_MIX, col("n_words")), docs, {}
    )


def encode_to_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row of the mix as one row of SentencePiece token ids. Null text produces no ids."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_near_copy),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("piece_encoding", encode_to_ids),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the output of the last stage.

    Each stage writes Parquet to a new subfolder of ``output_dir``, which the next stage reads. ``output_dir``
    defaults to a new folder under ``spark.checkpoint.dir``.
    """
    output_folder = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = (output_folder / name).path
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
