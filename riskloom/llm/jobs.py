"""Corpus jobs. Each applies one operator to a table in the data directory and returns per-row results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    forall,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from riskloom.frames import materialised
from riskloom.llm.columns import utf8_bytes, word_count
from riskloom.llm.main_text import extract_main_text
from riskloom.llm.mixing import MixConfig, sample_mix
from riskloom.llm.near_duplicates import near_duplicate_groups
from riskloom.llm.passages import remove_repeated_passages
from riskloom.llm.pieces import PieceModel, encode_pieces
from riskloom.llm.quality_classifier import fit_quality_classifier
from riskloom.llm.quality_rules import QualityRules, fit_quality_rules
from riskloom.llm.sharding import assign_shards
from riskloom.llm.statistics import text_statistics
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.top_k import quantise_vector, top_k_by_inner_product
from riskloom.llm.vocabularies import resolve_tokenizer_path
from riskloom.sources.tables import read_table, spread

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_repeats=2)
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BPE_TOKENIZER_FILE = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, partitioned across the available cores."""
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def mix_documents(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = TRAINING_MIX.weights,
    budget: float = TRAINING_MIX.budget,
    max_repeats: float = TRAINING_MIX.max_repeats,
) -> DataFrame:
    """Count the words sampled from each document for the training mix. See ``MixConfig`` for the parameters.

    Returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, the number of words
    ``taken`` (including repeats), and the ``shards`` that contain its copies.
    """
    docs = read_table(spark, data_dir, "documents")
    sampled = sample_mix(
        docs, MixConfig(weights, budget, max_repeats), word_count("text")
    )
    n_sampled = (col("size") * count("shard")).alias("taken")
    shards = sort_array(collect_list("shard")).alias("shards")
    per_doc = sampled.groupBy(
        "doc_id", "size", "source_size", "target", "source", "source_row"
    ).agg(n_sampled, shards)
    return per_doc.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def shard_documents(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign each document a ``shard`` and ``slot`` using a deterministic shuffle.

    ``size`` is the text's UTF-8 byte length plus one separator byte, and ``text_crc32`` is the text's checksum. Null
    text is treated as empty. ``law`` names the balancing guarantee, here ``rows``: shard row counts differ by at most
    one. Assignments are not guaranteed to be stable when a shard is added, so ``grown_shard`` is null.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(utf8_bytes("text")).cast("bigint") + 1).alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
    )
    sharded = assign_shards(docs, n_shards, key=docs.columns)
    guarantee = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(*docs.columns, guarantee, "shard", "slot", grown_shard)


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 50
) -> DataFrame:
    """Remove passages of ``length`` bytes that occur in earlier documents and report per-document statistics."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, length=length).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (five-word shingles, Jaccard similarity >= 75%) and flag one to keep per group."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Estimate each document's probability of being high quality using positive-unlabelled learning.

    A fifth of the ids, selected by checksum, are ``held_out``: their labels are excluded from training so they can be
    used for evaluation. Null ids are not held out. ``predicted`` is 1 when ``score`` is at least ``threshold``.
    """
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    features = text_statistics("text")["features"].alias("features")
    docs = materialised(read_documents(spark, data_dir).select("doc_id", features))
    positive_labels = read_table(spark, data_dir, "labels").where(
        (col("quality") == 1) & ~held_out
    )
    positive_docs = materialised(docs.join(positive_labels, "doc_id", "left_semi"))
    model = fit_quality_classifier(
        *(df.toDF("id", "features") for df in (positive_docs, docs))
    )
    score = model.probability(col("features"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def learn_quality_rules(spark: SparkSession, data_dir: str) -> QualityRules:
    """Fit quality rules on the ``documents`` and ``labels`` tables."""
    return fit_quality_rules(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails the fixed thresholds, and whether it passes the rules."""
    evaluated = learn_quality_rules(spark, data_dir).judge(
        read_documents(spark, data_dir)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "score")


def encode_documents(
    docs: DataFrame, n_best: int = 4, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document and return the ``ids`` and ``n_tokens`` of its best segmentation.

    ``segmentations`` holds the ``n_best`` most likely segmentations, each with its own ``score``, ``ids`` and
    ``round_trip``; ``scores`` and ``lengths`` summarise them. The top-level ``round_trip`` is true if they all decode
    to the original text.
    """
    model = PieceModel.load(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    ids = col("segmentations")[0]["ids"]
    all_round_trip = forall(
        "segmentations", lambda segmentation: segmentation["round_trip"]
    )
    return encode_pieces(docs, model, n_best, checked=True).select(
        "doc_id",
        ids.alias("ids"),
        size(ids).cast("bigint").alias("n_tokens"),
        ((utf8_bytes(model.decoded(ids)) == utf8_bytes("text")) & all_round_trip).alias(
            "round_trip"
        ),
        col("segmentations.score").alias("scores"),
        transform(
            "segmentations", lambda segmentation: size(segmentation["ids"])
        ).alias("lengths"),
        "segmentations",
    )


def piece_encodings(
    spark: SparkSession,
    data_dir: str,
    n_best: int = 4,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode every document as SentencePiece ids with a round-trip check. See ``encode_documents``."""
    return encode_documents(read_documents(spark, data_dir), n_best, tokenizer_dir)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's ``n_bytes`` and ``n_tokens``; ``over_limit`` flags those exceeding ``limit`` tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BPE_TOKENIZER_FILE, tokenizer_dir),
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` matches by inner product for each embedding whose id is a multiple of ``query_every``.

    Components are quantised in steps of 1/64, so every score is an exact integer.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise_vector("embedding", 64).alias("vector")
    )
    return top_k_by_inner_product(
        vectors.where(col("vec_id") % query_every == 0), vectors, k
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main ``text`` and its character count for each row of the ``pages`` table."""
    pages = spread(read_table(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
