"""Tests for Feistel permutations and the shard assignment built on them."""

import re
import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, desc, lit

from riskloom.llm import jobs
from riskloom.llm.permutation import permute_index
from riskloom.llm.sharding import assign_shards, shard_and_slot, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, read_pandas_table, make_texts_df
from tests.support import make_df, collect_sorted, to_pandas


def test_permutation_is_bijective_for_every_count(spark):
    counts = [*range(1, 40), 1025, 4096]
    indices_df = make_df(
        spark, "n bigint, i bigint", [(n, i) for n in counts for i in range(n)]
    )
    permuted_pdf = to_pandas(
        indices_df.withColumn("place", permute_index(col("i"), col("n"), lit(7)))
    )
    assert permuted_pdf.groupby("n")["place"].apply(sorted).tolist() == [
        list(range(n)) for n in counts
    ]
    positions = permuted_pdf.query("n == 4096").sort_values("i")["place"].to_numpy()
    assert (
        abs(np.corrcoef([positions[1:], positions[:-1], np.arange(4095)])[0, 1:]).max()
        < 0.06
    )


def test_large_counts_do_not_overflow(spark):
    count = 2**50 + 1
    positions = to_pandas(
        spark.range(count - 500, count).select(
            permute_index(col("id"), lit(count), lit(1))
        )
    ).iloc[:, 0]
    assert positions.nunique() == 500 and positions.between(0, count - 1).all()


def test_assignment_depends_only_on_seed_and_row_number(spark):
    docs_df = spark.range(500).toDF("doc_id")
    sharded_df = assign_shards(docs_df, 7)
    assert collect_sorted(sharded_df) == collect_sorted(
        assign_shards(docs_df.orderBy(desc("doc_id")).repartition(5), 7)
    )
    reshuffled_rows = collect_sorted(
        sharded_df.withColumns(shard_and_slot(col("row_number"), 500, 7, seed=1))
    )
    assert (
        reshuffled_rows
        == collect_sorted(assign_shards(docs_df, 7, seed=1))
        != collect_sorted(sharded_df)
    )


def test_null_and_duplicate_rows_get_unique_positions(spark, tmp_path):
    rows = [(None, "x", "old", 1)] * 3 + [
        (1, text, None, None) for text in EDGE_CASE_TEXTS
    ]
    sharded_df = assign_shards(
        make_df(spark, "doc_id bigint, text string, Shard string, slice int", rows), 4
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "shard",
        "slice",
        "row_number",
        "slot",
    ]
    assert collect_sorted(sharded_df, "slot", "shard") == [
        divmod(position, 4) for position in range(len(rows))
    ]
    write_shards(sharded_df, str(tmp_path / "shards"))
    (shard_file,) = (tmp_path / "shards/shard=0").glob("*.parquet")
    assert pq.ParquetFile(shard_file).read()["slot"].to_pylist() == [0, 1, 2, 3]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_texts_df(spark, []), 4).count() == 0


def test_job_shards_every_document_without_python_udfs(spark, data_dir, capsys):
    result_df = jobs.shard_documents(spark, data_dir)
    docs_pdf = read_pandas_table(data_dir, "documents")
    encoded_texts = [(text or "").encode() for text in docs_pdf["text"]]
    expected = sorted(
        (doc_id, len(text_bytes) + 1, zlib.crc32(text_bytes), "rows", None)
        for doc_id, text_bytes in zip(docs_pdf["doc_id"], encoded_texts)
    )
    assert (
        collect_sorted(result_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert collect_sorted(result_df, "slot", "shard") == [
        divmod(position, 16) for position in range(len(docs_pdf))
    ]
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|SinglePartition", capsys.readouterr().out)
