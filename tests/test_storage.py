"""Tests for table sources, sinks and the shared storage root."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from riskloom.session import get_shared_root, temporary_settings
from riskloom.sources.folders import Folder, resolve_output_folder
from riskloom.sources.sinks import AppendLog, Table, UpsertTable
from riskloom.sources.tables import Payments, read_payments, read_table
from tests.support import at, make_df, collect_sorted


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "table"))


def pairs(spark, *rows):
    return make_df(spark, "k int, v string", rows)


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_round_trip_preserves_edge_case_values(spark, folder, file_format):
    df = make_df(
        spark,
        "id bigint, text string, x double, at timestamp",
        [
            (1, ' say "hi", \\ twice\nthen go ', 0.1 + 0.2, at(0.000001)),
            (2, None, None, None),
            (3, "é", 1e-300, at(5)),
        ],
    )
    Table(folder, file_format).replace(df)
    assert collect_sorted(Table(folder, file_format).read()) == collect_sorted(df)


def broken(spark):
    return spark.range(1).select(
        raise_error(lit("broken on purpose")).cast("int").alias("k")
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_replace_exposes_only_current_rows_and_archives_previous_version(
    spark, folder, tmp_path, file_format
):
    def read_with_spark(path) -> list[tuple]:
        return collect_sorted(
            spark.read.load(str(path), file_format, header=True, inferSchema=True)
        )

    table = Table(folder, file_format)
    table.replace(pairs(spark, (1, "old")))
    (tmp_path / "notes.txt").write_text("not the library's")
    table.replace(pairs(spark, (2, "new")))
    with pytest.raises(Exception, match="broken on purpose"):
        table.replace(broken(spark))
    (archived_path,) = (tmp_path / "_replaced").iterdir()
    assert (read_with_spark(folder.path), read_with_spark(archived_path)) == (
        [(2, "new")],
        [(1, "old")],
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "table",
        "_replaced",
        "notes.txt",
    }


def test_append_is_idempotent_and_does_not_commit_failed_batches(spark, folder):
    log = AppendLog(folder, "json")
    for batch_id, row in [(0, (1, "a")), (1, (2, "first try")), (1, (2, "second try"))]:
        log.append(pairs(spark, row), batch_id)
    with pytest.raises(Exception, match="broken on purpose"):
        log.append(broken(spark), 2)
    assert (
        collect_sorted(log.read())
        == collect_sorted(spark.read.json(folder.path), "k", "v")
        == [(1, "a"), (2, "first try")]
    )
    assert (collect_sorted(log.read(before=1)), log.n_batches()) == ([(1, "a")], 2)


def test_upsert_table_applies_latest_upsert_or_delete_per_key(spark, folder):
    table, expected = UpsertTable(folder, ["k"]), {}
    for batch_id in range(7):
        row, deleted_key = (batch_id % 4, f"batch {batch_id}"), batch_id * 3 % 5
        table.upsert(
            pairs(spark, row), batch_id, retract=pairs(spark, (deleted_key, None))
        )
        expected = {
            key: value for key, value in expected.items() if key != deleted_key
        } | dict([row])
        assert collect_sorted(table.read()) == sorted(expected.items())


def test_csv_read_normalizes_column_names_and_casts_to_declared_types(spark, tmp_path):
    (tmp_path / "train_transaction.csv").write_text(
        "TransactionID,isFraud,TransactionAmt,card1,Note\n1,0,5.5,1200.0,x\n2,1,,,\n"
    )
    (tmp_path / "train_identity.csv").write_text(
        'TransactionID,id-01,DeviceInfo\n1,-5,"a, ""b"""\n1,-5,"a, ""b"""\n7,0,c\n'
    )
    merged_df = read_payments(spark, str(tmp_path), "train").merged()
    assert merged_df.schema.simpleString() == (
        "struct<transactionid:bigint,isfraud:int,transactionamt:double,card1:bigint,note:string,"
        "id_01:double,deviceinfo:string>"
    )
    assert collect_sorted(merged_df) == [
        (1, 0, 5.5, 1200, "x", -5.0, 'a, "b"'),
        (2, 1, None, None, None, None, None),
    ]


def test_csv_read_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "train_transaction.csv").write_text("TransactionID,card1\n1,12.5\n")
    with pytest.raises(Exception, match="card1 must hold whole numbers"):
        read_table(spark, str(tmp_path), "train_transaction").collect()


def test_errors_name_missing_tables_and_conflicting_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="train_identity"):
        read_table(spark, str(tmp_path), "train_identity")
    df = make_df(spark, "transactionid bigint, c1 double", [])
    with pytest.raises(ValueError, match="c1"):
        Payments(df, df)


def test_default_output_folders_are_unique_under_shared_root(spark, tmp_path):
    get_shared_root(spark)
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            first, second = (
                Path(resolve_output_folder(spark, None, "job").path) for _ in range(2)
            )
    assert first != second and first.parent == second.parent == tmp_path


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
