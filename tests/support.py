"""Helpers for building small tables and comparing results."""

import shutil
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from riskloom.frames import create_summary_df
from riskloom.operators.training import TrainingSettings

SMALL_MODEL_SETTINGS = TrainingSettings(
    trees=3, depth=3, bins=32, forest_trees=8, forest_depth=4
)
NAN = float("nan")
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after START_TIME."""
    return START_TIME + timedelta(seconds=seconds)


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    return create_summary_df(spark, rows, schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a Spark DataFrame into pandas via Arrow."""
    return df.toArrow().to_pandas()


def append_table_file(
    data_dir: Path, table_name: str, rows: DataFrame | pa.Table
) -> None:
    """Append rows to a table in the data directory as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def copy_with_modified_transactions(
    data_dir: str, parent_dir: Path, transform: Callable[[pd.DataFrame], pd.DataFrame]
) -> str:
    """Copy the data directory, transform the copy's training transactions and return its path."""
    copy_dir = shutil.copytree(data_dir, parent_dir / "altered")
    path = copy_dir / "train_transaction.parquet"
    transform(pd.read_parquet(path)).to_parquet(path, index=False)
    return str(copy_dir)


def read_merged(data_dir: str, dataset: str) -> pd.DataFrame:
    """Left-join transactions to deduplicated identities in pandas, indexed by transaction ID."""
    transactions, identities = (
        pd.read_parquet(f"{data_dir}/{dataset}_{suffix}.parquet")
        for suffix in ("transaction", "identity")
    )
    merged = transactions.merge(
        identities.drop_duplicates("transactionid"), on="transactionid", how="left"
    )
    return merged.set_index("transactionid").sort_index()


def pairwise_auc(labels, scores) -> float:
    """Compute exact ROC AUC by comparing the scores of every pair of fraudulent and legitimate rows."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return ((score_diffs > 0) + (score_diffs == 0) / 2).mean()


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB, with a view registered for each table in the data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order. Floats use a tolerance; NaN is distinct from null."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        actual_values, expected_values = (
            table[name].cast(pa.float64()).to_numpy() for table in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=name
        )


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query on the same tables."""
    assert_same_rows(actual_df.toArrow(), run_sql(query, data_dir))
