"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskloom.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="the folder under TEST_DATA_DIR to test on; by default odd, else sf0.01",
    )


@pytest.fixture(scope="session")
def spark():
    """Yield a Spark session configured so that small datasets behave like large ones.

    Partition coalescing is disabled so that groups span range partitions, and the time zone is far from UTC.
    The JVM uses only the C1 compiler, since no test runs long enough to benefit from C2.
    """
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    yield session
    session.stop()


def _get_test_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    root = _get_test_data_dir()
    return str(
        root
        / (
            request.config.getoption("--tables")
            or ("odd" if (root / "odd").exists() else "sf0.01")
        )
    )


@pytest.fixture(scope="session")
def tiny_data_dir() -> str:
    return str(_get_test_data_dir() / "sf0.001")


def _generate_payments(
    n_rows: int, first_id: int, seed: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Generate synthetic transactions and identities where high ``c1`` and low ``d1`` correlate with fraud."""
    rng = np.random.default_rng(seed)
    is_fraud = rng.random(n_rows) < 0.12

    def inject_missing(values, missing_value):
        return np.where(rng.random(n_rows) < 0.1, missing_value, values)

    c1 = rng.normal(2.5 * is_fraud, 1.0)
    transactions = pd.DataFrame(
        {
            "transactionid": np.arange(n_rows) + first_id,
            "isfraud": is_fraud.astype("int32"),
            "transactiondt": rng.integers(86_400, 120 * 86_400, n_rows),
            "transactionamt": inject_missing(
                rng.exponential(80, n_rows).round(2), np.nan
            ),
            "productcd": inject_missing(rng.choice(["C", "H", "W"], n_rows), "nan"),
            "card1": np.where(
                rng.random(n_rows) < 0.35, 1, rng.integers(2, 40 + seed, n_rows)
            ),
            "addr1": inject_missing(rng.integers(100, 110, n_rows), np.nan),
            "p_emaildomain": inject_missing(
                rng.choice(["a.example", "b.example"], n_rows), ""
            ),
            "c1": c1,
            "c2": 2 * c1 + 1,
            "d1": inject_missing(rng.normal(-1.5 * is_fraud, 1.0), np.nan),
            "v1": 1.0,
            "v2": np.nan,
        }
    )
    identities = (
        transactions[["transactionid"]]
        .iloc[::4]
        .assign(id_01=-5.0, devicetype="mobile")
    )
    return transactions, pd.concat([identities, identities.head(3)])


@pytest.fixture(scope="session")
def payments_dir(tmp_path_factory) -> str:
    """Create a payments dataset with few rows and columns, so models train quickly, and return its directory."""
    output_dir = tmp_path_factory.mktemp("payments")
    for dataset, n_rows, first_id, seed in (
        ("train", 1500, 1, 1),
        ("test", 400, 10_001, 9),
    ):
        transactions, identities = _generate_payments(n_rows, first_id, seed)
        if dataset == "test":
            transactions[["transactionid", "isfraud"]].to_parquet(
                output_dir / "test_outcomes.parquet"
            )
            transactions = transactions.drop(columns="isfraud")
        transactions.to_parquet(
            output_dir / f"{dataset}_transaction.parquet", index=False
        )
        identities.to_parquet(output_dir / f"{dataset}_identity.parquet", index=False)
    return str(output_dir)
