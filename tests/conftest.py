from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))

RAW_TABLES = [
    "transactions_raw", "companies_raw", "american_users_raw", "european_users_raw",
    "credit_cards_raw", "products_raw",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


def _builder(extra: dict[str, str]):
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder


@pytest.fixture(scope="session")
def spark():
    session = _builder({}).getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        # Only where the environment names no shared folder: a fresh local one for tests.
        session.stop()
        session = _builder({"spark.checkpoint.dir": tempfile.mkdtemp(prefix="ledgerline-")}).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    from ledgerline import configure_session

    configure_session(session)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"
