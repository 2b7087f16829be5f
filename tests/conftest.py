"""Shared fixtures: one local Spark session and DuckDB views of the sample tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from arcwallet.session import build_session

VENUE_TABLES = ("customers", "payments", "billing", "games", "setups", "devices", "packages",
                "taps", "recharge_orders", "refund_requests", "customer_updates",
                "game_changes")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("TZ", "UTC")
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="arcwallet-test-"))
    yield session


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in VENUE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_views(sample_dir("sf0.01"))


@pytest.fixture(scope="session")
def duck_for():
    """DuckDB views per sample folder (``sf0.01``, ``odd``, ...), built once each."""
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(scale: str) -> duckdb.DuckDBPyConnection:
        if scale not in cache:
            cache[scale] = duck_views(sample_dir(scale))
        return cache[scale]
    return get
