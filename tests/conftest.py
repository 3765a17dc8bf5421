"""Shared fixtures: one local Spark session, table folders and a DuckDB view
of the same tables for cross-checks."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from profitloom.session import local_test_session


@pytest.fixture(scope="session")
def spark():
    s = local_test_session(8, tempfile.mkdtemp(prefix="profitloom-test-ckpt-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(sf001).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    yield con
    con.close()
