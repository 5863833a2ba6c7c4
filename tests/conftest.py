"""Shared fixtures: one local Spark session and DuckDB views over test tables.

The folder that holds the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
comes from the ``TEST_DATA_DIR`` environment variable.  Tests that read those
tables are skipped when it is not set.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tracksight.session import build_session

TABLES = ("api_requests", "request_archives", "account_snapshots", "snapshot_exports")


def data_root() -> str | None:
    return os.environ.get("TEST_DATA_DIR") or None


def data_dir(name: str) -> str:
    root = data_root()
    if root is None:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tracksight-test-")
    session = build_session("local[4]", "tracksight-tests", 4,
                            **{"spark__checkpoint__dir": ckpt,
                               "spark__driver__memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def duck_views(folder: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_views(sf001)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request):
    """(folder, DuckDB views) for the sample tables and for the odd copy with nulls and repeats."""
    folder = data_dir(request.param)
    return folder, duck_views(folder)
