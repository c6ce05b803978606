"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from shoplens.session import build_session

SOURCE_TABLES = ("store_sales", "product_items", "web_clickstreams", "product_reviews")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the source tables under ``root`` as views."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(value):
    """A comparable form of a result value: doubles rounded to 6 places."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "toArray"):
        return tuple(round(float(v), 6) for v in value.toArray())
    return value


def bag(rows) -> dict:
    """Rows as a multiset of normalised tuples."""
    out: dict = {}
    for r in rows:
        key = tuple(norm(v) for v in r)
        out[key] = out.get(key, 0) + 1
    return out
