"""Shared fixtures: a local Spark session, the test tables and a DuckDB reference.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd
import pytest

from featurefold.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in frame.itertuples(index=False, name=None)]
    def key(r):
        return tuple((x is None, f"{x:.5g}" if isinstance(x, float) else str(x)) for x in r)
    return sorted(out, key=key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6):
    """Equal column names and equal rows in any order; doubles within ``rel``."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a_rows, e_rows = rows_of(actual), rows_of(expected)
    for a, e in zip(a_rows, e_rows):
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, e)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)


@pytest.fixture(scope="session")
def compare(spark, sf_dir, duck):
    def run(job, sql: str, rel: float = 1e-6):
        actual = job(spark, sf_dir).toPandas()
        expected = duck.execute(sql).df()
        assert_same_rows(actual, expected, rel)
        return actual
    return run
