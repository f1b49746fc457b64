"""Shared fixtures: one local Spark session, the test-data folders, and a
DuckDB connection with every table of a folder registered as a view."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["bars", "raw_bars", "accounts", "signups", "trade_orders", "forecasts", "fit_log", "ticks"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="barflow-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("barflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", scratch)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(spark_df, con, sql: str, key: list[str], tol: float = 1e-9):
    """Compare a Spark result with a DuckDB query, row by row on ``key``."""
    got_cols = spark_df.columns
    rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert got_cols == want_cols, (got_cols, want_cols)
    idx = [got_cols.index(k) for k in key]

    def k(r):
        return tuple((x is None, str(type(x)), x) if x is not None else (True, "", "") for x in (r[i] for i in idx))

    got = sorted(rows, key=k)
    exp = sorted(want, key=k)
    assert len(got) == len(exp), (len(got), len(exp))
    keys_got = [tuple(r[i] for i in idx) for r in got]
    assert len(set(keys_got)) == len(keys_got), "key repeats in the result"
    for g, e in zip(got, exp):
        assert tuple(g[i] for i in idx) == tuple(e[i] for i in idx), (g, e)
        for c, a, b in zip(got_cols, g, e):
            assert _close(a, b, tol), (c, g, e)
