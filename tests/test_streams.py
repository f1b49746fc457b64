"""Streaming jobs: the final tables equal the batch jobs', across several
micro-batches and a stop and restart in the middle."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from barflow.plans import bars as bars_plan
from barflow.plans import forecasting, ledger, loading, streams
from barflow.streaming import jobs
from tests.conftest import assert_same, duck


def _split(src_dir: str, table: str, parts: int) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files, keeping row (arrival) order."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    out = tempfile.mkdtemp(prefix=f"stream-{table}-")
    staged = tempfile.mkdtemp(prefix=f"stage-{table}-")
    step = (t.num_rows + parts - 1) // parts
    names = []
    for i in range(parts):
        name = f"{table}-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), os.path.join(staged, name))
        names.append(name)
    return out, [os.path.join(staged, n) for n in names]


def _drive(spark, job, odd_dir, table, parts=4, **kw):
    folder, files = _split(odd_dir, table, parts)
    root = tempfile.mkdtemp(prefix="stream-root-")
    half = parts // 2
    for f in files[:half]:
        os.link(f, os.path.join(folder, os.path.basename(f)))
    job(spark, folder, root=root, **kw)
    for f in files[half:]:
        os.link(f, os.path.join(folder, os.path.basename(f)))
    return job(spark, folder, root=root, **kw)


def _same_as(spark, got, sql_dir, sql, key):
    con = duck(sql_dir)
    assert_same(got, con, sql, key, tol=1e-12)


def test_bar_feed_stream(spark, odd_dir):
    got = _drive(spark, streams.stream_bar_feed, odd_dir, "raw_bars")
    _same_as(spark, got.select("symbol", "date", "open", "high", "low", "close", "volume"), odd_dir,
             loading.LOAD_BAR_FEED_SQL, ["symbol", "date"])


def test_tick_candles_stream(spark, odd_dir):
    got = _drive(spark, streams.stream_tick_candles, odd_dir, "ticks")
    sql = """
WITH t AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY trade_id ORDER BY received_at, symbol, ts,
                 price NULLS FIRST, size NULLS FIRST) AS k FROM ticks)
  WHERE k = 1 AND price IS NOT NULL)
SELECT symbol, date_trunc('minute', ts) AS minute, ARG_MIN(price, (ts, trade_id)) AS open, MAX(price) AS high,
       MIN(price) AS low, ARG_MAX(price, (ts, trade_id)) AS close, COUNT(*) AS n_trades
FROM t GROUP BY symbol, date_trunc('minute', ts)"""
    _same_as(spark, got.select("symbol", "minute", "open", "high", "low", "close", "n_trades"), odd_dir, sql,
             ["symbol", "minute"])


def test_order_intake_stream(spark, odd_dir):
    got = _drive(spark, streams.stream_order_intake, odd_dir, "trade_orders")
    _same_as(spark, got, odd_dir, ledger.VALIDATE_ORDERS_SQL, ["order_id"])


def test_forecast_upsert_stream(spark, odd_dir):
    got = _drive(spark, streams.stream_forecast_upsert, odd_dir, "forecasts")
    _same_as(spark, got, odd_dir, forecasting.STORE_FORECASTS_SQL, ["symbol", "date"])


def test_portfolio_stream(spark, sf_small):
    folder, files = _split(sf_small, "trade_orders", 3)
    root = tempfile.mkdtemp(prefix="stream-root-")
    for f in files[:1]:
        os.link(f, os.path.join(folder, os.path.basename(f)))
    streams.stream_portfolio_value(spark, sf_small, root=root, orders_dir=folder)
    for f in files[1:]:
        os.link(f, os.path.join(folder, os.path.basename(f)))
    got = streams.stream_portfolio_value(spark, sf_small, root=root, orders_dir=folder)
    _same_as(spark, got, sf_small, ledger.SETTLE_ORDER_LOG_SQL, ["user_id"])


def test_portfolio_stream_survives_a_crash_between_its_commits(spark, sf_small, monkeypatch):
    folder, files = _split(sf_small, "trade_orders", 2)
    root = tempfile.mkdtemp(prefix="stream-root-")
    os.link(files[0], os.path.join(folder, os.path.basename(files[0])))
    streams.stream_portfolio_value(spark, sf_small, root=root, orders_dir=folder)
    os.link(files[1], os.path.join(folder, os.path.basename(files[1])))
    commit = jobs.commit_batch

    def stop_before_statement(df, table, batch_id):
        if table.endswith("/statement"):
            raise RuntimeError("stopped")
        return commit(df, table, batch_id)

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(jobs, "commit_batch", stop_before_statement)
        streams.stream_portfolio_value(spark, sf_small, root=root, orders_dir=folder)
    got = streams.stream_portfolio_value(spark, sf_small, root=root, orders_dir=folder)
    _same_as(spark, got, sf_small, ledger.SETTLE_ORDER_LOG_SQL, ["user_id"])
