"""Signals replayed over the past, and forecasts that rest on revised closes."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barflow.operators import backtest, revisions
from barflow.operators import signals as sig
from barflow.plans import forecasting
from barflow.sources import feed
from barflow.sources.tables import read_table, scan_bars

DAYS = [dt.date(2024, 1, d) for d in range(1, 32)]
BARS = "symbol string, date date, close double"


def test_outcomes(spark):
    closes = [None, 10.0, 11.0, None, 12.0, 13.0, 14.0, 15.0, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0]
    bars = spark.createDataFrame([("a", d, c) for d, c in zip(DAYS, closes)], BARS)
    got = [r.outcome for r in backtest.with_outcomes(bars).sort("date").collect()]
    mean = [None, 30.0, round(100 * (sum([12, 13, 14, 15, 0]) / 55 - 1), 6)]
    assert got[:3] == mean and got[3] == got[2]
    assert got[8] is None and got[7] == pytest.approx(100 * (4 / 75 - 1)) and got[9:] == [None] * 5


def test_actions_equal_those_of_their_day(spark, odd_dir):
    """Each past action is what the strategy says when later bars and runs are unknown."""
    bars, runs = scan_bars(spark, odd_dir), read_table(spark, odd_dir, "forecasts")
    replayed = backtest.forecast_signals(backtest.with_outcomes(bars), runs)
    past = {(r.symbol, r.date): r.action for r in replayed.collect()}
    compared = 0
    for cut in sorted({d for _, d in past})[::max(1, len({d for _, d in past}) // 4)]:
        known = runs.where(F.col("as_of") <= cut)
        rows = sig.analysis_rows(bars.where(F.col("date") <= cut), known)
        now = sig.trade_action(sig.projected_rsi(rows, known), sig.expected_return(rows, known)).collect()
        assert all(past[r.symbol, r.as_of] == r.action for r in now)
        compared += len(now)
    assert compared > 5


def test_backtest_adds_up_signals(spark, sf_small):
    bars, runs = scan_bars(spark, sf_small), read_table(spark, sf_small, "forecasts")
    rows = backtest.with_outcomes(bars)
    signals = backtest.indicator_signals(rows).unionByName(backtest.forecast_signals(rows, runs)).collect()
    want = defaultdict(list)
    for r in signals:
        if r.outcome is not None:
            want[r.symbol, r.rule, r.action].append(r.outcome)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in forecasting.backtest_signals(spark, sf_small).collect()}
    assert set(got) == set(want) and {k[1] for k in got} == {"zone", "trend", "forecast"}
    for key, (n, hits, mean) in got.items():
        right = {"buy": lambda x: x > 0, "sell": lambda x: x < 0, "hold": lambda x: abs(x) <= 3}[key[2]]
        assert n == len(want[key]) and mean == pytest.approx(sum(want[key]) / n)
        assert hits == pytest.approx(sum(map(right, want[key])) / n)


def test_stale_runs(spark, odd_dir):
    stored = {(r.symbol, r.date): r.close for r in scan_bars(spark, odd_dir).collect()}
    now: dict = {}
    for r in feed.ingest_bars(read_table(spark, odd_dir, "raw_bars")).sort("ingest_seq").collect():
        if r.bad_reason is None and r.close is not None:
            now[r.symbol, r.date] = r.close
    stale = defaultdict(list)
    for (symbol, date), close in now.items():
        old = stored.get((symbol, date))
        if close != old:
            stale[symbol].append((date, 100 * abs(close - old) / old if old else None))
    want = {}
    for r in read_table(spark, odd_dir, "forecasts").collect():
        on = [x for x in stale[r.symbol] if x[0] <= r.as_of]
        if on:
            want[r.run_id, r.symbol, r.as_of] = (len(on), min(on)[0], max((c for _, c in on if c is not None), default=math.nan))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in forecasting.stale_forecast_runs(spark, odd_dir).collect()}
    assert want and set(got) == set(want)
    for key, (n, first, change) in want.items():
        assert got[key][:2] == (n, first)
        assert math.isnan(change) if got[key][2] is None else got[key][2] == pytest.approx(change)


def test_a_feed_that_repeats_the_stored_closes_makes_nothing_stale(spark, odd_dir):
    bars = scan_bars(spark, odd_dir)
    same = bars.withColumn("bad_reason", F.lit(None).cast("string")).withColumn("ingest_seq", F.monotonically_increasing_id())
    revised = revisions.revised_closes(bars, same)
    assert revisions.stale_forecast_runs(read_table(spark, odd_dir, "forecasts"), revised).count() == 0
