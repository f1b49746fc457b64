"""Indicator jobs against their SQL statements, plus hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow.operators import indicators as ind
from barflow.plans import indicators as plan
from tests.conftest import assert_same, duck

KEY = ["symbol", "date"]

CASES = [
    ("simple_returns", plan.simple_returns, plan.SIMPLE_RETURNS_SQL),
    ("log_returns", plan.log_returns, plan.LOG_RETURNS_SQL),
    ("moving_average", plan.moving_average, plan.MOVING_AVERAGE_SQL),
    ("ma_ratio", plan.ma_ratio, plan.MA_RATIO_SQL),
    ("rolling_volatility", plan.rolling_volatility, plan.ROLLING_VOLATILITY_SQL),
    ("momentum", plan.momentum, plan.MOMENTUM_SQL),
    ("bollinger_bands", plan.bollinger_bands, plan.BOLLINGER_BANDS_SQL),
    ("bollinger_position", plan.bollinger_position, plan.BOLLINGER_POSITION_SQL),
    ("rsi", plan.rsi, plan.RSI_SQL),
    ("ewma", plan.ewma, plan.EWMA_SQL),
    ("macd", plan.macd, plan.MACD_SQL),
    ("volume_ratio", plan.volume_ratio, plan.VOLUME_RATIO_SQL),
    ("range_52w", plan.range_52w, plan.RANGE_52W_SQL),
    ("range_whole_series", plan.range_whole_series, plan.RANGE_WHOLE_SERIES_SQL),
    ("adaptive_windows", plan.adaptive_windows, plan.ADAPTIVE_WINDOWS_SQL),
    ("indicator_set", plan.indicator_set, plan.INDICATOR_SET_SQL),
    ("feature_set", plan.feature_set, plan.FEATURE_SET_SQL),
    ("drop_warmup", plan.drop_warmup, plan.DROP_WARMUP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql, KEY, tol=1e-8)


def test_snapshot_matches_sql(spark, sf_mid):
    assert_same(plan.market_snapshot(spark, sf_mid), duck(sf_mid), plan.MARKET_SNAPSHOT_SQL, ["symbol"], tol=1e-8)


def _bars(spark, closes, symbol="x", volume=None):
    start = dt.date(2024, 1, 1)
    rows = [(symbol, start + dt.timedelta(days=i), c, c, c, c, volume[i] if volume else 100)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, "
                                       "close double, volume bigint")


def test_ewma_small_example(spark):
    from barflow.functions.ewm import add_ewmas
    df = add_ewmas(_bars(spark, [1.0, 2.0, 3.0]), [("close", 3, "e")])
    got = [r.e for r in df.orderBy("date").collect()]
    assert got == pytest.approx([1.0, 5 / 3, 17 / 7], rel=1e-14)


def test_ewma_matches_pandas_with_gaps(spark):
    closes = [float(i % 17) + 0.5 * (i % 5) for i in range(1500)]
    for i in (0, 1, 7, 600, 601, 602, 1200):
        closes[i] = None
    df = ind.ewma(_bars(spark, closes), spans=(12, 26)).orderBy("date").toPandas()
    s = pd.Series(closes, dtype="float64")
    for span in (12, 26):
        want = s.ewm(span=span, adjust=True, ignore_na=False).mean()
        got = df[f"ema{span}"]
        assert got.isna().tolist() == want.isna().tolist()
        assert (got - want).abs().max() < 1e-10


def test_rsi_rising_and_seedings(spark):
    df = ind.rsi(_bars(spark, [float(i) for i in range(1, 21)])).orderBy("date").collect()
    zero = [r.rsi_zero for r in df]
    null = [r.rsi_null for r in df]
    assert zero[:13] == [None] * 13 and zero[13] == 100.0
    assert null[:14] == [None] * 14 and null[14] == 100.0


def test_flat_series_fills_to_zero(spark):
    feats = ind.feature_set(_bars(spark, [5.0] * 30), "train").orderBy("date").collect()
    assert all(r.rsi == 0.0 and r.bb_position == 0.0 for r in feats)
    assert all(r.high_52 == 0.0 for r in feats)


def test_short_series_adaptive(spark):
    closes = [float(c) for c in [3, 4, 6, 5, 7, 8, 6, 9, 10, 11]]
    out = ind.adaptive_windows(_bars(spark, closes)).orderBy("date").collect()
    assert out[-1].ma20 == pytest.approx(sum(closes) / 10)
    assert out[-1].bb_middle == pytest.approx(sum(closes) / 10)
    assert all(r.ma20 is None for r in out[:-1])
    assert out[-1].ma5 == pytest.approx(sum(closes[-5:]) / 5)
    train = ind.feature_set(_bars(spark, closes), "train").orderBy("date").collect()
    assert all(r.ma20 == 0.0 for r in train)


def test_features_independent_of_other_symbols(spark):
    a = _bars(spark, [float(10 + (i * 7) % 11) for i in range(300)], "a")
    b = _bars(spark, [float(20 + (i * 3) % 5) for i in range(280)], "b")
    both = ind.feature_set(a.unionByName(b), "train").filter(F.col("symbol") == "a").orderBy("date").collect()
    alone = ind.feature_set(a.repartition(3), "train").orderBy("date").collect()
    assert [tuple(r) for r in both] == [tuple(r) for r in alone]


def test_feature_plan_single_exchange(spark, sf_small):
    df = plan.feature_set(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") <= 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
