"""Bar-table jobs against their SQL statements, plus hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from barflow.operators import market
from barflow.operators import resample as rs
from barflow.operators import series
from barflow.plans import bars as plan
from tests.conftest import assert_same, duck

CASES = [
    ("scan_bars", plan.scan_bars, plan.SCAN_BARS_SQL, ["symbol", "date"]),
    ("date_range", plan.date_range, plan.DATE_RANGE_SQL, ["symbol", "date"]),
    ("trading_dates", plan.trading_dates, plan.TRADING_DATES_SQL, ["date"]),
    ("latest_close", plan.latest_close, plan.LATEST_CLOSE_SQL, ["symbol"]),
    ("tail_bars", plan.tail_bars, plan.TAIL_BARS_SQL, ["symbol", "date"]),
    ("fill_gaps", plan.fill_gaps, plan.FILL_GAPS_SQL, ["symbol", "date"]),
    ("resample_daily", plan.resample_daily, plan.RESAMPLE_DAILY_SQL, ["symbol", "day"]),
    ("resample_weekly", plan.resample_weekly, plan.RESAMPLE_WEEKLY_SQL, ["symbol", "week_start"]),
    ("resample_monthly", plan.resample_monthly, plan.RESAMPLE_MONTHLY_SQL, ["symbol", "month_start"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_job_matches_sql(spark, odd_dir, sf_mid, name, job, sql, key, where):
    d = odd_dir if where == "odd" else sf_mid
    assert_same(job(spark, d), duck(d), sql, key, tol=1e-12)


def test_fill_gaps_example(spark):
    rows = [("s", dt.date(2024, 1, i + 1), v, v, v, v, None) for i, v in enumerate([None, 2.0, None, 4.0, None])]
    df = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, "
                                     "close double, volume bigint")
    out = series.fill_gaps(df).orderBy("date").collect()
    assert [r.close for r in out] == [2.0, 2.0, 2.0, 4.0, 4.0]
    assert [r.volume for r in out] == [0] * 5


def test_weeks_do_not_merge_across_months(spark):
    rows = [("s", dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 1), ("s", dt.date(2024, 2, 2), 1.0, 2.0, 0.5, 1.5, 1)]
    df = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, "
                                     "close double, volume bigint")
    weeks = sorted(r.week_start for r in rs.resample_weekly(df).collect())
    assert weeks == [dt.date(2024, 1, 1), dt.date(2024, 1, 29)]


@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_market_index_matches_sql(spark, odd_dir, sf_mid, where):
    d = odd_dir if where == "odd" else sf_mid
    assert_same(plan.market_index(spark, d), duck(d), plan.MARKET_INDEX_SQL, ["date"], tol=1e-9)


def test_market_index_follows_mean_moves(spark):
    nan = float("nan")
    days = [dt.date(2024, 1, i) for i in range(1, 6)]

    def index(scale):
        a = [(10.0, 12.0, 9.0, 10.0), (11.0, nan, None, 12.0), (None,) * 4, (0.0, 20.0, 5.0, 6.0)]
        b = [(100.0, 100.0, 100.0, 100.0), (100.0, 110.0, 90.0, 100.0), (nan, nan, nan, nan), (100.0, 100.0, 100.0, 50.0)]
        rows = [("a", d, *(v and v * scale for v in p), 5) for d, p in zip(days, a)]
        rows += [("b", d, *p, None) for d, p in zip(days, b)] + [("new", days[4], 1.0, 1.0, 1.0, 1.0, 7)]
        df = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, "
                                         "close double, volume bigint")
        return [tuple(r)[1:] for r in market.market_index(df).orderBy("date").collect()]

    want = [(1000.0, 1000.0, 1000.0, 1000.0, 5, 0, 0, 0),
            (1050.0, 1150.0, 1000.0, 1100.0, 5, 2, 1, 0),        # a rises by 20%, b stays
            (1100.0, 1100.0, 1100.0, 1100.0, 5, 0, 0, 0),        # no readable close
            (825.0, 1466.666667, 779.166667, 550.0, 5, 2, 0, 2),  # both halve; the open of a counts as its close
            (550.0, 550.0, 550.0, 550.0, 7, 0, 0, 0)]            # a first close moves nothing
    for scale in (1.0, 7.0):
        for got, day in zip(index(scale), want, strict=True):
            assert got == pytest.approx(day)


def test_liquidity_profile_matches_sql(spark, odd_dir):
    assert_same(plan.liquidity_profile(spark, odd_dir), duck(odd_dir), plan.LIQUIDITY_PROFILE_SQL,
                ["symbol", "month_start"], tol=1e-12)
