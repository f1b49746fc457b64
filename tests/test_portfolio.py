"""Portfolio value by day against a plain replay of the filled orders."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from barflow.operators import portfolio
from barflow.plans import ledger
from barflow.sources.tables import read_table, scan_bars
from tests.conftest import assert_same, duck

DAYS = [dt.date(2024, 1, d) for d in range(1, 9)]
BARS = "symbol string, date date, close double"
ADMITTED = ("user_id bigint, symbol string, effective_date date, side string, quantity bigint, "
            "fill_price decimal(18,2), status string")
HISTORY = "user_id bigint, date date, total_value decimal(18,2)"
ACCOUNTS = "user_id bigint, total_invest decimal(18,2)"


def test_hand_worked_history(spark):
    bars = spark.createDataFrame([("a", DAYS[0], 50.0), ("a", DAYS[1], None), ("a", DAYS[2], 60.0), ("b", DAYS[4], 1.0)],
                                 BARS)
    orders = spark.createDataFrame(
        [(1, "a", DAYS[0], "buy", 100, Decimal(50), "filled"), (1, "a", DAYS[0], "buy", 100, Decimal(50), "rejected"),
         (1, "a", DAYS[3], "sell", 50, Decimal(70), "filled"), (2, "c", DAYS[4], "buy", 10, Decimal(3), "filled")], ADMITTED)
    accounts = spark.createDataFrame([(1, Decimal(10000)), (2, Decimal(100)), (3, Decimal(5))], ACCOUNTS)
    got = sorted(tuple(r) for r in portfolio.portfolio_history(orders, accounts, bars).collect())
    want = [(1, DAYS[0], 5000, 5000, 10000), (1, DAYS[1], 5000, 5000, 10000), (1, DAYS[2], 5000, 6000, 11000),
            (1, DAYS[3], 8500, 3000, 11500), (1, DAYS[4], 8500, 3000, 11500), (2, DAYS[4], 70, 0, 70)]
    assert got == want


def test_hand_worked_performance(spark):
    values = {1: [100, 120, 90, 110], 2: [0, 0, 5], 3: [100]}
    history = spark.createDataFrame([(u, DAYS[i], Decimal(v)) for u, vs in values.items() for i, v in enumerate(vs)], HISTORY)
    accounts = spark.createDataFrame([(1, Decimal(100)), (2, Decimal(0)), (3, Decimal(200)), (4, Decimal(1))], ACCOUNTS)
    got = {r.user_id: r for r in portfolio.account_performance(history, accounts).collect()}
    assert set(got) == {1, 2, 3}
    gains = [0.2, -0.25, 110 / 90 - 1]
    assert tuple(got[1])[1:6] == (DAYS[0], DAYS[3], pytest.approx(10), pytest.approx(25), DAYS[2])
    assert got[1].volatility == pytest.approx(100 * statistics.stdev(gains))
    assert got[1].sharpe == pytest.approx(statistics.mean(gains) / statistics.pstdev(gains))
    assert tuple(got[2])[3:] == (0, 0, None, 0, 0)
    assert tuple(got[3])[3:] == (-50, 50, DAYS[0], 0, 0)


def test_performance_is_the_same_summed_up_by_block(spark):
    """Falls, ties and gains across the edges of blocks count as within them."""
    values = {1: [100, 120, 90, 110, 60, 60, 130, 65], 2: [50, 40, 40, 0, 0, 10, 20, 10], 3: [7, 7, 7, 7, 7, 7, 7, 7]}
    rows = [(u, DAYS[i], Decimal(v), i // 3, 0) for u, vs in values.items() for i, v in enumerate(vs)]
    history = spark.createDataFrame(rows, HISTORY + ", block int, deal int")
    accounts = spark.createDataFrame([(1, Decimal(100)), (2, Decimal(80)), (3, Decimal(7))], ACCOUNTS)
    got, want = (sorted(map(tuple, portfolio.account_performance(h, accounts).collect()))
                 for h in (history, history.drop(*portfolio.PLACES)))
    for a, b in zip(got, want, strict=True):
        assert a[:3] + a[5:6] == b[:3] + b[5:6] and a[3:5] + a[6:] == pytest.approx(b[3:5] + b[6:])
    assert [r[4:6] for r in got] == [(50, DAYS[4]), (100, DAYS[3]), (0, None)]


def test_history_of_odd_orders(spark, odd_dir):
    history = ledger.portfolio_history(spark, odd_dir)
    got = {(r.user_id, r.date): tuple(r)[2:] for r in history.collect()}
    bars = scan_bars(spark, odd_dir).select("symbol", "date", "close").collect()
    dates = sorted({b.date for b in bars})
    closes = defaultdict(dict)
    for b in bars:
        if b.close is not None:
            closes[b.symbol][b.date] = Decimal(str(b.close))
    orders = defaultdict(list)
    for r in ledger.admit_orders(spark, odd_dir).where("status = 'filled'").collect():
        orders[r.user_id].append(r)
    invested = {r.user_id: r.total_invest for r in read_table(spark, odd_dir, "accounts").collect()}
    want = {}
    for user in sorted(orders)[:12]:
        own = defaultdict(list)
        for r in orders[user]:
            own[r.effective_date].append(r)
        cash, held, latest = invested[user], defaultdict(int), {}
        days = sorted({d for d in dates if d >= min(own)} | set(own))
        for s in {r.symbol for r in orders[user]}:
            latest[s] = next((closes[s][d] for d in sorted(closes[s], reverse=True) if d < days[0]), 0)
        for day in days:
            for r in own[day]:
                sign = 1 if r.side == "buy" else -1
                cash -= sign * r.quantity * r.fill_price
                held[r.symbol] += sign * r.quantity
            latest = {s: closes[s].get(day, p) for s, p in latest.items()}
            stock = Decimal(sum(q * latest[s] for s, q in held.items())).quantize(Decimal("0.01"), ROUND_HALF_UP)
            want[user, day] = (cash, stock, cash + stock)
    users = {u for u, _ in want}
    assert len(users) > 5 and {k: v for k, v in got.items() if k[0] in users} == want
    settled = {r.user_id: (r.cash, r.stock_value, r.total_value) for r in ledger.settle_order_log(spark, odd_dir).collect()}
    last = {user: max(d for u, d in got if u == user) for user in orders}
    assert all(got[user, day] == settled[user] for user, day in last.items())


@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_portfolio_risk_matches_sql(spark, odd_dir, sf_mid, where):
    d = odd_dir if where == "odd" else sf_mid
    assert_same(ledger.portfolio_risk(spark, d), duck(d), ledger.PORTFOLIO_RISK_SQL, ["user_id"], tol=1e-9)


def test_hand_worked_risk(spark):
    closes = {"a": [10.0, 9.0, 9.45], "b": [4.0, None, 5.0], "c": [None, None, None], "d": [7.0, None, None]}
    bars = spark.createDataFrame([(s, DAYS[i], v) for s, vs in closes.items() for i, v in enumerate(vs)], BARS)
    lots = spark.createDataFrame([(1, "a", 50), (1, "a", 50), (1, "b", 100), (2, "c", 10), (3, "d", 10)],
                                 "user_id bigint, symbol string, open_quantity bigint")
    (got,) = portfolio.portfolio_risk(lots, bars).collect()  # nothing of the others has a past return
    assert (got.user_id, got.stock_value, got.days, got.worst_date) == (1, 1445.0, 2, DAYS[1])
    assert (got.var_95, got.expected_shortfall, got.worst_loss) == pytest.approx((94.5,) * 3)
    assert got.volatility == pytest.approx(100 * statistics.stdev([94.5, -47.25]) / 1445)
