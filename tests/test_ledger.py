"""Order and ledger jobs against their SQL statements, plus hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barflow.operators import ledger as lg
from barflow.operators import orders as od
from barflow.plans import ledger as plan
from tests.conftest import assert_same, duck

CASES = [
    ("validate_orders", plan.validate_orders, plan.VALIDATE_ORDERS_SQL, ["order_id"]),
    ("price_orders", plan.price_orders, plan.PRICE_ORDERS_SQL, ["order_id"]),
    ("limit_fill_check", plan.limit_fill_check, plan.LIMIT_FILL_CHECK_SQL, ["order_id"]),
    ("bracket_exit", plan.bracket_exit, plan.BRACKET_EXIT_SQL, ["order_id"]),
    ("holding_path", plan.holding_path, plan.HOLDING_PATH_SQL, ["order_id"]),
    ("admit_orders", plan.admit_orders, plan.ADMIT_ORDERS_SQL, ["order_id"]),
    ("cash_balance", plan.cash_balance, plan.CASH_BALANCE_SQL, ["order_id"]),
    ("fifo_match", plan.fifo_match, plan.FIFO_MATCH_SQL, ["buy_order_id", "sell_order_id"]),
    ("close_oldest_lot", plan.close_oldest_lot, plan.CLOSE_OLDEST_LOT_SQL, ["sell_order_id"]),
    ("realized_pnl", plan.realized_pnl, plan.REALIZED_PNL_SQL, ["buy_order_id", "sell_order_id"]),
    ("open_lots", plan.open_lots, plan.OPEN_LOTS_SQL, ["buy_order_id"]),
    ("position", plan.position, plan.POSITION_SQL, ["user_id"]),
    ("average_cost", plan.average_cost, plan.AVERAGE_COST_SQL, ["user_id", "symbol"]),
    ("order_history", plan.order_history, plan.ORDER_HISTORY_SQL, ["order_id"]),
    ("holdings_statement", plan.holdings_statement, plan.HOLDINGS_STATEMENT_SQL, ["buy_order_id", "sell_order_id"]),
    ("settle_order_log", plan.settle_order_log, plan.SETTLE_ORDER_LOG_SQL, ["user_id"]),
    ("settle_simulator_orders", plan.settle_simulator_orders, plan.SETTLE_SIMULATOR_ORDERS_SQL, ["user_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_job_matches_sql(spark, odd_dir, sf_mid, name, job, sql, key, where):
    d = odd_dir if where == "odd" else sf_mid
    assert_same(job(spark, d), duck(d), sql, key, tol=1e-12)


ORD = ("order_id bigint, user_id bigint, symbol string, date date, side string, order_type string, "
       "quantity bigint, price decimal(18,2), stop_loss double, take_profit double, close_date date, "
       "route string, created_at timestamp")
BARS = "symbol string, date date, open double, high double, low double, close double, volume bigint"


def _orders(spark, rows):
    ts = dt.datetime(2024, 1, 1)
    full = [(i + 1, 7, "s", d, side, typ, q, Decimal(p) if p is not None else None, sl, tp, cd, "sim", ts)
            for i, (d, side, typ, q, p, sl, tp, cd) in enumerate(rows)]
    return spark.createDataFrame(full, ORD)


def _accounts(spark, cash):
    return spark.createDataFrame([(7, "u", Decimal(cash), dt.datetime(2024, 1, 1))],
                                 "user_id bigint, username string, total_invest decimal(18,2), opened_at timestamp")


def _bars(spark, rows):
    return spark.createDataFrame([("s", d, c, h, lo, c, 100) for d, lo, h, c in rows], BARS)


def test_rejection_does_not_spend(spark):
    d = dt.date(2024, 1, 2)
    orders = _orders(spark, [(d, "buy", "market", 100, "8.00", None, None, None),
                             (d, "buy", "market", 100, "5.00", None, None, None),
                             (d, "buy", "market", 100, "2.00", None, None, None)])
    bars = _bars(spark, [(d, 1.0, 10.0, 5.0)])
    out = {r.order_id: r for r in lg.admit(orders, _accounts(spark, "1000.00"), bars).collect()}
    assert [out[i].status for i in (1, 2, 3)] == ["filled", "rejected", "filled"]
    assert out[3].cash_after == Decimal("0.00")


def test_fifo_split(spark):
    d1, d2, d3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)
    orders = _orders(spark, [(d1, "buy", "market", 300, "10.00", None, None, None),
                             (d2, "buy", "market", 200, "12.00", None, None, None),
                             (d3, "sell", "market", 400, "15.00", None, None, None)])
    bars = _bars(spark, [(d1, 1.0, 20.0, 10.0), (d2, 1.0, 20.0, 12.0), (d3, 1.0, 20.0, 15.0)])
    admitted = lg.admit(orders, _accounts(spark, "100000.00"), bars)
    pieces = {(r.buy_order_id, r.sell_order_id): r for r in lg.fifo_match(admitted).collect()}
    assert pieces[(1, 3)].quantity == 300 and pieces[(2, 3)].quantity == 100 and pieces[(2, None)].quantity == 100
    pnl = {r.buy_order_id: r.profit for r in lg.realized_pnl(lg.fifo_match(admitted)).collect()}
    assert pnl == {1: Decimal("1500.00"), 2: Decimal("300.00")}


def test_oldest_lot_rule_closes_whole_lot(spark):
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    orders = _orders(spark, [(d1, "buy", "market", 300, "10.00", None, None, None),
                             (d1, "buy", "market", 200, "12.00", None, None, None),
                             (d2, "sell", "market", 100, "15.00", None, None, None),
                             (d2, "sell", "market", 100, "15.00", None, None, None),
                             (d2, "sell", "market", 100, "15.00", None, None, None)])
    bars = _bars(spark, [(d1, 1.0, 20.0, 10.0), (d2, 1.0, 20.0, 15.0)])
    admitted = lg.admit(orders, _accounts(spark, "100000.00"), bars, lg.OLDEST_LOT)
    closed = {r.sell_order_id: r for r in lg.close_oldest_lot(admitted).collect()}
    assert closed[3].buy_order_id == 1 and closed[3].quantity == 300
    assert closed[4].buy_order_id == 2 and closed[4].quantity == 200
    assert {r.order_id: r.reason for r in admitted.collect()}[5] == "no_open_lot"


def test_simulator_fills_limits_and_sells_whole_lots(spark):
    d1, d2, d3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)
    rows = [(d1, "buy", "limit", 300, "10.00", None, None, None),    # fills at once at its price
            (d2, "buy", "market", 200, None, None, None, None),      # at the close of 12
            (None, "sell", "limit", None, "15.00", None, None, d3),  # closes the lot of 300 whole
            (d1, "sell", "market", 100, None, None, None, None),     # has no close date
            (d3, "buy", "market", 150, "1.00", None, None, None),    # no round lot
            (None, "sell", "market", 100, None, None, None, d1)]     # closes the first lot on the day it was bought
    bars = _bars(spark, [(d1, 1.0, 20.0, 10.0), (d2, 1.0, 20.0, 12.0), (d3, 1.0, 20.0, 14.0)])
    accounts = _accounts(spark, "10000.00")

    def settle(orders):
        admitted = lg.admit(orders, accounts, bars, lg.OLDEST_LOT, check=od.check_simulator_orders)
        lots = lg.simulator_lots(admitted)
        return admitted, lots, lg.simulator_statement(admitted, lots, accounts, bars).first()

    admitted, lots, out = settle(_orders(spark, rows[:5]))
    reasons = {r.order_id: r.reason for r in admitted.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "no_close_date", 5: "bad_quantity"}
    by_lot = {r.buy_order_id: r for r in lots.collect()}
    assert (by_lot[1].sell_order_id, by_lot[1].sell_date, by_lot[1].profit, by_lot[1].profit_rate) == (
        3, d3, Decimal("1500.00"), 50.0)
    assert by_lot[2].sell_order_id is None and by_lot[2].profit is None
    assert (out.filled_buys, out.closed_lots, out.realized_profit) == (2, 1, Decimal("1500.00"))
    assert (out.cash, out.stock_value, out.profit) == (Decimal("9100.00"), Decimal("2800.00"), Decimal("1900.00"))

    # a limit order does what a market order with its price does
    as_market = [(d, side, "market", q, p, sl, tp, cd) for d, side, _, q, p, sl, tp, cd in rows]
    assert settle(_orders(spark, rows))[2] == settle(_orders(spark, as_market))[2]


def test_bracket_exit_levels(spark):
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    orders = _orders(spark, [(d1, "buy", "market", 100, "100.00", 90.0, 110.0, d2),
                             (d1, "buy", "market", 100, "100.00", 90.0, None, d2)])
    bars = _bars(spark, [(d1, 104.0, 112.0, 105.0), (d2, 80.0, 85.0, 82.0)])
    priced = od.price_orders(od.validate_orders(orders), bars)
    out = {r.order_id: r for r in od.bracket_exit(priced, bars).collect()}
    assert (out[1].exit_reason, out[1].exit_price, out[1].exit_date) == ("take", 110.0, d1)
    assert (out[2].exit_reason, out[2].exit_price, out[2].exit_date) == ("stop", 85.0, d2)


@pytest.mark.parametrize("job", [od.holding_path, od.bracket_exit])
def test_periods_are_not_shuffled(spark, job):
    """Orders and bars meet by symbol; what an order finds in its period stays where it is."""
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 3, 4)
    priced = _orders(spark, [(d1, "buy", "market", 100, "100.00", 90.0, 110.0, d2)]).withColumn("effective_date", F.col("date"))
    plan_text = job(priced, _bars(spark, [(d1, 104.0, 112.0, 105.0)]))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(symbol" in plan_text
    assert "hashpartitioning(order_id" not in plan_text


def test_quantity_and_cash_conserved(spark, sf_mid):
    admitted = plan.admit_orders(spark, sf_mid)
    pieces = plan.fifo_match(spark, sf_mid)
    bought = admitted.filter("status = 'filled' AND side = 'buy'").agg(F.sum("quantity")).first()[0]
    assert pieces.agg(F.sum("quantity")).first()[0] == bought
    assert plan.cash_balance(spark, sf_mid).filter("cash_after < 0").count() == 0


def test_account_activity_matches_sql(spark, odd_dir):
    assert_same(plan.account_activity(spark, odd_dir), duck(odd_dir), plan.ACCOUNT_ACTIVITY_SQL, ["user_id"],
                tol=1e-12)


@pytest.mark.parametrize("rule", [lg.FIFO, lg.OLDEST_LOT])
def test_retried_orders_count_once_without_a_shuffle_of_their_own(spark, capsys, rule):
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    orders = _orders(spark, [(d1, "buy", "market", 300, "10.00", None, None, None),
                             (None, "buy", "market", 100, None, None, None, None),  # at the latest close
                             (d1, "buy", "market", 150, "10.00", None, None, None),  # no round lot
                             (d2, "sell", "market", 300, None, None, None, None)]).withColumn("route", F.lit("web"))
    bars = _bars(spark, [(d1, 1.0, 20.0, 10.0), (d2, 1.0, 20.0, 15.0)])
    once = lg.admit(orders, _accounts(spark, "5000.00"), bars, rule)
    retried = lg.admit(orders.union(orders).union(orders), _accounts(spark, "5000.00"), bars, rule)
    assert [r.status for r in once.orderBy("order_id").collect()] == ["filled", "filled", "rejected", "filled"]
    assert sorted(map(str, retried.collect())) == sorted(map(str, once.collect()))
    retried.explain()
    assert "hashpartitioning(order_id" not in capsys.readouterr().out


def test_many_closes_are_looked_up_without_sorting_orders(spark, capsys, monkeypatch):
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    orders = od.check_orders(_orders(spark, [(d1, "\tBuy \n", "market", 100, None, None, None, None),
                                             (d2, "buy", "market", 100, None, None, None, None),
                                             (d2, "buy", "limit", 100, "7.00", None, None, None)]).union(
        _orders(spark, [(None, "buy", "market", 100, None, None, None, None)]).withColumn("order_id", F.lit(4))))
    bars = _bars(spark, [(d1, 1.0, 20.0, 10.0), (dt.date(2024, 1, 4), 1.0, 20.0, 15.0)])
    few = od.price_orders(orders, bars).orderBy("order_id").collect()
    monkeypatch.setattr(od, "HASHED_BARS", 2)
    many = od.price_orders(orders, bars)
    assert many.orderBy("order_id").collect() == few
    assert [r.fill_price for r in few] == [Decimal("10.00"), None, Decimal("7.00"), Decimal("15.00")]
    assert few[0].side == "buy"
    many.explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out


def test_fifo_match_needs_no_grouping(spark, capsys):
    """Each stretch between end points is one piece, also where a buy and a sell end together."""
    day = dt.date(2024, 1, 2)
    rows = [(i + 1, 7, "s", day, side, q, Decimal("2.00"), "filled")
            for i, (side, q) in enumerate([("buy", 100), ("buy", 300), ("sell", 100), ("sell", 200), ("buy", 100), ("sell", 100)])]
    admitted = spark.createDataFrame(rows, "order_id bigint, user_id bigint, symbol string, effective_date date, "
                                           "side string, quantity bigint, fill_price decimal(18,2), status string")
    pieces = lg.fifo_match(admitted)
    found = {(r.buy_order_id, r.sell_order_id): r.quantity for r in pieces.collect()}
    assert found == {(1, 3): 100, (2, 4): 200, (2, 6): 100, (5, None): 100}
    pieces.explain()
    assert "Aggregate" not in capsys.readouterr().out
