"""Admission and FIFO against a plain Python simulation on random order logs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barflow.operators import ledger as lg

ORD = ("order_id bigint, user_id bigint, symbol string, date date, side string, order_type string, "
       "quantity bigint, price decimal(18,2), stop_loss double, take_profit double, close_date date, "
       "route string, created_at timestamp")
BARS = "symbol string, date date, open double, high double, low double, close double, volume bigint"
DAYS = [dt.date(2024, 1, d) for d in range(1, 8)]

order = st.tuples(st.integers(1, 2), st.sampled_from(["a", "b"]), st.sampled_from(DAYS),
                  st.sampled_from(["buy", "buy", "sell"]), st.sampled_from(["market", "market", "limit"]),
                  st.integers(1, 4), st.integers(500, 1500))


def simulate(rows, cash0):
    """Sequential rules, written directly: returns statuses and FIFO pieces."""
    status, pieces = {}, defaultdict(int)
    by_user = defaultdict(list)
    for r in rows:
        by_user[r[1]].append(r)
    for user, orders in by_user.items():
        cash = cash0[user]
        lots = defaultdict(deque)
        for oid, _, sym, day, side, typ, qty, cents in sorted(orders, key=lambda r: (r[3], r[0])):
            cost = cents * qty
            if side == "buy":
                if cash < cost:
                    status[oid] = "rejected"
                elif typ == "limit":
                    status[oid] = "pending"
                else:
                    status[oid] = "filled"
                    cash -= cost
                    lots[sym].append([oid, qty])
            elif typ == "limit":
                status[oid] = "rejected"
            elif sum(q for _, q in lots[sym]) >= qty:
                status[oid] = "filled"
                cash += cost
                left = qty
                while left:
                    lot = lots[sym][0]
                    take = min(lot[1], left)
                    pieces[(lot[0], oid)] += take
                    lot[1] -= take
                    left -= take
                    if lot[1] == 0:
                        lots[sym].popleft()
            else:
                status[oid] = "rejected"
        for sym, queue in lots.items():
            for oid, q in queue:
                pieces[(oid, None)] += q
    return status, dict(pieces)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(order, min_size=1, max_size=25))
def test_admission_and_fifo_match_simulation(spark, raw):
    ts = dt.datetime(2024, 1, 1)
    rows = [(i + 1, u, s, d, side, typ, 100 * q, c) for i, (u, s, d, side, typ, q, c) in enumerate(raw)]
    orders = spark.createDataFrame(
        [(oid, u, s, d, side, typ, q, Decimal(c) / 100, None, None, None, "sim", ts)
         for oid, u, s, d, side, typ, q, c in rows], ORD)
    bars = spark.createDataFrame([(s, d, 1.0, 1.0, 1.0, 1.0, 1) for s in "ab" for d in DAYS], BARS)
    cash0 = {1: 300000, 2: 150000}
    accounts = spark.createDataFrame([(u, f"u{u}", Decimal(c) / 100, ts) for u, c in cash0.items()],
                                     "user_id bigint, username string, total_invest decimal(18,2), "
                                     "opened_at timestamp")
    admitted = lg.admit(orders, accounts, bars)
    want_status, want_pieces = simulate(rows, cash0)
    got_status = {r.order_id: r.status for r in admitted.collect()}
    assert got_status == want_status
    got_pieces = {(r.buy_order_id, r.sell_order_id): r.quantity for r in lg.fifo_match(admitted).collect()}
    assert got_pieces == want_pieces


def test_segments_of_a_busy_account_match_simulation(spark):
    """Cash and holdings run short again and again, so segments depend on those before them."""
    rng = random.Random(8)
    ts = dt.datetime(2024, 1, 1)
    rows = [(i + 1, rng.choice([1, 1, 1, 2]), rng.choice("ab"), rng.choice(DAYS[:2] + DAYS), rng.choice(["buy", "sell"]),
             rng.choice(["market", "market", "market", "limit"]), 100 * rng.randint(1, 9), rng.randint(500, 1500))
            for i in range(160)]
    orders = spark.createDataFrame([(i, u, s, d, side, typ, q, Decimal(c) / 100, None, None, None, "sim", ts)
                                    for i, u, s, d, side, typ, q, c in rows], ORD)
    bars = spark.createDataFrame([(s, d, 1.0, 1.0, 1.0, 1.0, 1) for s in "ab" for d in DAYS], BARS)
    cash0 = {1: 900000, 2: 150000}
    accounts = spark.createDataFrame([(u, f"u{u}", Decimal(c) / 100, ts) for u, c in cash0.items()],
                                     "user_id bigint, username string, total_invest decimal(18,2), opened_at timestamp")
    want, _ = simulate(rows, cash0)
    whole = lg.admit(orders, accounts, bars).select("order_id", "status", "reason", "cash_after").collect()
    parts = lg.admit(orders, accounts, bars, segment_rows=45).select("order_id", "status", "reason", "cash_after").collect()
    assert {r.order_id: r.status for r in parts} == want
    assert sorted(map(str, parts)) == sorted(map(str, whole))


def test_each_order_of_a_busy_account_is_decided_once(spark, monkeypatch):
    """An account that keeps running out of cash costs no more work than any other."""
    ts = dt.datetime(2024, 1, 1)
    orders = spark.createDataFrame([(i, 1, "a", DAYS[i // 10], "buy", "market", 100, Decimal(i % 3 + 1), None, None, None, "sim", ts)
                                    for i in range(60)], ORD)
    bars = spark.createDataFrame([("a", d, 1.0, 1.0, 1.0, 1.0, 1) for d in DAYS], BARS)
    accounts = spark.createDataFrame([(1, "u1", Decimal("700.00"), ts)],
                                     "user_id bigint, username string, total_invest decimal(18,2), opened_at timestamp")
    decided, fold = [], lg._fold

    def counted(rows, *args, **kwargs):
        decided.append(rows.where("order_id is not null").count())
        return fold(rows, *args, **kwargs)

    monkeypatch.setattr(lg, "_fold", counted)
    assert lg.admit(orders, accounts, bars, segment_rows=10, keep=("created_at",)).where("created_at is not null").count() == 60
    assert sum(decided) == 60 and max(decided) <= 20


def test_segments_are_ordered_and_bounded(spark):
    rows = [(i, 1, dt.date(2024, 1, 2 + (i % 40) // 39)) for i in range(2000)]  # nearly all on one day
    orders = spark.createDataFrame(rows, "order_id bigint, user_id bigint, effective_date date")
    for c in lg._FOLD_IN:
        if c not in orders.columns:
            orders = orders.withColumn(c, F.lit(None).cast("bigint"))
    found = lg._with_segments(orders, 100).collect()
    assert len(found) == 2000
    in_order = [r._segment for r in sorted(found, key=lambda r: (r.effective_date, r.order_id))]
    assert in_order == sorted(in_order)
    assert max(in_order.count(s) for s in set(in_order)) <= 300


def test_orders_of_a_busy_account_are_priced_once(spark, monkeypatch, capsys):
    """They are read more than once to be cut into segments, but not checked and priced again."""
    ts = dt.datetime(2024, 1, 1)
    orders = spark.createDataFrame([(i, 1, "a", DAYS[0], "buy", "market", 100, None, None, None, None, "sim", ts)
                                    for i in range(9)], ORD)
    bars = spark.createDataFrame([("a", DAYS[0], 1.0, 1.0, 1.0, 1.0, 1)], BARS)
    accounts = spark.createDataFrame([(1, "u1", Decimal("700.00"), ts)],
                                     "user_id bigint, username string, total_invest decimal(18,2), opened_at timestamp")
    cut = lg._admit_segments

    def seen(priced, *args):
        priced.explain()
        return cut(priced, *args)

    monkeypatch.setattr(lg, "_admit_segments", seen)
    assert lg.admit(orders, accounts, bars, segment_rows=4).where("status = 'filled'").count() == 7
    shown = capsys.readouterr().out
    assert "Scan parquet" in shown and "Join" not in shown
