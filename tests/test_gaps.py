"""Missing values in places where they are easy to mistake for numbers."""

from __future__ import annotations

import datetime as dt

from barflow.functions.ewm import add_ewmas
from barflow.operators.orders import limit_fill_check


def test_mean_holds_over_a_long_gap(spark):
    day = dt.date(2020, 1, 1)
    closes = [10.0, 11.0, 12.0, 11.0, 13.0] + [None] * 1100 + [20.0]
    rows = [("a", day + dt.timedelta(i), c) for i, c in enumerate(closes)]
    df = add_ewmas(spark.createDataFrame(rows, "symbol string, date date, close double"), [("close", 12, "mean")])
    got = [r["mean"] for r in df.orderBy("date").collect()]
    weights = [(1 - 2 / 13) ** (4 - i) for i in range(5)]
    want = sum(w * c for w, c in zip(weights, closes)) / sum(weights)
    assert all(abs(g - want) < 1e-9 for g in got[4:-1])
    assert abs(got[-1] - 20) < 1e-9


def test_fill_is_unknown_without_low_or_high(spark):
    day = dt.date(2020, 1, 1)
    bars = spark.createDataFrame([("a", day, None, 5.0), ("b", day, 4.0, None), ("c", day, 4.0, 5.0)],
                                 "symbol string, date date, low double, high double")
    orders = [(1, "a", day, 9.0), (2, "b", day, 1.0), (3, "c", day, 4.5), (4, "c", day, 9.0), (5, "d", day, 1.0), (6, "a", day, None)]
    priced = spark.createDataFrame(orders, "order_id bigint, symbol string, effective_date date, price double")
    got = {r.order_id: r.fills for r in limit_fill_check(priced, bars).collect()}
    assert got == {1: None, 2: None, 3: True, 4: False, 5: None, 6: True}
