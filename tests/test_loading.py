"""Feed loading, refresh, account opening and chart export."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from barflow.operators import indicators as ind
from barflow.plans import loading as plan
from barflow.session import table_dir
from barflow.sources import feed, store
from barflow.sources.chart import chart_records
from barflow.sources.tables import read_table, scan_bars
from tests.conftest import assert_same, duck

CASES = [
    ("ingest_bars", plan.ingest_bars, plan.INGEST_BARS_SQL, ["ingest_seq"]),
    ("load_bar_feed", plan.load_bar_feed, plan.LOAD_BAR_FEED_SQL, ["symbol", "date"]),
    ("load_audit", plan.load_audit, plan.LOAD_AUDIT_SQL, ["symbol"]),
    ("refresh_bars", plan.refresh_bars, plan.REFRESH_BARS_SQL, ["symbol", "date"]),
    ("merge_bar_revisions", plan.merge_bar_revisions, plan.MERGE_BAR_REVISIONS_SQL, ["symbol", "date"]),
    ("open_accounts", plan.open_accounts, plan.OPEN_ACCOUNTS_SQL, ["request_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_job_matches_sql(spark, odd_dir, sf_mid, name, job, sql, key, where):
    d = odd_dir if where == "odd" else sf_mid
    assert_same(job(spark, d), duck(d), sql, key, tol=0)


RAW = "ingest_seq bigint, symbol string, date string, open string, high string, low string, close string, " \
      "volume string, amount string, landed_at timestamp"


def _raw(spark, rows):
    ts = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i + 1, *r, "1", ts) for i, r in enumerate(rows)], RAW)


def test_parsing_rules(spark):
    # made-up feed rows with deliberately unreadable fields, for the test
    rows = [
        (" SH.000001 ", "2025-01-02", " 1.50 ", "2", "1", "1.2500000", "1,000"),
        ("sh.000001", "2025/01/03", "nan", "--", "N/A", "3", " 200 "),
        ("sh.000001", "20250106", "+1", "-2", "1.", ".5", "99999999999999999999"),
        ("sh.000001", "2025-01-07 00:00:00", "1", "1", "1", "1", "5"),
        ("sh.000001", "2025-02-30", "1", "1", "1", "1", "5"),
        ("   ", "2025-01-02", "1", "1", "1", "1", "5"),
        (None, "2025-01-02", "1", "1", "1", "1", "5"),
    ]
    out = {r.ingest_seq: r for r in feed.ingest_bars(_raw(spark, rows)).collect()}
    assert out[1].symbol == "sh.000001" and out[1].open == 1.5 and out[1].close == 1.25 and out[1].volume is None
    assert out[2].date == dt.date(2025, 1, 3) and out[2].open is None and out[2].volume == 200
    assert out[3].open == 1.0 and out[3].high == -2.0 and out[3].low is None and out[3].close is None
    assert out[3].volume is None
    assert out[4].date == dt.date(2025, 1, 7) and out[4].bad_reason is None
    assert out[5].bad_reason == "bad_date" and out[5].date is None
    assert out[6].bad_reason == "bad_symbol" and out[7].bad_reason == "bad_symbol"


def test_duplicate_load_keeps_first(spark):
    # made-up feed rows for the test: one date sent twice with different closes
    rows = [("a", "2025-01-02", "1", "1", "1", "10", "1"), ("a", "2025-01-02", "1", "1", "1", "11", "1")]
    raw = _raw(spark, rows)
    assert [r.close for r in feed.load_bar_feed(raw).collect()] == [10.0]
    a = feed.load_audit(raw).first()
    assert (a.attempted, a.bad, a.inserted, a.skipped) == (2, 0, 1, 1)


def test_refresh_with_empty_fetch_keeps_store(spark, odd_dir):
    bars = scan_bars(spark, odd_dir)
    empty = _raw(spark, [("  ", "x", "1", "1", "1", "1", "1")])
    root = tempfile.mkdtemp(prefix="refresh-")
    assert plan.run_refresh(spark, bars, empty, root) is None
    assert store.current_version(spark, root) is None


def test_publish_swaps_versions(spark):
    root = tempfile.mkdtemp(prefix="store-")
    first = store.publish(spark.range(3), root)
    second = store.publish(spark.range(5), root)
    assert store.current_version(spark, root) == second != first
    assert store.read_current(spark, root).count() == 5


def test_open_accounts_rules(spark):
    ts = dt.datetime(2025, 1, 1)
    # made-up sign-up names for the test
    signups = spark.createDataFrame([
        (1, " Alice ", ts), (2, "alice", ts + dt.timedelta(1)), (3, "bob", ts), (4, "   ", ts),
        (5, None, ts), (6, "x" * 81, ts), (7, "Carol", ts), (8, "é" * 80, ts)],
        "request_id bigint, username string, requested_at timestamp")
    accounts = spark.createDataFrame([(10, "CAROL", 1, ts)], "user_id bigint, username string, total_invest int, "
                                                            "opened_at timestamp")
    out = {r.request_id: r for r in plan.acc.open_accounts(signups, accounts).collect()}
    assert set(out) == {1, 3, 8}
    assert out[1].username == "Alice" and out[1].user_id == 11
    assert len({r.user_id for r in out.values()}) == 3


def test_repeated_signups_add_no_accounts(spark, odd_dir, tmp_path):
    signups, accounts = (read_table(spark, odd_dir, t) for t in ("signups", "accounts"))
    root = str(tmp_path / "accounts")
    granted = plan.run_open_accounts(spark, signups, accounts, root)
    table = store.read_current(spark, root)
    assert granted.count() > 0 and table.count() == accounts.count() + granted.count()
    assert plan.run_open_accounts(spark, signups, table, root).count() == 0
    assert store.read_current(spark, root).count() == table.count()


def test_later_signups_keep_accounts_granted_before(spark, tmp_path):
    ts = dt.datetime(2025, 1, 1)
    accounts = spark.createDataFrame([(10, "carol", Decimal(1), ts)], "user_id bigint, username string, "
                                     "total_invest decimal(18,2), opened_at timestamp")
    # made-up sign-up names for the test
    first, second = (spark.createDataFrame([(1, n, ts), (2, "Dan", ts)], "request_id bigint, username string, "
                                           "requested_at timestamp") for n in ("alice", "bob"))
    root = str(tmp_path / "accounts")
    one = {r.username: r.user_id for r in plan.run_open_accounts(spark, first, accounts, root).collect()}
    for _ in range(2):
        two = {r.username: r.user_id for r in plan.run_open_accounts(spark, second, accounts, root).collect()}
        table = {r.username: r.user_id for r in store.read_current(spark, root).collect()}
        assert table == {"carol": 10} | one | two and len(set(table.values())) == 4
        assert one["Dan"] == two["Dan"]


def test_a_merge_after_a_refresh_keeps_both(spark, odd_dir, tmp_path):
    root = str(tmp_path / "bars")
    assert plan.stored_bars(spark, odd_dir, root).count() == scan_bars(spark, odd_dir).count()
    fetches = [_raw(spark, [("new.1", "2025-01-02", "1", "1", "1", c, "1"), (s, "2025-01-03", "1", "1", "1", c, "1")])
               for s, c in (("new.2", "5"), ("new.3", "7"))]
    plan.run_refresh(spark, plan.stored_bars(spark, odd_dir, root), fetches[0], root)
    plan.run_merge(spark, plan.stored_bars(spark, odd_dir, root), fetches[1], root)
    found = plan.stored_bars(spark, odd_dir, root)
    assert {r.symbol: r.close for r in found.where("symbol like 'new%'").collect()} == {"new.1": 7, "new.2": 5, "new.3": 7}
    assert found.count() == scan_bars(spark, odd_dir).count() + 3


def test_second_load_replaces_the_first(spark, odd_dir, sf_small):
    root = table_dir(spark, "feed") + "/bars"
    for folder in (odd_dir, sf_small):
        loaded = plan.load_bar_feed(spark, folder)
        assert sorted(store.read_current(spark, root).collect(), key=str) == sorted(loaded.collect(), key=str)


def test_chart_records(spark, odd_dir):
    bars = scan_bars(spark, odd_dir)
    recs = {(r.symbol, r.date): json.loads(r.record) for r in chart_records(bars).collect()}
    ind_rows = ind.indicator_set(bars).collect()
    assert len(recs) == len(ind_rows)
    for r in ind_rows[:500]:
        rec = recs[(r.symbol, r.date)]
        assert rec["date"] == r.date.isoformat()
        assert rec["candle"] == [r.open, r.close, r.low, r.high]
        for c in ["ma7", "ma30", "ma60", "mid", "upper", "lower"]:
            assert rec[c] == (None if r[c] == 0 else pytest.approx(r[c], rel=1e-15))
