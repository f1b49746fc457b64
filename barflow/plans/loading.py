"""Feed loading, store refresh, account opening and chart export jobs.

Jobs with table outputs publish them as new versions of lasting tables under
the shared folder (see :mod:`barflow.sources.store`) and return what they
published; the next run replaces it for all readers.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.session import materialize, new_run_dir, table_dir
from barflow.sources import accounts as acc
from barflow.sources import chart
from barflow.sources import feed
from barflow.sources import store
from barflow.sources.tables import read_table, scan_bars


def _raw(spark, d):
    return read_table(spark, d, "raw_bars")


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed feed row typed, with a reason when it cannot load."""
    return feed.ingest_bars(_raw(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempted, unreadable, inserted and skipped feed rows per symbol."""
    return feed.load_audit(_raw(spark, data_dir))


def run_feed_load(spark: SparkSession, raw: DataFrame, root: str) -> dict[str, str]:
    """Load a landed feed: publish the typed bar table, the quarantined rows
    with reasons and the per-symbol counts under ``root``."""
    return {
        "bars": store.publish(feed.load_bar_feed(raw), f"{root}/bars"),
        "quarantine": store.publish(feed.quarantine(raw), f"{root}/quarantine"),
        "audit": store.publish(feed.load_audit(raw), f"{root}/audit"),
    }


def load_bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the loaded bar table, replacing it, and return it."""
    return spark.read.parquet(run_feed_load(spark, _raw(spark, data_dir), table_dir(spark, "feed"))["bars"])


def run_refresh(spark: SparkSession, bars: DataFrame, raw: DataFrame, root: str) -> str | None:
    """Publish the refreshed store under ``root``; a fetch without a usable
    row publishes nothing and leaves the live version in place."""
    if feed.load_bar_feed(raw).isEmpty():
        return None
    return store.publish(feed.refresh_bars(bars, raw), root)


def run_merge(spark: SparkSession, bars: DataFrame, raw: DataFrame, root: str) -> str:
    """Publish ``bars`` with the revisions of a fetch under ``root``."""
    return store.publish(feed.merge_bar_revisions(bars, raw), root)


def stored_bars(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The bars last published under ``root``, or those of the data folder before
    anything was: what the next refresh or merge of a lasting store starts from."""
    if store.current_version(spark, root):
        return store.read_current(spark, root)
    return scan_bars(spark, data_dir)


def refresh_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace fetched symbols' series with the cleaned fetch.  Starts from the data
    folder and publishes a table of its own."""
    bars = scan_bars(spark, data_dir)
    path = run_refresh(spark, bars, _raw(spark, data_dir), table_dir(spark, "refreshed-bars"))
    return bars if path is None else spark.read.parquet(path)


def merge_bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned fetch into the stored bars.  Starts from the data folder and
    publishes a table of its own."""
    return spark.read.parquet(run_merge(spark, scan_bars(spark, data_dir), _raw(spark, data_dir),
                                        table_dir(spark, "merged-bars")))


def open_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts granted to new sign-up names, also added to the account table that is
    kept for this data folder."""
    folder = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return run_open_accounts(spark, read_table(spark, data_dir, "signups"), read_table(spark, data_dir, "accounts"),
                             table_dir(spark, f"accounts-{folder}"))


def run_open_accounts(spark: SparkSession, signups: DataFrame, accounts: DataFrame, root: str) -> DataFrame:
    """Grant accounts to ``signups`` and add them to the account table at ``root``,
    which starts as ``accounts`` and keeps all that were granted before.

    Repeating the same requests returns the same accounts and adds nothing."""
    live = accounts
    if store.current_version(spark, root):
        live = store.read_current(spark, root)
        live = live.unionByName(accounts.join(live, "user_id", "left_anti"))
    name = F.lower("username")
    known = live.select(name.alias("_name"), F.col("user_id").alias("_known"))
    top = live.agg(F.coalesce(F.max("user_id"), F.lit(0))).first()[0]
    granted = acc.open_accounts(signups, accounts).withColumn("_name", name).join(known, "_name", "left")
    granted = materialize(granted.withColumn("user_id", F.coalesce("_known", F.lit(top) + F.col("request_id"))),
                          "granted-accounts")
    added = granted.where("_known is null").select("user_id", "username", "total_invest",
                                                   F.current_timestamp().alias("opened_at"))
    if live is accounts or not added.isEmpty():
        store.publish(live.unionByName(added), root)
    return granted.select("request_id", "user_id", "username", "total_invest")


def chart_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart JSON records per bar, also written as one folder per symbol."""
    records = chart.chart_records(scan_bars(spark, data_dir))
    chart.write_chart_records(records, new_run_dir(spark, "chart_export") + "/records")
    return records


_STRIP = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _sym(c):
    return f"lower({_STRIP.format(c=c)})"


def _date(c):
    t = _STRIP.format(c=c)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(TRY_STRPTIME({t}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
            f"THEN CAST(TRY_STRPTIME({t}, '%Y/%m/%d') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(TRY_STRPTIME({t}, '%Y%m%d') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} 00:00:00') "
            f"THEN CAST(TRY_STRPTIME(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END")


def _dbl(c):
    t = _STRIP.format(c=c)
    return rf"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"


def _lng(c):
    t = _STRIP.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


TYPED_FEED_CTE = f"""
typed AS (
  SELECT ingest_seq, {_sym('symbol')} AS symbol, {_date('date')} AS date,
         {_dbl('open')} AS open, {_dbl('high')} AS high, {_dbl('low')} AS low, {_dbl('close')} AS close,
         {_lng('volume')} AS volume, landed_at
  FROM raw_bars),
ingested AS (
  SELECT *, CASE WHEN symbol IS NULL OR symbol = '' THEN 'bad_symbol'
                 WHEN date IS NULL THEN 'bad_date' END AS bad_reason FROM typed),
fetched AS (
  SELECT symbol, date, open, high, low, close, volume FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, date ORDER BY ingest_seq) AS k
    FROM ingested WHERE bad_reason IS NULL) WHERE k = 1)"""

INGEST_BARS_SQL = "WITH " + TYPED_FEED_CTE + "\nSELECT * FROM ingested"

LOAD_BAR_FEED_SQL = "WITH " + TYPED_FEED_CTE + "\nSELECT * FROM fetched"

LOAD_AUDIT_SQL = "WITH " + TYPED_FEED_CTE + """
SELECT symbol, COUNT(*) AS attempted, COUNT(*) FILTER (WHERE bad_reason = 'bad_date') AS bad,
       COUNT(DISTINCT date) FILTER (WHERE bad_reason IS NULL) AS inserted,
       COUNT(*) FILTER (WHERE bad_reason IS NULL) - COUNT(DISTINCT date) FILTER (WHERE bad_reason IS NULL) AS skipped
FROM ingested WHERE symbol IS NOT NULL AND symbol <> '' GROUP BY symbol"""

REFRESH_BARS_SQL = "WITH " + TYPED_FEED_CTE + f"""
SELECT symbol, date, open, high, low, close, volume FROM bars
WHERE {_sym('symbol')} NOT IN (SELECT symbol FROM fetched)
UNION ALL SELECT * FROM fetched"""

MERGE_BAR_REVISIONS_SQL = "WITH " + TYPED_FEED_CTE + f"""
SELECT b.symbol, b.date, b.open, b.high, b.low, b.close, b.volume FROM bars b
WHERE NOT EXISTS (SELECT 1 FROM fetched f WHERE f.symbol = {_sym('b.symbol')} AND f.date = b.date)
UNION ALL SELECT * FROM fetched"""

OPEN_ACCOUNTS_SQL = rf"""
WITH r AS (
  SELECT request_id, requested_at, {_STRIP.format(c='username')} AS username FROM signups),
v AS (
  SELECT *, lower(username) AS k FROM r
  WHERE username IS NOT NULL AND length(username) > 0 AND length(username) <= 80
    AND lower(username) NOT IN (SELECT lower(username) FROM accounts)),
g AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY requested_at, request_id) AS n FROM v)
SELECT request_id, (SELECT COALESCE(MAX(user_id), 0) FROM accounts) + request_id AS user_id, username,
       CAST(1000000 AS DECIMAL(18, 2)) AS total_invest
FROM g WHERE n = 1"""
