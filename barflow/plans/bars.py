"""Bar-table jobs: scans, cuts, calendars, tails, gap filling and candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import market
from barflow.operators import resample as rs
from barflow.operators import series
from barflow.sources.tables import read_table, scan_bars as _scan

#: As-of date of the point-in-time cut job.
CUT_END = "2024-06-28"
TAIL_N = 20


def scan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored bar with the declared schema."""
    return _scan(spark, data_dir)


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars between 2015-01-01 and the as-of date, both inclusive."""
    return series.date_range(_scan(spark, data_dir), "2015-01-01", CUT_END)


def trading_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bar dates with their symbol counts."""
    return series.trading_dates(_scan(spark, data_dir))


def latest_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-null close per symbol."""
    return series.latest_close(_scan(spark, data_dir)).select("symbol", "date", "close")


def tail_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 20 bars per symbol, ranked from the newest."""
    return series.tail_bars(_scan(spark, data_dir), TAIL_N)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with every value gap-filled per symbol."""
    return series.fill_gaps(_scan(spark, data_dir))


def resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily candles from intraday trades."""
    return rs.resample_daily(read_table(spark, data_dir, "ticks"))


def resample_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday-based weekly candles."""
    return rs.resample_weekly(_scan(spark, data_dir))


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month candles."""
    return rs.resample_monthly(_scan(spark, data_dir))


def liquidity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bar counts, suspensions, mean volume and unreadable closes per symbol."""
    return series.liquidity_profile(_scan(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily index bars of the whole market, with its members, advancers and decliners."""
    return market.market_index(_scan(spark, data_dir))


LIQUIDITY_PROFILE_SQL = """
SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month_start, COUNT(*) AS n_bars,
       COUNT(*) FILTER (WHERE volume = 0) AS suspended, AVG(volume) AS avg_volume,
       COUNT(*) FILTER (WHERE close IS NULL) AS null_closes
FROM bars GROUP BY symbol, date_trunc('month', date)"""

MARKET_INDEX_SQL = """
WITH p AS (
  SELECT symbol, date, volume, CASE WHEN isfinite(close) AND close > 0 THEN close END AS c,
         CASE WHEN isfinite(open) AND open > 0 THEN open END AS o,
         CASE WHEN isfinite(high) AND high > 0 THEN high END AS h,
         CASE WHEN isfinite(low) AND low > 0 THEN low END AS l
  FROM bars),
closes AS (SELECT symbol, date, LAG(c) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM p WHERE c IS NOT NULL),
m AS (
  SELECT date, c / prev AS c, COALESCE(o, c) / prev AS o, COALESCE(h, GREATEST(COALESCE(o, c), c)) / prev AS h,
         COALESCE(l, LEAST(COALESCE(o, c), c)) / prev AS l, SIGN(c - prev) AS way
  FROM p JOIN closes USING (symbol, date) WHERE prev IS NOT NULL),
moves AS (
  SELECT date, AVG(o) AS o, AVG(h) AS h, AVG(l) AS l, AVG(c) AS c, COUNT(*) AS members,
         COUNT(*) FILTER (WHERE way > 0) AS advancers, COUNT(*) FILTER (WHERE way < 0) AS decliners
  FROM m GROUP BY date),
days AS (SELECT date, CAST(COALESCE(SUM(volume), 0) AS BIGINT) AS volume FROM bars GROUP BY date),
based AS (
  SELECT *, 1000 * COALESCE(PRODUCT(COALESCE(c, 1)) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1)
           AS base
  FROM days LEFT JOIN moves USING (date))
SELECT date, base * COALESCE(o, 1) AS open, base * COALESCE(h, 1) AS high, base * COALESCE(l, 1) AS low,
       base * COALESCE(c, 1) AS close, volume, COALESCE(members, 0) AS members, COALESCE(advancers, 0) AS advancers,
       COALESCE(decliners, 0) AS decliners
FROM based"""

SCAN_BARS_SQL = "SELECT symbol, date, open, high, low, close, volume FROM bars"

DATE_RANGE_SQL = """
SELECT symbol, date, open, high, low, close, volume FROM bars
WHERE date >= DATE '2015-01-01' AND date <= DATE '2024-06-28'"""

TRADING_DATES_SQL = "SELECT date, COUNT(*) AS n_symbols FROM bars GROUP BY date"

LATEST_CLOSE_SQL = """
SELECT symbol, MAX(date) AS date, ARG_MAX(close, date) AS close FROM bars WHERE close IS NOT NULL GROUP BY symbol"""

TAIL_BARS_SQL = """
SELECT * FROM (
  SELECT symbol, date, open, high, low, close, volume,
         CAST(ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY date DESC) AS INTEGER) AS rank FROM bars)
WHERE rank <= 20"""


def _fill(c: str) -> str:
    return (f"COALESCE(LAST_VALUE({c} IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
            f"FIRST_VALUE({c} IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS {c}")


FILL_GAPS_SQL = "SELECT symbol, date, " + ", ".join(
    _fill(c) for c in ["open", "high", "low", "close", "volume"]) + " FROM bars"

RESAMPLE_DAILY_SQL = """
WITH t AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY trade_id ORDER BY received_at, symbol, ts, price NULLS FIRST,
                                          size NULLS FIRST) AS k FROM ticks)
  WHERE k = 1 AND price IS NOT NULL)
SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       ARG_MIN(price, (ts, trade_id)) AS open, MAX(price) AS high, MIN(price) AS low,
       ARG_MAX(price, (ts, trade_id)) AS close
FROM t GROUP BY symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE)"""


def _candles(bucket: str, name: str) -> str:
    return f"""
SELECT symbol, {bucket} AS {name},
       MIN({{'d': date, 'v': open}}).v AS open, MAX(high) AS high, MIN(low) AS low,
       MAX({{'d': date, 'v': close}}).v AS close
FROM bars GROUP BY symbol, {bucket}"""


RESAMPLE_WEEKLY_SQL = _candles("CAST(date_trunc('week', date) AS DATE)", "week_start")
RESAMPLE_MONTHLY_SQL = _candles("CAST(date_trunc('month', date) AS DATE)", "month_start")
