"""OHLC candles: intraday trades to days, daily bars to weeks and months.

Candles are hash aggregates with ``min_by`` / ``max_by``, which combine
partially on the map side, so a symbol carrying most trades does not
concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_received(ticks: DataFrame, key: str = "trade_id", arrival: str = "received_at") -> DataFrame:
    """One row per trade: the copy received first (re-deliveries dropped)."""
    cols = [c for c in ticks.columns if c != key]
    picked = F.min_by(F.struct(*cols), F.struct(arrival, *[c for c in cols if c != arrival]))
    return ticks.groupBy(key).agg(picked.alias("_t")).select(key, "_t.*")


def candles_from_ticks(ticks: DataFrame, bucket, bucket_name: str, key: str = "symbol",
                       count_trades: bool = False) -> DataFrame:
    """Candles per ``key`` and time bucket from already de-duplicated trades.

    ``open`` is the price at the earliest ``ts`` (ties to the smallest
    ``trade_id``) and ``close`` at the latest (ties to the largest).
    """
    priced = ticks.filter(F.col("price").isNotNull()).withColumn(bucket_name, bucket)
    aggs = [
        F.min_by("price", F.struct("ts", "trade_id")).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", F.struct("ts", "trade_id")).alias("close"),
    ]
    if count_trades:
        aggs.append(F.count(F.lit(1)).alias("n_trades"))
    return priced.groupBy(key, bucket_name).agg(*aggs)


def utc_date(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))


def resample_daily(ticks: DataFrame) -> DataFrame:
    """Daily candles per symbol and UTC calendar day of ``ts``."""
    trades = first_received(ticks)
    return candles_from_ticks(trades, utc_date("ts"), "day")


def _bar_candles(bars: DataFrame, bucket, name: str, key: str, order: str) -> DataFrame:
    return (bars.withColumn(name, bucket)
            .groupBy(key, name)
            .agg(F.min_by("open", order).alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", order).alias("close")))


def resample_weekly(bars: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Monday-based weekly candles; a week may span two months or years."""
    return _bar_candles(bars, F.trunc(order, "week"), "week_start", key, order)


def resample_monthly(bars: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Calendar-month candles."""
    return _bar_candles(bars, F.trunc(order, "month"), "month_start", key, order)
