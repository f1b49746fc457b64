"""Streaming jobs driven over the tables of a folder.

Each job streams its input table with an ``availableNow`` trigger into a
fresh folder under the shared folder and returns the resulting table, which
equals the batch job's result whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.session import new_run_dir
from barflow.sources.tables import read_table, scan_bars
from barflow.streaming import jobs

#: Files per micro-batch when streaming a folder.
FILES_PER_BATCH = 1


def stream_bar_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Feed loading as a stream; the bar table it builds."""
    root = root or new_run_dir(spark, "stream_bar_feed")
    q = jobs.start_bar_feed(jobs.table_stream(spark, data_dir, "raw_bars", FILES_PER_BATCH), root,
                            f"{root}/_checkpoint")
    q.awaitTermination()
    return jobs.bar_feed_table(spark, root)


def stream_tick_candles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One-minute candles from the trade stream."""
    root = root or new_run_dir(spark, "stream_tick_candles")
    q = jobs.start_tick_candles(jobs.table_stream(spark, data_dir, "ticks", FILES_PER_BATCH), root,
                                f"{root}/_checkpoint")
    q.awaitTermination()
    return jobs.candle_table(spark, root)


def stream_order_intake(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Order validation as a stream: intake and quarantine together."""
    from pyspark.sql import types as T
    root = root or new_run_dir(spark, "stream_order_intake")
    q = jobs.start_order_intake(jobs.table_stream(spark, data_dir, "trade_orders", FILES_PER_BATCH), root,
                                f"{root}/_checkpoint")
    q.awaitTermination()
    schema = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("user_id", T.LongType()),
                           T.StructField("symbol", T.StringType()), T.StructField("side", T.StringType()),
                           T.StructField("order_type", T.StringType()), T.StructField("ok", T.BooleanType()),
                           T.StructField("reason", T.StringType())])
    return jobs.intake_tables(spark, root, schema)


def stream_forecast_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The forecast table kept current from the stream of runs."""
    root = root or new_run_dir(spark, "stream_forecast_upsert")
    q = jobs.start_forecast_upsert(jobs.table_stream(spark, data_dir, "forecasts", FILES_PER_BATCH), root,
                                   f"{root}/_checkpoint")
    q.awaitTermination()
    return jobs.forecast_table(spark, root)


def stream_portfolio_value(spark: SparkSession, data_dir: str, root: str | None = None,
                           orders_dir: str | None = None) -> DataFrame:
    """Per-account valuation kept current as orders arrive."""
    root = root or new_run_dir(spark, "stream_portfolio_value")
    q = jobs.start_portfolio_value(
        jobs.table_stream(spark, orders_dir or data_dir, "trade_orders", FILES_PER_BATCH),
        read_table(spark, data_dir, "accounts"), scan_bars(spark, data_dir), root, f"{root}/_checkpoint")
    q.awaitTermination()
    return jobs.statement_table(spark, root)


#: One-minute candles over the whole trade table: earliest-received copy of
#: each trade, priced trades only.
STREAM_TICK_CANDLES_SQL = """
WITH t AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY trade_id ORDER BY received_at, symbol, ts, price NULLS FIRST,
                                                          size NULLS FIRST) AS k FROM ticks)
  WHERE k = 1 AND price IS NOT NULL)
SELECT symbol, date_trunc('minute', ts) AS minute, ARG_MIN(price, (ts, trade_id)) AS open, MAX(price) AS high,
       MIN(price) AS low, ARG_MAX(price, (ts, trade_id)) AS close, COUNT(*) AS n_trades
FROM t GROUP BY symbol, date_trunc('minute', ts)"""
