"""Declared schemas of every stored table.

Tables are always read with these schemas instead of inferring them, so a
malformed file fails loudly and column types never drift between runs.
"""

from pyspark.sql import types as T

BAR_COLUMNS = ["open", "high", "low", "close", "volume"]

BARS = T.StructType([
    T.StructField("symbol", T.StringType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

RAW_BARS = T.StructType([
    T.StructField("ingest_seq", T.LongType(), False),
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("landed_at", T.TimestampType(), False),
])

ACCOUNTS = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("username", T.StringType(), False),
    T.StructField("total_invest", T.DecimalType(18, 2), False),
    T.StructField("opened_at", T.TimestampType(), False),
])

SIGNUPS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("username", T.StringType()),
    T.StructField("requested_at", T.TimestampType(), False),
])

TRADE_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType(), False),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("date", T.DateType()),
    T.StructField("side", T.StringType()),
    T.StructField("order_type", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("stop_loss", T.DoubleType()),
    T.StructField("take_profit", T.DoubleType()),
    T.StructField("close_date", T.DateType()),
    T.StructField("route", T.StringType(), False),
    T.StructField("created_at", T.TimestampType(), False),
])

FORECASTS = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("as_of", T.DateType(), False),
    T.StructField("step", T.IntegerType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("written_at", T.TimestampType(), False),
])

FIT_LOG = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("preset", T.StringType(), False),
    T.StructField("epoch", T.IntegerType(), False),
    T.StructField("train_loss", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("lr", T.DoubleType(), False),
    T.StructField("logged_at", T.TimestampType(), False),
])

TICKS = T.StructType([
    T.StructField("trade_id", T.LongType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("received_at", T.TimestampType(), False),
])

TABLES = {
    "bars": BARS,
    "raw_bars": RAW_BARS,
    "accounts": ACCOUNTS,
    "signups": SIGNUPS,
    "trade_orders": TRADE_ORDERS,
    "forecasts": FORECASTS,
    "fit_log": FIT_LOG,
    "ticks": TICKS,
}
