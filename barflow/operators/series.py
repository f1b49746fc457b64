"""Series utilities: point-in-time cuts, calendars, latest values, tails,
gap filling and non-finite handling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.columns import fill_forward_backward, finite, series_window

BAR_VALUES = ["open", "high", "low", "close", "volume"]


def date_range(df: DataFrame, start: str | dt.date | None = "2015-01-01", end: str | dt.date | None = None,
               start_inclusive: bool = True, end_inclusive: bool = True, order: str = "date") -> DataFrame:
    """Point-in-time cut ``start <= date <= end``; either bound may be open.

    Apply it before any window operator: a cut after the windows would let
    backward filling see rows past ``end``.  The filter reaches the Parquet
    scan as a pushed predicate.
    """
    c = F.col(order)
    if start is not None:
        s = F.lit(start).cast("date")
        df = df.filter(c >= s if start_inclusive else c > s)
    if end is not None:
        e = F.lit(end).cast("date")
        df = df.filter(c <= e if end_inclusive else c < e)
    return df


def trading_dates(df: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Distinct bar dates with the number of symbols trading on each.

    ``(symbol, date)`` is unique in a bar table, so a row count per date is
    the symbol count and aggregates partially before the shuffle.
    """
    return df.groupBy(order).agg(F.count(F.lit(1)).alias("n_symbols"))


def latest_close(df: DataFrame, key: str = "symbol", order: str = "date", price: str = "close") -> DataFrame:
    """Each symbol's latest non-null close and its date."""
    return (df.filter(F.col(price).isNotNull())
            .groupBy(key)
            .agg(F.max(order).alias(order), F.max_by(price, order).alias(price)))


def tail_bars(df: DataFrame, n: int = 20, key: str = "symbol", order: str = "date") -> DataFrame:
    """The last ``n`` rows of every series, ``rank`` 1 being the newest.

    The rank filter is planned as a per-partition group limit ahead of the
    shuffle, so only ``n`` rows per symbol and input partition move.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def fill_gaps(df: DataFrame, columns=BAR_VALUES, key: str = "symbol", order: str = "date") -> DataFrame:
    """Forward fill, then backward fill, then 0, per series and column; types kept."""
    w = series_window(key, order)
    return df.withColumns({c: fill_forward_backward(c, w) for c in columns})


def finite_or(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Non-finite forecast values as null, with the as-of close as fallback.

    ``forecasts`` rows repeating a ``(run_id, step)`` are copies and count
    once.  The fallback is the close of the symbol's bar dated ``as_of``.
    """
    runs = forecasts.dropDuplicates(["run_id", "step"])
    closes = bars.select("symbol", F.col("date").alias("as_of"), F.col("close").alias("_asof_close"))
    out = runs.join(closes, ["symbol", "as_of"], "left")
    return out.select(
        "run_id", "step", "symbol", "date",
        finite("yhat").alias("yhat_finite"),
        F.coalesce(finite("yhat"), F.col("_asof_close")).alias("yhat_or_close"),
    )


def liquidity_profile(bars: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Per symbol and calendar month: bars, suspended days (volume 0), mean
    volume over bars that report one, and bars with no readable close."""
    return (bars.withColumn("month_start", F.trunc(order, "month"))
            .groupBy(key, "month_start")
            .agg(F.count(F.lit(1)).alias("n_bars"), F.count_if(F.col("volume") == 0).alias("suspended"),
                 F.avg("volume").alias("avg_volume"), F.count_if(F.col("close").isNull()).alias("null_closes")))
