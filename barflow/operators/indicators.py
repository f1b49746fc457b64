"""Technical indicators and model features over daily bars.

Every function takes a bars DataFrame (``symbol``, ``date`` and price
columns) and returns it with indicator columns added.  All windows are
``partitionBy(key).orderBy(order)`` with row frames, so a whole indicator
bundle costs one hash exchange on the key and one sort; stacked stages reuse
that partitioning.  Windows count rows (bars), not calendar days.

A rolling value is null until its window holds ``n`` rows that are all
non-null, and every division is null on a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.columns import (
    fill_forward_backward, rolling, rolling_adaptive, running, safe_div, series_window, spread,
    trailing, whole_series,
)
from barflow.functions.ewm import add_ewmas

#: The 33 model inputs, in the order scalers and model weights depend on.
FEATURES = [
    "open", "high", "low", "close", "volume", "returns", "log_returns",
    "ma5", "ma_ratio_5", "ma10", "ma_ratio_10", "ma20", "ma_ratio_20",
    "ma30", "ma_ratio_30", "ma60", "ma_ratio_60", "volatility_5", "volatility_20",
    "momentum_5", "momentum_10", "bb_middle", "bb_upper", "bb_lower", "bb_position",
    "rsi", "macd", "macd_signal", "volume_ma", "volume_ratio",
    "high_52", "low_52", "price_position",
]

#: Moving-average lengths used by the features and by the dashboard.
FEATURE_MA = [5, 10, 20, 30, 60]
DASHBOARD_MA = [7, 30, 60]
ALL_MA = [5, 7, 10, 20, 30, 60]


def simple_returns(df: DataFrame, key="symbol", order="date", price="close", out="returns") -> DataFrame:
    """``close / previous close - 1`` against the previous row of the series."""
    w = series_window(key, order)
    return df.withColumn(out, safe_div(price, F.lag(price).over(w)) - 1)


def log_returns(df: DataFrame, key="symbol", order="date", price="close", out="log_returns") -> DataFrame:
    """Natural log of ``close / previous close``; null unless the ratio is positive."""
    w = series_window(key, order)
    ratio = safe_div(price, F.lag(price).over(w))
    return df.withColumn(out, F.when(ratio > 0, F.log(ratio)))


def moving_average(df: DataFrame, lengths=ALL_MA, key="symbol", order="date", price="close") -> DataFrame:
    """``ma{n}``: mean close over the last ``n`` bars."""
    w = series_window(key, order)
    return df.withColumns({f"ma{n}": rolling(F.avg, price, n, w) for n in lengths})


def ma_ratio(df: DataFrame, lengths=FEATURE_MA, key="symbol", order="date", price="close") -> DataFrame:
    """``ma_ratio_{n} = close / ma{n}``; adds the moving averages it needs."""
    missing = [n for n in lengths if f"ma{n}" not in df.columns]
    if missing:
        df = moving_average(df, missing, key, order, price)
    return df.withColumns({f"ma_ratio_{n}": safe_div(price, f"ma{n}") for n in lengths})


def rolling_volatility(df: DataFrame, lengths=(5, 20), key="symbol", order="date") -> DataFrame:
    """Sample standard deviation of simple returns over ``n`` bars."""
    if "returns" not in df.columns:
        df = simple_returns(df, key, order)
    w = series_window(key, order)
    return df.withColumns({f"volatility_{n}": rolling(F.stddev_samp, "returns", n, w) for n in lengths})


def momentum(df: DataFrame, lengths=(5, 10), key="symbol", order="date", price="close") -> DataFrame:
    """``close / close n rows earlier - 1``."""
    w = series_window(key, order)
    return df.withColumns({f"momentum_{n}": safe_div(price, F.lag(price, n).over(w)) - 1 for n in lengths})


def bollinger_bands(df: DataFrame, n=20, width=2.0, key="symbol", order="date", price="close",
                    names=("bb_middle", "bb_upper", "bb_lower")) -> DataFrame:
    """Mean of the last ``n`` closes plus and minus ``width`` sample deviations."""
    w = series_window(key, order)
    mid, upper, lower = names
    df = df.withColumns({mid: rolling(F.avg, price, n, w), "_bb_sd": rolling(F.stddev_samp, price, n, w)})
    return df.withColumns({
        upper: F.col(mid) + width * F.col("_bb_sd"),
        lower: F.col(mid) - width * F.col("_bb_sd"),
    }).drop("_bb_sd")


def bollinger_position(df: DataFrame, key="symbol", order="date", price="close") -> DataFrame:
    """``(close - lower) / (upper - lower)``, not clamped; null for a flat band."""
    if "bb_upper" not in df.columns:
        df = bollinger_bands(df, key=key, order=order, price=price)
    return df.withColumn("bb_position", safe_div(F.col(price) - F.col("bb_lower"),
                                                 F.col("bb_upper") - F.col("bb_lower")))


def _gain_loss(df: DataFrame, key, order, price) -> DataFrame:
    w = series_window(key, order)
    delta = F.col(price) - F.lag(price).over(w)
    return df.withColumn("_rsi_delta", delta).withColumns({
        "_rsi_gain": F.when(F.col("_rsi_delta") > 0, F.col("_rsi_delta")).when(F.col("_rsi_delta").isNotNull(), 0.0),
        "_rsi_loss": F.when(F.col("_rsi_delta") < 0, -F.col("_rsi_delta")).when(F.col("_rsi_delta").isNotNull(), 0.0),
    })


def _rsi_value(gain_mean, loss_mean):
    return 100 * F.try_divide(gain_mean, gain_mean + loss_mean)


def rsi(df: DataFrame, n=14, key="symbol", order="date", price="close",
        out_zero="rsi_zero", out_null="rsi_null") -> DataFrame:
    """Relative strength index with simple ``n``-bar means of gains and losses.

    Two seedings: ``out_zero`` counts a missing change (the first bar, or a
    null close on either side) as no gain and no loss and needs ``n`` bars;
    ``out_null`` needs ``n`` defined changes, so its first value is one bar
    later.  A flat window (no gains, no losses) is null; either output is
    skipped when its name is None.
    """
    w = series_window(key, order)
    frame = trailing(w, n)
    df = _gain_loss(df, key, order, price)
    cols = {}
    if out_zero:
        g = F.avg(F.coalesce(F.col("_rsi_gain"), F.lit(0.0))).over(frame)
        l_ = F.avg(F.coalesce(F.col("_rsi_loss"), F.lit(0.0))).over(frame)
        cols[out_zero] = F.when(F.count(F.lit(1)).over(frame) == n, _rsi_value(g, l_))
    if out_null:
        g = F.avg("_rsi_gain").over(frame)
        l_ = F.avg("_rsi_loss").over(frame)
        cols[out_null] = F.when(F.count("_rsi_delta").over(frame) == n, _rsi_value(g, l_))
    return df.withColumns(cols).drop("_rsi_delta", "_rsi_gain", "_rsi_loss")


def ewma(df: DataFrame, spans=(12, 26), key="symbol", order="date", price="close") -> DataFrame:
    """``ema{span}``: adjusted exponentially weighted mean of close from the
    series' first bar (see :mod:`barflow.functions.ewm`)."""
    return add_ewmas(df, [(price, s, f"ema{s}") for s in spans], key, order)


def macd(df: DataFrame, fast=12, slow=26, signal=9, key="symbol", order="date", price="close") -> DataFrame:
    """``macd = ema{fast} - ema{slow}`` and ``macd_signal``, its ``signal``-span mean."""
    df = add_ewmas(df, [(price, fast, "_ema_fast"), (price, slow, "_ema_slow")], key, order)
    df = df.withColumn("macd", F.col("_ema_fast") - F.col("_ema_slow")).drop("_ema_fast", "_ema_slow")
    return add_ewmas(df, [("macd", signal, "macd_signal")], key, order)


def volume_ratio(df: DataFrame, n=20, key="symbol", order="date") -> DataFrame:
    """``volume_ma`` over ``n`` bars and ``volume / volume_ma``."""
    w = series_window(key, order)
    df = df.withColumn("volume_ma", rolling(F.avg, "volume", n, w))
    return df.withColumn("volume_ratio", safe_div("volume", "volume_ma"))


def _position(price, low, high):
    return safe_div(F.col(price) - F.col(low), F.col(high) - F.col(low))


def range_52w(df: DataFrame, n=252, key="symbol", order="date", price="close") -> DataFrame:
    """Highest and lowest close over ``n`` bars and the close's place in that range."""
    w = series_window(key, order)
    df = df.withColumns({"high_52": rolling(F.max, price, n, w), "low_52": rolling(F.min, price, n, w)})
    return df.withColumn("price_position", _position(price, "low_52", "high_52"))


def range_whole_series(df: DataFrame, key="symbol", price="close") -> DataFrame:
    """Prediction-mode range: highest and lowest close of the whole series."""
    w = whole_series(key)
    df = df.withColumns({"high_52": F.max(price).over(w), "low_52": F.min(price).over(w)})
    return df.withColumn("price_position", _position(price, "low_52", "high_52"))


def adaptive_windows(df: DataFrame, key="symbol", order="date", price="close", internal: bool = False) -> DataFrame:
    """Prediction-mode windows: each length ``n`` becomes ``min(n, series length)``.

    Adds ma5..ma60, volatility_5/20, bb_middle, rsi (zero seeding) and
    volume_ma; rules are otherwise those of the full-window columns.
    """
    if not internal:
        df = spread(df, key)
    w = series_window(key, order)
    size = F.count(F.lit(1)).over(whole_series(key))
    df = df.withColumns({"_aw_size": size, "_aw_pos": F.row_number().over(w) - 1})
    size, pos = F.col("_aw_size"), F.col("_aw_pos")
    if "returns" not in df.columns:
        df = simple_returns(df, key, order, price)
    df = _gain_loss(df, key, order, price).withColumns({
        "_rsi_g0": F.coalesce(F.col("_rsi_gain"), F.lit(0.0)),
        "_rsi_l0": F.coalesce(F.col("_rsi_loss"), F.lit(0.0)),
    })
    cols = {f"ma{n}": rolling_adaptive(F.avg, price, n, w, size, pos) for n in FEATURE_MA}
    cols.update({f"volatility_{n}": rolling_adaptive(F.stddev_samp, "returns", n, w, size, pos) for n in (5, 20)})
    cols["bb_middle"] = rolling_adaptive(F.avg, price, 20, w, size, pos)
    cols["volume_ma"] = rolling_adaptive(F.avg, "volume", 20, w, size, pos)
    cols["_g"] = rolling_adaptive(F.avg, "_rsi_g0", 14, w, size, pos)
    cols["_l"] = rolling_adaptive(F.avg, "_rsi_l0", 14, w, size, pos)
    df = df.withColumns(cols)
    df = df.withColumn("rsi", _rsi_value(F.col("_g"), F.col("_l")))
    return df.drop("_aw_size", "_aw_pos", "_rsi_delta", "_rsi_gain", "_rsi_loss", "_rsi_g0", "_rsi_l0", "_g", "_l")


def fill_gaps(df: DataFrame, columns, key="symbol", order="date") -> DataFrame:
    """Per series and column: forward fill, then backward fill, then 0."""
    w = series_window(key, order)
    return df.withColumns({c: fill_forward_backward(c, w) for c in columns})


def indicator_set(df: DataFrame, key="symbol", order="date") -> DataFrame:
    """Dashboard bundle: ma7, ma30, ma60, rsi (null seeding), Bollinger mid,
    upper and lower, macd and macd_signal, then every column gap-filled."""
    df = moving_average(spread(df, key), DASHBOARD_MA, key, order)
    df = rsi(df, key=key, order=order, out_zero=None, out_null="rsi")
    df = bollinger_bands(df, key=key, order=order, names=("mid", "upper", "lower"))
    df = macd(df, key=key, order=order)
    out = ["open", "high", "low", "close", "volume", "ma7", "ma30", "ma60", "rsi",
           "mid", "upper", "lower", "macd", "macd_signal"]
    df = df.select(key, order, *out)
    return fill_gaps(df, out, key, order).withColumn("volume", F.col("volume").cast("bigint"))


def _derived_features(df: DataFrame, key: str, order: str, mode: str) -> DataFrame:
    df = simple_returns(df, key, order)
    df = log_returns(df, key, order)
    if mode == "predict":
        df = adaptive_windows(df, key, order, internal=True)
        df = df.withColumns({f"ma_ratio_{n}": safe_div("close", f"ma{n}") for n in FEATURE_MA})
        w = series_window(key, order)
        size = F.count(F.lit(1)).over(whole_series(key))
        pos = F.row_number().over(w) - 1
        df = df.withColumns({"_sz": size, "_ps": pos})
        sd = rolling_adaptive(F.stddev_samp, "close", 20, w, F.col("_sz"), F.col("_ps"))
        df = df.withColumn("_bb_sd", sd).withColumns({
            "bb_upper": F.col("bb_middle") + 2 * F.col("_bb_sd"),
            "bb_lower": F.col("bb_middle") - 2 * F.col("_bb_sd"),
        }).drop("_bb_sd", "_sz", "_ps")
        df = bollinger_position(df, key, order)
        df = momentum(df, key=key, order=order)
        df = macd(df, key=key, order=order)
        df = df.withColumn("volume_ratio", safe_div("volume", "volume_ma"))
        df = range_whole_series(df, key)
    else:
        df = ma_ratio(df, FEATURE_MA, key, order)
        df = rolling_volatility(df, key=key, order=order)
        df = momentum(df, key=key, order=order)
        df = bollinger_position(df, key, order)
        df = rsi(df, key=key, order=order, out_zero="rsi", out_null=None)
        df = macd(df, key=key, order=order)
        df = volume_ratio(df, key=key, order=order)
        df = range_52w(df, key=key, order=order)
    return df


def feature_set(df: DataFrame, mode: str = "train", key="symbol", order="date", fill: str = "both") -> DataFrame:
    """The 33 model features per bar, as doubles in :data:`FEATURES` order.

    ``mode``:

    * ``train`` - full windows, then every column gap-filled (forward,
      backward, 0);
    * ``predict`` - windows shortened for short series, the 52-week range
      over the whole series, then gap-filled;
    * ``strict`` - full windows, no filling; rows with any missing feature
      are dropped.

    ``fill`` says how the first two fill gaps: ``both`` as above, ``forward``
    from earlier rows only, so that no row depends on later ones, or ``none``.
    """
    if fill not in ("both", "forward", "none"):
        raise ValueError(f"unknown fill {fill!r}")
    if mode not in ("train", "predict", "strict"):
        raise ValueError(f"unknown feature mode {mode!r}")
    base = df.select(key, order, *[F.col(c).cast("double").alias(c) for c in ["open", "high", "low", "close", "volume"]])
    base = spread(base, key)
    out = _derived_features(base, key, order, mode).select(key, order, *FEATURES)
    if mode == "strict":
        return out.na.drop(subset=FEATURES)
    if fill == "none":
        return out
    if fill == "forward":
        w = running(series_window(key, order))
        return out.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in FEATURES})
    return fill_gaps(out, FEATURES, key, order)
