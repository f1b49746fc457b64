"""Indicator and feature jobs over the stored bars.

Each job reads the bar table from ``data_dir`` and returns one row per bar
(or per symbol for the snapshot).  The ``*_SQL`` constants state the same
results in plain SQL over a table named ``bars``; the tests run them in DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import indicators as ind
from barflow.functions.columns import spread
from barflow.sources.tables import scan_bars

KEY = ["symbol", "date"]


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_bars(spark, data_dir)


def _spread_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(scan_bars(spark, data_dir), "symbol")


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily simple return of each bar."""
    return ind.simple_returns(_spread_bars(spark, data_dir)).select(*KEY, "returns")


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily log return of each bar."""
    return ind.log_returns(_spread_bars(spark, data_dir)).select(*KEY, "log_returns")


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages of close over 5, 7, 10, 20, 30 and 60 bars."""
    return ind.moving_average(_spread_bars(spark, data_dir)).select(*KEY, *[f"ma{n}" for n in ind.ALL_MA])


def ma_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close over its 5 to 60-bar moving averages."""
    return ind.ma_ratio(_spread_bars(spark, data_dir)).select(*KEY, *[f"ma_ratio_{n}" for n in ind.FEATURE_MA])


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation of returns over 5 and 20 bars."""
    return ind.rolling_volatility(_spread_bars(spark, data_dir)).select(*KEY, "volatility_5", "volatility_20")


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price change over 5 and 10 bars."""
    return ind.momentum(_spread_bars(spark, data_dir)).select(*KEY, "momentum_5", "momentum_10")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar Bollinger bands."""
    return ind.bollinger_bands(_spread_bars(spark, data_dir)).select(*KEY, "bb_middle", "bb_upper", "bb_lower")


def bollinger_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close position inside the 20-bar band."""
    return ind.bollinger_position(_spread_bars(spark, data_dir)).select(*KEY, "bb_position")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar RSI in both seedings."""
    return ind.rsi(_spread_bars(spark, data_dir)).select(*KEY, "rsi_zero", "rsi_null")


def ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted exponentially weighted means of close, spans 12 and 26."""
    return ind.ewma(_spread_bars(spark, data_dir)).select(*KEY, "ema12", "ema26")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line and its 9-span signal."""
    return ind.macd(_spread_bars(spark, data_dir)).select(*KEY, "macd", "macd_signal")


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar mean volume and volume relative to it."""
    return ind.volume_ratio(_spread_bars(spark, data_dir)).select(*KEY, "volume_ma", "volume_ratio")


def range_52w(spark: SparkSession, data_dir: str) -> DataFrame:
    """252-bar close range and position."""
    return ind.range_52w(_spread_bars(spark, data_dir)).select(*KEY, "high_52", "low_52", "price_position")


def range_whole_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-series close range and position."""
    return ind.range_whole_series(_spread_bars(spark, data_dir)).select(*KEY, "high_52", "low_52", "price_position")


def adaptive_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction-mode windows, shortened for short series."""
    cols = ["ma5", "ma10", "ma20", "ma30", "ma60", "volatility_5", "volatility_20", "bb_middle", "rsi", "volume_ma"]
    return ind.adaptive_windows(_bars(spark, data_dir)).select(*KEY, *cols)


def indicator_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard indicators per bar, gap-filled."""
    return ind.indicator_set(_bars(spark, data_dir))


def feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 33 training-mode model features per bar."""
    return ind.feature_set(_bars(spark, data_dir), "train")


def drop_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose 33 strict-mode features are all defined."""
    return ind.feature_set(_bars(spark, data_dir), "strict").select(*KEY)


def rsi_zone(rsi_col) -> F.Column:
    """``oversold`` below 30, ``overbought`` above 70, else ``neutral``."""
    return (F.when(rsi_col < 30, "oversold").when(rsi_col > 70, "overbought").otherwise("neutral"))


def macd_trend_label(macd_col, signal_col) -> F.Column:
    """``up`` when the MACD line is above its signal line, else ``down``."""
    return F.when(macd_col > signal_col, "up").otherwise("down")


def snapshot(bars: DataFrame) -> DataFrame:
    """Latest close, RSI zone and MACD trend of every symbol from its full
    history's filled features."""
    feats = ind.feature_set(bars, "train").select("symbol", "date", "close", "rsi", "macd", "macd_signal")
    last = (feats.groupBy("symbol")
            .agg(F.max_by(F.struct("date", "close", "rsi", "macd", "macd_signal"), "date").alias("b"))
            .select("symbol", "b.*"))
    return last.select("symbol", "date", "close", "rsi", rsi_zone(F.col("rsi")).alias("zone"),
                       "macd", "macd_signal", macd_trend_label(F.col("macd"), F.col("macd_signal")).alias("trend"))


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every symbol: latest close, RSI zone and MACD trend."""
    return snapshot(_bars(spark, data_dir))


# --- SQL statements of the same results -------------------------------------

_R = {span: f"(1 - CAST(2 AS DOUBLE) / {span + 1})" for span in (9, 12, 26)}


def _roll(agg: str, x: str, n: int, cond: str | None = None) -> str:
    frame = f"(PARTITION BY symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    cond = cond or f"COUNT({x}) OVER {frame} = {n}"
    return f"CASE WHEN {cond} THEN {agg}({x}) OVER {frame} END"


#: Unfilled training features over a relation ``src(symbol, date, open, high,
#: low, close, volume)``: every column of the feature list, null where
#: undefined.
RAW_FEATURES_CTE = f"""
f_src AS (
  SELECT symbol, date, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high,
         CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close, CAST(volume AS DOUBLE) AS volume,
         ROW_NUMBER() OVER w AS rn,
         close / NULLIF(LAG(close) OVER w, 0) AS ratio1,
         close / NULLIF(LAG(close, 5) OVER w, 0) - 1 AS momentum_5,
         close / NULLIF(LAG(close, 10) OVER w, 0) - 1 AS momentum_10,
         CASE WHEN close - LAG(close) OVER w > 0 THEN close - LAG(close) OVER w
              WHEN close - LAG(close) OVER w IS NOT NULL THEN 0 END AS gain,
         CASE WHEN close - LAG(close) OVER w < 0 THEN LAG(close) OVER w - close
              WHEN close - LAG(close) OVER w IS NOT NULL THEN 0 END AS loss
  FROM src WINDOW w AS (PARTITION BY symbol ORDER BY date)),
f_ret AS (
  SELECT *, ratio1 - 1 AS returns, CASE WHEN ratio1 > 0 THEN LN(ratio1) END AS log_returns FROM f_src),
f_roll AS (
  SELECT *,
    {_roll('AVG', 'close', 5)} AS ma5, {_roll('AVG', 'close', 10)} AS ma10, {_roll('AVG', 'close', 20)} AS ma20,
    {_roll('AVG', 'close', 30)} AS ma30, {_roll('AVG', 'close', 60)} AS ma60,
    {_roll('STDDEV_SAMP', 'returns', 5)} AS volatility_5, {_roll('STDDEV_SAMP', 'returns', 20)} AS volatility_20,
    {_roll('STDDEV_SAMP', 'close', 20)} AS sd20,
    CASE WHEN COUNT(*) OVER w14 = 14 THEN
      100 * (AVG(COALESCE(gain, 0)) OVER w14)
        / NULLIF(AVG(COALESCE(gain, 0)) OVER w14 + AVG(COALESCE(loss, 0)) OVER w14, 0) END AS rsi,
    CASE WHEN COUNT(gain) OVER w14 = 14 THEN
      100 * (AVG(gain) OVER w14) / NULLIF(AVG(gain) OVER w14 + AVG(loss) OVER w14, 0) END AS rsi_null,
    {_roll('AVG', 'close', 7)} AS ma7,
    {_roll('AVG', 'volume', 20)} AS volume_ma,
    {_roll('MAX', 'close', 252)} AS high_52, {_roll('MIN', 'close', 252)} AS low_52
  FROM f_ret WINDOW w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
f_ema AS (
  SELECT t.symbol, t.date,
    SUM(POWER({_R[12]}, t.rn - j.rn) * j.close)
      / SUM(CASE WHEN j.close IS NOT NULL THEN POWER({_R[12]}, t.rn - j.rn) END)
    - SUM(POWER({_R[26]}, t.rn - j.rn) * j.close)
      / SUM(CASE WHEN j.close IS NOT NULL THEN POWER({_R[26]}, t.rn - j.rn) END) AS macd
  FROM f_src t JOIN f_src j ON j.symbol = t.symbol AND j.rn <= t.rn
  GROUP BY t.symbol, t.date),
f_macd AS (SELECT f_src.symbol, f_src.date, f_src.rn, f_ema.macd FROM f_src JOIN f_ema USING (symbol, date)),
f_sig AS (
  SELECT t.symbol, t.date, ANY_VALUE(t.macd) AS macd,
    SUM(POWER({_R[9]}, t.rn - j.rn) * j.macd)
      / SUM(CASE WHEN j.macd IS NOT NULL THEN POWER({_R[9]}, t.rn - j.rn) END) AS macd_signal
  FROM f_macd t JOIN f_macd j ON j.symbol = t.symbol AND j.rn <= t.rn
  GROUP BY t.symbol, t.date),
raw_features AS (
  SELECT r.symbol, r.date, open, high, low, close, volume, returns, log_returns,
    ma5, close / NULLIF(ma5, 0) AS ma_ratio_5, ma10, close / NULLIF(ma10, 0) AS ma_ratio_10,
    ma20, close / NULLIF(ma20, 0) AS ma_ratio_20, ma30, close / NULLIF(ma30, 0) AS ma_ratio_30,
    ma60, close / NULLIF(ma60, 0) AS ma_ratio_60, volatility_5, volatility_20, momentum_5, momentum_10,
    ma20 AS bb_middle, ma20 + 2 * sd20 AS bb_upper, ma20 - 2 * sd20 AS bb_lower,
    (close - (ma20 - 2 * sd20)) / NULLIF((ma20 + 2 * sd20) - (ma20 - 2 * sd20), 0) AS bb_position,
    rsi, s.macd, s.macd_signal, volume_ma, volume / NULLIF(volume_ma, 0) AS volume_ratio,
    high_52, low_52, (close - low_52) / NULLIF(high_52 - low_52, 0) AS price_position
  FROM f_roll r JOIN f_sig s USING (symbol, date))"""


def _fill(c: str) -> str:
    return (f"COALESCE(LAST_VALUE({c} IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
            f"FIRST_VALUE({c} IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0)")


#: Filled training features (``features``) over ``src``.
FEATURES_CTE = RAW_FEATURES_CTE + ",\nfeatures AS (SELECT symbol, date, " + ", ".join(
    f"{_fill(c)} AS {c}" for c in ind.FEATURES) + " FROM raw_features)"

SIMPLE_RETURNS_SQL = """
SELECT symbol, date, close / NULLIF(LAG(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS returns
FROM bars"""

LOG_RETURNS_SQL = """
SELECT symbol, date, CASE WHEN r > 0 THEN LN(r) END AS log_returns FROM (
  SELECT symbol, date, close / NULLIF(LAG(close) OVER (PARTITION BY symbol ORDER BY date), 0) AS r FROM bars)"""

MOVING_AVERAGE_SQL = "SELECT symbol, date, " + ", ".join(
    f"{_roll('AVG', 'close', n)} AS ma{n}" for n in ind.ALL_MA) + " FROM bars"

MA_RATIO_SQL = "SELECT symbol, date, " + ", ".join(
    f"close / NULLIF({_roll('AVG', 'close', n)}, 0) AS ma_ratio_{n}" for n in ind.FEATURE_MA) + " FROM bars"

ROLLING_VOLATILITY_SQL = f"""
SELECT symbol, date, {_roll('STDDEV_SAMP', 'returns', 5)} AS volatility_5,
       {_roll('STDDEV_SAMP', 'returns', 20)} AS volatility_20
FROM (SELECT symbol, date, close / NULLIF(LAG(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS returns
      FROM bars)"""

MOMENTUM_SQL = """
SELECT symbol, date,
  close / NULLIF(LAG(close, 5) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS momentum_5,
  close / NULLIF(LAG(close, 10) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS momentum_10
FROM bars"""

BOLLINGER_BANDS_SQL = f"""
SELECT symbol, date, m AS bb_middle, m + 2 * s AS bb_upper, m - 2 * s AS bb_lower FROM (
  SELECT symbol, date, {_roll('AVG', 'close', 20)} AS m, {_roll('STDDEV_SAMP', 'close', 20)} AS s FROM bars)"""

BOLLINGER_POSITION_SQL = f"""
SELECT symbol, date, (close - (m - 2 * s)) / NULLIF((m + 2 * s) - (m - 2 * s), 0) AS bb_position FROM (
  SELECT symbol, date, close, {_roll('AVG', 'close', 20)} AS m, {_roll('STDDEV_SAMP', 'close', 20)} AS s
  FROM bars)"""

RSI_SQL = """
WITH d AS (
  SELECT symbol, date, close - LAG(close) OVER (PARTITION BY symbol ORDER BY date) AS delta FROM bars),
g AS (SELECT *, CASE WHEN delta > 0 THEN delta WHEN delta IS NOT NULL THEN 0 END AS gain,
                CASE WHEN delta < 0 THEN -delta WHEN delta IS NOT NULL THEN 0 END AS loss FROM d)
SELECT symbol, date,
  CASE WHEN COUNT(*) OVER w = 14 THEN 100 * (AVG(COALESCE(gain, 0)) OVER w)
       / NULLIF(AVG(COALESCE(gain, 0)) OVER w + AVG(COALESCE(loss, 0)) OVER w, 0) END AS rsi_zero,
  CASE WHEN COUNT(delta) OVER w = 14 THEN 100 * (AVG(gain) OVER w)
       / NULLIF(AVG(gain) OVER w + AVG(loss) OVER w, 0) END AS rsi_null
FROM g WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)"""

EWMA_SQL = f"""
WITH b AS (SELECT symbol, date, close, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM bars)
SELECT t.symbol, t.date,
  SUM(POWER({_R[12]}, t.rn - j.rn) * j.close)
    / SUM(CASE WHEN j.close IS NOT NULL THEN POWER({_R[12]}, t.rn - j.rn) END) AS ema12,
  SUM(POWER({_R[26]}, t.rn - j.rn) * j.close)
    / SUM(CASE WHEN j.close IS NOT NULL THEN POWER({_R[26]}, t.rn - j.rn) END) AS ema26
FROM b t JOIN b j ON j.symbol = t.symbol AND j.rn <= t.rn
GROUP BY t.symbol, t.date"""

MACD_SQL = "WITH src AS (SELECT * FROM bars)," + RAW_FEATURES_CTE + "\nSELECT symbol, date, macd, macd_signal FROM f_sig"

VOLUME_RATIO_SQL = f"""
SELECT symbol, date, volume_ma, volume / NULLIF(volume_ma, 0) AS volume_ratio FROM (
  SELECT symbol, date, volume, {_roll('AVG', 'volume', 20)} AS volume_ma FROM bars)"""

RANGE_52W_SQL = f"""
SELECT symbol, date, h AS high_52, l AS low_52, (close - l) / NULLIF(h - l, 0) AS price_position FROM (
  SELECT symbol, date, close, {_roll('MAX', 'close', 252)} AS h, {_roll('MIN', 'close', 252)} AS l FROM bars)"""

RANGE_WHOLE_SERIES_SQL = """
SELECT symbol, date, h AS high_52, l AS low_52, (close - l) / NULLIF(h - l, 0) AS price_position FROM (
  SELECT symbol, date, close, MAX(close) OVER (PARTITION BY symbol) AS h, MIN(close) OVER (PARTITION BY symbol) AS l
  FROM bars)"""


def _adaptive(agg: str, x: str, n: int, rsi: bool = False) -> str:
    frame = f"(PARTITION BY symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    whole = "(PARTITION BY symbol)"
    return (f"CASE WHEN sz >= {n} THEN CASE WHEN COUNT({x}) OVER {frame} = {n} THEN {agg}({x}) OVER {frame} END "
            f"WHEN rn = sz AND COUNT({x}) OVER {whole} = sz THEN {agg}({x}) OVER {whole} END")


ADAPTIVE_WINDOWS_SQL = f"""
WITH b AS (
  SELECT symbol, date, close, CAST(volume AS DOUBLE) AS volume,
         COUNT(*) OVER (PARTITION BY symbol) AS sz,
         ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY date) AS rn,
         close / NULLIF(LAG(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS returns,
         close - LAG(close) OVER (PARTITION BY symbol ORDER BY date) AS delta
  FROM bars),
g AS (SELECT *, CASE WHEN delta > 0 THEN delta ELSE 0 END AS g0, CASE WHEN delta < 0 THEN -delta ELSE 0 END AS l0 FROM b),
a AS (
  SELECT symbol, date,
    {_adaptive('AVG', 'close', 5)} AS ma5, {_adaptive('AVG', 'close', 10)} AS ma10,
    {_adaptive('AVG', 'close', 20)} AS ma20, {_adaptive('AVG', 'close', 30)} AS ma30,
    {_adaptive('AVG', 'close', 60)} AS ma60,
    {_adaptive('STDDEV_SAMP', 'returns', 5)} AS volatility_5,
    {_adaptive('STDDEV_SAMP', 'returns', 20)} AS volatility_20,
    {_adaptive('AVG', 'close', 20)} AS bb_middle,
    {_adaptive('AVG', 'g0', 14)} AS gm, {_adaptive('AVG', 'l0', 14)} AS lm,
    {_adaptive('AVG', 'volume', 20)} AS volume_ma
  FROM g)
SELECT symbol, date, ma5, ma10, ma20, ma30, ma60, volatility_5, volatility_20, bb_middle,
       100 * gm / NULLIF(gm + lm, 0) AS rsi, volume_ma FROM a"""

_DASH = ["open", "high", "low", "close", "volume", "ma7", "ma30", "ma60", "rsi", "mid", "upper", "lower",
         "macd", "macd_signal"]

INDICATOR_SET_SQL = ("WITH src AS (SELECT * FROM bars)," + RAW_FEATURES_CTE + """,
d AS (
  SELECT r.symbol, r.date, b.open, b.high, b.low, b.close, b.volume, r.ma7, r.ma30, r.ma60,
         r.rsi_null AS rsi, r.ma20 AS mid, r.ma20 + 2 * r.sd20 AS upper, r.ma20 - 2 * r.sd20 AS lower,
         s.macd, s.macd_signal
  FROM f_roll r JOIN f_sig s USING (symbol, date) JOIN bars b USING (symbol, date))
SELECT symbol, date, """ + ", ".join(f"{_fill(c)} AS {c}" for c in _DASH) + " FROM d")

FEATURE_SET_SQL = "WITH src AS (SELECT * FROM bars)," + FEATURES_CTE + "\nSELECT * FROM features"

DROP_WARMUP_SQL = ("WITH src AS (SELECT * FROM bars)," + RAW_FEATURES_CTE +
                   "\nSELECT symbol, date FROM raw_features WHERE " +
                   " AND ".join(f"{c} IS NOT NULL" for c in ind.FEATURES))

MARKET_SNAPSHOT_SQL = ("WITH src AS (SELECT * FROM bars)," + FEATURES_CTE + """,
last AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY date DESC) AS k FROM features)
SELECT symbol, date, close, rsi,
  CASE WHEN rsi < 30 THEN 'oversold' WHEN rsi > 70 THEN 'overbought' ELSE 'neutral' END AS zone,
  macd, macd_signal, CASE WHEN macd > macd_signal THEN 'up' ELSE 'down' END AS trend
FROM last WHERE k = 1""")
