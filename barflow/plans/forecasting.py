"""Forecast-store, evaluation, training-log and strategy jobs.

Jobs read ``forecasts``, ``bars`` and ``fit_log`` from ``data_dir``.  The
``*_SQL`` constants state each result in SQL over tables of those names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import backtest
from barflow.operators import evaluation as ev
from barflow.operators import forecasts as fc
from barflow.operators import revisions
from barflow.operators import series
from barflow.operators import signals as sig
from barflow.plans.indicators import FEATURES_CTE
from barflow.session import materialize, table_dir
from barflow.sources import feed, store
from barflow.sources.tables import read_table, scan_bars


def _fc(spark, d):
    return read_table(spark, d, "forecasts")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = fc.store_forecasts(_fc(spark, data_dir))
    return ev.pairs_from(fc.forecast_vs_actual(stored, scan_bars(spark, data_dir)))


def store_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecast table, replacing the earlier one: newest finite write
    per symbol and date, with bands."""
    table = fc.store_forecasts(_fc(spark, data_dir)).select(
        "symbol", "date", "run_id", "as_of", "step", "yhat", "yhat_lower", "yhat_upper")
    return spark.read.parquet(store.publish(table, table_dir(spark, "forecasts")))


def backtest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each strategy rule was right in each symbol's past."""
    return backtest.backtest_signals(scan_bars(spark, data_dir), _fc(spark, data_dir))


def stale_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast runs that rest on closes which the vendor has since revised or supplied."""
    fetched = feed.ingest_bars(read_table(spark, data_dir, "raw_bars"))
    revised = revisions.revised_closes(scan_bars(spark, data_dir), fetched)
    return revisions.stale_forecast_runs(_fc(spark, data_dir), revised)


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five latest stored forecasts per symbol, oldest first."""
    return fc.latest_forecasts(fc.store_forecasts(_fc(spark, data_dir)))


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts beside actual closes."""
    return fc.forecast_vs_actual(fc.store_forecasts(_fc(spark, data_dir)), scan_bars(spark, data_dir))


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 60 closes and the latest run's forecasts per symbol."""
    return fc.forecast_timeline(_fc(spark, data_dir), scan_bars(spark, data_dir))


def finite_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast values with non-finite ones nulled and an as-of-close fallback."""
    return series.finite_or(_fc(spark, data_dir), scan_bars(spark, data_dir))


def next_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five weekday forecast dates after each symbol's latest bar."""
    last = scan_bars(spark, data_dir).groupBy("symbol").agg(F.max("date").alias("date"))
    return fc.next_business_days(last).select("symbol", "step", "date")


def synthetic_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in bars for every forecast step."""
    return fc.synthetic_bars(_fc(spark, data_dir), scan_bars(spark, data_dir))


def error_metrics(spark, data_dir):
    """MAE, MSE and RMSE of stored forecasts per symbol."""
    return ev.error_metrics(_pairs(spark, data_dir)).select("symbol", "n", "mae", "mse", "rmse")


def mape(spark, data_dir):
    """Mean absolute percentage error per symbol."""
    return ev.mape(_pairs(spark, data_dir))


def direction_hits(spark, data_dir):
    """Direction agreement of each forecast pair after the first."""
    return ev.direction_hits(_pairs(spark, data_dir))


def direction_accuracy(spark, data_dir):
    """Direction counts and hit rate per symbol."""
    return ev.direction_accuracy(_pairs(spark, data_dir)).select("symbol", "correct", "wrong", "hit_rate")


def sharpe_ratio(spark, data_dir):
    """Sharpe ratio of the forecast series per symbol."""
    return ev.sharpe_ratio(_pairs(spark, data_dir))


def r2_score(spark, data_dir):
    """Coefficient of determination per symbol."""
    return ev.r2_score(_pairs(spark, data_dir))


def residual_stats(spark, data_dir):
    """Residual count, mean and deviation per symbol."""
    return ev.residual_stats(_pairs(spark, data_dir))


def residual_histogram(spark, data_dir):
    """50-bin residual histogram per symbol."""
    return ev.residual_histogram(_pairs(spark, data_dir))


def evaluate_model(spark, data_dir):
    """One evaluation row per symbol."""
    return ev.evaluate_model(_pairs(spark, data_dir))


def approx_error_quantiles(spark, data_dir):
    """Approximate median and 90th percentile of absolute error per symbol."""
    return ev.approx_error_quantiles(_pairs(spark, data_dir))


def training_history(spark, data_dir):
    """Clean per-epoch training history."""
    return ev.training_history(read_table(spark, data_dir, "fit_log"))


def training_summary(spark, data_dir):
    """Best epoch, best loss, epochs run and final loss per training run."""
    return ev.training_summary(ev.training_history(read_table(spark, data_dir, "fit_log")))


def forecast_drift(spark, data_dir):
    """Forecast error per symbol and as-of month over all runs."""
    return ev.forecast_drift(_fc(spark, data_dir), scan_bars(spark, data_dir))


def _rows(spark, data_dir, reuse: tuple[str, ...] = ()):
    """Analysis rows; with ``reuse`` those columns of them are written once to the
    shared folder, for jobs that read them along several paths.  Spark then
    computes no other feature."""
    rows = sig.analysis_rows(scan_bars(spark, data_dir), _fc(spark, data_dir))
    return materialize(rows.select("symbol", "as_of", "date", *reuse), "analysis_rows") if reuse else rows


def rsi_signal(spark, data_dir):
    """RSI zone per symbol at its analysis date."""
    return sig.rsi_signal(_rows(spark, data_dir))


def macd_trend(spark, data_dir):
    """MACD trend per symbol at its analysis date."""
    return sig.macd_trend(_rows(spark, data_dir))


def expected_return(spark, data_dir):
    """Mean percent change to the latest run's forecasts."""
    return sig.expected_return(_rows(spark, data_dir), _fc(spark, data_dir))


def projected_rsi(spark, data_dir):
    """RSI over the last 20 closes followed by the latest forecasts."""
    return sig.projected_rsi(_rows(spark, data_dir, reuse=("close",)), _fc(spark, data_dir))


def trade_action(spark, data_dir):
    """Buy, sell or hold per symbol."""
    rows, f = _rows(spark, data_dir, reuse=("close",)), _fc(spark, data_dir)
    return sig.trade_action(sig.projected_rsi(rows, f), sig.expected_return(rows, f))


def risk_assessment(spark, data_dir):
    """Return volatility and stop level per symbol."""
    return sig.risk_assessment(_rows(spark, data_dir))


def strategy_report(spark, data_dir):
    """The full strategy row per symbol."""
    return sig.strategy_report(
        scan_bars(spark, data_dir), _fc(spark, data_dir),
        _rows(spark, data_dir, reuse=("close", "rsi", "macd", "macd_signal")))


# --- SQL statements of the same results -------------------------------------

STORE_CTE = """
store AS (
  SELECT symbol, date, run_id, as_of, step, yhat, yhat * 0.97 AS yhat_lower, yhat * 1.03 AS yhat_upper FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, date ORDER BY written_at DESC, run_id DESC) AS k
    FROM forecasts WHERE isfinite(yhat)) WHERE k = 1)"""

PAIRS_CTE = STORE_CTE + """,
pairs AS (
  SELECT s.symbol, s.date, b.close AS y, s.yhat FROM store s
  JOIN bars b ON b.symbol = s.symbol AND b.date = s.date WHERE b.close IS NOT NULL)"""

STORE_FORECASTS_SQL = "WITH " + STORE_CTE + "\nSELECT * FROM store"

LATEST_FORECASTS_SQL = "WITH " + STORE_CTE + """,
t AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM store)
SELECT symbol, date, yhat, yhat_lower, yhat_upper,
       CAST(ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY date) AS INTEGER) AS position
FROM t WHERE rk <= 5"""

FORECAST_VS_ACTUAL_SQL = "WITH " + STORE_CTE + """
SELECT s.symbol, s.date, b.close, s.yhat, s.yhat - b.close AS diff,
       100 * (s.yhat - b.close) / NULLIF(b.close, 0) AS pct_error
FROM store s LEFT JOIN bars b ON b.symbol = s.symbol AND b.date = s.date"""

LATEST_RUN_CTE = """
runs AS (
  SELECT symbol, run_id, as_of FROM (
    SELECT symbol, run_id, as_of,
           ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY as_of DESC, written_at DESC, run_id DESC) AS k
    FROM forecasts) WHERE k = 1),
steps AS (
  SELECT r.symbol, r.as_of, f.step, f.date, f.yhat
  FROM runs r JOIN (SELECT DISTINCT run_id, step, date, yhat FROM forecasts) f ON f.run_id = r.run_id)"""

FORECAST_TIMELINE_SQL = "WITH " + LATEST_RUN_CTE + """,
hist AS (
  SELECT b.symbol, b.date, b.close, ROW_NUMBER() OVER (PARTITION BY b.symbol ORDER BY b.date DESC) AS rk
  FROM bars b JOIN runs r ON r.symbol = b.symbol WHERE b.date <= r.as_of)
SELECT symbol, date, 'actual' AS kind, close AS value, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper
FROM hist WHERE rk <= 60
UNION ALL
SELECT symbol, date, 'forecast', CASE WHEN isfinite(yhat) THEN yhat END,
       CASE WHEN isfinite(yhat) THEN yhat END * 0.97, CASE WHEN isfinite(yhat) THEN yhat END * 1.03
FROM steps"""

FINITE_OR_SQL = """
WITH f AS (SELECT DISTINCT run_id, step, symbol, as_of, date, yhat FROM forecasts)
SELECT f.run_id, f.step, f.symbol, f.date, CASE WHEN isfinite(f.yhat) THEN f.yhat END AS yhat_finite,
       COALESCE(CASE WHEN isfinite(f.yhat) THEN f.yhat END, b.close) AS yhat_or_close
FROM f LEFT JOIN bars b ON b.symbol = f.symbol AND b.date = f.as_of"""

NEXT_BUSINESS_DAYS_SQL = """
WITH l AS (SELECT symbol, MAX(date) AS d FROM bars GROUP BY symbol),
b AS (SELECT symbol, CASE WHEN ISODOW(d) = 6 THEN d - 1 WHEN ISODOW(d) = 7 THEN d - 2 ELSE d END AS base FROM l),
s AS (SELECT symbol, base, CAST(h AS INTEGER) AS step FROM b, range(1, 6) t(h))
SELECT symbol, step,
       CAST(base + CAST(step + 2 * FLOOR((ISODOW(base) - 1 + step) / 5) AS INTEGER) AS DATE) AS date
FROM s"""

SYNTHETIC_BAR_SQL = """
WITH f AS (SELECT DISTINCT run_id, step, symbol, as_of, date, yhat FROM forecasts),
heads AS (SELECT DISTINCT run_id, symbol, as_of FROM f),
rb AS (SELECT symbol, date, CAST(volume AS DOUBLE) AS v,
              ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk0 FROM bars),
buf AS (
  SELECT h.run_id, ROW_NUMBER() OVER (PARTITION BY h.run_id ORDER BY b.date DESC) AS rk, b.v
  FROM heads h JOIN rb b ON b.symbol = h.symbol AND b.date <= h.as_of),
agg AS (
  SELECT h.run_id,
    SUM(v) FILTER (WHERE rk <= 252) AS s1, COUNT(v) FILTER (WHERE rk <= 252) AS c1,
    SUM(v) FILTER (WHERE rk <= 251) AS s2, COUNT(v) FILTER (WHERE rk <= 251) AS c2,
    SUM(v) FILTER (WHERE rk <= 250) AS s3, COUNT(v) FILTER (WHERE rk <= 250) AS c3,
    SUM(v) FILTER (WHERE rk <= 249) AS s4, COUNT(v) FILTER (WHERE rk <= 249) AS c4,
    SUM(v) FILTER (WHERE rk <= 248) AS s5, COUNT(v) FILTER (WHERE rk <= 248) AS c5
  FROM heads h LEFT JOIN buf USING (run_id) GROUP BY h.run_id),
v1 AS (SELECT *, CASE WHEN COALESCE(c1, 0) > 0 THEN COALESCE(s1, 0) / c1 END AS v1 FROM agg),
v2 AS (SELECT *, CASE WHEN COALESCE(c2, 0) + (v1 IS NOT NULL)::INT > 0
  THEN (COALESCE(s2, 0) + COALESCE(v1, 0)) / (COALESCE(c2, 0) + (v1 IS NOT NULL)::INT) END AS v2 FROM v1),
v3 AS (SELECT *, CASE WHEN COALESCE(c3, 0) + (v1 IS NOT NULL)::INT + (v2 IS NOT NULL)::INT > 0
  THEN (COALESCE(s3, 0) + COALESCE(v1, 0) + COALESCE(v2, 0))
       / (COALESCE(c3, 0) + (v1 IS NOT NULL)::INT + (v2 IS NOT NULL)::INT) END AS v3 FROM v2),
v4 AS (SELECT *, CASE WHEN COALESCE(c4, 0) + (v1 IS NOT NULL)::INT + (v2 IS NOT NULL)::INT
                        + (v3 IS NOT NULL)::INT > 0
  THEN (COALESCE(s4, 0) + COALESCE(v1, 0) + COALESCE(v2, 0) + COALESCE(v3, 0))
       / (COALESCE(c4, 0) + (v1 IS NOT NULL)::INT + (v2 IS NOT NULL)::INT + (v3 IS NOT NULL)::INT) END AS v4
  FROM v3),
v5 AS (SELECT *, CASE WHEN COALESCE(c5, 0) + (v1 IS NOT NULL)::INT + (v2 IS NOT NULL)::INT
                        + (v3 IS NOT NULL)::INT + (v4 IS NOT NULL)::INT > 0
  THEN (COALESCE(s5, 0) + COALESCE(v1, 0) + COALESCE(v2, 0) + COALESCE(v3, 0) + COALESCE(v4, 0))
       / (COALESCE(c5, 0) + (v1 IS NOT NULL)::INT + (v2 IS NOT NULL)::INT + (v3 IS NOT NULL)::INT
          + (v4 IS NOT NULL)::INT) END AS v5 FROM v4),
p AS (
  SELECT f.run_id, f.step, f.symbol, f.date,
         COALESCE(CASE WHEN isfinite(f.yhat) THEN f.yhat END, b.close) AS p
  FROM f LEFT JOIN bars b ON b.symbol = f.symbol AND b.date = f.as_of)
SELECT p.run_id, p.step, p.symbol, p.date, p.p AS open, p.p * 1.01 AS high, p.p * 0.99 AS low, p.p AS close,
       [v1, v2, v3, v4, v5][p.step] AS volume
FROM p JOIN v5 USING (run_id)"""

ERROR_METRICS_SQL = "WITH " + PAIRS_CTE + """
SELECT symbol, COUNT(*) AS n, AVG(ABS(y - yhat)) AS mae, AVG((y - yhat) * (y - yhat)) AS mse,
       SQRT(AVG((y - yhat) * (y - yhat))) AS rmse
FROM pairs GROUP BY symbol"""

MAPE_SQL = "WITH " + PAIRS_CTE + """
SELECT symbol, CASE WHEN COUNT(*) FILTER (WHERE y = 0) = 0 THEN 100 * AVG(ABS((y - yhat) / y)) END AS mape
FROM pairs GROUP BY symbol"""

DIRECTION_HITS_SQL = "WITH " + PAIRS_CTE + """,
d AS (SELECT symbol, date, y - LAG(y) OVER w > 0 AS ua, yhat - LAG(yhat) OVER w > 0 AS uf,
             ROW_NUMBER() OVER w AS rn FROM pairs WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, ua = uf AS hit FROM d WHERE rn > 1"""

DIRECTION_ACCURACY_SQL = "WITH " + PAIRS_CTE + """,
d AS (SELECT symbol, date, y - LAG(y) OVER w > 0 AS ua, yhat - LAG(yhat) OVER w > 0 AS uf,
             ROW_NUMBER() OVER w AS rn FROM pairs WINDOW w AS (PARTITION BY symbol ORDER BY date)),
c AS (SELECT symbol, COUNT(*) FILTER (WHERE rn > 1 AND ua = uf) AS correct,
             COUNT(*) FILTER (WHERE rn > 1 AND ua <> uf) AS wrong FROM d GROUP BY symbol)
SELECT symbol, correct, wrong, CAST(correct AS DOUBLE) / NULLIF(correct + wrong, 0) AS hit_rate FROM c"""

SHARPE_RATIO_SQL = "WITH " + PAIRS_CTE + """,
r AS (SELECT symbol, yhat / NULLIF(LAG(yhat) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS r FROM pairs)
SELECT symbol, CASE WHEN COUNT(r) = 0 THEN NULL WHEN STDDEV_POP(r) = 0 THEN 0
                    ELSE AVG(r) / STDDEV_POP(r) END AS sharpe
FROM r GROUP BY symbol"""

R2_SCORE_SQL = "WITH " + PAIRS_CTE + """,
m AS (SELECT symbol, y, yhat, AVG(y) OVER (PARTITION BY symbol) AS my FROM pairs)
SELECT symbol, CASE WHEN SUM((y - my) * (y - my)) = 0
                    THEN CASE WHEN SUM((y - yhat) * (y - yhat)) = 0 THEN 1.0 ELSE 0.0 END
                    ELSE 1 - SUM((y - yhat) * (y - yhat)) / SUM((y - my) * (y - my)) END AS r2
FROM m GROUP BY symbol"""

RESIDUAL_STATS_SQL = "WITH " + PAIRS_CTE + """
SELECT symbol, COUNT(*) AS n, AVG(y - yhat) AS mean_residual, STDDEV_POP(y - yhat) AS std_residual
FROM pairs GROUP BY symbol"""

RESIDUAL_HISTOGRAM_SQL = "WITH " + PAIRS_CTE + """,
e AS (SELECT symbol, y - yhat AS e FROM pairs),
g AS (SELECT symbol, CASE WHEN MIN(e) = MAX(e) THEN MIN(e) - 0.5 ELSE MIN(e) END AS lo,
             CASE WHEN MIN(e) = MAX(e) THEN MAX(e) + 0.5 ELSE MAX(e) END AS hi FROM e GROUP BY symbol),
w AS (SELECT symbol, lo, (hi - lo) / 50 AS w FROM g),
bins AS (SELECT symbol, lo, w, CAST(k AS INTEGER) AS bin FROM w, range(1, 51) t(k))
SELECT b.symbol, b.bin, b.lo + (b.bin - 1) * b.w AS bin_low, b.lo + b.bin * b.w AS bin_high,
       COUNT(e.e) AS count
FROM bins b LEFT JOIN e ON e.symbol = b.symbol
  AND e.e >= b.lo + (b.bin - 1) * b.w AND (e.e < b.lo + b.bin * b.w OR b.bin = 50)
GROUP BY b.symbol, b.bin, b.lo, b.w"""

EVALUATE_MODEL_SQL = "WITH " + PAIRS_CTE + """,
d AS (SELECT symbol, y - LAG(y) OVER w > 0 AS ua, yhat - LAG(yhat) OVER w > 0 AS uf,
             yhat / NULLIF(LAG(yhat) OVER w, 0) - 1 AS r, ROW_NUMBER() OVER w AS rn,
             y, yhat FROM pairs WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, AVG(ABS(y - yhat)) AS mae, SQRT(AVG((y - yhat) * (y - yhat))) AS rmse,
  CASE WHEN COUNT(*) FILTER (WHERE y = 0) = 0 THEN 100 * AVG(ABS((y - yhat) / y)) END AS mape,
  CAST(COUNT(*) FILTER (WHERE rn > 1 AND ua = uf) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE rn > 1), 0)
    AS direction_accuracy,
  CASE WHEN COUNT(r) = 0 THEN NULL WHEN STDDEV_POP(r) = 0 THEN 0 ELSE AVG(r) / STDDEV_POP(r) END AS sharpe
FROM d GROUP BY symbol"""

TRAINING_HISTORY_SQL = """
SELECT DISTINCT run_id, epoch, symbol, preset,
  CASE WHEN isfinite(train_loss) THEN train_loss END AS train_loss,
  CASE WHEN isfinite(val_loss) THEN val_loss END AS val_loss, lr
FROM fit_log"""

TRAINING_SUMMARY_SQL = """
WITH h AS (""" + TRAINING_HISTORY_SQL + """),
m AS (SELECT run_id, MIN(val_loss) AS mv FROM h GROUP BY run_id)
SELECT h.run_id, MAX(symbol) AS symbol, MAX(preset) AS preset,
  MIN(epoch) FILTER (WHERE val_loss = m.mv) AS best_epoch, ANY_VALUE(m.mv) AS best_val_loss,
  COUNT(DISTINCT epoch) AS epochs_run, ARG_MAX(train_loss, epoch) AS final_train_loss
FROM h JOIN m USING (run_id) GROUP BY h.run_id"""

ANALYSIS_CTE = LATEST_RUN_CTE + """,
src AS (SELECT b.* FROM bars b JOIN runs r ON r.symbol = b.symbol WHERE b.date <= r.as_of),""" + FEATURES_CTE + """,
lastbar AS (
  SELECT f.*, r.as_of FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY date DESC) AS lk FROM features) f
  JOIN runs r USING (symbol) WHERE lk = 1),
er AS (
  SELECT l.symbol, l.as_of,
    CASE WHEN ANY_VALUE(l.close) = 0 THEN 0
         ELSE 100 * AVG((COALESCE(CASE WHEN isfinite(s.yhat) THEN s.yhat END, l.close) - l.close) / l.close) END
      AS expected_return
  FROM lastbar l LEFT JOIN steps s USING (symbol) GROUP BY l.symbol, l.as_of),
ser AS (
  SELECT symbol, -lk AS pos, close AS v FROM (
    SELECT symbol, close, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY date DESC) AS lk FROM features)
  WHERE lk <= 20
  UNION ALL
  SELECT symbol, step, CASE WHEN isfinite(yhat) THEN yhat END FROM steps WHERE symbol IN (SELECT symbol FROM features)),
dl AS (SELECT *, v - LAG(v) OVER (PARTITION BY symbol ORDER BY pos) AS d FROM ser),
gl AS (
  SELECT symbol, pos,
    AVG(CASE WHEN d > 0 THEN d ELSE 0 END) OVER w AS gm, AVG(CASE WHEN d < 0 THEN -d ELSE 0 END) OVER w AS lm,
    COUNT(*) OVER (PARTITION BY symbol) AS len, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY pos DESC) AS k
  FROM dl WINDOW w AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
pr AS (
  SELECT g.symbol, r.as_of, CASE WHEN len < 14 OR gm + lm = 0 THEN 50 ELSE 100 * gm / (gm + lm) END AS projected_rsi
  FROM gl g JOIN runs r USING (symbol) WHERE k = 1),
rk AS (
  SELECT symbol, close / NULLIF(LAG(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS r, date, close
  FROM features),
risk AS (
  SELECT k.symbol, r.as_of, CASE WHEN COUNT(k.r) < 2 THEN 0 ELSE 100 * STDDEV_SAMP(k.r) END AS volatility,
         0.95 * ARG_MAX(k.close, k.date) AS stop_level
  FROM rk k JOIN runs r USING (symbol) GROUP BY k.symbol, r.as_of)"""

RSI_SIGNAL_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, as_of, rsi,
  CASE WHEN rsi < 30 THEN 'oversold' WHEN rsi > 70 THEN 'overbought' ELSE 'neutral' END AS zone FROM lastbar"""

MACD_TREND_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, as_of, macd, macd_signal, CASE WHEN macd > macd_signal THEN 'up' ELSE 'down' END AS trend
FROM lastbar"""

EXPECTED_RETURN_SQL = "WITH " + ANALYSIS_CTE + "\nSELECT * FROM er"

PROJECTED_RSI_SQL = "WITH " + ANALYSIS_CTE + "\nSELECT * FROM pr"

TRADE_ACTION_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, as_of,
  CASE WHEN projected_rsi < 30 AND expected_return > 3 THEN 'buy'
       WHEN projected_rsi > 70 OR expected_return < -3 THEN 'sell' ELSE 'hold' END AS action
FROM pr JOIN er USING (symbol, as_of)"""

RISK_ASSESSMENT_SQL = "WITH " + ANALYSIS_CTE + "\nSELECT * FROM risk"

STRATEGY_REPORT_SQL = "WITH " + ANALYSIS_CTE + """,
ok AS (
  SELECT l.symbol, l.as_of,
    CASE WHEN l.rsi < 30 THEN 'oversold' WHEN l.rsi > 70 THEN 'overbought' ELSE 'neutral' END AS zone,
    CASE WHEN l.macd > l.macd_signal THEN 'up' ELSE 'down' END AS trend,
    er.expected_return, pr.projected_rsi,
    CASE WHEN pr.projected_rsi < 30 AND er.expected_return > 3 THEN 'buy'
         WHEN pr.projected_rsi > 70 OR er.expected_return < -3 THEN 'sell' ELSE 'hold' END AS action,
    risk.volatility, risk.stop_level
  FROM lastbar l JOIN er USING (symbol, as_of) JOIN pr USING (symbol, as_of) JOIN risk USING (symbol, as_of))
SELECT s.symbol, CASE WHEN ok.as_of IS NOT NULL THEN 'ok' ELSE 'insufficient_data' END AS status, ok.as_of,
       ok.zone, ok.trend, CASE WHEN ok.as_of IS NOT NULL THEN ok.expected_return ELSE 0 END AS expected_return,
       ok.projected_rsi, ok.action, ok.volatility, ok.stop_level
FROM (SELECT DISTINCT symbol FROM bars) s LEFT JOIN ok USING (symbol)"""

FORECAST_DRIFT_SQL = """
WITH f AS (SELECT DISTINCT run_id, step, symbol, as_of, date, yhat FROM forecasts WHERE isfinite(yhat)),
p AS (SELECT f.symbol, CAST(date_trunc('month', f.as_of) AS DATE) AS month, b.close AS y, f.yhat
      FROM f JOIN bars b ON b.symbol = f.symbol AND b.date = f.date WHERE b.close IS NOT NULL)
SELECT symbol, month, COUNT(*) AS n, AVG(ABS(y - yhat)) AS mae, SQRT(AVG((y - yhat) * (y - yhat))) AS rmse,
       CASE WHEN COUNT(*) FILTER (WHERE y = 0) = 0 THEN 100 * AVG(ABS((y - yhat) / y)) END AS mape
FROM p GROUP BY symbol, month"""
