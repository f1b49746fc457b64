"""Rule-based strategy signals per symbol at its analysis date.

The analysis date is the ``as_of`` of the symbol's latest forecast run.  Bars
are cut at that date first, then features are computed and gap-filled, so
nothing after the analysis date leaks into the signals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.columns import finite, series_window
from barflow.operators import indicators as ind
from barflow.operators.forecasts import latest_run_steps, latest_runs

RSI_LOW, RSI_HIGH = 30.0, 70.0
RETURN_BAND = 3.0
STOP_FRACTION = 0.95
PROJECTION_HISTORY = 20
RSI_WINDOW = 14


def rsi_zone(rsi_col) -> F.Column:
    """``oversold`` below 30, ``overbought`` above 70, else ``neutral``."""
    return F.when(rsi_col < RSI_LOW, "oversold").when(rsi_col > RSI_HIGH, "overbought").otherwise("neutral")


def trend_label(macd_col, signal_col) -> F.Column:
    """``up`` when the MACD line is above its signal line (a level, not a cross)."""
    return F.when(macd_col > signal_col, "up").otherwise("down")


def action_label(projected_rsi, expected_return) -> F.Column:
    """``buy``, ``sell`` or ``hold``, checked in that order."""
    return (F.when((projected_rsi < RSI_LOW) & (expected_return > RETURN_BAND), "buy")
            .when((projected_rsi > RSI_HIGH) | (expected_return < -RETURN_BAND), "sell")
            .otherwise("hold"))


def analysis_rows(bars: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Filled training features of each symbol's bars up to its analysis date,
    with ``as_of`` attached."""
    runs = latest_runs(forecasts).select("symbol", "as_of")
    cut = bars.join(runs, "symbol").filter(F.col("date") <= F.col("as_of"))
    feats = ind.feature_set(cut.drop("as_of"), "train")
    return feats.join(runs, "symbol")


def last_rows(rows: DataFrame, cols: list[str]) -> DataFrame:
    """The latest row of each symbol, as ``symbol, as_of`` plus ``cols``."""
    pick = F.max_by(F.struct(*cols), "date")
    return rows.groupBy("symbol", "as_of").agg(pick.alias("_l")).select("symbol", "as_of", "_l.*")


def rsi_signal(rows: DataFrame) -> DataFrame:
    last = last_rows(rows, ["rsi"])
    return last.select("symbol", "as_of", "rsi", rsi_zone(F.col("rsi")).alias("zone"))


def macd_trend(rows: DataFrame) -> DataFrame:
    last = last_rows(rows, ["macd", "macd_signal"])
    return last.select("symbol", "as_of", "macd", "macd_signal",
                       trend_label(F.col("macd"), F.col("macd_signal")).alias("trend"))


def expected_return(rows: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Mean percent change from the last close to each step of the latest
    run; a non-finite prediction counts as the close; 0 for a zero close."""
    last = last_rows(rows, ["close"])
    steps = latest_run_steps(forecasts).select("symbol", "step", "yhat")
    j = last.join(steps, "symbol", "left")
    p = F.coalesce(finite("yhat"), F.col("close"))
    change = F.try_divide(p - F.col("close"), F.col("close"))
    agg = j.groupBy("symbol", "as_of").agg(F.avg(change).alias("_m"), F.max("close").alias("_c"))
    return agg.select("symbol", "as_of",
                      F.when(F.col("_c") == 0, 0.0).otherwise(100 * F.col("_m")).alias("expected_return"))


def projected_rsi(rows: DataFrame, forecasts: DataFrame, history: int = PROJECTION_HISTORY,
                  n: int = RSI_WINDOW) -> DataFrame:
    """RSI at the end of the last ``history`` filled closes followed by the
    latest run's predictions (missing changes count as no move); 50 when the
    series is shorter than ``n`` or flat."""
    newest = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    hist = (rows.withColumn("_rk", F.row_number().over(newest)).filter(F.col("_rk") <= history)
            .select("symbol", "as_of", (-F.col("_rk")).alias("_pos"), F.col("close").alias("_v")))
    steps = latest_run_steps(forecasts)
    fc = (steps.join(rows.select("symbol").distinct(), "symbol")
          .select("symbol", "as_of", F.col("step").alias("_pos"), finite("yhat").alias("_v")))
    series = hist.unionByName(fc)
    w = series_window("symbol", "_pos")
    delta = F.col("_v") - F.lag("_v").over(w)
    s = series.withColumn("_d", delta).withColumns({
        "_g": F.when(F.col("_d") > 0, F.col("_d")).otherwise(0.0),
        "_l": F.when(F.col("_d") < 0, -F.col("_d")).otherwise(0.0),
    })
    frame = w.rowsBetween(-(n - 1), 0)
    s = s.withColumns({"_gm": F.avg("_g").over(frame), "_lm": F.avg("_l").over(frame),
                       "_len": F.count(F.lit(1)).over(Window.partitionBy("symbol"))})
    last = s.groupBy("symbol", "as_of").agg(F.max_by(F.struct("_gm", "_lm", "_len"), "_pos").alias("x"))
    gm, lm, ln = F.col("x._gm"), F.col("x._lm"), F.col("x._len")
    value = F.when((ln < n) | ((gm + lm) == 0), 50.0).otherwise(100 * gm / (gm + lm))
    return last.select("symbol", "as_of", value.alias("projected_rsi"))


def trade_action(proj: DataFrame, exp_ret: DataFrame) -> DataFrame:
    j = proj.join(exp_ret, ["symbol", "as_of"])
    return j.select("symbol", "as_of", action_label(F.col("projected_rsi"), F.col("expected_return")).alias("action"))


def risk_assessment(rows: DataFrame) -> DataFrame:
    """Volatility of daily returns in percent (0 with under two returns) and a
    stop 5% below the last filled close."""
    w = series_window("symbol", "date")
    r = F.try_divide(F.col("close"), F.lag("close").over(w)) - 1
    rets = rows.withColumn("_r", r)
    agg = rets.groupBy("symbol", "as_of").agg(
        F.stddev_samp("_r").alias("_sd"), F.count("_r").alias("_n"), F.max_by("close", "date").alias("_last"))
    return agg.select("symbol", "as_of",
                      F.when(F.col("_n") < 2, 0.0).otherwise(100 * F.col("_sd")).alias("volatility"),
                      (STOP_FRACTION * F.col("_last")).alias("stop_level"))


def strategy_report(bars: DataFrame, forecasts: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """One row per symbol in ``bars``: the signals, or ``insufficient_data``.

    ``rows`` may pass in already materialised :func:`analysis_rows`, which
    every signal reads.
    """
    rows = analysis_rows(bars, forecasts) if rows is None else rows
    zone = rsi_signal(rows).select("symbol", "as_of", "zone")
    trend = macd_trend(rows).select("symbol", "as_of", "trend")
    er = expected_return(rows, forecasts)
    pr = projected_rsi(rows, forecasts)
    risk = risk_assessment(rows)
    ok = (zone.join(trend, ["symbol", "as_of"]).join(er, ["symbol", "as_of"]).join(pr, ["symbol", "as_of"])
          .join(risk, ["symbol", "as_of"]))
    ok = ok.withColumn("action", action_label(F.col("projected_rsi"), F.col("expected_return")))
    syms = bars.select("symbol").distinct()
    out = syms.join(ok, "symbol", "left")
    good = F.col("as_of").isNotNull()
    return out.select(
        "symbol", F.when(good, "ok").otherwise("insufficient_data").alias("status"), "as_of", "zone", "trend",
        F.when(good, F.col("expected_return")).otherwise(0.0).alias("expected_return"),
        "projected_rsi", "action", "volatility", "stop_level")
