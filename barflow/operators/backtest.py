"""Replay of the strategy rules over each symbol's past: what they would have said on
every day, and what the price did next.

Signals of a day use only rows up to it.  The outcome of a day is fixed at its latest
close: bars without one share the outcome of the bar before, so one pass over the
closes is enough.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.asof import asof_lookup
from barflow.functions.columns import finite, series_window, spread
from barflow.operators import indicators as ind
from barflow.operators.signals import (PROJECTION_HISTORY, RETURN_BAND, RSI_HIGH, RSI_LOW, RSI_WINDOW, action_label)

#: Closes after a signal that decide whether it was right.
AHEAD = 5


def with_outcomes(bars: DataFrame) -> DataFrame:
    """``bars`` with ``outcome``: the mean change in percent from the latest close to
    the next five, null where there is no such close, it is 0, or fewer follow."""
    w = series_window("symbol", "date")
    closes = bars.where("close is not null").select("symbol", "date", "close")
    ahead = [F.lead("close", i).over(w) for i in range(1, AHEAD + 1)]
    mean = reduce(lambda a, b: a + b, [F.try_divide(p - F.col("close"), F.col("close")) for p in ahead]) / AHEAD
    known = closes.select("symbol", "date", F.struct(F.round(100 * mean, 6).alias("r")).alias("own"))
    rows = bars.join(known, ["symbol", "date"], "left")
    return rows.withColumn("outcome", F.last("own", ignorenulls=True).over(w)["r"]).drop("own")


def indicator_signals(bars: DataFrame) -> DataFrame:
    """Actions by RSI zone and by MACD trend at every bar from the first RSI on."""
    rows = ind.macd(ind.rsi(bars, out_null=None))
    rsi = F.round(F.last("rsi_zero", ignorenulls=True).over(series_window("symbol", "date")), 6)
    rows = rows.withColumn("rsi", rsi).where("rsi is not null")
    zone = F.when(F.col("rsi") < RSI_LOW, "buy").when(F.col("rsi") > RSI_HIGH, "sell").otherwise("hold")
    trend = F.when(F.col("macd") > F.col("macd_signal"), "buy").otherwise("sell")
    rules = F.array(F.struct(F.lit("zone").alias("rule"), zone.alias("action")),
                    F.struct(F.lit("trend").alias("rule"), trend.alias("action")))
    return rows.select("symbol", "date", "outcome", F.inline(rules))


def _with_recent_closes(bars: DataFrame) -> DataFrame:
    """``recent``: the closes of the last 20 bars, gaps filled forward, then backward,
    then with 0, from what was known on that day."""
    w = series_window("symbol", "date")
    rows = bars.withColumns({"filled": F.last("close", ignorenulls=True).over(w),
                             "first": F.first("close", ignorenulls=True).over(
                                 w.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    recent = F.collect_list(F.struct("filled")).over(w.rowsBetween(1 - PROJECTION_HISTORY, 0))
    return rows.withColumn("recent", F.transform(recent, lambda x: F.coalesce(x["filled"], F.col("first"), F.lit(0.0))))


def _projected(series: Column) -> Column:
    """RSI at the end of an array of prices; a missing change is no move."""
    tail = F.sequence(F.size(series) - RSI_WINDOW, F.size(series) - 1)
    moves = F.transform(tail, lambda i: F.when(i > 0, F.coalesce(F.get(series, i) - F.get(series, i - 1), F.lit(0.0)))
                        .otherwise(0.0))

    def total(sign: int) -> Column:
        return F.aggregate(moves, F.lit(0.0), lambda a, x: a + F.greatest(sign * x, F.lit(0.0)))

    return F.when(F.size(series) < RSI_WINDOW, 50.0).otherwise(
        F.coalesce(100 * F.try_divide(total(1), total(1) + total(-1)), F.lit(50.0)))


def forecast_signals(bars: DataFrame, forecasts: DataFrame) -> DataFrame:
    """The action that each forecast run would have led to when it was the latest:
    for each date the run written last."""
    runs = forecasts.groupBy("symbol", "as_of", "run_id").agg(
        F.max("written_at").alias("written_at"),
        F.array_sort(F.collect_set(F.struct("step", finite("yhat").alias("yhat")))).alias("steps"))
    runs = runs.groupBy("symbol", "as_of").agg(F.max_by("steps", F.struct("written_at", "run_id")).alias("steps"))
    rows = asof_lookup(runs, _with_recent_closes(bars), ["symbol"], "as_of", "date", ["recent", "outcome"])
    rows = rows.where("recent is not null").withColumn("last", F.element_at("recent", -1))
    last = F.col("last")
    change = F.transform("steps", lambda s: F.try_divide(F.coalesce(s["yhat"], last) - last, last))
    mean = F.aggregate(change, F.lit(0.0), lambda a, x: a + x) / F.size("steps")
    series = F.concat("recent", F.transform("steps", lambda s: s["yhat"]))
    rows = rows.withColumns({"expected": F.round(F.coalesce(100 * mean, F.lit(0.0)), 6), "series": series})
    action = action_label(F.round(_projected(F.col("series")), 6), F.col("expected"))
    return rows.select("symbol", F.col("as_of").alias("date"), "outcome", F.lit("forecast").alias("rule"),
                       action.alias("action"))


def backtest_signals(bars: DataFrame, forecasts: DataFrame) -> DataFrame:
    """symbol, rule, action, signals, hit_rate and mean_return of each action that a
    rule gave: by RSI zone and MACD trend at every bar, by forecast at every run's date.

    A buy was right if prices rose over the next five closes, a sell if they fell, a
    hold if they moved by 3% at most.  Days without a full outcome do not count.
    """
    rows = with_outcomes(spread(bars, "symbol"))
    signals = indicator_signals(rows).unionByName(forecast_signals(rows, forecasts)).where("outcome is not null")
    right = (F.when(F.col("action") == "buy", F.col("outcome") > 0)
             .when(F.col("action") == "sell", F.col("outcome") < 0)
             .otherwise(F.abs("outcome") <= RETURN_BAND))
    return signals.groupBy("symbol", "rule", "action").agg(
        F.count("*").alias("signals"), F.avg(right.cast("double")).alias("hit_rate"),
        F.avg("outcome").alias("mean_return"))
