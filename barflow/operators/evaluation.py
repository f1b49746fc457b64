"""Forecast evaluation per symbol.

Input is a pairs table ``(symbol, date, y, yhat)`` in price units.  Scalar
metrics are one hash aggregate per symbol (partial aggregation before the
shuffle); direction and Sharpe need the previous pair, which is a ``lag``
over the symbol's own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.columns import finite, series_window

HIST_BINS = 50


def pairs_from(actual_vs_forecast: DataFrame) -> DataFrame:
    """Pairs ``(symbol, date, y, yhat)`` from forecast-vs-actual rows that
    have an actual close."""
    return (actual_vs_forecast.filter(F.col("close").isNotNull())
            .select("symbol", "date", F.col("close").alias("y"), "yhat"))


def error_metrics(pairs: DataFrame) -> DataFrame:
    """``n``, MAE, MSE and RMSE per symbol."""
    e = F.col("y") - F.col("yhat")
    return (pairs.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"))
            .withColumn("rmse", F.sqrt("mse")))


def _mape() -> Column:
    ratio = F.abs(F.try_divide(F.col("y") - F.col("yhat"), F.col("y")))
    return F.when(F.count_if(F.col("y") == 0) == 0, 100 * F.avg(ratio))


def mape(pairs: DataFrame) -> DataFrame:
    """Mean absolute percentage error; null when any actual is zero."""
    return pairs.groupBy("symbol").agg(_mape().alias("mape"))


def direction_hits(pairs: DataFrame) -> DataFrame:
    """Per pair after the first: did the forecast move the same way as the
    actual?  Flat counts as down; the forecast move is against the previous
    prediction."""
    w = series_window("symbol", "date")
    up_y = (F.col("y") - F.lag("y").over(w)) > 0
    up_f = (F.col("yhat") - F.lag("yhat").over(w)) > 0
    first = F.row_number().over(w) == 1
    return (pairs.withColumns({"_first": first, "hit": up_y == up_f})
            .filter(~F.col("_first")).select("symbol", "date", "hit"))


def direction_accuracy(pairs: DataFrame) -> DataFrame:
    """Correct and wrong direction counts and the hit rate (null for a single pair)."""
    hits = direction_hits(pairs).groupBy("symbol").agg(
        F.count_if(F.col("hit")).alias("correct"), F.count_if(~F.col("hit")).alias("wrong"))
    syms = pairs.select("symbol").distinct()
    out = syms.join(hits, "symbol", "left").fillna(0, ["correct", "wrong"])
    return out.withColumn("hit_rate", F.try_divide(F.col("correct").cast("double"),
                                                   (F.col("correct") + F.col("wrong")).cast("double")))


def _sharpe(returns: Column) -> Column:
    deviation = F.stddev_pop(returns)
    return F.when(F.count(returns) == 0, None).when(deviation == 0, 0.0).otherwise(F.avg(returns) / deviation)


def sharpe_ratio(pairs: DataFrame) -> DataFrame:
    """Mean over population deviation of the predicted series' step returns;
    0 when the deviation is 0, null without returns."""
    r = F.try_divide(F.col("yhat"), F.lag("yhat").over(series_window("symbol", "date"))) - 1
    return pairs.withColumn("_r", r).groupBy("symbol").agg(_sharpe(F.col("_r")).alias("sharpe"))


def r2_score(pairs: DataFrame) -> DataFrame:
    """Coefficient of determination; for constant actuals 1 if exact, else 0."""
    e = F.col("y") - F.col("yhat")
    agg = pairs.groupBy("symbol").agg(F.sum(e * e).alias("_ss_res"), F.var_pop("y").alias("_var"),
                                      F.count(F.lit(1)).alias("_n"))
    ss_tot = F.col("_var") * F.col("_n")
    return agg.select("symbol", F.when(ss_tot == 0, F.when(F.col("_ss_res") == 0, 1.0).otherwise(0.0))
                      .otherwise(1 - F.col("_ss_res") / ss_tot).alias("r2"))


def residual_stats(pairs: DataFrame) -> DataFrame:
    """Count, mean and population deviation of residuals ``y - yhat``."""
    e = F.col("y") - F.col("yhat")
    return pairs.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), F.avg(e).alias("mean_residual"),
                                       F.stddev_pop(e).alias("std_residual"))


def residual_histogram(pairs: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width histogram of residuals per symbol, empty bins included;
    the last bin also holds the maximum.  Bin ``k`` holds
    ``lo + (k-1) w <= e < lo + k w``, checked against those same bounds."""
    e = pairs.select("symbol", (F.col("y") - F.col("yhat")).alias("e"))
    rng = e.groupBy("symbol").agg(F.min("e").alias("_lo"), F.max("e").alias("_hi"))
    rng = rng.select("symbol",
                     F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
                     F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    lo, w = F.col("lo"), F.col("w")
    k0 = F.least(F.greatest(F.floor((F.col("e") - lo) / w) + 1, F.lit(1)), F.lit(bins))
    placed = e.join(rng, "symbol").withColumn("_k", k0)
    k1 = (F.when((F.col("e") < lo + (F.col("_k") - 1) * w) & (F.col("_k") > 1), F.col("_k") - 1)
          .when((F.col("e") >= lo + F.col("_k") * w) & (F.col("_k") < bins), F.col("_k") + 1)
          .otherwise(F.col("_k")))
    counts = placed.withColumn("bin", k1.cast("int")).groupBy("symbol", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = grid.join(counts, ["symbol", "bin"], "left")
    return out.select("symbol", "bin", (lo + (F.col("bin") - 1) * w).alias("bin_low"),
                      (lo + F.col("bin") * w).alias("bin_high"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def evaluate_model(pairs: DataFrame) -> DataFrame:
    """MAE, RMSE, MAPE, direction accuracy and Sharpe ratio per symbol, in one
    pass over the pairs."""
    w = series_window("symbol", "date")
    moved = pairs.withColumns({"_y": F.lag("y").over(w), "_f": F.lag("yhat").over(w)})
    e = F.col("y") - F.col("yhat")
    hit = (F.col("y") > F.col("_y")) == (F.col("yhat") > F.col("_f"))  # null for the first pair
    return moved.groupBy("symbol").agg(
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"), _mape().alias("mape"),
        F.avg(hit.cast("double")).alias("direction_accuracy"),
        _sharpe(F.try_divide(F.col("yhat"), F.col("_f")) - 1).alias("sharpe"))


def approx_error_quantiles(pairs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of absolute error per symbol.

    ``percentile_approx`` keeps a mergeable quantile sketch per symbol, so it
    aggregates partially and never gathers a symbol's errors in one place; its
    rank error is at most ``n / accuracy``.
    """
    a = F.abs(F.col("y") - F.col("yhat"))
    q = F.percentile_approx(a, [0.5, 0.9], accuracy)
    return (pairs.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("symbol", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def training_history(fit_log: DataFrame) -> DataFrame:
    """One row per ``(run_id, epoch)``; non-finite losses become null."""
    clean = fit_log.dropDuplicates(["run_id", "epoch"])
    return clean.select("run_id", "epoch", "symbol", "preset", finite("train_loss").alias("train_loss"),
                        finite("val_loss").alias("val_loss"), "lr")


def training_summary(history: DataFrame) -> DataFrame:
    """Best epoch (first minimum of validation loss), its loss, epochs run and
    final training loss per run."""
    best = F.min(F.when(F.col("val_loss").isNotNull(), F.struct("val_loss", "epoch")))
    agg = history.groupBy("run_id").agg(
        F.max("symbol").alias("symbol"), F.max("preset").alias("preset"), best.alias("_b"),
        F.count_distinct("epoch").alias("epochs_run"), F.max_by("train_loss", "epoch").alias("final_train_loss"))
    return agg.select("run_id", "symbol", "preset", F.col("_b.epoch").alias("best_epoch"),
                      F.col("_b.val_loss").alias("best_val_loss"), "epochs_run", "final_train_loss")


def forecast_drift(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Error of every forecast run against actual closes, per symbol and
    calendar month of the run's ``as_of``: whether forecasts degrade over
    time.  Copies of a ``(run_id, step)`` count once; non-finite predictions
    and steps without an actual close are left out."""
    steps = runs.dropDuplicates(["run_id", "step"]).filter(finite("yhat").isNotNull())
    closes = bars.filter(F.col("close").isNotNull()).select("symbol", "date", F.col("close").alias("y"))
    pairs = steps.join(closes, ["symbol", "date"]).withColumn("month", F.trunc("as_of", "month"))
    e = F.col("y") - F.col("yhat")
    return pairs.groupBy("symbol", "month").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.when(F.count_if(F.col("y") == 0) == 0, 100 * F.avg(F.abs(F.try_divide(e, F.col("y"))))).alias("mape"))
