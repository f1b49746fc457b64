"""Forecasting jobs: fitting and storing per-symbol models, five-step
forecasts, forecasts of held-out days, and the as-of analysis that feeds the
strategy report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.columns import series_window
from barflow.models import linear
from barflow.operators import datasets as ds
from barflow.operators import evaluation as ev
from barflow.operators import forecasts as fc
from barflow.operators import signals as sig
from barflow.operators.series import date_range
from barflow.session import materialize, table_dir
from barflow.sources import store
from barflow.sources.tables import scan_bars

#: Analysis date of the as-of job.
AS_OF = "2025-06-30"


def fit_and_store(bars: DataFrame, root: str) -> DataFrame:
    """Fit a model per symbol, publish weights and scalers under ``root`` and
    return the stored table."""
    features = materialize(ds.training_features(bars), "training_features")
    return bars.sparkSession.read.parquet(store.publish(linear.fit(features), root))


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol with whether a stored model exists, the samples it was
    fitted on, and how many forecasts it gets: none without a model."""
    bars = scan_bars(spark, data_dir)
    models = fit_and_store(bars, table_dir(spark, "models"))
    forecasts = linear.forecast_rolled(bars, models).groupBy("symbol").agg(F.count("*").alias("n_forecasts"))
    known = bars.select("symbol").distinct().join(models.select("symbol", "n_samples"), "symbol", "left")
    return known.join(forecasts, "symbol", "left").select(
        "symbol", F.col("n_samples").isNotNull().alias("has_model"), F.coalesce("n_samples", F.lit(0)).alias("n_samples"),
        F.coalesce("n_forecasts", F.lit(0)).alias("n_forecasts"))


def forecast_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five closes after each symbol's last bar, features computed anew for each."""
    bars = scan_bars(spark, data_dir)
    return linear.forecast_recursive(bars, fit_and_store(bars, table_dir(spark, "models")))


def forecast_rolled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five closes after each symbol's last bar, other features held."""
    bars = scan_bars(spark, data_dir)
    return linear.forecast_rolled(bars, fit_and_store(bars, table_dir(spark, "models")))


def holdout(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Next-close forecasts of the test rows of ``rows`` (features with their
    ``split``), each made from the row before."""
    w = series_window("symbol", "date")
    ahead = linear.predict(rows, models).select(
        "symbol", "date", "split", "close", F.lag("close").over(w).alias("last_close"),
        F.lag(F.get("yhat", F.lit(0))).over(w).alias("yhat"))
    return ahead.filter("split = 'test'").drop("split")


def holdout_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of each symbol's last fifth of days by a model that learned
    from the earlier ones only, beside the actual and the preceding close.
    Models and error measures per symbol are stored as well."""
    rows = materialize(ds.leak_free_features(scan_bars(spark, data_dir)), "leak_free_features")
    models = store.publish(linear.fit(rows.filter("split = 'train'")), table_dir(spark, "holdout_models"))
    out = materialize(holdout(rows, spark.read.parquet(models)), "holdout_forecasts")
    pairs = out.select("symbol", "date", F.col("close").alias("y"), "yhat")
    store.publish(ev.evaluate_model(pairs), table_dir(spark, "holdout_errors"))
    return out


def analyze_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategy report as of a date: cut the bars there, fit, forecast five
    days, store the forecasts and judge them."""
    cut = date_range(scan_bars(spark, data_dir), None, AS_OF)
    models = fit_and_store(cut, table_dir(spark, "models_as_of"))
    run_id = int(dt.datetime.now(dt.timezone.utc).timestamp())
    runs = linear.forecast_recursive(cut, models).select(
        F.lit(run_id).cast("bigint").alias("run_id"), "symbol", "as_of", "step", "date", "yhat",
        F.current_timestamp().alias("written_at"))
    stored = spark.read.parquet(store.publish(runs, table_dir(spark, "forecast_runs_as_of")))
    store.publish(fc.store_forecasts(stored), table_dir(spark, "forecasts_as_of"))
    return sig.strategy_report(cut, stored)
