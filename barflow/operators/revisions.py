"""What later revisions of the bars mean for forecasts that were made before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.asof import asof_lookup
from barflow.functions.columns import series_window


def revised_closes(bars: DataFrame, fetched: DataFrame) -> DataFrame:
    """symbol, date and ``change`` in percent (null without a stored close other than
    0) of each close that the vendor now gives and the store lacks or has otherwise.

    ``fetched`` are typed feed rows; of repeated dates the row landed last counts.
    """
    current = fetched.where("bad_reason is null and close is not null").groupBy("symbol", "date").agg(
        F.max_by("close", "ingest_seq").alias("now"))
    stored = bars.select("symbol", "date", F.col("close").alias("stored"))
    both = current.join(stored, ["symbol", "date"], "left").where(~F.col("now").eqNullSafe(F.col("stored")))
    change = F.when(F.col("stored") != 0, 100 * F.abs(F.col("now") - F.col("stored")) / F.col("stored"))
    return both.select("symbol", "date", change.alias("change"))


def stale_forecast_runs(forecasts: DataFrame, revised: DataFrame) -> DataFrame:
    """run_id, symbol, as_of of the runs that rest on revised closes, with the number
    of such dates, the first and the largest change.

    Running counts over the revised dates are looked up at each run's date, so runs
    are never paired with dates.
    """
    w = series_window("symbol", "date")
    so_far = revised.select("symbol", "date", F.count("*").over(w).alias("stale_dates"),
                            F.min("date").over(w).alias("first_stale"), F.max("change").over(w).alias("max_change"))
    runs = forecasts.select("run_id", "symbol", "as_of").distinct()
    found = asof_lookup(runs, so_far, ["symbol"], "as_of", "date", ["stale_dates", "first_stale", "max_change"])
    return found.where("stale_dates is not null").drop("date")
