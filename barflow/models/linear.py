"""Linear next-close forecasters, one per symbol.

A model predicts the change of the scaled close from the scaled features of
the row before.  Fitting needs only counts, means and co-moments, which are
summed per input batch before the shuffle, so a symbol's history is never
gathered; what is left per symbol is one small linear system.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.columns import series_window
from barflow.operators import datasets as ds
from barflow.operators import forecasts as fc
from barflow.operators import indicators as ind
from barflow.operators.series import tail_bars
from barflow.session import materialize

FEATURES = ds.FEATURES
HORIZON = 5
BUFFER = 252
_SOLVED = "symbol string, n_samples bigint, intercept double, weights array<double>"


def _solve(ridge: float):
    k = len(FEATURES)

    def run(parts: pd.DataFrame) -> pd.DataFrame:
        n, mean, m2, _, _ = ds.merge_moments(parts, k + 1)
        sd = np.sqrt(np.diag(m2)[:k] / n)
        sd = np.where(sd > 1e-12, sd, np.inf)  # a constant feature gets weight 0
        corr = m2[:k, :k] / n / np.outer(sd, sd)
        weights = np.linalg.solve(corr + ridge * np.eye(k), m2[:k, k] / n / sd) / sd
        return pd.DataFrame({"symbol": [parts["symbol"].iloc[0]], "n_samples": [n],
                             "intercept": [mean[k] - weights @ mean[:k]], "weights": [weights.tolist()]})

    return run


def fit(features: DataFrame, seq_len: int = ds.SEQ_LEN, ridge: float = 1.0) -> DataFrame:
    """One row per symbol: ``symbol, n_samples, intercept, weights, feat_min,
    feat_max``, the arrays in feature order.

    Scalers come from all of a symbol's rows in ``features``, samples from the
    rows after its first ``seq_len``; a symbol without any has no model.
    ``ridge`` is added to the diagonal of the features' correlation matrix and
    draws the forecast towards the last close.
    """
    stats = ds.fit_wide(features)
    w = series_window("symbol", "date")
    samples = ds.scale_wide(features, stats).withColumns({
        "_row": F.row_number().over(w), "_step": F.lead("close").over(w) - F.col("close")})
    samples = samples.filter((F.col("_row") >= seq_len) & F.col("_step").isNotNull())
    columns = [*FEATURES, "_step"]
    partial = samples.select("symbol", *columns).mapInPandas(ds.partial_moments(columns), ds.MOMENTS)
    scalers = stats.select("symbol", F.array(*[f"{c}_min" for c in FEATURES]).alias("feat_min"),
                           F.array(*[f"{c}_max" for c in FEATURES]).alias("feat_max"))
    return partial.groupBy("symbol").applyInPandas(_solve(ridge), _SOLVED).join(scalers, "symbol")


def _range(i: int | Column) -> Column:
    width = F.get("feat_max", F.lit(i)) - F.get("feat_min", F.lit(i))
    return F.when(width == 0, 1.0).otherwise(width)


def _seen(x: Column) -> Column:
    """A scaled value held to the range that the model learned from."""
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))


def predict(features: DataFrame, models: DataFrame, horizon: int = 1) -> DataFrame:
    """``features`` with ``yhat``, the next ``horizon`` closes in price units.

    Later closes repeat the row with the predicted close in place of its own.
    Rows of symbols without a model are left out.
    """
    i = FEATURES.index("close")
    df = features.join(models.drop("n_samples"), "symbol")
    scaled = F.transform(F.array(*FEATURES), lambda v, j: (v - F.get("feat_min", j)) / _range(j))
    df = df.withColumn("_x", scaled)
    total = F.aggregate(F.zip_with("weights", "_x", lambda a, b: a * _seen(b)), F.lit(0.0), lambda a, b: a + b)
    own = F.get("weights", F.lit(i))
    df = df.withColumns({"_own": own, "_close": F.get("_x", F.lit(i)), "_total": total})
    df = df.withColumn("_rest", F.col("intercept") + F.col("_total") - F.col("_own") * _seen(F.col("_close")))
    value, steps = F.col("_close"), []
    for _ in range(horizon):
        value = value + F.col("_own") * _seen(value) + F.col("_rest")
        steps.append(value * _range(i) + F.get("feat_min", F.lit(i)))
    return df.select(*[features[c] for c in features.columns], F.array(*steps).alias("yhat"))


def _newest_features(bars: DataFrame) -> DataFrame:
    """Prediction-mode features of each symbol's newest bar."""
    return tail_bars(ind.feature_set(bars, "predict"), 1).drop("rank")


def forecast_rolled(bars: DataFrame, models: DataFrame, horizon: int = HORIZON, buffer: int = BUFFER) -> DataFrame:
    """``symbol, as_of, step, date, yhat`` for the weekdays after each symbol's
    newest bar; all features but the close stay as they were on that bar."""
    newest = predict(_newest_features(tail_bars(bars, buffer).drop("rank")), models, horizon)
    days = fc.next_business_days(newest.select("symbol", "yhat", F.col("date").alias("as_of"), "date"), horizon)
    return days.select("symbol", "as_of", "step", "date", F.get("yhat", F.col("step") - 1).alias("yhat"))


def forecast_recursive(bars: DataFrame, models: DataFrame, horizon: int = HORIZON, buffer: int = BUFFER) -> DataFrame:
    """Like :func:`forecast_rolled`, but each forecast is appended as a stand-in
    bar (open and close the forecast, high and low 1% off, volume the mean of
    the last ``buffer`` bars) and all features are computed anew.

    Each step cuts the bars known so far anew.  That shuffle lets adaptive execution choose
    as few tasks as the short series need: each task compiles the features' many windows."""
    columns = ["symbol", "date", "open", "high", "low", "close", "volume"]
    recent = tail_bars(bars.select(*columns).withColumn("volume", F.col("volume").cast("double")), buffer).drop("rank")
    recent = materialize(recent.join(models.select("symbol"), "symbol", "left_semi"), "recent-bars")
    as_of = recent.groupBy("symbol").agg(F.max("date").alias("as_of"))
    steps, known = None, recent
    for step in range(1, horizon + 1):
        series = tail_bars(known, buffer).drop("rank")
        price = F.get("yhat", F.lit(0))
        nxt = fc.next_business_days(predict(_newest_features(series), models).select("symbol", "date", price.alias("p")), 1)
        volume = series.groupBy("symbol").agg(F.avg("volume").alias("volume"))
        bar = nxt.join(volume, "symbol").select("symbol", "date", F.col("p").alias("open"), (F.col("p") * 1.01).alias("high"),
                                                (F.col("p") * 0.99).alias("low"), F.col("p").alias("close"), "volume")
        bar = materialize(bar, "forecast-step")
        done = bar.select("symbol", F.lit(step).alias("step"), "date", F.col("close").alias("yhat"))
        steps = done if steps is None else steps.unionByName(done)
        known = known.unionByName(bar)
    return steps.join(as_of, "symbol").select("symbol", "as_of", "step", "date", "yhat")
