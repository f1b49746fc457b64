"""Training data: scaler statistics, scaling, sequence windows, splits,
augmentation and feature correlation.

Statistics are per symbol, so every step is a per-symbol aggregate or a
window over the symbol's own partition; the feature rows are never gathered
in one place.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.columns import series_window
from barflow.operators import indicators as ind
from barflow.operators.series import date_range

FEATURES = ind.FEATURES
TRAIN_START = "2020-01-01"
SEQ_LEN = 60
TRAIN_FRACTION = 0.8
NOISE_SD = 0.01
SHIFT_MIN, SHIFT_MAX = -3, 2
SHIFT_MIN_BARS = 10


def training_features(bars: DataFrame, start: str = TRAIN_START) -> DataFrame:
    """Training-mode features of the bars dated strictly after ``start``
    (cut first, then computed and gap-filled)."""
    return ind.feature_set(date_range(bars, start, None, start_inclusive=False), "train")


def leak_free_features(bars: DataFrame, start: str = TRAIN_START, seq_len: int = SEQ_LEN,
                       fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Features for honest tests: gaps take the latest earlier value only, and
    rows before a column's first value are dropped.

    Each row after a symbol's first ``seq_len`` is a sample; ``split`` is
    ``train`` up to the last of the first ``fraction`` of them (the leading rows
    included), ``test`` after it.  Symbols without a train sample are absent.
    """
    rows = ind.feature_set(date_range(bars, start, None, start_inclusive=False), "train", fill="forward")
    n = F.count("*").over(Window.partitionBy("symbol")) - seq_len
    rows = rows.na.drop(subset=FEATURES).withColumns({
        "_row": F.row_number().over(series_window("symbol", "date")), "_train": F.floor(n * fraction)})
    split = F.when(F.col("_row") <= F.col("_train") + seq_len, "train").otherwise("test")
    return rows.filter("_train > 0").withColumn("split", split).drop("_row", "_train")


def fit_wide(features: DataFrame, columns=FEATURES) -> DataFrame:
    """Per-symbol minimum and maximum of every feature, one row per symbol
    (``{feature}_min``, ``{feature}_max``)."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return features.groupBy("symbol").agg(*aggs)


def _stack(pairs: list[tuple[str, list[str]]], names: list[str]) -> Column:
    body = ", ".join(f"'{label}', " + ", ".join(f"`{c}`" for c in cols) for label, cols in pairs)
    return F.expr(f"stack({len(pairs)}, {body}) as ({', '.join(names)})")


def minmax_fit(features: DataFrame, columns=FEATURES) -> DataFrame:
    """Scaler statistics: one row per symbol and feature with ``min`` and ``max``."""
    wide = fit_wide(features, columns)
    return wide.select("symbol", _stack([(c, [f"{c}_min", f"{c}_max"]) for c in columns],
                                        ["feature", "min", "max"]))


def _scale(x: Column, lo: Column, hi: Column) -> Column:
    rng = hi - lo
    return (x - lo) / F.when(rng == 0, F.lit(1.0)).otherwise(rng)


def scale_wide(features: DataFrame, stats_wide: DataFrame, columns=FEATURES, keep: tuple = ()) -> DataFrame:
    """Scale each feature with its symbol's stored range, unclipped; a zero
    range divides by 1.  The statistics hold one row per symbol.  Columns in
    ``keep`` pass through."""
    j = features.join(stats_wide, "symbol")
    return j.select("symbol", "date", *keep, *[_scale(F.col(c), F.col(f"{c}_min"), F.col(f"{c}_max")).alias(c)
                                        for c in columns])


def minmax_transform(features: DataFrame, stats_wide: DataFrame, columns=FEATURES) -> DataFrame:
    """Scaled features in long form: ``symbol, date, feature, scaled``."""
    wide = scale_wide(features, stats_wide, columns)
    return wide.select("symbol", "date", _stack([(c, [c]) for c in columns], ["feature", "scaled"]))


def minmax_inverse(scaled: DataFrame, stats_wide: DataFrame, column: str = "close",
                   out: str = "close_restored") -> DataFrame:
    """Map a scaled column back to prices: ``scaled * range + min`` (range 1
    when the statistics are flat)."""
    j = scaled.join(stats_wide.select("symbol", f"{column}_min", f"{column}_max"), "symbol")
    lo, hi = F.col(f"{column}_min"), F.col(f"{column}_max")
    rng = F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)
    return j.select("symbol", "date", (F.col(column) * rng + lo).alias(out))


def make_sequences(scaled_wide: DataFrame, seq_len: int = SEQ_LEN, columns=FEATURES,
                   target: str = "close", keep: tuple = ()) -> DataFrame:
    """Stride-one windows: for each row with ``seq_len`` earlier rows of its
    symbol, ``x`` holds those rows' features oldest first and ``y`` the row's
    scaled target."""
    w = series_window("symbol", "date")
    frame = w.rowsBetween(-seq_len, -1)
    x = F.collect_list(F.array(*[F.col(c) for c in columns])).over(frame)
    return (scaled_wide.select("symbol", "date", *keep, x.alias("x"), F.col(target).alias("y"))
            .filter(F.size("x") == seq_len))


def sample_index(features: DataFrame, seq_len: int = SEQ_LEN) -> DataFrame:
    """``symbol, date, k, n``: the 0-based sample number of each row that
    ends a full window, and the symbol's sample count."""
    w = series_window("symbol", "date")
    df = features.select("symbol", "date", (F.row_number().over(w) - 1 - seq_len).alias("k"),
                         (F.count(F.lit(1)).over(Window.partitionBy("symbol")) - seq_len).alias("n"))
    return df.filter(F.col("k") >= 0)


def chrono_split(features: DataFrame, seq_len: int = SEQ_LEN, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """First ``floor(fraction * n)`` samples of each symbol train, the rest test."""
    idx = sample_index(features, seq_len)
    cut = F.floor(F.col("n") * fraction)
    return idx.select("symbol", "date", F.when(F.col("k") < cut, "train").otherwise("test").alias("split"))


def _uniform(seed: int, *parts) -> Column:
    """A uniform draw in (0, 1) fixed by the seed and the given columns,
    independent of partitioning."""
    h = F.xxhash64(F.lit(seed), *parts)
    return (F.pmod(h, F.lit(2 ** 53)).cast("double") + 0.5) / float(2 ** 53)


def gaussian(seed: int, *parts) -> Column:
    """A standard normal draw (Box-Muller) fixed by the seed and the columns."""
    u1 = _uniform(seed, *parts, F.lit("u1"))
    u2 = _uniform(seed, *parts, F.lit("u2"))
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def augment_noise(bars: DataFrame, seed: int, copy: Column | None = None, sd: float = NOISE_SD,
                  price: str = "close") -> DataFrame:
    """Close multiplied by ``1 + N(0, sd)``, one draw per row (and copy)."""
    parts = [F.col("symbol"), F.col("date")] + ([copy] if copy is not None else [])
    return bars.withColumn(price, F.col(price) * (1 + sd * gaussian(seed, *parts)))


def shift_draw(seed: int, copy: Column | None = None) -> Column:
    """A shift uniform over ``SHIFT_MIN..SHIFT_MAX`` per symbol (and copy)."""
    parts = [F.col("symbol")] + ([copy] if copy is not None else []) + [F.lit("shift")]
    span = SHIFT_MAX - SHIFT_MIN + 1
    return (F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(span)) + SHIFT_MIN).cast("int")


def augment_shift(bars: DataFrame, seed: int, copy: Column | None = None, price: str = "close",
                  out: str = "close_shifted", keys: tuple = ("symbol",)) -> DataFrame:
    """Shift close by ``k`` rows (the row at ``i`` takes ``i - k``), ``k``
    drawn per symbol when it has more than ten bars, else 0; then every null
    takes the next later non-null value (trailing nulls stay)."""
    w = Window.partitionBy(*keys).orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    df = bars.withColumn("shift", F.when(n > SHIFT_MIN_BARS, shift_draw(seed, copy)).otherwise(F.lit(0)))
    moved = F.when(F.col("shift") == 0, F.col(price))
    for k in range(SHIFT_MIN, SHIFT_MAX + 1):
        if k > 0:
            moved = moved.when(F.col("shift") == k, F.lag(price, k).over(w))
        elif k < 0:
            moved = moved.when(F.col("shift") == k, F.lead(price, -k).over(w))
    df = df.withColumn("_moved", moved)
    back = Window.partitionBy(*keys).orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.last("_moved", ignorenulls=True).over(back)).drop("_moved")


def augment_series(bars: DataFrame, seed: int, k: int = 5) -> DataFrame:
    """The bars (copy 0) plus ``k`` noised then shifted copies."""
    base = bars.select("symbol", "date", "open", "high", "low", "close", "volume")
    original = base.withColumn("copy_id", F.lit(0))
    copies = base.withColumn("copy_id", F.explode(F.sequence(F.lit(1), F.lit(k))))
    noised = augment_noise(copies, seed, F.col("copy_id"))
    shifted = augment_shift(noised, seed, F.col("copy_id"), keys=("symbol", "copy_id"))
    shifted = shifted.withColumn("close", F.col("close_shifted"))
    cols = ["symbol", "date", "copy_id", "open", "high", "low", "close", "volume"]
    return original.select(*cols).unionByName(shifted.select(*cols))


MOMENTS = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("mean", T.ArrayType(T.DoubleType())), T.StructField("m2", T.ArrayType(T.DoubleType())),
    T.StructField("lo", T.ArrayType(T.DoubleType())), T.StructField("hi", T.ArrayType(T.DoubleType()))])

_CORR = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("feature_a", T.StringType()),
    T.StructField("feature_b", T.StringType()), T.StructField("corr", T.DoubleType())])


def partial_moments(columns):
    def run(batches):
        for pdf in batches:
            rows = []
            for sym, g in pdf.groupby("symbol", sort=False):
                x = g[columns].to_numpy(dtype="float64")
                mean = x.mean(axis=0)
                d = x - mean
                rows.append({"symbol": sym, "n": len(x), "mean": mean.tolist(), "m2": (d.T @ d).ravel().tolist(),
                             "lo": x.min(axis=0).tolist(), "hi": x.max(axis=0).tolist()})
            yield pd.DataFrame(rows, columns=MOMENTS.names)
    return run


def merge_moments(parts: pd.DataFrame, k: int) -> tuple:
    """Count, means, co-moments, minima and maxima of ``k`` columns over all parts."""
    n = 0
    mean = np.zeros(k)
    m2 = np.zeros((k, k))
    lo = np.full(k, np.inf)
    hi = np.full(k, -np.inf)
    for r in parts.itertuples(index=False):
        nb, mb = int(r.n), np.asarray(r.mean)
        delta = mb - mean
        tot = n + nb
        m2 = m2 + np.asarray(r.m2).reshape(k, k) + np.outer(delta, delta) * (n * nb / tot)
        mean = mean + delta * (nb / tot)
        n = tot
        lo, hi = np.minimum(lo, np.asarray(r.lo)), np.maximum(hi, np.asarray(r.hi))
    return n, mean, m2, lo, hi


def _correlations(columns):
    k = len(columns)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        n, _, m2, lo, hi = merge_moments(pdf, k)
        usable = (hi > lo) & (n >= 2)
        cov = m2 / max(n - 1, 1)
        sd = np.sqrt(np.maximum(np.diag(cov), 0.0))
        with np.errstate(divide="ignore", invalid="ignore"):
            corr = cov / np.outer(sd, sd)
        corr = np.where(np.outer(usable, usable), corr, np.nan)
        np.fill_diagonal(corr, np.where(usable, 1.0, np.nan))
        sym = pdf["symbol"].iloc[0]
        a = np.repeat(np.asarray(columns, dtype=object), k)
        b = np.tile(np.asarray(columns, dtype=object), k)
        vals = corr.ravel()
        return pd.DataFrame({"symbol": sym, "feature_a": a, "feature_b": b,
                             "corr": pd.array(np.where(np.isfinite(vals), vals, np.nan), dtype="Float64")})

    return run


def feature_correlation(features: DataFrame, columns=FEATURES) -> DataFrame:
    """Per-symbol Pearson correlation of every ordered feature pair.

    Two aggregate stages, like a built-in partial aggregation: each input
    batch yields per-symbol count, means, co-moment matrix and column ranges;
    the partials are shuffled by symbol (a handful of rows each, however many
    bars a symbol has) and merged with the pairwise update formula, which is
    numerically stable.  A constant column or fewer than two rows gives null;
    a feature with itself is exactly 1 otherwise.
    """
    cols = list(columns)
    partial = features.select("symbol", *cols).mapInPandas(partial_moments(cols), MOMENTS)
    return partial.groupBy("symbol").applyInPandas(_correlations(cols), _CORR)
