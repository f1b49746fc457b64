"""Forecast tables: folding runs into a store, picking latest runs, bands,
timelines, forecast dates and stand-in bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.asof import asof_lookup
from barflow.functions.columns import finite, series_window

BAND = 0.03


def dedupe_runs(forecasts: DataFrame) -> DataFrame:
    """Forecast rows repeating a ``(run_id, step)`` are copies; keep one."""
    return forecasts.dropDuplicates(["run_id", "step"])


def with_band(df: DataFrame, value: str = "yhat", lower: str = "yhat_lower", upper: str = "yhat_upper",
              band: float = BAND) -> DataFrame:
    """A fixed band of plus and minus ``band`` around ``value``."""
    return df.withColumns({lower: F.col(value) * (1 - band), upper: F.col(value) * (1 + band)})


def store_forecasts(forecasts: DataFrame) -> DataFrame:
    """Fold forecast runs into one row per ``(symbol, date)``.

    Non-finite predictions are ignored; the newest write wins, ties going to
    the larger ``run_id``.  The choice is a ``max_by`` hash aggregate, which
    combines partially before the shuffle and so is insensitive to exact
    repeats and to a symbol carrying many runs.
    """
    good = forecasts.filter(finite("yhat").isNotNull())
    best = F.max_by(F.struct("run_id", "as_of", "step", "yhat"), F.struct("written_at", "run_id"))
    folded = good.groupBy("symbol", "date").agg(best.alias("f")).select("symbol", "date", "f.*")
    return with_band(folded)


def latest_forecasts(store: DataFrame, n: int = 5) -> DataFrame:
    """Each symbol's ``n`` latest stored forecasts, ``position`` 1 the earliest."""
    newest = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    top = store.withColumn("_rk", F.row_number().over(newest)).filter(F.col("_rk") <= n)
    top = top.withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy("symbol")))
    return top.select("symbol", "date", "yhat", "yhat_lower", "yhat_upper",
                      (F.col("_cnt") - F.col("_rk") + 1).cast("int").alias("position"))


def latest_runs(forecasts: DataFrame) -> DataFrame:
    """Each symbol's latest run: largest ``as_of``, then latest write, then
    largest ``run_id``.  One row per symbol: ``symbol, run_id, as_of``."""
    pick = F.max(F.struct("as_of", "written_at", "run_id"))
    return forecasts.groupBy("symbol").agg(pick.alias("r")).select("symbol", "r.run_id", "r.as_of")


def latest_run_steps(forecasts: DataFrame) -> DataFrame:
    """The steps of each symbol's latest run (copies once):
    ``symbol, run_id, as_of, step, date, yhat``."""
    runs = latest_runs(forecasts)
    steps = dedupe_runs(forecasts).select("run_id", "step", "date", "yhat")
    return runs.join(steps, "run_id")


def forecast_vs_actual(store: DataFrame, bars: DataFrame) -> DataFrame:
    """Stored forecasts beside the actual close of their date."""
    closes = bars.select("symbol", "date", "close")
    out = store.select("symbol", "date", "yhat").join(closes, ["symbol", "date"], "left")
    diff = F.col("yhat") - F.col("close")
    return out.select("symbol", "date", "close", "yhat", diff.alias("diff"),
                      (100 * F.try_divide(diff, F.col("close"))).alias("pct_error"))


def forecast_timeline(forecasts: DataFrame, bars: DataFrame, history: int = 60) -> DataFrame:
    """Last ``history`` closes up to each symbol's latest run, then its steps."""
    steps = latest_run_steps(forecasts)
    runs = steps.select("symbol", "as_of").distinct()
    cut = bars.join(runs, "symbol").filter(F.col("date") <= F.col("as_of"))
    newest = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    actual = (cut.withColumn("_rk", F.row_number().over(newest)).filter(F.col("_rk") <= history)
              .select("symbol", "date", F.lit("actual").alias("kind"), F.col("close").alias("value"),
                      F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper")))
    value = finite("yhat")
    fc = steps.select("symbol", "date", F.lit("forecast").alias("kind"), value.alias("value"),
                      (value * (1 - BAND)).alias("lower"), (value * (1 + BAND)).alias("upper"))
    return actual.unionByName(fc)


def next_business_days(last_dates: DataFrame, horizon: int = 5, order: str = "date") -> DataFrame:
    """The ``horizon`` weekdays after each row's ``date`` (weekend dates count
    from the preceding Friday); holidays are not skipped.

    With ``wd`` the base's weekday (Monday 0), step ``h`` lands on
    ``base + h + 2 * floor((wd + h) / 5)``.
    """
    wd = F.weekday(order)
    base = F.when(wd == 5, F.date_sub(order, 1)).when(wd == 6, F.date_sub(order, 2)).otherwise(F.col(order))
    df = last_dates.withColumn("_base", base).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    shift = F.col("step") + 2 * F.floor((F.weekday("_base") + F.col("step")) / 5)
    return df.withColumn(order, F.date_add("_base", shift.cast("int"))).drop("_base")


def synthetic_bars(forecasts: DataFrame, bars: DataFrame, buffer: int = 252, horizon: int = 5) -> DataFrame:
    """Stand-in bars appended for each forecast step.

    Step ``h`` of a run appends a bar priced ``p_h`` (the finite prediction,
    else the as-of close): open = close = ``p_h``, high ``1.01 p_h``, low
    ``0.99 p_h``, volume the mean non-null volume of the trailing ``buffer``
    rows (real bars up to ``as_of`` plus the run's earlier stand-ins).

    Only trailing sums over ``buffer - h + 1`` real bars are needed, so they
    come from fixed-frame windows on the bars and the short recursion over
    steps is unrolled into column expressions.
    """
    w = series_window("symbol", "date")
    vol = F.col("volume").cast("double")
    sums = {}
    for h in range(1, horizon + 1):
        k = buffer - h + 1
        frame = w.rowsBetween(-(k - 1), 0)
        sums[f"_s{h}"] = F.sum(vol).over(frame)
        sums[f"_c{h}"] = F.count(vol).over(frame)
    real = bars.select("symbol", "date", "volume", "close").withColumns(sums)

    runs = dedupe_runs(forecasts)
    heads = runs.select("run_id", "symbol", "as_of").distinct()
    per_run = asof_lookup(heads, real, ["symbol"], "as_of", "date", list(sums), "backward", prefix="")
    asof_close = bars.select("symbol", F.col("date").alias("as_of"), F.col("close").alias("_asof_close"))
    per_run = per_run.join(asof_close, ["symbol", "as_of"], "left")
    acc_sum, acc_cnt = F.lit(0.0), F.lit(0)
    for h in range(1, horizon + 1):
        s = F.coalesce(F.col(f"_s{h}"), F.lit(0.0)) + acc_sum
        c = F.coalesce(F.col(f"_c{h}"), F.lit(0)) + acc_cnt
        per_run = per_run.withColumn(f"_v{h}", F.when(c > 0, s / c))
        v = F.col(f"_v{h}")
        acc_sum = acc_sum + F.coalesce(v, F.lit(0.0))
        acc_cnt = acc_cnt + F.when(v.isNotNull(), 1).otherwise(0)
    out = runs.join(per_run.drop("symbol", "as_of", "date"), "run_id", "left")
    p = F.coalesce(finite("yhat"), F.col("_asof_close"))
    volume = F.element_at(F.array(*[F.col(f"_v{h}") for h in range(1, horizon + 1)]), F.col("step"))
    return out.select("run_id", "step", "symbol", "date", p.alias("open"), (p * 1.01).alias("high"),
                      (p * 0.99).alias("low"), p.alias("close"), volume.alias("volume"))
