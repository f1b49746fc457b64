"""Adjusted exponentially weighted means as running window sums.

For ``r = 1 - 2 / (span + 1)`` the adjusted mean at row ``t`` is

    N_t / D_t,  N_t = sum_i r**i * x[t-i],  D_t = sum_i r**i * [x[t-i] is not null]

over every earlier row of the series; a null value keeps its place in the
count but adds nothing.  ``N`` is a linear recurrence, which Spark cannot
express as one window aggregate without ``r ** -t`` overflowing on long
series.  Rows are therefore cut into blocks of ``B`` rows, where ``r ** B`` is
below 1e-17:

* inside a block, ``N`` is ``r ** i`` times a running sum of
  ``x * r ** -i`` (``i`` the row's offset in its block, so the factors stay
  finite);
* the previous block's final ``N`` is carried in with weight ``r ** (i + 1)``;
  contributions from two blocks back weigh less than 1e-17 and are dropped.

Both steps are built-in window aggregates over the series' own partition, so
the whole computation is two window passes per block size with no Python,
no collected arrays and no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.columns import ewma_block


def add_ewmas(df: DataFrame, specs: list[tuple[str, float, str]], key: str = "symbol",
              order: str = "date") -> DataFrame:
    """Add one adjusted exponentially weighted mean column per
    ``(source column, span, output column)``.

    Each output is null until the series' first non-null source value; on a
    row without a value it stays what it was, however long the gap.
    """
    block = ewma_block([span for _, span, _ in specs])
    w = Window.partitionBy(key).orderBy(order)
    tmp = "_ewm_"
    df = df.withColumn(tmp + "n", F.row_number().over(w) - 1)
    df = df.withColumn(tmp + "blk", F.floor(F.col(tmp + "n") / block))
    df = df.withColumn(tmp + "i", (F.col(tmp + "n") - F.col(tmp + "blk") * block).cast("double"))
    i = F.col(tmp + "i")
    wb = (Window.partitionBy(key, tmp + "blk").orderBy(order)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    inner = {}
    for src, span, out in specs:
        r = 1.0 - 2.0 / (span + 1.0)
        x = F.col(src).cast("double")
        grow = F.pow(F.lit(r), -i)
        shrink = F.pow(F.lit(r), i)
        inner[f"{tmp}{out}_p"] = F.sum(F.coalesce(x, F.lit(0.0)) * grow).over(wb) * shrink
        inner[f"{tmp}{out}_c"] = F.sum(F.when(x.isNotNull(), grow).otherwise(F.lit(0.0))).over(wb) * shrink
    df = df.withColumns(inner)

    carry = {}
    for _, _, out in specs:
        for part in ("p", "c"):
            name = f"{tmp}{out}_{part}"
            carry[name + "_carry"] = F.last(F.when(i == block - 1, F.col(name)), ignorenulls=True).over(before)
    df = df.withColumns(carry)

    result = {}
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for src, span, out in specs:
        r = 1.0 - 2.0 / (span + 1.0)
        lag_weight = F.pow(F.lit(r), i + 1.0)
        num = F.col(f"{tmp}{out}_p") + F.coalesce(F.col(f"{tmp}{out}_p_carry"), F.lit(0.0)) * lag_weight
        den = F.col(f"{tmp}{out}_c") + F.coalesce(F.col(f"{tmp}{out}_c_carry"), F.lit(0.0)) * lag_weight
        result[out] = F.last(F.when(F.col(src).isNotNull(), num / den), ignorenulls=True).over(so_far)
    df = df.withColumns(result)
    return df.drop(*[c for c in df.columns if c.startswith(tmp)])
