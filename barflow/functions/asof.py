"""As-of lookups: for each left row, the nearest right row of the same key at
or before (or at or after) the left row's time.

Spark has no as-of join on DataFrames.  Instead of a range join, which pairs
every left row with every earlier right row, both sides are unioned, sorted
once per key, and a running ``last(..., ignorenulls)`` carries the latest
right row forward.  Cost is one shuffle and one sort of both inputs; memory
per task is constant because the frame is a running one.

A key that holds much of the left side can be cut into time buckets, which are
sorted apart.  What a bucket needs from those before it is one row: the last
right row of the nearest one that has any.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(left: DataFrame, right: DataFrame, by: list[str], left_on: str, right_on: str,
                payload: list[str], direction: str = "backward", prefix: str = "",
                bucket: Callable[[Column], Column] | None = None) -> DataFrame:
    """Add ``payload`` columns of the matching right row to every left row.

    ``direction='backward'`` picks the latest right row with
    ``right_on <= left_on``; ``'forward'`` the earliest with
    ``right_on >= left_on``.  The matched right time is added as
    ``{prefix}{right_on}``.  Left rows without a match get nulls.

    ``bucket`` maps a time to its bucket and must not fall as time rises.  With it
    no task sorts more than one bucket of a key; ``left`` is then read twice, the
    first time only for its distinct keys and buckets.
    """
    if direction not in ("backward", "forward"):
        raise ValueError(direction)
    match_time = f"{prefix}{right_on}"
    pay = F.struct(F.col(right_on).alias(match_time), *[F.col(c).alias(f"{prefix}{c}") for c in payload])
    lcols = left.columns
    l_ = left.select(*[F.col(c) for c in lcols],
                     F.col(left_on).alias("_asof_t"), F.lit(1).alias("_asof_side"),
                     F.lit(None).cast(right.select(pay.alias("p")).schema["p"].dataType).alias("_asof_p"))
    r_ = right.select(*[F.lit(None).cast(left.schema[c].dataType).alias(c) if c not in by else F.col(c)
                        for c in lcols],
                      F.col(right_on).alias("_asof_t"), F.lit(0).alias("_asof_side"), pay.alias("_asof_p"))
    keys = list(by)
    if bucket is not None:
        l_, r_ = (side.withColumn("_asof_b", bucket(F.col("_asof_t"))) for side in (l_, r_))
        r_ = r_.unionByName(_carried_in(l_, r_, by, direction), allowMissingColumns=True)
        keys.append("_asof_b")
    both = l_.unionByName(r_)
    # rows carried in from other buckets have side -1 and no time, and come first
    time = F.col("_asof_t").asc() if direction == "backward" else F.col("_asof_t").desc()
    w = Window.partitionBy(*keys).orderBy((F.col("_asof_side") >= 0).asc(), time, F.col("_asof_side").asc())
    carried = F.last("_asof_p", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = both.withColumn("_asof_m", F.when(F.col("_asof_t").isNotNull(), carried)).filter(F.col("_asof_side") == 1)
    return out.select(*lcols, "_asof_m.*")


def _carried_in(left: DataFrame, right: DataFrame, by: list[str], direction: str) -> DataFrame:
    """For each bucket with left rows, the right row that it takes over from the buckets
    before it (after it, if ``direction`` is forward)."""
    pick = F.max_by if direction == "backward" else F.min_by
    last = right.where("_asof_t is not null").groupBy(*by, "_asof_b").agg(pick("_asof_p", "_asof_t").alias("_asof_p"))
    asked = left.select(*by, "_asof_b").distinct()
    order = F.col("_asof_b").asc() if direction == "backward" else F.col("_asof_b").desc()
    before = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    buckets = (last.unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
               .groupBy(*by, "_asof_b")
               .agg(F.first("_asof_p", ignorenulls=True).alias("_asof_p"), F.max("_asked").alias("_asked")))
    taken = buckets.withColumn("_asof_p", F.last("_asof_p", ignorenulls=True).over(before))
    return taken.where("_asked and _asof_p is not null").drop("_asked").withColumn("_asof_side", F.lit(-1))
