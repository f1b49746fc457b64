"""The market as one series: an equally weighted index of all symbols, with breadth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.columns import finite, series_window


def _price(c: str) -> Column:
    """``c`` if it can be a price (finite and above 0), else null."""
    return F.when(finite(c) > 0, F.col(c))


def market_index(bars: DataFrame, start: float = 1000.0) -> DataFrame:
    """One bar per date in ``bars`` for the whole market, ``start`` before the first move.

    Members of a date are the symbols with a readable close there and an earlier one.
    The index moves by the mean of their moves since that close, so neither a symbol's
    price level nor its days without trade matter.  Unreadable opens count as the close,
    unreadable highs and lows as the larger and smaller of open and close.  Dates without
    members keep the index of the date before.

    Symbols are added up per date before the shuffle; only one row per calendar date
    passes through the running product over all dates.
    """
    earlier = series_window().rowsBetween(Window.unboundedPreceding, -1)
    b = bars.select("date", "volume", _price("close").alias("close"), _price("open").alias("open"),
                    _price("high").alias("high"), _price("low").alias("low"),
                    F.last(_price("close"), ignorenulls=True).over(earlier).alias("prev"))
    b = b.withColumn("open", F.coalesce("open", "close"))
    b = b.withColumns({"high": F.coalesce("high", F.greatest("open", "close")),
                       "low": F.coalesce("low", F.least("open", "close"))})
    member = F.col("close").isNotNull() & F.col("prev").isNotNull()
    days = b.groupBy("date").agg(
        *[F.coalesce(F.avg(F.when(member, F.col(c) / F.col("prev"))), F.lit(1.0)).alias(c)
          for c in ("open", "high", "low", "close")],
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"),
        F.count_if(member).alias("members"),
        F.count_if(member & (F.col("close") > F.col("prev"))).alias("advancers"),
        F.count_if(member & (F.col("close") < F.col("prev"))).alias("decliners"))
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    base = start * F.coalesce(F.product("close").over(before), F.lit(1.0))
    days = days.withColumn("_base", base)
    return days.select("date", *[(F.col("_base") * F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
                       "volume", "members", "advancers", "decliners")
