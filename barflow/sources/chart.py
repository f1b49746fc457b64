"""Chart records: one JSON object per bar with candle and overlays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators import indicators as ind

OVERLAYS = ["ma7", "ma30", "ma60", "mid", "upper", "lower"]


def chart_records(bars: DataFrame) -> DataFrame:
    """``symbol, date, record``: ISO date, ``[open, close, low, high]`` candle
    from the gap-filled bar, and overlays, where an overlay of 0 is null."""
    filled = ind.indicator_set(bars)
    body = F.struct(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.array("open", "close", "low", "high").alias("candle"),
        *[F.when(F.col(c) != 0, F.col(c)).alias(c) for c in OVERLAYS])
    return filled.select("symbol", "date", F.to_json(body, {"ignoreNullFields": "false"}).alias("record"))


def write_chart_records(records: DataFrame, path: str) -> None:
    """JSON lines, one folder per symbol (``symbol=<code>``), into a new
    folder ``path``."""
    (records.select("symbol", "record").repartition("symbol")
     .write.mode("errorifexists").partitionBy("symbol").text(path))
