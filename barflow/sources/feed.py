"""Loading the landed vendor feed into the typed bar table.

The feed arrives as text.  Rows are typed with :mod:`barflow.functions.parse`;
a row without a usable symbol or date is quarantined with a reason, and among
good rows sharing ``(symbol, date)`` the earliest landed (smallest
``ingest_seq``) wins - later repeats and revisions are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.parse import norm_symbol, parse_date, parse_double, parse_long

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]


def ingest_bars(raw: DataFrame) -> DataFrame:
    """Type every landed row; ``bad_reason`` is ``bad_symbol``, ``bad_date``
    or null.  ``amount`` is read and dropped."""
    sym = norm_symbol("symbol")
    typed = raw.select(
        "ingest_seq", sym.alias("symbol"), parse_date("date").alias("date"),
        *[parse_double(c).alias(c) for c in PRICE_COLUMNS], parse_long("volume").alias("volume"), "landed_at")
    reason = (F.when(F.col("symbol").isNull() | (F.col("symbol") == ""), "bad_symbol")
              .when(F.col("date").isNull(), "bad_date"))
    return typed.withColumn("bad_reason", reason)


def keep_first(good: DataFrame) -> DataFrame:
    """One row per ``(symbol, date)``: the smallest ``ingest_seq``.

    A ``min_by`` hash aggregate, so repeats collapse on the map side before
    the shuffle.
    """
    first = F.min_by(F.struct(*PRICE_COLUMNS, "volume"), "ingest_seq")
    return good.groupBy("symbol", "date").agg(first.alias("_b")).select("symbol", "date", "_b.*")


def load_bar_feed(raw: DataFrame) -> DataFrame:
    """The typed bar table from the feed: good rows, first landing per key."""
    typed = ingest_bars(raw)
    return keep_first(typed.filter(F.col("bad_reason").isNull()))


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows that cannot be loaded, with their reason."""
    return ingest_bars(raw).filter(F.col("bad_reason").isNotNull())


def load_audit(raw: DataFrame) -> DataFrame:
    """Per symbol: rows attempted, unreadable (bad date), inserted and skipped."""
    typed = ingest_bars(raw).filter(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
    good = F.col("bad_reason").isNull()
    agg = typed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(F.col("bad_reason") == "bad_date").alias("bad"),
        F.count_distinct(F.when(good, F.col("date"))).alias("inserted"),
        F.count_if(good).alias("_good"))
    return agg.select("symbol", "attempted", "bad", "inserted",
                      (F.col("_good") - F.col("inserted")).alias("skipped"))


def refresh_bars(store: DataFrame, raw: DataFrame) -> DataFrame:
    """Replace each fetched symbol's series with its cleaned fetch.

    Symbols without a good fetched row keep their stored rows; symbols only
    in the fetch are added.  An empty or wholly bad fetch leaves the store as
    it is.
    """
    fetched = load_bar_feed(raw)
    fetched_syms = fetched.select(F.col("symbol").alias("_k")).distinct()
    kept = (store.withColumn("_k", norm_symbol("symbol"))
            .join(fetched_syms, "_k", "left_anti").drop("_k"))
    return kept.select(*BAR_COLUMNS).unionByName(fetched.select(*BAR_COLUMNS))


def merge_bar_revisions(store: DataFrame, raw: DataFrame) -> DataFrame:
    """Upsert the cleaned fetch into the store by ``(symbol, date)``."""
    fetched = load_bar_feed(raw)
    keys = fetched.select(F.col("symbol").alias("_k"), F.col("date").alias("_d"))
    kept = (store.withColumn("_k", norm_symbol("symbol")).withColumn("_d", F.col("date"))
            .join(keys, ["_k", "_d"], "left_anti").drop("_k", "_d"))
    return kept.select(*BAR_COLUMNS).unionByName(fetched.select(*BAR_COLUMNS))
