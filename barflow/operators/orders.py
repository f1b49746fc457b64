"""Order analytics against bars: validation, pricing, limit checks, bracket
exits and holding paths.

Bar lookups are equi-joins on ``(symbol, date)`` or as-of lookups (see
:mod:`barflow.functions.asof`); holding periods are cut from one packed row of
bars per symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.asof import asof_lookup
from barflow.functions.columns import spread
from barflow.functions.parse import strip
from barflow.operators.series import latest_close

SIDES = ["buy", "sell"]
ORDER_TYPES = ["market", "limit"]
LOT_SIZE = 100

#: Tasks that the holding periods of one symbol are dealt out to.
DEALS = 4
#: Bars whose lowest low and highest high are known together.
STRETCH = 32
#: From so many bars on, orders look up their closes in hash tables.
HASHED_BARS = 1_000_000


def _month(day: Column) -> Column:
    return F.trunc(day, "month")


def validate_orders(orders: DataFrame) -> DataFrame:
    """Normalise side and type (defaults buy, market) and give the first
    rejection reason, or null for a valid order.  Retried submissions (a
    repeated ``order_id``) count once.

    Keeps every input column, with ``side`` and ``order_type`` normalised,
    and adds ``ok`` and ``reason``.
    """
    return check_orders(spread(orders, "order_id").dropDuplicates(["order_id"]))


def check_orders(o: DataFrame) -> DataFrame:
    """Row-level part of :func:`validate_orders` (no de-duplication), usable
    on a stream and where copies are dropped later."""
    side = F.coalesce(F.lower(strip("side")), F.lit("buy"))
    otype = F.coalesce(F.lower(strip("order_type")), F.lit("market"))
    o = o.withColumns({"side": side, "order_type": otype})
    q = F.col("quantity")
    reason = (F.when(~F.col("side").isin(*SIDES), "unknown_side")
              .when(~F.col("order_type").isin(*ORDER_TYPES), "unknown_type")
              .when(q.isNull() | (q <= 0) | (q % LOT_SIZE != 0), "bad_quantity")
              .when((F.col("route") == "sim") & F.col("date").isNull(), "no_date")
              .when((F.col("order_type") == "limit") & (F.col("price").isNull() | (F.col("price") <= 0)),
                    "no_limit_price"))
    return o.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


def check_simulator_orders(orders: DataFrame) -> DataFrame:
    """Normalise and check the orders of the historical simulator (route ``sim``).

    The simulator fills every order at once, so a limit order becomes a market order
    at its price.  A sale closes a whole lot on its ``close_date``: that date takes the
    place of ``date``, and its own quantity is neither needed nor checked (0 if null).
    Everything else is checked as in :func:`check_orders`, and copies stay as well.
    """
    sale = F.lower(strip("side")) == "sell"
    sim = orders.where("route = 'sim'").withColumns({
        "date": F.when(sale, F.col("close_date")).otherwise(F.col("date")),
        "_asked": F.col("quantity"),
        "quantity": F.when(sale, F.lit(LOT_SIZE)).otherwise(F.col("quantity"))})
    sale = F.col("side") == "sell"
    return check_orders(sim).withColumns({
        "quantity": F.when(sale, F.coalesce("_asked", F.lit(0))).otherwise(F.col("_asked")),
        "reason": F.when(sale & (F.col("reason") == "no_date"), "no_close_date").otherwise(F.col("reason")),
        "order_type": F.when(F.col("order_type") == "limit", "market").otherwise(F.col("order_type")),
    }).drop("_asked")


def price_orders(valid: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``effective_date``, ``fill_price`` and ``cost`` to valid orders.

    An undated order takes the date of its symbol's latest close.  The fill
    price is the order's own positive price, else the close on exactly the
    effective date rounded to cents; with no such close it is null.

    Each symbol's latest close stands among the closes as that of no date, so that
    the orders are shuffled for one join only.  With many bars, each task keeps its share of
    the closes in a hash table instead of sorting its orders; with few, Spark may send the
    closes to the orders.
    """
    dated = bars.where("date is not null").withColumn("_asked", F.col("date"))
    latest = latest_close(bars).withColumn("_asked", F.lit(None).cast("date"))
    closes = dated.unionByName(latest, allowMissingColumns=True).select(
        F.col("symbol").alias("_symbol"), "_asked", F.col("date").alias("_day"), F.col("close").alias("_close"))
    if bars.count() >= HASHED_BARS:
        closes = closes.hint("shuffle_hash")
    o = valid.join(closes, F.col("date").eqNullSafe(F.col("_asked")) & (F.col("symbol") == F.col("_symbol")), "left")
    o = o.withColumn("effective_date", F.coalesce("date", "_day")).drop("_symbol", "_asked", "_day")
    own = F.when(F.col("price") > 0, F.col("price"))
    fill = F.coalesce(own, F.col("_close").try_cast("decimal(18,2)")).cast("decimal(18,2)")
    o = o.withColumn("fill_price", fill).drop("_close")
    return o.withColumn("cost", (F.col("fill_price") * F.col("quantity")).try_cast("decimal(18,2)"))


def limit_fill_check(priced: DataFrame, bars: DataFrame) -> DataFrame:
    """Whether each order's price lies in the first bar on or after its
    effective date; orders without a positive price always fill.  Null where
    there is no such bar or its low or high is missing."""
    bar = bars.select("symbol", "date", "low", "high")
    j = asof_lookup(priced.select("order_id", "symbol", "effective_date", "price"), bar, ["symbol"],
                    "effective_date", "date", ["low", "high"], "forward", prefix="bar_", bucket=_month)
    has_price = F.col("price").isNotNull() & (F.col("price") > 0)
    p = F.col("price").cast("double")
    known = F.col("bar_low").isNotNull() & F.col("bar_high").isNotNull()
    inside = F.when(known, (F.col("bar_low") <= p) & (p <= F.col("bar_high")))
    return j.select("order_id", "bar_date", F.when(~has_price, F.lit(True)).otherwise(inside).alias("fills"))


def _packed_bars(bars: DataFrame, *columns: str) -> DataFrame:
    """One row per symbol: ``_bars``, its bars in date order as structs of ``date`` and
    ``columns``; ``_first`` and ``_last``, their dates; and ``_before``, for each calendar
    day from the first bar to the day after the last, how many bars lie before it."""
    known = bars.where("date is not null")
    by_date = Window.partitionBy("symbol").orderBy("date")
    known = known.withColumns({
        "_count": F.row_number().over(by_date),
        "_days": F.coalesce(F.datediff(F.lead("date").over(by_date), "date"), F.lit(1))})
    packed = known.groupBy("symbol").agg(
        F.min("date").alias("_first"), F.max("date").alias("_last"),
        F.sort_array(F.collect_list(F.struct("date", *columns))).alias("_bars"),
        F.sort_array(F.collect_list(F.struct("_count", "_days"))).alias("_counts"))
    before = F.flatten(F.transform("_counts", lambda c: F.array_repeat(c["_count"], c["_days"])))
    return packed.withColumn("_before", F.concat(F.array(F.lit(0)), before)).drop("_counts")


def _with_periods(orders: DataFrame, packed: DataFrame) -> DataFrame:
    """Each order beside its symbol's packed bars, with its period: ``_n`` bars (0 if
    there are none) after the first ``_from``.

    Orders travel to the bars, so a long period costs no more to move than a short one.
    The orders of one symbol are dealt out to ``DEALS`` tasks.
    """
    dealt = spread(orders.withColumn("_deal", F.pmod(F.hash("order_id"), F.lit(DEALS))), "symbol", "_deal")
    packed = packed.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))))
    end = F.least(F.coalesce("close_date", "_last"), "_last")
    start = F.get("_before", F.greatest(F.datediff("effective_date", "_first"), F.lit(0)))
    found = dealt.join(packed, ["symbol", "_deal"], "left").withColumns({
        "_from": start, "_to": F.get("_before", F.datediff(end, "_first") + 1)})
    return found.withColumn("_n", F.greatest(F.coalesce(F.col("_to") - F.col("_from"), F.lit(0)), F.lit(0)))


def bracket_exit(priced_buys: DataFrame, bars: DataFrame) -> DataFrame:
    """Exit of each buy: the first bar in its period whose low reaches the
    stop or whose high reaches the take-profit level (stop first when both),
    priced at that level clamped into the bar's range; otherwise the last
    period bar's close; ``no_bar`` for an empty period.

    Each symbol's bars carry the lowest low and highest high of every ``STRETCH``
    bars, so that an order looks at the bars of two stretches at most: of those that
    reach a level, only the first and the last may do so outside the period.
    """
    orders = priced_buys.select("order_id", "symbol", "effective_date", "close_date", "stop_loss", "take_profit")

    def stretch(k):
        return F.slice("_bars", k * STRETCH + 1, F.lit(STRETCH))

    def reaches(bar):
        return (F.coalesce(bar["low"] <= F.col("stop_loss"), F.lit(False))
                | F.coalesce(bar["high"] >= F.col("take_profit"), F.lit(False)))

    packed = _packed_bars(bars, "low", "high", "close")
    packed = packed.withColumn("_ranges", F.transform(
        F.sequence(F.lit(0), F.floor((F.size("_bars") - 1) / STRETCH).cast("int")),
        lambda k: F.struct(F.array_min(stretch(k)["low"]).alias("low"), F.array_max(stretch(k)["high"]).alias("high"))))
    o = _with_periods(orders, packed)
    touched = F.sequence(F.expr(f"_from div {STRETCH}").cast("int"), F.expr(f"(_from + _n - 1) div {STRETCH}").cast("int"))
    near = F.slice(F.filter(touched, lambda k: reaches(F.get("_ranges", k))), 1, 2)
    inside = F.flatten(F.transform(near, stretch))
    hits = F.filter(inside, lambda b: (b["date"] >= F.col("effective_date"))
                    & (b["date"] <= F.coalesce("close_date", "_last")) & reaches(b))
    o = o.select("order_id", "stop_loss", "take_profit",
                 F.when(F.col("_n") > 0, F.get(hits, F.lit(0))).alias("t"),
                 F.when(F.col("_n") > 0, F.get("_bars", F.col("_from") + F.col("_n") - 1)).alias("z"))

    def clamp(level):
        return F.least(F.greatest(level, F.col("t.low")), F.col("t.high"))

    hit = F.col("t").isNotNull()
    stopped = hit & F.coalesce(F.col("t.low") <= F.col("stop_loss"), F.lit(False))
    reason = (F.when(stopped, "stop").when(hit, "take")
              .when(F.col("z").isNotNull(), "close").otherwise("no_bar"))
    price = (F.when(stopped, clamp(F.col("stop_loss"))).when(hit, clamp(F.col("take_profit")))
             .otherwise(F.col("z.close")))
    return o.select("order_id", F.when(hit, F.col("t.date")).otherwise(F.col("z.date")).alias("exit_date"),
                    price.alias("exit_price"), reason.alias("exit_reason"))


def holding_path(priced_buys: DataFrame, bars: DataFrame) -> DataFrame:
    """Dates and closes of each buy's whole holding period, in date order.

    Each path is cut from its symbol's packed bars where the result is written, and is
    never shuffled: all paths together are far larger than orders and bars.
    """
    orders = priced_buys.select("order_id", "symbol", "effective_date", "close_date")
    o = _with_periods(orders, _packed_bars(bars, "close"))
    path = F.when(F.col("_n") > 0, F.slice("_bars", F.col("_from") + 1, F.col("_n")))
    none = F.array().cast("array<struct<date:date,close:double>>")
    return o.select("order_id", F.coalesce(path, none).alias("path"), F.col("_n").cast("int").alias("n_bars"))
