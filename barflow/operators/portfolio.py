"""Account value by day, and what it says about an account's performance.

Holdings change on few days but are worth something else every day.  So changes are
turned into stretches of days with one quantity or one cash balance, and these meet the
closes of all symbols in a block of days.  Values are added up where they arise: what is
shuffled are the stretches, not accounts times symbols times days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.columns import spread
from barflow.operators.indicators import simple_returns
from barflow.operators.series import latest_close
from barflow.session import materialize

#: Days whose closes are packed into one row.
BLOCK = 32
#: Tasks that the accounts of one block of days are dealt out to.
DEALS = 16
#: Where an account's days are valued: a block of days, and one of the tasks for it.
PLACES = ["block", "deal"]


def _calendar(filled: DataFrame, bars: DataFrame) -> DataFrame:
    """Every day with a bar or a filled order, numbered from 0; at most one row a day."""
    days = bars.select("date", F.lit(True).alias("traded")).unionByName(
        filled.select(F.col("effective_date").alias("date"), F.lit(False).alias("traded")))
    days = days.groupBy("date").agg(F.max("traded").alias("traded"))
    return materialize(days.withColumn("day", F.row_number().over(Window.orderBy("date")) - 1), "trading-days")


def _stretches(rows: DataFrame, last_day: Column, *keys: str) -> DataFrame:
    """``until``, the day before the next row of the same keys, or the last day."""
    following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    return rows.withColumn("until", F.coalesce(following - 1, last_day))


def _in_order(place: str, value: str) -> Column:
    """The collected ``value`` column, sorted by ``place``."""
    return F.transform(F.sort_array(F.collect_list(F.struct(place, value))), lambda row: row[value])


def _market(bars: DataFrame, symbols: DataFrame, calendar: DataFrame, last_day: Column) -> DataFrame:
    """One row per block: ``dates``, its days, and ``closes``, a list for each of the
    numbered ``symbols`` of the latest close known on each day, 0 before the first.
    Closes are in ten-thousandths, so that values add up as integers."""
    units = (F.col("close").cast("decimal(18,4)") * 10_000).cast("bigint")
    known = bars.where("close is not null and not isnan(close)").join(calendar, "date").join(symbols, "symbol")
    known = known.groupBy("number", "day").agg(F.max(units).alias("close"))
    unlisted = symbols.select("number", F.lit(-1).alias("day"), F.lit(0).cast("bigint").alias("close"))
    known = _stretches(known.unionByName(unlisted), last_day, "number")
    daily = known.select("number", "close", F.explode(F.sequence("day", "until")).alias("day")).where("day >= 0")
    block = F.expr(f"day div {BLOCK}").alias("block")
    closes = daily.groupBy("number", block).agg(_in_order("day", "close").alias("closes"))
    closes = closes.groupBy("block").agg(_in_order("number", "closes").alias("closes"))
    dated = calendar.withColumn("at", F.struct("date", "traded"))
    return closes.join(dated.groupBy(block).agg(_in_order("day", "at").alias("dates")), "block")


def portfolio_history(admitted: DataFrame, accounts: DataFrame, bars: DataFrame, places: bool = False) -> DataFrame:
    """user_id, date, cash, stock_value and total_value of each account for every
    trading day from its first filled order on, and for the days of its orders.

    Open quantities count at the latest close up to the day, or nothing if there is
    none.  Accounts without a filled order are absent.  ``places`` adds the columns
    ``PLACES``, by which the rows lie in tasks.
    """
    calendar = _calendar(admitted.where("status = 'filled'"), bars)
    last_day = F.lit(calendar.agg(F.max("day")).first()[0])
    filled = admitted.where("status = 'filled'").join(
        calendar.select(F.col("date").alias("effective_date"), "day"), "effective_date")
    bought = F.when(F.col("side") == "buy", F.col("quantity")).otherwise(-F.col("quantity"))
    changes = materialize(filled.groupBy("user_id", "symbol", "day").agg(
        F.sum(bought).alias("quantity"), F.sum(-bought * F.col("fill_price")).alias("flow")), "holding-changes")

    def so_far(value: str, *keys: str) -> Column:
        return F.sum(value).over(Window.partitionBy(*keys).orderBy("day"))

    known = bars.where("close is not null and not isnan(close)").select("symbol").distinct()
    symbols = materialize(known.withColumn("number", F.row_number().over(Window.orderBy("symbol")) - 1), "listed-symbols")
    held = changes.withColumn("quantity", so_far("quantity", "user_id", "symbol"))
    held = _stretches(held, last_day, "user_id", "symbol").where("quantity != 0").join(symbols, "symbol")
    held = held.select("user_id", "day", "until", "number", "quantity")

    cash = changes.groupBy("user_id", "day").agg(F.sum("flow").alias("flow"))
    invested = accounts.select("user_id", "total_invest")
    cash = cash.withColumn("flow", so_far("flow", "user_id")).join(invested, "user_id")
    cash = _stretches(cash, last_day, "user_id").select(
        "user_id", "day", "until", (F.col("total_invest") + F.col("flow")).cast("decimal(18,2)").alias("cash"))

    stretches = held.unionByName(cash, allowMissingColumns=True).withColumns({
        "block": F.explode(F.expr(f"sequence(day div {BLOCK}, until div {BLOCK})")),
        "deal": F.pmod(F.hash("user_id"), F.lit(DEALS))})
    market = _market(bars, symbols, calendar, last_day).withColumn(
        "deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))))
    met = spread(stretches, "block", "deal").join(market, ["block", "deal"]).select(
        "block", "deal", "user_id", "quantity", "cash", F.col("day").alias("since"), "dates",
        F.get("closes", F.col("number")).alias("closes"),
        F.explode(F.sequence(F.greatest("day", F.col("block") * BLOCK),
                             F.least("until", F.col("block") * BLOCK + BLOCK - 1))).alias("day"))
    place = F.expr(f"cast(day % {BLOCK} as int)")
    daily = met.select(
        "block", "deal", "user_id", "cash", F.get("dates", place).alias("at"),
        (F.col("quantity") * F.get("closes", place)).alias("units"), (F.col("day") == F.col("since")).alias("ordered"))
    shown = F.col("cash").isNotNull() & (F.col("at.traded") | F.col("ordered"))
    days = daily.groupBy("block", "deal", "user_id", F.col("at.date").alias("date")).agg(
        F.max("cash").alias("cash"), F.sum("units").alias("units"), F.max(shown).alias("shown")).where("shown")
    value = F.round(F.coalesce("units", F.lit(0)).cast("decimal(20,0)") / 10_000, 2).cast("decimal(18,2)")
    return days.select("user_id", "date", "cash", value.alias("stock_value"),
                       (F.col("cash") + value).cast("decimal(18,2)").alias("total_value"), *(PLACES if places else []))


def account_performance(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return, worst drawdown, volatility and Sharpe ratio of each account in
    ``history``, by day and in percent; not annualised.

    The drawdown counts from the largest value so far, opening capital included, and
    ``trough_date`` is the first day of the worst.  Quotients by zero are 0.

    If ``history`` has the columns ``PLACES``, each account's block of days is summed up
    where it lies, and only one row a block is shuffled.  Values must not be below 0: then
    a higher earlier peak only deepens a fall, and the lowest day tells how far.
    """
    block = [*(c for c in PLACES if c in history.columns), "user_id"]
    rows = history.select(*block, "date", F.col("total_value").cast("double").alias("value"))
    by_day = Window.partitionBy(*block).orderBy("date")

    def gain(value: str, before: Column) -> Column:
        return F.when(before != 0, F.col(value) / before - 1)

    def fallen(peak: str | Column, value: str, date: str) -> Column:
        peak = F.col(peak) if isinstance(peak, str) else peak
        fall = F.when(peak > 0, 100 * (peak - F.col(value)) / peak).otherwise(0.0)
        return F.struct((-fall).alias("rise"), F.col(date).alias("date"))

    rows = rows.withColumns({"peak": F.max("value").over(by_day), "gain": gain("value", F.lag("value").over(by_day))})
    blocks = rows.groupBy(*block).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.min_by("value", "date").alias("first"),
        F.max_by("value", "date").alias("last"), F.max("value").alias("high"), F.min(F.struct("value", "date")).alias("low"),
        F.min(fallen("peak", "value", "date")).alias("worst"), F.count("gain").alias("gains"),
        F.coalesce(F.avg("gain"), F.lit(0.0)).alias("mean"), F.coalesce(F.var_pop("gain"), F.lit(0.0)).alias("variance"))

    invested = accounts.select("user_id", F.col("total_invest").cast("double").alias("invested"))
    account = Window.partitionBy("user_id")
    in_order = account.orderBy("first_date")
    earlier = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    blocks = spread(blocks, "user_id").join(invested, "user_id").withColumns({
        "step": gain("first", F.lag("last").over(in_order)),
        "worst": F.least("worst", fallen(F.greatest("invested", earlier), "low.value", "low.date"))})
    count = F.sum(F.col("gains") + F.col("step").isNotNull().cast("int")).over(account)
    total = F.sum(F.col("gains") * F.col("mean") + F.coalesce("step", F.lit(0.0))).over(account)
    blocks = blocks.withColumns({"count": count, "average": F.when(count > 0, total / count)})
    squares = F.sum(F.col("gains") * (F.col("variance") + (F.col("mean") - F.col("average")) ** 2)
                    + F.coalesce((F.col("step") - F.col("average")) ** 2, F.lit(0.0)))
    found = blocks.groupBy("user_id").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.max_by("last", "last_date").alias("last"), F.max("invested").alias("invested"), F.min("worst").alias("worst"),
        F.max("count").alias("count"), F.max("average").alias("mean"), squares.alias("squares"))
    share = F.when(F.col("invested") != 0, 100 * (F.col("last") - F.col("invested")) / F.col("invested")).otherwise(0.0)
    fall = F.greatest(-F.col("worst.rise"), F.lit(0.0))
    return found.select(
        "user_id", "first_date", "last_date", share.alias("total_return"), fall.alias("max_drawdown"),
        F.when(fall > 0, F.col("worst.date")).alias("trough_date"),
        F.when(F.col("count") > 1, 100 * F.sqrt(F.col("squares") / (F.col("count") - 1))).otherwise(0.0).alias("volatility"),
        F.when(F.col("squares") > 0, F.col("mean") / F.sqrt(F.col("squares") / F.col("count"))).otherwise(0.0).alias("sharpe"))


def portfolio_risk(lots: DataFrame, bars: DataFrame) -> DataFrame:
    """What each account would lose in a day if its open ``lots`` went through the
    returns of every past trading day again.

    ``var_95`` is the loss that one day in twenty reaches, ``expected_shortfall`` the
    mean of those days' losses; gains are negative losses, and ``volatility`` is in
    percent of the stock value.  Symbols without a close count for nothing, a symbol
    without a return on a day as unchanged.  Accounts that hold nothing of value, or
    nothing with a past return, are absent.

    Holdings travel to the returns of all symbols in a quarter, which are unpacked and
    added up there; an account's losses are packed again to be ranked together.
    """
    held = lots.groupBy("user_id", "symbol").agg(F.sum("open_quantity").alias("quantity"))
    held = held.join(latest_close(bars).select("symbol", "close"), "symbol")
    exact = F.col("quantity") * F.col("close").try_cast("decimal(18,4)")
    worth = held.groupBy("user_id").agg(F.round(F.sum(exact), 2).cast("decimal(18,2)").alias("stock_value"))
    returns = simple_returns(bars.select("symbol", "date", "close")).where("returns is not null")
    packed = returns.groupBy("symbol", F.trunc("date", "quarter").alias("quarter")).agg(
        F.collect_list(F.struct("date", "returns")).alias("past"))
    packed = materialize(packed.withColumn("place", F.row_number().over(
        Window.partitionBy("quarter").orderBy("symbol")) - 1), "past-returns")
    market = packed.groupBy("quarter").agg(_in_order("place", "past").alias("pasts")).withColumn(
        "deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))))
    met = held.join(packed.select("symbol", "quarter", "place"), "symbol").select(
        "user_id", "quarter", "place", (F.col("quantity") * F.col("close")).alias("value"),
        F.pmod(F.hash("user_id"), F.lit(DEALS)).alias("deal"))
    met = spread(met, "quarter", "deal").join(market, ["quarter", "deal"])
    days = met.select("quarter", "deal", "user_id", "value", F.explode(F.get("pasts", F.col("place"))).alias("day"))
    losses = days.groupBy("quarter", "deal", "user_id", F.col("day.date").alias("date")).agg(
        F.sum(-F.col("value") * F.col("day.returns")).alias("loss"))
    losses = losses.groupBy("quarter", "deal", "user_id").agg(F.collect_list(F.struct("date", "loss")).alias("days"))
    losses = losses.select("user_id", F.col("days.date").alias("date"), F.col("days.loss").alias("loss"))
    losses = spread(losses, "user_id").select("user_id", F.inline(F.arrays_zip("date", "loss")))
    account = Window.partitionBy("user_id")
    ranked = losses.withColumns({
        "rank": F.row_number().over(account.orderBy(F.col("loss").desc(), "date")),
        "worst_days": F.ceil(F.count("*").over(account) / 20)})
    found = ranked.groupBy("user_id").agg(
        F.count("*").alias("days"), F.stddev_samp("loss").alias("deviation"),
        F.max(F.when(F.col("rank") == F.col("worst_days"), F.col("loss"))).alias("var_95"),
        F.avg(F.when(F.col("rank") <= F.col("worst_days"), F.col("loss"))).alias("expected_shortfall"),
        F.max("loss").alias("worst_loss"), F.max(F.when(F.col("rank") == 1, F.col("date"))).alias("worst_date"))
    volatility = F.coalesce(100 * F.col("deviation") / F.col("stock_value").cast("double"), F.lit(0.0))
    return found.join(worth.where("stock_value > 0"), "user_id").select(
        "user_id", "stock_value", "days", volatility.alias("volatility"), "var_95", "expected_shortfall",
        "worst_loss", "worst_date")
