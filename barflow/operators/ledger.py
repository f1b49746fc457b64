"""Order admission, lots, profit and portfolio valuation from an order log.

Admission is a sequential fold: a rejected order changes nothing, so whether
an order is accepted depends on every earlier decision of its account.  The
log is hash-partitioned by account and sorted by ``(effective_date,
order_id)`` inside each partition; a ``mapInArrow`` task then streams its
sorted batches through the fold, keeping only the current account's cash and
holdings.  Copies of a retried submission follow each other in that order, so
the fold drops them in passing.  Memory per task is one account's state, never its whole history,
and accounts run in parallel across tasks.  The history of a very busy account
is cut into segments that follow each other (see ``_admit_segments``).

Once orders are admitted, everything else is windows and aggregates.  FIFO
matching merges the cumulative-quantity end points of buys and sells of one
account and symbol with a window instead of pairing every buy with every
sell.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.columns import spread
from barflow.operators.orders import check_orders, price_orders
from barflow.session import materialize, new_run_dir

FIFO = "fifo"
OLDEST_LOT = "oldest_lot"

#: Kinds of the rows that bring an account's cash and open quantities.
CASH, HELD = "cash", "held"

_FOLD_IN = ["order_id", "user_id", "symbol", "effective_date", "side", "order_type", "quantity",
            "_fill_cents", "reason", "_opening"]
_DECISION = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("_refusal", T.StringType()),
    T.StructField("_cash_after_cents", T.LongType()),
    T.StructField("_lot_order_id", T.LongType()),
    T.StructField("_lot_quantity", T.LongType()),
    T.StructField("_lot_cents", T.LongType()),
    T.StructField("_lot_date", T.DateType()),
])


def _values(column: pa.Array) -> list:
    """The column as Python values, several times faster than ``to_pylist``."""
    return column.to_pandas(integer_object_nulls=True).tolist()


def _admission_fold(rule: str, carry: bool):
    """The per-partition fold over orders sorted by account; copies of an order are dropped.
    With ``carry``, each account's cash and open quantities at the end follow as further
    opening rows."""
    read = ["_opening", "user_id", "symbol", "side", "order_type", "quantity", "_fill_cents", "reason", "order_id"]
    if rule != FIFO:
        read.append("effective_date")
    decision = pa.schema([("status", pa.string()), ("_refusal", pa.string()), ("_cash_after_cents", pa.int64()),
                          ("_lot_order_id", pa.int64()), ("_lot_quantity", pa.int64()), ("_lot_cents", pa.int64()),
                          ("_lot_date", pa.date32())])

    def fold(batches):
        account = cash = schema = None
        last = object()
        held: dict = {}
        lots: dict = {}

        def closing():
            rows = [{"user_id": account, "_opening": HELD, "symbol": s, "quantity": q} for s, q in held.items() if q]
            if cash is not None:
                rows.append({"user_id": account, "_opening": CASH, "quantity": cash})
            return rows

        for batch in batches:
            schema = schema or pa.schema([*batch.schema, *decision])
            statuses, refusals, balances, closed_lots, closed = [], [], [], [], []
            for opening, user, s, side, kind, q, fill, refusal, oid, *day in zip(
                    *(_values(batch.column(c)) for c in read), strict=True):
                if user != account:
                    if carry:
                        closed += closing()
                    account, cash, held, lots, last = user, None, {}, {}, object()
                status, after, lot = "rejected", None, None
                if opening is not None:
                    status = None
                    if opening == CASH:
                        cash = q
                    else:
                        held[s] = q
                elif oid == last:
                    status = refusal = None
                elif refusal is not None:
                    pass
                elif cash is None:
                    refusal = "unknown_account"
                elif fill is None:
                    refusal = "no_bar"
                elif side == "buy":
                    if cash < fill * q:
                        refusal = "insufficient_cash"
                    elif kind == "limit":
                        status = "pending"
                    else:
                        status = "filled"
                        cash = after = cash - fill * q
                        if rule == FIFO:
                            held[s] = held.get(s, 0) + q
                        else:
                            lots.setdefault(s, deque()).append((oid, q, fill, *day))
                elif kind == "limit":
                    refusal = "limit_sell"
                elif rule == FIFO:
                    if held.get(s, 0) >= q:
                        status = "filled"
                        cash = after = cash + fill * q
                        held[s] -= q
                    else:
                        refusal = "insufficient_position"
                elif lots.get(s):
                    lot = lots[s].popleft()
                    status = "filled"
                    cash = after = cash + fill * lot[1]
                else:
                    refusal = "no_open_lot"
                if opening is None:
                    last = oid
                statuses.append(status)
                refusals.append(refusal)
                balances.append(after)
                if rule != FIFO:
                    closed_lots.append(lot or (None,) * 4)
            if statuses:
                lot_columns = zip(*closed_lots, strict=True) if closed_lots else [[None] * len(statuses)] * 4
                columns = [pa.array(c, f.type)
                           for c, f in zip([statuses, refusals, balances, *lot_columns], decision, strict=True)]
                rows = pa.RecordBatch.from_arrays([*batch.columns, *columns], schema=schema)
                yield rows.filter(columns[0].is_valid())
            if closed:
                yield pa.RecordBatch.from_pylist(closed, schema=schema)
        if carry and schema is not None:
            yield pa.RecordBatch.from_pylist(closing(), schema=schema)

    return fold


def _fold(orders: DataFrame, rule: str, carry: bool = False) -> DataFrame:
    sorted_orders = spread(orders, "user_id").sortWithinPartitions(
        "user_id", F.col("_opening").isNull(), "effective_date", "order_id")
    return sorted_orders.mapInArrow(_admission_fold(rule, carry), T.StructType([*orders.schema, *_DECISION]))


def _with_segments(orders: DataFrame, rows: int) -> DataFrame:
    """``orders`` with ``_segment``, which rises with date and order id within an
    account and holds about ``rows`` orders.  Only counts per day pass through one
    task; a day with more orders is cut by order id.  Undated orders come first."""
    orders = orders.drop("_segment").withColumn("_day", F.coalesce("effective_date", F.lit("0001-01-01").cast("date")))
    days = orders.groupBy("user_id", "_day").agg(
        F.count("*").alias("_n"), F.min("order_id").alias("_low"), F.max("order_id").alias("_high"))
    before = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    part = F.expr(f"cast((order_id - _low) * (_n div {rows} + 1.0D) / (_high - _low + 1) as bigint)")
    cut = orders.join(days, ["user_id", "_day"]).withColumn("_segment", F.expr(f"_before div {rows}") + part)
    return cut.select(*[c for c in orders.columns if c != "_day"], "_segment")


def _admit_segments(orders: DataFrame, openings: DataFrame, rows: int) -> DataFrame:
    """Admission of accounts with long histories, one segment of each account after another.

    Whether an order is filled depends on all before it, so a segment starts from the cash
    and open quantities that the one before it left.  Each order is decided once, and no
    task holds more than a segment of an account.
    """
    spark = orders.sparkSession
    cut, done = new_run_dir(spark, "order-segments"), new_run_dir(spark, "segment-admission")
    segments = _with_segments(orders, rows)
    spread(segments, "user_id", "_segment").write.partitionBy("_segment").parquet(cut)
    segments = spark.read.schema(segments.schema).parquet(cut)
    last = segments.agg(F.max("_segment")).first()[0]
    for k in range(-1 if last is None else last + 1):
        now = segments.where(F.col("_segment") == k).drop("_segment")
        decided = _fold(now.unionByName(openings, allowMissingColumns=True), FIFO, carry=True)
        decided.write.parquet(f"{done}/_k={k}")
        openings = spark.read.schema(decided.schema).parquet(f"{done}/_k={k}").where("_opening is not null").select(
            *openings.columns)
    return spark.read.schema(decided.schema).parquet(*[f"{done}/_k={k}" for k in range(last + 1)]).where(
        "_opening is null")


def _cents(c) -> F.Column:
    return (F.col(c) * 100).cast("bigint") if isinstance(c, str) else (c * 100).cast("bigint")


def _money(cents: str) -> F.Column:
    return (F.col(cents).cast("decimal(20,0)") / 100).cast("decimal(18,2)")


def admit(orders: DataFrame, accounts: DataFrame, bars: DataFrame, rule: str = FIFO,
          segment_rows: int = 1_000_000, check: Callable[[DataFrame], DataFrame] = check_orders,
          keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate (with ``check``), price and admit every order of the log.

    Returns one row per ``order_id`` with ``user_id, symbol, effective_date,
    side, order_type, quantity, fill_price, status, reason`` and, for filled
    orders, ``cash_after``; under the ``oldest_lot`` rule a filled sell also
    carries the lot it closed (``lot_order_id, lot_quantity, lot_price,
    lot_date``).  The columns named in ``keep`` are taken over from ``orders``.

    Accounts with more than ``segment_rows`` orders are admitted in segments of
    about that size, except under ``oldest_lot``, whose state is all open lots.
    """
    def prepared(orders: DataFrame) -> DataFrame:
        ok = F.col("ok")
        return price_orders(check(orders), bars).select(
            "order_id", "user_id", "symbol", F.when(ok, F.col("effective_date")).alias("effective_date"),
            "side", "order_type", "quantity", F.when(ok, _cents("fill_price")).alias("_fill_cents"), "reason",
            F.lit(None).cast("string").alias("_opening"), *keep)

    openings = accounts.where("total_invest is not null").select(
        "user_id", F.lit(None).cast("string").alias("symbol"), _cents("total_invest").alias("quantity"),
        F.lit(CASH).alias("_opening"))
    busy = []
    if rule == FIFO:
        counts = orders.groupBy("user_id").count().where(F.col("count") > segment_rows)
        busy = [row.user_id for row in counts.where("user_id is not null").collect()]
    if busy:
        long = F.coalesce(F.col("user_id").isin(busy), F.lit(False))
        folded = _fold(prepared(orders.where(~long)).unionByName(openings.where(~long), allowMissingColumns=True), rule)
        priced = materialize(prepared(orders.where(long)), "busy-orders")  # read twice to be cut into segments
        folded = folded.unionByName(_admit_segments(priced, openings.where(long), segment_rows))
    else:
        folded = _fold(prepared(orders).unionByName(openings, allowMissingColumns=True), rule)
    return folded.select(
        "order_id", "user_id", "symbol", "effective_date", "side", "order_type", "quantity",
        _money("_fill_cents").alias("fill_price"),
        "status", F.col("_refusal").alias("reason"), _money("_cash_after_cents").alias("cash_after"),
        F.col("_lot_order_id").alias("lot_order_id"), F.col("_lot_quantity").alias("lot_quantity"),
        _money("_lot_cents").alias("lot_price"), F.col("_lot_date").alias("lot_date"), *keep)


ADMITTED_COLUMNS = ["order_id", "user_id", "symbol", "effective_date", "side", "order_type", "quantity",
                    "fill_price", "status", "reason"]


def cash_balance(admitted: DataFrame) -> DataFrame:
    """Running cash after every filled order."""
    return (admitted.filter(F.col("status") == "filled")
            .select("user_id", "order_id", "effective_date", "cash_after"))


def fifo_match(admitted: DataFrame) -> DataFrame:
    """FIFO pieces of every filled sale, plus each buy's open rest.

    Per account and symbol, buys and sells get cumulative-quantity end
    points.  Between consecutive distinct end points every unit belongs to
    exactly one buy (the first whose end is at or after it) and at most one
    sell, so one window over the merged end points assigns all pieces.
    """
    filled = admitted.filter(F.col("status") == "filled")
    key = ["user_id", "symbol"]
    w = Window.partitionBy(*key).orderBy("effective_date", "order_id").rowsBetween(Window.unboundedPreceding, 0)
    is_buy = F.col("side") == "buy"
    lot = F.struct(F.col("order_id").alias("id"), F.col("effective_date").alias("d"), F.col("fill_price").alias("p"))
    none = F.lit(None).cast("struct<id:bigint,d:date,p:decimal(18,2)>")
    ends = filled.select(
        *key,
        F.when(is_buy, F.sum(F.when(is_buy, F.col("quantity")).otherwise(0)).over(w))
        .otherwise(F.sum(F.when(is_buy, 0).otherwise(F.col("quantity"))).over(w)).alias("pos"),
        F.when(is_buy, lot).otherwise(none).alias("b"),
        F.when(is_buy, none).otherwise(lot).alias("s"))
    # where a buy and a sell end together, the second of the two rows knows both and takes the quantity
    down = Window.partitionBy(*key).orderBy(F.col("pos").desc(), F.col("b").isNull())
    so_far = down.rowsBetween(Window.unboundedPreceding, 0)
    pieces = ends.select(
        *key, (F.col("pos") - F.coalesce(F.lead("pos").over(down), F.lit(0))).cast("bigint").alias("quantity"),
        F.last("b", ignorenulls=True).over(so_far).alias("b"),
        F.last("s", ignorenulls=True).over(so_far).alias("s")).filter("quantity > 0 and b is not null")
    return pieces.select(*key, F.col("b.id").alias("buy_order_id"), F.col("s.id").alias("sell_order_id"), "quantity",
                         F.col("b.d").alias("buy_date"), F.col("b.p").alias("buy_price"),
                         F.col("s.d").alias("sell_date"), F.col("s.p").alias("sell_price"))


def close_oldest_lot(admitted_oldest: DataFrame) -> DataFrame:
    """Lots closed under the oldest-lot rule (admission run with
    ``rule='oldest_lot'``)."""
    sold = admitted_oldest.filter((F.col("side") == "sell") & (F.col("status") == "filled"))
    return sold.select("user_id", "symbol", F.col("lot_order_id").alias("buy_order_id"),
                       F.col("order_id").alias("sell_order_id"), F.col("lot_quantity").alias("quantity"),
                       F.col("lot_price").alias("buy_price"), F.col("fill_price").alias("sell_price"),
                       F.col("effective_date").alias("sell_date"))


def simulator_lots(admitted_oldest: DataFrame) -> DataFrame:
    """Every lot bought under the oldest-lot rule, with the sale that closed it whole,
    its profit and profit rate in percent; these are null while the lot is open."""
    filled = admitted_oldest.where("status = 'filled'")
    bought = filled.where("side = 'buy'").select(
        "user_id", "symbol", F.col("order_id").alias("buy_order_id"), "quantity",
        F.col("effective_date").alias("buy_date"), F.col("fill_price").alias("buy_price"))
    sold = filled.where("side = 'sell'").select(
        F.col("lot_order_id").alias("buy_order_id"), F.col("order_id").alias("sell_order_id"),
        F.col("effective_date").alias("sell_date"), F.col("fill_price").alias("sell_price"))
    lots = bought.join(sold, "buy_order_id", "left")
    profits = realized_pnl(lots).select("buy_order_id", "profit", "profit_rate")
    return lots.join(profits, "buy_order_id", "left")


def simulator_statement(admitted_oldest: DataFrame, lots: DataFrame, accounts: DataFrame,
                        bars: DataFrame) -> DataFrame:
    """Lots bought and closed, realised profit, cash and values of every account."""
    moved = admitted_oldest.withColumn("quantity", F.coalesce("lot_quantity", "quantity"))
    counts = lots.groupBy("user_id").agg(
        F.count("*").alias("filled_buys"), F.count("sell_order_id").alias("closed_lots"),
        F.sum("profit").alias("realized_profit"))
    values = settle(moved, lots, accounts, bars).join(counts, "user_id", "left")
    return values.select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("filled_buys", "closed_lots")],
        F.coalesce("realized_profit", F.lit(0)).cast("decimal(18,2)").alias("realized_profit"),
        "cash", "stock_value", "total_value", "profit")


def realized_pnl(pieces: DataFrame) -> DataFrame:
    """Profit and profit rate of every sold piece."""
    sold = pieces.filter(F.col("sell_order_id").isNotNull())
    profit = ((F.col("sell_price") - F.col("buy_price")) * F.col("quantity")).cast("decimal(18,2)")
    cost = F.col("buy_price") * F.col("quantity")
    rate = F.when(cost == 0, F.lit(0.0)).otherwise(F.round(100 * profit / cost, 2).cast("double"))
    return sold.select("buy_order_id", "sell_order_id", "user_id", "symbol", "quantity",
                       profit.alias("profit"), rate.alias("profit_rate"))


def open_lots(pieces: DataFrame) -> DataFrame:
    """Filled, unsold lot rests, ``lot_rank`` 1 the oldest per account and symbol."""
    rest = pieces.filter(F.col("sell_order_id").isNull())
    w = Window.partitionBy("user_id", "symbol").orderBy("buy_date", "buy_order_id")
    return rest.select("user_id", "symbol", "buy_order_id", "buy_date", "buy_price",
                       F.col("quantity").alias("open_quantity"),
                       F.row_number().over(w).cast("int").alias("lot_rank"))


def position(lots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Open quantity and number of held symbols for every account."""
    agg = lots.groupBy("user_id").agg(F.sum("open_quantity").alias("position"),
                                      F.count_distinct("symbol").alias("symbols_held"))
    out = accounts.select("user_id").join(agg, "user_id", "left")
    return out.select("user_id", F.coalesce("position", F.lit(0)).cast("bigint").alias("position"),
                      F.coalesce("symbols_held", F.lit(0)).cast("bigint").alias("symbols_held"))


def average_cost(lots: DataFrame) -> DataFrame:
    """Quantity-weighted average buy price of open lots per account and symbol."""
    agg = lots.groupBy("user_id", "symbol").agg(
        F.sum("open_quantity").alias("open_quantity"),
        F.sum(F.col("open_quantity") * F.col("buy_price")).alias("_amount"))
    return agg.select("user_id", "symbol", "open_quantity",
                      (F.col("_amount").cast("double") / F.col("open_quantity")).alias("avg_cost"))


def order_history(admitted: DataFrame) -> DataFrame:
    """Admission status of each order, ``rank`` 1 the account's newest submission.
    Needs the orders' ``created_at`` (see ``keep`` in :func:`admit`)."""
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("order_id").desc())
    return admitted.select("user_id", "order_id", "created_at", "symbol", "side", "status",
                           F.row_number().over(w).cast("int").alias("rank"))


def holdings_statement(pieces: DataFrame, admitted: DataFrame, accounts: DataFrame) -> DataFrame:
    """Printable lot statement: sold pieces, open rests and pending buys."""
    lots = pieces.select("user_id", "buy_order_id", "sell_order_id", "buy_date", "buy_price", "quantity",
                         "sell_date", "sell_price",
                         F.when(F.col("sell_order_id").isNotNull(), "sold").otherwise("holding").alias("state"))
    pending = (admitted.filter((F.col("status") == "pending") & (F.col("side") == "buy"))
               .select("user_id", F.col("order_id").alias("buy_order_id"),
                       F.lit(None).cast("bigint").alias("sell_order_id"),
                       F.col("effective_date").alias("buy_date"), F.col("fill_price").alias("buy_price"),
                       "quantity", F.lit(None).cast("date").alias("sell_date"),
                       F.lit(None).cast("decimal(18,2)").alias("sell_price"), F.lit("pending").alias("state")))
    allx = lots.unionByName(pending).join(accounts.select("user_id", "username"), "user_id", "left")
    return allx.select(
        "user_id", "username", "buy_order_id", "sell_order_id", "state",
        F.date_format("buy_date", "yyyy-MM-dd").alias("buy_date"),
        "quantity",
        F.coalesce(F.date_format("sell_date", "yyyy-MM-dd"), F.lit("-")).alias("sell_date"),
        F.coalesce(F.col("sell_price").cast("decimal(18,2)").cast("string"), F.lit("-")).alias("sell_price"),
        F.col("buy_price").cast("decimal(18,2)").cast("string").alias("buy_price"),
    ).select("user_id", "username", "buy_order_id", "sell_order_id", "state", "buy_date", "buy_price",
             "quantity", "sell_date", "sell_price")


def settle(admitted: DataFrame, pieces: DataFrame, accounts: DataFrame, bars: DataFrame) -> DataFrame:
    """Cash, position, stock value, total value and profit of every account."""
    from barflow.operators.series import latest_close
    filled = admitted.filter(F.col("status") == "filled")
    signed = F.when(F.col("side") == "buy", -1).otherwise(1) * F.col("fill_price") * F.col("quantity")
    flows = filled.groupBy("user_id").agg(F.sum(signed).alias("_flow"))
    rest = pieces.filter(F.col("sell_order_id").isNull())
    held = rest.groupBy("user_id", "symbol").agg(F.sum("quantity").alias("_q"))
    price = latest_close(bars).select("symbol", F.col("close").cast("decimal(18,4)").alias("_px"))
    valued = held.join(price, "symbol", "left").groupBy("user_id").agg(
        F.sum("_q").alias("position"), F.sum(F.coalesce(F.col("_q") * F.col("_px"), F.lit(0))).alias("_sv"))
    acct = accounts.select("user_id", "total_invest")
    out = acct.join(flows, "user_id", "left").join(valued, "user_id", "left")
    cash = (F.col("total_invest") + F.coalesce(F.col("_flow"), F.lit(0))).cast("decimal(18,2)")
    stock = F.round(F.coalesce(F.col("_sv"), F.lit(0)), 2).cast("decimal(18,2)")
    out = out.select("user_id", "total_invest", cash.alias("cash"),
                     F.coalesce("position", F.lit(0)).cast("bigint").alias("position"), stock.alias("stock_value"))
    out = out.withColumn("total_value", (F.col("cash") + F.col("stock_value")).cast("decimal(18,2)"))
    out = out.withColumn("profit", (F.col("total_value") - F.col("total_invest")).cast("decimal(18,2)"))
    rate = F.when(F.col("total_invest") > 0,
                  F.round(100 * F.col("profit") / F.col("total_invest"), 2).cast("double")).otherwise(0.0)
    return out.select("user_id", "cash", "position", "stock_value", "total_value", "profit",
                      rate.alias("profit_rate"))


def account_activity(admitted: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account: filled buys and sells, pending and rejected orders, and
    the value bought and sold at fill prices."""
    filled = F.col("status") == "filled"
    value = F.col("fill_price") * F.col("quantity")
    agg = admitted.groupBy("user_id").agg(
        F.count_if(filled & (F.col("side") == "buy")).alias("buys"),
        F.count_if(filled & (F.col("side") == "sell")).alias("sells"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.sum(F.when(filled & (F.col("side") == "buy"), value)).alias("_bought"),
        F.sum(F.when(filled & (F.col("side") == "sell"), value)).alias("_sold"))
    out = accounts.select("user_id").join(agg, "user_id", "left")
    zero = F.lit(0)
    return out.select(
        "user_id", *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("buys", "sells", "pending", "rejected")],
        F.coalesce("_bought", zero).cast("decimal(18,2)").alias("bought_value"),
        F.coalesce("_sold", zero).cast("decimal(18,2)").alias("sold_value"))
