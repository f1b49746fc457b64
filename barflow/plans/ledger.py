"""Order and ledger jobs over the order log, accounts and bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import ledger as lg
from barflow.operators import orders as od
from barflow.operators import portfolio
from barflow.session import materialize, table_dir
from barflow.sources import store
from barflow.sources.tables import read_table, scan_bars


def _orders(spark, d):
    return read_table(spark, d, "trade_orders")


def _accounts(spark, d):
    return read_table(spark, d, "accounts")


def _priced(spark, d):
    checked = od.validate_orders(_orders(spark, d))
    return od.price_orders(checked.filter("ok"), scan_bars(spark, d))


def _admitted(spark, d, rule=lg.FIFO, keep=()):
    return lg.admit(_orders(spark, d), _accounts(spark, d), scan_bars(spark, d), rule, keep=keep)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised orders marked valid or with their first rejection reason."""
    return od.validate_orders(_orders(spark, data_dir)).select(
        "order_id", "user_id", "symbol", "side", "order_type", "ok", "reason")


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective date, fill price and cost of every valid order."""
    return _priced(spark, data_dir).select("order_id", "effective_date", "fill_price", "cost")


def limit_fill_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each valid order's price lies in its next bar's range."""
    return od.limit_fill_check(_priced(spark, data_dir), scan_bars(spark, data_dir))


def _buys(spark, d):
    p = _priced(spark, d)
    return p.filter((F.col("side") == "buy") & F.col("effective_date").isNotNull())


def bracket_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop, take-profit or period-end exit of every valid buy."""
    return od.bracket_exit(_buys(spark, data_dir), scan_bars(spark, data_dir))


def holding_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates and closes over every valid buy's holding period."""
    return od.holding_path(_buys(spark, data_dir), scan_bars(spark, data_dir))


def admit_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential admission of every order against cash and holdings; rejected
    orders are stored apart with their reason."""
    paths = publish_admitted(_admitted(spark, data_dir), table_dir(spark, "orders"))
    return spark.read.parquet(paths["admitted"]).select(*lg.ADMITTED_COLUMNS)


def cash_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running cash after each filled order."""
    return lg.cash_balance(_admitted(spark, data_dir))


def fifo_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """FIFO pieces of filled sales and open lot rests."""
    return lg.fifo_match(_admitted(spark, data_dir))


def close_oldest_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots closed under the oldest-lot sell rule."""
    return lg.close_oldest_lot(_admitted(spark, data_dir, lg.OLDEST_LOT))


def realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and profit rate of each sold piece."""
    return lg.realized_pnl(lg.fifo_match(_admitted(spark, data_dir)))


def open_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open lot rests, oldest first."""
    return lg.open_lots(lg.fifo_match(_admitted(spark, data_dir)))


def position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open quantity and held symbols of every account."""
    lots = lg.open_lots(lg.fifo_match(_admitted(spark, data_dir)))
    return lg.position(lots, _accounts(spark, data_dir))


def average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average buy price of open lots per account and symbol."""
    return lg.average_cost(lg.open_lots(lg.fifo_match(_admitted(spark, data_dir))))


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their status, newest submission first per account."""
    return lg.order_history(_admitted(spark, data_dir, keep=("created_at",)))


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled, pending and rejected order counts and traded value per account."""
    return lg.account_activity(_admitted(spark, data_dir), _accounts(spark, data_dir))


def _admitted_table(spark, d):
    """Admitted orders written once to the shared folder, for jobs that read
    them along several paths (the fold then runs once)."""
    return materialize(_admitted(spark, d), "admitted_orders")


def holdings_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable lot statement of every account."""
    admitted = _admitted_table(spark, data_dir)
    return lg.holdings_statement(lg.fifo_match(admitted), admitted, _accounts(spark, data_dir))


def _history(spark, d, places=False):
    return portfolio.portfolio_history(_admitted_table(spark, d), _accounts(spark, d), scan_bars(spark, d), places)


def portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash, stock value and total value of every account by day."""
    return _history(spark, data_dir)


def account_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, worst drawdown, volatility and Sharpe ratio of every account."""
    return portfolio.account_performance(_history(spark, data_dir, places=True), _accounts(spark, data_dir))


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account's open lots would lose in a day, by all past days' returns."""
    lots = materialize(lg.open_lots(lg.fifo_match(_admitted(spark, data_dir))), "open-lots")
    return portfolio.portfolio_risk(lots, scan_bars(spark, data_dir))


def publish_admitted(orders: DataFrame, root: str) -> dict[str, str]:
    """Publish admission results and, apart, the rejected orders with their reason."""
    path = store.publish(orders, f"{root}/admitted")
    rejected = orders.sparkSession.read.parquet(path).filter(F.col("status") == "rejected")
    return {"admitted": path, "rejected": store.publish(rejected.select("order_id", "user_id", "reason"), f"{root}/rejected")}


def run_settlement(spark: SparkSession, orders: DataFrame, accounts: DataFrame, bars: DataFrame,
                   root: str) -> dict[str, str]:
    """Settle an order log: publish admitted orders, quarantined rejections,
    the lot table and the per-account statement under ``root``.

    Admitted orders are written once and read back, so the fold runs once
    and later steps start from the written table rather than its lineage.
    """
    out = publish_admitted(lg.admit(orders, accounts, bars), root)
    admitted = spark.read.parquet(out["admitted"])
    lots_path = store.publish(lg.fifo_match(admitted), f"{root}/lots")
    lots = spark.read.parquet(lots_path)
    out["lots"] = lots_path
    out["statement"] = store.publish(lg.settle(admitted, lots, accounts, bars), f"{root}/statement")
    return out


def settle_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's cash, position, values and profit after settling the log."""
    root = table_dir(spark, "settlement")
    out = run_settlement(spark, _orders(spark, data_dir), _accounts(spark, data_dir),
                         scan_bars(spark, data_dir), root)
    return spark.read.parquet(out["statement"])


def settle_simulator_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement of every account in the historical simulator, where limit orders fill
    at once and a sale closes the oldest lot whole.  Rejected orders are stored apart with
    their reason, and every lot with its sale and profit."""
    root = table_dir(spark, "simulator")
    accounts, bars = _accounts(spark, data_dir), scan_bars(spark, data_dir)
    decided = lg.admit(_orders(spark, data_dir), accounts, bars, lg.OLDEST_LOT, check=od.check_simulator_orders)
    admitted = spark.read.parquet(publish_admitted(decided, root)["admitted"])
    lots = spark.read.parquet(store.publish(lg.simulator_lots(admitted), f"{root}/lots"))
    return lg.simulator_statement(admitted, lots, accounts, bars)


# --- SQL statements of the same results -------------------------------------

_STRIP = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"

SUBMITTED_CTE = f"""
o1 AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id) AS dup FROM trade_orders) WHERE dup = 1),
o2 AS (
  SELECT order_id, user_id, symbol, date, COALESCE(lower({_STRIP.format(c='side')}), 'buy') AS side,
         COALESCE(lower({_STRIP.format(c='order_type')}), 'market') AS order_type, quantity, price,
         stop_loss, take_profit, close_date, route, created_at
  FROM o1)"""

CHECKED_CTE = SUBMITTED_CTE + """,
checked AS (
  SELECT *, CASE WHEN side NOT IN ('buy', 'sell') THEN 'unknown_side'
                 WHEN order_type NOT IN ('market', 'limit') THEN 'unknown_type'
                 WHEN quantity IS NULL OR quantity <= 0 OR quantity % 100 <> 0 THEN 'bad_quantity'
                 WHEN route = 'sim' AND date IS NULL THEN 'no_date'
                 WHEN order_type = 'limit' AND (price IS NULL OR price <= 0) THEN 'no_limit_price' END AS reason
  FROM o2),
lc AS (SELECT symbol, MAX(date) AS ld FROM bars WHERE close IS NOT NULL GROUP BY symbol),
priced AS (
  SELECT c.*, COALESCE(c.date, lc.ld) AS effective_date,
         CAST(COALESCE(CASE WHEN c.price > 0 THEN c.price END, CAST(b.close AS DECIMAL(18, 2))) AS DECIMAL(18, 2))
           AS fill_price
  FROM checked c LEFT JOIN lc ON lc.symbol = c.symbol
  LEFT JOIN bars b ON b.symbol = c.symbol AND b.date = COALESCE(c.date, lc.ld)
  WHERE c.reason IS NULL)"""

VALIDATE_ORDERS_SQL = "WITH " + CHECKED_CTE + """
SELECT order_id, user_id, symbol, side, order_type, reason IS NULL AS ok, reason FROM checked"""

PRICE_ORDERS_SQL = "WITH " + CHECKED_CTE + """
SELECT order_id, effective_date, fill_price, TRY_CAST(fill_price * quantity AS DECIMAL(18, 2)) AS cost FROM priced"""

LIMIT_FILL_CHECK_SQL = "WITH " + CHECKED_CTE + """,
nb AS (
  SELECT p.order_id, p.price,
         (SELECT MIN(b.date) FROM bars b WHERE b.symbol = p.symbol AND b.date >= p.effective_date) AS bar_date,
         p.symbol
  FROM priced p)
SELECT nb.order_id, nb.bar_date,
       CASE WHEN nb.price IS NULL OR nb.price <= 0 THEN TRUE
            WHEN b.low IS NOT NULL AND b.high IS NOT NULL THEN b.low <= CAST(nb.price AS DOUBLE) AND CAST(nb.price AS DOUBLE) <= b.high
       END AS fills
FROM nb LEFT JOIN bars b ON b.symbol = nb.symbol AND b.date = nb.bar_date"""

PERIODS_CTE = CHECKED_CTE + """,
buys AS (
  SELECT order_id, symbol, effective_date, close_date, stop_loss, take_profit FROM priced
  WHERE side = 'buy' AND effective_date IS NOT NULL),
lb AS (SELECT symbol, MAX(date) AS last_bar FROM bars GROUP BY symbol),
per AS (
  SELECT o.*, b.date, b.low, b.high, b.close FROM buys o LEFT JOIN lb ON lb.symbol = o.symbol
  JOIN bars b ON b.symbol = o.symbol AND b.date >= o.effective_date AND b.date <= COALESCE(o.close_date, lb.last_bar))"""

BRACKET_EXIT_SQL = "WITH " + PERIODS_CTE + """,
ag AS (
  SELECT order_id, MIN(date) FILTER (WHERE low <= stop_loss OR high >= take_profit) AS td, MAX(date) AS zd
  FROM per GROUP BY order_id)
SELECT o.order_id, COALESCE(ag.td, ag.zd) AS exit_date,
  CASE WHEN ag.td IS NOT NULL AND t.low <= o.stop_loss THEN LEAST(GREATEST(o.stop_loss, t.low), t.high)
       WHEN ag.td IS NOT NULL THEN LEAST(GREATEST(o.take_profit, t.low), t.high)
       ELSE z.close END AS exit_price,
  CASE WHEN ag.td IS NOT NULL AND t.low <= o.stop_loss THEN 'stop' WHEN ag.td IS NOT NULL THEN 'take'
       WHEN ag.zd IS NOT NULL THEN 'close' ELSE 'no_bar' END AS exit_reason
FROM buys o LEFT JOIN ag ON ag.order_id = o.order_id
LEFT JOIN bars t ON t.symbol = o.symbol AND t.date = ag.td
LEFT JOIN bars z ON z.symbol = o.symbol AND z.date = ag.zd"""

HOLDING_PATH_SQL = "WITH " + PERIODS_CTE + """,
pa AS (SELECT order_id, LIST({'date': date, 'close': close} ORDER BY date) AS path FROM per GROUP BY order_id)
SELECT o.order_id, COALESCE(pa.path, []) AS path, CAST(COALESCE(len(pa.path), 0) AS INTEGER) AS n_bars
FROM buys o LEFT JOIN pa ON pa.order_id = o.order_id"""


def _fold_cte(rule: str) -> str:
    if rule == "fifo":
        state_type, state0 = "MAP(VARCHAR, BIGINT)", "MAP {}"
        sell_ok = "COALESCE(f.held[r.symbol], 0) >= r.quantity"
        sell_fail = "'insufficient_position'"
        sell_cash = "x.fc * x.quantity"
        buy_state = ("map_concat(held, MAP([symbol], [COALESCE(held[symbol], 0) + quantity]))")
        sell_state = "map_concat(held, MAP([symbol], [COALESCE(held[symbol], 0) - quantity]))"
        lot = "CAST(NULL AS STRUCT(s VARCHAR, id BIGINT, q BIGINT, c BIGINT, d DATE))"
    else:
        state_type = "STRUCT(s VARCHAR, id BIGINT, q BIGINT, c BIGINT, d DATE)[]"
        state0 = "[]"
        sell_ok = "len(list_filter(f.held, lambda e: e.s = r.symbol)) > 0"
        sell_fail = "'no_open_lot'"
        sell_cash = "x.fc * x.lot.q"
        buy_state = "list_append(held, {'s': symbol, 'id': order_id, 'q': quantity, 'c': fc, 'd': effective_date})"
        sell_state = "list_filter(held, lambda e: e.id <> lot.id)"
        lot = "list_filter(f.held, lambda e: e.s = r.symbol)[1]"
    return f"""
acct AS (SELECT user_id, CAST(total_invest * 100 AS BIGINT) AS cash0 FROM accounts),
pre AS (
  SELECT p.*, CASE WHEN a.user_id IS NULL THEN 'unknown_account' WHEN p.fill_price IS NULL THEN 'no_bar' END
           AS early, a.cash0
  FROM priced p LEFT JOIN acct a ON a.user_id = p.user_id),
run AS (
  SELECT order_id, user_id, symbol, effective_date, side, order_type, quantity,
         CAST(fill_price * 100 AS BIGINT) AS fc, cash0,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY effective_date, order_id) AS rn
  FROM pre WHERE early IS NULL),
fold AS (
  SELECT user_id, CAST(0 AS BIGINT) AS rn, ANY_VALUE(cash0) AS cash, CAST({state0} AS {state_type}) AS held,
         CAST(NULL AS BIGINT) AS order_id, CAST(NULL AS VARCHAR) AS status, CAST(NULL AS VARCHAR) AS reason,
         CAST(NULL AS BIGINT) AS cash_after,
         CAST(NULL AS STRUCT(s VARCHAR, id BIGINT, q BIGINT, c BIGINT, d DATE)) AS lot
  FROM run GROUP BY user_id
  UNION ALL
  SELECT user_id, rn,
    CASE WHEN st = 'filled' AND side = 'buy' THEN cash - fc * quantity
         WHEN st = 'filled' THEN cash + {sell_cash} ELSE cash END,
    CASE WHEN st = 'filled' AND side = 'buy' THEN {buy_state}
         WHEN st = 'filled' THEN {sell_state} ELSE held END,
    order_id, st, rs,
    CASE WHEN st = 'filled' AND side = 'buy' THEN cash - fc * quantity
         WHEN st = 'filled' THEN cash + {sell_cash} END,
    CASE WHEN st = 'filled' AND side = 'sell' THEN lot END
  FROM (
    SELECT f.user_id, r.rn, f.cash, f.held, r.order_id, r.symbol, r.side, r.quantity, r.fc, r.effective_date,
      {lot} AS lot,
      CASE WHEN r.side = 'buy' THEN CASE WHEN f.cash < r.fc * r.quantity THEN 'rejected'
                                         WHEN r.order_type = 'limit' THEN 'pending' ELSE 'filled' END
           WHEN r.order_type = 'limit' THEN 'rejected'
           WHEN {sell_ok} THEN 'filled' ELSE 'rejected' END AS st,
      CASE WHEN r.side = 'buy' THEN CASE WHEN f.cash < r.fc * r.quantity THEN 'insufficient_cash' END
           WHEN r.order_type = 'limit' THEN 'limit_sell'
           WHEN {sell_ok} THEN NULL ELSE {sell_fail} END AS rs
    FROM fold f JOIN run r ON r.user_id = f.user_id AND r.rn = f.rn + 1) x),
admitted AS (
  SELECT p.order_id, p.user_id, p.symbol, p.effective_date, p.side, p.order_type, p.quantity, p.fill_price,
         f.status, f.reason, CAST(f.cash_after AS DECIMAL(38, 0)) / 100 AS cash_after, f.lot
  FROM fold f JOIN pre p ON p.order_id = f.order_id
  UNION ALL
  SELECT order_id, user_id, symbol, effective_date, side, order_type, quantity, fill_price,
         'rejected', early, NULL, NULL FROM pre WHERE early IS NOT NULL
  UNION ALL
  SELECT order_id, user_id, symbol, NULL, side, order_type, quantity, NULL, 'rejected', reason, NULL, NULL
  FROM checked WHERE reason IS NOT NULL)"""


ADMIT_CTE = "WITH RECURSIVE " + CHECKED_CTE + "," + _fold_cte("fifo")
ADMIT_OLDEST_CTE = "WITH RECURSIVE " + CHECKED_CTE + "," + _fold_cte("oldest")

ADMIT_ORDERS_SQL = ADMIT_CTE + """
SELECT order_id, user_id, symbol, effective_date, side, order_type, quantity, fill_price, status, reason
FROM admitted"""

CASH_BALANCE_SQL = ADMIT_CTE + """
SELECT user_id, order_id, effective_date, CAST(cash_after AS DECIMAL(18, 2)) AS cash_after
FROM admitted WHERE status = 'filled'"""

FIFO_CTE = """,
fl AS (SELECT * FROM admitted WHERE status = 'filled'),
bc AS (
  SELECT user_id, symbol, order_id, effective_date, fill_price, SUM(quantity) OVER w AS be,
         SUM(quantity) OVER w - quantity AS bs
  FROM fl WHERE side = 'buy'
  WINDOW w AS (PARTITION BY user_id, symbol ORDER BY effective_date, order_id ROWS UNBOUNDED PRECEDING)),
sc AS (
  SELECT user_id, symbol, order_id, effective_date, fill_price, SUM(quantity) OVER w AS se,
         SUM(quantity) OVER w - quantity AS ss
  FROM fl WHERE side = 'sell'
  WINDOW w AS (PARTITION BY user_id, symbol ORDER BY effective_date, order_id ROWS UNBOUNDED PRECEDING)),
tot AS (SELECT user_id, symbol, MAX(se) AS sold FROM sc GROUP BY user_id, symbol),
pieces AS (
  SELECT b.user_id, b.symbol, b.order_id AS buy_order_id, s.order_id AS sell_order_id,
         CAST(LEAST(b.be, s.se) - GREATEST(b.bs, s.ss) AS BIGINT) AS quantity, b.effective_date AS buy_date,
         b.fill_price AS buy_price, s.effective_date AS sell_date, s.fill_price AS sell_price
  FROM bc b JOIN sc s ON s.user_id = b.user_id AND s.symbol = b.symbol AND s.ss < b.be AND b.bs < s.se
  UNION ALL
  SELECT b.user_id, b.symbol, b.order_id, NULL, CAST(b.be - GREATEST(b.bs, COALESCE(t.sold, 0)) AS BIGINT),
         b.effective_date, b.fill_price, NULL, NULL
  FROM bc b LEFT JOIN tot t ON t.user_id = b.user_id AND t.symbol = b.symbol
  WHERE b.be > COALESCE(t.sold, 0)),
lots AS (
  SELECT user_id, symbol, buy_order_id, buy_date, buy_price, quantity AS open_quantity,
         CAST(ROW_NUMBER() OVER (PARTITION BY user_id, symbol ORDER BY buy_date, buy_order_id) AS INTEGER)
           AS lot_rank
  FROM pieces WHERE sell_order_id IS NULL)"""


def _rate(p_cents: str, c_cents: str) -> str:
    """Half-up percentage to two places from integer cents."""
    return (f"CASE WHEN {c_cents} = 0 THEN 0.0 ELSE SIGN({p_cents}) * "
            f"((20000 * ABS(CAST({p_cents} AS HUGEINT)) + {c_cents}) // (2 * CAST({c_cents} AS HUGEINT))) / 100.0 END")


FIFO_MATCH_SQL = ADMIT_CTE + FIFO_CTE + "\nSELECT * FROM pieces"

CLOSE_OLDEST_LOT_SQL = ADMIT_OLDEST_CTE + """
SELECT user_id, symbol, lot.id AS buy_order_id, order_id AS sell_order_id, lot.q AS quantity,
       CAST(CAST(lot.c AS DECIMAL(38, 0)) / 100 AS DECIMAL(18, 2)) AS buy_price, fill_price AS sell_price,
       effective_date AS sell_date
FROM admitted WHERE side = 'sell' AND status = 'filled'"""

REALIZED_PNL_SQL = ADMIT_CTE + FIFO_CTE + f""",
pr AS (
  SELECT *, CAST((sell_price - buy_price) * quantity AS DECIMAL(18, 2)) AS profit,
         CAST(buy_price * 100 AS BIGINT) * quantity AS cost_cents
  FROM pieces WHERE sell_order_id IS NOT NULL)
SELECT buy_order_id, sell_order_id, user_id, symbol, quantity, profit,
       CAST({_rate('CAST(profit * 100 AS BIGINT)', 'cost_cents')} AS DOUBLE) AS profit_rate
FROM pr"""

OPEN_LOTS_SQL = ADMIT_CTE + FIFO_CTE + "\nSELECT * FROM lots"

POSITION_SQL = ADMIT_CTE + FIFO_CTE + """
SELECT a.user_id, CAST(COALESCE(SUM(l.open_quantity), 0) AS BIGINT) AS position,
       COUNT(DISTINCT l.symbol) AS symbols_held
FROM accounts a LEFT JOIN lots l ON l.user_id = a.user_id GROUP BY a.user_id"""

AVERAGE_COST_SQL = ADMIT_CTE + FIFO_CTE + """
SELECT user_id, symbol, CAST(SUM(open_quantity) AS BIGINT) AS open_quantity,
       CAST(SUM(open_quantity * buy_price) AS DOUBLE) / SUM(open_quantity) AS avg_cost
FROM lots GROUP BY user_id, symbol"""

ORDER_HISTORY_SQL = ADMIT_CTE + """
SELECT a.user_id, a.order_id, c.created_at, a.symbol, a.side, a.status,
       CAST(ROW_NUMBER() OVER (PARTITION BY a.user_id ORDER BY c.created_at DESC, a.order_id DESC) AS INTEGER) AS rank
FROM admitted a JOIN o1 c ON c.order_id = a.order_id"""

HOLDINGS_STATEMENT_SQL = ADMIT_CTE + FIFO_CTE + """,
allx AS (
  SELECT user_id, buy_order_id, sell_order_id, CASE WHEN sell_order_id IS NOT NULL THEN 'sold' ELSE 'holding' END
           AS state, buy_date, buy_price, quantity, sell_date, sell_price FROM pieces
  UNION ALL
  SELECT user_id, order_id, NULL, 'pending', effective_date, fill_price, quantity, NULL, NULL
  FROM admitted WHERE status = 'pending' AND side = 'buy')
SELECT x.user_id, a.username, x.buy_order_id, x.sell_order_id, x.state, strftime(x.buy_date, '%Y-%m-%d') AS buy_date,
       CAST(x.buy_price AS VARCHAR) AS buy_price, x.quantity,
       COALESCE(strftime(x.sell_date, '%Y-%m-%d'), '-') AS sell_date,
       COALESCE(CAST(x.sell_price AS VARCHAR), '-') AS sell_price
FROM allx x LEFT JOIN accounts a ON a.user_id = x.user_id"""

SETTLE_ORDER_LOG_SQL = ADMIT_CTE + FIFO_CTE + f""",
flows AS (
  SELECT user_id, SUM(CASE WHEN side = 'buy' THEN -1 ELSE 1 END * fill_price * quantity) AS flow
  FROM admitted WHERE status = 'filled' GROUP BY user_id),
px AS (SELECT symbol, CAST(ARG_MAX(close, date) AS DECIMAL(18, 4)) AS px FROM bars WHERE close IS NOT NULL
       GROUP BY symbol),
val AS (
  SELECT l.user_id, SUM(l.open_quantity) AS position, SUM(COALESCE(l.open_quantity * px.px, 0)) AS sv
  FROM lots l LEFT JOIN px ON px.symbol = l.symbol GROUP BY l.user_id),
st AS (
  SELECT a.user_id, a.total_invest, CAST(a.total_invest + COALESCE(f.flow, 0) AS DECIMAL(18, 2)) AS cash,
         CAST(COALESCE(v.position, 0) AS BIGINT) AS position,
         CAST(ROUND(COALESCE(v.sv, 0), 2) AS DECIMAL(18, 2)) AS stock_value
  FROM accounts a LEFT JOIN flows f ON f.user_id = a.user_id LEFT JOIN val v ON v.user_id = a.user_id),
st2 AS (SELECT *, CAST(cash + stock_value AS DECIMAL(18, 2)) AS total_value,
               CAST(cash + stock_value - total_invest AS DECIMAL(18, 2)) AS profit FROM st)
SELECT user_id, cash, position, stock_value, total_value, profit,
       CASE WHEN total_invest > 0
            THEN CAST({_rate('CAST(profit * 100 AS BIGINT)', 'CAST(total_invest * 100 AS BIGINT)')} AS DOUBLE)
            ELSE 0.0 END AS profit_rate
FROM st2"""

ACCOUNT_ACTIVITY_SQL = ADMIT_CTE + """,
ag AS (
  SELECT user_id,
    COUNT(*) FILTER (WHERE status = 'filled' AND side = 'buy') AS buys,
    COUNT(*) FILTER (WHERE status = 'filled' AND side = 'sell') AS sells,
    COUNT(*) FILTER (WHERE status = 'pending') AS pending,
    COUNT(*) FILTER (WHERE status = 'rejected') AS rejected,
    SUM(fill_price * quantity) FILTER (WHERE status = 'filled' AND side = 'buy') AS bought,
    SUM(fill_price * quantity) FILTER (WHERE status = 'filled' AND side = 'sell') AS sold
  FROM admitted GROUP BY user_id)
SELECT a.user_id, COALESCE(buys, 0) AS buys, COALESCE(sells, 0) AS sells, COALESCE(pending, 0) AS pending,
       COALESCE(rejected, 0) AS rejected, CAST(COALESCE(bought, 0) AS DECIMAL(18, 2)) AS bought_value,
       CAST(COALESCE(sold, 0) AS DECIMAL(18, 2)) AS sold_value
FROM accounts a LEFT JOIN ag ON ag.user_id = a.user_id"""

SIMULATOR_CTE = "WITH RECURSIVE " + SUBMITTED_CTE + """,
days AS (
  SELECT * REPLACE (CASE WHEN side = 'sell' THEN close_date ELSE date END AS date) FROM o2 WHERE route = 'sim'),
checked AS (
  SELECT order_id, user_id, symbol, date AS effective_date, side, 'market' AS order_type, price,
         CASE WHEN side = 'sell' THEN COALESCE(quantity, 0) ELSE quantity END AS quantity,
         CASE WHEN side NOT IN ('buy', 'sell') THEN 'unknown_side'
              WHEN order_type NOT IN ('market', 'limit') THEN 'unknown_type'
              WHEN side = 'buy' AND (quantity IS NULL OR quantity <= 0 OR quantity % 100 <> 0) THEN 'bad_quantity'
              WHEN date IS NULL THEN CASE WHEN side = 'sell' THEN 'no_close_date' ELSE 'no_date' END
              WHEN order_type = 'limit' AND (price IS NULL OR price <= 0) THEN 'no_limit_price' END AS reason
  FROM days),
priced AS (
  SELECT c.*, CAST(CASE WHEN c.price > 0 THEN c.price ELSE CAST(b.close AS DECIMAL(18, 2)) END AS DECIMAL(18, 2))
           AS fill_price
  FROM checked c LEFT JOIN bars b ON b.symbol = c.symbol AND b.date = c.effective_date
  WHERE c.reason IS NULL),""" + _fold_cte("oldest")

SETTLE_SIMULATOR_ORDERS_SQL = SIMULATOR_CTE + """,
fl AS (SELECT * FROM admitted WHERE status = 'filled'),
sold AS (SELECT *, (fill_price - CAST(lot.c AS DECIMAL(38, 0)) / 100) * lot.q AS gain FROM fl WHERE side = 'sell'),
px AS (SELECT symbol, CAST(ARG_MAX(close, date) AS DECIMAL(18, 4)) AS px FROM bars WHERE close IS NOT NULL
       GROUP BY symbol),
bought AS (
  SELECT b.user_id, COUNT(*) AS n, SUM(b.fill_price * b.quantity) AS paid,
         SUM(CASE WHEN s.order_id IS NULL THEN COALESCE(b.quantity * px.px, 0) ELSE 0 END) AS sv
  FROM fl b LEFT JOIN sold s ON s.lot.id = b.order_id LEFT JOIN px ON px.symbol = b.symbol
  WHERE b.side = 'buy' GROUP BY b.user_id),
closed AS (SELECT user_id, COUNT(*) AS n, SUM(gain) AS gain, SUM(fill_price * lot.q) AS got FROM sold GROUP BY user_id),
st AS (
  SELECT a.user_id, a.total_invest, COALESCE(b.n, 0) AS filled_buys, COALESCE(c.n, 0) AS closed_lots,
         CAST(COALESCE(c.gain, 0) AS DECIMAL(18, 2)) AS realized_profit,
         CAST(a.total_invest - COALESCE(b.paid, 0) + COALESCE(c.got, 0) AS DECIMAL(18, 2)) AS cash,
         CAST(ROUND(COALESCE(b.sv, 0), 2) AS DECIMAL(18, 2)) AS stock_value
  FROM accounts a LEFT JOIN bought b ON b.user_id = a.user_id LEFT JOIN closed c ON c.user_id = a.user_id)
SELECT user_id, filled_buys, closed_lots, realized_profit, cash, stock_value,
       CAST(cash + stock_value AS DECIMAL(18, 2)) AS total_value,
       CAST(cash + stock_value - total_invest AS DECIMAL(18, 2)) AS profit
FROM st"""

PORTFOLIO_RISK_SQL = ADMIT_CTE + FIFO_CTE + """,
px AS (SELECT symbol, ARG_MAX(close, date) AS px FROM bars WHERE close IS NOT NULL GROUP BY symbol),
held AS (
  SELECT user_id, symbol, SUM(open_quantity) AS q, ANY_VALUE(px) AS px FROM lots JOIN px USING (symbol)
  GROUP BY user_id, symbol),
worth AS (
  SELECT user_id, CAST(ROUND(SUM(CAST(q AS BIGINT) * CAST(px AS DECIMAL(18, 4))), 2) AS DOUBLE) AS stock_value
  FROM held GROUP BY user_id),
ret AS (
  SELECT symbol, date, close / NULLIF(LAG(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS r FROM bars),
losses AS (
  SELECT user_id, date, -SUM(q * px * r) AS loss FROM held JOIN ret USING (symbol) WHERE r IS NOT NULL
  GROUP BY user_id, date),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY loss DESC, date) AS place,
         CEIL(COUNT(*) OVER (PARTITION BY user_id) / 20) AS k
  FROM losses)
SELECT user_id, ANY_VALUE(stock_value) AS stock_value, COUNT(*) AS days,
       COALESCE(100 * STDDEV_SAMP(loss) / ANY_VALUE(stock_value), 0) AS volatility,
       MAX(loss) FILTER (WHERE place = k) AS var_95, AVG(loss) FILTER (WHERE place <= k) AS expected_shortfall,
       MAX(loss) AS worst_loss, MAX(date) FILTER (WHERE place = 1) AS worst_date
FROM ranked JOIN worth USING (user_id) WHERE stock_value > 0 GROUP BY user_id"""
