"""Structured Streaming jobs.

Each job reads a table folder as a file stream with a declared schema and
writes through ``foreachBatch`` into committed batch tables (see
:mod:`barflow.streaming.batches`).  Progress lives in the checkpoint, so a
restarted job resumes after the last finished batch, and a replayed batch is
recognised by its id and not written twice.  Results never depend on batch
boundaries: every kept row is chosen by a rule over event fields (ingest
order, write time, order sequence), not by arrival.

Drivers in :mod:`barflow.plans.streams` run a job over everything currently in the source with an
``availableNow`` trigger and return the final table; ``start_*`` functions
return the running query for continuous use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow import schemas
from barflow.functions.columns import finite
from barflow.operators import ledger as lg
from barflow.operators.forecasts import with_band
from barflow.operators.orders import check_orders
from barflow.operators.resample import candles_from_ticks
from barflow.sources import feed
from barflow.streaming.batches import commit_batch, is_committed, read_committed


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of ``table`` in ``folder``
    (files named ``{table}.parquet`` or ``{table}-*.parquet``)."""
    reader = spark.readStream.schema(schemas.TABLES[table]).option("pathGlobFilter", f"{table}*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _latest(df: DataFrame, keys: list[str], order) -> DataFrame:
    cols = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_r")).select(*keys, "_r.*")


# --- bar feed -----------------------------------------------------------------

def start_bar_feed(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load landed feed rows as they arrive: quarantine bad rows, keep the
    first row per ``(symbol, date)`` and append it to the bar table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, f"{root}/bars", batch_id):
            return
        typed = feed.ingest_bars(batch)
        commit_batch(typed.filter(F.col("bad_reason").isNotNull()), f"{root}/quarantine", batch_id)
        first = typed.filter(F.col("bad_reason").isNull()).withColumn("_seq", F.col("ingest_seq"))
        first = _latest(first.select("symbol", "date", "open", "high", "low", "close", "volume", "_seq"),
                        ["symbol", "date"], F.negative(F.col("_seq")))
        stored = read_committed(spark, f"{root}/bars", first.schema).select("symbol", "date", "_seq")
        # a key already stored keeps its row unless this batch holds an earlier landing
        new = first.join(stored.withColumnRenamed("_seq", "_old"), ["symbol", "date"], "left")
        new = new.filter(F.col("_old").isNull() | (F.col("_seq") < F.col("_old"))).drop("_old")
        commit_batch(new, f"{root}/bars", batch_id)

    return _start(stream, handle, checkpoint, available_now, "bar_feed")


def bar_feed_table(spark: SparkSession, root: str) -> DataFrame:
    rows = read_committed(spark, f"{root}/bars", schemas.BARS)
    if "_seq" not in rows.columns:
        return rows.drop("_batch")
    return _latest(rows.drop("_batch"), ["symbol", "date"], F.negative(F.col("_seq"))).drop("_seq")


# --- tick candles ---------------------------------------------------------------

CANDLE_KEYS = ["symbol", "minute"]


def _first_received(copies: DataFrame) -> DataFrame:
    """The earliest-received copy of each trade."""
    cols = [c for c in copies.columns if c not in ("trade_id", "_batch")]
    order = F.struct("received_at", *[c for c in cols if c != "received_at"])
    return copies.groupBy("trade_id").agg(F.min_by(F.struct(*cols), order).alias("_t")).select("trade_id", "_t.*")


def start_tick_candles(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One-minute candles per symbol, updated as trades arrive.

    Every delivered copy is appended to a trade log.  A trade counts once, as
    its earliest-received copy, so a copy arriving late with an earlier
    ``received_at`` can move a trade; each batch therefore recomputes only
    the minutes its trades touch (before and after), from the log's winning
    copies in those minutes, and commits them.  A minute left without priced
    trades is committed as a removal.  Late trades count in their own
    minute, however late.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, f"{root}/candles", batch_id):
            return
        commit_batch(batch, f"{root}/trades", batch_id)
        log = read_committed(spark, f"{root}/trades", batch.schema)
        ids = batch.select("trade_id").distinct()
        mine = log.join(ids, "trade_id", "left_semi")
        now = _first_received(mine.drop("_batch"))
        before = _first_received(mine.filter(F.col("_batch") < batch_id).drop("_batch"))
        minute = F.date_trunc("minute", "ts")
        touched = (now.select("symbol", minute.alias("minute"))
                   .unionByName(before.select("symbol", minute.alias("minute"))).distinct())
        in_touched = log.withColumn("minute", minute).join(touched, ["symbol", "minute"], "left_semi")
        related = log.join(in_touched.select("trade_id").distinct(), "trade_id", "left_semi")
        winners = _first_received(related.drop("_batch")).withColumn("minute", minute)
        winners = winners.join(touched, ["symbol", "minute"], "left_semi").drop("minute")
        fresh = candles_from_ticks(winners, F.date_trunc("minute", "ts"), "minute", count_trades=True)
        out = touched.join(fresh, ["symbol", "minute"], "left")
        commit_batch(out.withColumn("_removed", F.col("n_trades").isNull()), f"{root}/candles", batch_id)

    return _start(stream, handle, checkpoint, available_now, "tick_candles")


def candle_table(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("minute", T.TimestampType()),
                           T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
                           T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
                           T.StructField("n_trades", T.LongType())])
    schema = schema.add("_removed", T.BooleanType())
    rows = read_committed(spark, f"{root}/candles", schema)
    latest = _latest(rows, CANDLE_KEYS, "_batch")
    return latest.filter(~F.col("_removed")).drop("_batch", "_removed")


# --- order intake ------------------------------------------------------------------

def start_order_intake(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate orders as they are submitted: retried submissions (an
    ``order_id`` seen before, in any batch) are dropped by streaming state;
    valid orders go to the intake table, invalid ones to quarantine."""
    checked = check_orders(stream.dropDuplicates(["order_id"]))
    cols = ["order_id", "user_id", "symbol", "side", "order_type", "ok", "reason"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(*cols)
        commit_batch(out.filter("ok"), f"{root}/intake", batch_id)
        commit_batch(out.filter(~F.col("ok")), f"{root}/quarantine", batch_id)

    writer = (checked.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
              .queryName("order_intake"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def intake_tables(spark: SparkSession, root: str, schema) -> DataFrame:
    ok = read_committed(spark, f"{root}/intake", schema)
    bad = read_committed(spark, f"{root}/quarantine", schema)
    return ok.unionByName(bad).drop("_batch")


# --- forecast upsert ------------------------------------------------------------------

FORECAST_KEYS = ["symbol", "date"]


def start_forecast_upsert(stream: DataFrame, root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the forecast table current: each batch's best finite row per
    ``(symbol, date)`` is committed, and the table takes the newest write
    (then larger ``run_id``) over all batches, so a late-arriving older write
    never replaces a newer one."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = batch.filter(finite("yhat").isNotNull()).select(
            "symbol", "date", "run_id", "as_of", "step", "yhat", "written_at")
        commit_batch(_latest(good, FORECAST_KEYS, F.struct("written_at", "run_id")), f"{root}/forecasts", batch_id)

    return _start(stream, handle, checkpoint, available_now, "forecast_upsert")


def forecast_table(spark: SparkSession, root: str) -> DataFrame:
    rows = read_committed(spark, f"{root}/forecasts", schemas.FORECASTS).drop("_batch")
    best = _latest(rows, FORECAST_KEYS, F.struct("written_at", "run_id"))
    return with_band(best.select("symbol", "date", "run_id", "as_of", "step", "yhat"))


# --- portfolio valuation --------------------------------------------------------------

def start_portfolio_value(stream: DataFrame, accounts: DataFrame, bars: DataFrame, root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep every account's valuation current as orders arrive.

    New order ids are appended to the order store; each account with new
    orders is re-settled from its whole stored log (so a late order placed
    earlier in ``(effective_date, order_id)`` order revises later decisions),
    and its statement row is committed.  The first batch states every account.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, f"{root}/statement", batch_id):
            return
        seen = read_committed(spark, f"{root}/orders", batch.schema).select("order_id")
        fresh = batch.dropDuplicates(["order_id"]).join(seen, "order_id", "left_anti")
        commit_batch(fresh, f"{root}/orders", batch_id)
        stored = read_committed(spark, f"{root}/orders", batch.schema)
        # from the store, because a batch that is replayed after this commit finds none of its orders fresh
        users = stored.where(F.col("_batch") == batch_id).select("user_id").distinct()
        log = stored.drop("_batch")
        first = not read_committed(spark, f"{root}/statement", _STATEMENT).take(1)
        touched = accounts if first else accounts.join(users, "user_id", "left_semi")
        mine = log.join(touched.select("user_id"), "user_id", "left_semi")
        admitted = lg.admit(mine, touched, bars)
        statement = lg.settle(admitted, lg.fifo_match(admitted), touched, bars)
        commit_batch(statement, f"{root}/statement", batch_id)

    return _start(stream, handle, checkpoint, available_now, "portfolio_value")


def _statement_schema():
    from pyspark.sql import types as T
    return T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("cash", T.DecimalType(18, 2)),
        T.StructField("position", T.LongType()), T.StructField("stock_value", T.DecimalType(18, 2)),
        T.StructField("total_value", T.DecimalType(18, 2)), T.StructField("profit", T.DecimalType(18, 2)),
        T.StructField("profit_rate", T.DoubleType())])


_STATEMENT = _statement_schema()


def statement_table(spark: SparkSession, root: str) -> DataFrame:
    rows = read_committed(spark, f"{root}/statement", _STATEMENT)
    return _latest(rows, ["user_id"], "_batch").drop("_batch")
