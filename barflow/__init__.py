"""barflow: Spark-native analytics for daily market bars and trading records.

The package turns price bars, vendor feeds, order logs and forecast runs into
indicators, candles, training data, forecast evaluations, trade signals and
account valuations.  Every operator is a ``DataFrame -> DataFrame`` function
keyed by ``symbol`` (and by account where relevant), so one call handles every
symbol and account in a table.

Layout:

* ``barflow.functions`` - column expressions (safe arithmetic, rolling means,
  exponentially weighted means, text parsing, weekday arithmetic).
* ``barflow.sources`` - table readers with declared schemas, feed loading,
  forecast and account stores, JSON chart export.
* ``barflow.operators`` - indicators, series utilities, resampling, training
  data, evaluation, signals, orders and the ledger.
* ``barflow.models`` - per-symbol recurrent forecasters trained and applied
  inside Spark tasks.
* ``barflow.plans`` - named jobs that read a folder of tables and compose the
  operators; each returns a DataFrame.
* ``barflow.streaming`` - Structured Streaming versions of the loading,
  candle, order-intake, forecast-upsert and valuation jobs.
"""

__version__ = "0.1.0"
