"""Forecast-store, evaluation, training-log and signal jobs against their SQL
statements, plus hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from barflow.operators import evaluation as ev
from barflow.operators import forecasts as fc
from barflow.operators import signals as sig
from barflow.plans import forecasting as plan
from tests.conftest import assert_same, duck

CASES = [
    ("store_forecasts", plan.store_forecasts, plan.STORE_FORECASTS_SQL, ["symbol", "date"]),
    ("latest_forecasts", plan.latest_forecasts, plan.LATEST_FORECASTS_SQL, ["symbol", "date"]),
    ("forecast_vs_actual", plan.forecast_vs_actual, plan.FORECAST_VS_ACTUAL_SQL, ["symbol", "date"]),
    ("forecast_timeline", plan.forecast_timeline, plan.FORECAST_TIMELINE_SQL, ["symbol", "date"]),
    ("finite_or", plan.finite_or, plan.FINITE_OR_SQL, ["run_id", "step"]),
    ("next_business_days", plan.next_business_days, plan.NEXT_BUSINESS_DAYS_SQL, ["symbol", "step"]),
    ("synthetic_bar", plan.synthetic_bar, plan.SYNTHETIC_BAR_SQL, ["run_id", "step"]),
    ("error_metrics", plan.error_metrics, plan.ERROR_METRICS_SQL, ["symbol"]),
    ("mape", plan.mape, plan.MAPE_SQL, ["symbol"]),
    ("direction_hits", plan.direction_hits, plan.DIRECTION_HITS_SQL, ["symbol", "date"]),
    ("direction_accuracy", plan.direction_accuracy, plan.DIRECTION_ACCURACY_SQL, ["symbol"]),
    ("sharpe_ratio", plan.sharpe_ratio, plan.SHARPE_RATIO_SQL, ["symbol"]),
    ("r2_score", plan.r2_score, plan.R2_SCORE_SQL, ["symbol"]),
    ("residual_stats", plan.residual_stats, plan.RESIDUAL_STATS_SQL, ["symbol"]),
    ("residual_histogram", plan.residual_histogram, plan.RESIDUAL_HISTOGRAM_SQL, ["symbol", "bin"]),
    ("evaluate_model", plan.evaluate_model, plan.EVALUATE_MODEL_SQL, ["symbol"]),
    ("training_history", plan.training_history, plan.TRAINING_HISTORY_SQL, ["run_id", "epoch"]),
    ("training_summary", plan.training_summary, plan.TRAINING_SUMMARY_SQL, ["run_id"]),
    ("rsi_signal", plan.rsi_signal, plan.RSI_SIGNAL_SQL, ["symbol"]),
    ("macd_trend", plan.macd_trend, plan.MACD_TREND_SQL, ["symbol"]),
    ("expected_return", plan.expected_return, plan.EXPECTED_RETURN_SQL, ["symbol"]),
    ("projected_rsi", plan.projected_rsi, plan.PROJECTED_RSI_SQL, ["symbol"]),
    ("trade_action", plan.trade_action, plan.TRADE_ACTION_SQL, ["symbol"]),
    ("risk_assessment", plan.risk_assessment, plan.RISK_ASSESSMENT_SQL, ["symbol"]),
    ("strategy_report", plan.strategy_report, plan.STRATEGY_REPORT_SQL, ["symbol"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_job_matches_sql(spark, odd_dir, sf_mid, name, job, sql, key, where):
    d = odd_dir if where == "odd" else sf_mid
    assert_same(job(spark, d), duck(d), sql, key, tol=1e-8)


def _pairs(spark, ys, yhats):
    start = dt.date(2024, 1, 1)
    rows = [("s", start + dt.timedelta(days=i), float(y), float(h)) for i, (y, h) in enumerate(zip(ys, yhats))]
    return spark.createDataFrame(rows, "symbol string, date date, y double, yhat double")


def test_metric_examples(spark):
    p = _pairs(spark, [10, 12, 11], [11, 12, 13])
    m = ev.error_metrics(p).first()
    assert m.mae == pytest.approx(1.0) and m.mse == pytest.approx(5 / 3)
    d = ev.direction_accuracy(p).first()
    assert (d.correct, d.wrong, d.hit_rate) == (1, 1, 0.5)
    assert ev.r2_score(p).first().r2 == pytest.approx(-1.5)


def test_histogram_counts_sum(spark):
    p = _pairs(spark, [float(i % 7) for i in range(100)], [0.0] * 100)
    h = ev.residual_histogram(p).collect()
    assert len(h) == 50 and sum(r["count"] for r in h) == 100
    assert max(h, key=lambda r: r.bin)["count"] > 0


def test_weekend_forecast_dates(spark):
    df = spark.createDataFrame([("a", dt.date(2024, 1, 5)), ("b", dt.date(2024, 1, 6))], "symbol string, date date")
    out = {(r.symbol, r.step): r.date for r in fc.next_business_days(df).collect()}
    assert [out[("a", h)] for h in range(1, 6)] == [dt.date(2024, 1, d) for d in range(8, 13)]
    assert [out[("b", h)] for h in range(1, 6)] == [dt.date(2024, 1, d) for d in range(8, 13)]


def test_action_precedence(spark):
    from pyspark.sql import functions as F
    rows = [(25.0, 4.0), (75.0, 4.0), (25.0, -4.0), (30.0, 4.0)]
    df = spark.createDataFrame(rows, "r double, e double")
    got = [r.a for r in df.select(sig.action_label(F.col("r"), F.col("e")).alias("a")).collect()]
    assert got == ["buy", "sell", "sell", "hold"]


def test_forecast_rerun_keeps_newer(spark):
    t1, t2 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 2, 10)
    rows = [(1, "s", dt.date(2024, 1, 1), h, dt.date(2024, 1, 1 + h), 10.0 + h, t1) for h in range(1, 6)]
    rows += [(2, "s", dt.date(2024, 1, 1), h, dt.date(2024, 1, 1 + h), 20.0 + h, t2) for h in range(1, 6)]
    df = spark.createDataFrame(rows, "run_id bigint, symbol string, as_of date, step int, date date, "
                                     "yhat double, written_at timestamp")
    out = fc.store_forecasts(df).collect()
    assert len(out) == 5 and all(r.run_id == 2 for r in out)


@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_forecast_drift_matches_sql(spark, odd_dir, sf_mid, where):
    d = odd_dir if where == "odd" else sf_mid
    assert_same(plan.forecast_drift(spark, d), duck(d), plan.FORECAST_DRIFT_SQL, ["symbol", "month"], tol=1e-9)
