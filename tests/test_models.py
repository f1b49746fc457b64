"""Forecasters: the fit against a direct solution, forecasts of held-out days,
and no look-ahead in training samples."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.models import linear
from barflow.operators import datasets as ds
from barflow.plans import models as plan
from barflow.sources import store
from barflow.sources.tables import scan_bars


@pytest.fixture(scope="module")
def features(spark, sf_small):
    return ds.training_features(scan_bars(spark, sf_small)).cache()


def test_fit_equals_direct_ridge_solution(features):
    models = {r.symbol: r for r in linear.fit(features, ridge=0.5).collect()}
    frames = features.toPandas().sort_values("date").groupby("symbol")
    assert set(models) == {s for s, g in frames if len(g) > ds.SEQ_LEN}
    for symbol, model in models.items():
        raw = frames.get_group(symbol)[ds.FEATURES].to_numpy()
        width = raw.max(axis=0) - raw.min(axis=0)
        x = (raw - raw.min(axis=0)) / np.where(width == 0, 1, width)
        i = ds.FEATURES.index("close")
        step = np.diff(x[:, i])[ds.SEQ_LEN - 1:]
        x = x[ds.SEQ_LEN - 1:-1]
        sd = x.std(axis=0)
        z = (x - x.mean(axis=0)) / np.where(sd > 1e-12, sd, np.inf)
        beta = np.linalg.solve(z.T @ z / len(z) + 0.5 * np.eye(z.shape[1]), z.T @ (step - step.mean()) / len(z))
        got = model.intercept + x @ np.array(model.weights)
        assert model.n_samples == len(z)
        assert np.allclose(got, step.mean() + z @ beta, atol=1e-9)


def test_stored_models_give_forecasts_only_to_their_symbols(spark, sf_small, features, tmp_path):
    fitted = linear.fit(features)
    root = str(tmp_path / "models")
    store.publish(fitted, root)
    loaded = store.read_current(spark, root)
    assert sorted(loaded.collect()) == sorted(fitted.collect())
    one = loaded.orderBy("symbol").limit(1)
    symbol = one.first().symbol
    bars = scan_bars(spark, sf_small)
    rolled = linear.forecast_rolled(bars, one).orderBy("step").collect()
    recursive = linear.forecast_recursive(bars, one).orderBy("step").collect()
    for rows in (rolled, recursive):
        assert [(r.symbol, r.step) for r in rows] == [(symbol, s) for s in range(1, 6)]
        assert all(np.isfinite(r.yhat) and r.date.weekday() < 5 for r in rows)
    # the first step rests on the same features either way
    assert rolled[0].yhat == pytest.approx(recursive[0].yhat)
    assert [r.date for r in rolled] == [r.date for r in recursive]


def test_forecast_steps_do_not_repeat_the_ones_before(spark, sf_small, features, monkeypatch, capsys):
    cuts, newest = [], linear._newest_features

    def seen(bars):
        capsys.readouterr()
        bars.explain()
        cuts.append(capsys.readouterr().out.count("WindowGroupLimit"))
        return newest(bars)

    monkeypatch.setattr(linear, "_newest_features", seen)
    linear.forecast_recursive(scan_bars(spark, sf_small), linear.fit(features))
    assert len(cuts) == linear.HORIZON and cuts[0] > 0 and len(set(cuts)) == 1


def test_holdout_forecasts_are_near_the_last_close(spark, sf_mid):
    df = plan.holdout_forecasts(spark, sf_mid).toPandas()
    assert df.notna().all().all() and np.isfinite(df.yhat).all()
    good = [np.sqrt(((g.yhat - g.close) ** 2).mean()) <= 2 * np.sqrt(((g.last_close - g.close) ** 2).mean())
            for _, g in df.groupby("symbol") if len(g) >= 100]
    assert good and np.mean(good) >= 0.75
