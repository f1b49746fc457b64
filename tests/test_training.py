"""Training-data jobs against SQL statements, round trips and brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow.operators import datasets as ds
from barflow.sources.tables import scan_bars


def test_scaling_round_trip(spark, odd_dir):
    feats = ds.training_features(scan_bars(spark, odd_dir))
    stats = ds.fit_wide(feats)
    back = ds.minmax_inverse(ds.scale_wide(feats, stats, ["close"]), stats)
    j = back.join(feats.select("symbol", "date", "close"), ["symbol", "date"])
    assert j.filter(F.abs(F.col("close_restored") - F.col("close")) > 1e-9).count() == 0
    scaled = ds.minmax_transform(feats, stats)
    assert scaled.filter((F.col("scaled") < 0) | (F.col("scaled") > 1)).count() == 0


def test_sequence_boundary(spark):
    import datetime as dt
    for n, want in ((60, 0), (61, 1)):
        rows = [("s", dt.date(2021, 1, 1) + dt.timedelta(days=i), *[float(i)] * 33) for i in range(n)]
        df = spark.createDataFrame(rows, ["symbol", "date", *ds.FEATURES])
        assert ds.make_sequences(df).count() == want


def test_noise_statistics_and_determinism(spark, sf_mid):
    bars = scan_bars(spark, sf_mid)
    a = ds.augment_noise(bars, 11).withColumnRenamed("close", "c1")
    b = ds.augment_noise(bars.repartition(7), 11).withColumnRenamed("close", "c2")
    j = a.join(b.select("symbol", "date", "c2"), ["symbol", "date"]).join(
        bars.select("symbol", "date", F.col("close").alias("c0")), ["symbol", "date"])
    pdf = j.toPandas().dropna(subset=["c0"])
    assert (pdf.c1 == pdf.c2).all()
    r = pdf.c1 / pdf.c0 - 1
    assert abs(r.mean()) < 0.001 and 0.0085 < r.std() < 0.0115


def test_shift_matches_brute_force(spark, odd_dir):
    bars = scan_bars(spark, odd_dir)
    out = ds.augment_shift(bars, 5).select("symbol", "date", "shift", "close_shifted").toPandas()
    src = bars.select("symbol", "date", "close").toPandas()
    for sym, g in src.sort_values("date").groupby("symbol"):
        o = out[out.symbol == sym].sort_values("date")
        k = int(o["shift"].iloc[0])
        assert (o["shift"] == k).all() and -3 <= k <= 2
        moved = g["close"].shift(k).reset_index(drop=True)
        want = moved.bfill()
        got = o["close_shifted"].reset_index(drop=True)
        assert want.isna().equals(got.isna())
        assert np.allclose(want.dropna().to_numpy(), got.dropna().to_numpy())


def test_augment_series_rows(spark, odd_dir):
    bars = scan_bars(spark, odd_dir)
    out = ds.augment_series(bars, 3, k=5)
    assert out.count() == 6 * bars.count()
    copy0 = out.filter("copy_id = 0").drop("copy_id")
    assert copy0.exceptAll(bars).count() == 0
    same = out.join(bars.select("symbol", "date", F.col("open").alias("o0")), ["symbol", "date"])
    assert same.filter(~F.col("open").eqNullSafe(F.col("o0"))).count() == 0
