"""As-of lookups, whole and in time buckets, against a plain search."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barflow.functions.asof import asof_lookup

DAY0 = dt.date(2024, 1, 1)


@pytest.mark.parametrize("bucket", [None, lambda day: F.trunc(day, "month")], ids=["whole", "by month"])
@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_finds_nearest_row(spark, direction, bucket):
    rng = random.Random(5)
    days = {k: sorted(rng.sample(range(0, 700), n)) for k, n in (("a", 60), ("b", 3), (None, 5), ("unasked", 4))}
    right = [(k, DAY0 + dt.timedelta(d), d if d % 3 else None) for k, ds in days.items() for d in ds]
    left = [(i, rng.choice(["a", "b", None, "no bars"]), DAY0 + dt.timedelta(rng.randrange(-50, 800)))
            for i in range(400)] + [(400, "a", None), (401, "a", right[0][1]), (401, "a", right[0][1])]
    got = asof_lookup(spark.createDataFrame(left, "id int, k string, at date"),
                      spark.createDataFrame(right, "k string, day date, v int"),
                      ["k"], "at", "day", ["v"], direction, prefix="m_", bucket=bucket)
    assert got.columns == ["id", "k", "at", "m_day", "m_v"]

    def nearest(k, at):
        rows = [r for r in right if r[0] == k and at is not None
                and (r[1] <= at if direction == "backward" else r[1] >= at)]
        best = (max if direction == "backward" else min)(rows, key=lambda r: r[1], default=(k, None, None))
        return best[1:]

    want = [(i, k, at, *nearest(k, at)) for i, k, at in left]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
