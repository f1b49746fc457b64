"""Hard negatives against sorting all rows by their score."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.llm.hard_negatives import Rows, mine_hard_negatives, walk

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, score int, cluster int"


def made_up_vectors() -> list[tuple]:
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(400):
        centre = rng.choice(centres)
        rows.append((i, [round(c + rng.gauss(0, 0.2), 3) for c in centre], rng.randint(0, 2)))
    rows += [(400 + i, rows[7][1], i % 2) for i in range(120)]  # one vector very often
    rows += [(600, None, 1), (601, [1.0] * 6, None), (602, [1.0, None] * 3, 1), (603, [math.nan] * 6, 1), (604, [], 1),
             (605, [math.inf] * 6, 0), (None, [1.0] * 6, 1), (606, [9.0, 9.0], 1), (607, [5.0] * 6, 9), (608, [-9.0] * 6, 0)]
    return rows + rows[:3] + [(20, [3.0] * 6, 5)]


def plain_result(rows: list[tuple], every: int, floor: int, ceiling: int) -> list[tuple]:
    sound: dict = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and len(vector) == 6 and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            sound[i] = min(sound.get(i, row), row)
    out = []
    for anchor in [i for i in sound if i % every == 0]:
        label, vector = sound[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in sound.items() if i != anchor)
        for ps, positive in [(-s, i) for s, i in scored if sound[i][0] == label][:3]:
            fits = [(-s, i) for s, i in scored if sound[i][0] != label and floor * ps <= -100 * s <= ceiling * ps]
            out += [(anchor, positive, n + 1, i, ps, s) for n, (s, i) in enumerate(fits[:4])]
    return sorted(out)


@pytest.mark.parametrize(("every", "stripe_rows", "ceiling"), [(8, 60, 90), (101, 1000, 100)])
def test_hard_negatives(spark, every, stripe_rows, ceiling):
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, "v", 1, 2) for r in rows], SCHEMA).repartition(3)
    got = mine_hard_negatives(table, F.col("vec_id") % every == 0, positives=3, negatives=4, ceiling_percent=ceiling,
                              stripe_rows=stripe_rows)
    want = plain_result(rows, every, 30, ceiling)
    assert want and sorted(map(tuple, got.collect())) == want


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 2 == 0).count() == 0
    alone = spark.createDataFrame([(2, [1.0], 1, "v", 1, 2), (3, [1.0], 2, "v", 1, 2)], SCHEMA)
    assert mine_hard_negatives(alone, F.col("vec_id") % 2 == 0).count() == 0
    assert mine_hard_negatives(alone, F.col("vec_id") > 9).count() == 0


def test_walks_end_early():
    rng = np.random.default_rng(2)
    near, far = np.eye(16)[0] * 200, np.eye(16)[1:2] * 200
    vectors = np.r_[near + rng.integers(-9, 9, (3000, 16)), np.repeat(far, 27000, 0) + rng.integers(-9, 9, (27000, 16))]
    candidates = Rows(np.ones(30000, np.int64), np.arange(30000), vectors)
    members = Rows(np.ones(4, np.int64), np.arange(4), vectors[:4])
    everything = np.full((4, 1), np.inf)
    _, _, ids, scores, walked = walk(candidates, members, -everything, everything, near / 200, True, 5)
    plain = vectors[:4] @ vectors.T
    np.fill_diagonal(plain, -np.inf)
    want = np.argsort(-plain, axis=1, kind="stable")[:, :5]
    assert (ids.reshape(4, 5) == want).all() and (scores.reshape(4, 5) == np.take_along_axis(plain, want, 1)).all()
    assert walked < 8000
