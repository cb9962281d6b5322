"""Distance sums and medoids of many points: right, and without meeting all pairs."""

import threading
from functools import partial

import numpy as np
import pytest
from tillroll.session import side_by_side


def _points(spark, n):
    draw = np.random.default_rng(5)
    xy = np.concatenate([draw.normal(size=(n // 2, 2)), draw.normal(size=(n - n // 2, 2)) * [0.3, 0.1] + [3, 1]])
    rows = [(i, float(x), float(y), "right" if x > 1.5 else "up" if y > 0 else "down") for i, (x, y) in enumerate(xy)]
    return xy, np.array([r[3] for r in rows]), spark.createDataFrame(rows, "customer_id long, x double, y double, label string")


def test_independent_steps_run_at_the_same_time(spark):
    together = threading.Barrier(2, timeout=60)

    def step(n):
        together.wait()
        return spark.range(n).count()

    assert side_by_side(spark, [partial(step, 3), partial(step, 5)]) == [3, 5]
