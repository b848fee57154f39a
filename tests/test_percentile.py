"""Exact percentiles against a full sort of made-up values."""

import random

import numpy as np
import pytest

from mercatus.functions.percentile import exact_percentile, exact_percentiles


def columns():
    draw = random.Random(2)
    return {
        "ties": [draw.choice([-1.5, 0.0, 2.0]) for _ in range(500)],
        "one value": [7.25] * 300,
        "dominant": [3.0] * 400 + [draw.uniform(-1e9, 1e9) for _ in range(99)],
        "spread": [draw.choice([-1, 1]) * 10 ** draw.uniform(-300, 300)
                   for _ in range(777)],
        "close": [1 + draw.randrange(10 ** 6) * 2.0 ** -52 for _ in range(600)],
        "endless": [float("-inf"), float("inf"), 1.0, float("inf"), 2.0],
        "single": [-4.0],
        None: [1.0, 2.0, None, float("nan"), 10.0],
        "none": [None, None],
    }


def test_equals_a_full_sort(spark):
    rows = [(name, x) for name, values in columns().items() for x in values]
    df = spark.createDataFrame(rows, "kind string, x double").repartition(5)
    fractions = [0.0, 0.02, 0.5, 0.98, 1.0]
    got = {(r.kind, r.fraction): r.percentile for r in exact_percentiles(
        df, "x", fractions, by=["kind"]).collect()}
    want = {}
    for name, values in columns().items():
        known = sorted(x for x in values if x is not None and x == x)
        for f in fractions if known else []:
            at = f * (len(known) - 1)
            low, high = known[int(at)], known[min(int(at) + 1, len(known) - 1)]
            share = at - int(at)
            want[name, f] = low * (1 - share) + high * share if share else low
    assert got.keys() == want.keys()
    for key, x in want.items():
        assert got[key] == pytest.approx(x, rel=1e-12), key


def test_weights_repeat_rows(spark):
    draw = np.random.default_rng(3)
    x, w = draw.normal(size=200), draw.integers(0, 9, 200)
    df = spark.createDataFrame(list(zip(x.tolist(), w.tolist())),
                               "x double, w long")
    got = df.limit(1).select(exact_percentile(df, "x", 0.9, "w")).first()[0]
    assert got == pytest.approx(np.quantile(np.repeat(x, w), 0.9))


def test_no_rows(spark):
    df = spark.createDataFrame([], "x double")
    assert exact_percentiles(df, "x", [0.5]).count() == 0
    assert spark.range(1).select(exact_percentile(df, "x", 0.5)).first()[0] is None
