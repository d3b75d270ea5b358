"""The chunked smoother against the smoother that holds a whole series."""

import numpy as np
import pytest

from lakelab.operators import lowess_chunks
from lakelab.operators.smoothing import lowess_fit


def series():
    rng = np.random.default_rng(12)
    even = np.arange(1700) * 30.0 + 1.68e9
    gaps = np.sort(np.concatenate([rng.uniform(0, 1e4, 500), rng.uniform(9e5, 9.1e5, 700), [5e5]]))
    same = np.repeat(np.arange(40.0), 20)
    for name, x in (("even", even), ("gaps", gaps), ("same", same), ("two", even[:2]), ("one", even[:1]), ("flat", even[:300])):
        y = 50 + 9 * np.sin(np.arange(len(x)) / 90) + rng.normal(size=len(x)) * (name != "flat")
        y[::37] += 60
        yield name, x, np.full(len(x), 3.0) if name == "flat" else y


@pytest.mark.parametrize("chunk, frac, iters", [(32, 0.07, 3), (64, 0.3, 1), (512, 0.07, 2)])
def test_equals_whole_series(spark, chunk, frac, iters):
    rows = [(name, k, float(a), float(b)) for name, x, y in series() for k, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "name string, seq long, x double, y double").repartition(7)
    got = lowess_chunks.lowess_long_series(df, ["name"], "seq", "x", "y", frac, iters, chunk=chunk).toPandas()
    assert len(got) == len(rows)
    for name, x, y in series():
        own = got[got.name == name].sort_values("seq")
        np.testing.assert_allclose(own.smoothed, lowess_fit(x, y, frac, iters), rtol=1e-7, atol=1e-7, err_msg=name)


def test_few_chunks_travel_as_rows():
    """On an evenly spaced series, a chunk asks for the rows of a handful of others, however many its windows cover."""
    import pandas as pd
    x = np.arange(64 * 200.0).reshape(200, 64)
    frame = pd.DataFrame({"part": range(200), "n": 64 * 200, "r": 64 * 60, "xs": list(x), "ys": list(x), "ws": list(np.ones_like(x))})
    plan = lowess_chunks._window_plan(next(lowess_chunks._summaries([frame])), 64)
    assert max(map(len, plan.wants)) <= 12


def test_exact_median(spark):
    rng = np.random.default_rng(3)
    groups = {"a": rng.normal(size=20_001), "b": np.r_[np.zeros(9000), rng.uniform(size=9000)], "c": np.array([1.0, 4.0]), "d": np.array([2.0])}
    df = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, v double")
    got = {r.g: r.m for r in lowess_chunks.exact_median(df, ["g"], "v", "m").collect()}
    assert got == {g: pytest.approx(np.median(v)) for g, v in groups.items()}
