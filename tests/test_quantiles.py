"""Exact distributed quantiles against a brute-force sort."""

import numpy as np
import pytest

from parcelytics.operators.quantiles import exact_quantiles


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    assert exact_quantiles(df, "x", [0.25, 0.5, 0.75]) == [1.75, 3.0, 5.5]


def test_empty_column(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", [0.5]) == [None]


@pytest.mark.parametrize("kind", ["uniform", "skewed", "one_hot_value"])
def test_refinement_matches_numpy(spark, kind):
    rng = np.random.default_rng(7)
    if kind == "uniform":
        values = rng.uniform(-5, 5, 5000)
    elif kind == "skewed":
        values = np.concatenate([rng.exponential(1.0, 4000), rng.uniform(1e6, 2e6, 30)])
    else:
        # a third of all rows share one value
        values = np.concatenate([np.full(2000, 3.25), rng.normal(0, 1, 4000)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(4)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = exact_quantiles(df, "x", probs, buckets=16, max_collect=50)
    want = np.percentile(values, [p * 100 for p in probs])
    assert got == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_infinite_values_take_the_ends(spark):
    rng = np.random.default_rng(5)
    values = [*rng.normal(size=5000).tolist(), *[float("inf")] * 700, -float("inf")]
    got = exact_quantiles(spark.createDataFrame([(v,) for v in values], "x double"), "x", [0.0, 0.25, 0.5, 0.95])
    assert got[0] == -float("inf") and got[3] == float("inf")
    assert got[1:3] == pytest.approx(np.quantile(np.array(sorted(values)[1:]), [(0.25 * 5700 - 1) / 5699, (0.5 * 5700 - 1) / 5699]))
