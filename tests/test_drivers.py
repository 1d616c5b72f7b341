"""Separate effects equal those of other solvers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from voteworth.operators.drivers import HELPFULNESS_TRAITS, helpfulness_drivers, separate_effects

SCHEMA = "text string, rating double, images array<string>, verified_purchase boolean, is_helpful int"


def _rows(spark, n=3000):
    draw = np.random.default_rng(1)
    rating, length, verified = draw.integers(1, 6, n), draw.integers(1, 900, n), draw.integers(0, 2, n)
    chance = 1 / (1 + np.exp(-(length / 300 - rating / 2 + 0.3 * verified - 1)))
    y = (draw.random(n) < chance).astype(int)
    rows = [(float(r), float(k), int(v), 7.0, int(o)) for r, k, v, o in zip(rating, length, verified, y)]
    return rows, spark.createDataFrame(rows, "rating double, length double, verified int, same double, helpful int")


def test_effects_equal_those_of_gradient_descent_and_of_mllib(spark):
    rows, df = _rows(spark)
    got = {r.feature: r for r in separate_effects(df, ["rating", "length", "verified", "same"], "helpful").collect()}
    data = np.array(rows)
    x, y = data[:, :3], data[:, 4]
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    w, b = np.zeros(3), 0.0
    for _ in range(20_000):
        error = 1 / (1 + np.exp(-(z @ w + b))) - y
        w, b = w - 0.5 * (z.T @ error / len(y) + 0.01 * w), b - 0.5 * error.mean()
    for k, name in enumerate(["rating", "length", "verified"]):
        assert got[name].coefficient == pytest.approx(w[k] / x[:, k].std(ddof=1), rel=1e-7)
        assert got[name].odds_ratio == pytest.approx(np.exp(w[k]), rel=1e-7)
    assert got["same"].coefficient == 0 and got["same"].std_dev == 0 and got["same"].odds_ratio == 1
    vectors = VectorAssembler(inputCols=["rating", "length", "verified"], outputCol="features").transform(df)
    other = LogisticRegression(labelCol="helpful", regParam=0.01, tol=1e-12, maxIter=500).fit(vectors)
    assert np.allclose(other.coefficients.toArray(), [got[n].coefficient for n in ("rating", "length", "verified")], rtol=1e-4)


@pytest.mark.parametrize("outcomes", [[], [1], [0, 0, 0]])
def test_one_outcome_or_no_rows_show_no_effect(spark, outcomes):
    rows = [("x" * k, float(k), None, None, y) for k, y in enumerate(outcomes)]
    got = helpfulness_drivers(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.feature for r in got] == HELPFULNESS_TRAITS
    assert all(r.coefficient == 0 and r.odds_ratio == 1 for r in got)


def test_nearly_separable_outcomes_still_reach_a_minimum(spark):
    rows = [("x" * (k + 1), 5.0, ["photo"] if k > 50 else [], None, int(k > 50)) for k in range(100)]
    got = {r.feature: r for r in helpfulness_drivers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["has_images"].odds_ratio > got["text_length"].odds_ratio > 1
    assert got["rating"].coefficient == got["verified_purchase"].coefficient == 0
