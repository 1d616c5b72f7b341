"""Separate effects of several traits on a yes-or-no outcome, all else being equal.

A penalised logistic regression is fitted to its minimum by Newton's method. Rows are
first counted per combination of traits and outcome, so the table is read once and
every step is one small aggregate over distinct combinations; only its sums, whose
number depends on the number of traits alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteworth.functions import columns as C
from voteworth.workspace import freeze

PENALTY = 0.005
HELPFULNESS_TRAITS = ["text_length", "rating", "has_images", "verified_purchase"]
MAX_STEPS = 100


def _moments(counts: DataFrame, features: Sequence[str]) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Rows, share of positive labels, and each feature's mean and sample standard deviation."""
    n = F.col("n")
    first = counts.agg(F.sum("n"), F.sum(n * F.col("label")), *[F.sum(n * F.col(f)) for f in features]).first()
    rows = float(first[0] or 0)
    if not rows:
        return 0.0, 0.0, np.zeros(len(features)), np.zeros(len(features))
    mean = np.array([float(x) for x in first[2:]]) / rows
    squares = counts.agg(*[F.sum(n * (F.col(f) - F.lit(float(m))) ** 2) for f, m in zip(features, mean)]).first()
    spread = np.sqrt(np.array([float(x) for x in squares]) / max(rows - 1, 1))
    # A constant feature has no spread beyond rounding.
    return rows, float(first[1]) / rows, mean, np.where(spread > 1e-12 * np.maximum(np.abs(mean), 1), spread, 0)


def separate_effects(rows: DataFrame, features: Sequence[str], label: str, penalty: float = PENALTY) -> DataFrame:
    """``feature``, ``std_dev``, ``coefficient`` and ``odds_ratio`` of a logistic regression.

    Minimises the mean log loss plus ``penalty`` times the sum of the squared
    (coefficient x standard deviation); the intercept is free. ``odds_ratio`` is the
    change of the odds for one standard deviation. A feature with one value
    throughout has coefficient 0, as all have if every label is the same or there is
    no row. ``label`` is 0 or 1; features are numbers without NULL.
    """
    features = list(features)
    columns = [F.col(f).cast("double").alias(f) for f in features]
    counts = freeze(rows.select(*columns, F.col(label).cast("double").alias("label")).groupBy(*features, "label").agg(F.count("*").alias("n")))
    total, share, mean, spread = _moments(counts, features)
    effect = np.zeros(len(features))
    if 0 < share < 1:
        scale = [(F.col(f) - F.lit(float(m))) / F.lit(float(s)) if s else F.lit(0.0) for f, m, s in zip(features, mean, spread)]
        scaled = counts.select("n", "label", F.lit(1.0).alias("x0"), *[z.alias(f"x{i + 1}") for i, z in enumerate(scale)])
        effect = _minimum(scaled, len(features), total, share, penalty)
    coefficient = np.divide(effect, spread, out=np.zeros_like(effect), where=spread > 0)
    out = [(f, float(s), float(c), float(np.exp(e))) for f, s, c, e in zip(features, spread, coefficient, effect)]
    return rows.sparkSession.createDataFrame(out, "feature string, std_dev double, coefficient double, odds_ratio double")


def _minimum(scaled: DataFrame, features: int, total: float, share: float, penalty: float) -> np.ndarray:
    """Effects per standard deviation where the penalised mean log loss is least."""
    size, n = features + 1, F.col("n")
    pairs = list(combinations_with_replacement(range(size), 2))
    penalties = np.r_[0.0, np.full(features, 2 * penalty)]
    at, step, last = np.r_[np.log(share / (1 - share)), np.zeros(features)], np.zeros(size), np.inf
    for _ in range(MAX_STEPS):
        margin = sum((F.lit(float(w)) * F.col(f"x{i}") for i, w in enumerate(at)), F.lit(0.0))
        chance = 1 / (1 + F.exp(-F.col("margin")))
        # log(1 + exp(m)) without overflow.
        loss = F.greatest("margin", F.lit(0.0)) + F.log1p(F.exp(-F.abs("margin"))) - F.col("label") * F.col("margin")
        sums = scaled.withColumn("margin", margin).withColumn("p", chance).agg(
            F.sum(n * loss),
            *[F.sum(n * (F.col("p") - F.col("label")) * F.col(f"x{i}")) for i in range(size)],
            *[F.sum(n * F.col("p") * (1 - F.col("p")) * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs],
        )
        values = np.array(sums.first(), float) / total
        value = values[0] + (penalties * at**2).sum() / 2
        if value > last + 1e-12:
            step /= 2
            at = at - step
            continue
        last = value
        slope, curve = values[1 : size + 1] + penalties * at, np.diag(penalties)
        for (i, j), v in zip(pairs, values[size + 1 :]):
            curve[i, j] += v
            curve[j, i] = curve[i, j]
        # A constant feature has neither slope nor curvature without a penalty.
        step = -np.linalg.lstsq(curve, slope, rcond=None)[0]
        if np.abs(step).max() < 1e-11:
            break
        at = at + step
    return at[1:]


def helpfulness_drivers(clean: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The separate effect of length, star rating, photos and verified purchase on helpfulness."""
    traits = clean.select(
        C.text_length("text").alias("text_length"),
        "rating",
        (C.has_images("images") == C.WITH_PHOTOS).cast("int").alias("has_images"),
        F.coalesce("verified_purchase", F.lit(False)).cast("int").alias("verified_purchase"),
        "is_helpful",
    )
    return separate_effects(traits, HELPFULNESS_TRAITS, "is_helpful", penalty)
