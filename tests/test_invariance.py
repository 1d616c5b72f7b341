"""Answers do not depend on partitioning, ANSI mode or the session time zone."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import rows_of_spark
from voteworth.operators.ranking import tier_of_rank
from voteworth.plans import runs

QUERIES = [
    "helpfulness_by_price_tier",
    "category_price_tiers",
    "temporal_trends",
    "keyword_report",
    "train_test_split",
    "price_tier_bounds",
]

SETTINGS = [
    {"spark.sql.shuffle.partitions": "1"},
    {"spark.sql.shuffle.partitions": "13"},
    {"spark.sql.ansi.enabled": "false"},
    {"spark.sql.session.timeZone": "America/Los_Angeles"},
]


@pytest.fixture(scope="module")
def baseline(spark, sf0001):
    return {name: sorted(rows_of_spark(getattr(runs, name)(spark, sf0001)), key=repr) for name in QUERIES}


@pytest.mark.parametrize("conf", SETTINGS, ids=lambda c: ",".join(f"{k}={v}" for k, v in c.items()))
def test_same_answers_under_other_settings(spark, sf0001, baseline, conf):
    old = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        for name in QUERIES:
            got = sorted(rows_of_spark(getattr(runs, name)(spark, sf0001)), key=repr)
            assert got == baseline[name], name
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def _ntile(n: int, tiers: int) -> list[int]:
    """ntile by its definition: sizes differ by at most one, larger first."""
    q, m = divmod(n, tiers)
    out = []
    for t in range(tiers):
        out += [t + 1] * (q + (1 if t < m else 0))
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=60), min_size=1, max_size=8), st.integers(min_value=1, max_value=7))
def test_tier_formula_matches_ntile(spark, sizes, tiers):
    rows = [(n, r) for n in set(sizes) for r in range(1, n + 1)]
    if not rows:
        return
    df = spark.createDataFrame(rows, "n long, r long")
    got = df.select("n", "r", tier_of_rank(F.col("r"), F.col("n"), tiers).alias("t")).collect()
    for n in set(sizes):
        expected = _ntile(n, tiers)
        assert [row.t for row in sorted(got, key=lambda x: x.r) if row.n == n] == expected
