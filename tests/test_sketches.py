"""Approximate statistics stay within their stated bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from voteworth.operators.sketches import approx_distinct_by, approx_quantiles, heavy_hitters


def test_heavy_hitters_bounds_against_exact_counts(spark):
    # One key holds a third of the rows, a few are warm, the rest are rare.
    rows = [("hot",)] * 3000 + [(f"warm{i}",) for i in range(5) for _ in range(150)] + [(f"k{i}",) for i in range(5250)]
    df = spark.createDataFrame(rows, "key string").repartition(6)
    n = df.count()
    exact = {r.key: r["count"] for r in df.groupBy("key").count().collect()}
    got = {r.key: r.estimated_count for r in heavy_hitters(df, "key", 0.005, 999).collect()}
    for key, est in got.items():
        assert exact[key] <= est <= exact[key] + n / 1000
        assert est >= 0.005 * n
    for key, count in exact.items():
        if count >= 0.006 * n:
            assert key in got


def test_approx_distinct_is_close_and_capped(spark):
    df = spark.range(0, 30000).select((F.col("id") % 3).alias("g"), (F.col("id") % 7001).cast("string").alias("v"))
    exact = {r.g: r.n for r in df.groupBy("g").agg(F.countDistinct("v").alias("n")).collect()}
    for r in approx_distinct_by(df, "g", "v", "d").collect():
        assert abs(r.d - exact[r.g]) <= 0.05 * exact[r.g]
        assert r.d <= r.review_count


def test_approx_quantiles_rank_error(spark):
    df = spark.range(1, 10001).select(F.col("id").cast("double").alias("price"))
    got = {r.quantile: r.price for r in approx_quantiles(df, "price", [0.25, 0.5, 0.75]).collect()}
    for q, v in got.items():
        assert abs(v - q * 10000) <= 100
