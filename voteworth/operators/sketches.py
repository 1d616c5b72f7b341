"""Approximate statistics with stated error bounds.

Distinct counts use Spark's HyperLogLog++ aggregate and quantiles its
Greenwald-Khanna summaries; both are mergeable partial aggregates, so each
task keeps a small fixed-size sketch per group whatever the group's size.

Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), which is a
mergeable aggregate too. It never undercounts a listed item, and overcounts by
at most ``3.5 / tracked items`` of all rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Overcount of the frequent-items sketch, as a share of all rows, times its tracked items.
SKETCH_ERROR = 3.5


def approx_distinct_by(df: DataFrame, group: str, value: str, out: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and approximate distinct ``value`` count per group.

    ``rsd`` is the HyperLogLog++ relative standard deviation; 0.01 keeps
    the estimate within 5% of the truth far more often than 95 times in 100.
    The estimate is capped by the exact row count, which bounds it.
    """
    grouped = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.approx_count_distinct(value, rsd).alias("_est"),
        F.count(value).alias("_non_null"),
    )
    return grouped.select(
        group, "review_count", F.least(F.col("_est"), F.col("_non_null")).cast("bigint").alias(out)
    ).orderBy(F.col(group).asc_nulls_first())


def approx_quantiles(df: DataFrame, value: str, quantiles: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row per quantile: a ``value`` whose rank is within ``1 / accuracy``
    of the row count from the target rank."""
    arr = df.agg(F.percentile_approx(value, quantiles, accuracy).alias("_q"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return arr.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("_q").alias("v"))).alias("z")).select(
        F.col("z.quantile").alias("quantile"), F.col("z.v").cast("double").alias("price")
    )


def approx_quantiles_by(
    df: DataFrame, group: str, value: str, named: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per group."""
    names = list(named)
    grouped = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.percentile_approx(value, [named[n] for n in names], accuracy).alias("_q"),
    )
    return grouped.select(
        group, "review_count", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)]
    ).orderBy(group)


def heavy_hitters(df: DataFrame, key: str, min_share: float, k: int) -> DataFrame:
    """Keys whose estimated count is at least ``min_share`` of the non-NULL
    rows, each with an upper-bound estimate.

    The estimate is never below the true count and at most ``N / (k + 1)``
    above it. Every key whose true count reaches ``min_share * N`` is listed.
    """
    tracked = 1 << math.ceil(math.log2(SKETCH_ERROR * (k + 1)))
    # No more keys than this can have an estimate of min_share.
    listed = min(tracked, math.ceil(2 / min_share))
    found = df.where(F.col(key).isNotNull()).agg(
        F.count(F.lit(1)).alias("_n"), F.call_function("approx_top_k", F.col(key), F.lit(listed), F.lit(tracked)).alias("_top")
    )
    items = found.select("_n", F.explode("_top").alias("_item"))
    return items.where(F.col("_item.count") >= min_share * F.col("_n")).select(
        F.col("_item.item").alias(key), F.col("_item.count").alias("estimated_count")
    )


def summary_size(max_overcount_share: float) -> int:
    """Counters needed so the overcount stays within ``max_overcount_share * N``."""
    return int(math.ceil(1.0 / max_overcount_share))
