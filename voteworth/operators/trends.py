"""Monthly review trends.

Reviews are first reduced to one row per month (a partial aggregate), so the
ordered windows that follow run over months, not reviews. The number of
months grows with the covered time span, not with review volume. Missing
months are not filled: "previous" means the previous month present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voteworth.functions import columns as C


def monthly_running_trend(enriched: DataFrame) -> DataFrame:
    """Monthly counts, the previous month's count and the cumulative mean.

    Months are ordered by 'YYYY-MM' with the NULL-date row first.
    """
    months = enriched.groupBy("review_year", "review_month").agg(
        F.count(F.lit(1)).alias("monthly_count")
    )
    months = months.withColumn(
        "year_month",
        F.when(
            F.col("review_year").isNotNull(),
            F.concat_ws("-", F.lpad(F.col("review_year").cast("string"), 4, "0"),
                        F.lpad(F.col("review_month").cast("string"), 2, "0")),
        ),
    )
    order = Window.orderBy(F.col("year_month").asc_nulls_first())
    return months.select(
        "review_year",
        "review_month",
        "monthly_count",
        "year_month",
        F.lag("monthly_count", 1).over(order).alias("prev_month_count"),
        F.avg("monthly_count").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("running_avg"),
    ).orderBy(F.col("year_month").asc_nulls_first())


def _monthly(enriched: DataFrame, keys: list) -> DataFrame:
    return enriched.groupBy(*keys, C.year_month("review_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("monthly_count"),
        F.avg("is_helpful").alias("monthly_helpful_rate"),
    )


def temporal_trends(enriched: DataFrame, window_rows: int = 3) -> DataFrame:
    """Monthly count and helpful rate, previous month's count and a moving
    mean of counts over this and the ``window_rows - 1`` preceding months.
    """
    months = _monthly(enriched, [])
    order = Window.orderBy(F.col("year_month").asc_nulls_first())
    return months.select(
        "year_month",
        "monthly_count",
        "monthly_helpful_rate",
        F.lag("monthly_count", 1).over(order).alias("prev_month_count"),
        F.avg("monthly_count").over(order.rowsBetween(-(window_rows - 1), 0)).alias("rolling_3mo_avg"),
    ).orderBy(F.col("year_month").asc_nulls_first())


def monthly_trends_by_purchase_type(enriched: DataFrame, window_rows: int = 3) -> DataFrame:
    """``temporal_trends`` computed separately for verified and unverified reviews."""
    months = _monthly(enriched, [C.purchase_type().alias("purchase_type")])
    order = Window.partitionBy("purchase_type").orderBy(F.col("year_month").asc_nulls_first())
    return months.select(
        "purchase_type",
        "year_month",
        "monthly_count",
        "monthly_helpful_rate",
        F.lag("monthly_count", 1).over(order).alias("prev_month_count"),
        F.avg("monthly_count").over(order.rowsBetween(-(window_rows - 1), 0)).alias("rolling_3mo_avg"),
    ).orderBy("purchase_type", F.col("year_month").asc_nulls_first())
