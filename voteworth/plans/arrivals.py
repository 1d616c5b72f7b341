"""A review table that grows batch by batch, split by review month.

``<folder>/reviews`` holds ``batch=<arrival batch>/year_month=<review month>``, so a
plain read of it gives every review once, and a filter on ``year_month`` reads only that
month. Late reviews belong to old months all the time; rewriting those months for a few
rows each would soon rewrite the whole table. A merge therefore only adds files, and
only to months that gain reviews. ``<folder>/gains`` holds what each batch brought.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voteworth.functions import columns as C
from voteworth.sources.outputs import OutputFolder
from voteworth.sources.versions import child_names

#: Folder value that stands for the reviews without a batch.
NO_BATCH = "__HIVE_DEFAULT_PARTITION__"


def _merged(spark: SparkSession, table: str) -> list[str]:
    names = (name.partition("=") for name in child_names(spark, table))
    return [unquote(value) for column, _, value in names if column == "batch"]


def _not_in(batches: list[str]) -> Column:
    return ~F.coalesce("batch", F.lit(NO_BATCH)).isin(batches)


def _first_deliveries(reviews: DataFrame) -> DataFrame:
    """Clean reviews in the first batch that holds them, with their month."""
    first = Window.partitionBy("review_id").orderBy(F.col("batch").asc_nulls_first())
    valid = reviews.where(F.col("text").isNotNull() & F.col("rating").isNotNull())
    once = valid.withColumn("_delivery", F.row_number().over(first)).where("_delivery = 1").drop("_delivery")
    return once.withColumns({
        "helpful_vote": C.votes_or_zero(),
        "is_helpful": C.is_helpful(),
        "year_month": C.year_month(C.utc_date_from_millis()),
    })


def merge_arrivals(reviews: DataFrame, folder: str) -> DataFrame:
    """Adds arrived reviews to the table below ``folder``; returns how months changed.

    ``reviews`` names each row's arrival batch in the string column ``batch``; rows
    without one are those that the table starts with. Batches count in the order of
    their names. A review that the table holds already stays as it is, and a batch that
    brought reviews is not read again. Several pending batches are merged in one pass.
    A run that stops is made good by the next one, and merging again changes nothing.

    Returns one row per batch and review month that gained reviews: ``new_reviews``, and
    the month's ``monthly_count`` and ``monthly_helpful_rate`` after that batch. Reviews
    without a time form a month of their own, NULL.
    """
    spark = reviews.sparkSession
    table = OutputFolder(spark, f"{folder.rstrip('/')}/reviews")
    merged = _merged(spark, table.folder)
    new = _first_deliveries(reviews.where(_not_in(merged)))
    schema = new.schema
    if merged:
        held = spark.read.schema(schema).parquet(table.folder).select("review_id")
        new = new.join(held, "review_id", "left_anti")
    # Few files per month, yet a month with very many reviews is split over tasks.
    new.hint("rebalance", F.col("batch"), F.col("year_month")).write.partitionBy("batch", "year_month").parquet(table.staged(""))
    table.publish()

    gains = OutputFolder(spark, f"{folder.rstrip('/')}/gains")
    gained = spark.read.schema(schema).parquet(table.folder).where(_not_in(_merged(spark, gains.folder)))
    counts = gained.groupBy("batch", "year_month").agg(
        F.count(F.lit(1)).alias("new_reviews"), F.sum("is_helpful").alias("new_helpful")
    )
    counts.write.partitionBy("batch").parquet(gains.staged(""))
    gains.publish()
    return monthly_changes(spark.read.schema(counts.schema).parquet(gains.folder))


def monthly_changes(gains: DataFrame) -> DataFrame:
    """Each month's figures after every batch that brought it reviews."""
    so_far = Window.partitionBy("year_month").orderBy(F.col("batch").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    count = F.sum("new_reviews").over(so_far)
    return gains.select(
        "batch", "year_month", "new_reviews", count.alias("monthly_count"),
        (F.sum("new_helpful").over(so_far) / count).alias("monthly_helpful_rate"),
    ).where(F.col("batch").isNotNull())
