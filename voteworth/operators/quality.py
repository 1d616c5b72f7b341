"""Data-quality checks on delivered reviews and catalogue listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteworth.functions import columns as C
from voteworth.operators.cleaning import dedupe_reviews

LATE_AFTER_DAYS = 30
MICROS_PER_DAY = 86_400_000_000

#: Keeps the microseconds, which JSON text leaves out by default.
EXACT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def invalid_reason(
    text: str = "text", rating: str = "rating", millis: str = "timestamp"
):
    """First failed check of a review, or NULL when the review is valid."""
    r = F.col(rating)
    return (
        F.when(F.col(text).isNull(), F.lit("missing_text"))
        .when(r.isNull(), F.lit("missing_rating"))
        .when((r < 1.0) | (r > 5.0) | F.isnan(r), F.lit("rating_out_of_range"))
        .when(F.col(millis).isNull(), F.lit("missing_timestamp"))
    )


def with_validation(reviews: DataFrame) -> DataFrame:
    """One row per review id with its ``reason`` (NULL for valid rows)."""
    return dedupe_reviews(reviews).withColumn("reason", invalid_reason())


def row_digest(columns: list[str]):
    """SHA-256 of a row's full contents (as JSON), as 32 bytes.

    Comparing digests instead of rows lets duplicate reports shuffle a
    fixed-size value per row rather than the whole row.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), {"timestampFormat": EXACT_TIME}), 256))


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Review ids delivered more than once: copies, distinct row versions and
    the first and last delivery time.

    Rows are first counted per (id, row digest), a map-side partial
    aggregate, then per id.
    """
    versions = reviews.groupBy("review_id", row_digest(reviews.columns).alias("_digest")).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("ingested_at").alias("_first"),
        F.max("ingested_at").alias("_last"),
    )
    return (
        versions.groupBy("review_id")
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("_first").alias("first_ingested_at"),
            F.max("_last").alias("last_ingested_at"),
        )
        .where(F.col("copies") > 1)
    )


def duplicate_product_keys(products: DataFrame) -> DataFrame:
    """Catalogue keys listed more than once and how the listings differ."""
    return (
        products.groupBy("parent_asin")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.countDistinct(row_digest(products.columns)).alias("distinct_rows"),
            F.countDistinct("price").alias("distinct_prices"),
            F.countDistinct("title").alias("distinct_titles"),
        )
        .where(F.col("listing_count") > 1)
    )


def late_reviews(reviews: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Reviews that arrived more than ``days`` days after they were written.

    The delay is measured in microseconds between the review time (epoch
    milliseconds) and ``ingested_at``; ``lag_days`` is its whole days.
    """
    delay = F.unix_micros("ingested_at") - F.col("timestamp") * 1000
    late = reviews.where(
        F.col("timestamp").isNotNull() & (delay > F.lit(days * MICROS_PER_DAY))
    )
    return late.select(
        "review_id",
        C.millis_to_timestamp("timestamp").alias("review_time"),
        "ingested_at",
        F.floor(delay / F.lit(MICROS_PER_DAY)).cast("bigint").alias("lag_days"),
    ).dropDuplicates(["review_id"])


def is_late(days: int = LATE_AFTER_DAYS):
    """True when a review arrived more than ``days`` days after it was written."""
    delay = F.unix_micros("ingested_at") - F.col("timestamp") * 1000
    return F.col("timestamp").isNotNull() & (delay > F.lit(days * MICROS_PER_DAY))
