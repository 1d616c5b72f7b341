"""Cleaning and enrichment of review records.

Re-delivered copies of a review are identical, so de-duplication keeps any
one row per ``review_id``. Filters run before the de-duplicating shuffle so
that dropped rows never cross the network, and Catalyst prunes every column
a caller does not read from that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteworth.functions import columns as C


def dedupe_reviews(reviews: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per review id; all other columns unchanged.

    Rows are hash-shuffled on the id first and de-duplicated after the
    shuffle. Keeping any one of a review's columns is a sort-based aggregate
    (its text is variable-length), and doing it only after the shuffle
    sorts every row once instead of twice; copies are rare, so a map-side
    pass would barely shrink the shuffle. The output stays partitioned by
    the id, which later per-review groupings reuse.
    """
    return reviews.repartition(key).dropDuplicates([key])


def clean_reviews(
    reviews: DataFrame,
    key: str = "review_id",
    text: str = "text",
    rating: str = "rating",
    votes: str = "helpful_vote",
) -> DataFrame:
    """Reviews fit for analysis.

    Rows with NULL text or NULL rating are dropped (empty text stays), each
    review id is kept once, NULL votes read as 0 and ``is_helpful`` is 1 when
    a review has at least one helpful vote.
    """
    kept = reviews.where(F.col(text).isNotNull() & F.col(rating).isNotNull())
    once = dedupe_reviews(kept, key)
    return once.withColumn(votes, C.votes_or_zero(votes)).withColumn("is_helpful", C.is_helpful(votes))


ENRICHED_COLUMNS = [
    "review_id",
    "parent_asin",
    "rating",
    "text",
    "helpful_vote",
    "is_helpful",
    "verified_purchase",
    "review_date",
    "review_year",
    "review_month",
    "text_length",
    "text_length_bin",
    "word_count",
    "has_images",
]


def enrich_reviews(clean: DataFrame) -> DataFrame:
    """Add dates, length, length bin, word count and photo flag to clean
    reviews in one projection; every input column is kept (Catalyst drops
    whatever a caller never reads)."""
    date = C.utc_date_from_millis("timestamp")
    length = C.text_length("text")
    return clean.select(
        "*",
        date.alias("review_date"),
        F.year(date).alias("review_year"),
        F.month(date).alias("review_month"),
        length.alias("text_length"),
        C.length_bin(length).alias("text_length_bin"),
        C.word_count("text").alias("word_count"),
        C.has_images("images").alias("has_images"),
    )


def training_rows(clean: DataFrame) -> DataFrame:
    """Clean reviews with at least one character of text and a double label.

    Whitespace-only text stays: it still tokenises (to nothing).
    """
    return clean.where(F.length("text") > 0).select(
        "review_id",
        "text",
        F.col("is_helpful").cast("double").alias("label"),
        C.text_length("text").alias("text_length"),
    )
