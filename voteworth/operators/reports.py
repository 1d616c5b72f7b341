"""Summary reports over clean and enriched reviews.

Every report is a grouped aggregate of ``count``/``avg``/``sum``/``min``/
``max``, which Spark computes as a map-side partial aggregate followed by a
shuffle of one row per group and task. A hot group (one product holding a
large share of reviews) is therefore pre-aggregated before it moves.

"Helpfulness measures" are ``helpful_rate`` (mean of the 0/1 label),
``avg_helpful_votes`` (mean votes, zeros included) and ``review_count``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voteworth.functions import columns as C
from voteworth.operators.ranking import equal_count_tiers, with_rank


def helpfulness_measures() -> list[Column]:
    return [
        F.avg("is_helpful").alias("helpful_rate"),
        F.avg("helpful_vote").alias("avg_helpful_votes"),
        F.count(F.lit(1)).alias("review_count"),
    ]


def _rate_votes_count(df: DataFrame, keys: list[str | Column], extra: list[Column] | None = None) -> DataFrame:
    m = helpfulness_measures()
    aggs = m[:2] + (extra or []) + m[2:]
    return df.groupBy(*keys).agg(*aggs)


def rating_by_verified(clean: DataFrame) -> DataFrame:
    """Review count per (verified flag, rating); a NULL flag is its own group."""
    return (
        clean.groupBy("verified_purchase", "rating")
        .agg(F.count(F.lit(1)).alias("review_count"))
        .orderBy(F.col("verified_purchase").asc_nulls_first(), F.col("rating").asc_nulls_first())
    )


def rating_by_purchase_type(clean: DataFrame) -> DataFrame:
    """Review count per purchase-type label and rating.

    Grouping is by the label, so false and NULL flags share one
    'Unverified' row.
    """
    return (
        clean.groupBy(C.purchase_type().alias("purchase_type"), "rating")
        .agg(F.count(F.lit(1)).alias("review_count"))
        .orderBy("purchase_type", "rating")
    )


def helpfulness_by_price_tier(tiered: DataFrame, tier_col: str = "price_quartile") -> DataFrame:
    """Helpfulness measures per price tier."""
    return _rate_votes_count(tiered, [tier_col]).orderBy(tier_col)


def helpfulness_by_text_length(enriched: DataFrame) -> DataFrame:
    """Helpfulness measures and mean length per length bin, by mean length."""
    return _rate_votes_count(
        enriched, ["text_length_bin"], [F.avg("text_length").alias("avg_text_length")]
    ).orderBy("avg_text_length")


def helpfulness_by_rating(clean: DataFrame) -> DataFrame:
    """Helpfulness measures per star rating (out-of-range values included)."""
    return _rate_votes_count(clean, ["rating"]).orderBy("rating")


def photo_impact(enriched: DataFrame) -> DataFrame:
    """Helpfulness measures and mean length with photos against text only."""
    return _rate_votes_count(
        enriched, ["has_images"], [F.avg("text_length").alias("avg_text_length")]
    ).orderBy("has_images")


def yearly_satisfaction(enriched: DataFrame, first_year: int = 2013) -> DataFrame:
    """Mean rating, count and helpful rate per review year from ``first_year``."""
    return (
        enriched.where(F.col("review_year") >= first_year)
        .groupBy("review_year")
        .agg(
            F.avg("rating").alias("avg_rating"),
            F.count(F.lit(1)).alias("review_count"),
            F.avg("is_helpful").alias("helpful_rate"),
        )
        .orderBy("review_year")
    )


def helpfulness_by_verified(clean: DataFrame) -> DataFrame:
    """Helpfulness measures and mean rating per purchase type."""
    return _rate_votes_count(
        clean, [C.purchase_type().alias("purchase_type")], [F.avg("rating").alias("avg_rating")]
    ).orderBy("purchase_type")


def helpfulness_by_rating_and_length(enriched: DataFrame) -> DataFrame:
    """Helpfulness measures per (rating, length bin), bins in length order."""
    out = _rate_votes_count(enriched, ["rating", "text_length_bin"])
    return out.orderBy("rating", C.length_bin_order("text_length_bin"))


def helpfulness_by_tier_and_photos(tiered: DataFrame) -> DataFrame:
    """Helpfulness measures per (price tier, photo flag); tiers cut beforehand."""
    return _rate_votes_count(tiered, ["price_quartile", "has_images"]).orderBy(
        "price_quartile", "has_images"
    )


def price_tier_bounds(tiered: DataFrame) -> DataFrame:
    """Price range, rows and distinct products of each price tier."""
    return (
        tiered.groupBy("price_quartile")
        .agg(
            F.min("price_numeric").alias("min_price"),
            F.max("price_numeric").alias("max_price"),
            F.count(F.lit(1)).alias("review_count"),
            F.countDistinct("parent_asin").alias("product_count"),
        )
        .orderBy("price_quartile")
    )


def category_tier_report(tiered: DataFrame) -> DataFrame:
    """Helpfulness measures and price range per (category, category tier)."""
    return (
        tiered.groupBy("main_category", "price_quartile")
        .agg(
            *helpfulness_measures(),
            F.min("price_numeric").alias("min_price"),
            F.max("price_numeric").alias("max_price"),
        )
        .orderBy("main_category", "price_quartile")
    )


def photo_share_by_year(enriched: DataFrame) -> DataFrame:
    """Per review year: photo share and helpful rate with and without photos."""
    photo = F.col("has_images") == C.WITH_PHOTOS
    return (
        enriched.groupBy("review_year")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.avg(photo.cast("double")).alias("photo_share"),
            F.avg(F.when(photo, F.col("is_helpful"))).alias("helpful_rate_photos"),
            F.avg(F.when(~photo, F.col("is_helpful"))).alias("helpful_rate_text_only"),
        )
        .orderBy(F.col("review_year").asc_nulls_first())
    )


def rating_distribution_by_year(enriched: DataFrame) -> DataFrame:
    """Share of each rating among a year's reviews, per purchase type."""
    counts = enriched.groupBy(
        "review_year", C.purchase_type().alias("purchase_type"), "rating"
    ).agg(F.count(F.lit(1)).alias("review_count"))
    # The window runs over the small grouped table, partitioned by year and type.
    per_year = Window.partitionBy("review_year", "purchase_type")
    return counts.withColumn(
        "share", F.col("review_count") / F.sum("review_count").over(per_year)
    ).orderBy(F.col("review_year").asc_nulls_first(), "purchase_type", "rating")


def helpfulness_by_listing_attribute(reviews: DataFrame, products: DataFrame, attribute: str, by: list[str]) -> DataFrame:
    """Helpfulness measures per (listing ``attribute``, *review ``by``*) of
    reviews left-joined to their listings (a key listed twice counts twice;
    unmatched reviews and listings without the attribute share NULL).

    Reviews are first reduced to one row per (product, *by*) and listings to
    one row per (product, attribute) with their multiplicity; the two small
    tables are joined and the review sums weighted by that multiplicity, so
    no review-level row is joined and a hot product is a handful of rows.
    """
    per_product = reviews.groupBy("parent_asin", *by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("is_helpful").alias("_h"),
        F.sum("helpful_vote").alias("_v"),
    )
    listed = products.groupBy("parent_asin", attribute).agg(F.count(F.lit(1)).alias("_m"))
    joined = per_product.join(listed, "parent_asin", "left")
    weight = F.coalesce(F.col("_m"), F.lit(1))
    rows = F.sum(F.col("_n") * weight)
    keys = [attribute, *by]
    return (
        joined.groupBy(*keys)
        .agg(
            (F.sum(F.col("_h") * weight) / rows).alias("helpful_rate"),
            (F.sum(F.col("_v") * weight) / rows).alias("avg_helpful_votes"),
            rows.cast("bigint").alias("review_count"),
        )
        .orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    )


def yearly_helpfulness_by_category(enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Helpfulness measures per (main category, review year)."""
    return helpfulness_by_listing_attribute(enriched, products, "main_category", ["review_year"])


def text_length_percentiles_by_rating(enriched: DataFrame) -> DataFrame:
    """Exact median, 90th percentile and maximum text length per rating.

    The p-percentile is the least length v such that at least a share p of
    the rating's reviews have length <= v. Reviews are first counted per
    (rating, length), so the cumulative window runs over distinct lengths,
    not over reviews.
    """
    counts = enriched.groupBy("rating", "text_length").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("rating").orderBy("text_length").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select(
        "rating",
        "text_length",
        F.sum("_n").over(w).alias("_cum"),
        F.sum("_n").over(Window.partitionBy("rating")).alias("_total"),
    )
    return (
        cum.groupBy("rating")
        .agg(
            F.first("_total").alias("review_count"),
            F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("text_length"))).alias("median_length"),
            F.min(F.when(F.col("_cum") * 10 >= F.col("_total") * 9, F.col("text_length"))).alias("p90_length"),
            F.max("text_length").alias("max_length"),
        )
        .orderBy("rating")
    )


def product_review_summary(enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Per-product review volume, rating, helpfulness, photos, dates and
    whether the catalogue lists the product.

    Reviews are aggregated first (partial aggregation absorbs a hot
    product), then the distinct catalogue keys are joined to the one row
    per product, so listing duplicates multiply nothing.
    """
    per_product = (
        enriched.where(F.col("parent_asin").isNotNull())
        .groupBy("parent_asin")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.avg("rating").alias("avg_rating"),
            F.avg("is_helpful").alias("helpful_rate"),
            F.sum("helpful_vote").alias("helpful_votes"),
            F.avg((F.col("has_images") == C.WITH_PHOTOS).cast("double")).alias("photo_share"),
            F.min("review_date").alias("first_review_date"),
            F.max("review_date").alias("last_review_date"),
        )
    )
    listed = products.select("parent_asin").where(F.col("parent_asin").isNotNull()).distinct()
    listed = listed.withColumn("in_catalogue", F.lit(True))
    return per_product.join(listed, "parent_asin", "left").select(
        "parent_asin",
        "review_count",
        "avg_rating",
        "helpful_rate",
        "helpful_votes",
        "photo_share",
        "first_review_date",
        "last_review_date",
        F.coalesce(F.col("in_catalogue"), F.lit(False)).alias("in_catalogue"),
    )


def top_products_by_helpful_votes(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products whose clean reviews gathered the most helpful votes.

    Ties go to the smaller product code. A distributed top-k: each task
    keeps its best ``n`` products before they meet.
    """
    per_product = (
        clean.where(F.col("parent_asin").isNotNull())
        .groupBy("parent_asin")
        .agg(
            F.sum("helpful_vote").alias("helpful_votes"),
            F.count(F.lit(1)).alias("review_count"),
            F.avg("is_helpful").alias("helpful_rate"),
        )
    )
    top = per_product.orderBy(F.col("helpful_votes").desc(), F.col("parent_asin")).limit(n)
    w = Window.orderBy(F.col("helpful_votes").desc(), F.col("parent_asin"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "parent_asin",
        "helpful_votes",
        "review_count",
        "helpful_rate",
    ).orderBy("rank")


def reviewer_activity(enriched: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Per-reviewer volume, helpfulness, mean rating, verified share and dates."""
    return enriched.groupBy(user_col).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("is_helpful").alias("helpful_rate"),
        F.sum("helpful_vote").alias("helpful_votes"),
        F.avg("rating").alias("avg_rating"),
        F.avg(F.coalesce(F.col("verified_purchase"), F.lit(False)).cast("double")).alias("verified_share"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
    )


def unmatched_products(enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Products named by clean reviews but missing from the catalogue.

    Reviews are aggregated per product before the anti-join, so the join
    sees one row per product; reviews without a product form one NULL row.
    """
    per_product = enriched.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
    )
    listed = products.select("parent_asin").where(F.col("parent_asin").isNotNull()).distinct()
    return per_product.join(listed, "parent_asin", "left_anti")


def dataset_profile(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row of table sizes and shares.

    Reviews are read and de-duplicated once: copies are equal, so rows grouped
    by id and the few traits that count give both the copies and the reviews.
    Joined and priced row counts are those of the left join of clean reviews to
    listings (a key listed twice counts twice). Both sides are reduced to one row
    per product first, so no review-level join is needed and a hot product is
    just one row.
    """
    once = reviews.select(
        "review_id",
        "parent_asin",
        (F.col("text").isNotNull() & F.col("rating").isNotNull()).alias("_clean"),
        F.coalesce("verified_purchase", F.lit(False)).alias("_verified"),
        (C.is_helpful("helpful_vote") == 1).alias("_helpful"),
    ).groupBy("review_id", "parent_asin", "_clean", "_verified", "_helpful").agg(F.count(F.lit(1)).alias("_copies"))
    per_product = once.groupBy("parent_asin").agg(
        F.sum("_copies").alias("_raw"),
        F.count_if("_clean").alias("_n"),
        F.count_if(F.col("_clean") & F.col("_verified")).alias("_verified"),
        F.count_if(F.col("_clean") & F.col("_helpful")).alias("_helpful"),
    )
    listings = products.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("_listings"),
        F.count_if(C.parse_price("price").isNotNull()).alias("_priced"),
    )

    def total(value) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    counts = per_product.join(listings, "parent_asin", "full").agg(
        total("_raw").alias("raw_reviews"),
        total("_listings").alias("products"),
        total("_n").alias("clean_reviews"),
        total(F.col("_n") * F.coalesce("_listings", F.lit(1))).alias("joined_reviews"),
        total(F.col("_n") * F.col("_priced")).alias("priced_reviews"),
        total("_verified").alias("_verified"),
        total("_helpful").alias("_helpful"),
    )
    clean_rows = F.col("clean_reviews")
    return counts.select(
        "raw_reviews",
        "products",
        "clean_reviews",
        "joined_reviews",
        "priced_reviews",
        F.try_divide(F.col("_verified"), clean_rows).alias("verified_share"),
        F.try_divide(F.col("_helpful"), clean_rows).alias("helpful_share"),
        F.try_divide(F.col("priced_reviews"), clean_rows).alias("priced_share"),
    )


def helpfulness_by_store(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Helpfulness measures per catalogue store."""
    return helpfulness_by_listing_attribute(clean, products, "store", [])


def reviewer_helpfulness_deciles(clean: DataFrame) -> DataFrame:
    """Reviewers in ten equal-count groups by review volume, with each group's helpful rate."""
    volumes = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"), F.sum("is_helpful").alias("helpful"))
    placed = equal_count_tiers(volumes, ["reviews", "user_id"], 10, "decile")
    return placed.groupBy(F.col("decile").cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("reviewer_count"),
        F.min("reviews").alias("min_reviews"),
        F.max("reviews").alias("max_reviews"),
        F.sum("reviews").alias("review_count"),
        (F.sum("helpful") / F.sum("reviews")).alias("helpful_rate"),
    )


def top_reviews_per_product(clean: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` helpful reviews of every product with the most votes, ties by review id.

    Each task keeps its own best ``n`` of a product before the shuffle.
    """
    best = Window.partitionBy("parent_asin").orderBy(F.desc("helpful_vote"), "review_id")
    candidates = clean.where((F.col("is_helpful") == 1) & F.col("parent_asin").isNotNull())
    ranked = candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select("parent_asin", "rank", "review_id", "helpful_vote", "rating", "title", "text")


def helpfulness_by_review_order(clean: DataFrame) -> DataFrame:
    """Helpfulness by a review's place in its product's history: the first, up to the 10th, up to the 100th, ..."""
    kept = clean.where(F.col("parent_asin").isNotNull() & F.col("timestamp").isNotNull())
    rows = kept.select("parent_asin", "timestamp", "review_id", "is_helpful", "helpful_vote")
    placed = with_rank(rows, ["timestamp", "review_id"], ["parent_asin"], "position")
    digits = F.length((F.col("position") - 1).cast("string"))
    up_to = F.when(F.col("position") == 1, F.lit(1)).otherwise(F.pow(F.lit(10), digits)).cast("bigint")
    return _rate_votes_count(placed, [up_to.alias("position_up_to")])


def helpfulness_by_rating_deviation(clean: DataFrame) -> DataFrame:
    """Helpfulness by how many stars a review lies from the mean of its product's other reviews.

    Reviews of one product and rating deviate alike, so they are added up first
    and a product with very many reviews is a few rows.
    """
    sums = clean.where(F.col("parent_asin").isNotNull()).groupBy("parent_asin", "rating").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_helpful").alias("helpful"), F.sum("helpful_vote").alias("votes")
    )
    product = Window.partitionBy("parent_asin")
    whole = sums.withColumns({"all": F.sum("n").over(product), "stars": F.sum(F.col("n") * F.col("rating")).over(product)})
    others = (F.col("stars") - F.col("rating")) / (F.col("all") - 1)
    deviation = F.round(F.col("rating") - others).cast("int")
    return whole.where(F.col("all") > 1).groupBy(deviation.alias("deviation")).agg(
        (F.sum("helpful") / F.sum("n")).alias("helpful_rate"),
        (F.sum("votes") / F.sum("n")).alias("avg_helpful_votes"),
        F.sum("n").alias("review_count"),
    )


def product_rating_alerts(clean: DataFrame, limit: float = 3.0) -> DataFrame:
    """Each product's ratings of a year against all its earlier ones.

    ``score`` is the difference of the two means in standard errors, with the spread of
    all ratings: a few low ratings of a rarely rated product raise no alert. ``is_alert``
    marks years more than ``limit`` standard errors below. A product's first year has
    nothing to compare with and gives no row.
    """
    year = F.year(C.utc_date_from_millis("timestamp"))
    kept = clean.where(F.col("parent_asin").isNotNull() & F.col("timestamp").isNotNull())
    yearly = kept.groupBy("parent_asin", year.alias("review_year")).agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("stars")
    )
    earlier = Window.partitionBy("parent_asin").orderBy("review_year").rowsBetween(Window.unboundedPreceding, -1)
    compared = yearly.select(
        "parent_asin", "review_year", "review_count",
        (F.col("stars") / F.col("review_count")).alias("avg_rating"),
        F.sum("review_count").over(earlier).alias("earlier_count"),
        (F.sum("stars").over(earlier) / F.sum("review_count").over(earlier)).alias("earlier_avg_rating"),
    ).where(F.col("earlier_count").isNotNull())
    spread = kept.agg(F.stddev_samp("rating")).scalar()
    error = spread * F.sqrt(1 / F.col("review_count") + 1 / F.col("earlier_count"))
    score = F.when(error > 0, (F.col("avg_rating") - F.col("earlier_avg_rating")) / error).otherwise(0.0)
    return compared.withColumn("score", score).withColumn("is_alert", F.col("score") < -limit)
