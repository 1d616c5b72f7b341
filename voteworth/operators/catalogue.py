"""Catalogue maintenance: price parsing and applying the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteworth.functions import columns as C

CATALOGUE_COLUMNS = ["parent_asin", "title", "price", "updated_at", "change_id"]


def product_prices(products: DataFrame) -> DataFrame:
    """Every listing with its free-form price parsed to a number."""
    return products.select("parent_asin", "price", C.parse_price("price").alias("price_numeric"))


def catalogue_from_dump(products: DataFrame) -> DataFrame:
    """Initial catalogue state: distinct (key, title, price) listings, never
    touched by a change."""
    return products.select("parent_asin", "title", "price").distinct().select(
        "parent_asin",
        "title",
        "price",
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("bigint").alias("change_id"),
    )


def current_rows(state: DataFrame) -> DataFrame:
    """The listings of a catalogue state, without its records of deleted products."""
    return state.where(~F.col("is_deleted")).select(*CATALOGUE_COLUMNS)


def apply_changes(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalogue's listings after a change feed."""
    return current_rows(merge_changes(catalogue, changes))


def merge_changes(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change feed into a catalogue state.

    Per product the latest change wins (greatest ``changed_at``, then
    greatest ``change_id``); new products are inserted. A winning deletion
    stays in the state, marked ``is_deleted``, so that an older change that
    arrives later does not bring the product back. Rows already produced by an earlier change take
    part in the contest with their own time and id, so applying the same
    feed again changes nothing. Products with no timed row keep their
    listings. The winner is found with a ``max`` over a struct, a partial
    aggregate, so a product that changes very often is no hot spot.
    """
    if "is_deleted" not in catalogue.columns:
        catalogue = catalogue.withColumn("is_deleted", F.lit(False))
    timed_changes = changes.dropDuplicates(["change_id"]).select(
        "parent_asin",
        F.struct(
            F.col("changed_at").alias("at"),
            F.col("change_id").alias("id"),
            F.col("is_deleted").alias("deleted"),
            F.col("title").alias("title"),
            F.col("price").alias("price"),
        ).alias("v"),
    )
    timed_rows = catalogue.where(F.col("updated_at").isNotNull()).select(
        "parent_asin",
        F.struct(
            F.col("updated_at").alias("at"),
            F.col("change_id").alias("id"),
            F.col("is_deleted").alias("deleted"),
            F.col("title").alias("title"),
            F.col("price").alias("price"),
        ).alias("v"),
    )
    latest = timed_changes.unionByName(timed_rows).groupBy("parent_asin").agg(F.max("v").alias("v"))
    winners = latest.select(
        "parent_asin",
        F.col("v.title").alias("title"),
        F.col("v.price").alias("price"),
        F.col("v.at").alias("updated_at"),
        F.col("v.id").alias("change_id"),
        F.coalesce("v.deleted", F.lit(False)).alias("is_deleted"),
    )
    untouched = catalogue.where(F.col("updated_at").isNull()).join(
        latest.select("parent_asin"), "parent_asin", "left_anti"
    )
    return untouched.select(*CATALOGUE_COLUMNS, "is_deleted").unionByName(winners)
