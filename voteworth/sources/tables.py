"""Reading the review, catalogue and change-feed tables.

Readers check the columns an operator depends on before any work starts and
pass all other columns through. Paths are always arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

IMAGE_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("small_image_url", T.StringType()),
            T.StructField("medium_image_url", T.StringType()),
            T.StructField("large_image_url", T.StringType()),
            T.StructField("attachment_type", T.StringType()),
        ]
    )
)

# Declared layout of a review record as delivered.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("images", IMAGE_TYPE),
        T.StructField("asin", T.StringType()),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("helpful_vote", T.LongType()),
        T.StructField("verified_purchase", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("parent_asin", T.StringType()),
        T.StructField("main_category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("average_rating", T.DoubleType()),
        T.StructField("rating_number", T.LongType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("description", T.ArrayType(T.StringType())),
        T.StructField("price", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("details", T.StringType()),
    ]
)

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("is_deleted", T.BooleanType()),
    ]
)

# Columns a review table must carry, with the types the operators expect.
REQUIRED_REVIEW_COLUMNS = {
    "review_id": T.LongType(),
    "rating": T.DoubleType(),
    "text": T.StringType(),
    "helpful_vote": T.LongType(),
    "verified_purchase": T.BooleanType(),
    "timestamp": T.LongType(),
    "parent_asin": T.StringType(),
    "images": IMAGE_TYPE,
}

REQUIRED_PRODUCT_COLUMNS = {
    "parent_asin": T.StringType(),
    "title": T.StringType(),
    "price": T.StringType(),
}


class SchemaMismatch(ValueError):
    """A table lacks a required column or carries it with the wrong type."""


def _type_matches(actual: T.DataType, wanted: T.DataType, strict: bool) -> bool:
    if isinstance(wanted, T.ArrayType) and not strict:
        # Analyses only count list elements, so any array will do.
        return isinstance(actual, T.ArrayType)
    return actual.simpleString() == wanted.simpleString()


def check_columns(df: DataFrame, required: dict[str, T.DataType], table: str, strict: bool = False) -> DataFrame:
    """Fail fast when ``df`` lacks a required column or types it differently.

    ``strict`` also requires list columns to have their declared element
    type, as landing a table does.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, wanted in required.items():
        if name not in fields:
            problems.append(f"missing column {name}")
        elif not _type_matches(fields[name], wanted, strict):
            problems.append(f"{name} is {fields[name].simpleString()}, expected {wanted.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Review records from Parquet, checked for the columns operators use."""
    return check_columns(spark.read.parquet(path), REQUIRED_REVIEW_COLUMNS, "reviews")


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Product catalogue rows from Parquet; an empty file gives zero rows."""
    return check_columns(spark.read.parquet(path), REQUIRED_PRODUCT_COLUMNS, "product_meta")


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue change feed from Parquet."""
    required = {f.name: f.dataType for f in CHANGE_SCHEMA.fields}
    return check_columns(spark.read.parquet(path), required, "product_changes")
