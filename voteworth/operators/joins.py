"""Joining reviews to the product catalogue.

Review traffic is concentrated: one product can carry a large share of all
reviews. A plain shuffle join sends every review of that product to one
task. ``skew_safe_join`` finds such hot keys first (a bounded list: a key
holding at least ``hot_share`` of the rows can appear at most
``1 / hot_share`` times), spreads their review rows over several salt
buckets and copies the few matching catalogue rows into every bucket. Cold
keys join exactly as before, and AQE's own skew handling stays available on
top.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voteworth.functions import columns as C

#: Buckets that rows without a key are spread over.
NULL_BUCKETS = 1 << 20


def hot_keys(
    df: DataFrame, key: str, hot_share: float = 0.002, partitions: int | None = None
) -> list[tuple[str, int]]:
    """Keys holding at least ``hot_share`` of ``df``'s rows, with a salt count.

    The salt count spreads a key over as many tasks as its share of the rows
    would fill at an even split. At most ``1 / hot_share`` keys qualify, so
    the returned list is bounded whatever the data size.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    limit = max(1, int(math.ceil(1.0 / hot_share)))
    # One job: the key total (NULL key) next to the `limit` largest keys.
    total_row = counts.agg(F.sum("_n").alias("_n")).select(F.lit(None).cast(df.schema[key].dataType).alias(key), "_n")
    top_rows = counts.orderBy(F.col("_n").desc(), F.col(key)).limit(limit)
    rows = total_row.unionByName(top_rows).collect()
    total = next((r["_n"] for r in rows if r[key] is None), None) or 0
    if total == 0:
        return []
    top = [r for r in rows if r[key] is not None]
    out = []
    for row in top:
        if row["_n"] >= hot_share * total:
            salts = min(n_parts, max(2, int(math.ceil(row["_n"] * n_parts / total))))
            out.append((row[key], salts))
    return out


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread: str,
    how: str = "left",
    hot_share: float = 0.002,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``left`` to ``right`` on ``key``, salting hot keys.

    ``spread`` is a left column that varies within a key (e.g. the review
    id); its hash picks the salt bucket, so the result is deterministic.
    NULL keys never match. Duplicate right keys multiply rows as usual.
    Hot keys are counted on ``key_source`` (any table with the key column
    whose key sizes resemble ``left``'s, such as the raw table ``left`` was
    cleaned from, which is cheaper to read); by default on ``left``. Which
    keys are salted only affects balance, never the result.
    """
    spark = left.sparkSession
    hot = hot_keys(key_source if key_source is not None else left, key, hot_share)
    if not hot:
        return left.join(right, key, how)
    schema = T.StructType(
        [T.StructField(key, right.schema[key].dataType), T.StructField("_salts", T.IntegerType())]
    )
    # At most 1 / hot_share rows: a proven broadcast bound.
    hot_df = F.broadcast(spark.createDataFrame(hot, schema))
    salted_left = left.join(hot_df, key, "left").withColumn(
        "_salt",
        # Rows without a key match nothing, so any bucket is right for them.
        F.when(F.col(key).isNull(), F.pmod(F.xxhash64(F.col(spread)), F.lit(NULL_BUCKETS)).cast("int"))
        .when(F.col("_salts").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64(F.col(spread)), F.col("_salts")).cast("int")),
    ).drop("_salts")
    salted_right = right.join(hot_df, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col("_salts") - 1)
            )
        ),
    ).drop("_salts")
    return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")


def product_lookup(products: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Catalogue columns used by review reports, renamed where they clash.

    The review table has its own ``title``; the listing title becomes
    ``product_title``. ``price_numeric`` is the parsed price.
    """
    cols = [
        F.col("parent_asin"),
        F.col("title").alias("product_title"),
        F.col("price"),
        C.parse_price("price").alias("price_numeric"),
    ]
    cols += [F.col(c) for c in (extra or [])]
    return products.select(*cols)


def join_products(
    reviews: DataFrame,
    products: DataFrame,
    how: str = "left",
    extra: list[str] | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join reviews to catalogue listings on ``parent_asin``.

    A key listed twice yields two rows; NULL keys never match; reviews
    without a listing keep NULL product columns.
    """
    return skew_safe_join(
        reviews, product_lookup(products, extra), "parent_asin", "review_id", how, key_source=key_source
    )


def priced_reviews(
    clean: DataFrame,
    products: DataFrame,
    extra: list[str] | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Clean reviews joined to listings whose price parses to a number.

    Equal to the left join followed by dropping rows without a price, but
    only priced listings are shuffled.
    """
    lookup = product_lookup(products, extra).where(F.col("price_numeric").isNotNull())
    return skew_safe_join(clean, lookup, "parent_asin", "review_id", "inner", key_source=key_source)
