"""Benchmark decontamination: short test items found inside long documents.

A document holds an item when it has at least ``threshold`` of the item's
distinct five-word shingles. Items are partitioned by size, and each size class
has its own MinHash sketch length: the item's smallest shingle hashes, one more
than a contained item can miss. A document that holds an item therefore always
holds a member of its sketch. Sketch hits are then verified by exact shingle
containment. All steps are Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voteworth.llm.native import PLAIN_WORD, sent_if_small, window_hashes, words
from voteworth.workspace import freeze

WIDTH = 5
THRESHOLD = 0.8


def _shingles(items: Column, widths: list[int]) -> Column:
    """Distinct shingle hashes; each width has hashes of its own."""
    return F.array_distinct(F.concat(*[window_hashes(items, width) for width in widths]))


def _words(text: str) -> Column:
    return words(F.lower(text), PLAIN_WORD)


def item_shingles(items: DataFrame) -> DataFrame:
    """item_id, width, shingles of every item with a word.

    Shingles have five words, or all words of a shorter item.
    """
    split = items.select("item_id", _words("text").alias("words")).where(F.size("words") > 0)
    width = F.least(F.size("words"), F.lit(WIDTH))
    shingles = F.coalesce(*[F.when(width == k, _shingles(F.col("words"), [k])) for k in range(1, WIDTH + 1)])
    return split.select("item_id", width.alias("width"), shingles.alias("shingles"))


def sketches(shingled: DataFrame, threshold: float) -> DataFrame:
    """hash, item_id: the MinHash sketch of every item.

    Size class c holds items of 2**c to 2**(c+1) - 1 shingles. Its sketches are
    as long as its largest item needs.
    """
    size = F.size("shingles")
    largest = F.pow(F.lit(2), F.floor(F.log2(size)) + 1) - 1
    length = largest - F.ceil(largest * F.lit(threshold) - F.lit(1e-9)) + 1
    rows = shingled.select("item_id", length.alias("length"), F.explode("shingles").alias("hash"))
    by_item = Window.partitionBy("item_id").orderBy("hash")
    return rows.withColumn("rank", F.row_number().over(by_item)).where("rank <= length").select("hash", "item_id")


def contained_items(documents: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of a document and an item that it holds.

    Returns doc_id, item_id, item_shingles, found_shingles and containment.
    Null and wordless texts are in no pair, nor are rows without an id. Rows
    that share a doc_id are tested one by one and reported once, with their
    best containment. Empty tables give no rows.
    """
    shingled = freeze(item_shingles(items.where(F.col("item_id").isNotNull())))
    widths = [row.width for row in shingled.select("width").distinct().collect()] or [WIDTH]
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")

    def hashed(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", _words("text").alias("words")).select("doc_id", _shingles(F.col("words"), widths).alias("present"))

    sketched = sent_if_small(freeze(sketches(shingled, threshold)))
    hits = hashed(texts).select("doc_id", F.explode("present").alias("hash")).join(sketched, "hash")
    candidates = freeze(hits.select("doc_id", "item_id").distinct())
    suspects = freeze(candidates.select("doc_id").distinct())

    pairs = candidates.join(sent_if_small(shingled), "item_id")
    present = hashed(texts.join(sent_if_small(suspects), "doc_id", "left_semi"))
    found = F.size(F.array_intersect("shingles", "present"))
    counted = present.join(pairs, "doc_id").select(
        "doc_id", "item_id", F.size("shingles").alias("item_shingles"), found.alias("found_shingles")
    )
    best = counted.groupBy("doc_id", "item_id").agg(
        F.max("item_shingles").alias("item_shingles"), F.max("found_shingles").alias("found_shingles")
    )
    containment = F.col("found_shingles") / F.col("item_shingles")
    return best.withColumn("containment", containment).where(F.col("containment") >= threshold)


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return contained_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
