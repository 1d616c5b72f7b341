"""Continuous ingestion and running counts over arriving review rows.

Each job reads review files as a Structured Streaming source with the
declared schema and drops re-delivered review ids with Spark's stateful
``dropDuplicates`` (copies are identical, and a copy may arrive years
later, so the state has no watermark; a cluster should use the RocksDB
state store). Every micro-batch is written with ``foreachBatch`` once per
batch id: if the job stops after writing but before committing, the
restarted job replays the same batch, finds it already written and skips
it, so no row is lost or written twice; readers only see completed batch
folders. Nothing is overwritten or deleted.

Counting jobs write per-batch partial aggregates; the current result is
the merge of all partials (sums and maxima), which does not depend on how
rows were split into batches or in what order they arrived.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voteworth.functions import columns as C
from voteworth.operators.quality import invalid_reason, is_late
from voteworth.sources.tables import REVIEW_SCHEMA
from voteworth.sources.versions import read_batches, write_batch_once

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]


#: Files that one micro-batch takes, so that a long backlog is read in parts.
FILES_PER_BATCH = 1000


def review_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Review rows arriving as Parquet files under ``path``.

    ``path`` may be a folder that receives files or a single Parquet file.
    """
    reader = spark.readStream.schema(REVIEW_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_batches(df: DataFrame, on_batch, checkpoint: str) -> None:
    """Hands everything that has arrived to ``on_batch``, from where the checkpoint left off."""
    query = (
        df.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    write_batch_once(df, folder, batch_id)


def unique_reviews(stream: DataFrame) -> DataFrame:
    """Arriving reviews with re-delivered ids dropped (stateful)."""
    return stream.dropDuplicates(["review_id"])


def ingest_reviews(stream: DataFrame, clean_table: str, quarantine_table: str, checkpoint: str) -> None:
    """Validate arriving reviews: valid rows go to ``clean_table``, invalid
    ones to ``quarantine_table`` with their reason."""
    tagged = unique_reviews(stream).withColumn("reason", invalid_reason())

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch(batch.where(F.col("reason").isNull()).select(*REVIEW_COLUMNS), clean_table, batch_id)
            _write_batch(batch.where(F.col("reason").isNotNull()), quarantine_table, batch_id)
        finally:
            batch.unpersist()

    run_batches(tagged, on_batch, checkpoint)


def clean_unique(stream: DataFrame) -> DataFrame:
    """Arriving clean reviews, each once."""
    kept = stream.where(F.col("text").isNotNull() & F.col("rating").isNotNull())
    return unique_reviews(kept).withColumns(
        {"helpful_vote": C.votes_or_zero(), "is_helpful": C.is_helpful()}
    )


def monthly_counts(stream: DataFrame, partials: str, late_table: str, checkpoint: str) -> None:
    """Per-batch monthly counts of on-time clean reviews; late rows set aside."""
    rows = clean_unique(stream).withColumn("_late", is_late())

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch(batch.where(F.col("_late")).select(*REVIEW_COLUMNS), late_table, batch_id)
            on_time = batch.where(~F.col("_late") & F.col("timestamp").isNotNull())
            part = on_time.groupBy(C.year_month(C.utc_date_from_millis("timestamp")).alias("year_month")).agg(
                F.count(F.lit(1)).alias("monthly_count"), F.sum("is_helpful").cast("bigint").alias("helpful_count")
            )
            _write_batch(part, partials, batch_id)
        finally:
            batch.unpersist()

    run_batches(rows, on_batch, checkpoint)


def merged_monthly_counts(spark: SparkSession, partials: str) -> DataFrame:
    """Current monthly counts from all written partials."""
    merged = read_batches(spark, partials).groupBy("year_month").agg(
        F.sum("monthly_count").cast("bigint").alias("monthly_count"),
        F.sum("helpful_count").cast("bigint").alias("helpful_count"),
    )
    return merged.withColumn(
        "monthly_helpful_rate", F.col("helpful_count") / F.col("monthly_count")
    ).orderBy("year_month")


def rating_counts(stream: DataFrame, partials: str, checkpoint: str) -> None:
    """Per-batch counts of clean reviews per (verified flag, rating)."""
    rows = clean_unique(stream)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("verified_purchase", "rating").agg(F.count(F.lit(1)).alias("review_count"))
        _write_batch(part, partials, batch_id)

    run_batches(rows, on_batch, checkpoint)


def ingested_table(spark: SparkSession, table: str) -> DataFrame:
    """The rows an ingestion job has written to ``table`` so far."""
    return read_batches(spark, table).select(*REVIEW_COLUMNS)


def merged_rating_counts(spark: SparkSession, partials: str) -> DataFrame:
    return (
        read_batches(spark, partials)
        .groupBy("verified_purchase", "rating")
        .agg(F.sum("review_count").cast("bigint").alias("review_count"))
        .orderBy(F.col("verified_purchase").asc_nulls_first(), "rating")
    )


def product_counts(stream: DataFrame, partials: str, checkpoint: str) -> None:
    """Per-batch per-product counts, votes and latest review time.

    Each batch is pre-aggregated per product before its shuffle, so a
    product holding a large share of reviews is no hot spot.
    """
    rows = clean_unique(stream).where(F.col("parent_asin").isNotNull())

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("parent_asin").agg(
            F.count(F.lit(1)).alias("review_count"),
            F.sum("helpful_vote").cast("bigint").alias("helpful_votes"),
            F.sum("is_helpful").cast("bigint").alias("helpful_reviews"),
            F.max("timestamp").alias("last_timestamp"),
        )
        _write_batch(part, partials, batch_id)

    run_batches(rows, on_batch, checkpoint)


def merged_product_counts(spark: SparkSession, partials: str) -> DataFrame:
    return (
        read_batches(spark, partials)
        .groupBy("parent_asin")
        .agg(
            F.sum("review_count").cast("bigint").alias("review_count"),
            F.sum("helpful_votes").cast("bigint").alias("helpful_votes"),
            F.sum("helpful_reviews").cast("bigint").alias("helpful_reviews"),
            F.max("last_timestamp").alias("_last"),
        )
        .select(
            "parent_asin",
            "review_count",
            "helpful_votes",
            "helpful_reviews",
            C.millis_to_timestamp("_last").alias("last_review_time"),
        )
    )
