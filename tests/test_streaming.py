"""Streaming jobs give the batch answer whatever the batches, and resume."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from voteworth.operators.cleaning import clean_reviews
from voteworth.operators.quality import with_validation
from voteworth.operators.reports import rating_by_verified
from voteworth.sources.tables import read_reviews, table_path
from voteworth.streaming import reviews as ST


@pytest.fixture(scope="module")
def arrivals(spark, sf001):
    """The sf0.01 reviews cut into six arrival files in shuffled order."""
    reviews = read_reviews(spark, table_path(sf001, "reviews"))
    folder = tempfile.mkdtemp(prefix="arrivals-")
    parts = reviews.withColumn("_f", F.abs(F.xxhash64("review_id", "ingested_at")) % 6)
    for i in (3, 0, 5, 1, 4, 2):
        parts.where(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(os.path.join(folder, f"batch{i}"))
    return reviews, folder


def _stage(folder, names):
    """A source folder that exposes only the named arrival files."""
    src = tempfile.mkdtemp(prefix="src-")
    for name in names:
        for f in os.listdir(os.path.join(folder, name)):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(folder, name, f), os.path.join(src, f"{name}-{f}"))
    return src


def test_ingest_in_small_batches_equals_batch_validation(spark, arrivals):
    reviews, folder = arrivals
    src = _stage(folder, [f"batch{i}" for i in range(6)])
    out = tempfile.mkdtemp(prefix="ingest-")
    stream = ST.review_stream(spark, src, files_per_batch=1)
    ST.ingest_reviews(stream, f"{out}/clean", f"{out}/quarantine", f"{out}/ckpt")
    clean = ST.ingested_table(spark, f"{out}/clean")
    expected = with_validation(reviews).where(F.col("reason").isNull()).drop("reason")
    assert clean.count() == expected.count() == clean.select("review_id").distinct().count()
    assert clean.exceptAll(expected).count() == 0


def test_rating_counts_resume_after_stop(spark, arrivals):
    reviews, folder = arrivals
    src = tempfile.mkdtemp(prefix="src-")
    out = tempfile.mkdtemp(prefix="ratings-")
    for step in ([0, 1], [2, 3, 4, 5]):
        for i in step:
            for f in os.listdir(os.path.join(folder, f"batch{i}")):
                if f.endswith(".parquet"):
                    os.symlink(os.path.join(folder, f"batch{i}", f), os.path.join(src, f"batch{i}-{f}"))
        ST.rating_counts(ST.review_stream(spark, src, files_per_batch=2), f"{out}/partials", f"{out}/ckpt")
    got = {tuple(r) for r in ST.merged_rating_counts(spark, f"{out}/partials").collect()}
    expected = {tuple(r) for r in rating_by_verified(clean_reviews(reviews)).collect()}
    assert got == expected


def test_product_counts_include_the_hot_product(spark, arrivals):
    reviews, folder = arrivals
    src = _stage(folder, [f"batch{i}" for i in range(6)])
    out = tempfile.mkdtemp(prefix="products-")
    ST.product_counts(ST.review_stream(spark, src, files_per_batch=3), f"{out}/partials", f"{out}/ckpt")
    got = {r.parent_asin: r.review_count for r in ST.merged_product_counts(spark, f"{out}/partials").collect()}
    exact = clean_reviews(reviews).where(F.col("parent_asin").isNotNull()).groupBy("parent_asin").count()
    assert got == {r.parent_asin: r["count"] for r in exact.collect()}
    assert max(got.values()) >= 0.05 * sum(got.values())


def test_replayed_batch_is_not_written_twice(spark):
    from voteworth.sources.versions import read_batches, write_batch_once

    root = tempfile.mkdtemp(prefix="batches-")
    df = spark.range(5)
    write_batch_once(df, root, 0)
    write_batch_once(df, root, 0)
    write_batch_once(spark.range(2), root, 1)
    os.makedirs(os.path.join(root, "batch=2", "attempt=unfinished"))  # made up: a write that never completed
    assert read_batches(spark, root).count() == 7


def test_monthly_trends_set_late_rows_aside(spark, arrivals):
    from voteworth.operators.quality import is_late
    from voteworth.sources.versions import read_batches

    reviews, folder = arrivals
    src = _stage(folder, [f"batch{i}" for i in range(6)])
    out = tempfile.mkdtemp(prefix="monthly-")
    ST.monthly_counts(ST.review_stream(spark, src, files_per_batch=2), f"{out}/partials", f"{out}/late", f"{out}/ckpt")
    clean = clean_reviews(reviews)
    late = read_batches(spark, f"{out}/late")
    assert late.count() == clean.where(is_late()).count()
    counted = ST.merged_monthly_counts(spark, f"{out}/partials").agg(F.sum("monthly_count")).first()[0]
    assert counted == clean.where(~is_late() & F.col("timestamp").isNotNull()).count()
