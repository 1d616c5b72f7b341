"""Seeded sampling and the review merge rule."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from voteworth.operators.upsert import merge_latest
from voteworth.plans import runs


def test_sample_is_exact_nested_and_partition_free(spark, sf001):
    small = {r.review_id for r in runs.sample_reviews(spark, sf001, n=50).collect()}
    large = {r.review_id for r in runs.sample_reviews(spark, sf001, n=500).collect()}
    assert len(small) == 50 and len(large) == 500 and small <= large
    other_seed = {r.review_id for r in runs.sample_reviews(spark, sf001, n=50, seed=7).collect()}
    assert other_seed != small
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {r.review_id for r in runs.sample_reviews(spark, sf001, n=50).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again == small


def test_sample_larger_than_table_returns_every_review_once(spark, sf0001):
    rows = runs.sample_reviews(spark, sf0001, n=10_000_000)
    distinct = spark.read.parquet(os.path.join(sf0001, "reviews.parquet")).select("review_id").distinct().count()
    assert rows.count() == distinct == rows.select("review_id").distinct().count()


def test_later_arrival_replaces_and_ties_keep_the_current_row(spark):
    schema = "review_id long, rating double, ingested_at timestamp"
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 6, 1)
    current = spark.createDataFrame([(1, 1.0, t1), (2, 2.0, t2)], schema)
    incoming = spark.createDataFrame([(1, 5.0, t2), (2, 9.0, t2), (2, 8.0, t1), (3, 3.0, t1)], schema)
    got = {r.review_id: r.rating for r in merge_latest(current, incoming).collect()}
    assert got == {1: 5.0, 2: 2.0, 3: 3.0}
    twice = merge_latest(merge_latest(current, incoming), incoming)
    assert {r.review_id: r.rating for r in twice.collect()} == got


def test_versioned_table_reads_last_complete_version(spark):
    from voteworth.plans.jobs import VersionedTable

    table = VersionedTable(spark, os.path.join(tempfile.mkdtemp(prefix="versions-"), "t"))
    assert table.latest() is None
    table.write(spark.range(3))
    table.write(spark.range(5).where(F.col("id") > 2))
    os.makedirs(os.path.join(table.path, "v=3"))  # an unfinished write: no _SUCCESS marker
    assert table.latest() == 2 and table.read().count() == 2


def test_sample_ids_match_a_full_sort(spark):
    from voteworth.functions import columns as C
    from voteworth.operators.sampling import SAMPLE_SALT, sample_ids

    # Ids with repeats, as re-delivered rows would have.
    rows = spark.range(0, 3000).select((F.col("id") % 2500).alias("review_id"))
    got = {r.review_id for r in sample_ids(rows, 40, seed=9).collect()}
    hashed = rows.distinct().select("review_id", C.unit_hash("review_id", 9, SAMPLE_SALT).alias("u")).collect()
    expected = {r.review_id for r in sorted(hashed, key=lambda r: (r.u, r.review_id))[:40]}
    assert got == expected
