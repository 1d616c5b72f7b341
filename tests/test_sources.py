"""Landing tables, column checks and report writers."""

from __future__ import annotations

import os
import tempfile

import pytest

from voteworth.sources import sinks
from voteworth.sources.tables import SchemaMismatch, read_products, read_reviews, table_path


def test_landing_keeps_every_row_and_skips_existing_target(spark, sf0001):
    reviews = read_reviews(spark, table_path(sf0001, "reviews"))
    target = os.path.join(tempfile.mkdtemp(prefix="land-"), "reviews")
    landed = sinks.land_reviews(reviews, target)
    assert landed.count() == reviews.count()
    assert landed.schema == reviews.schema
    again = sinks.land_reviews(reviews.limit(3), target)
    assert again.count() == reviews.count()


def test_missing_or_mistyped_columns_fail_before_writing(spark):
    bad = spark.createDataFrame([(1, "x")], "review_id long, text string")
    target = os.path.join(tempfile.mkdtemp(prefix="land-"), "reviews")
    with pytest.raises(SchemaMismatch):
        sinks.land_reviews(bad, target)
    assert not os.path.exists(target)
    typed = spark.createDataFrame([("P", "t", 3)], "parent_asin string, title string, price int")
    with pytest.raises(SchemaMismatch):
        sinks.land_products(typed, target)


def test_empty_catalogue_lands_as_empty_table(spark):
    empty = spark.createDataFrame([], "parent_asin string, title string, price string")
    folder = tempfile.mkdtemp(prefix="land-")
    empty.write.parquet(os.path.join(folder, "product_meta.parquet"))
    products = read_products(spark, table_path(folder, "product_meta"))
    landed = sinks.land_products(products, os.path.join(folder, "landed"))
    assert landed.count() == 0 and landed.columns == ["parent_asin", "title", "price"]


def test_report_csv_has_header_and_counts_rows(spark):
    df = spark.createDataFrame([(True, 5.0, 3), (None, 1.0, 2), (False, 4.0, 1)], "verified_purchase boolean, rating double, review_count long")
    target = os.path.join(tempfile.mkdtemp(prefix="csv-"), "report")
    assert sinks.write_report_csv(df, target, ["verified_purchase", "rating"]) == 3
    part = [p for p in os.listdir(target) if p.startswith("part-")][0]
    lines = open(os.path.join(target, part)).read().splitlines()
    assert lines[0] == "verified_purchase,rating,review_count"
    assert lines[1:] == [",1.0,2", "false,4.0,1", "true,5.0,3"]
    assert sinks.write_report_csv(df.limit(1), target, ["verified_purchase", "rating"]) == 1
    assert spark.read.option("header", True).csv(target).count() == 1


def test_existing_table_without_a_marker_stays_unless_overwritten(spark, sf0001):
    reviews = read_reviews(spark, table_path(sf0001, "reviews"))
    target = os.path.join(tempfile.mkdtemp(prefix="landing-"), "reviews")
    reviews.limit(10).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(target)
    assert not os.path.exists(os.path.join(target, "_SUCCESS"))
    assert sinks.land_reviews(reviews, target).count() == 10
    assert sinks.land_reviews(reviews, target, overwrite=True).count() == reviews.count()
