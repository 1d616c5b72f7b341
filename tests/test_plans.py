"""Physical plans keep the properties the analyses rely on at scale."""

from __future__ import annotations

import re

import pytest

from voteworth.plans import runs

LAZY_ANALYSES = [
    "rating_by_verified", "helpfulness_by_rating", "helpfulness_by_text_length", "photo_impact",
    "temporal_trends", "monthly_running_trend", "product_review_summary", "reviewer_activity",
    "dataset_profile", "keyword_report", "idf_weights", "tfidf", "term_helpfulness", "top_terms_by_rating",
    "helpfulness_by_price_tier", "category_price_tiers", "yearly_helpfulness_by_category", "unmatched_products",
    "duplicate_reviews", "approx_distinct_reviewers_by_year", "text_length_percentiles_by_rating",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_ANALYSES)
def test_no_cross_products(spark, sf0001, name):
    plan = _plan(getattr(runs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(runs.rating_by_verified(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "rating" in schema and "verified_purchase" in schema
    for unread in ("images", "title", "user_id", "asin", "ingested_at", "helpful_vote"):
        assert unread not in schema


def test_keyword_statistics_read_reviews_once(spark, sf0001):
    df = runs.keyword_report(spark, sf0001)
    df.collect()
    plan = _plan(df)
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1


def test_report_aggregates_are_partial_before_the_shuffle(spark, sf0001):
    plan = _plan(runs.product_review_summary(spark, sf0001))
    assert "partial_count" in plan and "partial_sum" in plan


@pytest.mark.parametrize("name", ["term_counts", "tfidf", "assemble_features"])
def test_terms_are_counted_within_each_document(spark, sf0001, name):
    """A grouping by document and term would hold all documents of a task in memory."""
    assert not re.search(r"Aggregate\(keys=\[review_id#\d+L?, ", _plan(getattr(runs, name)(spark, sf0001)))
