"""Every query that has reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from voteworth.plans import runs
from voteworth.plans.sql import reference_sql

SQL = reference_sql()
ORDERED = {
    "rating_by_verified", "rating_by_purchase_type", "helpfulness_by_rating", "helpfulness_by_verified",
    "helpfulness_by_text_length", "helpfulness_by_rating_and_length", "photo_impact", "yearly_satisfaction",
    "photo_share_by_year", "temporal_trends", "monthly_running_trend", "monthly_trends_by_purchase_type",
    "helpfulness_by_price_tier", "price_tier_bounds", "top_products_by_helpful_votes", "keyword_report",
    "top_terms_by_rating", "text_length_percentiles_by_rating", "helpfulness_by_current_price_tier",
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


# Analyses whose function name differs from the name of their result.
FUNCTIONS = {"clean_reviews": runs.clean_reviews_table, "join_products": runs.join_products_table}


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, sf001, con, name):
    df = FUNCTIONS.get(name, getattr(runs, name, None))(spark, sf001)
    assert_same_rows(df, con, SQL[name], ordered=name in ORDERED)
