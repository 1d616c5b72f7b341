"""Reports over six reviews made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from voteworth.operators import reports as R
from voteworth.operators.quality import duplicate_reviews

DAY = 86_400_000
COLUMNS = (
    "review_id long, parent_asin string, user_id string, rating double, helpful_vote long, is_helpful int, "
    "verified_purchase boolean, timestamp long, review_date date, has_images string, title string, text string"
)


def _review(i, product, user, rating, votes, verified, day, images="Text Only"):
    date = dt.date(1970, 1, 1) + dt.timedelta(day)
    return (i, product, user, rating, votes, int(votes > 0), verified, day * DAY, date, images, f"title {i}", f"text {i}")


@pytest.fixture(scope="module")
def reviews(spark):
    rows = [
        _review(1, "A", "u", 5.0, 4, True, 10, "With Photos"),
        _review(2, "A", "u", 5.0, 4, None, 11),
        _review(3, "A", "v", 2.0, 0, True, 12),
        _review(4, "A", "w", 4.0, 9, False, 13),
        _review(5, "B", "u", 3.0, 8, True, 14),
        _review(6, None, "v", 1.0, 1, True, 15),
    ]
    return spark.createDataFrame(rows, COLUMNS).cache()


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([("A",), ("A",), ("C",)], "parent_asin string")


def _date(day):
    return dt.date(1970, 1, day + 1)


def test_product_review_summary(reviews, products):
    got = {r.parent_asin: r.asDict() for r in R.product_review_summary(reviews, products).collect()}
    assert got.keys() == {"A", "B"}
    want = {"review_count": 4, "avg_rating": 4.0, "helpful_rate": 0.75, "helpful_votes": 17, "photo_share": 0.25,
            "first_review_date": _date(10), "last_review_date": _date(13), "in_catalogue": True}
    assert want.items() <= got["A"].items()
    assert got["B"]["in_catalogue"] is False and got["B"]["helpful_votes"] == 8


def test_reviewer_activity(reviews):
    got = {r.user_id: tuple(r)[1:] for r in R.reviewer_activity(reviews).collect()}
    assert got["u"] == (3, 1.0, 16, pytest.approx(13 / 3), pytest.approx(2 / 3), _date(10), _date(14))
    assert got["v"] == (2, 0.5, 1, 1.5, 1.0, _date(12), _date(15))
    assert got["w"] == (1, 1.0, 9, 4.0, 0.0, _date(13), _date(13))


def test_top_products_and_reviews(reviews):
    assert [tuple(r) for r in R.top_products_by_helpful_votes(reviews).collect()] == [(1, "A", 17, 4, 0.75), (2, "B", 8, 1, 1.0)]
    got = {(r.parent_asin, r["rank"], r.review_id, r.title) for r in R.top_reviews_per_product(reviews, 2).collect()}
    assert got == {("A", 1, 4, "title 4"), ("A", 2, 1, "title 1"), ("B", 1, 5, "title 5")}


def test_unmatched_products(reviews, products):
    got = {tuple(r) for r in R.unmatched_products(reviews, products).collect()}
    assert got == {("B", 1, _date(14), _date(14)), (None, 1, _date(15), _date(15))}


def test_helpfulness_by_place_and_by_deviation(reviews):
    order = {r.position_up_to: (r.helpful_rate, r.avg_helpful_votes, r.review_count) for r in R.helpfulness_by_review_order(reviews).collect()}
    # First: reviews 1 and 5. Second to tenth: reviews 2, 3 and 4.
    assert order == {1: (1.0, 6.0, 2), 10: (pytest.approx(2 / 3), pytest.approx(13 / 3), 3)}
    # Others of product A average 11/3, 11/3, 14/3 and 4: off by 1.33, 1.33, -2.67 and 0.
    deviation = {r.deviation: (r.helpful_rate, r.avg_helpful_votes, r.review_count) for r in R.helpfulness_by_rating_deviation(reviews).collect()}
    assert deviation == {1: (1.0, 4.0, 2), -3: (0.0, 0.0, 1), 0: (1.0, 9.0, 1)}


def test_reviewer_deciles(spark):
    """Twenty reviewers with one to twenty reviews; only the most active one is found helpful."""
    rows = [(f"u{n:02d}", int(n == 20)) for n in range(1, 21) for _ in range(n)]
    got = {r.decile: tuple(r)[1:] for r in R.reviewer_helpfulness_deciles(spark.createDataFrame(rows, "user_id string, is_helpful int")).collect()}
    assert got[1] == (2, 1, 2, 3, 0.0) and got[10] == (2, 19, 20, 39, pytest.approx(20 / 39)) and len(got) == 10


def test_copies_that_differ_by_a_microsecond_are_two_versions(spark):
    times = [dt.datetime(2023, 1, 1, 0, 0, 0, n) for n in (1, 1, 2)]
    rows = [(1, t) for t in times] + [(2, times[0])]
    got = duplicate_reviews(spark.createDataFrame(rows, "review_id long, ingested_at timestamp")).collect()
    assert [(r.review_id, r.copies, r.distinct_rows, r.last_ingested_at) for r in got] == [(1, 3, 2, times[2])]
