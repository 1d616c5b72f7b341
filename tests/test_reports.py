"""Report operators on small hand-built review rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from voteworth.operators import reports as R
from voteworth.operators import trends as TR
from voteworth.operators.cleaning import clean_reviews, enrich_reviews
from voteworth.operators.joins import join_products, skew_safe_join
from voteworth.plans import jobs as J

REVIEWS = (
    "review_id long, parent_asin string, rating double, text string, helpful_vote long, "
    "verified_purchase boolean, timestamp long, images array<string>"
)
JAN, FEB, APR = 1672531200000, 1675209600000, 1680307200000


def _reviews(spark, rows):
    return enrich_reviews(clean_reviews(spark.createDataFrame(rows, REVIEWS)))


def test_flag_groups_and_purchase_type_labels(spark):
    rows = [
        (1, "P", 5.0, "a", 1, True, JAN, None), (2, "P", 5.0, "b", 0, True, JAN, None),
        (3, "P", 4.0, "c", 0, True, JAN, None), (4, "P", 1.0, "d", 2, False, JAN, None),
        (5, "P", 1.0, "e", 0, None, JAN, None), (6, "P", 3.0, "f", 0, False, JAN, None),
    ]
    df = _reviews(spark, rows)
    by_flag = [tuple(r) for r in R.rating_by_verified(df).collect()]
    assert by_flag == [(None, 1.0, 1), (False, 1.0, 1), (False, 3.0, 1), (True, 4.0, 1), (True, 5.0, 2)]
    by_type = [tuple(r) for r in R.rating_by_purchase_type(df).collect()]
    assert by_type == [("Unverified", 1.0, 2), ("Unverified", 3.0, 1), ("Verified", 4.0, 1), ("Verified", 5.0, 2)]


def test_month_gaps_take_the_previous_month_present(spark):
    rows = [(1, "P", 5.0, "a", 1, True, JAN, None), (2, "P", 5.0, "b", 0, True, JAN, None),
            (3, "P", 4.0, "c", 1, True, APR, None), (4, "P", 4.0, "c", 0, True, None, None)]
    df = _reviews(spark, rows)
    got = [tuple(r) for r in TR.temporal_trends(df).collect()]
    assert got == [(None, 1, 0.0, None, 1.0), ("2023-01", 2, 0.5, 1, 1.5), ("2023-04", 1, 1.0, 2, pytest.approx(4 / 3))]
    running = [(r.year_month, r.prev_month_count, r.running_avg) for r in TR.monthly_running_trend(df).collect()]
    assert running == [(None, None, 1.0), ("2023-01", 1, 1.5), ("2023-04", 2, pytest.approx(4 / 3))]


def test_reference_trend_case(spark):
    # Labels by month: (1, 0) in January, (1) in February, (1, 0, 1) in April.
    rows = [(1, "P", 5.0, "a", 1, True, JAN, None), (2, "P", 5.0, "a", 0, True, JAN, None),
            (3, "P", 5.0, "a", 1, True, FEB, None), (4, "P", 5.0, "a", 1, True, APR, None),
            (5, "P", 5.0, "a", 0, True, APR, None), (6, "P", 5.0, "a", 1, True, APR, None)]
    got = [(r.monthly_helpful_rate, r.rolling_3mo_avg) for r in TR.temporal_trends(_reviews(spark, rows)).collect()]
    assert got == [(0.5, 2.0), (1.0, 1.5), (pytest.approx(2 / 3), 2.0)]


def test_length_bins_photos_and_years(spark):
    rows = [(1, "P", 5.0, "x" * 10, 1, True, JAN, ["u"]), (2, "P", 4.0, "x" * 100, 0, True, JAN, []),
            (3, "P", 3.0, "x" * 200, 0, True, 1262304000000, None), (4, "P", 2.0, "", 3, True, JAN, None)]
    df = _reviews(spark, rows)
    bins = [r.text_length_bin for r in R.helpfulness_by_text_length(df).collect()]
    assert bins == ["very_short", "short", "medium"]
    photos = {r.has_images: (r.review_count, r.helpful_rate) for r in R.photo_impact(df).collect()}
    assert photos == {"Text Only": (3, pytest.approx(1 / 3)), "With Photos": (1, 1.0)}
    years = [r.review_year for r in R.yearly_satisfaction(df).collect()]
    assert years == [2023]


def test_duplicate_listing_keys_multiply_rows_and_titles_do_not_clash(spark):
    reviews = clean_reviews(spark.createDataFrame(
        [(1, "P", 5.0, "a", 1, True, JAN, None), (2, "Q", 4.0, "b", 0, True, JAN, None),
         (3, None, 4.0, "c", 0, True, JAN, None)], REVIEWS,
    ).withColumn("title", F.lit("review title")))
    products = spark.createDataFrame([("P", "P one", "$5"), ("P", "P one (New)", "$6")], "parent_asin string, title string, price string")
    joined = join_products(reviews, products).orderBy("review_id", "product_title").collect()
    assert [(r.review_id, r.product_title, r.title) for r in joined] == [
        (1, "P one", "review title"), (1, "P one (New)", "review title"), (2, None, "review title"), (3, None, "review title"),
    ]


def test_salted_join_equals_plain_join_for_a_hot_key(spark):
    left = spark.range(0, 3000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 'hot' ELSE concat('k', id % 50) END AS k")
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3)], "k string, v int")
    salted = skew_safe_join(left, right, "k", "id", "left", hot_share=0.01)
    plain = left.join(right, "k", "left")
    assert salted.count() == plain.count() == 4000
    assert salted.exceptAll(plain.select(*salted.columns)).count() == 0


def test_price_tiers_reference_case(spark):
    reviews = clean_reviews(spark.createDataFrame(
        [(i, f"P{i}", 5.0, "t", i % 2, True, JAN, None) for i in range(1, 5)], REVIEWS))
    products = spark.createDataFrame([(f"P{i}", "t", f"${i}0") for i in range(1, 5)], "parent_asin string, title string, price string")
    tiers = J.price_tiers(reviews, products, keep=["is_helpful"]).orderBy("price_numeric").collect()
    assert [r.price_quartile for r in tiers] == [1, 2, 3, 4]
    products2 = spark.createDataFrame([(f"P{i}", "t", None if i == 2 else f"${i}0") for i in range(1, 5)], "parent_asin string, title string, price string")
    assert J.price_tiers(reviews, products2, keep=["is_helpful"]).count() == 3


def test_export_writes_seven_headed_reports(spark, sf0001):
    from voteworth.sources.tables import read_products, read_reviews, table_path

    reviews = read_reviews(spark, table_path(sf0001, "reviews"))
    products = read_products(spark, table_path(sf0001, "product_meta"))
    folder = tempfile.mkdtemp(prefix="dashboard-")
    counts = {r.report: r.row_count for r in J.export_dashboard_reports(reviews, products, folder).collect()}
    clean = enrich_reviews(clean_reviews(reviews))
    assert counts["helpfulness_by_rating"] == R.helpfulness_by_rating(clean).count()
    assert counts["temporal_trends"] == TR.temporal_trends(clean).count()
    assert counts["helpfulness_by_price_tier"] == 4
    report = os.path.join(folder, "photo_impact")
    part = [p for p in os.listdir(report) if p.startswith("part-")][0]
    header = open(os.path.join(report, part)).readline().strip()
    assert header == "has_images,helpful_rate,avg_helpful_votes,review_count"
    again = {r.report: r.row_count for r in J.export_dashboard_reports(reviews, products, folder).collect()}
    assert again == counts
    assert spark.read.option("header", True).csv(report).count() == 2


@pytest.mark.parametrize(
    "name,column",
    [
        ("rating_by_verified", "review_count"),
        ("rating_by_purchase_type", "review_count"),
        ("helpfulness_by_text_length", "review_count"),
        ("helpfulness_by_rating", "review_count"),
        ("helpfulness_by_rating_and_length", "review_count"),
        ("photo_impact", "review_count"),
        ("temporal_trends", "monthly_count"),
        ("monthly_running_trend", "monthly_count"),
        ("photo_share_by_year", "review_count"),
    ],
)
def test_report_counts_add_up_to_the_clean_reviews(spark, sf001, name, column):
    from voteworth.plans import runs
    from voteworth.sources.tables import read_reviews, table_path

    clean = clean_reviews(read_reviews(spark, table_path(sf001, "reviews"))).count()
    report = getattr(runs, name)(spark, sf001)
    assert report.agg(F.sum(column)).first()[0] == clean


def test_rating_alerts_by_hand(spark):
    """Ratings made up for the test: A falls from fives to ones, B stays, C has one year."""
    years = {2020: 1_577_836_800_000, 2021: 1_609_459_200_000, 2023: 1_672_531_200_000}
    rows = [("A", years[2020], 5.0)] * 20 + [("A", years[2021], 5.0)] * 5 + [("A", years[2023], 1.0)] * 25
    rows += [("B", years[2020], 3.0), ("B", years[2023], 3.0), ("C", years[2020], 1.0), (None, years[2023], 1.0), ("B", None, 1.0)]
    clean = spark.createDataFrame(rows, "parent_asin string, timestamp long, rating double")
    got = {(r.parent_asin, r.review_year): r for r in R.product_rating_alerts(clean).collect()}
    assert set(got) == {("A", 2021), ("A", 2023), ("B", 2023)}
    fallen = got["A", 2023]
    assert (fallen.review_count, fallen.avg_rating, fallen.earlier_count, fallen.earlier_avg_rating) == (25, 1.0, 25, 5.0)
    # 53 ratings: 25 fives, 26 ones and 2 threes; their squared distances from the mean add up to 204 - 4 / 53.
    spread = ((204 - 4 / 53) / 52) ** 0.5
    assert fallen.score == pytest.approx(-4 / (spread * (2 / 25) ** 0.5)) and fallen.is_alert
    assert got["A", 2021].score == got["B", 2023].score == 0 and not got["A", 2021].is_alert
    equal = R.product_rating_alerts(clean.where("rating = 5")).collect()
    assert [(r.review_year, r.score, r.is_alert) for r in equal] == [(2021, 0.0, False)]
