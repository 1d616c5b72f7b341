"""Analyses without reference SQL, checked against exact brute-force values,
internal consistency and a round trip through their written files."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from voteworth.functions import columns as C
from voteworth.operators.cleaning import clean_reviews, enrich_reviews, training_rows
from voteworth.operators.joins import priced_reviews
from voteworth.plans import runs
from voteworth.sources.tables import read_products, read_reviews, table_path


def _clean(spark, folder):
    return enrich_reviews(clean_reviews(read_reviews(spark, table_path(folder, "reviews"))))


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    clean = _clean(spark, sf001)
    exact = {
        r.review_year: r.n
        for r in clean.groupBy("review_year").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    for r in runs.approx_distinct_reviewers_by_year(spark, sf001).collect():
        assert abs(r.distinct_reviewers - exact[r.review_year]) <= 0.05 * exact[r.review_year] + 1e-9
        assert r.distinct_reviewers <= r.review_count
    months = clean.withColumn("ym", C.year_month("review_date"))
    exact = {r.ym: r.n for r in months.groupBy("ym").agg(F.countDistinct("parent_asin").alias("n")).collect()}
    for r in runs.approx_distinct_products_by_month(spark, sf001).collect():
        assert abs(r.distinct_products - exact[r.year_month]) <= max(1, 0.05 * exact[r.year_month])


def _rank_ok(values: list, v, q: float) -> bool:
    """Some row holding value v has a rank within 1% of q * N; ranks are
    whole numbers, so small groups may be one rank away."""
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - q * n) <= max(0.01 * n, 1.0) for r in ranks)


def test_approx_quantiles_within_rank_error(spark, sf001):
    products = read_products(spark, table_path(sf001, "product_meta"))
    prices = sorted(
        r.price_numeric for r in priced_reviews(_clean(spark, sf001), products).select("price_numeric").collect()
    )
    for r in runs.approx_price_tier_cutpoints(spark, sf001).collect():
        assert _rank_ok(prices, r.price, r.quantile)
    lengths = {}
    for r in _clean(spark, sf001).select("rating", "text_length").collect():
        lengths.setdefault(r.rating, []).append(r.text_length)
    for r in runs.approx_text_length_quantiles_by_rating(spark, sf001).collect():
        values = sorted(lengths[r.rating])
        assert r.review_count == len(values)
        assert _rank_ok(values, r.median_length, 0.5) and _rank_ok(values, r.p90_length, 0.9)
        assert r.p90_length >= r.median_length


def test_heavy_hitter_products_against_exact_counts(spark, sf001):
    clean = _clean(spark, sf001).where(F.col("parent_asin").isNotNull())
    n = clean.count()
    exact = {r.parent_asin: r["count"] for r in clean.groupBy("parent_asin").count().collect()}
    got = {r.parent_asin: r.estimated_count for r in runs.approx_top_products_by_reviews(spark, sf001).collect()}
    for key, est in got.items():
        assert exact[key] <= est <= exact[key] + 0.001 * n and est >= 0.005 * n
    assert {k for k, c in exact.items() if c >= 0.006 * n} <= set(got)


def test_classifier_job_counts_add_up_and_json_round_trips(spark, sf001):
    row = runs.train_evaluate_classifier(spark, sf001).first()
    rows = training_rows(_clean(spark, sf001)).count()
    assert row.train_rows + row.test_rows == rows
    assert row.tp + row.tn + row.fp + row.fn == row.test_rows
    assert abs(row.weighted_recall - row.accuracy) < 1e-12
    assert 0.5 < row.auc_roc <= 1.0


def test_segment_metrics_cover_the_test_part(spark, sf001):
    segments = runs.helpfulness_model_metrics_by_segment(spark, sf001).collect()
    scored = runs.score_reviews(spark, sf001)
    assert sum(r.review_count for r in segments) == scored.count()
    for r in segments:
        assert r.tp + r.tn + r.fp + r.fn == r.review_count


def test_metrics_json_is_one_object(spark, sf0001):
    import tempfile

    from voteworth.plans.jobs import train_evaluate_classifier

    target = os.path.join(tempfile.mkdtemp(prefix="metrics-"), "metrics")
    reviews = read_reviews(spark, table_path(sf0001, "reviews"))
    row = train_evaluate_classifier(reviews, target).first().asDict()
    parts = [p for p in os.listdir(target) if p.startswith("part-")]
    lines = open(os.path.join(target, parts[0])).read().splitlines()
    assert len(parts) == 1 and len(lines) == 1
    assert json.loads(lines[0])["test_rows"] == row["test_rows"]


def test_held_out_scores_rank_helpful_reviews_higher(spark, data_root):
    from voteworth.operators.metrics import auc_metrics

    folder = os.path.join(data_root, "sf0.1")
    for name in ("score_reviews", "score_reviews_with_extras"):
        scored = getattr(runs, name)(spark, folder)
        rows = scored.count()
        assert rows >= 1000
        assert auc_metrics(scored, score="probability").first().auc_roc > 0.6, name
        assert scored.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
