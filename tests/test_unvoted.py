"""Scores from models that never saw the review, and the reviews worth showing."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from voteworth.operators.cleaning import clean_reviews, training_rows
from voteworth.operators.metrics import auc_metrics
from voteworth.operators.model import cross_scores
from voteworth.plans.jobs import surface_unvoted_reviews
from voteworth.sources.tables import read_reviews, table_path


def test_best_unvoted_reviews_of_every_product(spark, sf001):
    reviews = read_reviews(spark, table_path(sf001, "reviews"))
    target = tempfile.mkdtemp(prefix="unvoted-") + "/scores"
    got = surface_unvoted_reviews(reviews, target).collect()
    rows = {r.review_id: r for r in clean_reviews(reviews).collect() if r.text}
    scores = {r.review_id: r for r in spark.read.parquet(target).collect()}
    assert scores.keys() == rows.keys()
    assert all(scores[i].label == rows[i].is_helpful for i in rows)
    want = defaultdict(list)
    for i, r in rows.items():
        if not r.is_helpful and r.parent_asin is not None:
            want[r.parent_asin].append((-scores[i].probability, i))
    expected = {(p, n, i) for p, best in want.items() for n, (_, i) in enumerate(sorted(best)[:3], 1)}
    assert {(r.parent_asin, r["rank"], r.review_id) for r in got} == expected
    assert all((r.rating, r.title, r.text) == (rows[r.review_id].rating, rows[r.review_id].title, rows[r.review_id].text) for r in got)


def test_own_labels_never_reach_a_score(spark, sf0001):
    """With the labels of some reviews swapped, their own half keeps its scores."""
    rows = training_rows(clean_reviews(read_reviews(spark, table_path(sf0001, "reviews")))).cache()
    one = rows.agg(F.min("review_id")).first()[0]
    before = {r.review_id: r.probability for r in cross_scores(rows, ["review_id"]).collect()}
    swapped = rows.withColumn("label", F.when(F.col("review_id") == one, 1 - F.col("label")).otherwise(F.col("label")))
    after = {r.review_id: r.probability for r in cross_scores(swapped, ["review_id"]).collect()}
    same = {i for i in before if before[i] == pytest.approx(after[i], rel=1e-9)}
    assert one in same
    assert 0.3 < len(same) / len(before) < 0.7


def test_scores_tell_helpful_reviews_apart(spark, data_root):
    rows = training_rows(clean_reviews(read_reviews(spark, table_path(f"{data_root}/sf0.1", "reviews")))).cache()
    assert auc_metrics(cross_scores(rows, ["review_id"]), score="probability").first().auc_roc > 0.6
