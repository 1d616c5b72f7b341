"""Split stability and the classifier's end-to-end behaviour."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from voteworth.operators import metrics as M
from voteworth.operators import model as ML
from voteworth.operators.cleaning import clean_reviews, training_rows
from voteworth.sources.tables import read_reviews


def test_split_covers_input_and_ignores_partitioning(spark):
    ids = spark.range(0, 100).withColumnRenamed("id", "review_id")
    a = {r.review_id: r.part for r in ML.train_test_split(ids).collect()}
    b = {r.review_id: r.part for r in ML.train_test_split(ids.repartition(4).sort(F.desc("review_id"))).collect()}
    assert a == b and len(a) == 100
    big = ML.train_test_split(spark.range(0, 20000).withColumnRenamed("id", "review_id"))
    share = big.where(F.col("part") == "train").count() / 20000
    assert abs(share - 0.8) < 0.02
    other = {r.review_id: r.part for r in ML.train_test_split(ids, seed=7).collect()}
    assert other != a


def test_training_rows_keep_whitespace_text(spark):
    df = spark.createDataFrame(
        [(1, None, 1.0, 1), (2, "", 2.0, 0), (3, "good", 3.0, 2), (4, " ", 4.0, 0)],
        "review_id long, text string, rating double, helpful_vote long",
    )
    rows = training_rows(clean_reviews(df)).orderBy("review_id").collect()
    assert [r.review_id for r in rows] == [3, 4]
    assert isinstance(rows[0].label, float)


def test_classifier_scores_held_out_rows(spark, data_root):
    reviews = read_reviews(spark, os.path.join(data_root, "sf0.01", "reviews.parquet"))
    rows = training_rows(clean_reviews(reviews))
    train, test = ML.split(rows)
    model = ML.train_classifier(train, vocab_size=500)
    scored = ML.score_reviews(model, test)
    assert scored.count() == test.count()
    bad = scored.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0))
    assert bad.count() == 0
    auc = M.auc_metrics(scored, score="probability").first().auc_roc
    assert auc is not None and auc > 0.5
    names = [f for f, _ in ML.coefficients(model)]
    assert names[-1] == "(intercept)" and len(names) == 501


def test_feature_entries_put_extras_after_vocabulary(spark, sf0001):
    reviews = read_reviews(spark, os.path.join(sf0001, "reviews.parquet"))
    rows = training_rows(clean_reviews(reviews))
    entries = ML.feature_entries(rows, vocab_size=50)
    top = entries.agg(F.max("feature_index")).first()[0]
    assert top == 51
    lengths = entries.where(F.col("feature_index") == 50).count()
    assert lengths == rows.where(F.col("text_length") > 0).count()


def test_top_coefficients_split_by_sign(spark):
    coefs = spark.createDataFrame(
        [("a", 0.5), ("b", -0.7), ("c", 0.5), ("d", 0.0), ("e", -0.1), ("f", 0.9)], "term string, coefficient double"
    )
    got = [tuple(r) for r in ML.top_coefficients(coefs, 2).collect()]
    assert got == [("helpful", 1, "f", 0.9), ("helpful", 2, "a", 0.5), ("unhelpful", 1, "b", -0.7), ("unhelpful", 2, "e", -0.1)]
