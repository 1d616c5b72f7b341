"""Evaluation metrics on the seven-row fixture and against MLlib."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from voteworth.operators.metrics import auc_metrics, classification_metrics, confusion_counts, roc_curve

SEVEN = [(0.8, 1.0, 1.0), (0.7, 1.0, 1.0), (0.6, 1.0, 1.0), (0.1, 0.0, 1.0), (-0.1, 1.0, 0.0), (-0.7, 0.0, 0.0), (-0.8, 0.0, 0.0)]


@pytest.fixture
def seven(spark):
    return spark.createDataFrame(SEVEN, "score double, label double, prediction double")


def test_confusion_and_accuracy(seven):
    c = confusion_counts(seven).first()
    assert (c.tp, c.tn, c.fp, c.fn) == (3, 2, 1, 1)
    m = classification_metrics(seven).first()
    assert m.accuracy == pytest.approx(5 / 7)
    assert m.weighted_recall == pytest.approx(5 / 7)


def test_exact_areas(seven):
    a = auc_metrics(seven).first()
    assert a.auc_roc == pytest.approx(11 / 12)
    assert a.auc_pr == pytest.approx(0.94375)


def test_roc_points(seven):
    pts = roc_curve(seven).collect()
    assert [(r.tp, r.fp) for r in pts] == [(1, 0), (2, 0), (3, 0), (3, 1), (4, 1), (4, 2), (4, 3)]
    assert (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)


def test_ties_one_class_and_no_positive_prediction(spark):
    tied = spark.createDataFrame([(0.5, 1.0, 0.0), (0.5, 0.0, 0.0), (0.5, 1.0, 0.0)], "score double, label double, prediction double")
    assert auc_metrics(tied).first().auc_roc == pytest.approx(0.5)
    one = spark.createDataFrame([(0.5, 1.0, 1.0), (0.2, 1.0, 0.0)], "score double, label double, prediction double")
    assert auc_metrics(one).first().auc_roc is None
    m = classification_metrics(tied).first()
    c = confusion_counts(tied).first()
    assert c.tp == 0 and c.fp == 0 and m.accuracy == pytest.approx(1 / 3)


def test_weighted_metrics_and_auc_match_mllib(spark):
    # An asymmetric case, so precision, recall and F1 differ.
    rows = [((i * 37) % 101 / 101.0, float(i % 3 == 0), float((i * 37) % 101 > 60)) for i in range(400)]
    df = spark.createDataFrame(rows, "score double, label double, prediction double")
    ours = classification_metrics(df).first()
    for metric, ours_value in [
        ("accuracy", ours.accuracy), ("weightedPrecision", ours.weighted_precision),
        ("weightedRecall", ours.weighted_recall), ("f1", ours.f1),
    ]:
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=metric)
        assert ours_value == pytest.approx(ev.evaluate(df))
    raw = df.withColumn("raw", F.col("score"))
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="raw", numBins=0)
    assert auc_metrics(df).first().auc_roc == pytest.approx(ev.evaluate(raw))
