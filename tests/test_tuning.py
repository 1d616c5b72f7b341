"""Choosing the classifier by cross-validation."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from voteworth.operators import model as ML
from voteworth.operators.metrics import auc_metrics, roc_area_by
from voteworth.operators.tuning import CANDIDATES, choose_classifier, fold_of, tuning_report
from voteworth.plans import runs


@pytest.fixture(scope="module")
def parts(spark, sf001):
    return ML.split(runs.training_rows(spark, sf001).cache())


@pytest.fixture(scope="module")
def choice(parts):
    return choose_classifier(parts[0])


def test_one_candidate_is_best_and_only_it_is_measured_on_the_test_part(choice, parts):
    rows = tuning_report(choice, parts[1]).collect()
    assert [(r.features, r.penalty) for r in rows] == CANDIDATES and len(rows) == 6
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].mean_auc_roc == max(r.mean_auc_roc for r in rows)
    assert [r for r in rows if r.test_auc_roc is not None] == best


def test_the_test_part_has_no_influence_on_the_choice(choice, parts):
    turned = parts[1].withColumn("label", 1 - F.col("label"))
    before, after = (tuning_report(choice, part).collect() for part in (parts[1], turned))
    assert [r[:4] for r in before] == [r[:4] for r in after]
    areas = [next(r.test_auc_roc for r in rows if r.is_best) for rows in (before, after)]
    assert sum(areas) == pytest.approx(1)


def test_mean_area_is_that_of_models_fitted_fold_by_fold(choice, parts):
    """One candidate, with the ordinary training and evaluation functions."""
    rows = parts[0].withColumn("fold", fold_of())
    areas = []
    for fold in range(3):
        model = ML.train_classifier(rows.where(F.col("fold") != fold), reg_param=0.1)
        areas.append(auc_metrics(ML.score_reviews(model, rows.where(F.col("fold") == fold))).first().auc_roc)
    assert choice.areas[("text", 0.1)] == pytest.approx(sum(areas) / 3, abs=2e-3)


def test_folds_are_disjoint_and_of_about_equal_size(spark):
    counts = spark.range(30_000).groupBy(fold_of("id").alias("fold")).count().collect()
    assert sorted(r.fold for r in counts) == [0, 1, 2] and all(9_500 < r["count"] < 10_500 for r in counts)


def test_saved_model_gives_the_same_scores(spark, choice, parts):
    path = tempfile.mkdtemp(prefix="tuned-") + "/model"
    choice.model.save(path)
    test = ML.with_extra_features(parts[1])
    first, again = (ML.score_reviews(m, test) for m in (choice.model, PipelineModel.load(path)))
    assert first.exceptAll(again).count() == 0


def test_areas_by_group_equal_areas_one_by_one(spark):
    rows = spark.range(4000).select(
        (F.col("id") % 4).alias("g"), F.round(F.rand(3), 2).alias("score"), ((F.rand(4) < 0.3) & (F.col("id") % 4 != 2)).cast("double").alias("label")
    ).cache()
    got = {r.g: r.auc_roc for r in roc_area_by(rows, ["g"]).collect()}
    assert got.pop(2) is None
    for g, area in got.items():
        assert area == pytest.approx(auc_metrics(rows.where(F.col("g") == g)).first().auc_roc, abs=1e-12)
