"""Scoring arriving reviews with a saved model."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from voteworth.operators.cleaning import clean_reviews, training_rows
from voteworth.sources.tables import REVIEW_SCHEMA, read_reviews, table_path
from voteworth.streaming import reviews as ST
from voteworth.streaming import scoring as SC

EARLIER = "ingested_at < timestamp '2022-01-01 00:00:00 UTC'"


@pytest.fixture(scope="module")
def known(spark, sf001):
    reviews = read_reviews(spark, table_path(sf001, "reviews"))
    path = tempfile.mkdtemp(prefix="scoring-") + "/model"
    SC.saved_classifier(clean_reviews(reviews.where(EARLIER)), path)
    return reviews.where(f"NOT {EARLIER}"), path


def _arrive(later, source, part):
    later.where(F.abs(F.xxhash64("review_id", F.lit(1))) % 3 == part).coalesce(2).write.mode("append").parquet(source)


def test_scores_do_not_depend_on_batches_or_restarts(spark, known):
    later, path = known
    results = []
    for order, files in (([0, 1, 2], 1), ([2, 1, 0], 1000)):
        run = tempfile.mkdtemp(prefix="arrivals-")
        for part in order:
            _arrive(later, f"{run}/source", part)
            model = SC.saved_classifier(later, path)
            SC.score_arrivals(ST.review_stream(spark, f"{run}/source", files), model, f"{run}/scores", f"{run}/checkpoint")
        results.append(SC.arrival_scores(spark, f"{run}/scores"))
    first, second = results
    expected = training_rows(clean_reviews(later))
    assert first.count() == second.count() == expected.count()
    assert first.exceptAll(second).count() == 0
    assert first.select("review_id", "label").exceptAll(expected.select("review_id", "label")).count() == 0


def test_a_saved_model_is_not_fitted_again(spark, known, monkeypatch):
    monkeypatch.setattr(SC, "train_classifier", None)
    assert SC.saved_classifier(known[0], known[1]).stages


def test_probability_depends_on_the_text_alone(spark, known):
    later, path = known
    word = later.select(F.explode(F.split("text", " ")).alias("w")).where("length(w) > 4").first().w
    texts = [f"{word} fits well", f"{word.upper()} FITS well", f"{word} fits well qqqunknownqqq", f"{word} fits well"]
    run = tempfile.mkdtemp(prefix="texts-")
    row = later.where("text IS NOT NULL AND rating IS NOT NULL").limit(1).drop("text", "review_id")
    rows = row.crossJoin(spark.createDataFrame(list(enumerate(texts)), "review_id long, text string"))
    rows.select(*[F.col(f.name).cast(f.dataType) for f in REVIEW_SCHEMA.fields]).write.parquet(f"{run}/source")
    model = SC.saved_classifier(later, path)
    SC.score_arrivals(ST.review_stream(spark, f"{run}/source"), model, f"{run}/scores", os.path.join(run, "checkpoint"))
    got = [r.probability for r in SC.arrival_scores(spark, f"{run}/scores").collect()]
    assert len(got) == 4 and len(set(got)) == 1
