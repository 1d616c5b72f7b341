"""Scoring reviews as they arrive with a classifier that was trained and saved before.

The model is fitted once and saved; every later run loads it, so a restart neither
refits it nor changes a score. Scores are written once per micro-batch.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voteworth.operators.cleaning import training_rows
from voteworth.operators.model import score_reviews, train_classifier
from voteworth.sources.outputs import replace
from voteworth.sources.versions import exists, read_batches, write_batch_once
from voteworth.streaming.reviews import clean_unique, run_batches


def saved_classifier(clean: DataFrame, path: str) -> PipelineModel:
    """The classifier saved at ``path``; trained on clean reviews and saved there the first time."""
    if not exists(clean.sparkSession, path):
        model = train_classifier(training_rows(clean))
        replace(clean.sparkSession, path, model.save)
    return PipelineModel.load(path)


def score_arrivals(stream: DataFrame, model: PipelineModel, scores: str, checkpoint: str) -> None:
    """Writes the probability of being helpful of every arriving review with text, once each."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        scored = score_reviews(model, training_rows(batch))
        write_batch_once(scored.select("review_id", "label", "probability", "prediction"), scores, batch_id)

    run_batches(clean_unique(stream), on_batch, checkpoint)


def arrival_scores(spark: SparkSession, scores: str) -> DataFrame:
    """All scores written so far."""
    return read_batches(spark, scores).select("review_id", "label", "probability", "prediction")
