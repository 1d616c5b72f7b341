"""Choosing the helpfulness classifier's penalty and features by cross-validation.

The training part is cut into folds by a hash of the review id. For each fold, the
vocabulary and its weights are fitted on the other folds, feature vectors are written
once, and all candidates are fitted on them and scored on the fold. The exact ROC areas
of all candidates and folds then come from one sort.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteworth.functions import columns as C
from voteworth.operators import model as ML
from voteworth.operators.metrics import auc_metrics, roc_area_by
from voteworth.workspace import freeze

FOLDS = 3
FOLD_SALT = "fold"
PENALTIES = (0.001, 0.01, 0.1)
FEATURE_SETS = {"text": [], "text_and_length": ["text_length", "word_count"]}


class Candidate(NamedTuple):
    features: str
    penalty: float


CANDIDATES = [Candidate(features, penalty) for features in FEATURE_SETS for penalty in PENALTIES]


class Choice(NamedTuple):
    """The best candidate fitted on all training rows, and every candidate's mean ROC area."""

    best: Candidate
    model: PipelineModel
    areas: dict[Candidate, float | None]


def fold_of(key: str = "review_id", folds: int = FOLDS, seed: int = ML.SPLIT_SEED):
    """Fold (0 to folds - 1) of a key, whatever the other rows are."""
    return F.floor(C.unit_hash(key, seed, FOLD_SALT) * folds).cast("int")


def _fold_scores(rows: DataFrame, fold: int, candidates: list[Candidate], parallel: int) -> list[DataFrame]:
    """Scores of the fold's rows by each candidate fitted on the others."""
    vocab, idf = ML.fit_vocabulary(rows.where(F.col("fold") != fold))
    for stage in ML.feature_stages(vocab, idf)[:-1]:
        rows = stage.transform(rows)
    rows = rows.drop("text")
    for name, extra in FEATURE_SETS.items():
        rows = VectorAssembler(inputCols=["tfidf_features", *extra], outputCol=name).transform(rows)
    vectors = freeze(rows.select("fold", "label", *FEATURE_SETS))
    train, test = vectors.where(F.col("fold") != fold), vectors.where(F.col("fold") == fold)

    def score(candidate: Candidate) -> DataFrame:
        regression = LogisticRegression(featuresCol=candidate.features, maxIter=ML.MAX_ITER, regParam=candidate.penalty)
        margin = vector_to_array("rawPrediction")[1].alias("score")
        names = [F.lit(value).alias(name) for name, value in candidate._asdict().items()]
        return regression.fit(train).transform(test).select(*names, "fold", "label", margin)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(score, candidates))


def choose_classifier(train: DataFrame, candidates: list[Candidate] = CANDIDATES, folds: int = FOLDS, parallel: int = 3) -> Choice:
    """The candidate with the highest mean ROC area over the folds, fitted again on all of ``train``.

    Folds whose labels are all equal have no area and do not count. Of equal
    candidates the first is chosen.
    """
    rows = freeze(ML.with_extra_features(train).withColumn("fold", fold_of(folds=folds)))
    scored = [df for fold in range(folds) for df in _fold_scores(rows, fold, candidates, parallel)]
    areas = roc_area_by(reduce(DataFrame.unionByName, scored), [*Candidate._fields, "fold"])
    means = areas.groupBy(*Candidate._fields).agg(F.avg("auc_roc")).collect()
    found = {Candidate(features, penalty): area for features, penalty, area in means}
    found = {candidate: found.get(candidate) for candidate in candidates}
    best = max(candidates, key=lambda c: -1.0 if found[c] is None else found[c])
    return Choice(best, ML.train_classifier(rows, FEATURE_SETS[best.features], reg_param=best.penalty), found)


def tuning_report(choice: Choice, test: DataFrame) -> DataFrame:
    """One row per candidate; the chosen one with its ROC area on rows that took no part in the choice."""
    scored = ML.score_reviews(choice.model, ML.with_extra_features(test))
    area = auc_metrics(scored, score="score").first()["auc_roc"]
    rows = [(*c, mean, c == choice.best, area if c == choice.best else None) for c, mean in choice.areas.items()]
    schema = "features string, penalty double, mean_auc_roc double, is_best boolean, test_auc_roc double"
    return test.sparkSession.createDataFrame(rows, schema)
