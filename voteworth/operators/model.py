"""Helpfulness classifier: split, features, training and scoring.

The split hashes each review id with a seed, so a row's part never depends
on partitioning, row order or the other rows present. The vocabulary and its
IDF weights are computed relationally on the training part in one pass
(deterministic ties) and handed to MLlib as a fixed ``CountVectorizerModel``
and an ``ElementwiseProduct``; logistic regression is fitted on the training
part only, so the result is an ordinary ``PipelineModel`` that scores raw
review text.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    StopWordsRemover,
    Tokenizer,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voteworth.functions import columns as C
from voteworth.functions.stopwords import ENGLISH_STOP_WORDS
from voteworth.operators.keywords import VOCAB_SIZE, fitted_vocabulary, term_frequencies

SPLIT_SALT = "split"
SPLIT_SEED = 42
MAX_ITER = 20


def split_part(
    key: str = "review_id", seed: int = SPLIT_SEED, weights: tuple[float, float] = (0.8, 0.2)
):
    """'train' or 'test' for a key, train with probability weights[0] / sum."""
    share = weights[0] / (weights[0] + weights[1])
    return F.when(C.unit_hash(key, seed, SPLIT_SALT) < share, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(rows: DataFrame, seed: int = SPLIT_SEED, weights=(0.8, 0.2), key: str = "review_id") -> DataFrame:
    """One row per input row: its key and its part."""
    return rows.select(key, split_part(key, seed, weights).alias("part"))


def split(rows: DataFrame, seed: int = SPLIT_SEED, weights=(0.8, 0.2), key: str = "review_id"):
    """Disjoint train and test DataFrames covering ``rows``."""
    tagged = rows.withColumn("_part", split_part(key, seed, weights))
    train = tagged.where(F.col("_part") == "train").drop("_part")
    test = tagged.where(F.col("_part") == "test").drop("_part")
    return train, test


def with_extra_features(rows: DataFrame) -> DataFrame:
    """Add the numeric side features: text length and word count."""
    return rows.withColumns(
        {
            "text_length": C.text_length("text").cast("double"),
            "word_count": C.word_count("text").cast("double"),
        }
    )


def fit_vocabulary(train: DataFrame, vocab_size: int = VOCAB_SIZE) -> tuple[list[str], list[float]]:
    """The training part's vocabulary in index order (at most ``vocab_size``
    terms) and each term's IDF, ``ln((N + 1) / (df + 1))`` over ``train``."""
    rows = fitted_vocabulary(train, vocab_size)
    return [r["term"] for r in rows], [float(r["idf"]) for r in rows]


def feature_stages(vocab: list[str], idf: list[float], extra_cols: list[str] | None = None) -> list:
    """Tokenise, drop stop words, count vocabulary terms, weight each count
    by its term's IDF and append any numeric columns.

    The IDF weights come with the vocabulary (one relational pass over the
    training text), so no separate IDF fitting pass is needed; the stages
    form an ordinary pipeline that scores raw text.
    """
    return [
        Tokenizer(inputCol="text", outputCol="_words"),
        StopWordsRemover(inputCol="_words", outputCol="_filtered", stopWords=list(ENGLISH_STOP_WORDS)),
        CountVectorizerModel.from_vocabulary(vocab, inputCol="_filtered", outputCol="_tf"),
        ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="tfidf_features"),
        VectorAssembler(inputCols=["tfidf_features"] + list(extra_cols or []), outputCol="features"),
    ]


def train_classifier(
    train: DataFrame,
    extra_cols: list[str] | None = None,
    vocab_size: int = VOCAB_SIZE,
    max_iter: int = MAX_ITER,
    reg_param: float = 0.01,
) -> PipelineModel:
    """Fit keyword weights and a binomial logistic regression on ``train``.

    L2 penalty ``reg_param``, intercept and standardisation are on, as
    MLlib's defaults. ``train`` needs ``text`` and ``label`` plus any extra
    numeric columns.
    """
    vocab, idf = fit_vocabulary(train, vocab_size)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param
    )
    return Pipeline(stages=feature_stages(vocab, idf, extra_cols) + [lr]).fit(train)


def score_reviews(model: PipelineModel, rows: DataFrame, key: str = "review_id") -> DataFrame:
    """Margin, probability of helpful and 0/1 prediction per row."""
    scored = model.transform(rows)
    margin = vector_to_array(F.col("rawPrediction"))[1]
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return scored.select(
        key,
        "label",
        margin.alias("score"),
        prob.alias("probability"),
        F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )


def coefficients(model: PipelineModel, extra_cols: list[str] | None = None) -> list[tuple[str, float]]:
    """(feature, coefficient) pairs of a fitted model, intercept last."""
    cv = [s for s in model.stages if isinstance(s, CountVectorizerModel)][0]
    lr = model.stages[-1]
    names = list(cv.vocabulary) + list(extra_cols or [])
    pairs = list(zip(names, [float(x) for x in lr.coefficients.toArray()]))
    pairs.append(("(intercept)", float(lr.intercept)))
    return pairs


def feature_entries(train_rows: DataFrame, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """Non-zero entries of each row's feature vector as (id, index, value).

    Indices below V hold tf x idf of the vocabulary term at that position;
    index V holds the text length and V + 1 the word count, where V is the
    vocabulary size. Vocabulary and IDF are fitted on all given rows; the
    fitted vocabulary (at most ``vocab_size`` rows) is gathered once and
    broadcast back.
    """
    spark = train_rows.sparkSession
    fitted = fitted_vocabulary(train_rows, vocab_size)
    v = len(fitted)
    weights = spark.createDataFrame(
        [(r["term"], r["term_index"], r["idf"]) for r in fitted], "term string, term_index int, idf double"
    )
    # At most vocab_size rows.
    term_part = term_frequencies(train_rows).join(F.broadcast(weights), "term").select(
        "review_id", F.col("term_index").alias("feature_index"), (F.col("tf") * F.col("idf")).alias("value")
    )
    extra_part = train_rows.select(
        "review_id",
        F.explode(
            F.array(
                F.struct(F.lit(v).alias("feature_index"), C.text_length("text").cast("double").alias("value")),
                F.struct(F.lit(v + 1).alias("feature_index"), C.word_count("text").cast("double").alias("value")),
            )
        ).alias("e"),
    ).select("review_id", "e.feature_index", "e.value")
    return term_part.unionByName(extra_part).where(F.col("value") != 0.0)


def top_coefficients(coefs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest positive and ``n`` most negative coefficients
    (ties by term), as (direction, rank, term, coefficient)."""
    ranked = coefs.withColumn(
        "direction", F.when(F.col("coefficient") > 0, "helpful").when(F.col("coefficient") < 0, "unhelpful")
    ).where(F.col("direction").isNotNull())
    strength = F.abs(F.col("coefficient"))
    w = Window.partitionBy("direction").orderBy(strength.desc(), F.col("term"))
    out = ranked.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return out.select("direction", "rank", "term", "coefficient").orderBy("direction", "rank")


def cross_scores(rows: DataFrame, keep: list[str], seed: int = SPLIT_SEED) -> DataFrame:
    """Label and probability of helpful of every row, from a model that never saw it.

    A hash of the review id cuts the rows into halves; each is scored by a model fitted
    on the other, vocabulary included. ``rows`` is read several times: freeze it first if
    it is costly. Returns the columns ``keep``, ``label`` and ``probability``.
    """
    half = F.when(C.unit_hash("review_id", seed, "half") < 0.5, 0).otherwise(1)
    tagged = rows.withColumns({"_half": half, "_kept": F.struct(*keep)})
    halves = [tagged.where(F.col("_half") == n).drop("_half") for n in (0, 1)]
    first, second = (
        score_reviews(train_classifier(other), scored, "_kept") for scored, other in (halves, halves[::-1])
    )
    return first.unionByName(second).select("_kept.*", "label", "probability")
