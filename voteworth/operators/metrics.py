"""Evaluation of 0/1 predictions and of scores against binary labels.

All metrics are exact. Confusion counts and the derived class-weighted
metrics come from one global aggregate. The ROC and precision-recall areas
group rows by distinct score, take running totals of positives and
negatives in descending score order with the distributed running-total
operator, and sum trapezoids in one more aggregate; tied scores form one
point. Nothing is sampled or binned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voteworth.operators.ranking import with_running_totals


def _pos(label: str) -> Column:
    return F.col(label) == 1.0


def confusion_counts(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tp, tn, fp, fn with positive meaning label 1."""
    lab = F.col(label).cast("int")
    out = F.col(prediction).cast("int")
    return pred.agg(
        F.count_if((lab == 1) & (out == 1)).alias("tp"),
        F.count_if((lab == 0) & (out == 0)).alias("tn"),
        F.count_if((lab == 0) & (out == 1)).alias("fp"),
        F.count_if((lab == 1) & (out == 0)).alias("fn"),
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double")), F.lit(0.0))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 from tp/tn/fp/fn.

    Per-class precision is 0 for a class never predicted; F1 is 0 when its
    precision and recall are both 0. Weights are each class's share of
    rows, so weighted recall equals accuracy.
    """
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    n = tp + tn + fp + fn
    p1, p0 = _ratio(tp, tp + fp), _ratio(tn, tn + fn)
    r1, r0 = _ratio(tp, tp + fn), _ratio(tn, tn + fp)

    def f1(p: Column, r: Column) -> Column:
        return F.coalesce(F.try_divide(2 * p * r, F.nullif(p + r, F.lit(0.0))), F.lit(0.0))

    w1, w0 = _ratio(tp + fn, n), _ratio(tn + fp, n)
    return counts.select(
        "*",
        _ratio(tp + tn, n).alias("accuracy"),
        (w1 * p1 + w0 * p0).alias("weighted_precision"),
        (w1 * r1 + w0 * r0).alias("weighted_recall"),
        (w1 * f1(p1, r1) + w0 * f1(p0, r0)).alias("f1"),
    )


def classification_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: accuracy, weighted_precision, weighted_recall, f1."""
    return metrics_from_counts(confusion_counts(pred, label, prediction)).select(
        "accuracy", "weighted_precision", "weighted_recall", "f1"
    )


def _score_points(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Per distinct score, highest first: positives and negatives at that
    score and cumulative counts down to it."""
    per_score = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(_pos(label)).alias("pos"), F.count_if(~_pos(label)).alias("neg")
    )
    return with_running_totals(per_score, [F.col("threshold").desc()], ["pos", "neg"])


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Per distinct score t: rows at or above t that are positive (tp) and
    negative (fp), the two rates and precision."""
    pts = _score_points(scored, score, label)
    return pts.select(
        "threshold",
        F.col("pos_cum").alias("tp"),
        F.col("neg_cum").alias("fp"),
        F.try_divide(F.col("neg_cum").cast("double"), F.nullif(F.col("neg_total"), F.lit(0))).alias("fpr"),
        F.try_divide(F.col("pos_cum").cast("double"), F.nullif(F.col("pos_total"), F.lit(0))).alias("tpr"),
        (F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))).alias("precision"),
    ).orderBy(F.col("threshold").desc())


def auc_metrics(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: exact areas under the ROC and precision-recall curves.

    ROC points run from (0, 0) to (1, 1); the PR curve starts at recall 0
    with the precision of the highest score. Both areas are NULL when the
    labels hold only one class.
    """
    pts = _score_points(scored, score, label)
    tp, fp = F.col("pos_cum"), F.col("neg_cum")
    tp_prev, fp_prev = tp - F.col("pos"), fp - F.col("neg")
    prec = tp / (tp + fp)
    prec_prev = F.when(tp_prev + fp_prev == 0, prec).otherwise(tp_prev / (tp_prev + fp_prev))
    parts = pts.agg(
        F.sum(F.col("neg") * (tp_prev + tp)).alias("_roc2"),
        F.sum(F.col("pos") * (prec_prev + prec)).alias("_pr2"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    one_class = (F.col("_p") == 0) | (F.col("_n") == 0) | F.col("_p").isNull()
    return parts.select(
        F.when(one_class, F.lit(None).cast("double"))
        .otherwise(F.col("_roc2") / (2.0 * F.col("_p") * F.col("_n")))
        .alias("auc_roc"),
        F.when(one_class, F.lit(None).cast("double"))
        .otherwise(F.col("_pr2") / (2.0 * F.col("_p")))
        .alias("auc_pr"),
    )


def roc_area_by(scored: DataFrame, groups: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve per group, for any number of groups in one sort.

    Running totals go over all groups in order; what earlier groups added is taken
    off again. The area is NULL where the labels hold only one class.
    """
    per_score = scored.groupBy(*groups, F.col(score).alias("threshold")).agg(
        F.count_if(_pos(label)).alias("pos"), F.count_if(~_pos(label)).alias("neg")
    )
    points = with_running_totals(per_score, [*groups, F.col("threshold").desc()], ["pos", "neg"])
    twice = F.sum((F.col("neg") * (2 * F.col("pos_cum") - F.col("pos"))).cast("decimal(38,0)"))
    sums = points.groupBy(*groups).agg(
        twice.alias("_twice"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"), F.min(F.col("pos_cum") - F.col("pos")).alias("_earlier")
    )
    own = F.col("_twice") - (2 * F.col("_earlier") * F.col("_n")).cast("decimal(38,0)")
    area = F.try_divide(own.cast("double"), 2.0 * F.col("_p") * F.col("_n"))
    return sums.select(*groups, area.alias("auc_roc"))


def confusion_by_segment(pred: DataFrame, segments: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Confusion counts, row count and accuracy per segment."""
    lab = F.col(label).cast("int")
    out = F.col(prediction).cast("int")
    counts = pred.groupBy(*segments).agg(
        F.count_if((lab == 1) & (out == 1)).alias("tp"),
        F.count_if((lab == 0) & (out == 0)).alias("tn"),
        F.count_if((lab == 0) & (out == 1)).alias("fp"),
        F.count_if((lab == 1) & (out == 0)).alias("fn"),
    )
    total = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    return counts.select(
        *segments, "tp", "tn", "fp", "fn", total.alias("review_count"),
        ((F.col("tp") + F.col("tn")) / total).alias("accuracy"),
    ).orderBy(*segments)
