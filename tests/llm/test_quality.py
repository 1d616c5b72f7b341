from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from voteworth.llm import quality
from voteworth.llm.words import text_chunks


def statistics(texts: list) -> list[dict]:
    rows = np.concatenate([quality.statistics(c) for c in text_chunks(pa.array(texts, pa.string()), 40)])
    return [dict(zip(quality.STATISTICS, map(float, row))) for row in rows]


def test_statistics_by_hand():
    first, nothing, blank, second = statistics(["The cat saw the cat.\nThe cat saw the dog!\nthe cat saw the dog!", None, " \n", "Ä1 #"])
    assert first["distinct words"] == np.float32(5 / 15)  # the, cat, saw, cat., dog!
    assert first["most frequent word"] == np.float32(6 / 15)
    assert first["distinct three-word windows"] == np.float32(8 / 13)
    assert first["distinct lines"] == np.float32(2 / 3)
    assert first["words a line"] == 5 and first["words after a capital"] == np.float32(2 / 15)
    assert first["words that end in a mark"] == np.float32(3 / 15)
    assert set(nothing.values()) == {0.0} and blank["log words"] == 0
    assert second["symbols"] == 0.2 or second["symbols"] == np.float32(0.2)
    assert second["other scripts"] == np.float32(0.4) and second["digits"] == np.float32(0.2)


def test_walk_through_arrays_equals_walk_through_each_tree():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(500, 6)).astype(np.float32)
    trees = quality.train(x, ((x[:, 0] > 0) ^ (x[:, 3] > 0.5)).astype(float))
    for row, logit in zip(x[:50], trees.logits(x[:50])):
        total = trees.base
        for feature, limit, leaf in zip(trees.feature, trees.limit, trees.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += leaf[node - len(feature)]
        assert np.isclose(total, logit)


def test_trees_learn_a_rule_that_no_single_value_tells():
    draw = np.random.default_rng(2)
    x = draw.normal(size=(4000, 5)).astype(np.float32)
    label = ((x[:, 1] > 0) ^ (x[:, 2] > 0)).astype(float)
    trees = quality.train(x[:3000], label[:3000])
    assert ((trees.scores(x[3000:]) > 0.5) == label[3000:]).mean() > 0.95


def test_one_label_or_no_rows_give_a_constant():
    none = np.zeros((0, 4), np.float32)
    assert quality.train(none, np.zeros(0)).scores(np.ones((2, 4), np.float32)).tolist() == [0.5, 0.5]
    good = quality.train(np.ones((30, 4), np.float32), np.ones(30)).scores(np.zeros((1, 4), np.float32))
    assert 0.9 < good[0] < 1


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality.score_documents(spark, folder).where("held_out").join(labels, "doc_id")
    right = {r.quality: r.right for r in found.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[0] > 0.95 and right[1] > 0.99


def test_odd_rows(spark):
    texts = [None, "", "A plain sentence of a few words.", "A plain sentence of a few words.", "word " * 300_000]
    rows = [(i if i else None, "old", t) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text_quality string, text string")
    labels = spark.createDataFrame([(2, 0), (2, 1), (3, 1), (4, 0), (None, 1), (1, None)], "doc_id long, quality int")
    trees = quality.train_on(documents, labels)
    got = quality.score(documents, trees).collect()
    scores = [r.text_quality for r in got]
    assert len(got) == 5 and scores[0] == scores[1] and scores[2] == scores[3] and all(0 <= s <= 1 for s in scores)
    assert quality.score(documents.limit(0), quality.train_on(documents.limit(0), labels)).count() == 0
