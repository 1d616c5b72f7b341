from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from voteworth.llm import toxicity
from voteworth.llm.words import text_chunks

LABELS = "doc_id bigint, quality int, toxic int"


def made_up(n, seed=1):
    """Invented prose; half of the texts hold invented insults, some in forms not seen before."""
    draw = random.Random(seed)
    syllables = ["ta", "ren", "mo", "lis", "ku", "ven", "or", "sha", "di", "pel"]
    texts, labels = [], []
    for i in range(n):
        words = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(draw.choice([9, 70, 400]))]
        if i % 2:
            words[draw.randrange(len(words))] = "blorgish" + draw.choice(syllables) + draw.choice(syllables)
            words[draw.randrange(len(words))] = draw.choice(["Zwumf!", "zwumf"])
        texts.append(" ".join(words))
        labels.append(i % 2)
    return texts, labels


@pytest.fixture(scope="module")
def model():
    return toxicity.train(*made_up(400))


def test_unseen_texts_are_told_apart(model):
    texts, labels = made_up(300, seed=2)
    scores = np.concatenate([model.scores(c) for c in text_chunks(pa.array(texts))])
    assert np.mean((scores >= toxicity.TOXIC_FROM) == np.array(labels)) > 0.97


def test_insult_at_the_end_of_a_long_text_counts(model):
    clean = " ".join(made_up(60, seed=3)[0][::2]) + " "
    texts = [clean * 20, clean * 20 + "blorgishtaren zwumf"]
    scores = np.concatenate([model.scores(c) for c in text_chunks(pa.array(texts))])
    assert scores[0] < toxicity.TOXIC_FROM <= scores[1]


def test_gradients_match_differences():
    """Up to the single precision in which hidden states are kept."""
    network = toxicity.Network()
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    draw = np.random.default_rng(0)
    x, mask, label = draw.normal(size=(5, 3, toxicity.INPUTS)), np.ones((5, 3, 1)), np.array([0.0, 1, 1])
    mask[3:, 1] = 0
    network.p["vectors"] = draw.normal(size=(7, toxicity.VECTOR))
    ids = draw.integers(7, size=(5, 3, toxicity.PARTS))

    def loss():
        out = network.logits(x, ids, mask)
        return np.mean(np.log1p(np.exp(out)) - label * out)

    for name, gradient in network.gradients(x, ids, mask, label).items():
        values = network.p[name].reshape(-1)
        for i in range(0, len(values), 7):
            old = values[i]
            values[i] = old + 1e-4
            up = loss()
            values[i] = old - 1e-4
            down = loss()
            values[i] = old
            assert abs((up - down) / 2e-4 - gradient.reshape(-1)[i]) < 1e-5


def test_odd_rows_and_extra_columns(spark, model):
    rows = [(1, None, 0.5), (None, "zwumf blorgishtaren", 0.5), (3, "", 0.5), (3, "", 0.5), (4, "!!! \n", None)]
    got = toxicity.score(spark.createDataFrame(rows, "doc_id bigint, text string, toxicity double"), model).collect()
    assert [r.toxicity > 0 for r in got] == [False, True, False, False, False] and len(got) == 5


def test_every_document_is_scored(spark, documents, folder_of):
    texts, labels = made_up(200)
    folder = folder_of(
        documents=documents([*enumerate(texts), (None, None)]),
        labels=spark.createDataFrame([(i, None, x) for i, x in enumerate(labels)], LABELS),
    )
    got = toxicity.score_documents(spark, folder).collect()
    assert len(got) == 201 and all(r.predicted == (r.score >= 0.3) for r in got)
    assert 20 < sum(r.held_out for r in got) < 80


def test_without_labels_or_documents(spark, documents, folder_of):
    none = spark.createDataFrame([], LABELS)
    got = toxicity.score_documents(spark, folder_of(documents=documents([(1, "a b")]), labels=none)).collect()
    assert [(r.doc_id, r.score, r.predicted) for r in got] == [(1, 0.0, 0)]


def test_clashing_column_and_empty_table(spark):
    model = toxicity.train(["a clean text", "a vile text"] * 3, [0, 1] * 3)
    rows = spark.createDataFrame([("old", 1, "a vile text"), (None, 2, None)], "toxicity string, doc_id long, text string")
    got = {r.doc_id: r.toxicity for r in toxicity.score(rows, model).collect()}
    assert got[2] == 0 and 0 < got[1] <= 1
    assert toxicity.score(rows.limit(0), model).count() == 0
    assert toxicity.score(rows, model, "own").select("toxicity").collect()[0][0] == "old"


def test_training_holds_one_document_at_a_time(monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 1)
    peaks = []
    # The first round also loads what numpy needs.
    for count in (10, 10, 60):
        draw = random.Random(3)
        # Texts of made-up words.
        texts = [" ".join(f"w{draw.randrange(5000)}" for _ in range(8000)) for _ in range(count)]
        tracemalloc.start()
        toxicity.train(texts, [k % 2 for k in range(count)])
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[2] < 1.5 * peaks[1]
