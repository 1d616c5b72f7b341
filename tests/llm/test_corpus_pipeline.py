"""The stages on a small corpus that is made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


@pytest.fixture
def corpus(spark, documents, folder_of):
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(3000)]

    def prose(n):
        return " ".join(draw.choices(vocabulary, k=n))

    texts = {i: prose(150) for i in range(300)}
    for i in range(0, 80):
        texts[i] = f"{prose(60)} zwumfish {prose(20)} blorgify {prose(60)}"
    texts[201] = texts[200] + " end"
    passage, item = prose(60), prose(30)
    for i in (210, 211):
        texts[i] = f"{prose(100)} {passage} {prose(100)}"
    texts[220] = f"{prose(100)} {item} {prose(100)}"
    texts |= {400: None, 401: ""}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()] + [(200, texts[200], "en", "s", 1), (None, prose(90), None, None, None)]
    labels = spark.createDataFrame([(i, 1, int(i < 80)) for i in range(300)], "doc_id bigint, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    return folder_of(documents=documents(rows), labels=labels, benchmark=benchmark), passage


def test_each_decision_takes_effect(spark, corpus, tmp_path):
    folder, passage = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert sorted(docs.columns) == sorted(columns)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["toxicity"]) == {*range(80, 300), 400, 401, None}
    assert docs.where("doc_id = 200").count() == 1 and 201 not in kept["near_duplicates"]
    assert len(kept["near_duplicates"]) == len(kept["toxicity"]) - 1
    assert passage in kept["repeated_passages"][210] and passage not in kept["repeated_passages"][211]
    assert set(kept["repeated_passages"]) - set(kept["decontamination"]) == {220}


def test_run_packs_what_is_left(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus[0])
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*range(80, 300), 400, 401, None} - {201, 220}


def test_empty_tables_and_own_columns(spark, folder_of):
    schema = "toxicity string, doc_id bigint, component_id int, text string, rows int, source string"
    rows = [("own", i, 7, f"document number {i} " + " ".join(f"w{i}x{k}" for k in range(70)), 1, None) for i in range(4)]
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    folder = folder_of(labels=labels, benchmark=benchmark)
    full = spark.createDataFrame([*rows, (None, None, None, None, None, None)], schema)
    for docs in (full, full.limit(0)):
        kept = docs
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, folder)
            assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0 and kept.count() == docs.count()
        packed = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
        assert (packed.count() > 0) == (docs.count() > 0)


def test_repeats_made_of_widely_used_sentences_are_cut(spark, documents):
    draw = random.Random(8)
    sentences = [[f"w{draw.randrange(10**6)}" for _ in range(13)] for _ in range(6)]
    texts, seen, repeats = {}, set(), {}
    for doc in range(1500):
        order = tuple(draw.randrange(6) for _ in range(4))
        passage = " ".join(w for k in order for w in sentences[k])
        if order in seen:
            repeats[doc] = passage
        seen.add(order)
        texts[doc] = f"start{doc} {passage} end{doc}"
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, documents(list(texts.items())), "").collect()}
    assert len(left) == 1500 and len(repeats) > 300
    assert not [doc for doc, passage in repeats.items() if passage in left[doc]]
