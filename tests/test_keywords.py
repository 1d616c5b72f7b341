"""Tokens, vocabulary and TF-IDF agree with MLlib and are deterministic."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.feature import IDF, CountVectorizerModel, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from voteworth.functions import columns as C
from voteworth.functions.stopwords import ENGLISH_STOP_WORDS
from voteworth.operators import keywords as K
from voteworth.operators.cleaning import clean_reviews
from voteworth.sources.tables import read_reviews


def test_stop_words_equal_mllib_defaults(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_token_examples(spark):
    texts = ["A  b", " a b ", "", " ", "Hi, there!", "x\u00a0y", "The cat and THE hat"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(C.tokens("text")).collect()]
    assert got == [["a", "", "b"], ["", "a", "b"], [""], [], ["hi,", "there!"], ["x\u00a0y"], ["the", "cat", "and", "the", "hat"]]
    kept = [r[0] for r in df.select(C.keyword_tokens("text")).collect()]
    assert kept[0] == ["", "b"] and kept[6] == ["cat", "hat"]


def test_tokens_match_mllib_on_odd_reviews(spark, data_root):
    reviews = read_reviews(spark, os.path.join(data_root, "odd", "reviews.parquet"))
    docs = clean_reviews(reviews).select("review_id", "text")
    ours = docs.select("review_id", C.keyword_tokens("text").alias("ours"))
    words = Tokenizer(inputCol="text", outputCol="w").transform(docs)
    theirs = StopWordsRemover(inputCol="w", outputCol="theirs").transform(words).select("review_id", "theirs")
    diff = ours.join(theirs, "review_id").where(F.col("ours") != F.col("theirs"))
    assert diff.count() == 0


def test_vocabulary_ties_break_by_term_on_any_partitioning(spark):
    rows = [(i, "zeta alpha beta gamma") for i in range(40)]
    df = spark.createDataFrame(rows, "review_id long, text string")
    first = [r.term for r in K.idf_weights(df, vocab_size=2).orderBy("term_index").collect()]
    again = [r.term for r in K.idf_weights(df.repartition(7), vocab_size=2).orderBy("term_index").collect()]
    assert first == again == ["alpha", "beta"]


def test_terms_of_a_document_are_counted(spark):
    rows = [(1, "Pear fig pear  fig pear"), (2, ""), (3, " \t "), (4, "the of"), (5, None), (None, "fig")]
    found = K.term_frequencies(spark.createDataFrame(rows, "review_id long, text string"))
    assert found.schema["tf"].dataType.simpleString() == "bigint"
    want = [(1, "pear", 3), (1, "fig", 2), (1, "", 1), (2, "", 1), (None, "fig", 1)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_tfidf_matches_mllib_with_the_same_vocabulary(spark, sf0001):
    docs = clean_reviews(read_reviews(spark, os.path.join(sf0001, "reviews.parquet"))).select(
        "review_id", "text", "is_helpful"
    )
    ours = K.tfidf(docs, vocab_size=300)
    weights = K.idf_weights(docs, vocab_size=300).orderBy("term_index").collect()
    vocab = [r.term for r in weights]
    tokens = docs.select("review_id", C.keyword_tokens("text").alias("tokens"))
    tf = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="tf").transform(tokens)
    model = IDF(inputCol="tf", outputCol="w").fit(tf)
    assert model.idf.toArray() == pytest.approx([r.idf for r in weights])
    dense = model.transform(tf).select("review_id", vector_to_array("w").alias("w"))
    index = {t: i for i, t in enumerate(vocab)}
    expected = {}
    for r in dense.collect():
        for i, v in enumerate(r.w):
            if v != 0.0:
                expected[(r.review_id, vocab[i])] = v
    got = {(r.review_id, r.term): r.tfidf for r in ours.collect() if r.tfidf != 0.0}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got)
    assert len(index) == len(vocab)


def test_keyword_report_shape(spark, sf0001):
    docs = clean_reviews(read_reviews(spark, os.path.join(sf0001, "reviews.parquet")))
    rows = K.keyword_report(docs).collect()
    scopes = {r.scope for r in rows}
    assert scopes == {"all", "helpful", "unhelpful"}
    for scope in scopes:
        ranks = [r.rank for r in rows if r.scope == scope]
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 20


def test_vocabulary_is_the_exact_top_k(spark):
    # Term i appears (i % 37) + 1 times in one document; many counts tie.
    words = []
    for i in range(400):
        words += [f"w{i:03d}"] * ((i % 37) + 1)
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "w001 w002")], "review_id long, text string")
    got = [r.term for r in K.idf_weights(docs, vocab_size=50).orderBy("term_index").collect()]
    counts = {}
    for w in words + ["w001", "w002"]:
        counts[w] = counts.get(w, 0) + 1
    expected = sorted(counts, key=lambda w: (-counts[w], w))[:50]
    assert got == expected
