"""Keyword statistics: tokens, vocabulary, IDF and TF-IDF as tables.

Tokenisation follows MLlib's ``Tokenizer`` and ``StopWordsRemover`` exactly
but runs as built-in column expressions. The vocabulary is the
``vocab_size`` terms with the highest total token count, ties broken by the
term itself, so it is the same on any partitioning (MLlib's
``CountVectorizer`` breaks ties arbitrarily).

Corpus statistics come from a single pass: every document emits one mark
per token, one per distinct term and one document mark, and a grouped sum by
(scope, term) yields total counts, document frequencies and the number of
documents per scope. The grouping is a map-side partial aggregate, so very
common terms never travel as individual tokens. Per-document term counts
are taken within each document's row, without any grouping.

Vocabularies are bounded by ``vocab_size`` rows per scope and are the only
keyword tables that are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voteworth.functions import columns as C

VOCAB_SIZE = 5000
ALL = "all"


def review_tokens(docs: DataFrame, text: str = "text", key: str = "review_id") -> DataFrame:
    """One row per document with its stop-word-free token list."""
    return docs.select(key, C.keyword_tokens(text).alias("tokens"))


def _counted(tokens: Column) -> Column:
    """Distinct tokens of one list with their counts, as (term, tf) structs.

    Equal tokens stand together once the list is sorted, so a count is the
    distance between the first places of two terms.
    """

    def counts(t: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(t) - 1)
        firsts = F.when(F.size(t) > 0, F.filter(places, lambda i: (i == 0) | (F.get(t, i) != F.get(t, i - 1))))
        return F.transform(F.array(firsts), lambda at: F.transform(at, lambda i, k: _tf(F.get(t, i), F.coalesce(F.get(at, k + 1), F.size(t)) - i)))

    return F.flatten(F.flatten(F.transform(F.array(F.sort_array(tokens)), counts)))


def _tf(term: Column, n: Column) -> Column:
    return F.struct(term.alias("term"), n.cast("bigint").alias("tf"))


def term_frequencies(docs: DataFrame, text: str = "text", key: str = "review_id", keep: list[str] | None = None) -> DataFrame:
    """One row per (document, term) with the term's count ``tf`` in the document.

    Every row is a document of its own, as clean reviews are. Terms are counted
    within the row, so a task holds one document's terms, not those of all.
    """
    counted = docs.select(key, *(keep or []), F.explode(_counted(C.keyword_tokens(text))).alias("_c"))
    return counted.select(key, *(keep or []), "_c.term", "_c.tf")


def _mark(term: Column, n: int, d: int) -> Column:
    return F.struct(term.alias("term"), F.lit(n).alias("n"), F.lit(d).alias("d"))


def scoped_statistics(
    docs: DataFrame, scopes: Column, text: str = "text", helpful: str | None = None
) -> DataFrame:
    """Per (scope, term): ``total_count`` tokens and ``doc_freq`` documents.

    ``scopes`` is an array column naming the scopes each document belongs
    to. Each scope also gets one row with a NULL term whose ``doc_freq`` is
    the number of documents in the scope, empty documents included. With
    ``helpful``, ``helpful_docs`` counts documents whose flag is 1 (on the
    NULL-term row: helpful documents in the scope).
    """
    extra = [helpful] if helpful else []
    tokens = docs.select(scopes.alias("_scopes"), *extra, C.keyword_tokens(text).alias("_t"))
    every = F.transform("_t", lambda t: _mark(t, 1, 0))
    once = F.transform(F.array_distinct("_t"), lambda t: _mark(t, 0, 1))
    document = F.array(_mark(F.lit(None).cast("string"), 0, 1))
    marks = tokens.select("_scopes", *extra, F.explode(F.concat(every, once, document)).alias("_m"))
    per_scope = marks.select(F.explode("_scopes").alias("scope"), *extra, "_m.term", "_m.n", "_m.d")
    aggs = [
        F.sum("n").cast("bigint").alias("total_count"),
        F.sum("d").cast("bigint").alias("doc_freq"),
        # Marks the per-scope document-count row. Being an aggregate, filters
        # on it stay above the aggregation, so readers of the term rows and
        # of the count rows share one shuffle.
        F.max(F.col("term").isNull()).alias("_docs_row"),
    ]
    if helpful:
        aggs.append(F.sum(F.col("d") * F.col(helpful)).cast("bigint").alias("helpful_docs"))
    return per_scope.groupBy("scope", "term").agg(*aggs)


def most_frequent(stats: DataFrame, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """The ``vocab_size`` most frequent terms of one scope (ties by term), and its document-count row.

    Every task that holds statistics keeps its own best terms, and only those
    meet: terms are not shuffled again.
    """
    return stats.orderBy(F.col("_docs_row").desc(), F.col("total_count").desc(), F.col("term").asc()).limit(vocab_size + 1)


def scoped_vocabulary(stats: DataFrame) -> DataFrame:
    """The ``most_frequent`` terms of each scope with their 0-based
    ``term_index``, ``n_docs`` and ``idf = ln((N+1)/(df+1))``.

    The document-count row is ranked first in each scope, so one ranking
    yields both the vocabulary and the counts; N is then read with a window
    over those few rows per scope.
    """
    by_count = Window.partitionBy("scope").orderBy(F.col("_docs_row").desc(), F.col("total_count").desc(), F.col("term").asc())
    ranked = stats.withColumn("_pos", F.row_number().over(by_count))
    per_scope = Window.partitionBy("scope")
    extra = [c for c in stats.columns if c not in ("scope", "term", "total_count", "doc_freq", "_docs_row")]
    counted = ranked.select(
        "*",
        F.max(F.when(F.col("_docs_row"), F.col("doc_freq"))).over(per_scope).alias("n_docs"),
        *[F.max(F.when(F.col("_docs_row"), F.col(c))).over(per_scope).alias(f"scope_{c}") for c in extra],
    )
    return counted.where(~F.col("_docs_row")).select(
        "scope",
        (F.col("_pos") - 2).cast("int").alias("term_index"),
        "term",
        "total_count",
        "doc_freq",
        "n_docs",
        F.log((F.col("n_docs") + 1.0) / (F.col("doc_freq") + 1.0)).alias("idf"),
        *extra,
        *[f"scope_{c}" for c in extra],
    )


def idf_weights(docs: DataFrame, vocab_size: int = VOCAB_SIZE, text: str = "text") -> DataFrame:
    """Vocabulary with total count, document frequency and IDF per term.

    N counts every fitted document, including those with no vocabulary term.
    """
    stats = scoped_statistics(docs, F.array(F.lit(ALL)), text)
    return scoped_vocabulary(most_frequent(stats, vocab_size)).select("term_index", "term", "total_count", "doc_freq", "idf")


def term_counts(docs: DataFrame, vocab_size: int = VOCAB_SIZE, text: str = "text") -> DataFrame:
    """Per document, the count of each vocabulary term it contains."""
    vocab = idf_weights(docs, vocab_size, text).select("term")
    # At most vocab_size rows.
    return term_frequencies(docs, text).join(F.broadcast(vocab), "term").select("review_id", "term", "tf")


def tfidf(docs: DataFrame, vocab_size: int = VOCAB_SIZE, text: str = "text") -> DataFrame:
    """Raw count times IDF for each (document, vocabulary term); no normalising."""
    weights = idf_weights(docs, vocab_size, text).select("term", "idf")
    # At most vocab_size rows.
    return term_frequencies(docs, text).join(F.broadcast(weights), "term").select(
        "review_id", "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def term_helpfulness(docs: DataFrame, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """Per vocabulary term: documents using it, helpful ones among them, the
    helpful share and its lift over the overall helpful share.
    """
    stats = scoped_statistics(docs, F.array(F.lit(ALL)), helpful="is_helpful")
    vocab = scoped_vocabulary(most_frequent(stats, vocab_size))
    rate = F.col("helpful_docs") / F.col("doc_freq")
    share = F.col("scope_helpful_docs") / F.col("n_docs")
    return vocab.select(
        "term",
        "doc_freq",
        "helpful_docs",
        rate.alias("helpful_rate"),
        F.try_divide(rate, F.nullif(share, F.lit(0.0))).alias("lift"),
    )


def keyword_report(docs: DataFrame, top_n: int = 20, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """Per scope (all, helpful, unhelpful reviews): the ``top_n`` vocabulary
    terms with the highest IDF, i.e. the rarest kept terms.

    Each scope fits its own vocabulary and document count. Documents are
    counted once, per label; the "all" statistics are the sums of the two
    label rows of each term, so no token is counted twice. Ties in IDF keep
    vocabulary order.
    """
    label = F.when(F.col("is_helpful") == 1, "helpful").otherwise("unhelpful")
    by_label = scoped_statistics(docs, F.array(label))
    overall = by_label.groupBy("term").agg(
        F.sum("total_count").cast("bigint").alias("total_count"),
        F.sum("doc_freq").cast("bigint").alias("doc_freq"),
        F.max("_docs_row").alias("_docs_row"),
    ).select(F.lit(ALL).alias("scope"), "term", "total_count", "doc_freq", "_docs_row")
    # Read through an aggregate, the label is compared after the statistics are
    # complete, so that all three scopes share them.
    scope = F.when(F.col("_docs_row").isNotNull(), F.col("scope"))
    parts = [most_frequent(by_label.where(scope == name), vocab_size) for name in ("helpful", "unhelpful")]
    vocab = scoped_vocabulary(parts[0].unionByName(parts[1]).unionByName(most_frequent(overall, vocab_size)))
    by_idf = Window.partitionBy("scope").orderBy(F.col("idf").desc(), F.col("term_index").asc())
    ranked = vocab.withColumn("rank", F.row_number().over(by_idf).cast("int"))
    return ranked.where(F.col("rank") <= top_n).select("scope", "rank", "term", "idf").orderBy("scope", "rank")


def top_terms_by(docs: DataFrame, by: str, top_n: int = 20) -> DataFrame:
    """Per value of ``by``: the ``top_n`` terms with the highest token count
    (ties by term) and the number of documents containing each.

    The ranked window filtered to ``top_n`` becomes a per-task group limit
    before the shuffle, so no task sorts a group's whole term list.
    """
    stats = scoped_statistics(docs, F.array(F.col(by))).where(~F.col("_docs_row"))
    w = Window.partitionBy("scope").orderBy(F.col("total_count").desc(), F.col("term").asc())
    ranked = stats.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n)
    return ranked.select(F.col("scope").alias(by), "rank", "term", "total_count", "doc_freq").orderBy(by, "rank")


def fitted_vocabulary(docs: DataFrame, vocab_size: int = VOCAB_SIZE, text: str = "text") -> list:
    """The vocabulary rows (term_index, term, idf, ...) fitted on ``docs``,
    gathered in index order; at most ``vocab_size`` rows."""
    return idf_weights(docs, vocab_size, text).orderBy("term_index").collect()
