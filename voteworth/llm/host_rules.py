"""Quality rules judged for documents and for the hosts they come from.

Each document is tested by its own rules. Failures are then added up by host,
each host's failure rate is shrunk towards the rate of all hosts by a beta prior
fitted to the hosts themselves, and a host that fails too often takes its other
documents with it. Everything is a Spark SQL expression; only per-host counts
are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voteworth.llm.native import let, sent_if_small, window_hashes, words
from voteworth.workspace import freeze

SYMBOLS = "[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: A text fails with more symbols than this for 100 words, or when more of its lines repeat earlier ones.
MOST_SYMBOLS_PERCENT = 10
MOST_DUPLICATE_LINES_PERCENT = 50
#: Mean letters of a word, at least and at most.
WORD_LETTERS = 2, 15
WINDOW = 3
#: A host is rejected when its shrunken failure rate is above this.
MOST_HOST_FAILURES = 0.5


def repeated_words(items: Column, width: int = WINDOW) -> Column:
    """How many words lie in a window of ``width`` words that the text holds more than once.

    Windows are compared by a 64-bit hash: sorted, equal ones stand side by side.
    """
    hashes = window_hashes(items, width)
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def same(runs: Column, i: Column, window: Column) -> Column:
        return F.coalesce(F.get(runs, i)["h"] == window["h"], F.lit(False))

    repeated = let(placed, lambda runs: F.filter(runs, lambda w, i: same(runs, i - 1, w) | same(runs, i + 1, w)))
    covered = F.transform(repeated, lambda w: F.array(*[w["i"] + k for k in range(width)]))
    return F.size(F.array_distinct(F.flatten(covered))).cast("long")


def line_counts(text: Column) -> Column:
    """``n_lines``, the lines with a word, and ``n_dup_lines``, how many of them equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counted(kept: Column) -> Column:
        size = F.size(kept).cast("long")
        return F.struct(size.alias("n_lines"), (size - F.size(F.array_distinct(kept))).alias("n_dup_lines"))

    return let(lines, counted)


def measured(documents: DataFrame, host: str = "source") -> DataFrame:
    """Rule measures of every document: doc_id, host, the counts, base_failed and failed.

    ``base_failed`` tells of short and repetitive texts. ``failed`` adds texts full of
    symbols, of repeated lines, or of words too short or long to be prose.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", F.col(host).alias("host"), text.alias("text"), words(text).alias("words"))
    counts = found.select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        line_counts(F.col("text")).alias("lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    ).select("doc_id", "host", "n_words", "word_chars", "n_symbols", "lines.n_dup_lines", "n_repeat_words", "lines.n_lines")
    too_short = F.col("n_words") < LEAST_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    noisy = 100 * F.col("n_symbols") > MOST_SYMBOLS_PERCENT * F.col("n_words")
    stuttering = 100 * F.col("n_dup_lines") > MOST_DUPLICATE_LINES_PERCENT * F.col("n_lines")
    shortest, longest = (letters * F.col("n_words") for letters in WORD_LETTERS)
    odd_words = ~F.col("word_chars").between(shortest, longest)
    tested = counts.withColumn("base_failed", too_short | repetitive)
    return tested.withColumn("failed", F.col("base_failed") | noisy | stuttering | odd_words).select(
        *[name for name in counts.columns if name != "n_lines"], "base_failed", "failed", "n_lines"
    )


def host_rates(measures: DataFrame, failed: str = "base_failed") -> DataFrame:
    """Documents, failures and shrunken failure rate of every host.

    The beta prior has the mean of all documents and the variance that hosts
    show beyond chance. Hosts that differ no more than chance all get the mean.
    """
    hosts = freeze(
        measures.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.sum(F.col(failed).cast("long")).alias("failures"))
    )
    total = hosts.agg(F.sum("documents").alias("n"), F.sum("failures").alias("f"), F.count("*").alias("hosts")).first()
    n, mean = total.n or 1, (total.f or 0) / (total.n or 1)
    rate = F.col("failures") / F.col("documents")
    spread = hosts.agg(F.sum(F.col("documents") * F.pow(rate - mean, 2))).first()[0] or 0.0
    chance = mean * (1 - mean)
    between = spread / n - chance * total.hosts / n
    weight = min(float(n), max(1.0, chance / between - 1)) if between > 0 else float(n)
    return hosts.withColumn("failure_rate", (F.col("failures") + mean * weight) / (F.col("documents") + weight))


def judge(documents: DataFrame, host: str = "source", most_failures: float = MOST_HOST_FAILURES) -> DataFrame:
    """Measures of every document with its verdict in ``kept``.

    A document is kept if it fails no rule and its host, by all its rules, does not
    fail too often.
    A null text has no words and fails. A document without a host is judged by
    its own rules alone. Repeated rows count and are returned as often as they
    occur; an empty table gives no rows.
    """
    measures = freeze(measured(documents, host))
    rejected = freeze(host_rates(measures, "failed").where(F.col("failure_rate") > most_failures).select("host", F.lit(True).alias("rejected")))
    joined = measures.join(sent_if_small(rejected), "host", "left")
    return joined.withColumn("kept", ~F.col("failed") & F.col("rejected").isNull()).drop("host", "rejected")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures and verdicts of every document, with its source as the host."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
