"""Document quality scores from histogram gradient-boosted trees over text statistics.

Every text is reduced to a few numbers: sizes, shares of character classes, and how
often words, lines and three-word windows repeat. Trees are grown on binned values of
a bounded sample of labelled documents, of which only the statistics reach the driver.
All trees have the same depth and lie in three arrays, so scoring walks all rows
through all trees at once, one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voteworth.llm.native import held_out
from voteworth.llm.words import NON_BLANK, Texts, shingle_hashes, text_chunks, word_bounds, word_hashes

#: Labelled documents that the trees learn from, at most.
TRAINING_ROWS = 20_000
GOOD_FROM = 0.3
#: One document in five is kept from training.
FOLDS, HELD_OUT_FOLD = 5, 0

TREES = 80
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.15
#: Added to the curvature of a leaf; holds back leaves with few documents.
LEAF_PENALTY = 5.0

_CLASSES = {
    "small letters": range(0x61, 0x7B),
    "capitals": range(0x41, 0x5B),
    "digits": range(0x30, 0x3A),
    "other scripts": range(0x80, 0x100),
    "sentence marks": b".,;:?!",
    "quotes and brackets": b"\"'()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "blanks": b" \t\r",
    "line ends": b"\n",
}
STATISTICS = (
    "log bytes", "log words", "bytes a word", "spread of word sizes", "words a line",
    *_CLASSES,
    "words after a capital", "words that end in a mark", "exclamations a word",
    "distinct words", "most frequent word", "distinct three-word windows", "distinct lines",
)
_CLASS_OF = np.full(256, len(_CLASSES), np.int64)
for _k, _members in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_members)] = _k
_CAPITAL, _MARK = _CLASS_OF == 1, _CLASS_OF == 4


def _distinct(owner: np.ndarray, values: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct values of each text, and the count of its most frequent one."""
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    first = np.flatnonzero(np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]))) if len(owner) else owner
    top = np.zeros(texts)
    np.maximum.at(top, owner[first], np.diff(np.append(first, len(owner))))
    return np.bincount(owner[first], minlength=texts).astype(float), top


def statistics(texts: Texts) -> np.ndarray:
    """One row per text, one column per entry of ``STATISTICS``; zeros for an empty text."""
    count, data = len(texts), texts.data
    size = np.diff(texts.offsets).astype(float)
    of_byte = np.repeat(np.arange(count), np.diff(texts.offsets))
    width = len(_CLASSES) + 1
    classes = np.bincount(of_byte * width + _CLASS_OF[data], minlength=count * width).reshape(count, width)
    starts, ends, first_word = word_bounds(texts, NON_BLANK)
    words = np.diff(first_word).astype(float)
    of_word = np.repeat(np.arange(count), np.diff(first_word))

    def per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(of_word, values, minlength=count) / np.maximum(words, 1)

    length = (ends - starts).astype(float)
    mean = per_word(length)
    spread = np.sqrt(np.maximum(per_word(length**2) - mean**2, 0))
    hashes = word_hashes(texts, starts, ends)
    distinct, top = _distinct(of_word, hashes, count)
    windows = shingle_hashes(hashes, 3)
    inside = of_word[: len(windows)] == of_word[len(of_word) - len(windows) :]
    window_owner = of_word[: len(windows)][inside]
    distinct_windows, _ = _distinct(window_owner, windows[inside], count)
    line_starts, line_ends, first_line = word_bounds(texts, _LINE)
    lines = np.diff(first_line).astype(float)
    of_line = np.repeat(np.arange(count), np.diff(first_line))
    distinct_lines, _ = _distinct(of_line, word_hashes(texts, line_starts, line_ends), count)
    exclamations = np.bincount(of_byte[data == 0x21], minlength=count)
    out = np.column_stack(
        [
            np.log1p(size), np.log1p(words), mean, spread, words / np.maximum(lines, 1),
            classes[:, :-1] / np.maximum(size, 1)[:, None],
            per_word(_CAPITAL[data[starts]]), per_word(_MARK[data[ends - 1]]), exclamations / np.maximum(words, 1),
            distinct / np.maximum(words, 1), top / np.maximum(words, 1),
            distinct_windows / np.maximum(np.bincount(window_owner, minlength=count), 1),
            distinct_lines / np.maximum(lines, 1),
        ]
    )
    return out.astype(np.float32)


_LINE = np.ones(256, bool)
_LINE[0x0A] = False


@dataclass
class Trees:
    """Trees of equal depth. Node k of a tree has the children 2k + 1 and 2k + 2.

    ``feature`` and ``limit`` have a row per tree and a column per inner node, ``leaf``
    a column per leaf. A row goes right where its value is above the limit.
    """

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    base: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(DEPTH):
            value = np.take_along_axis(x, self.feature[trees, node], 1)
            node = 2 * node + 1 + (value > self.limit[trees, node])
        return self.base + self.leaf[trees, node - self.feature.shape[1]].sum(1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def _grow(bins: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One tree on binned values: feature and last left bin of each inner node, leaf values, and each row's leaf."""
    rows, features = bins.shape
    inner = 2**DEPTH - 1
    feature, last_left = np.zeros(inner, np.int64), np.full(inner, BINS, np.int64)
    node = np.zeros(rows, np.int64)
    for depth in range(DEPTH):
        first, nodes = 2**depth - 1, 2**depth
        cell = ((node - first)[:, None] * features + np.arange(features)) * BINS + bins
        sums = [
            np.bincount(cell.ravel(), np.repeat(v, features), nodes * features * BINS).reshape(nodes, features, BINS).cumsum(2)
            for v in (gradient, curvature)
        ]
        (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
        gain = g**2 / (h + LEAF_PENALTY) + (all_g - g) ** 2 / (all_h - h + LEAF_PENALTY) - all_g**2 / (all_h + LEAF_PENALTY)
        best = gain.reshape(nodes, -1).argmax(1)
        split = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-6
        feature[first : first + nodes] = best // BINS
        last_left[first : first + nodes] = np.where(split, best % BINS, BINS)
        node = 2 * node + 1 + (bins[np.arange(rows), feature[node]] > last_left[node])
    leaf = node - inner
    g, h = (np.bincount(leaf, v, inner + 1) for v in (gradient, curvature))
    return feature, last_left, -LEARNING_RATE * g / (h + LEAF_PENALTY), leaf


def train(x: np.ndarray, label: np.ndarray) -> Trees:
    """Boosted trees for the log loss; a constant score where one label or every row is missing."""
    inner = 2**DEPTH - 1
    share = (label.sum() + 0.5) / (len(label) + 1)
    base = float(np.log(share / (1 - share)))
    if label.min(initial=1) == label.max(initial=0) or not len(label):
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner), np.float32), np.zeros((0, inner + 1)), base)
    limits = np.quantile(x, np.arange(1, BINS) / BINS, axis=0).astype(np.float32)
    bins = np.stack([np.searchsorted(limits[:, k], x[:, k], "left") for k in range(x.shape[1])], 1)
    limits = np.vstack([limits, np.full((2, x.shape[1]), np.inf, np.float32)])
    logit, grown = np.full(len(label), base), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-logit))
        feature, last_left, values, leaf = _grow(bins, chance - label, chance * (1 - chance))
        logit += values[leaf]
        grown.append((feature, limits[last_left, feature], values))
    return Trees(*(np.stack(part) for part in zip(*grown)), base)


def with_statistics(documents: DataFrame, column: str) -> DataFrame:
    """Adds the statistics of ``text`` as an array of floats."""
    kept = documents.drop(column)
    schema = kept.withColumn(column, F.array().cast("array<float>")).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.zeros((0, len(STATISTICS)), np.float32), *map(statistics, text_chunks(batch.column("text")))]
            values = np.concatenate(rows)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, column])

    return kept.mapInArrow(add, schema)


def train_on(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Trees fitted to at most ``rows`` labelled documents that are not held out, chosen by a hash of the id.

    A document with several labels counts as good if at least half of them say so.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id", FOLDS, HELD_OUT_FOLD))
    picked = known.groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "label", "text")
    found = with_statistics(texts, "found").select("doc_id", "label", "found").orderBy(F.xxhash64("doc_id"), "doc_id", "found")
    found = found.limit(2 * rows).toPandas()
    x = np.array(found["found"].tolist(), np.float32).reshape(len(found), len(STATISTICS))
    return train(x, found["label"].to_numpy(np.float64))


def score(documents: DataFrame, trees: Trees) -> DataFrame:
    """Adds ``text_quality``, from 0 to 1, to every row.

    Null and empty texts get the score of a text whose statistics are all 0. Equal
    texts get equal scores, however long, and an empty table stays empty. A column
    that already has that name is replaced; all others are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trees)
    kept = documents.drop("text_quality")
    schema = kept.withColumn("text_quality", F.lit(0.0)).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(statistics(texts)) for texts in text_chunks(batch.column("text"))]
            values = pa.array(np.concatenate([np.zeros(0), *scores]))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, "text_quality"])

    return kept.mapInArrow(add, schema)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by trees that never saw the held-out ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    trees = train_on(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(documents.select("doc_id", "text"), trees).select(
        "doc_id",
        held_out("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"),
        F.col("text_quality").alias("score"),
        (F.col("text_quality") >= GOOD_FROM).cast("int").alias("predicted"),
    )
