"""Text probabilities from prediction by partial matching, with a token-count baseline.

All training text is counted once: bytes after their four preceding bytes, and
whole tokens. The byte counts form a trie of contexts. A byte is coded in the
longest context that knows it; each context that does not is left by an escape
whose share grows with the number of different bytes seen there, and bytes that
a longer context could have coded are excluded from the shorter ones.

What a byte costs depends on it and its four preceding bytes alone. So each distinct run
of five bytes is coded once, together with all runs that share its inner context, and
texts look the results up: common ones in a table that every task has, all others in a
join. No context is left out, however rare it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voteworth.llm.native import held_out
from voteworth.llm.words import Texts, text_chunks, word_bounds, word_hashes
from voteworth.workspace import freeze

ORDER = 4
#: Byte runs and tokens that make up less than one in so many are rare. No more than that many can be common.
COMMON_GRAMS = 1 << 21
COMMON_TOKENS = 1 << 21
#: Distinct byte runs that are coded at a time, or all with the same two bytes before the last.
CODED_GRAMS = 1_000_000
FOLDS, FOLD = 7, 2
GRAMS, TOKENS = 0, 1
#: Distinct keys that a task holds before it passes its counts on.
HELD_KEYS = 2_000_000
#: The key of the end of a text among the tokens.
END_TOKEN = np.uint64(0)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ORDER bytes before it as one number, and where each text begins.

    A text is led by zero bytes as context and ended by a zero byte.
    """
    count, sizes = len(texts), np.diff(texts.offsets)
    begins = texts.offsets[:-1] + np.arange(count) * (ORDER + 1)
    stream = np.zeros(len(texts.data) + count * (ORDER + 1), np.uint8)
    stream[np.arange(len(texts.data)) + np.repeat(np.arange(count) * (ORDER + 1) + ORDER, sizes)] = _LOWER[texts.data]
    padded = np.concatenate([np.zeros(ORDER, np.uint8), stream])
    codes = np.zeros(len(stream), np.uint64)
    for k in range(ORDER + 1):
        codes = (codes << np.uint64(8)) | padded[k : k + len(stream)]
    coded = np.ones(len(stream), bool)
    for k in range(ORDER):
        coded[begins + k] = False
    return codes[coded], texts.offsets[:-1] + np.arange(count)


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and the index of each text's first token. A text ends with END_TOKEN."""
    starts, ends, first = word_bounds(texts)
    return np.insert(word_hashes(texts, starts, ends), first[1:], END_TOKEN), first[:-1] + np.arange(len(texts))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _task_counts(documents: DataFrame) -> DataFrame:
    """kind, key, met: byte runs and tokens of all texts. Tasks add up what they read before it is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {kind: [] for kind in (GRAMS, TOKENS)}

        def emit(kind: int) -> pa.RecordBatch:
            keys, counts = _summed(*(np.concatenate(x) for x in zip(*held[kind])))
            held[kind] = []
            columns = [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.astype(np.int64)), pa.array(counts)]
            return pa.RecordBatch.from_arrays(columns, names=["kind", "key", "met"])

        for batch in batches:
            for texts in text_chunks(batch.column(0)):
                for kind, found in ((GRAMS, byte_grams(texts)[0]), (TOKENS, tokens(texts)[0])):
                    held[kind].append(np.unique(found, return_counts=True))
                    if sum(len(keys) for keys, _ in held[kind]) > 2 * HELD_KEYS:
                        held[kind] = [_summed(*(np.concatenate(x) for x in zip(*held[kind])))]
                        if len(held[kind][0][0]) > HELD_KEYS:
                            yield emit(kind)
        for kind in held:
            if held[kind]:
                yield emit(kind)

    return documents.select("text").mapInArrow(count, "kind int, key bigint, met bigint")


def corpus_counts(training: DataFrame, others: DataFrame) -> DataFrame:
    """kind, key, count, met: how often each byte run and token occurs in training texts, and in all."""
    rows = _task_counts(training).withColumn("count", F.col("met")).unionByName(_task_counts(others).withColumn("count", F.lit(0)))
    return rows.groupBy("kind", "key").agg(F.sum("count").alias("count"), F.sum("met").alias("met"))


class Lookup:
    """A hash table from 64-bit keys to row numbers, for whole arrays at a time."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.rows, self.keys = np.full(1 << self.bits, -1, np.int32), np.append(keys, np.uint64(0))
        left, slots = np.arange(len(keys), dtype=np.int32), self._slots(keys)
        while len(left):
            free = self.rows[slots] < 0
            self.rows[slots[free]] = left[free]
            placed = self.rows[slots] == left
            left, slots = left[~placed], (slots[~placed] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row number of each key, or -1."""
        slots = self._slots(keys)
        found = self.rows[slots]
        open_ = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            found[open_] = self.rows[slots[open_]]
            open_ = open_[(found[open_] >= 0) & (self.keys[found[open_]] != keys[open_])]
        return found


@dataclass
class Level:
    """Contexts of one length: their bytes with counts, and per context what escaping it needs."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    excluded: np.ndarray

    def open(self) -> None:
        """Prepares lookups."""
        self.gram_rows, self.context_rows = Lookup(self.grams), Lookup(self.contexts)


def levels_of(grams: np.ndarray, counts: np.ndarray, lengths: range = range(ORDER + 1)) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length of context, the sorted byte runs that end the given ones, with their counts."""
    return [_summed(grams & np.uint64((1 << 8 * (k + 1)) - 1), counts) for k in lengths]


def build_trie(levels: list[tuple[np.ndarray, np.ndarray]]) -> list[Level]:
    """Levels from the shortest context to the longest, each from its sorted grams and their counts."""
    trie: list[Level] = []
    for k, (grams, counts) in enumerate(levels):
        counts = counts.astype(np.float64)
        contexts, row = np.unique(grams >> np.uint64(8), return_inverse=True)
        shorter = np.zeros(len(grams))
        if k:
            below = trie[-1]
            shorter = below.counts[np.searchsorted(below.grams, grams & np.uint64((1 << 8 * k) - 1))]
        size = len(contexts)
        total, excluded = (np.bincount(row, weights=w, minlength=size) for w in (counts, shorter))
        trie.append(Level(grams, counts, contexts, total, np.bincount(row, minlength=size).astype(float), excluded))
        trie[-1].open()
    return trie


def code_lengths(trie: list[Level], codes: np.ndarray) -> np.ndarray:
    """log10 probability of each byte after its context."""
    out, left = np.zeros(len(codes)), np.arange(len(codes))
    excluded, known = np.zeros(len(codes)), np.zeros(len(codes))
    for k in reversed(range(len(trie))):
        level, own = trie[k], codes[left] & np.uint64((1 << 8 * (k + 1)) - 1)
        if not len(level.grams):
            continue
        gram = level.gram_rows.find(own)
        hit = gram >= 0
        context = level.context_rows.find(own >> np.uint64(8))
        met = context >= 0
        total = np.where(met, level.total[context] - excluded, 0)
        fresh = np.where(met, level.distinct[context] - known, 0)
        share = np.where(hit, level.counts[gram], fresh)
        coded = hit | (fresh > 0)
        out[left[coded]] += np.log10(share[coded] / (total[coded] + fresh[coded]))
        excluded = np.where(met, level.excluded[context], 0)[~hit]
        known = np.where(met, level.distinct[context], known)[~hit]
        left = left[~hit]
        if not len(left):
            return out
    out[left] -= np.log10(np.maximum(1, 256 - known))
    return out


def coded_grams(counts: DataFrame) -> DataFrame:
    """key, gain: log10 probability of the last byte of every distinct run after the bytes before it.

    Runs meet by the two bytes before the last, so all their longer contexts are whole.
    The two shortest kinds of context have at most 65,536 runs in all and are sent to
    every task.
    """
    grams = counts.where(F.col("kind") == GRAMS).select("key", "count")
    ends = grams.where("count > 0").groupBy((F.col("key") % (1 << 16)).alias("key")).agg(F.sum("count").alias("count")).toArrow()
    short = levels_of(ends["key"].to_numpy().astype(np.uint64), ends["count"].to_numpy(), range(2))
    inner = (F.shiftright("key", 8) % (1 << 16)).alias("inner")

    def code(keys: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
        codes = keys.astype(np.uint64)
        trie = build_trie(short + levels_of(codes[seen > 0], seen[seen > 0], range(2, ORDER + 1)))
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(code_lengths(trie, codes))], names=["key", "gain"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= CODED_GRAMS:
                inner, keys, seen = (np.concatenate([b.column(k).to_numpy() for b in held]) for k in range(3))
                whole = int(np.searchsorted(inner, inner[-1]))
                if whole:
                    yield code(keys[:whole], seen[:whole])
                held = [pa.RecordBatch.from_arrays([pa.array(x[whole:]) for x in (inner, keys, seen)], names=batch.schema.names)]
                size = held[0].num_rows
        if size:
            yield code(*(np.concatenate([b.column(k).to_numpy() for b in held]) for k in (1, 2)))

    placed = grams.select(inner, "key", "count").repartition("inner").sortWithinPartitions("inner")
    return placed.mapInArrow(scan, "key bigint, gain double")


@dataclass
class Common:
    """What frequent byte runs or tokens add to a score, and which of them the training texts hold."""

    keys: np.ndarray
    gain: np.ndarray
    known: np.ndarray


def _common(values: DataFrame, kind: int, one_in: int) -> Common:
    """At most ``one_in`` rows reach the driver."""
    rows = values.where(F.col("kind") == kind)
    met = rows.agg(F.sum("met")).first()[0] or 0
    table = rows.where(F.col("met") >= met / one_in).select("key", "gain", "known").toArrow()
    keys, gain, known = (table.column(c).to_numpy() for c in ("key", "gain", "known"))
    return Common(keys.astype(np.uint64), np.append(gain, 0.0), np.append(known, 0))


SCORED = (
    "doc_id bigint, row bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
    "rare_grams array<bigint>, rare_tokens array<bigint>"
)


def _score_rows(documents: DataFrame, grams: Common, words: Common) -> DataFrame:
    """Scores of every text, but for its rare byte runs and tokens, which are listed."""
    shared = documents.sparkSession.sparkContext.broadcast((grams, words))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [(own, Lookup(own.keys)) for own in shared.value]
        for batch in batches:
            for texts in text_chunks(batch.column(2)):
                sums, lists = [], []
                for (own, table), (keys, first) in zip(tables, (byte_grams(texts), tokens(texts))):
                    found = table.find(keys)
                    rare, edges = found < 0, np.append(first, len(keys))
                    sums.append((np.diff(edges), np.add.reduceat(own.known[found], first), np.add.reduceat(own.gain[found], first)))
                    offsets = pa.array(np.append(0, np.cumsum(rare))[edges], pa.int32())
                    lists.append(pa.ListArray.from_arrays(offsets, pa.array(keys[rare].astype(np.int64))))
                (_, _, gained), (many, known, base) = sums
                rows = slice(texts.first_row, texts.first_row + len(texts))
                columns = [batch.column(0)[rows], batch.column(1)[rows], *map(pa.array, (many, known, base, gained)), *lists]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in SCORED.split(", ")])

    numbered = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    return numbered.mapInArrow(score, SCORED)


def score_texts(documents: DataFrame, training: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score, score of every row of ``documents``.

    ``score`` is the byte model's log10 probability of the lower-cased text,
    ``base_score`` that of its tokens by their smoothed shares. Null is an empty
    text, which still has its end. Repeated rows count and are scored each; an
    empty table gives no rows. Without training text all bytes are equally
    likely. ``others`` may name the documents that are not among the training
    texts, which saves counting the rest twice.
    """
    counts = freeze(corpus_counts(training, documents if others is None else others))
    known = (F.col("count") > 0).cast("bigint").alias("known")
    words = counts.where(F.col("kind") == TOKENS)
    size = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count_if(F.col("count") > 0).alias("v")).first()
    bytes_ = counts.where(F.col("kind") == GRAMS).join(coded_grams(counts), "key").select("kind", "key", "met", "gain", F.lit(0).cast("bigint").alias("known"))
    values = freeze(bytes_.unionByName(words.select("kind", "key", "met", F.log10(F.col("count") + 1.0).alias("gain"), known)))
    scored = freeze(_score_rows(documents, _common(values, GRAMS, COMMON_GRAMS), _common(values, TOKENS, COMMON_TOKENS)))
    rare = [
        scored.select("row", F.lit(kind).alias("kind"), F.explode(column).alias("key"))
        for kind, column in ((GRAMS, "rare_grams"), (TOKENS, "rare_tokens"))
    ]
    times = rare[0].unionByName(rare[1]).groupBy("row", "kind", "key").agg(F.count("*").alias("times"))

    def total(kind: int, value: str):
        return F.sum(F.when(F.col("kind") == kind, F.col("times") * F.col(value)))

    met = times.join(values.drop("met"), ["kind", "key"]).groupBy("row").agg(
        total(TOKENS, "known").alias("more_known"), total(TOKENS, "gain").alias("more_base"), total(GRAMS, "gain").alias("more")
    )
    joined = scored.drop("rare_grams", "rare_tokens").join(met, "row", "left")
    smallest = F.col("n_tokens") * F.log10(F.lit(float(size.n + size.v + 1)))
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(size.n).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0)) - smallest).alias("base_score"),
        (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of every document under a model of all documents that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    apart = held_out("doc_id", FOLDS, FOLD)
    scored = score_texts(documents, documents.where(~apart), documents.where(apart))
    return scored.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
