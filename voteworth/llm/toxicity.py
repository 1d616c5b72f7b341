"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The network reads windows of words. A word enters as learned vectors, of the word itself
and of the characters that it begins and ends with, and as a few numbers: how much more
often toxic than clean training documents hold the word, and the mean and the largest
such value of its character n-grams of each length, so inflected and unseen forms of an
insult are recognised. A text scores as its most toxic
window; windows overlap and cover the whole text. Training is plain numpy on a
bounded sample of labelled documents; scoring is array work on every partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voteworth.llm.native import held_out
from voteworth.llm.words import PLAIN, Texts, text_chunks, word_bounds, word_hashes

WINDOW = 64
STRIDE = 32
#: Windows that are scored at a time; their inputs and states take about 25 MB.
WINDOWS_AT_ONCE = 1024
HIDDEN = 8
#: Training documents of each label, and the longest one taken, in characters.
TRAINING_ROWS = {1: 1000, 0: 2000}
TRAINING_CHARS = 50_000
TOXIC_FROM = 0.3

#: Bytes of text whose words and n-grams are held at a time.
CHUNK_BYTES = 1 << 18

BUCKET_BITS = 18
#: Lengths of character n-grams, in bytes.
GRAMS = (5,)
INPUTS = 1 + 2 * len(GRAMS)
#: Learned vectors of a word: its own and those of its first and last n-gram; buckets of each, and numbers in one.
PARTS = 3
PART_BITS = 14
VECTOR = 4
STEPS = 600
BATCH = 128
LEARNING_RATE = 0.01
DECAY = 0.002
#: Documents that a word must be met in before its odds count half.
ODDS_PRIOR = 4.0
#: The most suspicious windows of a clean training document that the network is shown.
CLEAN_WINDOWS = 4

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[~PLAIN] = 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + np.float32(0.5)


@dataclass
class Buckets:
    """Hash buckets of the words and character n-grams of some texts.

    ``grams`` has an n-gram for each byte, the one that ends there; those of a
    word are at ``spans``, its first and past-the-end byte.
    """

    words: np.ndarray
    grams: list[np.ndarray]
    spans: list[np.ndarray]
    first_word: np.ndarray


def buckets(texts: Texts) -> Buckets:
    """Words are runs of letters and digits. Their n-grams start at the blank before them or later."""
    starts, ends, first_word = word_bounds(texts, PLAIN)
    words = (word_hashes(texts, starts, ends) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    data, size, grams, spans = _LOWER[texts.data], len(texts.data), [], []
    for width in GRAMS:
        padded = np.concatenate([np.full(width - 1, 32, np.uint32), data])
        codes = np.full(size, width, np.uint32)
        for k in range(width):
            codes = codes * np.uint32(0x01000193) + padded[k : k + size]
        grams.append(((codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64))
        spans.append(np.stack([np.minimum(starts + width - 2, ends - 1), ends], 1))
    return Buckets(words, grams, spans, first_word)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after another."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


class Odds:
    """In how many toxic and clean training documents each bucket occurs."""

    def __init__(self):
        self.counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
        self.documents = np.zeros(2, np.float32)

    def add(self, found: np.ndarray, label: int) -> None:
        self.counts[label, np.unique(found)] += 1
        self.documents[label] += 1

    def values(self, found: np.ndarray | slice = slice(None), own: int | None = None) -> np.ndarray:
        """Shrunken log odds; ``own`` leaves one document of that label out."""
        clean, toxic = (np.maximum(self.counts[k, found] - (own == k), 0) for k in (0, 1))
        documents = [self.documents[k] - (own == k) for k in (0, 1)]
        odds = np.log((toxic + 0.5) / (documents[1] + 1)) - np.log((clean + 0.5) / (documents[0] + 1))
        met = toxic + clean
        return (odds * met / (met + ODDS_PRIOR)).astype(np.float32)


def inputs(found: Buckets, words: np.ndarray, grams: list[np.ndarray]) -> np.ndarray:
    """The network's inputs, one row per word, from the log odds of its buckets."""
    out = np.zeros((len(words), INPUTS), np.float32)
    if len(words):
        out[:, 0] = words
        for k, (values, spans) in enumerate(zip(grams, found.spans)):
            values = np.append(values, np.float32(0))
            out[:, 2 * k + 1] = np.add.reduceat(values, spans.ravel())[::2] / (spans[:, 1] - spans[:, 0])
            out[:, 2 * k + 2] = np.maximum.reduceat(values, spans.ravel())[::2]
    return out


def parts(found: Buckets) -> np.ndarray:
    """Which learned vectors each word has."""
    grams, spans = found.grams[0], found.spans[0]
    chosen = np.stack([found.words, *(grams[at] for at in (spans[:, 0], spans[:, 1] - 1))], 1)
    return (chosen >> (BUCKET_BITS - PART_BITS)) + (np.arange(PARTS) << PART_BITS)


def window_starts(length: int) -> range:
    """First words of the overlapping windows that cover a text."""
    return range(0, max(1, length - WINDOW + STRIDE), STRIDE)


class Network:
    """Forward and backward gated recurrent layers, attention pooling, one output."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return draw.normal(0, 0.3, shape).astype(np.float32)

        h = HIDDEN
        # Vectors start at zero: a word that training never met adds nothing.
        self.p = {"vectors": np.zeros((PARTS << PART_BITS, VECTOR), np.float32)}
        self.p |= {"attend": weights(2 * h), "out": weights(2 * h), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {side + "x": weights(INPUTS + PARTS * VECTOR, 3 * h), side + "h": weights(h, 3 * h), side + "b": np.zeros(3 * h, np.float32)}

    def _read(self, x: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return np.concatenate([x, self.p["vectors"][ids].reshape(*ids.shape[:2], -1)], 2)

    def _run(self, side: str, x: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states, time first. Gates are update, reset and candidate; padding leaves the state as it is."""
        h = HIDDEN
        wh, state = self.p[side + "h"], np.zeros((x.shape[1], h), self.p[side + "h"].dtype)
        states = np.empty((*x.shape[:2], h), state.dtype)
        into = x @ self.p[side + "x"] + self.p[side + "b"]
        for t in range(len(x)) if side == "f" else reversed(range(len(x))):
            from_state = state @ wh
            gates = _sigmoid(into[t, :, : 2 * h] + from_state[:, : 2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(into[t, :, 2 * h :] + reset * from_state[:, 2 * h :])
            if keep is not None:
                keep.append((t, state, update, reset, new, from_state[:, 2 * h :]))
            state = state + mask[t] * (1 - update) * (new - state)
            states[t] = state
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = states @ self.p["attend"] - 1e4 * (1 - mask[..., 0])
        share = np.exp(scores - scores.max(0))
        share /= share.sum(0)
        return share, np.einsum("tb,tbh->bh", share, states)

    def logits(self, x: np.ndarray, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        x = self._read(x, ids)
        states = np.concatenate([self._run(side, x, mask) for side in "fb"], 2)
        return self._pool(states, mask)[1] @ self.p["out"] + self.p["bias"]

    def gradients(self, x: np.ndarray, ids: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy."""
        x = self._read(x, ids)
        to_vectors = np.zeros((*ids.shape, VECTOR), x.dtype)
        h, kept = HIDDEN, {"f": [], "b": []}
        states = np.concatenate([self._run(side, x, mask, kept[side]) for side in "fb"], 2)
        share, pooled = self._pool(states, mask)
        error = (_sigmoid(pooled @ self.p["out"] + self.p["bias"]) - label) / len(label)
        grad = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["out"]
        to_share = np.einsum("tbh,bh->tb", states, to_pooled)
        to_score = share * (to_share - (share * to_share).sum(0))
        grad["attend"] = np.einsum("tb,tbh->h", to_score, states)
        to_states = share[..., None] * to_pooled + to_score[..., None] * self.p["attend"]
        for side, part in (("f", slice(0, h)), ("b", slice(h, None))):
            wh, flow = self.p[side + "h"], np.zeros_like(to_states[0, :, :h])
            gx, gh, gb = (np.zeros_like(self.p[side + k]) for k in "xhb")
            for t, state, update, reset, new, candidate in reversed(kept[side]):
                flow = flow + to_states[t, :, part]
                stepped = flow * mask[t]
                to_new = stepped * (1 - update) * (1 - new**2)
                to_update = stepped * (state - new) * update * (1 - update)
                to_reset = to_new * candidate * reset * (1 - reset)
                into = np.concatenate([to_update, to_reset, to_new], 1)
                from_state = np.concatenate([to_update, to_reset, to_new * reset], 1)
                gx += x[t].T @ into
                to_vectors[t] += (into @ self.p[side + "x"][INPUTS:].T).reshape(-1, PARTS, VECTOR)
                gb += into.sum(0)
                gh += state.T @ from_state
                flow = flow * (1 - mask[t]) + stepped * update + from_state @ wh.T
            grad |= {side + "x": gx, side + "h": gh, side + "b": gb}
        grad["vectors"] = np.stack(
            [np.bincount(ids.ravel(), to_vectors[..., k].ravel(), len(self.p["vectors"])) for k in range(VECTOR)], 1
        )
        return grad

    def fit(self, x: np.ndarray, ids: np.ndarray, mask: np.ndarray, label: np.ndarray, seed: int = 2) -> None:
        """Adam on random batches."""
        draw = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, STEPS + 1):
            rows = draw.choice(len(label), min(BATCH, len(label)), replace=False)
            rate = LEARNING_RATE * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for k, g in self.gradients(x[:, rows], ids[:, rows], mask[:, rows], label[rows]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g**2
                self.p[k] *= 1 - DECAY
                self.p[k] -= (rate * first[k] / (np.sqrt(second[k]) + 1e-7)).astype(np.float32)


@dataclass
class Model:
    """Log odds of word and n-gram buckets, and the network; None where one label was missing."""

    words: np.ndarray
    grams: np.ndarray
    network: Network | None
    base: float

    def scores(self, texts: Texts) -> np.ndarray:
        """The most toxic window of each text; a text without words scores 0."""
        found = buckets(texts)
        out = np.zeros(len(texts), np.float32)
        lengths = np.diff(found.first_word)
        if self.network is None:
            return np.where(lengths > 0, self.base, 0)
        x = inputs(found, self.words[found.words], [self.grams[g] for g in found.grams])
        ids = parts(found)
        windows = np.maximum(1, -(-(lengths - WINDOW + STRIDE) // STRIDE)) * (lengths > 0)
        owner = np.repeat(np.arange(len(texts)), windows)
        first = found.first_word[owner] + _ranges(np.zeros_like(windows), windows) * STRIDE
        for at in range(0, len(owner), WINDOWS_AT_ONCE):
            part, text = first[at : at + WINDOWS_AT_ONCE], owner[at : at + WINDOWS_AT_ONCE]
            index = part + np.arange(WINDOW)[:, None]
            mask = (index < found.first_word[text + 1]).astype(np.float32)[..., None]
            index = np.minimum(index, len(x) - 1)
            score = _sigmoid(self.network.logits(x[index] * mask, ids[index], mask))
            np.maximum.at(out, text, score)
        return out


def _whole(text: str) -> Buckets:
    """The buckets of one text, however long."""
    return buckets(next(text_chunks(pa.array([text]), len(text) * 4 + 1)))


def train(texts: list[str], labels: list[int]) -> Model:
    """Learns from whole documents.

    Documents are read twice, one at a time, so that only the chosen windows are held.
    Each one trains the network with the window whose inputs point most to its
    being toxic, and with a few more windows if it is clean. Its own words are left
    out of the odds it is shown.
    """
    words, grams = Odds(), Odds()
    for text, label in zip(texts, labels):
        one = _whole(text)
        words.add(one.words, label)
        inside = [g[_ranges(s[:, 0], s[:, 1] - s[:, 0])] for g, s in zip(one.grams, one.spans)]
        grams.add(np.concatenate(inside), label)
    base = float(np.mean(labels)) if labels else 0.0
    if base in (0.0, 1.0):
        return Model(words.values(), grams.values(), None, base)
    draw, chosen = np.random.default_rng(3), []
    for text, label in zip(texts, labels):
        one = _whole(text)
        if not len(one.words):
            continue
        x = inputs(one, words.values(one.words, label), [grams.values(g, label) for g in one.grams])
        starts, ids = window_starts(len(x)), parts(one).astype(np.int32)
        heat = [float(x[s : s + WINDOW].max() + x[s : s + WINDOW].mean()) for s in starts]
        hottest = np.argsort(heat)[::-1].tolist()
        picks = set(hottest[:1]) if label else {*hottest[:CLEAN_WINDOWS], int(draw.integers(len(heat)))}
        # Copies, as a slice would keep the whole document's inputs.
        chosen += [(x[starts[k] : starts[k] + WINDOW].copy(), ids[starts[k] : starts[k] + WINDOW].copy(), label) for k in sorted(picks)]
    x, mask = np.zeros((WINDOW, len(chosen), INPUTS), np.float32), np.zeros((WINDOW, len(chosen), 1), np.float32)
    ids = np.zeros((WINDOW, len(chosen), PARTS), np.int32)
    for k, (window, vectors, _) in enumerate(chosen):
        x[: len(window), k], ids[: len(window), k], mask[: len(window), k] = window, vectors, 1
    network = Network()
    network.fit(x, ids, mask, np.array([label for *_, label in chosen], np.float32))
    return Model(words.values(), grams.values(), network, base)


def training_sample(documents: DataFrame, labels: DataFrame, rows: dict[int, int] = TRAINING_ROWS) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``rows`` training documents of each label, chosen by a hash of the id."""
    known = labels.where(F.col("toxic").isin(*rows) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    picked = None
    for label, count in rows.items():
        part = known.where(F.col("toxic") == label).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        part = part.orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)
        picked = part if picked is None else picked.unionByName(part)
    texts = documents.where(F.length("text") <= TRAINING_CHARS).select("doc_id", "text")
    found = texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic").limit(2 * sum(rows.values())).collect()
    found.sort(key=lambda row: (row.doc_id, row.text))
    return [row.text for row in found], [row.toxic for row in found]


def score(documents: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """Adds ``column``, from 0 to 1, to every row; null and wordless texts get 0.

    Repeated rows are scored each, and an empty table stays empty. A column that
    already has that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop(column)
    schema = kept.withColumn(column, F.lit(0.0)).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(texts) for texts in text_chunks(batch.column("text"), CHUNK_BYTES)]
            values = np.concatenate([np.zeros(0), *scores]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], names=[*batch.schema.names, column])

    return kept.mapInArrow(add, schema)


def train_on(documents: DataFrame, labels: DataFrame) -> Model:
    """A model fitted to the labelled documents that are not held out."""
    return train(*training_sample(documents, labels))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_on(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
