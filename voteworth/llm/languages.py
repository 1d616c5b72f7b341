"""Hierarchical language identification.

A text's language family is decided first; one-versus-one linear support vector
machines then separate the languages within it. All machines read the same
features, the shares of hashed byte n-grams in the whole text. They are linear,
so a text's margins are the mean weights of its n-grams, found by table lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voteworth.llm.native import held_out
from voteworth.llm.words import Texts, text_chunks

#: ISO 639-1 codes of closely related languages. A language in no list is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
UNDETERMINED = "und"
#: Training documents of each language.
TRAINING_ROWS = 600
BUCKET_BITS = 13
GRAM = 3
#: Text with fewer n-grams than this gives weaker margins.
FULL_GRAMS = 20
EPOCHS = 40
PENALTY = 1e-4
SCALE = 100.0

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[*range(0x21), *range(0x21, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 32


def grams(texts: Texts) -> np.ndarray:
    """The bucket of the n-gram that ends at each byte; -1 where it spans two words or texts or has no letter.

    Digits and punctuation count as blanks.
    """
    size = len(texts.data)
    padded = np.concatenate([np.full(GRAM - 1, 32, np.uint32), _LOWER[texts.data]])
    codes = np.zeros(size, np.uint32)
    for k in range(GRAM):
        codes = codes * np.uint32(256) + padded[k : k + size]
    buckets = ((codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)
    useless = (padded[1 : size + 1] == 32) & ((padded[:size] != 32) | (padded[2:] == 32))
    for k in range(GRAM - 1):
        first = texts.offsets[:-1] + k
        useless[first[first < size]] = True
    buckets[useless] = -1
    return buckets


def features(texts: Texts) -> np.ndarray:
    """Shares of the n-gram buckets, one row per text."""
    found, out = grams(texts), np.zeros((len(texts), 1 << BUCKET_BITS), np.float32)
    for i, (lo, hi) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
        own = found[lo:hi][found[lo:hi] >= 0]
        out[i] = np.bincount(own, minlength=1 << BUCKET_BITS) * (SCALE / max(FULL_GRAMS, len(own)))
    return out


def fit_machine(x: np.ndarray, sign: np.ndarray, seed: int = 1) -> np.ndarray:
    """Weights of a linear support vector machine: averaged subgradient steps on the hinge loss."""
    draw, w, total, step = np.random.default_rng(seed), np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1]), 0
    for epoch in range(EPOCHS):
        order = draw.permutation(len(x))
        for at in range(0, len(x), 32):
            rows = order[at : at + 32]
            step += 1
            wrong = rows[sign[rows] * (x[rows] @ w) < 1]
            w *= 1 - PENALTY
            w += (sign[wrong] @ x[wrong]) * np.float32(0.5 / (len(rows) * np.sqrt(step)))
            if epoch >= EPOCHS // 2:
                total += w
    return (total / max(1, step - step // 2)).astype(np.float32)


@dataclass
class Model:
    """``weights`` has a column per machine; ``machines`` names what each one separates."""

    families: dict[str, list[str]]
    machines: list[tuple[str, str]]
    weights: np.ndarray

    def margins(self, texts: Texts) -> np.ndarray:
        """One row per text, one column per machine."""
        found = grams(texts)
        used = np.cumsum(np.append(0, found >= 0))
        counts = np.diff(used[texts.offsets])
        out = np.zeros((len(texts), len(self.machines)), np.float32)
        for k in range(len(self.machines)):
            values = np.append(self.weights[:, k], np.float32(0))[found]
            sums = np.add.reduceat(np.append(values, np.float32(0)), texts.offsets[:-1])
            out[:, k] = np.where(counts > 0, sums, 0) * (SCALE / np.maximum(FULL_GRAMS, counts))
        return out

    def _winner(self, names: list[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the name that wins most duels, and how surely it does: 0.5 to 1."""
        wins, least = np.zeros((len(margins), len(names))), np.full((len(margins), len(names)), np.inf)
        for a, b in combinations(range(len(names)), 2):
            margin = margins[:, self.machines.index((names[a], names[b]))]
            for own, value in ((a, margin), (b, -margin)):
                wins[:, own] += (value > 0) + np.tanh(value) * 1e-3
                least[:, own] = np.minimum(least[:, own], value)
        best = wins.argmax(1)
        sure = np.clip(least[np.arange(len(best)), best], -30, 30)
        return best, 1 / (1 + np.exp(-2 * sure))

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence of each text."""
        names = sorted(self.families)
        if not names:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        margins = self.margins(texts)
        family, sure = self._winner(names, margins)
        language = np.full(len(texts), UNDETERMINED, object)
        for k, name in enumerate(names):
            rows, members = np.flatnonzero(family == k), self.families[name]
            best, surer = self._winner(members, margins[rows])
            language[rows] = np.array(members, object)[best]
            sure[rows] *= surer
        return language, sure


def train(texts: list[str], languages: list[str], families: dict[str, list[str]] = FAMILIES) -> Model:
    """Machines between every two families, and between every two languages of one family."""
    family_of = {language: family for family, members in families.items() for language in members}
    known = np.array(languages, object)
    grouped: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        grouped.setdefault(family_of.get(language, f"only {language}"), []).append(language)
    own_family = np.array([family_of.get(x, f"only {x}") for x in languages], object)
    chunks = list(text_chunks(pa.array(texts, pa.large_string())))
    x = np.concatenate([features(c) for c in chunks]) if chunks else np.zeros((0, 1 << BUCKET_BITS), np.float32)
    duels = [(own_family, pair) for pair in combinations(sorted(grouped), 2)]
    duels += [(known, pair) for members in grouped.values() for pair in combinations(members, 2)]
    weights = np.zeros((1 << BUCKET_BITS, len(duels)), np.float32)
    for k, (group, (a, b)) in enumerate(duels):
        rows = np.flatnonzero((group == a) | (group == b))
        weights[:, k] = fit_machine(x[rows], np.where(group[rows] == a, 1, -1).astype(np.float32))
    return Model(grouped, [pair for _, pair in duels], weights)


def training_sample(documents: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], list[str]]:
    """About ``rows`` texts of each language from the documents that are not held out, chosen by a hash of the id."""
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("doc_id"))
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    wanted = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(1.1 * rows / n)) for lang, n in counts.items()])
    texts = known.where((part < wanted) & (F.length("text") <= 50_000)).select("doc_id", "text", "lang")
    found = sorted(texts.limit(2 * rows * len(counts)).collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0, row.text))
    return [row.text for row in found], [row.lang for row in found]


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """Adds ``lang_pred`` and ``lang_score`` to every row.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("lang_pred", "lang_score", "has_letter")
    flagged = kept.withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    schema = kept.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(texts) for texts in text_chunks(batch.column("text"))]
            letters = batch.column("has_letter").to_numpy(zero_copy_only=False)
            language, sure = (np.concatenate([[], *part]) for part in zip(*found)) if found else ([], [])
            language, sure = np.where(letters, language, UNDETERMINED), np.where(letters, sure, 0.0)
            columns = [*batch.columns[:-1], pa.array(language, pa.string()), pa.array(sure, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "lang_pred", "lang_score"])

    return flagged.mapInArrow(add, schema)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(*training_sample(documents))
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
