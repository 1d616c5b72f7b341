"""Groups spelling variants: words one edit apart, of which one is far more frequent.

Two words one edit apart agree before the edit and after it. Each word is therefore
filed under its letters outside a region that may hold the edit, once for either half
of the word, and regions are halved again where too many words meet.

Words that meet are searched in sorted order. Neighbours in that order share a prefix,
and with it the rows of the edit matrix, so each prefix is compared once with every
word, in a band one letter wide on either side of the diagonal. A range of words is
skipped as soon as its prefix is more than one edit away. All words are followed
through the matrix at once, one letter at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voteworth.llm.native import sent_if_small
from voteworth.workspace import freeze

#: Runs of Latin letters, with those of Western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: How many times as frequent as a variant its form must be.
FORM_RATIO = 5
#: Words that meet in one place before regions are halved; tasks search about as many at once.
GROUP_WORDS = 20_000

_FAR = 2
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def vocabulary(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all whole texts, A-Z taken as a-z.

    Null and empty texts hold no word; repeated rows count each time.
    """
    runs = documents.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    small = F.translate("word", _CAPITALS, _CAPITALS.lower()).alias("word")
    words = runs.where(F.length("word") >= least_letters).select(small).groupBy("word").agg(F.count("*").alias("n"))
    return words.where(F.col("n") >= least_count)


def _filed(rows: DataFrame, regions: Column) -> DataFrame:
    """A row for each region, with the hash of the letters outside it as ``part``.

    A region runs from letter ``lo`` up to ``hi`` of the shorter word of a pair, which
    has ``band`` letters; the longer one may have one more.
    """
    rows = rows.select("word", "n", F.explode(regions).alias("region")).select("word", "n", "region.*")
    head, tail = F.expr("left(word, lo)"), F.expr("right(word, band - hi)")
    return rows.withColumn("part", F.xxhash64("band", "lo", "hi", head, tail))


def _region(band: Column, lo: Column, hi: Column) -> Column:
    return F.struct(band.cast("int").alias("band"), lo.cast("int").alias("lo"), hi.cast("int").alias("hi"))


def _halves(band: Column, lo: Column, hi: Column) -> list[Column]:
    middle = F.floor((lo + hi) / 2)
    return [_region(band, lo, middle), _region(band, middle, hi)]


def _meeting(words: DataFrame, group_words: int) -> DataFrame:
    """Words filed so that at most ``group_words`` meet, or only those that differ in a single place."""
    size, zero = F.length("word"), F.lit(0)
    rows = _filed(words, F.array(*_halves(size, zero, size), *_halves(size - 1, zero, size - 1)))
    while True:
        crowded = freeze(rows.where("hi - lo > 1").groupBy("part").count().where(F.col("count") > group_words).select("part"))
        if crowded.isEmpty():
            return rows
        crowded = sent_if_small(crowded)
        halved = _filed(rows.join(crowded, "part", "left_semi"), F.array(*_halves(F.col("band"), F.col("lo"), F.col("hi"))))
        rows = rows.join(crowded, "part", "left_anti").unionByName(halved)


class SortedWords:
    """Words in sorted order within groups, as one run of code points."""

    def __init__(self, words: pa.Array, group: np.ndarray):
        self.length = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.first = np.cumsum(self.length) - self.length
        text = "".join(words.to_pylist())
        self.letters = np.append(np.frombuffer(text.encode("utf-32-le"), np.uint32), np.uint32(0))
        new = np.append(True, group[1:] != group[:-1])
        starts = np.flatnonzero(new)
        self.group_start = starts[np.cumsum(new) - 1]
        self.group_end = np.append(starts[1:], len(group))[np.cumsum(new) - 1]

    def letter(self, word: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """0 before and after the word."""
        inside = (0 <= place) & (place < self.length[word])
        return self.letters[np.where(inside, self.first[word] + place, len(self.letters) - 1)]

    def near(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ordered pairs of a group one edit apart: word, near word, and how many first letters they share."""
        word = np.arange(len(self.length))
        start, end, shared = self.group_start, self.group_end, np.zeros_like(word)
        # Edits between the prefix and the word's first depth - 1, depth and depth + 1 letters.
        before, here, after = np.full(len(word), _FAR), np.zeros_like(word), np.ones_like(word)
        longer, split = word, self.group_start == word
        found, depth = [], 0
        while len(word):
            ends = self.length[start] == depth
            edits = np.select([self.length[word] == depth + k for k in (-1, 0, 1)], [before, here, after], _FAR)
            hit = ends & (edits == 1)
            found.append((word[hit], start[hit], shared[hit]))
            # Ranges of words that share one letter more.
            longer = longer[self.length[longer] > depth]
            split[longer] |= self.letter(longer, depth) != self.letter(np.maximum(longer - 1, 0), depth)
            ranges = longer[split[longer]]
            low, high = np.searchsorted(ranges, start), np.searchsorted(ranges, end)
            count = high - low
            came = np.repeat(np.arange(len(word)), count)
            at = np.arange(len(came)) - np.repeat(np.cumsum(count) - count, count) + low[came]
            start, end = ranges[at], np.minimum(np.append(ranges[1:], len(self.length))[at], end[came])
            word, shared, before, here, after = word[came], shared[came], before[came], here[came], after[came]
            letter = self.letter(start, depth)
            differs = [(self.letter(word, depth + k) != letter).astype(np.int64) for k in (-1, 0, 1)]
            before = np.minimum(here + 1, before + differs[0])
            here, after = np.minimum(np.minimum(here + differs[1], after + 1), before + 1), after + differs[2]
            after = np.minimum(after, here + 1)
            depth += 1
            shared = np.where(here == 0, depth, shared)
            alone = (start == word) & (end == word + 1)
            kept = (np.minimum(np.minimum(before, here), after) <= 1) & ~alone
            word, start, end, shared, before, here, after = (x[kept] for x in (word, start, end, shared, before, here, after))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (word, word, word)


def _search(batch: pa.RecordBatch) -> pa.RecordBatch:
    """For each word with a near one in the batch: their number, and the most frequent."""
    part, n, band, lo, hi = (batch.column(c).to_numpy() for c in ("part", "n", "band", "lo", "hi"))
    words = SortedWords(batch.column("word"), part)
    word, near, shared = words.near()
    # Of all regions that a pair shares, only the one that holds the edit counts.
    own = np.minimum(words.length[word], words.length[near]) == band[word]
    own &= (lo[word] <= shared) & ((shared < hi[word]) | (hi[word] == band[word]))
    word, near = word[own], near[own]
    order = np.lexsort((near, -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else word
    counts = np.diff(np.append(first, len(word)))
    column = batch.column("word")
    return pa.RecordBatch.from_arrays(
        [column.take(pa.array(word[first])), pa.array(counts.astype(np.int64)), column.take(pa.array(near[first])), pa.array(n[near[first]])],
        names=["word", "n_near", "near", "near_n"],
    )


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word``, ``n_near``, ``near`` and ``near_n`` for distinct words with counts ``n``.

    A word has a row for each group in which it meets words one edit away: their number,
    and the most frequent of them, of equals the first in code-point order. Every pair
    counts in one group only.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < group_words:
                continue
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            part = rows.column("part").to_numpy()
            whole = int(np.searchsorted(part, part[-1]))
            if whole:
                yield _search(rows.slice(0, whole))
            held = [rows.slice(whole)]
        if held and sum(b.num_rows for b in held):
            yield _search(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    rows = _meeting(words, group_words).repartition("part").sortWithinPartitions("part", "word")
    return rows.mapInArrow(scan, "word string, n_near long, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that following ``form`` leads to.

    Every step doubles the distance followed. Counts grow along the way, so it is short
    and has no loops.
    """
    roots = freeze(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = freeze(roots.join(onward, "root", "left"))
        if moved.where("next IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def variants(words: DataFrame, ratio: int = FORM_RATIO, group_words: int = GROUP_WORDS) -> DataFrame:
    """Groups the words of a vocabulary: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``form`` is the most frequent word one inserted, deleted or replaced code point away
    (of equals the first in code-point order), if it occurs at least ``ratio`` times as
    often, else null. ``root`` follows forms to the last one, and is the word itself
    without any. An empty vocabulary has no rows.
    """
    words = freeze(words.select("word", F.col("n").cast("long").alias("n")))
    blank = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    met = blank.unionByName(near_words(words, group_words), allowMissingColumns=True)
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("order"), "near"))).alias("best")
    found = met.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best)
    enough = -F.col("best.order") >= ratio * F.col("n")
    found = freeze(found.select("word", F.when(enough, F.col("best.near")).alias("form"), "n", "n_near", F.when(enough, -F.col("best.order")).alias("form_n")))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
