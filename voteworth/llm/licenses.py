"""Short licence notices found in text, exactly or with a few wrong letters.

A notice that may hold k errors is cut into k + 1 pieces: whatever the errors
are, one piece is unharmed. The pieces are looked up as plain substrings, and
only around a hit does the regex library test the whole notice with its bounded
number of errors. Notices are compared as lower-case words, so punctuation and
line breaks do not matter.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licence label and the words that announce it.
NOTICES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
    ("gpl-3", "gnu general public license version 3"),
    ("gpl-2", "gnu general public license version 2"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("mpl-2", "mozilla public license version 2"),
]
#: One error is allowed for so many characters of a notice.
CHARS_PER_ERROR = 10

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_FOLD = bytes.maketrans(
    _SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz"
)

MATCHES = "array<struct<label: string, first_word: bigint, last_word: bigint, errors: int, found: string>>"
_MATCHES = pa.list_(
    pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32()), ("found", pa.string())])
)


@dataclass
class Notice:
    """A notice with its seeds. A version number at its end must be exact, as it tells licences apart."""

    label: str
    phrase: str
    errors: int = field(init=False)
    seeds: list[tuple[int, bytes]] = field(init=False)

    def __post_init__(self):
        letters = self.phrase.rstrip("0123456789")
        self.errors = len(self.phrase) // CHARS_PER_ERROR
        cuts = [len(letters) * k // (self.errors + 1) for k in range(self.errors + 2)]
        self.seeds = [(lo, letters[lo:hi].encode()) for lo, hi in zip(cuts, cuts[1:])]
        bound = f"{{e<={self.errors}:[a-z \x80-\xff]}}" if self.errors else ""
        self.pattern = regex.compile(f"(?b)(?<= )(?:{letters}){bound}{self.phrase[len(letters):]}(?= )")

    def places(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """First byte, past-the-end byte and errors of each match in space-separated words."""
        length, found = len(self.phrase), set()
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                lo = max(0, at - offset - self.errors - 1)
                window = text[lo : at - offset + length + self.errors + 1].decode("latin-1")
                match = self.pattern.search(window)
                if match and (place := (lo + match.start(), lo + match.end())) not in found:
                    found.add(place)
                    yield (*place, sum(match.fuzzy_counts))
                at = text.find(seed, at + 1)


def fold(text: str) -> tuple[bytes, int]:
    """A text as lower-case words with one blank around each, and their number."""
    words = text.encode("utf-8", "replace").translate(_FOLD).split()
    return b" " + b" ".join(words) + b" ", len(words)


def without_overlaps(places: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Of overlapping matches the one with the fewest errors stays, then the first."""
    kept: list[tuple[int, int, int]] = []
    for place in sorted(places, key=lambda m: (m[2], m[0])):
        at = bisect(kept, place)
        if not (at and kept[at - 1][1] > place[0]) and not (at < len(kept) and kept[at][0] < place[1]):
            kept.insert(at, place)
    return kept


def scan_text(text: str, notices: list[Notice]) -> tuple[int, list[tuple]]:
    """Number of words, and the matches in order of place."""
    folded, n_words = fold(text)
    matches = [(*place, notice.label) for notice in notices for place in without_overlaps([*notice.places(folded)])]
    rows, first, counted = [], -1, 0
    for lo, hi, errors, label in sorted(matches):
        first, counted = first + folded.count(b" ", counted, lo), lo
        found = folded[lo:hi]
        rows.append((label, first, first + found.count(b" "), errors, found.decode("utf-8", "replace")))
    return n_words, rows


def scan(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """The licence notices of each text, with their spans in words, in column ``notices``.

    Column ``n_words`` counts the text's words. Null and empty texts have no
    words and no notices. Repeated rows are scanned each. Other columns are
    kept, but for ``text``.
    """
    kept = documents.drop("n_words", "notices")
    others = [name for name in kept.columns if name != "text"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Notice(*notice) for notice in notices]
        names = ["label", "first_word", "last_word", "errors", "found"]
        for batch in batches:
            found = [scan_text(text or "", known) for text in batch.column("text").to_pylist()]
            rows = [[dict(zip(names, match)) for match in matches] for _, matches in found]
            columns = [*(batch.column(name) for name in others), pa.array([n for n, _ in found], pa.int64()), pa.array(rows, _MATCHES)]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, "n_words", "notices"])

    schema = kept.drop("text").withColumns({"n_words": F.lit(0).cast("bigint"), "notices": F.array().cast(MATCHES)}).schema
    return kept.mapInArrow(add, schema)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, and where it quotes the three most common notices exactly."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    quoted = [label for label, _ in NOTICES[:3]]
    exact = F.filter("notices", lambda m: m["label"].isin(quoted) & (m["errors"] == 0))
    first = F.transform("exact", lambda m: m["first_word"])

    def listed(column: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(column, lambda m: m["label"]))), ",")

    likeness = F.transform("notices", lambda m: 1 - m["errors"] / F.greatest(F.length(m["found"]), F.lit(1)))
    return scan(documents).withColumn("exact", exact).select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"),
        listed("exact").alias("base_labels"),
        listed("notices").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
    )
