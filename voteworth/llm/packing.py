"""Harmonic packing: tokenized documents cut and packed into fixed-length sequences.

Piece lengths fall into reciprocal-capacity classes: a piece of class j is at
most ``capacity / j`` tokens long, so j of them always fit one sequence. A
document's tail is cut at class boundaries, which makes nearly every piece as
long as its class allows, and each class fills its sequences with exactly j
pieces. Workers need no knowledge of each other: every partition fills its own
sequences in one streaming pass and holds only the ones still open.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the byte-level BPE vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CAPACITY = 1024
END_ID = 0
ID_BYTES = 4
#: Padding that a full sequence may carry before its pieces are cut once more.
SLACK_TOKENS = 8
LEAST_TAIL = 16
CACHED_WORDS = 200_000
#: Characters of text that are split into words at a time.
CHUNK_CHARS = 1 << 20

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


class Vocabulary(NamedTuple):
    """Ranks of the merged tokens, and ids of the added ones, which are never split."""

    ranks: dict[bytes, int]
    added: dict[str, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Reads a rank file, one base64 token and its id per line, and the added tokens of the JSON file beside it."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
        return Vocabulary(ranks, {token["content"]: token["id"] for token in json.load(file)["added_tokens"]})


class WordIds(dict):
    """Ids of space-led words as little-endian bytes, remembered between documents.

    The split pattern never joins text across a single space that stands
    between two non-blank characters, so such words can be encoded alone. Words
    not met before are encoded together, because one long call costs far less
    than many short ones.
    """

    def __init__(self, vocabulary: Vocabulary):
        ranks, added = vocabulary
        self.encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.space_led = np.zeros(max(*ranks.values(), *added.values()) + 1, bool)
        self.space_led[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True

    def whole(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def learn(self, words: list[str]) -> None:
        ids = self.whole(" " + " ".join(words))
        firsts = np.flatnonzero(self.space_led[ids]) * ID_BYTES
        ends = [*firsts[1:].tolist(), len(ids) * ID_BYTES]
        data = ids.tobytes()
        self.update((word, data[lo:hi]) for word, lo, hi in zip(words, firsts.tolist(), ends))

    def documents(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of whole texts, in order."""
        split = [text.split(" ") for text in texts]
        met = set().union(*(words[1:] for words in split))
        new = [word for word in met if word not in self]
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
            new = list(met)
        self.learn([word for word in new if word and not word[0].isspace() and not word[-1].isspace()])
        for text, words in zip(texts, split):
            try:
                if words[0][-1:].isspace():
                    raise KeyError(words[0])
                yield self.whole(words[0]).tobytes() + b"".join(map(self.__getitem__, words[1:]))
            except KeyError:  # a run of blanks, which the pattern splits in its own way
                yield self.whole(text).tobytes()


def cut(length: int, capacity: int = CAPACITY) -> Iterator[tuple[int, int]]:
    """Piece lengths of a document and their classes, in document order.

    A tail that nearly fills its class stays whole. Otherwise the longest class
    length is cut off that leaves no sliver.
    """
    while length > capacity:
        yield capacity, 1
        length -= capacity
    while length:
        j = capacity // length
        if j * (capacity // j - length) > SLACK_TOKENS:
            j += 1
            while length - capacity // j < LEAST_TAIL:
                j += 1
        yield min(length, capacity // j), j
        length -= min(length, capacity // j)


class OpenSequences:
    """The sequences that one worker is filling, one for each class."""

    def __init__(self, first_id: int, capacity: int):
        self.next_id, self.capacity = first_id, capacity
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece[:5], self.next_id, offset)
            offset += piece[2]
        self.next_id += 1

    def add(self, j: int, piece: tuple) -> Iterator[tuple]:
        pieces = self.open.setdefault(j, [])
        pieces.append(piece)
        if len(pieces) == j:
            yield from self._close(self.open.pop(j))

    def finish(self) -> Iterator[tuple]:
        """Packs what the unfilled classes hold end to end; only the last sequence is short."""
        room, pieces = self.capacity, []
        for doc, start, length, _, tokens, ids in (p for j in sorted(self.open) for p in self.open[j]):
            while length:
                take = min(room, length)
                head, ids = ids[: take * ID_BYTES], ids[take * ID_BYTES :]
                pieces.append((doc, start, take, zlib.crc32(head), tokens))
                start, length, room = start + take, length - take, room - take
                if not room:
                    yield from self._close(pieces)
                    room, pieces = self.capacity, []
        if pieces:
            yield from self._close(pieces)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts, about CHUNK_CHARS characters at a time."""
    docs, texts, chars = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            docs.append(doc)
            texts.append(text.as_py())
            chars += len(texts[-1])
            if chars >= CHUNK_CHARS:
                yield docs, texts
                docs, texts, chars = [], [], 0
    yield docs, texts


def pack(documents: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of every document, with its place in a packed sequence.

    Each document is its token ids followed by the end id. A null or empty
    text is the end id alone; a null ``doc_id`` is carried as it is, repeated
    rows are packed as often as they occur, and an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([(name, pa.int64()) for name in [c.split()[0] for c in PIECES.split(", ")]])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(shared.value)
        sequences = OpenSequences(TaskContext.get().partitionId() << 33, capacity)
        end = END_ID.to_bytes(ID_BYTES, "little")

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

        for docs, texts in chunks(batches):
            rows: list[tuple] = []
            for doc, ids in zip(docs, words.documents(texts)):
                ids += end
                tokens, start = len(ids) // ID_BYTES, 0
                for length, j in cut(tokens, capacity):
                    part = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    rows.extend(sequences.add(j, (doc, start, length, zlib.crc32(part), tokens, part)))
                    start += length
            if rows:
                yield batch(rows)
        if rows := list(sequences.finish()):
            yield batch(rows)

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(place, PIECES)


def default_vocabulary() -> Vocabulary:
    """The 50k byte-level vocabulary of the folder that TOKENIZER_DIR names."""
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs every document for training."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), default_vocabulary())
