"""Words of Arrow text batches as numpy arrays.

Works on the UTF-8 bytes of many texts at once, so the cost of a word is a few
array operations. The word classes here are ASCII separators, which never occur
inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

#: Everything but space and the control characters tab to carriage return.
NON_BLANK = np.ones(256, bool)
NON_BLANK[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII digits, letters and every byte of other scripts' characters.
PLAIN = np.zeros(256, bool)
PLAIN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_RANDOM = np.random.default_rng(20_240_607)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # capital letters A-Z count as small ones
_BASE = 0x9E3779B97F4A7C15 | 1


@dataclass
class Texts:
    """Texts as one run of bytes; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Splits a string column into runs of whole texts of about ``chunk_bytes``. Null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, "right")) - 1)
        yield Texts(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def word_bounds(texts: Texts, word_bytes: np.ndarray = NON_BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word, and the index of each text's first word."""
    inside = word_bytes[texts.data]
    size = len(inside)
    before, after = np.zeros(size, bool), np.zeros(size, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = texts.offsets
    before[edges[edges < size]] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, edges)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    powers = [np.cumprod(np.full(size, base, np.uint64)) for base in (_BASE, inverse)]
    return powers[0], powers[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits; one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z taken as a-z."""
    size = 1 << max(20, int(len(texts.data)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[texts.data] * powers[: len(texts.data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` words; one of all words if there are fewer."""
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mixed(total)
