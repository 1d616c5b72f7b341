"""Column and join helpers for operators that stay inside Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of anything but space and the control characters tab to carriage return.
NON_BLANK_WORD = r"[^\x20\x09-\x0D]+"
#: Runs of ASCII digits, lower-case ASCII letters and all other scripts' characters.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Narrow rows that may be sent to every task at once, a few megabytes.
BROADCAST_ROWS = 100_000


def held_out(doc_id: Column | str, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training; decided by its id alone, and false without one."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column, pattern: str = NON_BLANK_WORD) -> Column:
    """The words of a text, in order; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def window_hashes(items: Column, width: int) -> Column:
    """Hashes of every run of ``width`` words; an empty array if there are fewer words."""

    def hashed(kept: Column) -> Column:
        starts = F.when(F.size(kept) >= width, F.sequence(F.lit(0), F.size(kept) - width)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(kept, i + k) for k in range(width)]))

    return let(items, hashed)


def sent_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a materialised table for broadcast if it has at most ``rows`` rows.

    A larger one is left to an ordinary shuffle join.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
