"""Scalar column expressions used throughout the library.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins,
so the expressions stay inside whole-stage code generation. Column names are
parameters with the usual review-table names as defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voteworth.functions.stopwords import ENGLISH_STOP_WORDS

MILLIS_PER_DAY = 86_400_000

# Java's ``\s`` class, spelled out: space, tab, line feed, vertical tab,
# form feed and carriage return. A no-break space is not in it.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Text length bins: half-open [lower, upper) edges in characters and labels.
LENGTH_BIN_EDGES = (0, 50, 150, 300, 500, 1000)
LENGTH_BIN_LABELS = ("very_short", "short", "medium", "long", "very_long", "extremely_long")

HELPFUL_MIN_VOTES = 1

WITH_PHOTOS = "With Photos"
TEXT_ONLY = "Text Only"
VERIFIED = "Verified"
UNVERIFIED = "Unverified"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def votes_or_zero(votes: str | Column = "helpful_vote") -> Column:
    """Helpful votes with NULL read as zero."""
    return F.coalesce(_col(votes), F.lit(0).cast("bigint"))


def is_helpful(votes: str | Column = "helpful_vote", threshold: int = HELPFUL_MIN_VOTES) -> Column:
    """1 when a review has at least ``threshold`` helpful votes, else 0."""
    return (votes_or_zero(votes) >= threshold).cast("int")


def utc_date_from_millis(millis: str | Column = "timestamp") -> Column:
    """Calendar date (UTC) of an epoch-milliseconds value, floored to the day.

    Integer day arithmetic keeps the result independent of the session time
    zone and floors negative instants instead of truncating them.
    """
    m = _col(millis)
    days = ((m - F.pmod(m, F.lit(MILLIS_PER_DAY))) / F.lit(MILLIS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def millis_to_timestamp(millis: str | Column = "timestamp") -> Column:
    """Epoch milliseconds as a timestamp with millisecond precision."""
    return F.timestamp_millis(_col(millis))


def year_month(date: str | Column = "review_date") -> Column:
    """'YYYY-MM' label of a date; NULL stays NULL."""
    return F.date_format(_col(date), "yyyy-MM")


def text_length(text: str | Column = "text") -> Column:
    """Length in Unicode code points, whitespace included."""
    return F.length(_col(text))


def length_bin(length: str | Column = "text_length") -> Column:
    """Label a length with its half-open bin; NULL or negative gives NULL."""
    n = _col(length)
    expr = None
    uppers = LENGTH_BIN_EDGES[1:] + (None,)
    for lower, upper, label in zip(LENGTH_BIN_EDGES, uppers, LENGTH_BIN_LABELS):
        cond = n >= lower if upper is None else (n >= lower) & (n < upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def length_bin_order(label: str | Column = "text_length_bin") -> Column:
    """Position of a length-bin label in bin order, for sorting."""
    lab = _col(label)
    expr = None
    for i, name in enumerate(LENGTH_BIN_LABELS):
        expr = F.when(lab == name, i) if expr is None else expr.when(lab == name, i)
    return expr


def word_count(text: str | Column = "text") -> Column:
    """Pieces left by splitting at whitespace runs, empty end pieces counted.

    '' gives 1, ' ' gives 2 and ' a b ' gives 4.
    """
    return F.size(F.split(_col(text), WHITESPACE_CLASS + "+", -1))


def has_images(images: str | Column = "images") -> Column:
    """'With Photos' when the image list has an element, else 'Text Only'."""
    return F.when(F.size(_col(images)) > 0, F.lit(WITH_PHOTOS)).otherwise(F.lit(TEXT_ONLY))


def purchase_type(verified: str | Column = "verified_purchase") -> Column:
    """'Verified' when the flag is true; false and NULL are 'Unverified'."""
    return F.when(_col(verified), F.lit(VERIFIED)).otherwise(F.lit(UNVERIFIED))


def parse_price(price: str | Column = "price") -> Column:
    """Free-form price text to a double.

    Every character except ASCII digits and '.' is removed and the rest is
    read as a number; anything unreadable ('None', '', '.', a range with two
    dots) is NULL rather than an error. '$1,299.00' gives 1299.0 and
    '$10 - $16' gives 1016.0.
    """
    return F.regexp_replace(_col(price), "[^0-9.]", "").try_cast("double")


def tokens(text: str | Column = "text") -> Column:
    """Lower-case the text and split it at each single whitespace character.

    Matches MLlib's ``Tokenizer``: leading and inner empty pieces stay,
    trailing ones are dropped, '' gives [''] and whitespace-only text gives
    []. Punctuation stays attached to words. NULL text gives NULL.
    """
    t = _col(text)
    trimmed = F.regexp_replace(F.lower(t), WHITESPACE_CLASS + r"+\z", "")
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when(t == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE_CLASS, -1))
    )


def remove_stop_words(words: str | Column, stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words from a token array, keeping order and repeats.

    The membership test is an ``IN`` list, which Catalyst turns into a hash
    set lookup per token.
    """
    return F.filter(_col(words), lambda w: ~w.isin(*stop_words))


def keyword_tokens(text: str | Column = "text") -> Column:
    """Tokens of a text with English stop words removed."""
    return remove_stop_words(tokens(text))


def unit_hash(key: str | Column, seed: int, salt: str) -> Column:
    """Deterministic pseudo-random number in [0, 1) from (salt, seed, key).

    The first 32 bits of ``md5('<salt>:<seed>:<key>')`` divided by 2^32. It
    depends on nothing but its inputs, so a row keeps its value on any
    partitioning or row order, and other engines can reproduce it.
    """
    digest = F.md5(F.concat_ws(":", F.lit(salt), F.lit(str(seed)), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
