"""Scalar column builders: cleaning, dates, lengths, bins, prices, photos."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from voteworth.functions import columns as C
from voteworth.operators.cleaning import clean_reviews, enrich_reviews


def test_clean_drops_null_text_and_rating_keeps_empty_text(spark):
    df = spark.createDataFrame(
        [(1, "good", 5.0, 3), (2, None, 4.0, 0), (3, "", 3.0, None), (4, "x", None, 1), (1, "good", 5.0, 3)],
        "review_id long, text string, rating double, helpful_vote long",
    )
    rows = {r.review_id: r for r in clean_reviews(df).collect()}
    assert sorted(rows) == [1, 3]
    assert rows[1].is_helpful == 1 and rows[1].helpful_vote == 3
    assert rows[3].is_helpful == 0 and rows[3].helpful_vote == 0


def test_dates_are_utc_and_floor_negative_instants(spark):
    df = spark.createDataFrame([(1686787200000,), (1672531200000,), (-1,), (None,)], "timestamp long")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r[0] for r in df.select(C.utc_date_from_millis("timestamp")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2023, 6, 15), dt.date(2023, 1, 1), dt.date(1969, 12, 31), None]


def test_length_bins_edges_and_null(spark):
    df = spark.createDataFrame([(0,), (49,), (50,), (149,), (150,), (300,), (999,), (1000,), (None,), (-1,)], "n int")
    got = [r[0] for r in df.select(C.length_bin("n")).collect()]
    assert got == [
        "very_short", "very_short", "short", "short", "medium", "long", "very_long", "extremely_long", None, None,
    ]


def test_word_count_counts_empty_end_pieces(spark):
    texts = ["", " ", " a b ", "a\u00a0b", "three word text", "one", "a\tb\nc"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(C.word_count("text")).collect()]
    assert got == [1, 2, 4, 1, 3, 1, 3]


def test_text_length_counts_code_points(spark):
    df = spark.createDataFrame([("hello",), ("hi",), ("\U0001F600a",), ("",)], "text string")
    assert [r[0] for r in df.select(C.text_length("text")).collect()] == [5, 2, 2, 0]


def test_parse_price_free_forms(spark):
    prices = ["$29.99", "15.00", None, "$1,299.00", "None", "", ".", "12.99 - 15.99", "$10 - $20", "-5",
              " $16.99 ", "US$ 24.50"]
    df = spark.createDataFrame([(p,) for p in prices], "price string")
    got = [r[0] for r in df.select(C.parse_price("price")).collect()]
    assert got == [29.99, 15.0, None, 1299.0, None, None, None, None, 1020.0, 5.0, 16.99, 24.5]


def test_photo_flag_and_purchase_type(spark):
    df = spark.createDataFrame(
        [(None, None), ([], False), (["u"], True)], "images array<string>, verified_purchase boolean"
    )
    got = [tuple(r) for r in df.select(C.has_images("images"), C.purchase_type()).collect()]
    assert got == [("Text Only", "Unverified"), ("Text Only", "Unverified"), ("With Photos", "Verified")]


def test_enrich_adds_all_derived_columns(spark):
    df = spark.createDataFrame(
        [(1, "a b", 5.0, 2, 1686787200000, ["x"], True, "P1")],
        "review_id long, text string, rating double, helpful_vote long, timestamp long, images array<string>, "
        "verified_purchase boolean, parent_asin string",
    )
    r = enrich_reviews(clean_reviews(df)).first()
    assert (r.review_year, r.review_month, r.text_length, r.text_length_bin, r.word_count, r.has_images) == (
        2023, 6, 3, "very_short", 2, "With Photos",
    )


def test_unit_hash_is_stable_and_uniform(spark):
    df = spark.range(0, 20000).select(C.unit_hash("id", 42, "split").alias("u"))
    stats = df.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0.0 <= stats[0] and stats[1] < 1.0 and abs(stats[2] - 0.5) < 0.02
    again = spark.range(0, 20000).repartition(7).select("id", C.unit_hash("id", 42, "split").alias("u"))
    first = dict(spark.range(0, 20000).select("id", C.unit_hash("id", 42, "split").alias("u")).collect())
    assert all(first[r.id] == r.u for r in again.collect())


def test_no_break_space_is_not_whitespace(spark):
    nbsp = "two\u00a0words"
    df = spark.createDataFrame([(nbsp,), ("two words",)], "text string")
    rows = df.select(C.word_count("text").alias("n"), C.tokens("text").alias("t")).collect()
    assert [(r.n, r.t) for r in rows] == [(1, [nbsp]), (2, ["two", "words"])]


def test_blanks_before_a_final_line_separator_still_split(spark):
    """U+2028 ends a line for a pattern's $, but is no white space to split at."""
    row = spark.createDataFrame([("abc \u2028",), ("abc \t",)], "text string").select(C.tokens("text").alias("t")).collect()
    assert [r.t for r in row] == [["abc", "\u2028"], ["abc"]]
