"""Validation, duplicates and late arrivals."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from voteworth.operators.quality import late_reviews, with_validation
from voteworth.plans.jobs import validate_reviews

SCHEMA = "review_id long, text string, rating double, timestamp long, ingested_at timestamp"
T0 = 1_600_000_000_000


def _at(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)


def test_first_failed_check_is_the_reason(spark):
    rows = [
        (1, None, None, None, _at(T0)), (2, "x", None, T0, _at(T0)), (3, "x", 0.0, T0, _at(T0)),
        (4, "x", 6.0, None, _at(T0)), (5, "x", 3.0, None, _at(T0)), (6, " ", 5.0, T0, _at(T0)),
        (6, " ", 5.0, T0, _at(T0)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.review_id: r.reason for r in with_validation(df).collect()}
    assert got == {1: "missing_text", 2: "missing_rating", 3: "rating_out_of_range", 4: "rating_out_of_range",
                   5: "missing_timestamp", 6: None}


def test_validation_job_puts_each_review_in_one_table(spark):
    rows = [(1, "x", 5.0, T0, _at(T0)), (2, None, 5.0, T0, _at(T0)), (1, "x", 5.0, T0, _at(T0))]
    df = spark.createDataFrame(rows, SCHEMA)
    folder = tempfile.mkdtemp(prefix="validate-")
    for _ in range(2):
        quarantine = validate_reviews(df, folder)
    clean = spark.read.parquet(os.path.join(folder, "clean"))
    assert [r.review_id for r in clean.collect()] == [1]
    assert [(r.review_id, r.reason) for r in quarantine.collect()] == [(2, "missing_text")]


def test_late_means_more_than_thirty_days(spark):
    day = 86_400_000
    rows = [(1, "x", 5.0, T0, _at(T0 + 30 * day)), (2, "x", 5.0, T0, _at(T0 + 30 * day + 1)),
            (3, "x", 5.0, None, _at(T0 + 90 * day)), (4, "x", 5.0, T0, _at(T0 + 400 * day))]
    got = {r.review_id: r.lag_days for r in late_reviews(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {2: 30, 4: 400}
