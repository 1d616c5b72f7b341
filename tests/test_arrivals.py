"""Merging arrival batches into a table split by review month. The reviews are made up."""

from __future__ import annotations

import os
import tempfile

import pytest

from voteworth.plans.arrivals import merge_arrivals
from voteworth.sources import outputs

REVIEWS = "review_id long, text string, rating double, helpful_vote long, timestamp long, batch string"
NOVEMBER, DECEMBER = 1_669_852_799_999, 1_669_852_800_000  # the last and the first millisecond of a UTC month

START = [(1, "a", 5.0, 2, NOVEMBER, None), (2, "b", 4.0, None, DECEMBER, None), (3, None, 4.0, 1, DECEMBER, None)]
JANUARY = [(4, "", 1.0, 1, DECEMBER, "2023-01"), (4, "", 1.0, 1, DECEMBER, "2023-01"), (5, "c", 3.0, 0, None, "2023-01")]
FEBRUARY = [(6, "d", 2.0, 0, DECEMBER, "2023-02"), (4, "", 1.0, 1, DECEMBER, "2023-02"), (7, "e", None, 0, NOVEMBER, "2023-02")]
CHANGES = {
    ("2023-01", "2022-12", 1, 2, 0.5), ("2023-01", None, 1, 1, 0.0), ("2023-02", "2022-12", 1, 3, 1 / 3),
}


def _merge(spark, rows, folder):
    return {tuple(r) for r in merge_arrivals(spark.createDataFrame(rows, REVIEWS), folder).collect()}


def _files(folder):
    found = (os.path.join(path, name) for path, _, names in os.walk(folder) for name in names if name.startswith("part-"))
    return {path: os.stat(path).st_mtime_ns for path in found if "/_" not in path[len(folder):]}


def _ids(spark, folder):
    return sorted(r.review_id for r in spark.read.parquet(f"{folder}/reviews").collect())


def test_batches_one_by_one_or_all_at_once_give_the_same(spark):
    one_by_one, at_once = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="arrivals-")
    assert _merge(spark, START, one_by_one) == set()
    assert _merge(spark, JANUARY, one_by_one) == {c for c in CHANGES if c[0] == "2023-01"}
    assert _merge(spark, FEBRUARY, one_by_one) == CHANGES
    assert _merge(spark, START + JANUARY + FEBRUARY, at_once) == CHANGES
    assert _ids(spark, one_by_one) == _ids(spark, at_once) == [1, 2, 4, 5, 6]


def test_months_are_folders_and_old_files_stay(spark):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    _merge(spark, START + JANUARY, folder)
    before = _files(folder)
    assert _merge(spark, START + JANUARY + FEBRUARY, folder) == CHANGES
    after = _files(folder)
    assert before.items() <= after.items()
    added = [path for path in after.keys() - before.keys() if "/reviews/" in path]
    assert added and all("/year_month=2022-12/" in path for path in added)
    assert _merge(spark, START + JANUARY + FEBRUARY, folder) == CHANGES
    assert _files(folder) == after


@pytest.mark.parametrize("stop_at", range(1, 12))
def test_a_stopped_merge_is_made_good(spark, monkeypatch, stop_at):
    folder, moves, rename = tempfile.mkdtemp(prefix="arrivals-"), [], outputs.rename

    def stopping(*args):
        moves.append(args)
        if len(moves) == stop_at:
            raise OSError("stopped")
        rename(*args)

    monkeypatch.setattr(outputs, "rename", stopping)
    try:
        _merge(spark, START + JANUARY + FEBRUARY, folder)
    except OSError:
        pass
    monkeypatch.setattr(outputs, "rename", rename)
    assert _merge(spark, START + JANUARY + FEBRUARY, folder) == CHANGES
    assert _ids(spark, folder) == [1, 2, 4, 5, 6]


def test_no_reviews_at_all(spark):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    assert _merge(spark, [], folder) == set()
    assert _merge(spark, START + JANUARY, folder) == {c for c in CHANGES if c[0] == "2023-01"}
