"""Outputs at fixed paths: replaced as one, and finished after a stop."""

from __future__ import annotations

import os
import tempfile

import pytest

from voteworth.plans.jobs import refresh_output_folder
from voteworth.sources import outputs
from voteworth.sources.outputs import OutputFolder
from voteworth.sources.tables import read_products, read_reviews, table_path


def _write(spark, folder, ids: dict[str, int], publish=True) -> OutputFolder:
    out = OutputFolder(spark, folder)
    for name, n in ids.items():
        spark.range(n).write.parquet(out.staged(name))
    if publish:
        out.publish()
    return out


def _counts(spark, folder) -> dict[str, int]:
    return {n: spark.read.parquet(os.path.join(folder, n)).count() for n in os.listdir(folder) if n[0] != "_" and n != "notes.txt"}


def test_a_run_replaces_its_own_outputs_alone(spark):
    folder = tempfile.mkdtemp(prefix="outputs-")
    open(os.path.join(folder, "notes.txt"), "w").write("kept")
    _write(spark, folder, {"a": 9, "b": 5})
    _write(spark, folder, {"a": 2})
    assert _counts(spark, folder) == {"a": 2, "b": 5}
    assert open(os.path.join(folder, "notes.txt")).read() == "kept"


def test_a_run_that_stops_before_the_end_changes_nothing(spark):
    folder = tempfile.mkdtemp(prefix="outputs-")
    _write(spark, folder, {"a": 9})
    _write(spark, folder, {"a": 4}, publish=False)
    assert _counts(spark, folder) == {"a": 9}
    OutputFolder(spark, folder)
    assert _counts(spark, folder) == {"a": 9}


@pytest.mark.parametrize("renames", range(4))
def test_a_run_that_stops_while_outputs_move_in_is_finished(spark, monkeypatch, renames):
    folder = tempfile.mkdtemp(prefix="outputs-")
    _write(spark, folder, {"a": 9, "b": 9})
    real, left = outputs.rename, iter(range(renames))

    def stopping(*args):
        if next(left, None) is None:
            raise KeyboardInterrupt
        real(*args)

    monkeypatch.setattr(outputs, "rename", stopping)
    with pytest.raises(KeyboardInterrupt):
        _write(spark, folder, {"a": 1, "b": 2})
    monkeypatch.setattr(outputs, "rename", real)
    OutputFolder(spark, folder)
    assert _counts(spark, folder) == {"a": 1, "b": 2}


def test_a_smaller_refresh_leaves_its_own_rows_alone(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="refresh-")
    reviews = read_reviews(spark, table_path(sf0001, "reviews"))
    products = read_products(spark, table_path(sf0001, "product_meta"))
    first = {r.output: r.row_count for r in refresh_output_folder(reviews, products, folder).collect()}
    assert len(first) == 11 and first["reviews"] == reviews.count() and first["metadata"] == products.count()
    some = reviews.where("review_id % 3 = 0")
    listing = refresh_output_folder(some, products, folder).collect()
    second = {r.output: r.row_count for r in listing}
    assert second["reviews"] == some.count() == spark.read.parquet(f"{folder}/reviews").count()
    assert second["reviews_clean"] == spark.read.parquet(f"{folder}/reviews_clean").select("review_id").distinct().count()
    assert second["photo_impact"] == 2 and second["helpfulness_by_price_tier"] == 4 and second["classification_metrics"] == 1
    assert all(os.path.isdir(os.path.join(folder, r.path)) for r in listing)
    assert spark.read.parquet(f"{folder}/reviews").exceptAll(some).count() == 0
