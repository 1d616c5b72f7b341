from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from voteworth.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score string"


def made_up_vectors(count: int, width: int, seed: int) -> list[tuple]:
    """Clusters of close vectors and some exact copies, with labels that ignore the clusters."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, width))
    spread = draw.choice([0.0, 0.01, 0.5], count)
    vectors = centres[draw.integers(0, 6, count)] + spread[:, None] * draw.normal(size=(count, width))
    return [(i, [float(np.float32(x)) for x in v], int(draw.integers(0, 3)), "text", None) for i, v in enumerate(vectors)]


def expected(rows: list[tuple], every: int) -> set[tuple]:
    known = {i: (np.floor(256 * np.array(v, np.float64)).astype(int), label) for i, v, label, *_ in rows}
    out = set()
    for a in (i for i in known if i % every == 0):
        order = sorted((-int(known[a][0] @ v), i) for i, (v, _) in known.items() if i != a)
        for ps, p in [x for x in order if known[x[1]][1] == known[a][1]][:5]:
            fits = [(s, i) for s, i in order if known[i][1] != known[a][1] and -80 * ps <= -100 * s <= -100 * ps]
            out |= {(a, p, k + 1, i, -ps, -s) for k, (s, i) in enumerate(fits[:5])}
    return out


@pytest.mark.parametrize("a_pass", [20_000, 7])
def test_negatives_equal_a_comparison_with_all_vectors(spark, a_pass):
    rows = made_up_vectors(400, 8, 1)
    vectors = H.usable_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = H.hard_negatives(vectors, vectors.where(F.col("id") % 10 == 0), anchors_a_pass=a_pass).collect()
    want = expected(rows, 10)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_bounds_leave_out_most_vectors_of_other_clusters(monkeypatch):
    """Close anchors share a tree, so a far vector is scored at few of them."""
    draw, scored = np.random.default_rng(2), []
    anchors = np.round(np.r_[draw.normal(size=(30, 16)), draw.normal(size=(30, 16)) + 400] * 10)
    found = H.Anchors(np.arange(60), np.zeros(60, int), anchors, np.full((60, 1), 1e7), np.full((60, 1), np.inf), False)
    best = H.Best(found, 2)
    monkeypatch.setattr(best, "_merge", lambda a, w, scores, ids: scored.append(a))
    best.add(np.arange(100, 200), np.ones(100, int), np.round(draw.normal(size=(100, 16)) + 4000))
    assert set(scored) == set(range(30, 60))


def test_spanning_tree_is_as_short_as_one_found_by_trying_all_edges():
    points = np.random.default_rng(3).normal(size=(40, 5))
    order, parent, length = H.spanning_tree(points)
    group, total = list(range(40)), 0.0
    away = np.linalg.norm(points[:, None] - points[None], axis=2)
    for d, a, b in sorted((away[a, b], a, b) for a in range(40) for b in range(a)):
        if group[a] != group[b]:
            total, old = total + d, group[b]
            group = [group[a] if g == old else g for g in group]
    assert np.isclose(length.sum(), total) and sorted(order) == list(range(40)) and parent[order[0]] == -1


def test_odd_rows_take_no_part_and_repeats_count_once(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.0], 1, "", ""), (1, [1.0, 0.0], 1, "", ""), (2, [0.9, 0.0], 2, "", ""), (2, [0.9, 0.0], 2, "", "")]
    odd = [(3, None, 2, "", ""), (4, [nan, 1.0], 2, "", ""), (5, [1.0, inf], 2, "", ""), (6, [1.0, None], 2, "", ""), (7, [1.0, 0.0], None, "", ""), (None, [1.0, 0.0], 2, "", "")]
    vectors = H.usable_vectors(spark.createDataFrame(good + odd, SCHEMA))
    assert sorted(r.id for r in vectors.collect()) == [0, 1, 2]
    got = H.hard_negatives(vectors, vectors.where("id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 58880)]
    assert H.hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0
    short = H.usable_vectors(spark.createDataFrame([*good, (8, [], 2, "", ""), (9, [0.95], 2, "", "")], SCHEMA))
    assert [r.negative_id for r in H.hard_negatives(short, short.where("id = 0")).orderBy("rank").collect()] == [9, 2]
