from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from voteworth.llm import components as graph
from voteworth.llm import jaccard_join
from voteworth.llm.components import components
from voteworth.llm.jaccard_join import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def brute_force(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), root) for i, root in roots(sets, links).items()}


def test_groups_match_brute_force(documents):
    draw = random.Random(7)
    passage = [f"common{i}" for i in range(40)]
    texts = {}
    for base in range(60):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.choice([3, 5, 8, 9, 10, 15, 40, 150, 600]))]
        if base % 3 == 0:
            words[2:2] = passage
        for _ in range(60 if base == 30 else draw.choice([1, 1, 2, 5])):
            copy = list(words)
            for _ in range(int(len(copy) * draw.choice([0, 0.01, 0.02, 0.03, 0.05]))):
                copy[draw.randrange(len(copy))] = f"edit{draw.randrange(10**6)}"
            texts[len(texts) * 7 % 1009] = draw.choice([" ", "\n"]).join(copy)
    texts |= {2000: None, 2001: "", 2002: " \n", 2003: "one", 2004: "ONE", 2005: "a b c d e f g h", 2006: "a b c d e f g h i"}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(list(texts.items()))).collect()}
    assert got == brute_force(texts)


@pytest.mark.parametrize("small, large", [(4, 5), (8, 10), (9, 11), (12, 15), (20, 25), (40, 50)])
def test_sets_at_the_least_similarity_always_share_a_signature(small, large):
    draw = np.random.default_rng(small)
    for _ in range(2000):
        shingles = np.unique(draw.integers(0, 1 << 63, large, dtype=np.uint64))
        part = np.sort(draw.permutation(shingles)[:small])
        assert np.isin(jaccard_join.signatures(part), jaccard_join.signatures(shingles)).any()


@pytest.mark.parametrize("block", [jaccard_join.BLOCK, 9])
def test_copies_that_resemble_only_the_original_are_linked(documents, monkeypatch, block):
    """Also where a group is so large that its members meet in blocks."""
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    short, long = [[f"{kind}{i}" for i in range(n)] for kind, n in (("s", 9), ("l", 104))]
    texts = [short, long]
    for copy in range(60):
        texts.append([*short, *(f"more{copy}_{i}" for i in range(1 if copy < 10 else 2))])
        edited = list(long)
        if copy < 20:
            edited[10 + copy], edited[60 + copy] = f"edit{copy}", f"edit{copy}"
        texts.append(edited if copy < 20 else [*long, *(f"end{copy}_{i}" for i in range(4 + copy % 12))])
    texts = {i: " ".join(words) for i, words in enumerate(texts)}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(list(texts.items()))).collect()}
    assert got == brute_force(texts)


def test_very_long_texts_are_compared_whole(documents):
    words = [f"w{i}" for i in range(200_000)]
    near, other = [*words[:190_000], *(f"x{i}" for i in range(10_000))], [*words[:100_000], *(f"y{i}" for i in range(100_000))]
    got = near_duplicates(documents([(i, " ".join(x)) for i, x in enumerate((words, near, other))])).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(0, 0), (1, 0), (2, 2)]


def test_rows_without_id_and_repeated_rows(documents):
    text = " ".join(map(str, range(50)))
    rows = near_duplicates(documents([(5, text), (5, text), (None, text), (9, text), (None, "else")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 5), (5, 5), (5, 5), (9, 5)]


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0


def test_components_of_a_random_graph(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(draw.randrange(100), draw.randrange(100)) for _ in range(60)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == roots(linked, [x for x in links if x[0] != x[1]])


def test_components_that_are_stars_take_no_further_step(spark, monkeypatch):
    monkeypatch.setattr(graph, "_stars", None)
    links = spark.createDataFrame([(1, 2), (3, 1), (2, 1), (5, 7), (8, 8)], "a bigint, b bigint")
    got = sorted(tuple(r) for r in components(links).collect())
    assert got == [(1, 1), (2, 1), (3, 1), (5, 5), (7, 5)]
