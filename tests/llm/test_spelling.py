from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from voteworth.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts: dict[str, int], ratio: int = 5) -> set[tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: x for w, x in best.items() if counts[x] >= ratio * counts[w]}
    out = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return out


def made_up_words(letters: str, sizes: range, count: int, seed: int) -> dict[str, int]:
    draw = random.Random(seed)
    words = {"".join(draw.choice(letters) for _ in range(draw.choice(sizes))) for _ in range(count)}
    return {w: draw.choice([5, 5, 7, 30, 200, 5000]) for w in sorted(words)}


@pytest.mark.parametrize("group_words", [20_000, 3])
def test_groups_equal_a_comparison_of_all_words(spark, group_words):
    """Also where regions are halved until one letter is left."""
    counts = made_up_words("abé", range(6, 9), 150, 1) | {"stem" * 12 + "x": 9, "stem" * 12: 90, "stem" * 12 + "xy": 5}
    got = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long"), group_words=group_words)
    assert {tuple(r) for r in got.collect()} == expected(counts)


def test_search_of_sorted_words_finds_each_ordered_pair_once():
    words = sorted(made_up_words("ab", range(1, 7), 100, 2))
    found = spelling.SortedWords(pa.array(words), np.zeros(len(words), np.int64)).near()
    got = [(words[a], words[b]) for a, b, _ in zip(*found)]
    assert sorted(got) == sorted((a, b) for a in words for b in words if one_edit(a, b))
    for a, b, shared in zip(*found):
        a, b = words[a], words[b]
        assert a[:shared] == b[:shared] and a[shared : shared + 1] != b[shared : shared + 1]


def test_vocabulary_counts_whole_texts_and_changes_only_ascii_capitals(spark):
    texts = [None, "", "Élodies ÉLODIES élodies", "letters-LETTERS_letters 12letters3", "short×cuts", "letters " * 50_000, "letters", "letters"]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = dict(spelling.vocabulary(rows, least_count=1).collect())
    low = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in texts if t]
    assert got == {w: n for w, n in Counter(w for t in low for w in re.findall("[a-zÀ-ÿ]+", t)).items() if len(w) >= 6}


def test_ties_go_to_the_first_word_and_no_words_give_no_rows(spark):
    counts = {"colour": 5, "colouro": 25, "colourz": 25, "unique": 6}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {r.word: r.form for r in spelling.variants(words).collect()} == {"colour": "colouro", "colouro": None, "colourz": None, "unique": None}
    assert spelling.variants(words.limit(0)).count() == 0
