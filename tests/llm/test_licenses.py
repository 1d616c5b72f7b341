from __future__ import annotations

import random
import re

from voteworth.llm.licenses import NOTICES, Notice, scan, scan_documents, scan_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
KNOWN = [Notice(*notice) for notice in NOTICES]


def exact_places(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for label, phrase in NOTICES[:3]:
        parts = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    return len(words), sorted(found)


def test_exact_notices_match_brute_force(spark, documents, folder_of):
    draw = random.Random(4)
    pieces = [p for _, p in NOTICES] + ["under", "the mit", "license", "Apache-License,\nVersion 2.0", "CC BY-NC 4.0", "é", "cc", "by", "nc"]
    texts = [draw.choice([" ", "\n", ". "]).join(draw.choices(pieces, k=draw.randint(1, 40))) for _ in range(300)]
    texts += [None, "", "...", "under the mit license " * 5000, "under the MIT-License"]
    folder = folder_of(documents=documents(list(enumerate(texts))))
    rows = {r.doc_id: r for r in scan_documents(spark, folder).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n_words, places = exact_places(text)
        row, starts = rows[i], [place for place, _ in places]
        assert (row.n_words, row.n_base) == (n_words, len(places))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""}


def labels(text):
    return [(m[0], m[3]) for m in scan_text(text, KNOWN)[1]]


def test_errors_within_the_bound_are_found_and_spans_reported():
    assert labels("released undr the mit lisense.") == [("mit", 2)]
    assert labels("Licensed under the Apache Licence, Versin 2.0") == [("apache-2", 2)]
    n_words, matches = scan_text("one two under teh mit license three", KNOWN)
    assert n_words == 7 and matches == [("mit", 2, 5, 2, "under teh mit license")]


def test_other_licences_are_not_confused():
    assert labels("apache license version 1") == []
    assert labels("gnu general public license version 2") == [("gpl-2", 0)]
    assert labels("cc by nd") == [] and labels("under that limited license") == []


def test_empty_table_and_clashing_columns(spark, documents):
    assert scan(documents([])).count() == 0
    clash = spark.createDataFrame([(1, "cc by nc", "old", 5)], "doc_id bigint, text string, notices string, n_words int")
    assert [(r.n_words, r.notices[0].label) for r in scan(clash).collect()] == [(3, "cc-by-nc")]


def test_large_ids_stay_exact_beside_nulls(documents):
    big = (1 << 53) + 1
    assert {r.doc_id for r in scan(documents([(big, "cc by nc"), (None, "text")])).collect()} == {big, None}
