from __future__ import annotations

import random
import re

from voteworth.llm.decontamination import contained_items

ITEMS = "item_id bigint, text string"


def shingles(text, width):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def test_matches_brute_force(spark, documents):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    items = {i: " ".join(draw.choices(vocabulary, k=draw.choice([1, 2, 4, 5, 6, 14, 30, 59, 200]))) for i in range(60)}
    items |= {100: items[7], 101: "", 102: None}
    docs = {}
    for i in range(150):
        words = draw.choices(vocabulary, k=draw.randint(0, 300))
        if i % 2:
            part = (items[draw.randrange(60)]).split()
            for _ in range(draw.randrange(4)):
                part[draw.randrange(len(part))] = "changed"
            words[10:10] = part
        docs[i] = ", ".join(words).upper() if i % 3 else " ".join(words)
    docs |= {900: None, 901: "", 902: " ".join(docs[i] for i in range(150)) * 3}
    want = set()
    for item, text in items.items():
        width = min(5, len((text or "").split()))
        if width:
            own = shingles(text, width)
            want |= {(d, item) for d, t in docs.items() if 10 * len(own & shingles(t, width)) >= 8 * len(own)}
    got = contained_items(documents([*docs.items(), (None, items[7])]), spark.createDataFrame(list(items.items()), ITEMS))
    pairs = [(r.doc_id, r.item_id) for r in got.collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) == want and len(want) > 60


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], ITEMS)
    assert contained_items(documents([(1, "some text")]), none).count() == 0
    assert contained_items(documents([]), spark.createDataFrame([(1, "a b c d e f")], ITEMS)).count() == 0
