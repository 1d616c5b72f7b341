from __future__ import annotations

import random

from voteworth.llm.languages import UNDETERMINED, identify, identify_documents, train

#: Invented word parts for made-up languages; the first two share a family.
PARTS = {
    "de": "sch ung keit ver zu ein lich der über",
    "en": "th ing tion wh ou and ly er the",
    "fr": "eau oi que ment les aux é tion des",
    "qx": "ζα λο μι να ρε σι το",
}


def made_up(n, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        lang = draw.choice(sorted(PARTS))
        words = ["".join(draw.choices(PARTS[lang].split(), k=draw.randint(1, 3))) for _ in range(draw.choice([8, 60, 900]))]
        rows.append((i, " ".join(words).capitalize() + ".", lang))
    return rows


def test_held_out_languages_are_predicted(spark, documents, folder_of):
    rows = made_up(500, 1)
    folder = folder_of(documents=documents(rows + [(900, "12 + 4 = 16 !", "en"), (901, None, "de"), (None, "und der schung", None)]))
    got = {r.doc_id: r for r in identify_documents(spark, folder).collect()}
    held = [(r, got[r[0]]) for r in rows if got[r[0]].held_out]
    assert len(got) == 503 and len(held) > 80
    assert sum(r[2] == g.lang_pred for r, g in held) > 0.97 * len(held)
    assert got[900].lang_pred == got[901].lang_pred == UNDETERMINED
    assert all(0 <= r.score <= 1 for r in got.values())


def test_languages_of_one_family_are_separated_within_it():
    rows = made_up(300, 2)
    model = train([text for _, text, _ in rows], [lang for *_, lang in rows])
    assert model.families == {"germanic": ["de", "en"], "romance": ["fr"], "only qx": ["qx"]}
    assert ("de", "en") in model.machines and ("de", "fr") not in model.machines


def test_nothing_to_learn_from_and_empty_table(spark, documents):
    empty = train([], [])
    assert [r.lang_pred for r in identify(documents([(1, "text"), (1, "")]), empty).collect()] == [UNDETERMINED] * 2
    single = train(["some text"], ["en"])
    assert [r.lang_pred for r in identify(documents([(1, "text"), (2, "1")]), single).collect()] == ["en", UNDETERMINED]
    assert identify(documents([]), single).count() == 0
