from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from voteworth.llm import language_model as lm
from voteworth.llm.words import text_chunks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up(n, seed=1):
    draw = random.Random(seed)
    parts = ["ta", "ren", "mo", "lis", "Ku", "vén", "or"]
    return ["".join(draw.choices(parts + [" ", " ", "\n"], k=draw.randint(0, 300))) for _ in range(n)]


def test_token_scores_match_brute_force(spark, documents, folder_of, monkeypatch):
    monkeypatch.setattr(lm, "COMMON_TOKENS", 200)
    texts = dict(enumerate([*made_up(120), None, "", "word", " \t"]))
    got = {r.doc_id: r for r in lm.score_documents(spark, folder_of(documents=documents(list(texts.items())))).collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    split = {i: [*WORD.findall(lowered(t)), None] for i, t in texts.items()}
    counts = Counter(w for i, words in split.items() if not held[i] for w in words)
    total = sum(counts.values())
    for i, words in split.items():
        row = got[i]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[i], len(words), total)
        assert row.n_known == sum(counts[w] > 0 for w in words)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score < 0


def trie_of(texts):
    """A plain trie over all bytes of the texts."""
    codes = [lm.byte_grams(c)[0] for c in text_chunks(pa.array(texts, pa.string()))]
    return lm.build_trie(lm.levels_of(*np.unique(np.concatenate([np.zeros(0, np.uint64), *codes]), return_counts=True)))


@pytest.mark.parametrize("common, at_once", [(1 << 21, 1_000_000), (50, 100)])
def test_scores_equal_those_of_a_plain_trie_over_all_training_bytes(documents, monkeypatch, common, at_once):
    """Also where most contexts are rare and are coded in many parts."""
    monkeypatch.setattr(lm, "COMMON_GRAMS", common)
    monkeypatch.setattr(lm, "CODED_GRAMS", at_once)
    texts = [*made_up(60), "Quite other words: xyz!", "", None, "long " * 50_000]
    trie = trie_of(texts[:40])
    rows = list(enumerate(texts))
    got = {r.doc_id: r.score for r in lm.score_texts(documents(rows), documents(rows[:40])).collect()}
    for i, text in rows:
        codes = np.concatenate([lm.byte_grams(c)[0] for c in text_chunks(pa.array([text], pa.string()))])
        assert got[i] == pytest.approx(lm.code_lengths(trie, codes).sum(), rel=1e-9)


def test_bytes_after_any_context_share_all_probability():
    trie = trie_of(made_up(50))
    contexts = [b"\0\0\0\0", b" tar", b"enmo", b"zzzz", b"zzmo", b"\xc3\xa9n\n", b"zz\xc3\xa9"]
    for context in contexts:
        lead = int.from_bytes(context[-4:], "big") << 8
        codes = np.array([lead | b for b in range(256)], np.uint64)
        assert np.sum(10 ** lm.code_lengths(trie, codes)) == pytest.approx(1)


def bits_per_byte(trie, texts):
    codes = np.concatenate([lm.byte_grams(c)[0] for c in text_chunks(pa.array(texts))])
    return -lm.code_lengths(trie, codes).sum() / math.log10(2) / len(codes)


def test_more_training_text_predicts_unseen_text_better():
    unseen = made_up(40, seed=2)
    little, much, none = (trie_of(made_up(n)) for n in (2, 200, 0))
    assert bits_per_byte(much, unseen) < bits_per_byte(little, unseen) < bits_per_byte(none, unseen) == pytest.approx(8)


def test_repeated_and_missing_rows(documents):
    rows = [(1, "same text"), (1, "same text"), (None, "same text")]
    got = lm.score_texts(documents(rows), documents(rows)).collect()
    assert len(got) == 3 and len({(r.n_tokens, r.n_known, r.base_score, r.score) for r in got}) == 1
    assert lm.score_texts(documents([]), documents(rows)).count() == 0
