from __future__ import annotations

import re
from collections import Counter

from voteworth.llm.host_rules import host_rates, judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measure(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(repeated), failed,
    )


def test_measures_match_brute_force(documents):
    texts = [
        None, "", " \n\t ", "one", "a b c a b c", "a a a a a", "x y\nx y\n\n \nx y\r\nz z", "é# 漢字 *$ <b>|</b>",
        "\n".join(f"line {i % 7} of many words" for i in range(60)), " ".join(f"w{i}" for i in range(5000)),
        "same " * 20_000, " ".join(f"w{i % 61}" for i in range(200)),
    ]
    rows = judge(documents([(i, t, "en", "host") for i, t in enumerate(texts)])).collect()
    got = {r.doc_id: tuple(r)[1:7] for r in rows}
    assert got == {i: measure(t) for i, t in enumerate(texts)}


def test_failing_host_takes_its_clean_documents_and_others_stay(documents):
    clean = " ".join(f"word{i}" for i in range(60))
    rows = [(i, clean if i % 10 == 0 else "junk", "en", "bad") for i in range(300)]
    rows += [(1000 + i, "junk" if i % 10 == 0 else clean, "en", f"good{i % 3}") for i in range(900)]
    rows += [(5000, clean, "en", None), (5001, "junk", "en", None), (5002, "junk", "en", "small"), (5003, clean, "en", "small")]
    kept = {r.doc_id: r.kept for r in judge(documents(rows)).collect()}
    assert len(kept) == len(rows)
    assert not any(kept[i] for i in range(300))
    assert all(kept[1000 + i] == (i % 10 != 0) for i in range(900))
    assert kept[5000] and not kept[5001] and kept[5003]


def test_hosts_full_of_symbols_or_repeated_lines_are_rejected(documents):
    """The documents pass the base rules; one in five of each host is clean."""
    clean = " ".join(f"word{i}" for i in range(60))
    symbols = " ".join(f"word{i}#" for i in range(60))
    lines = "\n".join([clean, *["more"] * 9])
    texts = {"symbols": symbols, "lines": lines, "good": clean}
    rows = [(100 * k + i, clean if i % 5 == 0 else text, "en", host) for k, (host, text) in enumerate(texts.items()) for i in range(100)]
    got = {r.doc_id: r for r in judge(documents(rows)).collect()}
    assert not any(r.base_failed for r in got.values())
    assert [i for i, r in got.items() if r.kept] == [i for i in got if i >= 200]


def test_failure_rate_by_hand(spark):
    """Two hosts of 10 with 2 and 6 failures: mean 0.4, spread 0.04, chance 0.024, so a prior of 14 documents."""
    rows = [("a", i < 2) for i in range(10)] + [("b", i < 6) for i in range(10)]
    rates = {r.host: r.failure_rate for r in host_rates(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()}
    assert abs(rates["a"] - (2 + 0.4 * 14) / 24) < 1e-9 and abs(rates["b"] - (6 + 0.4 * 14) / 24) < 1e-9


def test_small_hosts_shrink_more(spark):
    rows = [("a", i < 20) for i in range(100)] + [("b", i < 80) for i in range(100)] + [("tiny", True)]
    rates = {r.host: r for r in host_rates(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()}
    assert abs(rates["b"].failure_rate - 0.8) < 0.05
    assert 0.5 < rates["tiny"].failure_rate < 0.95


def test_empty_table(documents):
    assert judge(documents([])).count() == 0
