from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from voteworth.llm.packing import CAPACITY, cut, load_vocabulary, pack

TEXTS = {
    1: "The cat sat on the mat.\nIt didn't move.",
    2: None,
    3: "",
    4: "  leading,  double \t\n and trailing blanks \n",
    5: "née Æther 漢字 🙂 " * 900,
    6: "a" * 5000,
    7: "\n",
    8: "x  y \n\n z",
    9: "one <|endoftext|> two<|endoftext|>three <|endoftext|>\nfour  <|endoftext|>",
    10: "<|endoftext|> <|endoftext|><|endoftext|> five <|endoftext|",
}


def packed(documents, rows):
    ranks = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pack(documents(rows), ranks).collect()


def test_pieces_rebuild_every_document(documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for row in packed(documents, list(TEXTS.items())):
        pieces[row.doc_id].append(row)
    assert set(pieces) == set(TEXTS)
    for doc, text in TEXTS.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for row in sorted(pieces[doc], key=lambda r: r.start):
            assert row.start == at and row.doc_tokens == len(ids)
            assert row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes())
            at += row.length
        assert at == len(ids)


def test_sequences_are_gapless_and_nearly_full(documents):
    rows = packed(documents, [(i, "word and more " * (i % 700)) for i in range(600)] + [(None, "no id"), (5, "repeated")])
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= CAPACITY
    assert sum(r.length for r in rows) > 0.97 * CAPACITY * len(sequences)


def test_cuts_cover_each_length_within_its_class():
    for length in range(1, 3000):
        pieces = list(cut(length))
        assert sum(size for size, _ in pieces) == length
        assert all(size * j <= CAPACITY for size, j in pieces)


def test_empty_table_gives_no_rows(documents):
    assert packed(documents, []) == []
