"""Packing keeps every token exactly once, with little padding and the tokenizer's own ids."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from leaseflow.llm import packing
from leaseflow.llm.packing import WordIds, pack, pack_documents
from leaseflow.tables import read_table
from tests.conftest import table_folder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


TOKENIZER = Tokenizer.from_file(PATH)


def encoded(text: str) -> list[int]:
    return TOKENIZER.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(20))
def test_every_token_lies_in_one_piece(seed):
    draw = random.Random(seed)
    lengths = [draw.choice([1, 2, 7, 30, 99, 100, 101, 250, 3000]) + draw.randrange(3) for _ in range(draw.choice([1, 5, 200]))]
    covered, filled = defaultdict(list), defaultdict(list)
    for document, start, length, sequence, offset in pack(lengths, 100):
        assert length > 0
        covered[document].append((start, start + length))
        filled[sequence].append((offset, offset + length))
    assert sorted(covered) == list(range(len(lengths)))
    for spans, total in [*((covered[d], n) for d, n in enumerate(lengths)), *((s, None) for s in filled.values())]:
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert spans[-1][1] == total if total else spans[-1][1] <= 100
    assert len(filled) == -(-sum(lengths) // 100)


def test_costs_are_closer_than_when_filled_in_order():
    draw = random.Random(1)
    lengths = [draw.randint(50, 500) for _ in range(3000)]

    def spread(pieces):
        costs = defaultdict(float)
        for _, _, length, sequence, _ in pieces:
            costs[sequence] += length**2
        return np.std(list(costs.values()))

    in_order, position = [], 0
    for document, length in enumerate(lengths):
        in_order.append((document, 0, length, position // 2048, 0))
        position += length
    assert spread(pack(lengths, 2048)) < spread(in_order) / 2


def test_word_ids_equal_whole_text_ids(spark):
    texts = [r.text for folder in ("sf0.001", "odd") for r in read_table(spark, table_folder(folder), "documents").select("text").collect() if r.text]
    texts += ["don't stop, it's 12½ o'clock…", "ÀÉ éa <|endoftext|> x<|startoftext|>y", "a\x1cb c\x85d e f", "ΑΣ İ ﬁ ß ẞ", "漢字かな 🙂🙂", "l'été", "''s 's've", "ª º µ ²", "﻿ab", "a\x00b", "A" * 5000]
    words = WordIds(PATH)
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == encoded(text), text[:80]


def test_pieces_hold_the_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "WINDOW_TOKENS", 5000)
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(["alpha", "beta,", "Gamma!", "été"], k=draw.choice([1, 50, 900, 9000]))), 0) for i in range(60)]
    rows += [(60, None, 0), (61, "", 0), (None, "no id", 0), (3, rows[3][1], 0)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length long").coalesce(2), PATH, with_ids=True).collect()
    texts = dict(r[:2] for r in rows)
    joined, filled = defaultdict(list), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id] and p.ids_crc32 == zlib.crc32(p.ids) and len(p.ids) == 4 * p.length
        filled[p.sequence_id] += p.length
        joined[p.doc_id].append(p)
    assert max(filled.values()) <= 2048
    assert sum(n < 2048 for n in filled.values()) <= 2 * (1 + sum(filled.values()) // 5000)
    for doc_id, text in texts.items():
        parts = sorted(joined[doc_id], key=lambda p: p.start)
        ids = [*encoded(text or ""), 1]
        copies = 2 if doc_id == 3 else 1
        assert sum(p.length for p in parts) == copies * len(ids) and {p.doc_tokens for p in parts} == {len(ids)}
        if copies == 1:
            assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == ids


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
