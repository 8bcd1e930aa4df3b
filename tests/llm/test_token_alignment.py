"""Token alignment against a plain version that tokenises whole texts and compares all byte ranges."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from leaseflow.llm import token_alignment
from leaseflow.llm.token_alignment import align_tokens, byte_level_characters

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    "The cat sat.", "the  cat\n\n sat \n on\tit", " lead and trail ", "", None, "Ünïcödé naïveté 😀😀 漢字かな", "▁ is no space", "a b   c \x1c d",
    "<|endoftext|> is text, as <s> is", "don't DON'T we'll 12345 67", "\n", " ", "\x00\x01", "anananananan" * 30, "x" * 5000, "The cat sat.", "é ﬁ Å",
    "word " * 3000, "if (x) {\r\n\r\n  y();\r\n}\r\r\n", "tab\tand\u3000wide\xa0space \r", "!!??..,, --- ===",
]


def plain(texts):
    """All columns but the id, from the definition."""
    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    letters, links, rows = byte_level_characters(), [], []
    for text in texts:
        a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids if text else [], b.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a.id_to_token(n)) for n in a_ids]
        pieces = [b.id_to_piece(n) for n in b_ids]
        b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(n) else p.replace("▁", " ").encode() for n, p in zip(b_ids, pieces)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            links.append([])
            rows.append((0, 0, 0, ""))
            continue
        spans = []
        for ids, tokens in ((a_ids, a_bytes), (b_ids, b_bytes)):
            end, found = 0, []
            for n, token in zip(ids, tokens):
                found.append((n, end, end := end + len(token)))
            spans.append(found)
        links.append([(m, n) for m, s, e in spans[0] for n, t, f in spans[1] if s < f and t < e])
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        group = lambda found, low, high: ",".join(str(n) for n, s, e in found if low <= s and e <= high)
        shown = ";".join("|".join(group(found, low, high) for found in spans) for low, high in zip([0, *cuts], cuts))
        rows.append((len(a_ids), len(b_ids), len(cuts), hashlib.sha256(shown.encode()).hexdigest()))
    counts = Counter(pair for found in links for pair in found)
    best = Counter()
    for (_, n), count in counts.items():
        best[n] = max(best[n], count)
    return [
        (*row[:3], len(found), sum(counts[p] == best[p[1]] for p in found), sum(counts[p] for p in found), row[3]) for row, found in zip(rows, links)
    ]


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 20, 0])
def test_equals_the_definition(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    docs = spark.createDataFrame([(n, text, 0) for n, text in enumerate(TEXTS)], "doc_id long, text string, n_links int").repartition(3)
    found = sorted(tuple(r) for r in align_tokens(docs, *PATHS).collect())
    assert [row[1:] for row in found] == plain(TEXTS)


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "one"), (None, "one"), (None, None)], "doc_id string, text string")
    assert align_tokens(docs.limit(0), *PATHS).count() == 0
    assert sorted(r["n_links"] for r in align_tokens(docs, *PATHS).collect()) == [0, 1, 1]
