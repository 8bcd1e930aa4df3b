"""Secrets by pattern and by learned format. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from leaseflow.llm.secret_scan import candidates, infer_automaton, known_secrets, learn_formats, likelihood, scan_secrets


def slow_known(text):
    """The patterns as they are described: find all matches first, then drop the short ones."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]


def test_patterns_equal_their_description():
    draw = random.Random(1)
    parts = ["password", "token", "Api_Key", "APIKEY", "ſecret", "secret", " = ", "=", ":", "'", '"', "AKIA", "AKIAAKIA", "ABCDEFG123", "0123456789abcdef", "xyz-", "é", "\n", "  "]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        assert [s[:3] for s in known_secrets(text)] == slow_known(text), text


def made_up(draw, form):
    return "".join(draw.choice({"h": "0123456789abcdef", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"}.get(c, c)) for c in form)


def test_formats_are_told_apart():
    draw = random.Random(4)
    keys = [made_up(draw, "sk_" + "h" * 24) for _ in range(200)] + [made_up(draw, "XK" + "A" * 20) for _ in range(200)]
    assert len(infer_automaton(keys)) < 400  # far fewer states than the prefix tree has
    automaton, bar = learn_formats(keys)
    fresh = [made_up(draw, "sk_" + "h" * 24) for _ in range(100)]
    others = ["internationalisation2", "2024-01-01-meeting-notes", "chapter-12/section-3", "version1release2candidate"]
    assert sum(likelihood(automaton, k) >= bar for k in fresh) >= 90
    assert not any(likelihood(automaton, o) >= bar for o in others)
    assert learn_formats(["too", "few"]) == ([], float("inf"))


def test_whole_table(spark):
    draw = random.Random(7)
    key = lambda: made_up(draw, "sk_" + "h" * 24)
    rows = [(i, f"é text token = {key()} and more", "clash") for i in range(300)]
    rows += [(900, f"unnamed {key()} here", ""), (901, None, ""), (902, "", ""), (None, "password: abcdefghijkl", ""), (903, "w " * 500_000 + "AKIA" + "B" * 16, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in scan_secrets(docs).collect()}
    assert len(found) == len(rows) and found[901] == found[902] == []
    assert found[None] == [("assign", 0, 22)] and found[903] == [("access", 1_000_000, 1_000_020)]
    assert found[0][0] == ("assign", 7, 42)
    assert [kind for kind, *_ in found[900]] in (["hex"], ["format"])
    assert scan_secrets(docs.limit(0)).count() == 0


def test_long_runs_of_letters_take_linear_time():
    began = time.perf_counter()
    assert candidates("a" * 2_000_000, []) == []
    assert time.perf_counter() - began < 5


def test_candidates_are_tokens_that_nothing_known_overlaps():
    draw = random.Random(3)
    token = lambda: "".join(draw.choices("0123456789abcdefXYZ", k=draw.randint(14, 30)))
    text = " ".join(draw.choice(["token=", "", "", "x "]) + token() for _ in range(2000))
    known = known_secrets(text)
    every = [(m.start(), m.end()) for m in re.finditer(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}", text)]
    clear = [(s, e) for s, e in every if not any(a < e and s < b for _, a, b, _ in known)]
    assert [(s, e) for _, s, e, _ in candidates(text, known)] == clear and clear
    hashes = " ".join(f"{n:040x}" for n in range(100_000))
    start = time.monotonic()
    assert candidates(hashes, known_secrets(hashes)) == []
    assert time.monotonic() - start < 10
