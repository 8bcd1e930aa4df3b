"""Repairs of conversations against a search of all edits, and on odd rows. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leaseflow.llm.conversation_repair import Repair, repair_conversations, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, edit string"
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """The cheapest edits of ``(role, fault)`` turns, by trying all sequences with up to three inserts."""
    best = [(10**9, "", "")]

    def go(rest, inserts, cost, edits, roles):
        if cost > best[0][0]:
            return
        if not rest and SOUND.fullmatch(roles):
            best[0] = min(best[0], (cost, edits, roles))
        if inserts:
            for role in "ua":
                go(rest, inserts - 1, cost + 5, edits + "I", roles + role)
        if rest:
            (role, fault), *later = rest
            go(later, inserts, cost + 2, edits + "D", roles)
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                go(later, inserts, cost + extra, edits + "K", roles + role)
                for new in "ua":
                    go(later, inserts, cost + extra + 1, edits + "R", roles + new)

    go(turns, 3, 0, "", "")
    return best[0]


def repaired(turns):
    repair = Repair()
    edits = [e for role, fault in turns for e in repair.add(role, "", fault)] + list(repair.finish())
    return repair.cost, "".join(e[0] for e in edits), "".join(role[:1] for edit, role, _ in edits if edit != "D")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suax"), st.sampled_from([None, None, None, "blank", "truncated"])), max_size=6))
def test_no_other_edits_are_cheaper(turns):
    assert repaired(turns) == cheapest(turns)


@pytest.mark.parametrize("every", [1, 3, 64])
def test_settling_edits_early_changes_nothing(monkeypatch, every):
    turns = [("suax"[n * n % 7 % 4], [None, "blank", "truncated", None, None][n * 31 % 5]) for n in range(400)]
    expected = repaired(turns)
    monkeypatch.setattr("leaseflow.llm.conversation_repair._SETTLED_EVERY", every)
    assert repaired(turns) == expected and SOUND.fullmatch(expected[2])


def test_long_conversations_are_not_held_in_memory():
    repair, held = Repair(), 0
    for n in range(20_000):
        list(repair.add(("user", "assistant", "system", "user")[n % 4], "", None))
        held = max(held, len(repair.waiting))
    assert held < 200


def test_facts_digest_and_turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", None), (1, 1, "user", "Hi!", None), (1, 2, "assistant", "Yes?", None),
        (2, 0, "user", "Hi!", None), (2, 0, "user", "Hi!", None), (2, 4, "user", "And now?", None), (2, None, "user", "  \t\n", None),
        (3, 5, None, None, None), (3, None, "tool", "x.", None), (4, None, "assistant", "cut", None),
        (None, 1, "user", "a.", None), (None, 2, "assistant", "b" * 100_000 + ". ", None),
    ]
    frame = spark.createDataFrame(rows, TURNS)
    found = {row[0]: tuple(row)[1:] for row in repair_conversations(frame).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hi!\nassistant:Yes?")),
        2: (3, 1, 1, 0, 3, 5, "DKDR", digest("user:Hi!\nassistant:And now?")),
        3: (0, 1, 0, 0, 1, 4, "DD", digest("")),
        4: (0, 0, 0, 1, 0, 2, "D", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:a.\nassistant:" + "b" * 100_000 + ". ")),
    }
    turns = sorted(tuple(r) for r in repaired_turns(frame).where("conv_id = 2").collect())
    assert turns == [(2, 0, "user", "Hi!", "K"), (2, 1, "assistant", "And now?", "R")]
    assert repair_conversations(frame.limit(0)).count() == repaired_turns(frame.limit(0)).count() == 0
