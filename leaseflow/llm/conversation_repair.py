"""Repair of conversations whose turns are damaged or out of order.

A sound conversation is an optional system turn and then pairs of a user and an assistant
turn. Turns are parsed against that grammar by a generalised LR parser that may also
delete a turn, give it another role or insert one, each at a price. All ways to read the
turns so far are kept in one graph-structured stack: ways that end in the same stack top
can be continued alike, so only the cheapest is kept for each top.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: The stack top after each turn that may follow another, by the roles' initials, and where a conversation may end.
_SHIFT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
_ENDS = ("", "a")
_ROLES = {"u": "user", "a": "assistant"}
_REROLE, _DELETE, _INSERT, _TRUNCATED = 1, 2, 5, 5
#: Two inserted turns and nothing else lead from any stack top to the continuations of any other,
#: so one that costs more than the cheapest by over this much can't win.
_MARGIN = 2 * _INSERT
#: Turns after which those edits are carried out that all remaining ways share.
_SETTLED_EVERY = 64
_BATCH_ROWS, _BATCH_CHARS = 4096, 1 << 23
_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"

FAULTS = ("blank", "duplicate", "truncated")
_COUNTS = ("gaps", *FAULTS, "illegal", "cost")


class Repair:
    """The cheapest edits of one conversation, found while its turns are read.

    ``add`` and ``finish`` yield ``(edit, role, text)`` as soon as an edit is certain, so a
    long conversation isn't held in memory. Of equally cheap repairs the one whose edits,
    as text, come first is taken.
    """

    def __init__(self):
        self.cost, self.top, self.waiting = 0, "", []
        self.ways = self._with_inserts({"": (0, "")})

    @staticmethod
    def _with_inserts(ways: dict[str, tuple[int, str]]) -> dict[str, tuple[int, str]]:
        """``ways`` with those that insert turns next; inserts cost, so two rounds reach every top."""
        for _ in range(2):
            for top, (cost, edits) in list(ways.items()):
                for role in _ROLES:
                    after = _SHIFT.get((top, role))
                    if after:
                        ways[after] = min(ways.get(after, (cost + _INSERT, edits + "I")), (cost + _INSERT, edits + "I"))
        least = min(cost for cost, _ in ways.values())
        return {top: way for top, way in ways.items() if way[0] <= least + _MARGIN}

    def add(self, role: str, text: str, fault: str | None) -> Iterator[tuple[str, str, str]]:
        self.waiting.append((role, text))
        ways, extra = {}, _TRUNCATED if fault == "truncated" else 0

        def reach(top: str, cost: int, edits: str) -> None:
            ways[top] = min(ways.get(top, (cost, edits)), (cost, edits))

        for top, (cost, edits) in self.ways.items():
            reach(top, cost + _DELETE, edits + "D")
            if fault in ("blank", "duplicate"):
                continue
            if (top, role[:1]) in _SHIFT:
                reach(_SHIFT[top, role[:1]], cost + extra, edits + "K")
            for new in _ROLES:
                if (top, new) in _SHIFT:
                    reach(_SHIFT[top, new], cost + extra + _REROLE, edits + "R")
        self.ways = self._with_inserts(ways)
        if len(self.waiting) >= _SETTLED_EVERY:
            settled = os.path.commonprefix([edits for _, edits in self.ways.values()])
            self.ways = {top: (cost, edits[len(settled) :]) for top, (cost, edits) in self.ways.items()}
            yield from self._carry_out(settled)

    def finish(self) -> Iterator[tuple[str, str, str]]:
        self.cost, edits = min(way for top, way in self.ways.items() if top in _ENDS)
        yield from self._carry_out(edits)

    def _carry_out(self, edits: str) -> Iterator[tuple[str, str, str]]:
        turns = iter(self.waiting)
        for edit in edits:
            role, text = next(turns) if edit != "I" else ("", "")
            if edit in "RI":
                role = _ROLES["a" if self.top == "u" else "u"]
            if edit != "D":
                self.top = _SHIFT[self.top, role[:1]]
            yield edit, role, text
        self.waiting = list(turns)


def _repaired(turns: Iterator[tuple], facts: dict) -> Iterator[tuple[str, str, str]]:
    """The edits of one conversation's ``(id, turn, role, text)`` rows; fills in ``facts`` on the way."""
    facts.update(dict.fromkeys(_COUNTS, 0))
    repair, seen, before, first, last, numbers = Repair(), set(), None, None, None, 0
    for _, turn, role, text in turns:
        role, text = role or "", text or ""
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        shown = text.rstrip(_SPACE)
        fault = "blank" if not shown else "duplicate" if digest in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add(digest)
        if fault:
            facts[fault] += 1
        facts["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        yield from repair.add(role, text, fault)
    yield from repair.finish()
    facts["cost"] = repair.cost
    facts["gaps"] = last - first + 1 - numbers if numbers else 0


def _in_order(rows: DataFrame, id_col: str) -> DataFrame:
    """Each conversation's rows in one partition, by turn; rows of one turn by role and text."""
    named = rows.select(F.col(id_col).alias("id"), F.col("turn").cast("long"), "role", "text")
    return named.repartition("id").sortWithinPartitions("id", "turn", "role", "text")


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(0))


def repair_conversations(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: what is wrong with it, the cheapest repair, and a digest of the result.

    ``rows`` has the columns ``id_col``, ``turn``, ``role`` and ``text``; others are ignored.
    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` the rows
    with that as their first fault; ``illegal`` the neighbours whose roles may not follow each
    other. ``audit`` names each edit in order: Keep, Rerole, Delete, Insert. Blank and
    duplicate turns are always deleted. ``repaired_sha256`` is taken of the lines
    ``role:text``. Null roles and texts count as empty, null turns come first, rows
    without an id form one conversation. An empty table gives no rows.
    """
    kind = to_arrow_type(rows.schema[id_col].dataType)
    schema = pa.schema({id_col: kind, **dict.fromkeys(_COUNTS, pa.int64()), "audit": pa.string(), "repaired_sha256": pa.string()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for key, turns in _by_conversation(batches):
            facts, audit, digest, line_end = {}, [], hashlib.sha256(), b""
            for edit, role, text in _repaired(turns, facts):
                audit.append(edit)
                if edit != "D":
                    digest.update(line_end + f"{role}:{text}".encode())
                    line_end = b"\n"
            found.append({id_col: key, **facts, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
            if len(found) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    id_type = rows.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    return _in_order(rows, id_col).mapInArrow(run, f"`{id_col}` {id_type}, {counts}, audit string, repaired_sha256 string")


def repaired_turns(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns of all repaired conversations: ``id_col``, ``turn`` from 0, ``role``, ``text`` and the ``edit`` behind each.

    Takes the same rows as ``repair_conversations`` and treats odd ones alike; a
    conversation of which nothing remains has no rows.
    """
    schema = pa.schema(
        {id_col: to_arrow_type(rows.schema[id_col].dataType), "turn": pa.int64(), "role": pa.string(), "text": pa.string(), "edit": pa.string()}
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for key, turns in _by_conversation(batches):
            kept = (edited for edited in _repaired(turns, {}) if edited[0] != "D")
            for number, (edit, role, text) in enumerate(kept):
                found.append({id_col: key, "turn": number, "role": role, "text": text, "edit": edit})
                size += len(text)
                if len(found) >= _BATCH_ROWS or size >= _BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, schema)

    id_type = rows.schema[id_col].dataType.simpleString()
    return _in_order(rows, id_col).mapInArrow(run, f"`{id_col}` {id_type}, turn long, role string, text string, edit string")
