"""Secrets in text: fixed patterns, and formats learned by grammar inference.

Values that the patterns find are labelled credentials. Their prefix tree is turned into
a probabilistic automaton by merging states whose continuations do not differ beyond
chance. All other long tokens are then scored by how likely the automaton makes their
format, and those as likely as known credentials are reported as well.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct labelled credentials per kind that formats are learned from.
TRAIN_VALUES = 400
KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Long tokens with a digit are candidates for learned formats. Each is tried from its first
#: character only, so that long runs without a digit take linear time.
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
#: Confidence of the test that tells two states apart, and the chance of an unseen step.
_ALPHA, _UNSEEN = 0.05, 1e-4


def known_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` of the fixed patterns, in the order of ``KINDS``."""
    found = [("assign", *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]


def candidates(text: str, known: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Long tokens with a digit that no known secret overlaps, found by going through both in text order."""
    found, spans, reached = [], sorted((start, end) for _, start, end, _ in known), 0
    position = 0
    for m in _TOKEN.finditer(text):
        while position < len(spans) and spans[position][0] < m.end():
            reached = max(reached, spans[position][1])
            position += 1
        if reached <= m.start():
            found.append(("format", *m.span(), m[0]))
    return found


def symbols(value: str) -> str:
    """The format of a value: digits, a-f, other small and capital letters become classes."""
    return "".join("9" if c.isdigit() else "f" if "a" <= c <= "f" else "a" if c.islower() else "A" if c.isupper() else c for c in value)


class _State:
    def __init__(self):
        self.seen, self.ends, self.steps = 0, 0, {}


def _differ(a: _State, b: _State) -> bool:
    """Whether two states end or go on with frequencies that differ beyond chance."""
    bound = math.sqrt(0.5 * math.log(2 / _ALPHA)) * (a.seen**-0.5 + b.seen**-0.5)
    if abs(a.ends / a.seen - b.ends / b.seen) > bound:
        return True
    share = lambda state, symbol: state.steps[symbol][0] / state.seen if symbol in state.steps else 0.0
    return any(abs(share(a, s) - share(b, s)) > bound for s in a.steps.keys() | b.steps.keys())


def _compatible(a: _State, b: _State) -> bool:
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        if _differ(a, b):
            return False
        pairs += [(a.steps[s][1], b.steps[s][1]) for s in a.steps.keys() & b.steps.keys()]
    return True


def _fold(into: _State, tree: _State) -> None:
    """Add a subtree's counts to a state and its successors."""
    pairs = [(into, tree)]
    while pairs:
        a, b = pairs.pop()
        a.seen, a.ends = a.seen + b.seen, a.ends + b.ends
        for symbol, (count, after) in b.steps.items():
            if symbol in a.steps:
                pairs.append((a.steps[symbol][1], after))
                a.steps[symbol][0] += count
            else:
                a.steps[symbol] = [count, after]


def infer_automaton(values: list[str]) -> list[tuple[float, dict[str, tuple[float, int]]]]:
    """States as ``(log chance to end, {symbol: (log chance, next state)})``; the first is the start."""
    root = _State()
    for value in values:
        state = root
        for symbol in symbols(value):
            state.seen += 1
            step = state.steps.setdefault(symbol, [0, _State()])
            step[0] += 1
            state = step[1]
        state.seen, state.ends = state.seen + 1, state.ends + 1
    kept, position = [root], 0
    while position < len(kept):
        state = kept[position]
        for symbol in sorted(state.steps):
            after = state.steps[symbol][1]
            if any(after is k for k in kept):
                continue
            same = next((k for k in kept if _compatible(k, after)), None)
            if same is None:
                kept.append(after)
            else:
                state.steps[symbol][1] = same
                _fold(same, after)
                position = -1  # the merge may have given earlier states new steps
                break
        position += 1
    number = {id(state): i for i, state in enumerate(kept)}
    log = lambda count, seen: math.log(max(count / seen, _UNSEEN)) if seen else math.log(_UNSEEN)
    return [(log(k.ends, k.seen), {s: (log(n, k.seen), number[id(t)]) for s, (n, t) in k.steps.items()}) for k in kept]


def likelihood(automaton: list, value: str) -> float:
    """Mean log-likelihood per symbol; a step the automaton lacks counts as nearly impossible."""
    total, state = 0.0, 0
    for symbol in symbols(value):
        chance, state = automaton[state][1].get(symbol, (math.log(_UNSEEN), state))
        total += chance
    return (total + automaton[state][0]) / (len(value) + 1)


def learn_formats(values: list[str]) -> tuple[list, float]:
    """An automaton, and the likelihood that 99 of 100 credentials held out from it reach.

    Fewer than 20 values are too few to learn from: the bar is then infinite.
    """
    if len(values) < 20:
        return [], math.inf
    held = sorted(likelihood(automaton, v) for automaton in [infer_automaton(values[::2])] for v in values[1::2])
    return infer_automaton(values), held[len(held) // 100]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans``, the secrets of every whole text.

    ``spans`` is an array of ``kind`` (see ``KINDS``), ``start``, ``end`` (code points, end
    exclusive) and ``value``, by start and then kind. The first three kinds are fixed
    patterns, "format" marks tokens in a learned format. Null and empty texts have no
    spans; repeated rows and missing ids are kept as they are; an empty table gives none.
    """
    array = "array<struct<kind: string, start: int, end: int, value: string>>"

    @F.pandas_udf(f"known {array}, open {array}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        as_rows = lambda spans: [dict(zip(("kind", "start", "end", "value"), s)) for s in spans]
        for texts in batches:
            known = [known_secrets(t or "") for t in texts]
            rest = [candidates(t or "", k) for t, k in zip(texts, known)]
            yield pd.DataFrame({"known": map(as_rows, known), "open": map(as_rows, rest)})

    # One pass over the texts; learning and scoring need only the few values found.
    found = docs.select(F.col(id_col).alias("id"), find(F.col(text_col)).alias("found")).select("id", "found.*").checkpoint()
    values = found.select(F.explode("known").alias("s")).select("s.kind", "s.value").distinct()
    labelled = []
    for kind in KINDS[:3]:
        sample = values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(TRAIN_VALUES)
        labelled += [r.value for r in sample.collect()]
    automaton, bar = learn_formats(labelled)

    @F.pandas_udf(array)
    def add_likely(known: pd.Series, rest: pd.Series) -> pd.Series:
        likely = lambda s: automaton and likelihood(automaton, s["value"]) >= bar
        return pd.Series([
            sorted([*k, *filter(likely, r)], key=lambda s: (s["start"], KINDS.index(s["kind"]))) for k, r in zip(known, rest)
        ], dtype="object")

    return found.select(F.col("id").alias(id_col), add_likely("known", "open").alias("spans"))
