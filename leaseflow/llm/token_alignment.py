"""Alignment of the tokens of two tokenizers over the same texts.

Where tokens of both end at the same byte, a text falls into groups. Most groups are one
token of each with the same bytes; these are counted in a vector as long as the
vocabulary. Only pairs from irregular groups are shuffled. Neither tokenizer joins a word
to the white space or the punctuation behind it, so each distinct word is aligned once.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from leaseflow.storage import shared_dir

#: Pairs from irregular groups whose counts every task gets, the most frequent ones. Any other
#: pair has at most one in so many of all links, so that joining those leaves no large groups.
FREQUENT_PAIRS = 1 << 18
_CACHED_STRETCHES, _CACHED_LENGTH = 500_000, 64
#: Alignments are handed on once they hold so many bytes.
_BATCH_BYTES = 1 << 23
#: A stretch is white space and what follows up to the next white space. Carriage returns go with what is before them.
_STRETCH = re.compile(r"\s*\S+(?:\r\s*\S*)*+|\s+")
#: A plain word, and the parts of a stretch that are aligned on their own.
_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PARTS = re.compile(rf"(\n?)({_WORD.pattern})([.,;:!?]*)")
#: Pieces that would reach over the end of such a part.
_CROSSING = re.compile(r"[^▁\s](?!\r)[▁\s]|\n|[A-Za-zÀ-ÖØ-öø-ÿ][.,;:!?]")
#: A pair is held as one number: the first vocabulary's id times this, plus the second's.
_PAIR = 1 << 32


def byte_level_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves, the others follow from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(rest)}


class Aligner(dict):
    """Alignments of texts by a byte-level tokenizer (A) and a sentence-piece model (B).

    An alignment is ``(tokens of A, tokens of B, groups, group text, same, mixed)``: ``same``
    holds the A ids of one-to-one groups with equal bytes as 32-bit, ``mixed`` the pairs of
    all other links as 64-bit integers.
    """

    NOTHING = (0, 0, 0, b"", b"", b"")

    def __init__(self, a_path: str, b_path: str):
        super().__init__()
        import sentencepiece
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        letters = byte_level_characters()
        self.letters = {byte: letter for letter, byte in letters.items()}
        special = {n for n, token in self.a.get_added_tokens_decoder().items() if token.special}
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.a_bytes = [b"" if n in special else as_bytes(self.a.id_to_token(n)) for n in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(n) for n in range(self.b.vocab_size())]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(n) else piece.replace("▁", " ").encode() for n, piece in enumerate(pieces)
        ]
        # Of B ids with equal bytes the ordinary piece counts, not the single byte.
        ids = {token: n for want_byte in (True, False) for n, token in enumerate(self.b_bytes) if self.b.is_byte(n) == want_byte}
        self.same_b = [ids.get(token, -1) if token else -1 for token in self.a_bytes]
        self.shown = [str(n) for n in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.splits = not any(_CROSSING.search(piece) for piece in pieces)

    def _a_ids(self, stretch: str) -> list[int]:
        if _WORD.fullmatch(stretch):  # goes to the tokenizer's model as it is
            return [t.id for t in self.a.model.tokenize(stretch.encode().decode("latin-1").translate(self.letters))]
        return self.a.encode(stretch, add_special_tokens=False).ids

    def _b_ids(self, stretch: str) -> list[int]:
        """The model puts a space first; where there is none, a line break keeps that apart."""
        return self.b.encode(stretch[1:]) if stretch[0] == " " else self.b.encode(f"\n{stretch}")[2:]

    def _align(self, stretch: str) -> tuple | None:
        """The alignment of a text; nothing if a tokenizer changes its bytes."""
        a_ids, b_ids = self._a_ids(stretch), self._b_ids(stretch)
        a_tokens, b_tokens = [self.a_bytes[n] for n in a_ids], [self.b_bytes[n] for n in b_ids]
        if not b"".join(a_tokens) == b"".join(b_tokens) == stretch.encode():
            return None
        same, mixed, shown, i, j, first = array("i"), array("q"), [], 0, 0, 0
        a, b = a_ids[0], b_ids[0]
        a_end, b_end, a_group, b_group = len(a_tokens[0]), len(b_tokens[0]), self.shown[a], self.shown[b]
        while True:
            mixed.append(a * _PAIR + b)
            if a_end < b_end:
                i += 1
                a = a_ids[i]
                a_end += len(a_tokens[i])
                a_group += "," + self.shown[a]
            elif b_end < a_end:
                j += 1
                b = b_ids[j]
                b_end += len(b_tokens[j])
                b_group += "," + self.shown[b]
            else:
                shown.append(f"{a_group}|{b_group}")
                if len(mixed) == first + 1 and self.same_b[a] == b:
                    mixed.pop()
                    same.append(a)
                i, j, first = i + 1, j + 1, len(mixed)
                if i == len(a_ids):
                    return i, j, len(shown), ";".join(shown).encode(), same.tobytes(), mixed.tobytes()
                a, b = a_ids[i], b_ids[j]
                a_end, b_end, a_group, b_group = a_end + len(a_tokens[i]), b_end + len(b_tokens[j]), self.shown[a], self.shown[b]

    @staticmethod
    def _joined(found: list[tuple]) -> tuple:
        a, b, groups, shown, same, mixed = zip(*found)
        return sum(a), sum(b), sum(groups), b";".join(shown), b"".join(same), b"".join(mixed)

    def __missing__(self, stretch: str) -> tuple | None:
        parts = _PARTS.fullmatch(stretch)
        if parts and parts[2] != stretch:
            found = [self[part] for part in parts.groups() if part]
            return None if None in found else self._joined(found)
        found = self._align(stretch)
        if len(stretch) <= _CACHED_LENGTH:
            if len(self) >= _CACHED_STRETCHES:
                self.clear()
            self[stretch] = found
        return found

    def text(self, text: str | None) -> tuple:
        """The alignment of a space and ``text``; no tokens if it is empty or a tokenizer changes its bytes."""
        if not text:
            return self.NOTHING
        found = list(map(self.__getitem__, _STRETCH.findall(f" {text}"))) if self.splits else [None]
        return self._align(f" {text}") or self.NOTHING if None in found else self._joined(found)


@lru_cache(maxsize=1)
def shared_aligner(a_path: str, b_path: str) -> Aligner:
    """The aligner last used in this process, so that the tasks that follow each other in it share what it learned."""
    return Aligner(a_path, b_path)


def _aligned(docs: DataFrame, a_path: str, b_path: str, id_col: str, text_col: str) -> DataFrame:
    """The alignment of every document with a row number, written out so that texts are tokenised only once."""
    counts = ("n_a", "n_b", "n_groups")
    schema = pa.schema({
        "id": to_arrow_type(docs.schema[id_col].dataType), **dict.fromkeys(counts, pa.int64()),
        "groups": pa.string(), "same": pa.binary(), "mixed": pa.binary(),
    })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(a_path, b_path)
        for batch in batches:
            found, size = [], 0
            for key, text in zip(*batch.columns):
                *sizes, shown, same, mixed = aligner.text(text.as_py())
                found.append((key.as_py(), *sizes, hashlib.sha256(shown).hexdigest() if shown else "", same, mixed))
                size += len(same) + len(mixed)
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)
                    found, size = [], 0
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, n_a long, n_b long, n_groups long, groups string, same binary, mixed binary")
    path = f"{shared_dir(docs.sparkSession)}/alignments-{uuid.uuid4().hex}"
    rows.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def link_counts(aligned: DataFrame, same_b: list[int]) -> DataFrame:
    """How many links of all documents hold each ``pair`` of ids, as ``n``, and whether no other pair of its B id has more, as ``best``.

    ``same_b`` gives the B id with the same bytes as each A id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixed, size = [], 0
        same = np.zeros(len(same_b), dtype=np.int64)
        rows = lambda pairs, counts: pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(counts, pa.int64())], ["pair", "n"])
        for batch in batches:
            for regular, irregular in zip(*batch.columns):
                same += np.bincount(np.frombuffer(regular.as_buffer(), np.int32), minlength=len(same))
                mixed.append(irregular.as_py())
                size += len(mixed[-1])
                if size >= _BATCH_BYTES:
                    yield rows(*np.unique(np.frombuffer(b"".join(mixed), np.int64), return_counts=True))
                    mixed, size = [], 0
        yield rows(*np.unique(np.frombuffer(b"".join(mixed), np.int64), return_counts=True))
        seen = np.flatnonzero(same)
        yield rows(seen * _PAIR + np.array(same_b)[seen], same[seen])

    counts = aligned.select("same", "mixed").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).checkpoint()
    b = F.pmod("pair", F.lit(_PAIR)).alias("b")
    most = counts.groupBy(b).agg(F.max("n").alias("most"))
    return counts.select("pair", "n", b).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how its tokens align, and how usual that is in the whole corpus.

    ``a_path`` is a byte-level tokenizer file, ``b_path`` a sentence-piece model that puts a
    space first; every node must be able to read both. ``n_links`` counts pairs of
    overlapping tokens. ``n_best`` counts those whose pair is the most frequent of its B id,
    ``count_sum`` adds up the frequencies of all. ``groups`` hashes the groups in text form.
    Null and empty texts, and those whose bytes a tokenizer changes, have zeros and an
    empty ``groups``. Repeated rows and missing ids are kept; an empty table gives no rows.
    """
    aligned = _aligned(docs, a_path, b_path, id_col, text_col)
    same_b = shared_aligner(a_path, b_path).same_b
    totals = link_counts(aligned, same_b).checkpoint()
    known = totals.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS).toPandas().sort_values("pair")
    table = docs.sparkSession.sparkContext.broadcast([known[name].to_numpy() for name in ("pair", "n", "best")])
    links = "struct<n_best: long, count_sum: long, rare: array<struct<pair: long, times: long>>>"

    @F.pandas_udf(links)
    def weigh(same: pd.Series, mixed: pd.Series) -> pd.DataFrame:
        pairs, n, best = table.value
        regular, found = np.arange(len(same_b)) * _PAIR + np.array(same_b), []
        for a_ids, others in zip(same, mixed):
            wanted = np.concatenate([regular[np.frombuffer(a_ids, np.int32)], np.frombuffer(others, np.int64)])
            wanted, times = np.unique(wanted, return_counts=True)
            at = np.searchsorted(pairs, wanted)
            frequent = pairs[np.minimum(at, len(pairs) - 1)] == wanted if len(pairs) else np.zeros(len(wanted), dtype=bool)
            at, often = at[frequent], times[frequent]
            rare = [{"pair": p, "times": t} for p, t in zip(wanted[~frequent].tolist(), times[~frequent].tolist())]
            found.append((int(often[best[at]].sum()) if len(at) else 0, int((often * n[at]).sum()) if len(at) else 0, rare))
        return pd.DataFrame(found, columns=["n_best", "count_sum", "rare"])

    weighed = aligned.select("row", weigh("same", "mixed").alias("links")).select("row", "links.*").checkpoint()
    # Each link to a rare pair is looked up by a join, then all are added to the document's sums.
    rare = weighed.select("row", F.inline("rare")).join(totals, "pair")
    parts = weighed.select("row", "n_best", "count_sum").unionByName(
        rare.select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("n") * F.col("times")).alias("count_sum"))
    )
    sums = parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    n_links = (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links")
    return aligned.join(sums, "row").select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", n_links, "n_best", "count_sum", "groups")
