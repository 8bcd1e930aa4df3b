"""Packing tokenised documents into fixed-length training sequences at balanced cost.

A sequence's cost is estimated as linear in its tokens plus quadratic in the length of
each piece, the part that attention adds. Documents are taken longest first, each to
the cheapest sequence that still has room for all of it; one that fits nowhere is cut to
fill the roomiest sequence. Work is split into windows of a bounded number of tokens
inside each input partition: nothing is shuffled, memory does not grow with the
partition, and each window leaves at most one sequence partly filled.
"""

from __future__ import annotations

import heapq
import re
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Tokens packed together; 2,048 sequences of 2,048 tokens.
WINDOW_TOKENS = 1 << 22
#: Cost of a token, and of a pair of tokens that attend to each other.
TOKEN_COST, PAIR_COST = 1.0, 1 / 1024
_ID_BYTES = 4
_CACHED_WORDS = 600_000
#: Read as white space by Python but as symbols by tokenizers.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space and never join words, a text's ids are those of
    its words in turn, so each distinct word is tokenised once. Words of plain letters,
    alone or before punctuation, go straight to the tokenizer's model; all others take
    its whole pipeline.
    """

    _PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*$%&]*)")

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        plain = self._PLAIN.fullmatch(word)
        if not plain:
            value = self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif plain[2]:
            value = self[plain[1]] + self._ids(self.model.tokenize(plain[2]))
        else:
            low = word.lower()
            value = self._ids(self.model.tokenize(low if word.isascii() else low.translate(self.letters)))
        self[word] = value
        return value

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def _ids(self, tokens: list) -> bytes:
        return self._packed([t.id for t in tokens])

    def encode(self, text: str) -> bytes:
        if _SEPARATORS.search(text):
            return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, text.split()))


def pack(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` of documents of these lengths.

    Full-capacity pieces of long documents take a sequence each. The rest go longest
    first to the cheapest of the fewest sequences that can hold them.
    """
    pieces, sequences, rest = [], 0, []
    for document, length in enumerate(lengths):
        start = 0
        while length - start >= capacity:
            pieces.append((document, start, capacity, sequences, 0))
            start, sequences = start + capacity, sequences + 1
        if length > start:
            rest.append((start - length, document, start))
    heapq.heapify(rest)
    needed = -(-sum(-r[0] for r in rest) // capacity)
    # Open sequences, cheapest first, have room for the document at hand. Documents only
    # get shorter, so these stay open until used; waiting ones, roomiest first, open
    # once a document fits.
    ready = [(0.0, sequences + i, 0) for i in range(needed)]
    waiting: list[tuple[int, float, int]] = []
    while rest:
        missing, document, start = heapq.heappop(rest)
        length = -missing
        while waiting and capacity - waiting[0][0] >= length:
            used, cost, number = heapq.heappop(waiting)
            heapq.heappush(ready, (cost, number, used))
        if ready:
            cost, number, used = heapq.heappop(ready)
            part = length
        else:
            used, cost, number = heapq.heappop(waiting)
            part = capacity - used
            heapq.heappush(rest, (part - length, document, start + part))
        pieces.append((document, start, part, number, used))
        if used + part < capacity:
            heapq.heappush(waiting, (used + part, cost + TOKEN_COST * part + PAIR_COST * part * part, number))
    return pieces


_PIECE_COLUMNS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    with_ids: bool = False,
) -> DataFrame:
    """Pack every document, followed by the token ``end_id``, into sequences of ``capacity`` tokens.

    Returns one row per piece: ``id_col``, ``start`` (tokens of its document before it),
    ``length``, ``ids_crc32`` (of the piece's ids as little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence, without
    gaps from 0) and, if asked for, the ``ids`` themselves as such bytes.

    The tokenizer file must drop white space and be readable on every node. A null text
    counts as empty and gives a piece that holds only ``end_id``; rows without an id and
    repeated rows are packed like any other. An empty table gives no pieces.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"`{id_col}` {id_type}", *(f"{name} long" for name in _PIECE_COLUMNS), *(["ids binary"] * with_ids)])
    end = end_id.to_bytes(_ID_BYTES, "little")

    def piece_rows(window: list[tuple], sequences: int) -> tuple[pa.RecordBatch, int]:
        """The pieces of ``(id, tokens)`` documents, numbered from ``sequences``, and the next number."""
        lengths = [len(tokens) // _ID_BYTES for _, tokens in window]
        pieces = sorted(pack(lengths, capacity), key=lambda piece: piece[3:])
        document, start, length, number, offset = map(list, zip(*pieces))
        parts = [window[d][1][s * _ID_BYTES : (s + n) * _ID_BYTES] for d, s, n in zip(document, start, length)]
        numbers = (start, length, map(zlib.crc32, parts), map(lengths.__getitem__, document), (sequences + n for n in number), offset)
        columns = [pa.array([window[d][0] for d in document], id_arrow), *(pa.array(list(c), pa.int64()) for c in numbers)]
        names = [id_col, *_PIECE_COLUMNS]
        if with_ids:
            columns.append(pa.array(parts, pa.binary()))
            names.append("ids")
        return pa.RecordBatch.from_arrays(columns, names), sequences + number[-1] + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sequences, window, size = WordIds(tokenizer_path), None, [], 0
        for batch in batches:
            ids, texts, partitions = batch.columns
            for doc_id, text in zip(ids.to_pylist(), texts):
                tokens = words.encode(text.as_py() or "") + end
                window.append((doc_id, tokens))
                size += len(tokens) // _ID_BYTES
                if size >= WINDOW_TOKENS:
                    out, sequences = piece_rows(window, partitions[0].as_py() << 36 if sequences is None else sequences)
                    window, size = [], 0
                    yield out
        if window:
            yield piece_rows(window, partitions[0].as_py() << 36 if sequences is None else sequences)[0]

    rows = docs.select(id_col, F.col(text_col).alias("text"), F.spark_partition_id().cast("long").alias("partition"))
    id_arrow = to_arrow_type(rows.schema[0].dataType)
    return rows.mapInArrow(run, schema)
