"""Exact de-duplication of texts by progressive refinement.

Rows are first told apart by length, then by a hash of their first characters; only
rows that still share both with another row have their whole text hashed. What one
level leaves for the next is a bitmap over slots, one bit for each slot that several rows
fall into. There are ``SLOTS_PER_ROW`` slots or more for each row, so few rows share one by
chance, and such a row only costs one more hash. The bitmap is broadcast: it takes one to
two bytes a row and at most ``MAX_SLOTS`` bits (128 MiB), which serves about 700
million rows before chance sharing makes most texts be hashed. No text is shuffled to find copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseflow.llm.joins import sized

SLOTS_PER_ROW = 8
MIN_SLOTS = 1 << 20
MAX_SLOTS = 1 << 30
PREFIX_CHARS = 256

#: Bits in each piece that ``bitmap_construct_agg`` builds.
_PIECE = 32_768


def folded(text: Column) -> Column:
    """``text`` with A-Z lower-cased and null read as empty."""
    return F.translate(
        F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def slot_count(rows: int) -> int:
    """Slots for a table of ``rows`` rows: a power of two between the two bounds."""
    return min(MAX_SLOTS, max(MIN_SLOTS, 1 << (SLOTS_PER_ROW * rows - 1).bit_length()))


def _shared(slots: DataFrame) -> DataFrame:
    """Bitmap of the values of ``slot`` that at least two rows have, in pieces."""
    shared = slots.groupBy("slot").agg(F.count("*").alias("n")).where("n > 1")
    bits = F.bitmap_construct_agg(F.pmod("slot", F.lit(_PIECE)))
    return shared.groupBy(F.expr(f"slot div {_PIECE}").alias("piece")).agg(bits.alias("bits"))


def _marked(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """``rows`` with ``open``: whether the bit of their ``slot`` is set."""
    rows = rows.withColumn("piece", F.expr(f"slot div {_PIECE}"))
    byte = F.expr(f"CAST(conv(hex(substring(bits, CAST(slot % {_PIECE} div 8 AS INT) + 1, 1)), 16, 10) AS INT)")
    is_set = F.expr("CAST(slot % 8 AS INT)")
    found = F.coalesce(F.getbit(byte, is_set) == 1, F.lit(False))
    return rows.join(F.broadcast(shared), "piece", "left").withColumn("open", found).drop("piece", "bits")


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[Column] = ()
) -> DataFrame:
    """Groups of texts that are equal after lower-casing A-Z, one output row per input row.

    Returns ``id_col``, ``keep_id`` (largest id of the group), ``group_size``, ``kept``,
    ``full_hash`` (null where an earlier level already set the row apart) and the
    ``carry`` expressions, evaluated on ``docs``.

    A null text equals the empty text. Rows without an id count in ``group_size``; they
    are kept only if no row of their group has an id. Rows that repeat an id with an
    equal text are one document and get the same answer. An empty table gives none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    length = F.octet_length(text)
    prefix = F.xxhash64(folded(F.substring(text, 1, PREFIX_CHARS)))

    slots = slot_count(docs.count())

    def slot(*keys: Column) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(slots)).alias("slot")

    by_length = _shared(docs.select(slot(length)))
    same_length = _marked(docs.select(slot(length), slot(length, prefix).alias("next")), by_length).where("open")
    by_prefix = _shared(same_length.select(F.col("next").alias("slot")))

    rows = docs.select(
        F.col(id_col).alias("id"),
        text.alias("text"),
        slot(length, prefix),
        F.struct(F.lit(0), *carry).alias("carried"),
    )
    rows = _marked(rows, by_prefix)
    hashed = rows.select(
        "id", "carried", F.when(F.col("open"), F.unhex(F.sha2(folded(F.col("text")), 256))).alias("full")
    ).checkpoint()

    # Written out before the join, so that adaptive execution sees two plain shuffles and
    # can split the partition of a text that a large part of all rows repeat.
    groups = (
        hashed.where("full is not null")
        .groupBy(F.col("full").alias("key"))
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("size"))
        .where("size > 1")
        .checkpoint()
    )
    # Rows already set apart get a key of their own instead of one shared null.
    key = F.coalesce(F.col("full"), F.xxhash64("id", F.lit("single")).cast("string").cast("binary"))
    found = hashed.withColumn("key", key).join(groups, "key", "left")
    keep_id = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("id")).alias("kept"),
        F.col("full").alias("full_hash"),
        *[F.col("carried")[name].alias(name) for name in hashed.schema["carried"].dataType.names[1:]],
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``exact_copies`` does not keep; columns unchanged."""
    length = F.octet_length(F.coalesce(F.col(text_col), F.lit("")))
    dropped = exact_copies(docs, id_col, text_col, carry=[length.alias("length")]).where(~F.col("kept"))
    gone = sized(dropped.select(F.col(id_col).alias("gone_id"), F.col("length").alias("gone_length"), F.array("full_hash").alias("gone_hash")))
    # Rows meet by id and length; only those that do have their text hashed again.
    same_text = F.array_contains(gone["gone_hash"], F.unhex(F.sha2(folded(docs[text_col]), 256)))
    own_length = F.octet_length(F.coalesce(docs[text_col], F.lit("")))
    return docs.join(gone, docs[id_col].eqNullSafe(gone["gone_id"]) & (own_length == gone["gone_length"]) & same_text, "left_anti")
