"""Near-duplicate texts by SimHash fingerprints and pigeonring filtering.

The 64 bits are cut into ``2 * max_bits + 1`` segments on a ring. If two fingerprints
differ in at most ``max_bits`` bits, some start on the ring has every chain of
consecutive segments within its proportional share of that budget. The first two
segments of such a chain share a budget below one bit, so they are equal: they are the
join key. The budgets of the longer chains then discard pairs before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseflow.llm.components import connected_components
from leaseflow.llm.joins import sized

BITS = 64
#: Buckets with more fingerprints than this are not compared pair by pair.
PAIRED_BUCKET = 128
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of ``text`` over shingles of ASCII-lower-cased words.

    A bit is set if over half of the shingles' XXH64 values have it. A text with fewer
    words than a shingle counts as one shingle; one without words gives zero.
    """
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), _CHUNK):
        part = hashes[start : start + _CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column, as a long."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def ring_masks(max_bits: int) -> list[list[int]]:
    """For each start on the ring, the masks of its chains of 1, 2, ... segments."""
    segments = 2 * max_bits + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    single = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(segments)]
    return [
        [_signed(sum(single[(start + j) % segments] for j in range(length))) for length in range(1, segments + 1)]
        for start in range(segments)
    ]


def _middle_values(value: Column, max_bits: int) -> Column:
    """Keys that two fingerprints share exactly if they differ in at most ``max_bits`` bits.

    Values half way between two fingerprints are within half the distance of both. For
    an odd distance, one position is blanked first.
    """
    bits = [F.lit(_signed(1 << i)) for i in range(BITS)]
    blanks = [F.struct(F.lit(-1).alias("blank"), value.alias("value"))]
    if max_bits % 2:
        blanks = [
            F.struct(F.lit(i).alias("blank"), value.bitwiseAND(F.lit(~_signed(1 << i))).alias("value"))
            for i in range(BITS)
        ]
    if max_bits < 2:
        return F.array(*blanks)
    flips = F.array(F.lit(0).cast("long"), *bits)
    return F.flatten(
        F.transform(
            F.array(*blanks),
            lambda b: F.array_distinct(F.transform(
                flips,
                lambda f: F.struct(
                    b["blank"].alias("blank"),
                    F.when((b["blank"] >= 0) & (F.getbit(f, F.greatest(b["blank"], F.lit(0))) == 1), b["value"])
                    .otherwise(b["value"].bitwiseXOR(f)).alias("value"),
                ),
            )),
        )
    )


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links that join all distinct fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one column ``fp`` of distinct longs. Returns ``a`` and ``b``. The links
    connect the same fingerprints as all close pairs do; in crowded buckets, where most
    pairs would be listed, each fingerprint is instead linked through the values half
    way to its neighbours, which is as exact and takes a fixed number of rows each.
    """
    if not 0 < max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    masks = ring_masks(max_bits)
    segments = len(masks)
    keyed = prints.select(
        "fp",
        F.explode(
            F.array(*[
                F.struct(F.lit(i).alias("start"), F.col("fp").bitwiseAND(F.lit(chains[1])).alias("key"))
                for i, chains in enumerate(masks)
            ])
        ).alias("chain"),
    ).select("fp", "chain.start", "chain.key")
    sizes = keyed.groupBy("start", "key").agg(F.count("*").alias("size")).where("size > 1").checkpoint()
    shared = keyed.join(sizes, ["start", "key"]).checkpoint()

    paired = shared.where(F.col("size") <= PAIRED_BUCKET).select("start", "key", "fp")
    other = paired.withColumnRenamed("fp", "fp2")
    differ = F.col("fp").bitwiseXOR(F.col("fp2"))
    within = F.col("fp") < F.col("fp2")
    for length in range(3, segments + 1):
        mask = F.element_at(F.array(*[F.lit(chains[length - 1]) for chains in masks]), F.col("start") + 1)
        within &= F.bit_count(differ.bitwiseAND(mask)) <= length * max_bits // segments
    pairs = paired.join(other, ["start", "key"]).where(within).select(F.col("fp").alias("a"), F.col("fp2").alias("b"))

    crowded = shared.where(F.col("size") > PAIRED_BUCKET).select("fp").distinct()
    middles = crowded.select("fp", F.explode(_middle_values(F.col("fp"), max_bits)).alias("middle"))
    meeting = middles.groupBy("middle").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    stars = meeting.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a != b")
    return pairs.union(stars).distinct()


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Fingerprint and near-duplicate class of every document.

    Returns ``id_col``, ``fingerprint`` (long) and ``component_id``, the smallest id among
    the documents reachable over links of at most ``max_bits`` differing bits. Null,
    empty and blank texts have fingerprint zero and are linked like any other. Rows
    without an id belong to their class but never name it: ``component_id`` is null if
    no row of the class has one. Repeated rows are one document with one answer.
    """
    prints = docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("least")).checkpoint()
    classes = connected_components(near_links(distinct.select("fp"), max_bits))
    labelled = distinct.join(classes.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component")
    )
    names = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    # Written out so that the join below can split a fingerprint that many documents share.
    named = labelled.join(names, "component").select("fp", "component_id").checkpoint()
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` with only the document that names each near-duplicate class; columns unchanged.

    Rows without an id stay, as nothing tells them from the named document.
    """
    found = near_copies(docs, id_col, text_col, shingle_words, max_bits)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("gone_id")).distinct()
    dropped = sized(dropped)
    return docs.join(dropped, docs[id_col] == dropped["gone_id"], "left_anti")
