"""Mixing sources by temperature, within limits on repetition or entropy.

Each source's share of the tokens is raised to an exponent between 0 (all sources alike)
and 1 (as found) and normalised. The exponent is the smallest that repeats no source too
often, or the one whose mix has a wanted entropy; it is found by narrowing an interval.
The weights are then realised as a schedule: every source is read in a fresh random order
per pass until its token budget is used up, and every block of the schedule takes from
each source the tokens that its weight allows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from leaseflow.llm.joins import sized

#: Exponents tried at once; each pass over the source totals narrows the interval so many times.
_TRIED = 32
_PASSES = 4
#: Parts in which a source's tokens are counted before they are numbered through.
_PARTS = 4096


def word_tokens(text: Column) -> Column:
    """An estimate of a text's tokens: one per four bytes and one that ends the document."""
    return F.floor(F.octet_length(F.coalesce(text, F.lit(""))) / 4) + 1


def fit_exponent(totals: DataFrame, max_repeats: float | None = None, entropy_share: float | None = None) -> float:
    """The exponent for token totals per source (column ``tokens``, one row per source).

    With ``max_repeats``: the smallest exponent at which no source is read more often
    than that when as many tokens are drawn as there are. With ``entropy_share``: the
    exponent whose weights have this share of the largest possible entropy; if even the
    shares as found are more even, 1. Only sums over all sources reach the Spark driver.
    """
    if (max_repeats is None) == (entropy_share is None):
        raise ValueError("give either max_repeats or entropy_share")
    total, least, sources = totals.agg(F.sum("tokens"), F.min("tokens"), F.count("*")).first()
    if not total or sources < 2:
        return 1.0
    log_share = F.log(F.col("tokens") / total)
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        tried = [low + (high - low) * i / _TRIED for i in range(1, _TRIED)]
        sums = totals.agg(
            *[F.sum(F.exp(log_share * a)) for a in tried], *[F.sum(F.exp(log_share * a) * log_share) for a in tried]
        ).first()
        step = (high - low) / _TRIED
        for exponent, norm, moment in zip(tried, sums[: _TRIED - 1], sums[_TRIED - 1 :]):
            repeats = (least / total) ** (exponent - 1) / norm
            entropy = math.log(norm) - exponent * moment / norm
            if repeats <= max_repeats if max_repeats is not None else entropy <= entropy_share * math.log(sources):
                high = exponent
                break
            low = exponent
        high = min(high, low + step)
    return high


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    max_repeats: float | None = 2.0,
    entropy_share: float | None = None,
    block_tokens: int = 1 << 20,
    seed: int = 17,
) -> DataFrame:
    """The mixed schedule: one row per reading of a document.

    Returns ``id_col``, ``source``, ``copy`` (0 for the first reading), ``tokens``, ``block``
    and ``place`` (order within the block, without gaps from 0). The schedule draws about
    as many tokens as ``docs`` has. A document is read if its source's order reaches it
    before the budget ends, so each source keeps its budget to within one document.

    A null source is a source of its own; null and empty texts count one token; rows
    that repeat or lack an id are documents like any other. An empty table gives no rows.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"),
        word_tokens(F.col(text_col)).alias("tokens"),
        F.xxhash64(text_col).alias("content"),
    ).checkpoint()
    totals = rows.groupBy("source").agg(F.sum("tokens").alias("tokens")).checkpoint()
    exponent = fit_exponent(totals, max_repeats, entropy_share)
    weight = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    norm, total = totals.agg(F.sum(weight), F.sum("tokens")).first()
    budgets = totals.select(
        "source", F.col("tokens").alias("source_tokens"), (weight / F.lit(norm or 1.0)).alias("weight")
    ).withColumn("budget", F.col("weight") * F.lit(float(total or 0)))

    copies = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("budget") / F.col("source_tokens")) - 1, F.lit(0)).cast("int"))
    order = ["source", "copy", "part"]
    drawn = (
        rows.join(budgets, "source")
        .withColumn("copy", F.explode(copies))
        .withColumn("draw", F.xxhash64("id", "content", "copy", F.lit(seed)))
        .withColumn("part", F.pmod("draw", F.lit(_PARTS)).cast("int"))
        # The join leaves a source in one place, which would do for what follows; deal its parts out.
        .repartition(*order)
    )
    # A document's place in its source's order: tokens of earlier parts, then of its own part.
    parts = drawn.groupBy(order).agg(F.sum("tokens").alias("part_tokens"))
    earlier = Window.partitionBy("source", "copy").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        *order, F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("part_start")
    )
    within = Window.partitionBy(order).orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        drawn.withColumn("inside", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
        .join(starts, order)
        .withColumn("position", F.col("copy") * F.col("source_tokens") + F.col("part_start") + F.col("inside"))
        .where("position < budget")
        .withColumn("block", F.floor(F.col("position") / (F.col("weight") * block_tokens)))
    )
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64("draw", "block"), "id", "copy")
    source = F.expr("CASE WHEN source <> '' THEN substring(source, 2) END").alias("source")
    return placed.select(
        F.col("id").alias(id_col), source, "copy", "tokens", "block", (F.row_number().over(shuffled) - 1).alias("place")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with each row as often as the mix reads it, possibly never; columns unchanged.

    Rows that share an id, or have none, all appear as often as the mix reads that id.
    """
    reads = mix_sources(docs, id_col, **options).groupBy(F.col(id_col).alias("read_id"))
    # Most documents are read once; those read more often or not at all are fewer to look up.
    counts = reads.agg(F.countDistinct("copy").cast("int").alias("reads"))
    every = docs.select(F.col(id_col).alias("id")).distinct()
    others = sized(every.join(counts, F.col("id").eqNullSafe(F.col("read_id")), "left").select("id", F.coalesce("reads", F.lit(0)).alias("reads")).where("reads <> 1"))
    row = F.struct(*[docs[name] for name in docs.columns]).alias("row")
    joined = docs.join(others, docs[id_col].eqNullSafe(others["id"]), "left")
    return joined.select(row, F.explode(F.array_repeat(F.lit(0), F.coalesce(others["reads"], F.lit(1))))).select("row.*")
