"""Customers who may be registered twice, found by comparing names.

Two names are similar if they share most of their pieces of three successive characters.
Names with the same pieces, such as those that repeat a phrase more or less often, are
compared as one. Similar names must also share some of their rarest pieces, so only names
with such a choice of pieces in common are compared, and no pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseflow.operators.skew import join_splitting_hot_keys

PIECE = 3
# Piece counts are kept for this many groups of pieces, so that they can always be broadcast.
USE_GROUPS = 1 << 16
# Names with more pieces than this are matched by two shared pieces instead of three, which
# keeps the number of choices small.
LONG_NAME = 40
# Pieces are also kept as bits of this many 64-bit numbers, to tell most different names apart without their pieces.
BIT_WORDS = 4


def compared_name(name: Column) -> Column:
    """A name in lower case, trimmed, with single spaces."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def _pieces(name: Column) -> Column:
    """The different pieces of a name; a shorter name is one piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(name) - PIECE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(name, at, F.lit(PIECE))))


def _piece_sets(customers: DataFrame) -> DataFrame:
    """The different sets of pieces of all names, numbered, each with its ``names`` and their numbers of customers.

    To be stored before use, so that every set keeps its number.
    """
    names = customers.groupBy("name").agg(F.count("*").alias("customers")).withColumn("pieces", F.array_sort(_pieces(F.col("name"))))
    sets = names.groupBy("pieces").agg(F.collect_list(F.struct("name", "customers")).alias("names"))
    return sets.select(F.monotonically_increasing_id().alias("id"), "pieces", F.size("pieces").alias("size"), "names")


def _keyed(ranked: DataFrame, last: Column, counts: Column) -> DataFrame:
    """``ranked`` without its pieces, with a ``key`` for every choice of two or three (``counts``) of the rarest ones.

    Choices are made among the first ``last`` pieces, to which the number chosen is added.
    """
    rows = ranked.withColumn("count", F.explode(F.array_compact(counts))).withColumn("last", (last + F.col("count")).cast("int"))
    rows = rows.withColumn("pieces", F.transform(F.slice("pieces", 1, F.col("last")), lambda piece: F.xxhash64(piece)))
    rows = rows.withColumn("last", F.size("pieces"))
    rows = rows.withColumn("a", F.explode(F.sequence(F.lit(1), F.col("last") - F.col("count") + 1)))
    rows = rows.withColumn("b", F.explode(F.sequence(F.col("a") + 1, F.col("last") - F.col("count") + 2)))
    third = F.when(F.col("count") == 3, F.sequence(F.col("b") + 1, F.col("last"))).otherwise(F.array(F.lit(None).cast("int")))
    rows = rows.withColumn("c", F.explode(third))
    key = F.xxhash64("count", *[F.get("pieces", F.col(at) - 1) for at in "abc"])
    return rows.select("id", "size", "bits", key.alias("key"))


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs ``id``, ``similar_id`` of different ``sets`` of pieces that may share at least 0.8 of them, each pair once.

    Two similar sets of m and n pieces, m <= n, have at least 4 / 9 of m + n in common, and
    at least 4 / 5 of n. So among the first m / 9 + k pieces of the smaller and the first
    n / 5 + k of the larger one, rarest first, they have k in common. Sets of fewer than
    four pieces are similar to no other.
    """
    pieces = sets.where("size >= 4").select("id", "size", F.explode("pieces").alias("piece")).withColumn("hash", F.xxhash64("piece"))
    pieces = pieces.withColumn("group", F.pmod("hash", F.lit(USE_GROUPS)))
    uses = pieces.groupBy("group").agg(F.count("*").alias("uses"))
    rarest_first = F.transform(F.sort_array(F.collect_list(F.struct("uses", "piece"))), lambda use: use["piece"])
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("hash", F.lit(64)).cast("int"))
    word = F.pmod(F.shiftright("hash", 6), F.lit(BIT_WORDS))
    bits = F.struct(*[F.bit_or(F.when(word == n, bit).otherwise(F.lit(0).cast("long"))).alias(f"w{n}") for n in range(BIT_WORDS)])
    ranked = pieces.join(F.broadcast(uses), "group").groupBy("id", "size").agg(rarest_first.alias("pieces"), bits.alias("bits"))
    size = F.col("size")
    three, two = F.when(size <= LONG_NAME, 3), F.when(size >= int(LONG_NAME * 0.8), 2)
    smaller = _keyed(ranked, F.floor(size / 9), F.array(three, two))
    larger = _keyed(ranked, F.floor(size / 5), F.array(F.when(size <= LONG_NAME, 3).otherwise(2)))
    larger = larger.select(F.col("id").alias("similar_id"), F.col("size").alias("other_size"), F.col("bits").alias("other_bits"), "key")
    ordered = (F.col("size") < F.col("other_size")) | ((F.col("size") == F.col("other_size")) & (F.col("id") < F.col("similar_id")))
    # Every differing bit stands for a piece that only one of the two has, at most a ninth of m + n.
    differing = sum(F.bit_count(F.col(f"bits.w{n}").bitwiseXOR(F.col(f"other_bits.w{n}"))) for n in range(BIT_WORDS))
    close = (size * 5 >= F.col("other_size") * 4) & (differing * 9 <= size + F.col("other_size"))
    return smaller.join(larger, "key").where(ordered & close).select("id", "similar_id").distinct()


def _similar_pairs(sets: DataFrame) -> DataFrame:
    """Pairs ``id``, ``similar_id`` of different ``sets`` that share at least 0.8 of their pieces, each pair once."""
    others = sets.select(F.col("id").alias("similar_id"), F.col("pieces").alias("other_pieces"))
    both = _candidates(sets).join(sets.select("id", "pieces"), "id").join(others, "similar_id")
    counted = both.withColumn("shared", F.size(F.array_intersect("pieces", "other_pieces")))
    counted = counted.withColumn("all", F.size("pieces") + F.size("other_pieces") - F.col("shared"))
    return counted.where(F.col("shared") * 5 >= F.col("all") * 4).select("id", "similar_id", (F.col("shared") / F.col("all")).alias("similarity"))


def duplicate_customers(borrowers: DataFrame) -> DataFrame:
    """One row per customer and similar name that at least one other customer has, the own name included.

    Names are compared once each, however many customers have them. Customers without a
    name are left out.
    """
    customers = borrowers.select("customer_id", compared_name(F.col("customer_name")).alias("name")).where("name != ''")
    sets = _piece_sets(customers).checkpoint()
    pairs = _similar_pairs(sets.select("id", "pieces", "size"))
    there, back = F.struct("id", "similar_id"), F.struct(F.col("similar_id").alias("id"), F.col("id").alias("similar_id"))
    both_ways = pairs.select(F.inline(F.array(there, back)), "similarity")
    same = sets.select("id", F.col("id").alias("similar_id"), F.lit(1.0).alias("similarity"))
    named = sets.select("id", F.inline("names"))
    others = named.select(F.col("id").alias("similar_id"), F.col("name").alias("similar_name"), F.col("customers").alias("other_customers"))
    links = both_ways.unionByName(same).join(named, "id").join(others, "similar_id")
    links = links.withColumn("other_customers", F.col("other_customers") - (F.col("name") == F.col("similar_name")).cast("long"))
    links = links.where("other_customers > 0").select("name", "similar_name", "similarity", "other_customers").checkpoint()
    return join_splitting_hot_keys(customers, links, "name").select(
        "customer_id", "name", "similar_name", "similarity", "other_customers"
    )
