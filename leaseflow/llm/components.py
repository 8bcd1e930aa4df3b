"""Connected components of a link table, by alternating star contraction.

Each round rewires links towards the smallest neighbour; the number of rounds grows
with the logarithm of the longest chain. Every step is an aggregation followed by a
join with its written result, so no node's links have to meet in one task: partial
aggregation shrinks a hub before the shuffle, and adaptive execution can split its join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.select("high", "low").union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")).checkpoint()
    larger = both.where("other > node").join(least, "node")
    return larger.select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("root")).checkpoint()
    smaller = links.join(least, "high").where("low > root").select("low", "root")
    return smaller.union(least.select("high", "root")).toDF("high", "low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) of every node that has a link.

    ``links`` holds two long columns, in any order and direction; loops and nulls are
    left out. Nodes without links are not returned: each is its own component.
    """
    a, b = (F.col(name) for name in links.columns[:2])
    links = (
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    )

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    before, now = None, state(links)
    while now != before:
        links = _small_star(_large_star(links).checkpoint()).checkpoint()
        before, now = now, state(links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct()
    )
