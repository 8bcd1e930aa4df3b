"""Sharding by a hierarchical weighted hash tree.

A document descends from region to rack to shard. At each level every child draws a
number from the document's key, stretched by the child's weight, and the best draw wins.
If a weight changes, only documents that this subtree gains or loses move: all other
draws stay as they were.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Shard number to weight, by rack, by region.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def even_tree(shards: int, shards_per_rack: int = 4, racks_per_region: int = 2) -> dict:
    """A tree of equally heavy shards, numbered from 0, filled rack by rack."""
    tree: dict = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(f"region{rack // racks_per_region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def with_new_shard(tree: Tree, weight: float = 1.0) -> dict:
    """``tree`` and one more shard, in a region of its own.

    In a region of its own the new shard is all that a document can reach there, so the
    documents that move are exactly those that it takes.
    """
    shard = 1 + max((s for racks in tree.values() for shards in racks.values() for s in shards), default=-1)
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else node


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard (int) that ``tree`` gives a key; children without weight get none."""
    children: dict[str, list[tuple[str, float]]] = {}

    def list_children(path: str, node: Mapping) -> int:
        weighted = [(f"{path}/{name}", _weight(child), child) for name, child in node.items() if _weight(child) > 0]
        children[path] = [(name, weight) for name, weight, _ in weighted]
        return 1 + max((list_children(name, child) for name, _, child in weighted if isinstance(child, Mapping)), default=0)

    levels = list_children("", tree)
    if not children[""]:
        raise ValueError("every shard has weight 0")
    entry = lambda name, weight: F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"))
    below = F.create_map(*[part for path, nodes in children.items() for part in (F.lit(path), F.array(*[entry(*n) for n in nodes]))])

    def draw(child: Column) -> Column:
        # Uniform in (0, 1), from 52 bits of the hash; -log(u) / weight is the least of all
        # children's with a chance in proportion to the weight.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 12) + 0.5) / float(1 << 52)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    path = F.lit("")
    for _ in range(levels):
        path = F.array_min(F.transform(F.element_at(below, path), draw))["name"]
    return F.substring_index(path, "/", -1).cast("int")


def with_slots(rows: DataFrame, shard_col: str, key_col: str, parts: int = 256) -> DataFrame:
    """``rows`` with a column ``slot``: numbers without gaps from 0 within each shard.

    A shard's rows are counted and numbered in ``parts`` parts by a hash of the key, so
    that no shard has to pass through one task. Only shards times parts rows are broadcast.
    Columns of ``rows`` may have any names but ``slot``.
    """
    part = F.pmod(F.xxhash64(key_col), F.lit(parts))
    before = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(F.col(shard_col).alias("of"), part.alias("part"))
        .agg(F.count("*").alias("rows"))
        .select("of", F.col("part").alias("of_part"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    )
    within = Window.partitionBy(shard_col, part).orderBy(key_col)
    numbered = rows.select(
        F.struct(*[rows[name] for name in rows.columns]).alias("row"), F.col(shard_col).alias("own"), part.alias("own_part"),
        F.row_number().over(within).alias("number"),
    )
    joined = numbered.join(F.broadcast(starts), F.col("own").eqNullSafe(F.col("of")) & (F.col("own_part") == F.col("of_part")))
    return joined.select("row.*", (F.col("first") + F.col("number") - 1).alias("slot"))


def assign_shards(docs: DataFrame, tree: Tree, key_col: str = "doc_id", shard_col: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row's key.

    Equal keys, also repeated rows, share a shard, and so do rows without a key. Texts
    play no part, so null, empty and very long ones are placed like any other.
    """
    return docs.withColumn(shard_col, shard_of(F.col(key_col), tree))
