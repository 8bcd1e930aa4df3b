"""Shards follow weights, and only gained or lost documents move."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from leaseflow.llm.sharding import assign_shards, even_tree, shard_of, with_new_shard, with_slots


def shards(spark, tree, n=20_000):
    return {r.id: r.shard for r in spark.range(n).select("id", shard_of(F.col("id"), tree).alias("shard")).collect()}


@pytest.mark.parametrize("count", [1, 5, 16, 17])
def test_new_shard_takes_rows_only_into_itself(spark, count):
    tree = even_tree(count)
    for _ in range(2):
        grown = with_new_shard(tree)
        before, after = shards(spark, tree), shards(spark, grown)
        new = max(after.values())
        assert set(before.values()) == set(range(new))
        assert all(after[i] in (before[i], new) for i in before)
        assert abs(sum(s == new for s in after.values()) - 20_000 / (new + 1)) < 400
        tree = grown


def test_rows_follow_weights_and_moves_stay_in_changed_subtrees(spark):
    tree = {"a": {"r1": {0: 1.0, 1: 3.0}, "r2": {2: 2.0}}, "b": {"r3": {3: 2.0, 4: 0.0}}}
    before = shards(spark, tree)
    counts = Counter(before.values())
    assert counts[4] == 0 and all(abs(counts[s] - 20_000 * w / 8) < 400 for s, w in {0: 1, 1: 3, 2: 2, 3: 2}.items())
    tree["a"]["r1"] = {0: 2.0, 1: 2.0}  # the rack weighs as much as before
    after = shards(spark, tree)
    assert all(before[i] == after[i] or {before[i], after[i]} == {0, 1} for i in before)
    with pytest.raises(ValueError):
        shard_of(F.lit(1), {"a": {"r": {0: 0.0}}})


def test_slots_have_no_gaps(spark):
    rows = [(i, "x", 7) for i in range(500)] + [(None, None, 1)] * 3 + [(9, "x", 7)] * 2
    docs = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, part int"), even_tree(4))
    slots = defaultdict(list)
    for row in with_slots(docs, "shard", "doc_id", parts=8).collect():
        slots[row.shard].append(row.slot)
    assert sum(map(len, slots.values())) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert with_slots(docs.limit(0), "shard", "doc_id").count() == 0


def test_slots_whatever_the_columns_are_called(spark):
    names = ["id", "shard", "first", "number", "own_part", "of", "row"]
    rows = spark.createDataFrame([(n, n % 3 if n % 4 else None, *"abcde") for n in range(100)], "id long, shard int, " + ", ".join(f"{x} string" for x in names[2:]))
    found = with_slots(rows, "shard", "id", parts=4)
    assert found.columns == [*names, "slot"] and found.count() == 100
    slots = defaultdict(list)
    for row in found.collect():
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
