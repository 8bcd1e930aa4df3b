"""Key-range slices for parallel extraction cover every key exactly once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leaseflow.sources.database import key_range_predicates


@pytest.mark.parametrize("lower, upper, slices", [(1, 100, 8), (1, 5, 64), (7, 7, 4), (-50, 1_000_003, 13)])
def test_slices_cover_each_key_once(spark, lower, upper, slices):
    preds = key_range_predicates("k", lower, upper, slices)
    assert 1 <= len(preds) <= slices
    keys = spark.range(lower - 5, min(upper, lower + 2000) + 5).select(F.col("id").alias("k"))
    keys = keys.unionByName(spark.range(upper - 3, upper + 6).select(F.col("id").alias("k")))
    keys = keys.unionByName(spark.createDataFrame([(None,)], "k bigint"))
    hits = None
    for p in preds:
        flag = F.expr(f"CASE WHEN {p} THEN 1 ELSE 0 END")
        hits = flag if hits is None else hits + flag
    assert keys.where(hits != 1).count() == 0
