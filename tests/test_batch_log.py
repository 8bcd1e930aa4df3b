"""The batch log: replays, empty batches, compaction and reading before any batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from leaseflow.sources.batch_log import BatchLog

SCHEMA = "k string, n bigint"


def summed(rows):
    return rows.groupBy("k").agg(F.sum("n").cast("bigint").alias("n"))


def as_dict(df):
    return {r.k: r.n for r in df.collect()}


def test_log_sums_replays_and_compacts(spark, scratch):
    log = BatchLog(os.path.join(scratch, "log"), summed, SCHEMA)
    assert log.read(spark).count() == 0
    log.write(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), 0)
    log.write(spark.createDataFrame([], SCHEMA), 1)
    log.write(spark.createDataFrame([("a", 5)], SCHEMA), 2)
    log.write(spark.createDataFrame([("a", 5)], SCHEMA), 2)
    assert as_dict(log.read(spark)) == {"a": 6, "b": 2}
    log.compact(spark, 1)
    log.write(spark.createDataFrame([("c", 7)], SCHEMA), 3)
    assert as_dict(log.read(spark)) == {"a": 6, "b": 2, "c": 7}
    log.compact(spark, 3)
    log.compact(spark, 3)
    assert as_dict(log.read(spark)) == {"a": 6, "b": 2, "c": 7}


def test_log_with_only_an_empty_batch(spark, scratch):
    log = BatchLog(os.path.join(scratch, "log"), summed, SCHEMA)
    log.write(spark.createDataFrame([], SCHEMA), 0)
    assert log.read(spark).count() == 0
