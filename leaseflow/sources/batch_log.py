"""A log of batches whose combination is the current result, with compaction.

Each batch is stored in its own partition, named by an increasing integer batch
id and replaced whole when that batch is written again, so replaying a batch
never duplicates it. ``combine`` turns any set of stored rows into the result;
it must be associative (combining partial combinations gives the same result),
as newest-wins and sums are.

Compaction writes the combination of every batch up to some id as a snapshot.
Reading takes the newest complete snapshot plus the batches after it, so the
cost of a read stops growing with the length of the history. Files of older
batches stay where they are; they are simply no longer read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from leaseflow.storage import list_subfolders, path_exists

BATCH_COLUMN = "log_batch"


class BatchLog:
    def __init__(self, path: str, combine: Callable[[DataFrame], DataFrame], schema: str | StructType):
        self.path = path.rstrip("/")
        self.combine = combine
        self.schema = schema

    def _struct(self, spark: SparkSession) -> StructType:
        if isinstance(self.schema, StructType):
            return self.schema
        return spark.createDataFrame([], self.schema).schema

    @property
    def batches_path(self) -> str:
        return f"{self.path}/batches"

    @property
    def snapshots_path(self) -> str:
        return f"{self.path}/snapshots"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store ``rows`` as batch ``batch_id``, replacing an earlier write of the same batch."""
        (
            rows.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.batches_path)
        )

    def _latest_snapshot(self, spark: SparkSession) -> int | None:
        done = [
            int(name.split("=", 1)[1])
            for name, complete in list_subfolders(spark, self.snapshots_path)
            if name.startswith("upto=") and complete
        ]
        return max(done) if done else None

    def _rows(self, spark: SparkSession, after: int | None, upto: int | None = None) -> DataFrame | None:
        if not path_exists(spark, self.batches_path):
            return None
        schema = StructType([*self._struct(spark).fields, StructField(BATCH_COLUMN, LongType())])
        rows = spark.read.schema(schema).parquet(self.batches_path)
        if after is not None:
            rows = rows.where(F.col(BATCH_COLUMN) > after)
        if upto is not None:
            rows = rows.where(F.col(BATCH_COLUMN) <= upto)
        return rows.drop(BATCH_COLUMN)

    def _stored(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        snapshot = self._latest_snapshot(spark)
        if snapshot is not None and upto is not None and snapshot > upto:
            snapshot = None
        parts = []
        if snapshot is not None:
            parts.append(spark.read.schema(self._struct(spark)).parquet(f"{self.snapshots_path}/upto={snapshot}"))
        later = self._rows(spark, snapshot, upto)
        if later is not None:
            parts.append(later)
        if not parts:
            return spark.createDataFrame([], self._struct(spark))
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p)
        return merged

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The combination of every stored batch, or of those up to ``upto``."""
        return self.combine(self._stored(spark, upto))

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch as they were written."""
        rows = self._rows(spark, batch_id - 1, batch_id)
        return spark.createDataFrame([], self._struct(spark)) if rows is None else rows

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Snapshot the combination of batches up to ``upto``, unless a complete one exists.

        A replayed batch must not rewrite the snapshot that it would itself read.
        """
        if (f"upto={int(upto)}", True) in list_subfolders(spark, self.snapshots_path):
            return
        self.combine(self._stored(spark, upto)).write.mode("overwrite").parquet(
            f"{self.snapshots_path}/upto={int(upto)}"
        )
