"""A keyed current-state table that takes merges in any order, exactly once per batch.

Batches are kept in a ``BatchLog``; the current state is the row with the
greatest ordering per key over all batches. Because that rule does not depend
on arrival order, applying batches in any order, or the same batch twice, gives
the same table, and a late line never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leaseflow.operators.versions import latest_per_key
from leaseflow.sources.batch_log import BatchLog


class KeyedLatestTable:
    """Current state keyed by ``key``; among rows of a key the greatest ``order`` wins."""

    def __init__(self, path: str, key: str, order: tuple[str, ...], schema: str | StructType):
        self.key = key
        self.order = order
        self.log = BatchLog(path, self._latest, schema)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, self.order)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Merge ``rows`` as batch ``batch_id`` (increasing ids); re-applying a batch changes nothing."""
        self.log.write(self._latest(rows), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current state: one row per key."""
        return self.log.read(spark)

    def compact(self, spark: SparkSession, upto: int) -> None:
        self.log.compact(spark, upto)
