"""Joins of large tables with ones that may be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tables of ids with so many rows or fewer are broadcast; larger ones are joined by a shuffle.
MAX_BROADCAST_IDS = 500_000


def sized(ids: DataFrame) -> DataFrame:
    """``ids``, a table of short rows, marked for broadcast if it is small; written out first, so counting is cheap."""
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
