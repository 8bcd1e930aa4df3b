"""Parallel extraction of a whole table from a database or a stored table.

A JDBC read without partitioning options runs in one task. Here the key range
is split into slices, one query and one task per slice, so extraction scales
with the cluster. Stored tables (Parquet paths, catalog tables) are already
read in parallel by file splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_range_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """WHERE clauses covering every value of an integer ``column`` exactly once.

    The first slice also takes nulls and everything below ``lower``; the last
    takes everything from its start up, so rows outside the bounds are not lost.
    """
    slices = max(1, min(slices, upper - lower + 1))
    step = (upper - lower + 1) / slices
    cuts = [lower + round(i * step) for i in range(1, slices)]
    preds = []
    start = None
    for cut in [*cuts, None]:
        parts = []
        if start is not None:
            parts.append(f"{column} >= {start}")
        if cut is not None:
            parts.append(f"{column} < {cut}")
        clause = " AND ".join(parts) if parts else "1 = 1"
        if start is None:
            clause = f"({clause}) OR {column} IS NULL"
        preds.append(clause)
        start = cut
    return preds


def extract_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    key_expr: str,
    *,
    slices: int = 64,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC in ``slices`` parallel key ranges.

    ``key_expr`` is an integer SQL expression of the key in the database's
    dialect (for ids like ``LN-0000001`` the numeric part). Its bounds are read
    with one small query; each slice is then one task.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({key_expr}) AS lo, MAX({key_expr}) AS hi FROM {table}) bounds",
        properties=props,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    preds = key_range_predicates(key_expr, int(bounds["lo"]), int(bounds["hi"]), slices)
    return spark.read.jdbc(url, table, predicates=preds, properties=props)


def extract_stored_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored Parquet table unchanged; file splits give one task per block."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c) for c in columns]) if columns else df
