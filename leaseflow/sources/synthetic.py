"""Seeded synthetic agreements of any size, for timing the pricing rule.

Every value is drawn from a hash of the seed, the column name and the row id,
so the rows do not depend on how ``spark.range`` is partitioned: one
partition or a thousand give the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TWO_32 = float(1 << 32)


def uniform(seed: int, name: str) -> Column:
    """A value in [0, 1) fixed by seed, column name and row id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(name), F.col("id")), F.lit(1 << 32)) / F.lit(TWO_32)


def pick(seed: int, name: str, values: list[str]) -> Column:
    index = F.floor(uniform(seed, name) * len(values)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def generate_agreements(
    spark: SparkSession,
    rows: int,
    *,
    seed: int = 42,
    customers: int = 4,
    partitions: int | None = None,
) -> DataFrame:
    """Clean agreements: ids ``LN-0000000`` up, customers from ``C100``, 80 % active.

    Asset type and currency are uniform over three values, payments uniform
    from 100 to 2000 in cents, start and end fixed at 2023-01-01 and 2026-01-01.
    """
    ids = spark.range(0, rows, 1, partitions)
    customer = F.concat(
        F.lit("C"), (F.lit(100) + F.floor(uniform(seed, "customer_id") * customers)).cast("string")
    )
    payment = (F.lit(100.0) + uniform(seed, "monthly_payment") * 1900.0).cast("decimal(12,2)")
    return ids.select(
        F.format_string("LN-%07d", F.col("id")).alias("agreement_id"),
        customer.alias("customer_id"),
        pick(seed, "asset_type", ["CAR", "FLEET", "EQUIPMENT"]).alias("asset_type"),
        F.lit("2023-01-01").cast("date").alias("start_date"),
        F.lit("2026-01-01").cast("date").alias("end_date"),
        payment.alias("monthly_payment"),
        pick(seed, "currency", ["EUR", "USD", "GBP"]).alias("currency"),
        F.when(uniform(seed, "status") < 0.8, F.lit("active")).otherwise(F.lit("closed")).alias("status"),
    )
