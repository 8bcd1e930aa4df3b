"""The seeded generator: same rows for any partitioning, the stated distributions."""

from __future__ import annotations

from pyspark.sql import functions as F

from leaseflow.sources.synthetic import generate_agreements


def test_rows_do_not_depend_on_partitioning(spark):
    one = generate_agreements(spark, 5000, partitions=1)
    seven = generate_agreements(spark, 5000, partitions=7)
    assert one.exceptAll(seven).count() == 0 and seven.exceptAll(one).count() == 0


def test_distributions(spark):
    df = generate_agreements(spark, 200_000)
    row = df.agg(
        F.avg((F.col("status") == "active").cast("double")).alias("active"),
        F.avg(((F.col("status") == "active") & (F.col("currency") == "EUR")).cast("double")).alias("active_eur"),
        F.min("monthly_payment").alias("lo"),
        F.max("monthly_payment").alias("hi"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("agreement_id").alias("ids"),
    ).first()
    assert abs(row.active - 0.8) < 0.01 and abs(row.active_eur - 0.267) < 0.01
    assert 100 <= row.lo and row.hi <= 2000 and row.customers == 4 and row.ids == 200_000
    assert df.where(F.col("agreement_id") == "LN-0000000").count() == 1
