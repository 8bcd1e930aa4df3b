"""How the portfolio developed: time until agreements fall behind, exposure as it was known at the time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leaseflow.operators.versions import agreement_history
from leaseflow.schemas import EXPOSURE

TOTAL = "decimal(28,2)"


def time_to_first_late_payment(agreements: DataFrame, payments: DataFrame) -> DataFrame:
    """Share of each asset type's agreements still on time after so many days (Kaplan-Meier).

    An agreement is followed from its start to its first late payment or, if it has none,
    to its latest one; after that it no longer counts as at risk. Payments are reduced to
    one row per agreement and day before the join, so no agreement makes a large group.
    """
    daily = payments.where("payment_date is not null").groupBy("agreement_id", "payment_date").agg(
        F.max(F.coalesce("is_late", F.lit(False))).alias("is_late")
    )
    days = F.datediff("payment_date", "start_date").cast("long")
    times = (
        daily.join(agreements.select("agreement_id", "asset_type", "start_date"), "agreement_id")
        .where(F.col("payment_date") >= F.col("start_date"))
        .groupBy("agreement_id", "asset_type")
        .agg(F.min(F.when(F.col("is_late"), days)).alias("late"), F.max(days).alias("latest"))
    )
    ended = times.groupBy("asset_type", F.coalesce("late", "latest").alias("days")).agg(
        F.count("*").alias("agreements"), F.count("late").alias("first_late")
    )
    by_days = Window.partitionBy("asset_type").orderBy("days")
    at_risk = F.sum("agreements").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    on_time = F.product(1 - F.col("first_late") / F.col("at_risk")).over(by_days)
    return ended.withColumn("at_risk", at_risk).select("asset_type", "days", "at_risk", "first_late", on_time.alias("on_time_share")).where("first_late > 0")


def _month_end(time: Column) -> Column:
    """Last day of the month of a time, in UTC whatever the session's time zone."""
    return F.last_day(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int")))


def exposure_at_month_ends(cleaned_lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Active agreements, customers and monthly exposure per currency at every month end from ``first`` to ``last``.

    Each month end sees only lines exported before the day was over. A version of an
    agreement adds to the month end from which it held and takes away from the one at
    which it no longer did. Adding these changes up over time replaces looking at every
    agreement for every month.
    """
    held = agreement_history(cleaned_lines).where("status = 'active' and monthly_payment is not null")
    change = lambda time, sign: F.struct(
        F.greatest(_month_end(F.col(time)), F.lit(first)).alias("month_end"), F.lit(sign).alias("agreements"),
        (F.col("monthly_payment") * sign).cast(EXPOSURE).alias("exposure"),
    )
    changes = held.select("currency", "customer_id", F.inline(F.array(change("valid_from", 1), change("valid_to", -1))), "valid_to")
    changes = changes.where((F.col("month_end") <= F.lit(last)) & ((F.col("agreements") > 0) | F.col("valid_to").isNotNull()))
    per_customer = changes.groupBy("currency", "customer_id", "month_end").agg(
        F.sum("agreements").alias("agreements"), F.sum("exposure").alias("exposure")
    )
    # A customer joins a currency with the first agreement in it and leaves with the last.
    count = F.sum("agreements").over(Window.partitionBy("currency", "customer_id").orderBy("month_end"))
    joins = (count > 0).cast("int") - (count - F.col("agreements") > 0).cast("int")
    monthly = per_customer.withColumn("customers", joins).groupBy("currency", "month_end").agg(
        *[F.sum(name).alias(name) for name in ("agreements", "customers", "exposure")]
    )
    in_time = Window.partitionBy("currency").orderBy("month_end")
    so_far = lambda name: F.sum(name).over(in_time)
    until = F.coalesce(F.add_months(F.trunc(F.lead("month_end").over(in_time), "month"), -1), F.trunc(F.lit(last), "month"))
    months = F.transform(F.sequence(F.trunc("month_end", "month"), until, F.expr("interval 1 month")), F.last_day)
    states = monthly.select(
        "currency", so_far("agreements").alias("agreements"), so_far("customers").alias("customers"),
        so_far("exposure").cast(TOTAL).alias("monthly_exposure"), months.alias("months"),
    )
    every = states.where("agreements > 0").withColumn("month_end", F.explode("months"))
    return every.select("month_end", "currency", "agreements", "customers", "monthly_exposure")
