"""Money owed and received over time: arrears, monthly collections, amounts in euros."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from leaseflow.functions.instalments import due_date, instalments_before
from leaseflow.functions.text import parse_balance
from leaseflow.operators.payments import distinct_payments
from leaseflow.schemas import EXPOSURE

EURO_TOTAL = T.DecimalType(28, 2)


def _euro_total(amount: Column) -> Column:
    """Exact sum, rounded once to cents; 0.00 if there is nothing to add."""
    return F.coalesce(F.round(F.sum(amount), 2), F.lit(0)).cast(EURO_TOTAL)


def arrears_ageing(agreements: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Amount overdue and days past due of every active agreement on ``as_of``.

    Payments cover the oldest instalments first. They are summed per agreement before
    the join, so an agreement with many payments costs one row per task.
    """
    paid = (
        distinct_payments(payments.where(F.col("payment_date") <= F.lit(as_of)))
        .groupBy("agreement_id")
        .agg(F.sum("amount_paid").alias("paid"))
    )
    active = agreements.where(F.lower("status") == "active").select(
        "agreement_id", "customer_id", "start_date", "monthly_payment",
        F.when(
            F.col("monthly_payment") > 0,
            instalments_before(F.col("start_date"), F.when(F.col("end_date").isNotNull(), F.least("end_date", F.lit(as_of + dt.timedelta(1))))),
        ).otherwise(0).alias("instalments"),
    )
    due = F.when(F.col("instalments") > 0, F.col("monthly_payment") * F.col("instalments")).otherwise(0)
    sums = active.join(paid, "agreement_id", "left").select(
        *active.columns, due.cast(EXPOSURE).alias("due_amount"), F.coalesce("paid", F.lit(0)).cast(EXPOSURE).alias("paid_amount")
    )
    covered = F.when(F.col("paid_amount") > 0, F.expr("paid_amount div monthly_payment")).otherwise(0)
    oldest = F.when(
        (F.col("instalments") > 0) & (F.col("due_amount") > F.col("paid_amount")), due_date(F.col("start_date"), covered)
    )
    return sums.select(
        "agreement_id", "customer_id", "due_amount", "paid_amount",
        F.greatest(F.col("due_amount") - F.col("paid_amount"), F.lit(0)).cast(EXPOSURE).alias("overdue_amount"),
        oldest.alias("oldest_unpaid_date"),
        F.coalesce(F.datediff(F.lit(as_of), oldest), F.lit(0)).cast("long").alias("days_past_due"),
    )


def with_euro_rate(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    """``amounts`` with ``eur_rate``, the latest rate of its ``currency`` on or before its ``day``.

    ``amounts`` should hold few rows per currency and day, as one currency is one group.
    Euros have rate 1; currencies without a rate, and the null currency, get null.
    """
    known = rates.where("eur_rate is not null").select(
        F.upper("currency").alias("currency"), F.col("rate_date").alias("day"), F.col("eur_rate").alias("known_rate")
    ).distinct()
    both = known.withColumn("is_rate", F.lit(True)).unionByName(amounts, allowMissingColumns=True)
    so_far = Window.partitionBy("currency").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rate = F.when(F.col("currency") == "EUR", F.lit(1)).otherwise(F.last("known_rate", ignorenulls=True).over(so_far))
    return both.withColumn("eur_rate", rate.cast("decimal(12,6)")).where("is_rate is null").drop("is_rate", "known_rate")


def monthly_collections(agreements: DataFrame, payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Instalments due and payments received per calendar month, in euros.

    Both are first added up per currency and day, which leaves a few thousand rows
    whatever the number of payments; only those are matched with exchange rates.
    """
    currency = F.upper("currency").alias("currency")
    count = instalments_before(F.col("start_date"), F.col("end_date"))
    numbers = F.when(count > 0, F.sequence(F.lit(0), count - 1))
    due = (
        agreements.select(currency, "start_date", "monthly_payment", F.explode(numbers).alias("number"))
        .groupBy("currency", due_date(F.col("start_date"), F.col("number")).alias("day"))
        .agg(F.count("*").alias("instalments"), F.sum("monthly_payment").alias("due"))
    )
    daily = (
        distinct_payments(payments.where("payment_date is not null"))
        .groupBy("agreement_id", F.col("payment_date").alias("day"))
        .agg(F.count("*").alias("payments"), F.sum("amount_paid").alias("received"))
    )
    received = (
        daily.join(agreements.select("agreement_id", currency), "agreement_id", "left")
        .groupBy("currency", "day")
        .agg(F.sum("payments").alias("payments"), F.sum("received").cast("decimal(24,2)").alias("received"))
    )
    amounts = due.unionByName(received, allowMissingColumns=True)
    count_of = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    in_euros = lambda name: _euro_total(F.col(name).cast("decimal(24,2)") * F.col("eur_rate"))
    return with_euro_rate(amounts, rates).groupBy(F.trunc("day", "month").alias("month")).agg(
        count_of("instalments"), in_euros("due").alias("due_eur"), count_of("payments"), in_euros("received").alias("received_eur")
    )


def rates_at(rates: DataFrame, as_of: dt.date) -> DataFrame:
    """The latest ``eur_rate`` of every currency on ``as_of``, marked for broadcast: one row per currency."""
    latest = (
        rates.where((F.col("rate_date") <= F.lit(as_of)) & F.col("eur_rate").isNotNull() & (F.upper("currency") != "EUR"))
        .groupBy(F.upper("currency").alias("currency"))
        .agg(F.max_by("eur_rate", "rate_date").alias("eur_rate"))
    )
    euro = rates.sparkSession.range(1).select(F.lit("EUR").alias("currency"), F.lit(1).cast("decimal(12,6)").alias("eur_rate"))
    return F.broadcast(latest.union(euro))


def exposure_subtotals(agreements: DataFrame, borrowers: DataFrame, rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Active exposure in euros by country, segment and asset type, with all subtotals and the grand total.

    ``all_*`` tells the columns that a row takes together from those whose value is
    missing. Agreements are added up per customer before customers are looked up.
    """
    plain = lambda name: F.upper(F.trim(name)).alias(name)
    counted = agreements.where("lower(status) = 'active' and customer_id is not null and monthly_payment is not null")
    euros = F.round(F.col("monthly_payment") * F.col("eur_rate"), 2).cast("decimal(22,2)")
    held = (
        counted.select("customer_id", plain("asset_type"), F.upper("currency").alias("currency"), "monthly_payment")
        .join(rates_at(rates, as_of), "currency", "left")
        .groupBy("customer_id", "asset_type")
        .agg(F.count("*").alias("agreements"), F.sum(euros).alias("eur"), F.count_if(F.col("eur_rate").isNull()).alias("unconverted"))
    )
    rows = held.join(borrowers.select("customer_id", plain("country"), plain("segment")), "customer_id", "left")
    split = {"country": "all_countries", "segment": "all_segments", "asset_type": "all_asset_types"}
    return rows.cube(*split).agg(
        *[(F.grouping(name) == 1).alias(flag) for name, flag in split.items()],
        F.sum("agreements").alias("agreements"), F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("eur"), F.lit(0)).cast(EURO_TOTAL).alias("exposure_eur"), F.sum("unconverted").alias("unconverted_agreements"),
    ).where("agreements > 0")


def balance_against_exposure(
    borrowers: DataFrame, balance_currencies: DataFrame, agreements: DataFrame, rates: DataFrame, as_of: dt.date
) -> DataFrame:
    """Balance and monthly exposure of every customer in euros, at the rates of ``as_of``.

    ``months_covered`` is how many months of instalments the balance would pay.
    """
    latest = rates_at(rates, as_of)
    counted = agreements.where("lower(status) = 'active' and customer_id is not null and monthly_payment is not null")
    exposure = (
        counted.select("customer_id", F.upper("currency").alias("currency"), "monthly_payment")
        .join(latest, "currency", "left")
        .groupBy("customer_id")
        .agg(
            _euro_total(F.col("monthly_payment") * F.col("eur_rate")).alias("exposure_eur"),
            F.count_if(F.col("eur_rate").isNull()).alias("unconverted_agreements"),
        )
    )
    held = balance_currencies.select("customer_id", F.upper("balance_currency").alias("currency")).join(latest, "currency")
    joined = borrowers.select("customer_id", parse_balance("balance").alias("balance")).join(
        held.select("customer_id", "eur_rate"), "customer_id", "left"
    ).join(exposure, "customer_id", "left")
    euros = joined.select(
        "customer_id",
        (F.col("balance") * F.col("eur_rate").cast("double")).alias("balance_eur"),
        F.coalesce("exposure_eur", F.lit(0)).cast(EURO_TOTAL).alias("exposure_eur"),
        F.coalesce("unconverted_agreements", F.lit(0)).cast("long").alias("unconverted_agreements"),
    )
    months = F.when(F.col("exposure_eur") > 0, F.col("balance_eur") / F.col("exposure_eur").cast("double"))
    return euros.withColumn("months_covered", months)
