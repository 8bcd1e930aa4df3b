"""Payment analytics: re-delivery removal, per-agreement and per-customer statistics.

Payments are the largest table and a single agreement may hold a large share
of them, so every query that only needs per-agreement figures aggregates
payments by ``agreement_id`` first. Partial aggregation collapses a hot
agreement to one row per task before the shuffle, and the later join with the
agreements touches one row per agreement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaseflow.operators.skew import join_splitting_hot_keys
from leaseflow.schemas import EXPOSURE

APPROX_ACCURACY = 10_000


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per ``payment_id``: re-deliveries repeat a payment with equal values.

    Because a re-delivered row equals the original in every column, removing
    whole-row duplicates leaves one row per payment. Grouping on all columns is a
    hash aggregation with map-side combining; keeping the first row per id would
    need a sort-based aggregation, since ``first`` over text cannot be hashed.
    """
    return payments.distinct()


PAYMENT_STATS = {
    "payment_count": lambda: F.count(F.lit(1)),
    "total_paid": lambda: F.sum("amount_paid"),
    "late_count": lambda: F.count_if(F.col("is_late")),
    "last_payment_date": lambda: F.max("payment_date"),
}


def payment_stats_per_agreement(
    payments: DataFrame, stats: tuple[str, ...] = tuple(PAYMENT_STATS)
) -> DataFrame:
    """Per ``agreement_id`` (null is one group): the requested figures among rows, amount,
    late rows and last payment date. Asking only for what is needed lets the scan
    read only those columns."""
    return payments.groupBy("agreement_id").agg(*[PAYMENT_STATS[s]().alias(s) for s in stats])


def orphan_payments(payments: DataFrame, agreements: DataFrame) -> DataFrame:
    """Payments whose ``agreement_id`` is null or matches no agreement, copies kept."""
    return join_splitting_hot_keys(
        payments, agreements.select("agreement_id"), "agreement_id", "left_anti"
    )


def _rate_half_up(late: str, total: str, places: int = 2) -> Column:
    """``100 * late / total`` rounded half-up to ``places``, exact in integer arithmetic."""
    scale = 10**places
    return F.expr(f"CAST(({late} * {200 * scale} + {total}) div (2 * {total}) AS DOUBLE) / {scale}D")


def late_payment_rate(
    payments: DataFrame, agreements: DataFrame, *, min_payments: int = 100
) -> DataFrame:
    """Percentage of late payment rows per ``asset_type`` (as stored), to two places.

    Rows of unknown agreements drop out; a null ``is_late`` is not late but counts
    in the denominator; only groups with more than ``min_payments`` rows appear.
    """
    stats = payment_stats_per_agreement(payments, ("payment_count", "late_count"))
    by_type = (
        stats.join(agreements.select("agreement_id", "asset_type"), "agreement_id")
        .groupBy("asset_type")
        .agg(F.sum("payment_count").alias("_n"), F.sum("late_count").alias("_late"))
    )
    return by_type.where(F.col("_n") > min_payments).select(
        "asset_type", _rate_half_up("_late", "_n").alias("late_payment_rate")
    )


def late_payment_rate_by_currency(payments: DataFrame, agreements: DataFrame) -> DataFrame:
    """Payment rows, late rows and late percentage per asset type and currency.

    Currency codes are upper-cased and trimmed so ``eur`` and ``EUR`` fall
    together; asset type is as stored. Payments are reduced per agreement first.
    """
    stats = payment_stats_per_agreement(payments, ("payment_count", "late_count"))
    dims = agreements.select(
        "agreement_id", "asset_type", F.upper(F.btrim("currency")).alias("currency")
    )
    return (
        stats.join(dims, "agreement_id")
        .groupBy("asset_type", "currency")
        .agg(F.sum("payment_count").alias("payment_count"), F.sum("late_count").alias("late_count"))
        .select(
            "asset_type",
            "currency",
            F.col("payment_count").cast(T.LongType()).alias("payment_count"),
            F.col("late_count").cast(T.LongType()).alias("late_count"),
            _rate_half_up("late_count", "payment_count").alias("late_payment_rate"),
        )
    )


def payment_recording_delay(
    payments: DataFrame, agreements: DataFrame, *, late_after_days: int = 30
) -> DataFrame:
    """How long payment records take to arrive after their value date, per asset type.

    Delay is whole days from ``payment_date`` to the date of ``recorded_at``.
    Per asset type as stored, over payments of known agreements with a value
    date: record count, records arriving more than ``late_after_days`` late,
    the longest and the average delay. Sums per agreement come first, so a hot
    agreement costs one row per task before the join.
    """
    delay = F.datediff(F.to_date("recorded_at"), F.col("payment_date"))
    per_agreement = (
        payments.where(F.col("payment_date").isNotNull())
        .groupBy("agreement_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(delay > late_after_days).alias("late_arrivals"),
            F.max(delay).alias("max_delay"),
            F.sum(delay.cast(T.LongType())).alias("delay_days"),
        )
    )
    return (
        per_agreement.join(agreements.select("agreement_id", "asset_type"), "agreement_id")
        .groupBy("asset_type")
        .agg(
            F.sum("records").cast(T.LongType()).alias("record_count"),
            F.sum("late_arrivals").cast(T.LongType()).alias("late_arrivals"),
            F.max("max_delay").alias("max_delay_days"),
            (F.sum("delay_days") / F.sum("records")).alias("avg_delay_days"),
        )
    )


def _month_index(c: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return F.year(c) * 12 + F.month(c) - 1


def payment_schedule_gaps(
    agreements: DataFrame,
    payments: DataFrame,
    *,
    as_of: dt.date | str | None = None,
    active_status: str = "active",
) -> DataFrame:
    """Active agreements with months in which no payment was dated.

    For each agreement whose status, lower-cased, is ``active`` and whose start
    date is known, the months run from the start month to the month of the
    earlier of its end date and ``as_of`` (today by default), both included.
    ``paid_months`` counts those months holding at least one payment;
    ``missed_months`` is the rest. Only agreements with a missed month appear.
    Payments are first reduced to distinct (agreement, month) pairs, which
    combine per task, so a hot agreement costs one row per month and task.
    """
    as_of_date = F.current_date() if as_of is None else F.lit(as_of).cast(T.DateType())
    month = _month_index
    active = agreements.where(
        (F.lower("status") == F.lit(active_status)) & F.col("start_date").isNotNull()
    ).select(
        "agreement_id",
        "customer_id",
        month(F.col("start_date")).alias("_first"),
        month(F.least(F.coalesce("end_date", as_of_date), as_of_date)).alias("_last"),
    ).where(F.col("_last") >= F.col("_first"))
    paid = (
        payments.where(F.col("payment_date").isNotNull())
        .select("agreement_id", month(F.col("payment_date")).alias("_month"))
        .distinct()
    )
    in_range = (active["agreement_id"] == paid["agreement_id"]) & paid["_month"].between(
        active["_first"], active["_last"]
    )
    counted = (
        active.join(paid, in_range, "left")
        .groupBy(active["agreement_id"], "customer_id", "_first", "_last")
        .agg(F.count(paid["_month"]).alias("paid_months"))
    )
    return counted.select(
        "agreement_id",
        "customer_id",
        (F.col("_last") - F.col("_first") + 1).cast(T.LongType()).alias("scheduled_months"),
        "paid_months",
        (F.col("_last") - F.col("_first") + 1 - F.col("paid_months")).cast(T.LongType()).alias("missed_months"),
    ).where(F.col("missed_months") > 0)


def customer_last_payment(agreements: DataFrame, payments: DataFrame) -> DataFrame:
    """Latest payment date and payment rows per customer over all of their agreements.

    Only customers with at least one payment of a known agreement appear; agreements
    without a customer form one row with a null ``customer_id``.
    """
    stats = payment_stats_per_agreement(payments, ("payment_count", "last_payment_date"))
    return (
        stats.join(agreements.select("agreement_id", "customer_id"), "agreement_id")
        .groupBy("customer_id")
        .agg(
            F.max("last_payment_date").alias("last_payment_date"),
            F.sum("payment_count").alias("payment_count"),
        )
    )


def agreement_payment_summary(agreements: DataFrame, payments: DataFrame) -> DataFrame:
    """Per agreement, payments included or not: count, amount, late count, last date."""
    stats = payment_stats_per_agreement(payments)
    return (
        agreements.select("agreement_id", "customer_id")
        .join(stats, "agreement_id", "left")
        .select(
            "agreement_id",
            "customer_id",
            F.coalesce("payment_count", F.lit(0)).cast(T.LongType()).alias("payment_count"),
            F.coalesce("total_paid", F.lit(0)).cast(EXPOSURE).alias("total_paid"),
            F.coalesce("late_count", F.lit(0)).cast(T.LongType()).alias("late_count"),
            "last_payment_date",
        )
    )


def frequently_paid_agreements(
    agreements: DataFrame,
    payments: DataFrame,
    *,
    year: int = 2023,
    minimum: int = 5,
    status: str = "ACTIVE",
) -> DataFrame:
    """Active agreements started in ``year`` with more than ``minimum`` payment rows.

    Status is compared upper-cased. The start-date test is a half-open range, so
    it reaches the Parquet scan as a pushed filter.
    """
    start = F.col("start_date")
    chosen = agreements.where(
        (F.upper("status") == F.lit(status))
        & (start >= F.lit(dt.date(year, 1, 1)))
        & (start < F.lit(dt.date(year + 1, 1, 1)))
    )
    counts = payments.groupBy("agreement_id").agg(F.count(F.lit(1)).alias("payment_count"))
    return chosen.join(counts, "agreement_id").where(F.col("payment_count") > minimum)


def dormant_customers(
    borrowers: DataFrame,
    agreements: DataFrame,
    payments: DataFrame,
    *,
    as_of: dt.date | str | None = None,
    days: int = 90,
    active_status: str = "active",
) -> DataFrame:
    """Borrowers with an active agreement who never paid or last paid over ``days`` before ``as_of``.

    The last payment spans all of the customer's agreements, closed ones too. A
    payment exactly ``days`` old, or dated after ``as_of``, is recent.
    """
    as_of_date = F.current_date() if as_of is None else F.lit(as_of).cast(T.DateType())
    active = (
        agreements.where(F.col("status") == F.lit(active_status)).select("customer_id").distinct()
    )
    last_paid = customer_last_payment(agreements, payments).select(
        "customer_id", "last_payment_date"
    )
    return (
        borrowers.select("customer_id", "segment")
        .join(active, "customer_id", "left_semi")
        .join(last_paid, "customer_id", "left")
        .where(
            F.col("last_payment_date").isNull()
            | (F.col("last_payment_date") < F.date_sub(as_of_date, days))
        )
    )


def approx_payment_quantiles(
    payments: DataFrame,
    agreements: DataFrame,
    *,
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``amount_paid`` per ``asset_type``.

    ``percentile_approx`` keeps a mergeable sketch per task, so the grouping
    itself is skew-proof; the join of raw payments to agreements splits off hot
    agreements. With ``accuracy`` 10,000 each value's rank is within n / 10,000
    of the exact one.
    """
    joined = join_splitting_hot_keys(
        payments.select("agreement_id", "amount_paid"),
        agreements.select("agreement_id", "asset_type"),
        "agreement_id",
    )
    q = F.percentile_approx("amount_paid", [0.5, 0.9, 0.99], accuracy)
    return (
        joined.groupBy("asset_type")
        .agg(F.count("amount_paid").alias("payment_count"), q.alias("_q"))
        .select(
            "asset_type",
            "payment_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )
