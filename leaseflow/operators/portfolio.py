"""Customer-level questions: corporate exposure, balances and one profile per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaseflow.functions.text import parse_balance
from leaseflow.operators.exposure import risk_scores
from leaseflow.operators.payments import customer_last_payment
from leaseflow.schemas import EXPOSURE


def corporate_exposure(
    borrowers: DataFrame,
    agreements: DataFrame,
    *,
    segment: str = "CORPORATE",
    currency: str = "EUR",
    status: str = "active",
    minimum: int = 2,
) -> DataFrame:
    """Customers of ``segment`` with at least ``minimum`` ``status`` agreements in ``currency``.

    All three are compared exactly. Agreements are counted and summed per customer
    before the join, so the join sees one row per customer however many
    agreements a large corporate customer holds. Largest total first.
    """
    per_customer = (
        agreements.where((F.col("status") == status) & (F.col("currency") == currency))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("agreement_count"),
            F.sum("monthly_payment").alias("total_monthly_exposure"),
        )
        .where(F.col("agreement_count") >= minimum)
    )
    return (
        borrowers.where(F.col("segment") == segment)
        .select("customer_id", "country")
        .join(per_customer, "customer_id")
        .orderBy(F.desc_nulls_last("total_monthly_exposure"), F.asc("customer_id"))
    )


def customer_balances(borrowers: DataFrame) -> DataFrame:
    """``(id, name, balance)`` for every borrower in one scan; unreadable balances are 0.0."""
    return borrowers.select(
        F.col("customer_id").alias("id"),
        F.col("customer_name").alias("name"),
        parse_balance("balance").alias("balance"),
    )


def customer_lookup(borrowers: DataFrame, customer_id: str) -> DataFrame:
    """The ``customer_balances`` row of one customer, matched exactly; no row when unknown.

    The id is a bound literal, never spliced into SQL text, and the equality
    reaches the Parquet scan as a pushed filter.
    """
    return customer_balances(borrowers.where(F.col("customer_id") == F.lit(customer_id)))


def customer_portfolio_profile(
    borrowers: DataFrame, agreements: DataFrame, payments: DataFrame
) -> DataFrame:
    """One row per borrower: balance, active exposure scores and last payment date.

    Scores and last payments are both aggregated by ``customer_id`` before the
    joins, so the joins reuse that partitioning and touch one row per customer.
    """
    scores = risk_scores(agreements)
    last = customer_last_payment(agreements, payments).select("customer_id", "last_payment_date")
    return (
        borrowers.select(
            "customer_id",
            F.col("customer_name").alias("name"),
            parse_balance("balance").alias("balance"),
        )
        .join(scores, "customer_id", "left")
        .join(last, "customer_id", "left")
        .select(
            "customer_id",
            "name",
            "balance",
            F.coalesce("total_exposure", F.lit(0)).cast(EXPOSURE).alias("total_exposure"),
            F.coalesce("agreement_count", F.lit(0)).cast(T.LongType()).alias("agreement_count"),
            F.coalesce("avg_exposure", F.lit(0.0)).alias("avg_exposure"),
            "last_payment_date",
        )
    )
