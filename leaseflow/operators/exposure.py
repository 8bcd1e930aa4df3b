"""Exposure per customer and yearly cost per agreement."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaseflow.functions.pricing import ANNUAL_RATES, annual_cost_expr
from leaseflow.schemas import ANNUAL_COST, ANNUAL_COST_TOTAL


def risk_scores(
    df: DataFrame,
    *,
    active_status: str = "active",
    ignore_case: bool = True,
) -> DataFrame:
    """Per customer: ``total_exposure``, ``agreement_count`` and ``avg_exposure``.

    An agreement counts when its status equals ``active_status`` (lower-cased
    first when ``ignore_case``), its customer is known and its payment is not
    null. All currencies are added together and negative payments are kept.
    Every customer id of the input gets a row, the null id included, with zeros
    when nothing counts for it.

    One grouped aggregate with a conditional sum, so no join back to the
    customer list is needed. Partial aggregation runs before the shuffle, so a
    customer holding a third of all agreements still costs one row per task.
    """
    status = F.lower("status") if ignore_case else F.col("status")
    counted = (
        (status == F.lit(active_status))
        & F.col("customer_id").isNotNull()
        & F.col("monthly_payment").isNotNull()
    )
    payment = F.when(counted, F.col("monthly_payment"))
    totals = df.groupBy("customer_id").agg(
        F.sum(payment).alias("_total"), F.count(payment).alias("agreement_count")
    )
    total = F.coalesce(F.col("_total"), F.lit(0).cast(totals.schema["_total"].dataType))
    return totals.select(
        "customer_id",
        total.alias("total_exposure"),
        F.col("agreement_count"),
        F.when(
            F.col("agreement_count") > 0,
            total.cast(T.DoubleType()) / F.col("agreement_count"),
        )
        .otherwise(F.lit(0.0))
        .alias("avg_exposure"),
    )


def annual_cost(
    df: DataFrame,
    *,
    rates: Mapping[str, Decimal] = ANNUAL_RATES,
    eligible_status: str = "active",
    eligible_currency: str = "EUR",
) -> DataFrame:
    """Append ``annual_cost``: twelve payments at the asset-type rate for eligible rows, else 0.

    Decimal payments give an exact ``DECIMAL(20,4)``; floating payments stay floating.
    """
    decimal_input = isinstance(df.schema["monthly_payment"].dataType, T.DecimalType)
    cost = annual_cost_expr(
        F.col("monthly_payment"),
        F.col("asset_type"),
        F.col("status"),
        F.col("currency"),
        rates=rates if decimal_input else {k: float(v) for k, v in rates.items()},
        eligible_status=eligible_status,
        eligible_currency=eligible_currency,
        result_type=ANNUAL_COST if decimal_input else T.DoubleType(),
    )
    return df.withColumn("annual_cost", cost)


def annual_cost_by_customer(
    df: DataFrame,
    *,
    eligible_status: str = "active",
    eligible_currency: str = "EUR",
) -> DataFrame:
    """Per customer (null is one group): summed yearly cost and the number of eligible agreements."""
    priced = df if "annual_cost" in df.columns else annual_cost(
        df, eligible_status=eligible_status, eligible_currency=eligible_currency
    )
    eligible = (F.col("status") == F.lit(eligible_status)) & (
        F.col("currency") == F.lit(eligible_currency)
    )
    out = priced.groupBy("customer_id").agg(
        F.sum("annual_cost").alias("_total"), F.count_if(eligible).alias("eligible_agreements")
    )
    total_type = (
        ANNUAL_COST_TOTAL
        if isinstance(out.schema["_total"].dataType, T.DecimalType)
        else T.DoubleType()
    )
    return out.select(
        "customer_id",
        F.coalesce(F.col("_total"), F.lit(0)).cast(total_type).alias("total_annual_cost"),
        "eligible_agreements",
    )


def exposure_by_currency(df: DataFrame, *, active_status: str = "active") -> DataFrame:
    """Active agreements, their monthly total and yearly cost per currency and asset type.

    Status and currency are matched trimmed and ignoring case. The yearly cost is twelve
    monthly payments in the currency itself, without the discounts that only apply to euros.
    """
    active = df.where(F.lower(F.btrim("status")) == F.lit(active_status)).select(
        "asset_type", F.upper(F.btrim("currency")).alias("currency"), "monthly_payment"
    )
    return active.groupBy("currency", "asset_type").agg(
        F.count(F.lit(1)).alias("agreement_count"),
        F.coalesce(F.sum("monthly_payment"), F.lit(0)).cast(T.DecimalType(22, 2)).alias("total_monthly_payment"),
        F.coalesce(12 * F.sum("monthly_payment"), F.lit(0)).cast(ANNUAL_COST_TOTAL).alias("total_annual_cost"),
    )


def term_cost(agreements: DataFrame) -> DataFrame:
    """Cost of every agreement from its start to its end date, and the total of its customer.

    Full years count as they are, the days after the last one as parts of 365. The
    length and cost are null if a date is missing or the end is not after the start.
    """
    years = F.year("end_date") - F.year("start_date")
    reached = F.add_months("start_date", years * 12) <= F.col("end_date")
    full = F.when(F.col("end_date") > F.col("start_date"), years - (~reached).cast("int"))
    terms = annual_cost(agreements).select("agreement_id", "customer_id", "start_date", "end_date", "annual_cost", full.alias("years"))
    extra = F.datediff("end_date", F.add_months("start_date", F.col("years") * 12))
    days = (F.col("years") * 365 + extra).cast("decimal(10,0)")
    costs = terms.select(
        "agreement_id", "customer_id", "annual_cost",
        F.col("years").cast("long").alias("full_years"),
        F.when(F.col("years").isNotNull(), extra).cast("long").alias("extra_days"),
        # The quotient keeps eight decimals, too many for rounding it to make a tie.
        F.round(F.col("annual_cost") * days / F.lit(365).cast("decimal(3,0)"), 2).cast("decimal(24,2)").alias("term_cost"),
    )
    # Written out, so that the join can split the rows of a customer with very many agreements.
    totals = costs.groupBy(F.col("customer_id").alias("of_customer")).agg(
        F.coalesce(F.sum("term_cost"), F.lit(0)).cast("decimal(34,2)").alias("customer_term_cost")
    ).checkpoint()
    return costs.join(totals, F.col("customer_id").eqNullSafe(F.col("of_customer"))).drop("of_customer")
