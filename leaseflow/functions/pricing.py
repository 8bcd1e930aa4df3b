"""Yearly cost of an agreement."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Yearly price factor per asset type for eligible agreements: CAR 5 % off, FLEET 10 % off,
# any other type (or none) pays the full twelve instalments.
ANNUAL_RATES = {"CAR": Decimal("0.95"), "FLEET": Decimal("0.90")}

MONTHS_PER_YEAR = 12


def annual_cost_expr(
    payment: Column,
    asset_type: Column,
    status: Column,
    currency: Column,
    *,
    rates: Mapping[str, Decimal] = ANNUAL_RATES,
    eligible_status: str = "active",
    eligible_currency: str = "EUR",
    result_type: T.DataType | None = None,
) -> Column:
    """Twelve payments times the asset-type rate for eligible rows, else zero.

    Eligibility compares status and currency exactly (case and spaces matter); a
    null status or currency is not eligible. An eligible row with a null payment
    stays null. The value is exact: decimal payments are multiplied by decimal rates.
    """
    exact = all(isinstance(v, Decimal) for v in rates.values())
    # Twelve times the rate is folded into one literal per asset type: for DECIMAL(12,2)
    # payments the product then stays within 18 digits, which Spark computes on 64-bit
    # integers instead of arbitrary-precision decimals, and it is still exact.
    yearly = F.lit(Decimal(MONTHS_PER_YEAR) if exact else float(MONTHS_PER_YEAR))
    for asset, factor in reversed(list(rates.items())):
        scaled = Decimal(MONTHS_PER_YEAR) * Decimal(factor) if exact else MONTHS_PER_YEAR * float(factor)
        yearly = F.when(asset_type == F.lit(asset), F.lit(scaled)).otherwise(yearly)
    cost = payment * yearly
    eligible = F.coalesce(
        (status == F.lit(eligible_status)) & (currency == F.lit(eligible_currency)), F.lit(False)
    )
    out = F.when(eligible, cost).otherwise(F.lit(0))
    return out.cast(result_type) if result_type is not None else out
