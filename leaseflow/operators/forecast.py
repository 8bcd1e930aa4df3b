"""Money expected to come in, from what was known on a given day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leaseflow.operators.collections import EURO_TOTAL, monthly_collections

#: A year's growth is carried on only within these bounds, as few payments can make it look extreme.
LEAST_GROWTH, MOST_GROWTH = 0.8, 1.25


def _first_of_month(day: dt.date, months_later: int = 0) -> dt.date:
    number = day.year * 12 + day.month - 1 + months_later
    return dt.date(number // 12, number % 12 + 1, 1)


def _received(agreements: DataFrame, payments: DataFrame, rates: DataFrame) -> DataFrame:
    # Without an end date an agreement has no instalments, which are not needed here.
    terms = agreements.withColumn("end_date", F.lit(None).cast("date"))
    return monthly_collections(terms, payments, rates).select("month", "received_eur")


def receipts_forecast(agreements: DataFrame, payments: DataFrame, rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Forecast and actual receipts in euros for the twelve calendar months after ``as_of``.

    Each month is expected to bring what the same month brought in the latest twelve
    complete months, times their growth over the twelve before. The forecast sees only
    payments recorded, agreements started and rates published up to ``as_of`` (UTC).
    """
    recorded = F.floor(F.unix_seconds("recorded_at") / 86_400) <= (as_of - dt.date(1970, 1, 1)).days
    known = _received(
        agreements.where(F.col("start_date") <= F.lit(as_of)), payments.where(recorded), rates.where(F.col("rate_date") <= F.lit(as_of))
    )
    # The month that as_of closes or lies in is complete only if as_of is its last day.
    end = _first_of_month(as_of + dt.timedelta(1))
    year, two_years = _first_of_month(end, -12), _first_of_month(end, -24)
    past = known.where((F.col("month") >= F.lit(two_years)) & (F.col("month") < F.lit(end)))
    is_recent = F.col("month") >= F.lit(year)
    # At most 24 rows are left here.
    total = lambda recent: F.sum(F.when(is_recent == recent, F.col("received_eur").cast("double"))).over(Window.partitionBy())
    growth = F.when((total(True) > 0) & (total(False) > 0), total(True) / total(False)).otherwise(1.0)
    grown = past.select("month", "received_eur", F.least(F.greatest(growth, F.lit(LEAST_GROWTH)), F.lit(MOST_GROWTH)).alias("growth"))
    expected = grown.where(is_recent).select(
        F.month("month").alias("of_year"), F.greatest(F.col("received_eur").cast("double") * F.col("growth"), F.lit(0.0)).alias("forecast")
    )
    start = _first_of_month(as_of, 1)
    months = agreements.sparkSession.range(12).select(F.add_months(F.lit(start), F.col("id").cast("int")).alias("month"))
    actual = _received(agreements, payments, rates)
    euros = lambda name, alias: F.coalesce(F.round(name, 2).cast(EURO_TOTAL), F.lit(0).cast(EURO_TOTAL)).alias(alias)
    joined = months.withColumn("of_year", F.month("month")).join(expected, "of_year", "left").join(actual, "month", "left")
    return joined.select("month", euros("forecast", "forecast_eur"), euros("received_eur", "received_eur"))
