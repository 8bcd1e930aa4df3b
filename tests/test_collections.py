"""Monthly collections and arrears classes of one agreement, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from leaseflow.operators.arrears import arrears_roll_rates
from leaseflow.operators.collections import monthly_collections
from leaseflow.schemas import AGREEMENTS, PAYMENTS

day = dt.date


@pytest.fixture(scope="module")
def agreements(spark):
    return spark.createDataFrame([("A1", "C1", "CAR", day(2024, 1, 31), day(2024, 3, 31), D("100.00"), "sek", "closed")], AGREEMENTS)


@pytest.fixture(scope="module")
def payments(spark):
    at = dt.datetime(2024, 4, 3, tzinfo=dt.timezone.utc)
    half = (1, "A1", day(2024, 2, 1), D("50.00"), False, at)
    return spark.createDataFrame([half, half, (2, "unknown", day(2024, 4, 2), D("10.00"), None, at)], PAYMENTS)


def test_monthly_collections(spark, agreements, payments):
    rates = [(day(2024, 1, 30), "SEK", D("0.09")), (day(2024, 2, 28), "SEK", D("0.10")), (day(2024, 2, 29), "SEK", None)]
    rates = spark.createDataFrame(rates, "rate_date date, currency string, eur_rate decimal(12,6)")
    # Due on 31 January and 29 February; 31 March is the end date.
    assert sorted(tuple(row) for row in monthly_collections(agreements, payments, rates).collect()) == [
        (day(2024, 1, 1), 1, D("9.00"), 0, D(0)), (day(2024, 2, 1), 1, D("10.00"), 1, D("4.50")), (day(2024, 4, 1), 0, D(0), 1, D(0))
    ]


def test_arrears_roll_rates(agreements, payments):
    # Half of the first instalment is still open 29 days after it fell due.
    moves = arrears_roll_rates(agreements, payments, day(2023, 12, 31), day(2024, 6, 30)).collect()
    assert [tuple(row) for row in moves] == [(day(2024, 2, 29), "0", "1-30", 1, 1.0)]
