"""Receipts forecast: accuracy on the stored payments, and blindness to what came later."""

from __future__ import annotations

import datetime as dt

import pytest

from leaseflow.operators.collections import monthly_collections
from leaseflow.operators.forecast import receipts_forecast
from leaseflow.tables import read_table
from tests.conftest import table_folder

AS_OF = dt.date(2025, 12, 31)


@pytest.fixture(scope="module")
def tables(spark):
    return [read_table(spark, table_folder("sf0.01"), name) for name in ("loan_agreements", "loan_payments", "exchange_rates")]


def test_close_to_what_came_in(tables):
    rows = sorted(receipts_forecast(*tables, AS_OF).collect())
    assert [row.month for row in rows] == [dt.date(2026, month, 1) for month in range(1, 13)]
    actual = {row.month: row.received_eur for row in monthly_collections(*tables).collect()}
    assert all(row.received_eur == actual[row.month] for row in rows)
    forecast, received = sum(row.forecast_eur for row in rows), sum(row.received_eur for row in rows)
    assert abs(forecast - received) <= received / 4


def test_later_data_change_nothing(tables):
    agreements, payments, rates = tables
    earlier = (
        agreements.where("start_date <= '2025-12-31'"),
        payments.where("recorded_at < timestamp'2026-01-01 00:00:00'"),
        rates.where("rate_date <= '2025-12-31'"),
    )
    forecasts = [{row.month: row.forecast_eur for row in receipts_forecast(*rows, AS_OF).collect()} for rows in (tables, earlier)]
    assert forecasts[0] == forecasts[1] and min(forecasts[0].values()) > 0


def test_without_payments(tables):
    agreements, payments, rates = tables
    rows = receipts_forecast(agreements, payments.limit(0), rates, dt.date(2025, 6, 15)).collect()
    assert len(rows) == 12 and {(row.forecast_eur, row.received_eur) for row in rows} == {(0, 0)}
    assert min(row.month for row in rows) == dt.date(2025, 7, 1)
