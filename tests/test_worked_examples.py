"""Customer, currency and version questions on a few rows whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from leaseflow.operators import cleaning, collections, exposure, payments, portfolio, versions
from leaseflow.schemas import AGREEMENTS, BORROWERS, PAYMENTS, RAW_EXPORT

day = dt.date


@pytest.fixture(scope="module")
def agreements(spark):
    rows = [
        ("A1", "C1", "CAR", day(2024, 1, 31), day(2026, 3, 2), D("100.00"), "EUR", "active"),
        ("A2", "C1", "FLEET", day(2024, 1, 1), day(2025, 1, 1), D("10.00"), "eur", "Active"),
        ("A3", None, "CAR", day(2024, 5, 1), day(2024, 5, 1), D("50.00"), "SEK", "active "),
        ("A4", "C2", "CAR", None, day(2025, 1, 1), None, "EUR", "closed"),
    ]
    return spark.createDataFrame(rows, AGREEMENTS)


@pytest.fixture(scope="module")
def paid(spark):
    at = lambda *d: dt.datetime(*d, tzinfo=dt.timezone.utc)
    rows = [
        (1, "A1", day(2024, 1, 31), D("150.00"), True, at(2024, 2, 1)),
        (2, "A1", day(2024, 2, 29), D("100.00"), False, at(2024, 4, 9)),
        (3, "A2", day(2024, 3, 1), D("10.00"), None, at(2024, 3, 1)),
        (4, "A3", None, D("5.00"), True, at(2024, 3, 1)),
    ]
    return spark.createDataFrame(rows, PAYMENTS)


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_annual_cost_by_customer(agreements):
    assert rows(exposure.annual_cost_by_customer(agreements)) == [("C1", D("1140"), 1), ("C2", D(0), 0), (None, D(0), 0)]


def test_exposure_by_currency(agreements):
    assert rows(exposure.exposure_by_currency(agreements)) == [
        ("EUR", "CAR", 1, D("100"), D("1200")), ("EUR", "FLEET", 1, D("10"), D("120")), ("SEK", "CAR", 1, D("50"), D("600"))
    ]


def test_late_payment_rate_by_currency(agreements, paid):
    found = [r[:4] for r in rows(payments.late_payment_rate_by_currency(paid, agreements))]
    assert found == [("CAR", "EUR", 2, 1), ("CAR", "SEK", 1, 1), ("FLEET", "EUR", 1, 0)]


def test_payment_recording_delay(agreements, paid):
    # 1 February is one day after 31 January, 9 April is 40 days after 29 February.
    found = [tuple(map(float, r[1:])) for r in rows(payments.payment_recording_delay(paid, agreements))]
    assert found == [(2, 1, 40, 20.5), (1, 0, 0, 0)]


def test_customer_portfolio_profile(spark, agreements, paid):
    borrowers = spark.createDataFrame([("C1", "Ann", "DNK", "RETAIL", " 7.5 "), ("C9", None, None, None, "n/a")], BORROWERS)
    assert rows(portfolio.customer_portfolio_profile(borrowers, agreements, paid)) == [
        ("C1", "Ann", 7.5, D("110"), 2, 55.0, day(2024, 3, 1)), ("C9", None, 0.0, D(0), 0, 0.0, None)
    ]


@pytest.fixture(scope="module")
def lines(spark):
    line = lambda status, n, month: ("A1", "C1", "CAR", "2024-01-01", "x", "0", "EUR", status, "f", n, dt.datetime(2024, month, 1))
    return spark.createDataFrame([line("active", 1, 1), line("closed", 3, 3), line("active", 2, 2), line("active", 4, 4)], RAW_EXPORT)


def test_versions_and_errors_of_exported_lines(lines):
    conflict = versions.conflicting_agreement_versions(lines).first()
    assert tuple(conflict)[:3] == ("A1", 2, 4)
    cleaned = cleaning.clean_agreements(lines.withColumn("monthly_payment", lines["monthly_payment"].cast("decimal(12,2)")))
    assert rows(cleaning.error_counts_by_asset_type(cleaned)) == [("CAR", 4, 4, 0, 4)]
    periods = [(r["status"], r["valid_from"].month, r["valid_to"] and r["valid_to"].month) for r in versions.agreement_history(cleaned).collect()]
    assert sorted(periods, key=lambda p: p[1]) == [("active", 1, 3), ("closed", 3, 4), ("active", 4, None)]


def test_arrears_cover_the_oldest_instalments_first(agreements, paid):
    # A1 owes on 31 January, 29 February, 31 March and 30 April; 250 covers two and a half.
    found = {r["agreement_id"]: r for r in collections.arrears_ageing(agreements, paid, day(2024, 4, 30)).collect()}
    assert set(found) == {"A1", "A2"}
    assert tuple(found["A1"])[2:] == (D("400"), D("250"), D("150"), day(2024, 3, 31), 30)
    assert tuple(found["A2"])[2:] == (D("40"), D("10"), D("30"), day(2024, 2, 1), 89)


def test_term_cost_counts_full_years_and_days(agreements):
    found = {r["agreement_id"]: tuple(r)[3:] for r in exposure.term_cost(agreements).collect()}
    # Two years to 31 January 2026 and 30 days: 1140 x (2 + 30 / 365) = 2373.698...
    assert found["A1"] == (2, 30, D("2373.70"), D("2373.70"))
    assert found["A3"] == (None, None, None, D("0.00")) and found["A4"][0] is None


def test_balances_meet_exposure_in_euros(spark, agreements):
    borrowers = spark.createDataFrame([(c, None, None, None, b) for c, b in (("C1", " 400 "), ("C2", "n/a"), ("C3", "50"))], BORROWERS)
    held = spark.createDataFrame([("C1", "sek"), ("C2", "EUR"), ("C3", None)], "customer_id string, balance_currency string")
    # Only the krona's rate of June counts on 1 July; the dollar has none.
    quoted = [("SEK", day(2024, 1, 1), D("0.2")), ("SEK", day(2024, 6, 1), D("0.1")), ("SEK", day(2024, 8, 1), D("0.5"))]
    rates = spark.createDataFrame(quoted, "currency string, rate_date date, eur_rate decimal(12,6)")
    dollars = spark.createDataFrame([("A5", "C3", "CAR", None, None, D("20"), "USD", "active")], AGREEMENTS)
    found = collections.balance_against_exposure(borrowers, held, agreements.union(dollars), rates, day(2024, 7, 1))
    assert rows(found) == [
        ("C1", pytest.approx(40), D("110"), 0, pytest.approx(40 / 110)), ("C2", 0.0, D(0), 0, None), ("C3", None, D(0), 1, None)
    ]


def test_reconciliation_names_each_differing_field(spark, agreements):
    closed = ("A1", "C1", "CAR", day(2024, 1, 31), None, D("100.00"), "EUR", "closed")
    system = agreements.where("agreement_id = 'A3'").union(spark.createDataFrame([closed], AGREEMENTS))
    exported = agreements.where("agreement_id <= 'A3'")
    assert rows(versions.reconcile_agreements(exported, system)) == [
        ("A1", "end_date", "2026-03-02", None), ("A1", "status", "active", "closed"), ("A2", "agreement_id", "A2", None)
    ]
    assert rows(versions.reconcile_agreements(exported.limit(0), system.where("agreement_id = 'A3'"))) == [("A3", "agreement_id", None, "A3")]
