"""Exposure scores and yearly costs."""

from __future__ import annotations

from decimal import Decimal

from leaseflow.operators import cleaning, exposure
from tests.rows import EIGHT_ROWS, RAW_AGREEMENT_SCHEMA, row


def scores(spark, rows, clean=True):
    df = spark.createDataFrame(rows, RAW_AGREEMENT_SCHEMA)
    if clean:
        df = cleaning.clean_agreements(df)
    return {r.customer_id: (r.total_exposure, r.agreement_count, r.avg_exposure) for r in exposure.risk_scores(df).collect()}


def test_one_customer_two_active(spark):
    out = scores(spark, [row(agreement_id="A", monthly_payment=400.0), row(agreement_id="B", monthly_payment=600.0)])
    assert out == {"C100": (1000.0, 2, 500.0)}


def test_closed_only_customer_gets_zeros(spark):
    out = scores(spark, [row(customer_id="C200", status="closed", monthly_payment=500.0)])
    assert out == {"C200": (0.0, 0, 0.0)}


def test_closed_agreements_are_left_out(spark):
    rows = [row(agreement_id="A", monthly_payment=300.0), row(agreement_id="B", monthly_payment=200.0, status="closed"),
            row(agreement_id="C", customer_id="C200", monthly_payment=1000.0)]
    out = scores(spark, rows)
    assert out == {"C100": (300.0, 1, 300.0), "C200": (1000.0, 1, 1000.0)}


def test_eight_row_sample_scores(spark):
    out = scores(spark, EIGHT_ROWS)
    assert out == {
        "C100": (900.0, 2, 450.0), "C101": (1200.5, 1, 1200.5), "C102": (0.0, 0, 0.0),
        "C104": (950.0, 1, 950.0), "C105": (-200.0, 1, -200.0), "C106": (560.0, 1, 560.0),
        "UNKNOWN": (300.0, 1, 300.0),
    }


def test_null_customer_without_cleaning_scores_zero(spark):
    out = scores(spark, EIGHT_ROWS, clean=False)
    assert out[None] == (0.0, 0, 0.0)


def test_null_and_nan_payments_are_not_counted(spark):
    rows = [row(agreement_id="A", monthly_payment=100.0), row(agreement_id="B", monthly_payment=None),
            row(agreement_id="C", monthly_payment=float("nan"))]
    assert scores(spark, rows) == {"C100": (100.0, 1, 100.0)}


def test_decimal_scores_are_exact(spark):
    df = spark.createDataFrame(
        [("C1", Decimal("0.10"), "ACTIVE"), ("C1", Decimal("0.20"), "active"), ("C2", Decimal("5.00"), "closed")],
        "customer_id string, monthly_payment decimal(12,2), status string",
    )
    out = {r.customer_id: r for r in exposure.risk_scores(df).collect()}
    assert out["C1"].total_exposure == Decimal("0.30") and out["C1"].agreement_count == 2
    assert out["C2"].total_exposure == Decimal("0.00") and out["C2"].avg_exposure == 0.0
    assert str(exposure.risk_scores(df).schema["total_exposure"].dataType) == "DecimalType(22,2)"


def test_annual_cost_of_eight_rows(spark):
    cleaned = cleaning.clean_agreements(spark.createDataFrame(EIGHT_ROWS, RAW_AGREEMENT_SCHEMA))
    out = {r.agreement_id: r.annual_cost for r in exposure.annual_cost(cleaned).collect()}
    expected = {"LN-001": 5130, "LN-002": 14406, "LN-003": 0, "LN-004": 5130, "LN-005": 3420,
                "LN-006": 11400, "LN-007": -2160, "LN-008": 6384}
    assert {k: round(v, 6) for k, v in out.items()} == expected


def test_annual_cost_without_cleaning_is_zero_for_lower_case_codes(spark):
    raw = spark.createDataFrame(EIGHT_ROWS, RAW_AGREEMENT_SCHEMA)
    out = {r.agreement_id: r.annual_cost for r in exposure.annual_cost(raw).collect()}
    assert out["LN-002"] == 0


def test_annual_cost_edges_in_decimal(spark):
    df = spark.createDataFrame(
        [("A", None, "active", "EUR", Decimal("100.00")), ("B", "CAR", None, "EUR", Decimal("100.00")),
         ("C", "FLEET", "active", "EUR", None), ("D", "CAR", "active", "EUR", Decimal("450.00")),
         ("E", "FLEET", "active", "USD", Decimal("800.00"))],
        "agreement_id string, asset_type string, status string, currency string, monthly_payment decimal(12,2)",
    )
    out = {r.agreement_id: r.annual_cost for r in exposure.annual_cost(df).collect()}
    assert out == {"A": Decimal("1200.0000"), "B": Decimal("0.0000"), "C": None,
                   "D": Decimal("5130.0000"), "E": Decimal("0.0000")}
    assert str(exposure.annual_cost(df).schema["annual_cost"].dataType) == "DecimalType(20,4)"
