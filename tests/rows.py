"""Small agreement rows built by the tests."""

from __future__ import annotations

RAW_AGREEMENT_SCHEMA = (
    "agreement_id string, customer_id string, asset_type string, start_date string, "
    "end_date string, monthly_payment double, currency string, status string"
)

# The eight-line sample: valid rows, a null start, a reversed range, a negative payment,
# a missing customer and an unparseable date.
EIGHT_ROWS = [
    ("LN-001", "C100", "CAR", "2022-01-15", "2025-01-15", 450.00, "EUR", "active"),
    ("LN-002", "C101", "EQUIPMENT", None, "2024-06-01", 1200.5, "eur", "ACTIVE"),
    ("LN-003", "C102", "FLEET", "2021-03-01", "2024-03-01", 800.0, "USD", "closed"),
    ("LN-004", "C100", "CAR", "2023-07-01", "2026-07-01", 450.00, "EUR", "active"),
    ("LN-005", None, "CAR", "2022-11-01", "2025-11-01", 300.00, "EUR", "active"),
    ("LN-006", "C104", "EQUIPMENT", "2023-01-01", "2022-01-01", 950.00, "EUR", "active"),
    ("LN-007", "C105", "FLEET", "2023-05-01", "2026-05-01", -200.00, "EUR", "active"),
    ("LN-008", "C106", "CAR", "not-a-date", "2025-09-01", 560.00, "EUR", "active"),
]


def row(**overrides):
    """One valid agreement row with some fields replaced."""
    base = dict(
        agreement_id="LN-100",
        customer_id="C100",
        asset_type="CAR",
        start_date="2022-01-01",
        end_date="2025-01-01",
        monthly_payment=500.0,
        currency="EUR",
        status="active",
    )
    base.update(overrides)
    return tuple(base.values())
