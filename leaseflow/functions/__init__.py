"""Column expressions shared by the operators. All run inside the JVM."""

from leaseflow.functions.dates import DATE_PATTERNS, parse_date
from leaseflow.functions.pricing import ANNUAL_RATES, annual_cost_expr
from leaseflow.functions.text import (
    MISSING_TOKENS,
    null_if_missing,
    parse_balance,
    parse_money,
    trim_whitespace,
)

__all__ = [
    "ANNUAL_RATES",
    "DATE_PATTERNS",
    "MISSING_TOKENS",
    "annual_cost_expr",
    "null_if_missing",
    "parse_balance",
    "parse_date",
    "parse_money",
    "trim_whitespace",
]
