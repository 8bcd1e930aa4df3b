"""Customer questions: balances, one-customer lookup, corporate exposure and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaseflow.operators import duplicates, portfolio
from leaseflow.plans.exposure_queries import RISK_SCORES_SQL
from leaseflow.tables import read_table

# Customer looked up when no id is given: the portfolio's largest corporate borrower.
DEFAULT_LOOKUP_ID = "C00001000"

_BALANCE_SQL = (
    "CASE WHEN regexp_full_match(trim(balance), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(trim(balance) AS DOUBLE) ELSE 0.0 END"
)


def customer_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Id, name and balance of every borrower in one scan."""
    return portfolio.customer_balances(read_table(spark, folder, "borrowers"))


def customer_lookup(
    spark: SparkSession, folder: str, customer_id: str = DEFAULT_LOOKUP_ID
) -> DataFrame:
    """Id, name and balance of one borrower, or no row."""
    return portfolio.customer_lookup(read_table(spark, folder, "borrowers"), customer_id)


def corporate_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Corporate customers with two or more active EUR agreements, largest exposure first."""
    return portfolio.corporate_exposure(
        read_table(spark, folder, "borrowers"), read_table(spark, folder, "loan_agreements")
    )


def customer_portfolio_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Balance, exposure scores and last payment date of every borrower."""
    return portfolio.customer_portfolio_profile(
        read_table(spark, folder, "borrowers"),
        read_table(spark, folder, "loan_agreements"),
        read_table(spark, folder, "loan_payments"),
    )


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose name is the same as, or nearly the same as, that of other customers."""
    return duplicates.duplicate_customers(read_table(spark, folder, "borrowers"))


CUSTOMER_BALANCES_SQL = f"""
SELECT customer_id AS id, customer_name AS name, {_BALANCE_SQL} AS balance FROM borrowers
"""

CUSTOMER_LOOKUP_SQL = f"""
SELECT customer_id AS id, customer_name AS name, {_BALANCE_SQL} AS balance
FROM borrowers WHERE customer_id = '{DEFAULT_LOOKUP_ID}'
"""

CORPORATE_EXPOSURE_SQL = """
SELECT b.customer_id, b.country, count(*) AS agreement_count,
       CAST(sum(a.monthly_payment) AS DECIMAL(22,2)) AS total_monthly_exposure
FROM borrowers b JOIN loan_agreements a ON a.customer_id = b.customer_id
WHERE b.segment = 'CORPORATE' AND a.status = 'active' AND a.currency = 'EUR'
GROUP BY b.customer_id, b.country
HAVING count(*) >= 2
ORDER BY total_monthly_exposure DESC NULLS LAST, b.customer_id
"""

CUSTOMER_PORTFOLIO_PROFILE_SQL = f"""
WITH scores AS ({RISK_SCORES_SQL}),
last_paid AS (
  SELECT a.customer_id, max(p.payment_date) AS last_payment_date
  FROM loan_payments p JOIN loan_agreements a ON a.agreement_id = p.agreement_id
  GROUP BY a.customer_id)
SELECT b.customer_id, b.customer_name AS name,
       CASE WHEN regexp_full_match(trim(b.balance), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(b.balance) AS DOUBLE) ELSE 0.0 END AS balance,
       CAST(coalesce(s.total_exposure, 0) AS DECIMAL(22,2)) AS total_exposure,
       coalesce(s.agreement_count, 0) AS agreement_count,
       coalesce(s.avg_exposure, 0.0) AS avg_exposure,
       l.last_payment_date
FROM borrowers b
LEFT JOIN scores s ON s.customer_id = b.customer_id
LEFT JOIN last_paid l ON l.customer_id = b.customer_id
"""

DUPLICATE_CUSTOMERS_SQL = r"""
WITH customers AS (
  SELECT customer_id, trim(regexp_replace(lower(customer_name), '\s+', ' ', 'g')) AS name FROM borrowers),
names AS (
  SELECT name, count(*) AS customers,
         list_distinct([substring(name, CAST(n AS INTEGER), 3) FOR n IN range(1, greatest(length(name) - 1, 2))]) AS pieces
  FROM customers WHERE name <> '' GROUP BY name),
pairs AS (
  SELECT a.name, b.name AS similar_name, b.customers - CAST(a.name = b.name AS INTEGER) AS other_customers,
         len(list_intersect(a.pieces, b.pieces)) AS shared, len(a.pieces) + len(b.pieces) - shared AS total
  FROM names a, names b)
SELECT customer_id, name, similar_name, shared / total AS similarity, other_customers
FROM customers JOIN pairs USING (name) WHERE shared * 5 >= total * 4 AND other_customers > 0
"""
