"""Payment questions over stored agreements and the payment feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseflow.operators import model
from leaseflow.operators import payments as ops
from leaseflow.tables import read_table


def _payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loan_payments")


def _agreements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loan_agreements")


def distinct_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The payment feed with re-deliveries removed."""
    return ops.distinct_payments(_payments(spark, folder))


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose agreement is missing from the agreements table."""
    return ops.orphan_payments(_payments(spark, folder), _agreements(spark, folder))


def late_payment_rate(spark: SparkSession, folder: str, min_payments: int = 100) -> DataFrame:
    """Late-payment percentage per asset type with more than ``min_payments`` payments."""
    return ops.late_payment_rate(
        _payments(spark, folder), _agreements(spark, folder), min_payments=min_payments
    )


def late_payment_rate_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Late-payment percentage per asset type and currency."""
    return ops.late_payment_rate_by_currency(_payments(spark, folder), _agreements(spark, folder))


def payment_recording_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay of payment records per asset type, with the count arriving over 30 days late."""
    return ops.payment_recording_delay(_payments(spark, folder), _agreements(spark, folder))


def payment_schedule_gaps(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Active agreements with months since their start in which no payment was dated."""
    return ops.payment_schedule_gaps(_agreements(spark, folder), _payments(spark, folder), as_of=as_of)


def customer_last_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Latest payment date and payment count per customer."""
    return ops.customer_last_payment(_agreements(spark, folder), _payments(spark, folder))


def agreement_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, amount, late payments and last date for every agreement."""
    return ops.agreement_payment_summary(_agreements(spark, folder), _payments(spark, folder))


def frequently_paid_agreements(
    spark: SparkSession, folder: str, year: int = 2023, minimum: int = 5
) -> DataFrame:
    """Active agreements started in ``year`` with more than ``minimum`` payments."""
    return ops.frequently_paid_agreements(
        _agreements(spark, folder), _payments(spark, folder), year=year, minimum=minimum
    )


def dormant_customers(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None, days: int = 90
) -> DataFrame:
    """Customers with an active agreement and no payment within ``days`` of ``as_of`` (today)."""
    return ops.dormant_customers(
        read_table(spark, folder, "borrowers"),
        _agreements(spark, folder),
        _payments(spark, folder),
        as_of=as_of,
        days=days,
    )


def late_payment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the late-payment model and score every payment of a known agreement.

    Held-out rows (``held_out``) were not used for training, so their scores
    measure how well lateness is predicted from agreement and borrower attributes.
    With no labelled payment to learn from, every score is null.
    """
    features = model.agreement_features(_agreements(spark, folder), read_table(spark, folder, "borrowers"))
    payments = _payments(spark, folder)
    # Both have about a row per agreement; kept, the payments are read once for training.
    features = features.persist()
    training = model.training_rows(payments, features).persist()
    if training.count() == 0:
        scores = features.select("agreement_id", F.lit(None).cast("double").alias("late_probability"))
    else:
        scores = model.agreement_scores(model.fit_late_payment_model(training), features)
    scores = scores.checkpoint()
    training.unpersist()
    features.unpersist()
    return model.score_payments(payments, scores)


def approx_payment_quantiles_by_asset_type(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile payment per asset type."""
    return ops.approx_payment_quantiles(_payments(spark, folder), _agreements(spark, folder))


DISTINCT_PAYMENTS_SQL = "SELECT DISTINCT * FROM loan_payments"

ORPHAN_PAYMENTS_SQL = """
SELECT p.* FROM loan_payments p
WHERE NOT EXISTS (SELECT 1 FROM loan_agreements a WHERE a.agreement_id = p.agreement_id)
"""

LATE_PAYMENT_RATE_SQL = """
SELECT a.asset_type,
       ((count(*) FILTER (WHERE p.is_late) * 20000 + count(*)) // (2 * count(*))) / 100.0
         AS late_payment_rate
FROM loan_payments p JOIN loan_agreements a ON a.agreement_id = p.agreement_id
GROUP BY a.asset_type
HAVING count(*) > 100
"""

CUSTOMER_LAST_PAYMENT_SQL = """
SELECT a.customer_id, max(p.payment_date) AS last_payment_date, count(*) AS payment_count
FROM loan_payments p JOIN loan_agreements a ON a.agreement_id = p.agreement_id
GROUP BY a.customer_id
"""

AGREEMENT_PAYMENT_SUMMARY_SQL = """
SELECT a.agreement_id, a.customer_id,
       count(p.agreement_id) AS payment_count,
       CAST(coalesce(sum(p.amount_paid), 0) AS DECIMAL(22,2)) AS total_paid,
       count(*) FILTER (WHERE p.is_late) AS late_count,
       max(p.payment_date) AS last_payment_date
FROM loan_agreements a LEFT JOIN loan_payments p ON p.agreement_id = a.agreement_id
GROUP BY a.agreement_id, a.customer_id
"""

FREQUENTLY_PAID_AGREEMENTS_SQL = """
SELECT a.*, c.payment_count
FROM loan_agreements a
JOIN (SELECT agreement_id, count(*) AS payment_count FROM loan_payments GROUP BY agreement_id) c
  ON c.agreement_id = a.agreement_id
WHERE upper(a.status) = 'ACTIVE'
  AND a.start_date >= DATE '2023-01-01' AND a.start_date < DATE '2024-01-01'
  AND c.payment_count > 5
"""

DORMANT_CUSTOMERS_SQL = """
WITH last_paid AS (
  SELECT a.customer_id, max(p.payment_date) AS last_payment_date
  FROM loan_payments p JOIN loan_agreements a ON a.agreement_id = p.agreement_id
  GROUP BY a.customer_id)
SELECT b.customer_id, b.segment, l.last_payment_date
FROM borrowers b LEFT JOIN last_paid l ON l.customer_id = b.customer_id
WHERE EXISTS (SELECT 1 FROM loan_agreements a
              WHERE a.customer_id = b.customer_id AND a.status = 'active')
  AND (l.last_payment_date IS NULL OR l.last_payment_date < current_date - 90)
"""

LATE_PAYMENT_RATE_BY_CURRENCY_SQL = """
SELECT a.asset_type, upper(trim(a.currency)) AS currency,
       count(*) AS payment_count,
       count(*) FILTER (WHERE p.is_late) AS late_count,
       ((count(*) FILTER (WHERE p.is_late) * 20000 + count(*)) // (2 * count(*))) / 100.0
         AS late_payment_rate
FROM loan_payments p JOIN loan_agreements a ON a.agreement_id = p.agreement_id
GROUP BY a.asset_type, upper(trim(a.currency))
"""

PAYMENT_RECORDING_DELAY_SQL = """
WITH d AS (
  SELECT a.asset_type, CAST(p.recorded_at AS DATE) - p.payment_date AS delay
  FROM loan_payments p JOIN loan_agreements a ON a.agreement_id = p.agreement_id
  WHERE p.payment_date IS NOT NULL)
SELECT asset_type, count(*) AS record_count,
       count(*) FILTER (WHERE delay > 30) AS late_arrivals,
       max(delay) AS max_delay_days,
       sum(delay) / count(*) AS avg_delay_days
FROM d GROUP BY asset_type
"""

PAYMENT_SCHEDULE_GAPS_SQL = """
WITH active AS (
  SELECT agreement_id, customer_id,
         year(start_date) * 12 + month(start_date) - 1 AS first_m,
         year(least(coalesce(end_date, current_date), current_date)) * 12
           + month(least(coalesce(end_date, current_date), current_date)) - 1 AS last_m
  FROM loan_agreements
  WHERE lower(status) = 'active' AND start_date IS NOT NULL),
paid AS (
  SELECT DISTINCT agreement_id, year(payment_date) * 12 + month(payment_date) - 1 AS m
  FROM loan_payments WHERE payment_date IS NOT NULL),
counted AS (
  SELECT a.agreement_id, a.customer_id, a.first_m, a.last_m, count(p.m) AS paid_months
  FROM active a LEFT JOIN paid p
    ON p.agreement_id = a.agreement_id AND p.m BETWEEN a.first_m AND a.last_m
  WHERE a.last_m >= a.first_m
  GROUP BY a.agreement_id, a.customer_id, a.first_m, a.last_m)
SELECT agreement_id, customer_id,
       CAST(last_m - first_m + 1 AS BIGINT) AS scheduled_months,
       paid_months,
       CAST(last_m - first_m + 1 - paid_months AS BIGINT) AS missed_months
FROM counted
WHERE last_m - first_m + 1 - paid_months > 0
"""
