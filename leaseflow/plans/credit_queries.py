"""How agreements are paid off and how the portfolio's exposure is spread and has developed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from leaseflow.operators import allocation, arrears, collections, forecast, trends
from leaseflow.plans.cleaning_queries import clean_agreements
from leaseflow.plans.ledger_queries import ARREARS_AGEING_SQL, AS_OF, INSTALMENTS_SQL, RATES_SQL
from leaseflow.plans.sql_parts import CLEANED_EXPORT_SQL
from leaseflow.sources.sinks import overwrite_table
from leaseflow.storage import output_dir
from leaseflow.tables import read_table

#: Month ends that the exposure report covers.
FIRST_MONTH_END, LAST_MONTH_END = dt.date(2015, 1, 31), dt.date(2026, 12, 31)

#: Last day that the receipts forecast knows of unless another is given.
FORECAST_FROM = dt.date(2025, 12, 31)


def payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment with the instalments it paid and how early or late that was."""
    return allocation.allocate_payments(read_table(spark, folder, "loan_agreements"), read_table(spark, folder, "loan_payments"))


def exposure_subtotals(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Active exposure in euros by country, segment and asset type, with all subtotals."""
    tables = [read_table(spark, folder, name) for name in ("loan_agreements", "borrowers", "exchange_rates")]
    return collections.exposure_subtotals(*tables, as_of)


def time_to_first_late_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset type, the share of agreements still on time so many days after their start."""
    return trends.time_to_first_late_payment(read_table(spark, folder, "loan_agreements"), read_table(spark, folder, "loan_payments"))


def exposure_at_month_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Active exposure at every month end, from what had been exported by then."""
    return trends.exposure_at_month_ends(clean_agreements(spark, folder), FIRST_MONTH_END, LAST_MONTH_END)


def arrears_roll_rates(spark: SparkSession, folder: str, last: dt.date = AS_OF) -> DataFrame:
    """How agreements moved between arrears classes at every month end up to ``last``."""
    tables = [read_table(spark, folder, name) for name in ("loan_agreements", "loan_payments")]
    return arrears.arrears_roll_rates(*tables, FIRST_MONTH_END, last)


def collections_run(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Write the arrears of every agreement and the list of customers to contact for one day; returns the list.

    Each day has folders of its own, so running it again replaces only that day's outputs.
    """
    names = ("loan_agreements", "loan_payments", "borrowers", "exchange_rates")
    agreements, payments, borrowers, rates = [read_table(spark, folder, name) for name in names]
    arrears_path, contacts_path = [output_dir(spark, folder, "collections", name, f"as_of={as_of}") for name in ("arrears", "contacts")]
    overwrite_table(collections.arrears_ageing(agreements, payments, as_of), arrears_path)
    written = spark.read.parquet(arrears_path)
    overwrite_table(arrears.customers_to_contact(written, agreements, payments, borrowers, rates, as_of), contacts_path)
    return spark.read.parquet(contacts_path)


def receipts_forecast(spark: SparkSession, folder: str, as_of: dt.date = FORECAST_FROM) -> DataFrame:
    """Euros expected in each of the twelve months after ``as_of``, next to what came in."""
    tables = [read_table(spark, folder, name) for name in ("loan_agreements", "loan_payments", "exchange_rates")]
    return forecast.receipts_forecast(*tables, as_of)


PAYMENT_ALLOCATION_SQL = f"""
WITH paid AS (
  SELECT DISTINCT payment_id, agreement_id, payment_date, amount_paid FROM loan_payments SEMI JOIN loan_agreements USING (agreement_id)
  WHERE payment_date IS NOT NULL AND amount_paid IS NOT NULL),
totals AS (SELECT *, sum(amount_paid) OVER (PARTITION BY agreement_id ORDER BY payment_date, payment_id) AS total FROM paid),
-- Reversals take back the newest money: what a payment added remains up to the lowest later total.
kept AS (
  SELECT *, greatest(total - amount_paid, 0) AS low, min(total) OVER (
    PARTITION BY agreement_id ORDER BY payment_date, payment_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS high FROM totals),
due AS (
  SELECT agreement_id, day, monthly_payment, sum(monthly_payment) OVER (PARTITION BY agreement_id ORDER BY day) AS due_high
  FROM ({INSTALMENTS_SQL}) WHERE monthly_payment > 0),
ends AS (SELECT agreement_id, max(due_high) AS last_due FROM due GROUP BY agreement_id),
parts AS (
  SELECT payment_id, k.agreement_id, payment_date, day AS due_date, least(high, due_high) - greatest(low, due_high - monthly_payment) AS amount
  FROM kept k JOIN due d ON k.agreement_id = d.agreement_id AND low < due_high AND high > due_high - monthly_payment
  WHERE high > low
  UNION ALL
  SELECT payment_id, agreement_id, payment_date, NULL, high - greatest(low, coalesce(last_due, 0))
  FROM kept LEFT JOIN ends USING (agreement_id) WHERE high > greatest(low, coalesce(last_due, 0)))
SELECT payment_id, agreement_id, payment_date, due_date, amount, date_diff('day', due_date, payment_date) AS days_after_due FROM parts
"""

EXPOSURE_SUBTOTALS_SQL = f"""
WITH latest AS (
  SELECT currency, arg_max(eur_rate, rate_date) AS eur_rate FROM ({RATES_SQL}) WHERE rate_date <= DATE '{AS_OF}' GROUP BY currency),
rows AS (
  SELECT upper(trim(country)) AS country, upper(trim(segment)) AS segment, upper(trim(asset_type)) AS asset_type, a.customer_id,
         round(monthly_payment * eur_rate, 2) AS eur, eur_rate
  FROM loan_agreements a LEFT JOIN borrowers b USING (customer_id) LEFT JOIN latest l ON l.currency = upper(a.currency)
  WHERE lower(status) = 'active' AND a.customer_id IS NOT NULL AND monthly_payment IS NOT NULL)
SELECT country, segment, asset_type, grouping(country) = 1 AS all_countries, grouping(segment) = 1 AS all_segments,
       grouping(asset_type) = 1 AS all_asset_types, count(*) AS agreements, count(DISTINCT customer_id) AS customers,
       coalesce(sum(eur), 0) AS exposure_eur, count(*) FILTER (WHERE eur_rate IS NULL) AS unconverted_agreements
FROM rows GROUP BY CUBE (country, segment, asset_type) HAVING count(*) > 0
"""

TIME_TO_FIRST_LATE_PAYMENT_SQL = """
WITH times AS (
  SELECT asset_type, min(payment_date - start_date) FILTER (WHERE is_late) AS late, max(payment_date - start_date) AS latest
  FROM loan_payments JOIN loan_agreements USING (agreement_id) WHERE payment_date >= start_date GROUP BY agreement_id, asset_type),
days AS (SELECT asset_type, late AS days, count(*) AS first_late FROM times WHERE late IS NOT NULL GROUP BY ALL),
risk AS (
  SELECT d.*, (SELECT count(*) FROM times t WHERE t.asset_type IS NOT DISTINCT FROM d.asset_type AND coalesce(late, latest) >= d.days) AS at_risk
  FROM days d)
SELECT asset_type, days, at_risk, first_late, product(1 - first_late / at_risk) OVER (PARTITION BY asset_type ORDER BY days) AS on_time_share
FROM risk
"""

EXPOSURE_AT_MONTH_ENDS_SQL = f"""
WITH months AS (
  SELECT last_day(CAST(DATE '2015-01-01' + to_months(CAST(n AS INTEGER)) AS DATE)) AS month_end FROM range(0, 144) r(n)),
held AS (
  SELECT month_end, c.* FROM months JOIN ({CLEANED_EXPORT_SQL}) c ON c.exported_at < month_end + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY month_end, agreement_id ORDER BY exported_at DESC, export_file DESC, line_no DESC) = 1)
SELECT month_end, currency, count(*) AS agreements, count(DISTINCT customer_id) AS customers, sum(monthly_payment) AS monthly_exposure
FROM held WHERE status = 'active' AND monthly_payment IS NOT NULL GROUP BY month_end, currency
"""

ARREARS_ROLL_RATES_SQL = f"""
WITH months AS (
  SELECT last_day(CAST(DATE '2015-01-01' + to_months(CAST(n AS INTEGER)) AS DATE)) AS month_end FROM range(0, 138) r(n)),
due AS (
  SELECT agreement_id, day, sum(monthly_payment) OVER (PARTITION BY agreement_id ORDER BY day) AS owed
  FROM ({INSTALMENTS_SQL}) WHERE monthly_payment > 0),
paid AS (
  SELECT agreement_id, payment_date, sum(coalesce(sum(amount_paid), 0)) OVER (PARTITION BY agreement_id ORDER BY payment_date) AS paid
  FROM (SELECT DISTINCT * FROM loan_payments) WHERE payment_date IS NOT NULL GROUP BY agreement_id, payment_date),
held AS (
  SELECT a.agreement_id, month_end, coalesce(paid, 0) AS paid
  FROM (SELECT agreement_id, month_end FROM loan_agreements JOIN months ON start_date <= month_end AND end_date > month_end) a
  ASOF LEFT JOIN paid p ON a.agreement_id = p.agreement_id AND a.month_end >= p.payment_date),
late AS (
  SELECT h.agreement_id, month_end, coalesce(date_diff('day', min(day), month_end), 0) AS days
  FROM held h LEFT JOIN due d ON h.agreement_id = d.agreement_id AND day <= month_end AND owed > paid
  GROUP BY h.agreement_id, month_end),
classes AS (
  SELECT agreement_id, month_end, CASE WHEN days = 0 THEN '0' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
         WHEN days <= 90 THEN '61-90' ELSE 'over 90' END AS class FROM late)
SELECT n.month_end, o.class AS from_class, n.class AS to_class, count(*) AS agreements,
       count(*) / sum(count(*)) OVER (PARTITION BY n.month_end, o.class) AS share
FROM classes n JOIN classes o ON n.agreement_id = o.agreement_id AND o.month_end = last_day(CAST(n.month_end - INTERVAL 1 MONTH AS DATE))
GROUP BY n.month_end, o.class, n.class
"""

COLLECTIONS_RUN_SQL = f"""
WITH latest AS (
  SELECT currency, arg_max(eur_rate, rate_date) AS eur_rate FROM ({RATES_SQL}) WHERE rate_date <= DATE '{AS_OF}' GROUP BY currency),
last_paid AS (
  SELECT customer_id, max(payment_date) AS day FROM loan_payments JOIN loan_agreements USING (agreement_id)
  WHERE payment_date <= DATE '{AS_OF}' GROUP BY customer_id),
overdue AS (
  SELECT r.customer_id, count(*) AS agreements, coalesce(round(sum(overdue_amount * eur_rate), 2), 0) AS eur,
         count(*) FILTER (WHERE eur_rate IS NULL) AS unconverted, max(days_past_due) AS days
  FROM ({ARREARS_AGEING_SQL}) r JOIN loan_agreements a USING (agreement_id) LEFT JOIN latest l ON l.currency = upper(a.currency)
  WHERE overdue_amount > 0 GROUP BY r.customer_id)
SELECT o.customer_id, customer_name, segment, agreements AS overdue_agreements, eur AS overdue_eur,
       unconverted AS unconverted_agreements, days AS days_past_due, p.day AS last_payment_date
FROM overdue o LEFT JOIN borrowers b USING (customer_id) LEFT JOIN last_paid p ON p.customer_id IS NOT DISTINCT FROM o.customer_id
"""
