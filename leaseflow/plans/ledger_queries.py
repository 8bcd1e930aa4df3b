"""What agreements cost, owe and looked like over time, and how their two sources compare."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from leaseflow.operators import cleaning, collections, exposure, versions
from leaseflow.plans.cleaning_queries import clean_agreements
from leaseflow.plans.exposure_queries import ANNUAL_COST_SQL
from leaseflow.plans.pipeline import CURRENT_AGREEMENTS_SQL
from leaseflow.plans.sql_parts import CLEANED_EXPORT_SQL
from leaseflow.sources import documents, intake
from leaseflow.sources.sinks import overwrite_table
from leaseflow.storage import output_dir
from leaseflow.tables import read_table

#: Day on which arrears and balances are judged unless another is given.
AS_OF = dt.date(2026, 6, 30)


def agreement_term_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of every stored agreement over its whole term, with its customer's total."""
    return exposure.term_cost(read_table(spark, folder, "loan_agreements"))


def arrears_ageing(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Amount overdue and days past due of every active agreement."""
    return collections.arrears_ageing(
        read_table(spark, folder, "loan_agreements"), read_table(spark, folder, "loan_payments"), as_of
    )


def monthly_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Instalments due against payments received per month, in euros."""
    tables = [read_table(spark, folder, name) for name in ("loan_agreements", "loan_payments", "exchange_rates")]
    return collections.monthly_collections(*tables)


def balance_against_exposure(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every customer's balance and monthly exposure in euros."""
    names = ("borrowers", "balance_currencies", "loan_agreements", "exchange_rates")
    return collections.balance_against_exposure(*[read_table(spark, folder, name) for name in names], as_of)


def agreement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history table of all exported agreements anew; returns its content."""
    path = output_dir(spark, folder, "tables", "agreement_history")
    overwrite_table(versions.agreement_history(clean_agreements(spark, folder)), path)
    return spark.read.parquet(path)


def reconcile_agreements(spark: SparkSession, folder: str) -> DataFrame:
    """Fields on which the newest exported values and the stored agreements disagree."""
    system = read_table(spark, folder, "loan_agreements")
    for step in (cleaning.normalise_currency, cleaning.normalise_status, cleaning.fill_customer_id):
        system = step(system)
    return versions.reconcile_agreements(versions.current_agreements(clean_agreements(spark, folder)), system)


def load_export_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the legacy CSV files exactly as delivered."""
    return documents.load_export_documents(read_table(spark, folder, "export_documents"))


def delivered_files_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Load the legacy CSV files that are new since the last run; returns the register of all files."""
    root = output_dir(spark, folder, "intake")
    intake.take_in(read_table(spark, folder, "export_documents"), root)
    return intake.read_register(spark, root)


AGREEMENT_TERM_COST_SQL = f"""
WITH terms AS (
  SELECT agreement_id, customer_id, annual_cost, start_date, end_date,
         CASE WHEN end_date > start_date THEN
           (SELECT max(n) FROM range(0, 60) r(n) WHERE start_date + to_years(CAST(n AS INTEGER)) <= end_date) END AS full_years
  FROM ({ANNUAL_COST_SQL}) a),
days AS (
  SELECT *, date_diff('day', CAST(start_date + to_years(CAST(full_years AS INTEGER)) AS DATE), end_date) AS extra_days FROM terms),
-- In whole numbers: cost in ten-thousandths times days, then cents rounded half away from zero.
units AS (SELECT *, CAST(annual_cost * 10000 AS HUGEINT) * (365 * full_years + extra_days) AS units FROM days),
costs AS (
  SELECT *, CAST(sign(units) * ((2 * abs(units) + 36500) // 73000) AS DECIMAL(24,0)) * 0.01 AS term_cost FROM units)
SELECT agreement_id, customer_id, annual_cost, full_years, extra_days, term_cost,
       coalesce(sum(term_cost) OVER (PARTITION BY customer_id), 0) AS customer_term_cost
FROM costs
"""

INSTALMENTS_SQL = """
SELECT agreement_id, upper(currency) AS currency, monthly_payment, CAST(start_date + to_months(CAST(n AS INTEGER)) AS DATE) AS day
FROM loan_agreements, range(0, 600) r(n)
WHERE start_date + to_months(CAST(n AS INTEGER)) < end_date
"""

ARREARS_AGEING_SQL = f"""
WITH paid AS (
  SELECT agreement_id, sum(amount_paid) AS paid FROM (SELECT DISTINCT * FROM loan_payments)
  WHERE payment_date <= DATE '{AS_OF}' GROUP BY agreement_id),
due AS (
  SELECT agreement_id, day, sum(monthly_payment) OVER (PARTITION BY agreement_id ORDER BY day) AS so_far
  FROM ({INSTALMENTS_SQL}) WHERE monthly_payment > 0 AND day <= DATE '{AS_OF}'),
sums AS (
  SELECT a.agreement_id, any_value(customer_id) AS customer_id, coalesce(max(so_far), 0) AS due_amount,
         coalesce(any_value(paid), 0) AS paid_amount, min(day) FILTER (WHERE so_far > coalesce(paid, 0)) AS oldest
  FROM loan_agreements a LEFT JOIN due USING (agreement_id) LEFT JOIN paid USING (agreement_id)
  WHERE lower(status) = 'active' GROUP BY a.agreement_id)
SELECT agreement_id, customer_id, due_amount, paid_amount, greatest(due_amount - paid_amount, 0) AS overdue_amount,
       oldest AS oldest_unpaid_date, coalesce(date_diff('day', oldest, DATE '{AS_OF}'), 0) AS days_past_due
FROM sums
"""

RATES_SQL = """
SELECT DISTINCT upper(currency) AS currency, rate_date, eur_rate FROM exchange_rates
WHERE eur_rate IS NOT NULL AND upper(currency) <> 'EUR'
UNION ALL SELECT 'EUR', DATE '1900-01-01', 1
"""

MONTHLY_COLLECTIONS_SQL = f"""
WITH amounts AS (
  SELECT currency, day, 1 AS instalments, monthly_payment AS due, 0 AS payments, 0 AS received FROM ({INSTALMENTS_SQL})
  UNION ALL
  SELECT upper(a.currency), payment_date, 0, 0, 1, amount_paid
  FROM (SELECT DISTINCT * FROM loan_payments) p LEFT JOIN loan_agreements a USING (agreement_id)
  WHERE payment_date IS NOT NULL)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, sum(instalments) AS instalments,
       coalesce(round(sum(due * eur_rate), 2), 0) AS due_eur, sum(payments) AS payments,
       coalesce(round(sum(received * eur_rate), 2), 0) AS received_eur
FROM amounts a ASOF LEFT JOIN ({RATES_SQL}) r ON a.currency = r.currency AND a.day >= r.rate_date
GROUP BY ALL
"""

BALANCE_AGAINST_EXPOSURE_SQL = f"""
WITH latest AS (
  SELECT currency, arg_max(eur_rate, rate_date) AS eur_rate FROM ({RATES_SQL}) WHERE rate_date <= DATE '{AS_OF}' GROUP BY currency),
exposure AS (
  SELECT customer_id, round(sum(monthly_payment * eur_rate), 2) AS total, count(*) FILTER (WHERE eur_rate IS NULL) AS unconverted
  FROM loan_agreements a LEFT JOIN latest l ON l.currency = upper(a.currency)
  WHERE lower(status) = 'active' AND monthly_payment IS NOT NULL GROUP BY customer_id),
euros AS (
  SELECT b.customer_id,
         CASE WHEN regexp_full_match(trim(balance), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(balance) AS DOUBLE) ELSE 0.0 END * CAST(l.eur_rate AS DOUBLE) AS balance_eur,
         coalesce(total, 0) AS exposure_eur, coalesce(unconverted, 0) AS unconverted_agreements
  FROM borrowers b LEFT JOIN balance_currencies c USING (customer_id)
  LEFT JOIN latest l ON l.currency = upper(c.balance_currency) LEFT JOIN exposure e ON e.customer_id = b.customer_id)
SELECT *, CASE WHEN exposure_eur > 0 THEN balance_eur / CAST(exposure_eur AS DOUBLE) END AS months_covered FROM euros
"""

_FIELDS = "agreement_id, customer_id, asset_type, start_date, end_date, monthly_payment, currency, status"

AGREEMENT_HISTORY_SQL = f"""
WITH lines AS (
  SELECT {_FIELDS}, exported_at, row({_FIELDS}) AS version FROM ({CLEANED_EXPORT_SQL}) c
  QUALIFY row_number() OVER (PARTITION BY agreement_id, exported_at ORDER BY export_file DESC, line_no DESC) = 1),
changes AS (
  SELECT * FROM lines
  QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY agreement_id ORDER BY exported_at))
SELECT {_FIELDS}, exported_at AS valid_from, lead(exported_at) OVER (PARTITION BY agreement_id ORDER BY exported_at) AS valid_to
FROM changes
"""

_COMPARED = ("customer_id", "asset_type", "start_date", "end_date", "monthly_payment", "currency", "status")

RECONCILED_AGREEMENTS_SQL = f"""
WITH e AS ({CURRENT_AGREEMENTS_SQL}),
s AS (SELECT * REPLACE (coalesce(customer_id, 'UNKNOWN') AS customer_id, upper(currency) AS currency, lower(status) AS status)
      FROM loan_agreements)
SELECT coalesce(e.agreement_id, s.agreement_id) AS agreement_id, 'agreement_id' AS field,
       e.agreement_id AS export_value, s.agreement_id AS system_value
FROM e FULL JOIN s ON e.agreement_id = s.agreement_id WHERE e.agreement_id IS NULL OR s.agreement_id IS NULL
""" + "".join(
    f"UNION ALL SELECT agreement_id, '{c}', CAST(e.{c} AS VARCHAR), CAST(s.{c} AS VARCHAR)\n"
    f"FROM e JOIN s USING (agreement_id) WHERE e.{c} IS DISTINCT FROM s.{c}\n"
    for c in _COMPARED
)
