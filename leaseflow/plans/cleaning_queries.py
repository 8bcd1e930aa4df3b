"""Reading and cleaning the agreement export, one query per cleaning step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaseflow.operators import cleaning, versions
from leaseflow.plans.sql_parts import CLEANED_EXPORT_SQL, EXPORT_ROWS_SQL, parsed_date
from leaseflow.sources.export import normalise_export
from leaseflow.tables import read_table

def read_agreement_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines with missing tokens nulled and the payment read as money; nothing dropped."""
    return normalise_export(read_table(spark, folder, "agreement_export"))


def normalise_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines with the currency upper-cased."""
    return cleaning.normalise_currency(read_agreement_export(spark, folder))


def normalise_status(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines with the status lower-cased."""
    return cleaning.normalise_status(read_agreement_export(spark, folder))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines with both dates parsed to DATE."""
    return cleaning.parse_dates(read_agreement_export(spark, folder))


def flag_date_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines with dates parsed and ``has_date_error`` added."""
    return cleaning.flag_date_errors(read_agreement_export(spark, folder))


def flag_date_logic_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines with dates parsed and ``has_date_logic_error`` added."""
    return cleaning.flag_date_logic_errors(read_agreement_export(spark, folder))


def flag_payment_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines with ``has_payment_error`` added."""
    return cleaning.flag_payment_errors(read_agreement_export(spark, folder))


def fill_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines with a missing customer replaced by ``UNKNOWN``."""
    return cleaning.fill_customer_id(read_agreement_export(spark, folder))


def clean_agreements(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line cleaned and flagged."""
    return cleaning.clean_agreements(read_agreement_export(spark, folder))


def error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows carrying each error flag after cleaning."""
    return cleaning.error_summary(clean_agreements(spark, folder))


def error_counts_by_asset_type(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows and error flags per asset type as stored."""
    return cleaning.error_counts_by_asset_type(clean_agreements(spark, folder))


def conflicting_agreement_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Agreements whose exported lines disagree in their raw business fields."""
    return versions.conflicting_agreement_versions(read_table(spark, folder, "agreement_export"))


NORMALISED_CURRENCY_SQL = f"""
SELECT * REPLACE (upper(currency) AS currency) FROM ({EXPORT_ROWS_SQL}) e
"""

NORMALISED_STATUS_SQL = f"""
SELECT * REPLACE (lower(status) AS status) FROM ({EXPORT_ROWS_SQL}) e
"""

PARSED_DATES_SQL = f"""
SELECT * REPLACE ({parsed_date('start_date')} AS start_date, {parsed_date('end_date')} AS end_date)
FROM ({EXPORT_ROWS_SQL}) e
"""

DATE_ERRORS_SQL = f"""
SELECT *, (start_date IS NULL OR end_date IS NULL) AS has_date_error FROM ({PARSED_DATES_SQL}) p
"""

DATE_LOGIC_ERRORS_SQL = f"""
SELECT *, coalesce(end_date <= start_date, false) AS has_date_logic_error FROM ({PARSED_DATES_SQL}) p
"""

PAYMENT_ERRORS_SQL = f"""
SELECT *, coalesce(monthly_payment <= 0, false) AS has_payment_error FROM ({EXPORT_ROWS_SQL}) e
"""

FILLED_CUSTOMER_SQL = f"""
SELECT * REPLACE (coalesce(customer_id, 'UNKNOWN') AS customer_id) FROM ({EXPORT_ROWS_SQL}) e
"""

ERROR_SUMMARY_SQL = f"""
WITH c AS ({CLEANED_EXPORT_SQL})
SELECT 'has_date_error' AS flag, count(*) FILTER (WHERE has_date_error) AS error_count FROM c
UNION ALL
SELECT 'has_date_logic_error', count(*) FILTER (WHERE has_date_logic_error) FROM c
UNION ALL
SELECT 'has_payment_error', count(*) FILTER (WHERE has_payment_error) FROM c
"""

ERROR_COUNTS_BY_ASSET_TYPE_SQL = f"""
SELECT asset_type, count(*) AS row_count,
       count(*) FILTER (WHERE has_date_error) AS date_errors,
       count(*) FILTER (WHERE has_date_logic_error) AS date_logic_errors,
       count(*) FILTER (WHERE has_payment_error) AS payment_errors
FROM ({CLEANED_EXPORT_SQL}) c
GROUP BY asset_type
"""

CONFLICTING_VERSIONS_SQL = """
WITH v AS (
  SELECT agreement_id, count(*) AS version_count
  FROM (SELECT DISTINCT agreement_id, customer_id, asset_type, start_date, end_date,
                        monthly_payment, currency, status FROM agreement_export) d
  GROUP BY agreement_id),
l AS (
  SELECT agreement_id, count(*) AS line_count, min(exported_at) AS first_exported_at,
         max(exported_at) AS last_exported_at
  FROM agreement_export GROUP BY agreement_id)
SELECT l.agreement_id, v.version_count, l.line_count, l.first_exported_at, l.last_exported_at
FROM l JOIN v USING (agreement_id)
WHERE v.version_count > 1
"""
