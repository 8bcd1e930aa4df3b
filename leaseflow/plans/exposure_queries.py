"""Exposure scores and yearly costs over stored agreements and the cleaned export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaseflow.operators import exposure
from leaseflow.plans.cleaning_queries import clean_agreements
from leaseflow.plans.sql_parts import ANNUAL_COST_SQL_EXPR, CLEANED_EXPORT_SQL, risk_score_sql
from leaseflow.tables import read_table


def risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Active exposure per customer of the stored agreements (status case ignored)."""
    return exposure.risk_scores(read_table(spark, folder, "loan_agreements"))


def risk_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure per customer of the cleaned export, missing customers pooled as ``UNKNOWN``."""
    return exposure.risk_scores(clean_agreements(spark, folder), ignore_case=False)


def annual_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored agreement with its yearly cost."""
    return exposure.annual_cost(read_table(spark, folder, "loan_agreements"))


def cleaned_annual_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned export line with its yearly cost, so case variants are priced."""
    return exposure.annual_cost(clean_agreements(spark, folder))


def exposure_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Active agreements, monthly total and yearly cost per currency and asset type."""
    return exposure.exposure_by_currency(read_table(spark, folder, "loan_agreements"))


def annual_cost_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Summed yearly cost and eligible agreements per customer."""
    return exposure.annual_cost_by_customer(read_table(spark, folder, "loan_agreements"))


RISK_SCORES_SQL = risk_score_sql("SELECT * FROM loan_agreements", "lower(status)")

RISK_SCORING_JOB_SQL = risk_score_sql(CLEANED_EXPORT_SQL, "status")

ANNUAL_COST_SQL = f"""
SELECT *, {ANNUAL_COST_SQL_EXPR} AS annual_cost FROM loan_agreements
"""

CLEANED_ANNUAL_COST_SQL = f"""
SELECT *, {ANNUAL_COST_SQL_EXPR} AS annual_cost FROM ({CLEANED_EXPORT_SQL}) c
"""

ANNUAL_COST_BY_CUSTOMER_SQL = f"""
SELECT customer_id,
       CAST(coalesce(sum(annual_cost), 0) AS DECIMAL(24,4)) AS total_annual_cost,
       count(*) FILTER (WHERE status = 'active' AND currency = 'EUR') AS eligible_agreements
FROM ({ANNUAL_COST_SQL}) a
GROUP BY customer_id
"""

EXPOSURE_BY_CURRENCY_SQL = """
SELECT upper(trim(currency)) AS currency, asset_type,
       count(*) AS agreement_count,
       CAST(coalesce(sum(monthly_payment), 0) AS DECIMAL(22,2)) AS total_monthly_payment,
       CAST(coalesce(12 * sum(monthly_payment), 0) AS DECIMAL(24,4)) AS total_annual_cost
FROM loan_agreements
WHERE lower(trim(status)) = 'active'
GROUP BY upper(trim(currency)), asset_type
"""
