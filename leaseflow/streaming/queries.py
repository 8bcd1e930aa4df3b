"""Streaming jobs run over a folder of stored tables until every row has arrived.

The stored export and payment tables are read as streams in stored order; each
job processes what is available and stops, keeping its progress below the
shared checkpoint folder. Running a job again resumes from that progress, so
nothing is processed twice, and returns the job's current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leaseflow.plans.ledger_queries import INSTALMENTS_SQL
from leaseflow.storage import output_dir
from leaseflow.streaming import alerts, jobs
from leaseflow.streaming.sources import export_stream, payment_stream
from leaseflow.tables import read_table, table_path


def _paths(spark: SparkSession, folder: str, name: str) -> jobs.StreamPaths:
    return jobs.StreamPaths(
        output=output_dir(spark, folder, "streams", name, "output"),
        checkpoint=output_dir(spark, folder, "streams", name, "checkpoint"),
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger; raise what it raised."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure


def _exports(spark: SparkSession, folder: str) -> DataFrame:
    return export_stream(spark, table_path(folder, "agreement_export"))


def _payments(spark: SparkSession, folder: str) -> DataFrame:
    return payment_stream(spark, table_path(folder, "loan_payments"))


def stream_clean_export(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving export lines, cleaned and appended to the processed table."""
    paths = _paths(spark, folder, "clean_export")
    run_until_caught_up(jobs.start_clean_export(_exports(spark, folder), paths))
    return jobs.clean_export_result(spark, paths)


def stream_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Running error flag counts over arriving export lines."""
    paths = _paths(spark, folder, "error_summary")
    run_until_caught_up(jobs.start_error_summary(_exports(spark, folder), paths))
    return jobs.error_summary_result(spark, paths)


def stream_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Running exposure scores per customer over arriving export lines."""
    paths = _paths(spark, folder, "risk_scores")
    run_until_caught_up(jobs.start_risk_scores(_exports(spark, folder), paths))
    return jobs.risk_scores_result(spark, paths)


def stream_upsert_agreements(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state agreements kept up to date from arriving export lines."""
    paths = _paths(spark, folder, "upsert_agreements")
    run_until_caught_up(jobs.start_upsert_agreements(_exports(spark, folder), paths))
    return jobs.upsert_agreements_result(spark, paths)


def stream_dedup_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Each arriving payment passed on once."""
    paths = _paths(spark, folder, "dedup_payments")
    run_until_caught_up(jobs.start_dedup_payments(_payments(spark, folder), paths))
    return jobs.dedup_payments_result(spark, paths)


def stream_late_payment_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Late-payment rate per asset type kept current as payments arrive."""
    paths = _paths(spark, folder, "late_payment_rate")
    agreements = read_table(spark, folder, "loan_agreements")
    run_until_caught_up(jobs.start_late_payment_rate(_payments(spark, folder), agreements, paths))
    return jobs.late_payment_rate_result(spark, paths)


def stream_customer_last_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Latest payment date and payment count per customer kept current as payments arrive."""
    paths = _paths(spark, folder, "customer_last_payment")
    agreements = read_table(spark, folder, "loan_agreements")
    run_until_caught_up(jobs.start_customer_last_payment(_payments(spark, folder), agreements, paths))
    return jobs.customer_last_payment_result(spark, paths)


def missed_instalment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per instalment not covered 30 days after its due date, raised as payments arrive."""
    paths = _paths(spark, folder, "missed_instalment_alerts")
    agreements = read_table(spark, folder, "loan_agreements")
    run_until_caught_up(alerts.start_missed_instalment_alerts(_payments(spark, folder), agreements, paths))
    return alerts.missed_instalment_alerts_result(spark, paths)


MISSED_INSTALMENT_ALERTS_SQL = f"""
WITH due AS (
  SELECT agreement_id, day AS due_date, day + 30 AS alert_date, monthly_payment,
         sum(monthly_payment) OVER (PARTITION BY agreement_id ORDER BY day) AS owed
  FROM ({INSTALMENTS_SQL}) SEMI JOIN (SELECT agreement_id FROM loan_agreements WHERE lower(status) = 'active') USING (agreement_id)
  WHERE monthly_payment > 0),
daily AS (
  SELECT agreement_id, CAST(recorded_at AS DATE) AS day, coalesce(sum(amount_paid), 0) AS paid
  FROM (SELECT DISTINCT * FROM loan_payments) GROUP BY ALL),
totals AS (SELECT agreement_id, day, sum(paid) OVER (PARTITION BY agreement_id ORDER BY day) AS paid FROM daily)
SELECT d.agreement_id, due_date, alert_date, least(monthly_payment, owed - coalesce(paid, 0)) AS missing_amount
FROM due d ASOF LEFT JOIN totals t ON d.agreement_id = t.agreement_id AND d.alert_date > t.day
WHERE owed > coalesce(paid, 0) AND alert_date <= (SELECT max(recorded_at) FROM loan_payments)
"""
