"""SQL fragments shared by the statements that state what each query returns.

They describe results for an engine that reads the same tables as views named
``borrowers``, ``loan_agreements``, ``agreement_export`` and ``loan_payments``.
"""

from leaseflow.functions.text import MISSING_TOKENS

_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)

# Date layouts in strptime notation, in the same order as the Spark patterns.
DATE_FORMATS_SQL = (
    "['%Y-%m-%d', '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M', "
    "'%Y-%m-%d %H:%M:%S', '%Y/%m/%d', '%Y%m%d', '%m/%d/%Y', '%d/%m/%Y', '%d %b %Y', "
    "'%b %d, %Y', '%B %d, %Y']"
)


def missing_to_null(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def parsed_date(col: str) -> str:
    return f"CAST(try_strptime(trim({col}), {DATE_FORMATS_SQL}) AS DATE)"


EXPORT_ROWS_SQL = f"""
SELECT {missing_to_null('agreement_id')} AS agreement_id,
       {missing_to_null('customer_id')} AS customer_id,
       {missing_to_null('asset_type')} AS asset_type,
       {missing_to_null('start_date')} AS start_date,
       {missing_to_null('end_date')} AS end_date,
       CAST(trim({missing_to_null('monthly_payment')}) AS DECIMAL(12,2)) AS monthly_payment,
       {missing_to_null('currency')} AS currency,
       {missing_to_null('status')} AS status,
       export_file, line_no, exported_at
FROM agreement_export
"""

CLEANED_EXPORT_SQL = f"""
SELECT agreement_id, coalesce(customer_id, 'UNKNOWN') AS customer_id, asset_type,
       sd AS start_date, ed AS end_date, monthly_payment,
       upper(currency) AS currency, lower(status) AS status,
       export_file, line_no, exported_at,
       (sd IS NULL OR ed IS NULL) AS has_date_error,
       coalesce(ed <= sd, false) AS has_date_logic_error,
       coalesce(monthly_payment <= 0, false) AS has_payment_error
FROM (SELECT *, {parsed_date('start_date')} AS sd, {parsed_date('end_date')} AS ed
      FROM ({EXPORT_ROWS_SQL}) e) p
"""

ANNUAL_COST_SQL_EXPR = """CAST(CASE WHEN status = 'active' AND currency = 'EUR'
            THEN monthly_payment * 12 * CASE asset_type WHEN 'CAR' THEN 0.95
                                                       WHEN 'FLEET' THEN 0.90 ELSE 1 END
            ELSE 0 END AS DECIMAL(20,4))"""


def risk_score_sql(source: str, status_expr: str) -> str:
    counted = f"{status_expr} = 'active' AND customer_id IS NOT NULL AND monthly_payment IS NOT NULL"
    return f"""
SELECT customer_id,
       CAST(coalesce(sum(monthly_payment) FILTER (WHERE {counted}), 0) AS DECIMAL(22,2)) AS total_exposure,
       count(monthly_payment) FILTER (WHERE {counted}) AS agreement_count,
       CASE WHEN count(monthly_payment) FILTER (WHERE {counted}) > 0
            THEN CAST(sum(monthly_payment) FILTER (WHERE {counted}) AS DOUBLE)
                 / count(monthly_payment) FILTER (WHERE {counted})
            ELSE 0.0 END AS avg_exposure
FROM ({source}) s
GROUP BY customer_id
"""
