"""Plan shape: no Python in the plans, no shuffle where none is needed, filters pushed to the scan."""

from __future__ import annotations

import pytest

from leaseflow.plans import cleaning_queries as cq
from leaseflow.plans import exposure_queries as eq
from leaseflow.plans import payment_queries as pq
from tests.conftest import table_folder


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query", [cq.clean_agreements, eq.annual_cost, eq.risk_scores, pq.late_payment_rate, pq.customer_last_payment]
)
def test_no_python_in_plan(spark, query):
    plan = plan_of(query(spark, table_folder("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("query", [cq.clean_agreements, eq.annual_cost, cq.read_agreement_export])
def test_no_shuffle_in_row_wise_queries(spark, query):
    assert "Exchange" not in plan_of(query(spark, table_folder("sf0.001")))


def test_risk_scores_shuffle_once(spark):
    plan = plan_of(eq.risk_scores(spark, table_folder("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_start_date_range_is_pushed_to_the_scan(spark):
    plan = plan_of(pq.frequently_paid_agreements(spark, table_folder("sf0.001")))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(start_date" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(pq.late_payment_rate(spark, table_folder("sf0.001")))
    assert "ReadSchema: struct<agreement_id:string,is_late:boolean>" in plan
