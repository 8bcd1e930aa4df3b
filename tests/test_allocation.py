"""Payments matched with instalments, on days with many payments and reversals."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from leaseflow.operators.allocation import allocate_payments
from leaseflow.schemas import AGREEMENTS, PAYMENTS


def tables(spark, amounts, days):
    """One agreement of 100.00 a month over two years, with made-up payments dealt over ``days`` days."""
    start = dt.date(2024, 1, 1)
    agreement = {"agreement_id": "LN-1", "start_date": start, "end_date": dt.date(2026, 1, 1), "monthly_payment": Decimal(100)}
    payments = [
        {"payment_id": n, "agreement_id": "LN-1", "payment_date": start + dt.timedelta(n * days // len(amounts)), "amount_paid": Decimal(amount)}
        for n, amount in enumerate(amounts)
    ]
    fill = lambda rows, schema: spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)
    return fill([agreement], AGREEMENTS), fill(payments, PAYMENTS)


def remaining(amounts):
    """What is left of each payment when a reversal takes the newest money, or else the next."""
    left, missing = {}, 0
    for n, amount in enumerate(amounts):
        if amount > 0:
            used = min(amount, missing)
            missing -= used
            left[n] = amount - used
        else:
            missing -= amount
            for newest in sorted(left, reverse=True):
                taken = min(left[newest], missing)
                left[newest] -= taken
                missing -= taken
    return {n: amount for n, amount in left.items() if amount}


def test_reversals_take_the_newest_money(spark):
    draw = random.Random(3)
    amounts = [draw.choice([-90, -30, 20, 50, 70, 130]) for _ in range(400)]
    for days in (1, 7, 400):
        paid = {}
        for row in allocate_payments(*tables(spark, amounts, days)).collect():
            paid[row.payment_id] = paid.get(row.payment_id, 0) + row.amount
        assert paid == remaining(amounts)


def test_each_payment_of_a_day_is_looked_at_once(spark):
    """A minimum over all following rows is worked out anew for every row, which is quadratic on days with many payments."""
    plan = allocate_payments(*tables(spark, [10, 20], 1))._jdf.queryExecution().executedPlan().toString().lower()
    assert "unboundedpreceding$()" in plan and "unboundedfollowing$()" not in plan
