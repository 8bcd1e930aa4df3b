"""Arrears followed up: how agreements move between arrears classes, and whom to contact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leaseflow.functions.instalments import due_date, instalments_before
from leaseflow.operators.collections import EURO_TOTAL, rates_at
from leaseflow.operators.payments import distinct_payments


def arrears_roll_rates(agreements: DataFrame, payments: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """How many agreements moved from one arrears class to another at each month end after ``first`` up to ``last``.

    An agreement counts while it is in force on both month ends. Payments are added up per
    agreement and month before they meet the agreement's month ends, so even an agreement
    with very many payments has only some hundred rows.
    """
    start, end = F.greatest("start_date", F.lit(first)), F.least("end_date", F.lit(last))
    months = F.when((F.col("start_date") < F.col("end_date")) & (start <= end), F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month")))
    in_force = agreements.select(
        "agreement_id", "start_date", "end_date", "monthly_payment", F.explode(months).alias("month")
    ).withColumn("month_end", F.last_day("month")).where("month_end >= start_date and month_end < end_date")
    paid = (
        distinct_payments(payments.select("payment_id", "agreement_id", "payment_date", "amount_paid").where("payment_date is not null and agreement_id is not null"))
        .groupBy("agreement_id", F.last_day("payment_date").alias("month_end"))
        .agg(F.sum("amount_paid").alias("paid"))
    )
    in_time = Window.partitionBy("agreement_id").orderBy("month_end")
    so_far = F.coalesce(F.sum("paid").over(in_time), F.lit(0)).cast("decimal(22,2)")
    states = in_force.unionByName(paid, allowMissingColumns=True).withColumn("paid", so_far).where("start_date is not null")
    due = instalments_before(F.col("start_date"), F.date_add("month_end", 1))
    covered = F.when(F.col("paid") > 0, F.expr("paid div monthly_payment")).otherwise(0)
    oldest_unpaid = F.when((F.col("monthly_payment") > 0) & (covered < due), due_date(F.col("start_date"), covered))
    days = F.coalesce(F.datediff("month_end", oldest_unpaid), F.lit(0))
    name = F.when(days == 0, "0").when(days <= 30, "1-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("over 90")
    moves = states.withColumn("to_class", name).withColumn("from_class", F.lag("to_class").over(in_time)).where("from_class is not null")
    counts = moves.groupBy("month_end", "from_class", "to_class").agg(F.count("*").alias("agreements"))
    of_class = F.sum("agreements").over(Window.partitionBy("month_end", "from_class"))
    return counts.withColumn("share", F.col("agreements") / of_class)


def customers_to_contact(
    arrears: DataFrame, agreements: DataFrame, payments: DataFrame, borrowers: DataFrame, rates: DataFrame, as_of: dt.date
) -> DataFrame:
    """Customers with overdue agreements in ``arrears``: what they owe in euros, how late they are and when they last paid.

    Overdue agreements without a customer form one row. Amounts in currencies without a
    rate are left out of the total and counted.
    """
    last_paid = payments.where(F.col("payment_date") <= F.lit(as_of)).groupBy("agreement_id").agg(F.max("payment_date").alias("last_paid"))
    overdue = arrears.where("overdue_amount > 0").select("agreement_id", "overdue_amount", "days_past_due")
    rows = (
        agreements.select("agreement_id", "customer_id", F.upper("currency").alias("currency"))
        .join(overdue, "agreement_id", "left")
        .join(last_paid, "agreement_id", "left")
        .join(rates_at(rates, as_of), "currency", "left")
    )
    euros = F.sum(F.col("overdue_amount") * F.col("eur_rate"))
    customers = rows.groupBy("customer_id").agg(
        F.count("overdue_amount").alias("overdue_agreements"),
        F.coalesce(F.round(euros, 2), F.lit(0)).cast(EURO_TOTAL).alias("overdue_eur"),
        F.count_if(F.col("overdue_amount").isNotNull() & F.col("eur_rate").isNull()).alias("unconverted_agreements"),
        F.max("days_past_due").alias("days_past_due"),
        F.max("last_paid").alias("last_payment_date"),
    ).where("overdue_agreements > 0")
    named = customers.join(borrowers.select("customer_id", "customer_name", "segment"), "customer_id", "left")
    return named.select(
        "customer_id", "customer_name", "segment", "overdue_agreements", "overdue_eur", "unconverted_agreements", "days_past_due",
        "last_payment_date",
    )
