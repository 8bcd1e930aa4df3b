"""Which payment paid which instalment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leaseflow.functions.instalments import due_date, instalments_before
from leaseflow.schemas import EXPOSURE, MONEY


def _remaining_money(payments: DataFrame, terms: DataFrame) -> DataFrame:
    """``payments`` with ``terms`` and the money that remains of each in the end, as the range from ``low`` to ``high`` of its agreement's total.

    A payment lifts the total from one height to another, a reversal lowers it again and
    so takes back what came last. Of a payment remains what lies above zero and below the
    lowest total reached after it. Totals are taken within each day first and then over the
    days, so an agreement with a large share of all payments is spread over many tasks. The
    lowest later total is a running minimum from the last payment backwards, which costs one
    step per payment however many a day has.
    """
    day = Window.partitionBy("agreement_id", "payment_date")
    backwards = day.orderBy(F.desc("payment_id")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = payments.repartition("agreement_id", "payment_date").distinct()
    rows = rows.withColumn("height", F.sum("amount_paid").over(day.orderBy("payment_id")))
    days = rows.groupBy("agreement_id", "payment_date").agg(F.sum("amount_paid").alias("total"), F.min("height").alias("least"))
    over_days = Window.partitionBy("agreement_id")
    days = days.withColumn("before", F.sum("total").over(over_days.orderBy("payment_date")) - F.col("total"))
    later_days = over_days.orderBy(F.desc("payment_date")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("after", F.min(F.col("before") + F.col("least")).over(later_days)).drop("total", "least")
    both = rows.withColumn("later", F.min("height").over(backwards)).join(days.join(terms, "agreement_id"), ["agreement_id", "payment_date"])
    return both.select(
        "payment_id", "payment_date", *terms.columns,
        F.greatest(F.col("before") + F.col("height") - F.col("amount_paid"), F.lit(0)).cast(EXPOSURE).alias("low"),
        F.least(F.col("before") + F.col("later"), "after").cast(EXPOSURE).alias("high"),
    ).where("high > low")


def allocate_payments(agreements: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per payment and instalment that it covers wholly or partly, the oldest instalment first.

    Reversals take back the money received last, or what comes next if there is none.
    Money beyond the last instalment has a null ``due_date``. Payments without a date, an
    amount or a known agreement are left out, re-deliveries count once.
    """
    needed = payments.select("payment_id", "agreement_id", "payment_date", "amount_paid")
    count = F.when(F.col("monthly_payment") > 0, instalments_before(F.col("start_date"), F.col("end_date"))).otherwise(0)
    terms = agreements.select("agreement_id", "start_date", "monthly_payment", count.alias("instalments"))
    covered = (F.col("monthly_payment") * F.col("instalments")).cast(EXPOSURE)
    money = _remaining_money(needed.where("payment_date is not null and amount_paid is not null"), terms)
    rows = money.withColumn("covered", F.when(F.col("instalments") > 0, covered).otherwise(0).cast(EXPOSURE))
    # Instalment n takes the money from n to n + 1 times its amount.
    first = F.expr("low div monthly_payment")
    last = F.least(F.expr("cast(ceil(high / monthly_payment) as bigint)"), F.col("instalments").cast("long")) - 1
    numbers = F.when(F.col("low") < F.col("covered"), F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    beyond = F.when(F.col("high") > F.col("covered"), F.array(F.lit(None).cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
    parts = rows.withColumn("number", F.explode(F.concat(numbers, beyond)))
    inside = F.col("number").isNotNull()
    start = F.when(inside, F.greatest(F.col("low"), F.col("number") * F.col("monthly_payment"))).otherwise(F.greatest("low", "covered"))
    stop = F.when(inside, F.least(F.col("high"), (F.col("number") + 1) * F.col("monthly_payment"))).otherwise(F.col("high"))
    day = F.when(inside, due_date(F.col("start_date"), F.col("number")))
    return parts.select(
        "payment_id", "agreement_id", "payment_date", day.alias("due_date"), (stop - start).cast(MONEY).alias("amount"),
        F.datediff("payment_date", day).cast("long").alias("days_after_due"),
    )
