"""Alerts for instalments that are still not covered some days after they fell due.

Payment records arrive as a stream whose clock is ``recorded_at``, in UTC days. Each
micro-batch is stored as one sum per agreement and day. An alert is raised once the clock
reaches its day, from the money recorded before that day. Everything recorded in earlier
batches lies before the alerts still to come, so one total per agreement is kept of it. A
record that arrives after newer ones counts for alerts not raised yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from leaseflow.functions.instalments import due_date, instalments_before
from leaseflow.schemas import EXPOSURE, MONEY
from leaseflow.sources.batch_log import BatchLog
from leaseflow.streaming.jobs import COMPACT_EVERY, StreamPaths, _start

EPOCH = dt.date(1970, 1, 1)


def _paid_log(paths: StreamPaths) -> BatchLog:
    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("agreement_id").agg(F.max("day").alias("day"), F.sum("paid").cast("decimal(38,2)").alias("paid"))

    return BatchLog(f"{paths.output}/paid", combine, "agreement_id string, day int, paid decimal(38,2)")


def _alert_log(paths: StreamPaths) -> BatchLog:
    schema = "agreement_id string, due_date date, alert_date date, missing_amount decimal(12,2)"
    return BatchLog(f"{paths.output}/alerts", lambda rows: rows, schema)


def missed_instalments(agreements: DataFrame, paid: DataFrame, after: int | None, upto: int, grace_days: int) -> DataFrame:
    """Instalments of active agreements whose alert day lies after ``after`` and not after ``upto``, and which are not covered by then.

    ``paid`` holds sums per ``agreement_id`` and ``day``; days are counted from 1970.
    Payments cover the oldest instalments first.
    """

    def due_by(day: int):
        limit = F.lit(EPOCH + dt.timedelta(day - grace_days + 1))
        return instalments_before(F.col("start_date"), F.when(F.col("end_date").isNotNull(), F.least("end_date", limit)))

    first, last = F.lit(0) if after is None else due_by(after), due_by(upto)
    due = (
        agreements.where("lower(status) = 'active' and monthly_payment > 0")
        .select("agreement_id", "start_date", "monthly_payment", F.explode(F.when(last > first, F.sequence(first, last - 1))).alias("number"))
        .withColumn("due_date", due_date(F.col("start_date"), F.col("number")))
        .select(
            "agreement_id", "due_date", "monthly_payment", (F.unix_date("due_date") + grace_days).alias("day"),
            (F.col("monthly_payment") * (F.col("number") + 1)).cast(EXPOSURE).alias("owed"),
        )
    )
    before = Window.partitionBy("agreement_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    both = due.unionByName(paid.where("agreement_id is not null"), allowMissingColumns=True)
    gap = F.col("owed") - F.coalesce(F.sum("paid").over(before), F.lit(0))
    return both.withColumn("gap", gap).where("due_date is not null and gap > 0").select(
        "agreement_id", "due_date", F.date_add("due_date", grace_days).alias("alert_date"),
        F.least("gap", "monthly_payment").cast(MONEY).alias("missing_amount"),
    )


def start_missed_instalment_alerts(
    payments: DataFrame,
    agreements: DataFrame,
    paths: StreamPaths,
    trigger: dict | None = None,
    compact_every: int = COMPACT_EVERY,
    grace_days: int = 30,
) -> StreamingQuery:
    """Append one alert per instalment that is not covered ``grace_days`` after its due date.

    Re-delivered payments count once. A batch that is run again replaces its own sums and
    alerts, so a restart neither repeats nor loses any.
    """
    paid, alerts = _paid_log(paths), _alert_log(paths)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.floor(F.unix_seconds("recorded_at") / 86_400).cast("int").alias("day")
        paid.write(batch.groupBy("agreement_id", day).agg(F.sum("amount_paid").cast("decimal(38,2)").alias("paid")), batch_id)
        earlier, arrived = paid.read(spark, upto=batch_id - 1), paid.read_batch(spark, batch_id)
        after, newest = earlier.agg(F.max("day")).first()[0], arrived.agg(F.max("day")).first()[0]
        if newest is not None and (after is None or newest > after):
            alerts.write(missed_instalments(agreements, earlier.unionByName(arrived), after, newest, grace_days), batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            paid.compact(spark, batch_id)

    once = payments.select("payment_id", "agreement_id", "amount_paid", "recorded_at").dropDuplicates(["payment_id"])
    return _start(once.writeStream.foreachBatch(each_batch), paths, trigger)


def missed_instalment_alerts_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All alerts raised so far."""
    return _alert_log(paths).read(spark)
