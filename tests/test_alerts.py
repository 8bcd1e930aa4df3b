"""Missed-instalment alerts over payments that arrive in several batches, with a stop in between."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from leaseflow.schemas import AGREEMENTS, PAYMENTS
from leaseflow.streaming.alerts import missed_instalment_alerts_result, start_missed_instalment_alerts
from leaseflow.streaming.jobs import StreamPaths
from leaseflow.streaming.sources import payment_stream
from tests.test_streaming import forget_last_commit

day = dt.date


def test_alerts_across_batches_and_a_restart(spark, scratch):
    agreements = spark.createDataFrame(
        [
            ("A1", "C1", "CAR", day(2024, 1, 31), day(2024, 5, 1), D("100.00"), "EUR", "Active"),
            ("A2", "C1", "CAR", day(2024, 1, 1), day(2024, 3, 1), D("10.00"), "EUR", "active"),
            ("A3", "C1", "CAR", day(2024, 1, 1), day(2024, 3, 1), D("10.00"), "EUR", "closed"),
            ("A4", "C1", "CAR", day(2024, 1, 1), None, D("10.00"), "EUR", "active"),
        ],
        AGREEMENTS,
    )
    source, paths = os.path.join(scratch, "in"), StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "progress"))

    def arrive_and_run(*payments):
        rows = [(number, key, None, amount, None, dt.datetime(*at, tzinfo=dt.timezone.utc)) for number, key, amount, at in payments]
        spark.createDataFrame(rows, PAYMENTS).coalesce(1).write.mode("append").parquet(source)
        run()

    def run():
        query = start_missed_instalment_alerts(payment_stream(spark, source), agreements, paths, compact_every=1)
        query.awaitTermination()
        assert query.exception() is None

    alerts = lambda: sorted(tuple(row) for row in missed_instalment_alerts_result(spark, paths).collect())
    first = [("A2", day(2024, 1, 1), day(2024, 1, 31), D("10.00"))]
    arrive_and_run((1, "A1", D("60.00"), (2024, 2, 1)), (1, "A1", D("60.00"), (2024, 2, 1)))
    assert alerts() == first
    # A1 has 60 of 100 when its alert is due on 1 March; the rest is recorded as that day begins.
    second = first + [("A2", day(2024, 2, 1), day(2024, 3, 2), D("10.00"))]
    second = sorted(second + [("A1", day(2024, 1, 31), day(2024, 3, 1), D("40.00"))])
    arrive_and_run((2, "A1", D("40.00"), (2024, 3, 1)), (1, "A1", D("60.00"), (2024, 2, 1)), (3, None, D("5.00"), (2024, 3, 2)))
    assert alerts() == second
    forget_last_commit(paths.checkpoint)
    run()
    assert alerts() == second
    # The instalment of 29 February is short by 70 on 30 March; that of 31 March is not yet due for an alert.
    arrive_and_run((4, "A1", D("30.00"), (2024, 3, 29)), (5, "A1", D("900.00"), (2024, 3, 30)))
    assert alerts() == sorted(second + [("A1", day(2024, 2, 29), day(2024, 3, 30), D("70.00"))])
