"""Times of day are dropped unless they are asked for."""

from __future__ import annotations

import datetime as dt

import pytest

from leaseflow.operators import cleaning

FIELDS = "agreement_id string, customer_id string, start_date string, end_date string, monthly_payment decimal(12,2), currency string, status string"
DAY = [("2024-05-01 09:00", "2024-05-01T17:30:05"), ("2024-05-01", " 2024-05-01 00:00 "), ("2024-03-31 02:30", "2024-05-01 25:00"), (None, "1 Mar 2024")]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame([(str(n), "C", start, end, None, "EUR", "active") for n, (start, end) in enumerate(DAY)], FIELDS)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Copenhagen"])
def test_times_are_kept_on_request(spark, rows, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = cleaning.clean_agreements(rows, keep_time=True)
        again = cleaning.clean_agreements(found, keep_time=True)
        result = [tuple(r) for r in found.select("start_date", "end_date", "has_date_error", "has_date_logic_error").orderBy("agreement_id").collect()]
        assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, found.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    at = dt.datetime
    assert result == [
        (at(2024, 5, 1, 9), at(2024, 5, 1, 17, 30, 5), False, False),
        (at(2024, 5, 1), at(2024, 5, 1), False, True),
        (at(2024, 3, 31, 2, 30), None, True, False),
        (None, at(2024, 3, 1), True, False),
    ]


def test_default_compares_days(rows):
    flagged = cleaning.flag_date_logic_errors(rows).orderBy("agreement_id").collect()
    assert [r["has_date_logic_error"] for r in flagged] == [True, True, False, False]
    timed = cleaning.flag_date_logic_errors(cleaning.flag_date_errors(rows, keep_time=True), keep_time=True).orderBy("agreement_id").collect()
    assert [r["has_date_logic_error"] for r in timed] == [False, True, False, False]
