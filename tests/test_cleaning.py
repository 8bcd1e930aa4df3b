"""Cleaning: normalisation, date parsing, flags, filled ids and the error summary."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leaseflow.operators import cleaning
from tests.rows import EIGHT_ROWS, RAW_AGREEMENT_SCHEMA, row


def frame(spark, rows, schema=RAW_AGREEMENT_SCHEMA):
    return spark.createDataFrame(rows, schema)


def only(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_valid_row_has_no_flags(spark):
    r = only(cleaning.clean_agreements(frame(spark, [row()])))
    assert (r.has_date_error, r.has_date_logic_error, r.has_payment_error) == (False, False, False)


def test_invalid_row_flags_dates_and_payment_but_not_logic(spark):
    bad = row(customer_id=None, start_date="not-a-date", end_date="also-bad", monthly_payment=-100.0)
    r = only(cleaning.clean_agreements(frame(spark, [bad])))
    assert r.has_date_error and r.has_payment_error
    assert r.has_date_logic_error is False
    assert r.customer_id == "UNKNOWN"


def test_mixed_rows_keep_all_rows_and_flag_per_row(spark):
    rows = [row(agreement_id="A"), row(agreement_id="B", start_date="2023-01-01", end_date="2022-01-01")]
    out = {r.agreement_id: r for r in cleaning.clean_agreements(frame(spark, rows)).collect()}
    assert len(out) == 2
    assert out["A"].has_date_logic_error is False
    assert out["B"].has_date_logic_error is True


def test_currency_upper_and_status_lower(spark):
    r = only(cleaning.clean_agreements(frame(spark, [row(currency="eur", status="ACTIVE")])))
    assert (r.currency, r.status) == ("EUR", "active")


def test_no_trimming_of_codes(spark):
    r = only(cleaning.clean_agreements(frame(spark, [row(currency=" eur", status="Active ")])))
    assert (r.currency, r.status) == (" EUR", "active ")


def test_error_summary_counts_each_flag(spark):
    rows = [row(agreement_id="A", start_date="bad", monthly_payment=-10.0),
            row(agreement_id="B", start_date="2023-01-01", end_date="2022-01-01")]
    summary = dict(cleaning.error_summary(cleaning.clean_agreements(frame(spark, rows))).collect())
    assert summary == {"has_date_error": 1, "has_date_logic_error": 1, "has_payment_error": 1}


def test_missing_customer_becomes_unknown(spark):
    assert only(cleaning.clean_agreements(frame(spark, [row(customer_id=None)]))).customer_id == "UNKNOWN"


def test_empty_customer_text_is_kept(spark):
    assert only(cleaning.fill_customer_id(frame(spark, [row(customer_id="")]))).customer_id == ""


def test_eight_row_sample_flag_counts(spark):
    cleaned = cleaning.clean_agreements(frame(spark, EIGHT_ROWS))
    summary = dict(cleaning.error_summary(cleaned).collect())
    assert summary == {"has_date_error": 2, "has_date_logic_error": 1, "has_payment_error": 1}
    assert cleaned.count() == 8


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2022-01-15", dt.date(2022, 1, 15)),
        ("01/02/2022", dt.date(2022, 1, 2)),
        ("13/02/2022", dt.date(2022, 2, 13)),
        ("2022/01/15", dt.date(2022, 1, 15)),
        ("20220115", dt.date(2022, 1, 15)),
        ("2022-01-15 00:00:00", dt.date(2022, 1, 15)),
        ("2022-01-15T10:30", dt.date(2022, 1, 15)),
        ("15 Jan 2022", dt.date(2022, 1, 15)),
        ("Jan 15, 2022", dt.date(2022, 1, 15)),
        ("January 15, 2022", dt.date(2022, 1, 15)),
        (" 2022-01-15 ", dt.date(2022, 1, 15)),
        ("2023-02-30", None),
        ("not-a-date", None),
        ("2022-01-15 junk", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_dates_formats(spark, text, expected):
    df = frame(spark, [row(start_date=text)])
    assert only(cleaning.parse_dates(df)).start_date == expected


def test_typed_dates_pass_through(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 1), dt.date(2023, 1, 1))], "start_date date, end_date date")
    assert only(cleaning.parse_dates(df)).end_date == dt.date(2023, 1, 1)


def test_equal_dates_are_a_logic_error(spark):
    r = only(cleaning.clean_agreements(frame(spark, [row(start_date="2022-01-01", end_date="2022-01-01")])))
    assert r.has_date_logic_error is True


@pytest.mark.parametrize("payment, flagged", [(0.0, True), (-1.0, True), (None, False), (float("nan"), False), (1.0, False)])
def test_payment_flag(spark, payment, flagged):
    r = only(cleaning.clean_agreements(frame(spark, [row(monthly_payment=payment)])))
    assert r.has_payment_error is flagged


def test_extra_columns_are_carried(spark):
    df = frame(spark, [row()]).withColumn("note", F.lit("kept"))
    out = cleaning.clean_agreements(df)
    assert "note" in out.columns and only(out).note == "kept"


def test_no_input_is_an_error():
    with pytest.raises(ValueError):
        cleaning.clean_agreements()


def test_extra_flag_column_is_counted_and_no_rows_give_zeros(spark):
    cleaned = cleaning.clean_agreements(frame(spark, [row()])).withColumn("has_x_error", F.lit(True))
    summary = dict(cleaning.error_summary(cleaned).collect())
    assert summary["has_x_error"] == 1
    empty = dict(cleaning.error_summary(cleaned.limit(0)).collect())
    assert set(empty.values()) == {0} and len(empty) == 4


def test_cleaning_keeps_rows_is_idempotent_and_flags_never_null(spark):
    odd = EIGHT_ROWS + [row(agreement_id=None, customer_id=None, asset_type=None, start_date=None,
                            end_date=None, monthly_payment=None, currency=None, status=None)] * 2
    once = cleaning.clean_agreements(frame(spark, odd))
    twice = cleaning.clean_agreements(once)
    assert once.count() == len(odd)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    nulls = once.where(F.col("has_date_error").isNull() | F.col("has_date_logic_error").isNull()
                       | F.col("has_payment_error").isNull())
    assert nulls.count() == 0


def test_quarantine_split_is_a_partition(spark):
    cleaned = cleaning.clean_agreements(frame(spark, EIGHT_ROWS + EIGHT_ROWS[:2]))
    valid, bad = cleaning.split_quarantine(cleaned)
    assert valid.count() + bad.count() == 10
    assert bad.count() == 5
    assert valid.intersect(bad).count() == 0
