"""Payment questions: boundaries of each query, hot keys and approximate quantiles."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from leaseflow.operators import payments as ops
from leaseflow.operators import portfolio
from leaseflow.operators.skew import find_hot_keys, join_splitting_hot_keys
from tests.conftest import table_folder

AGREEMENTS = (
    "agreement_id string, customer_id string, asset_type string, start_date date, end_date date, "
    "monthly_payment decimal(12,2), currency string, status string"
)
PAYMENTS = (
    "payment_id bigint, agreement_id string, payment_date date, amount_paid decimal(12,2), "
    "is_late boolean, recorded_at timestamp"
)
BORROWERS = "customer_id string, customer_name string, country string, segment string, balance string"

D = dt.date(2023, 3, 1)
TS = dt.datetime(2023, 3, 2)


def agreement(aid, cid="C1", asset="CAR", start=D, status="active", currency="EUR", pay="100.00"):
    end = start + dt.timedelta(days=365) if start else None
    return (aid, cid, asset, start, end, Decimal(pay) if pay else None, currency, status)


def payment(pid, aid, day=D, late=False, amount="10.00"):
    return (pid, aid, day, Decimal(amount) if amount else None, late, TS)


def test_corporate_exposure_counts_only_eur_active(spark):
    b = spark.createDataFrame([("C1", "n", "DNK", "CORPORATE", "1"), ("C2", "n", "SWE", "Corporate", "1")], BORROWERS)
    a = spark.createDataFrame(
        [agreement("A1", "C1"), agreement("A2", "C1", currency="USD"), agreement("A3", "C1"),
         agreement("B1", "C2"), agreement("B2", "C2")], AGREEMENTS)
    out = portfolio.corporate_exposure(b, a).collect()
    assert [(r.customer_id, r.agreement_count, r.total_monthly_exposure) for r in out] == [("C1", 2, Decimal("200.00"))]
    one_eur = spark.createDataFrame([agreement("A1", "C1"), agreement("A2", "C1", currency="USD")], AGREEMENTS)
    assert portfolio.corporate_exposure(b, one_eur).count() == 0


def test_late_payment_rate_threshold_and_null_late(spark):
    a = spark.createDataFrame([agreement("A", asset="CAR"), agreement("B", asset="FLEET")], AGREEMENTS)
    rows = [payment(i, "A") for i in range(100)]
    rows += [payment(1000 + i, "B", late=(i == 0)) for i in range(100)] + [(2000, "B", D, Decimal("1.00"), None, TS)]
    out = {r.asset_type: r.late_payment_rate for r in ops.late_payment_rate(spark.createDataFrame(rows, PAYMENTS), a).collect()}
    assert out == {"FLEET": 0.99}


def test_late_rate_rounds_half_up(spark):
    a = spark.createDataFrame([agreement("A")], AGREEMENTS)
    rows = [payment(i, "A", late=(i == 0)) for i in range(8000)]
    out = ops.late_payment_rate(spark.createDataFrame(rows, PAYMENTS), a).first()
    assert out.late_payment_rate == 0.01


def test_dormant_customers_boundaries(spark):
    as_of = dt.date(2024, 6, 30)
    b = spark.createDataFrame([(c, "n", "DNK", "RETAIL", "0") for c in ("C90", "C91", "CNEW", "CNEVER")], BORROWERS)
    a = spark.createDataFrame(
        [agreement("A90", "C90"), agreement("A91", "C91"), agreement("ANEW", "CNEW"),
         agreement("ACLOSED", "CNEW", status="closed"), agreement("ANEVER", "CNEVER")], AGREEMENTS)
    p = spark.createDataFrame(
        [payment(1, "A90", as_of - dt.timedelta(days=90)), payment(2, "A91", as_of - dt.timedelta(days=91)),
         payment(3, "ACLOSED", as_of - dt.timedelta(days=1))], PAYMENTS)
    out = {r.customer_id: r.last_payment_date for r in ops.dormant_customers(b, a, p, as_of=as_of).collect()}
    assert out == {"C91": as_of - dt.timedelta(days=91), "CNEVER": None}


def test_closed_only_customer_is_not_dormant(spark):
    b = spark.createDataFrame([("C1", "n", "DNK", "RETAIL", "0")], BORROWERS)
    a = spark.createDataFrame([agreement("A", "C1", status="closed")], AGREEMENTS)
    p = spark.createDataFrame([], PAYMENTS)
    assert ops.dormant_customers(b, a, p, as_of=D).count() == 0


def test_frequently_paid_agreements(spark):
    a = spark.createDataFrame(
        [agreement("FIVE"), agreement("SIX", status="Active"), agreement("NEXT", start=dt.date(2024, 1, 1)),
         agreement("LAST", start=dt.date(2023, 12, 31)), agreement("NULL", start=None)], AGREEMENTS)
    rows = []
    for aid, n in (("FIVE", 5), ("SIX", 6), ("NEXT", 9), ("LAST", 6), ("NULL", 9)):
        rows += [payment(hash((aid, i)) % 10**9, aid) for i in range(n)]
    out = {r.agreement_id: r.payment_count for r in ops.frequently_paid_agreements(a, spark.createDataFrame(rows, PAYMENTS)).collect()}
    assert out == {"SIX": 6, "LAST": 6}


def test_lookup_treats_quotes_as_text_and_balances_default_to_zero(spark):
    b = spark.createDataFrame(
        [("C1", " Anna ", "DNK", "RETAIL", " 786.3 "), ("C2", None, "SWE", "RETAIL", "n/a"),
         ("C3", "Øre", "FIN", "RETAIL", "NaN"), ("C4", "x", "FIN", "RETAIL", None),
         ("C5", "y", "FIN", "RETAIL", "12,345.67"), ("C6", "z", "FIN", "RETAIL", "-891.44"),
         ("C7", "w", "FIN", "RETAIL", "1e3"), ("C8", "v", "FIN", "RETAIL", "")], BORROWERS)
    assert portfolio.customer_lookup(b, "C1' OR '1'='1").count() == 0
    assert [tuple(r) for r in portfolio.customer_lookup(b, "C1").collect()] == [("C1", " Anna ", 786.3)]
    out = {r.id: r.balance for r in portfolio.customer_balances(b).collect()}
    assert out == {"C1": 786.3, "C2": 0.0, "C3": 0.0, "C4": 0.0, "C5": 0.0, "C6": -891.44, "C7": 1000.0, "C8": 0.0}


def test_orphans_keep_null_ids_and_copies(spark):
    a = spark.createDataFrame([agreement("A")], AGREEMENTS)
    p = spark.createDataFrame([payment(1, "A"), payment(2, None), payment(3, "Z"), payment(3, "Z")], PAYMENTS)
    assert sorted(r.payment_id for r in ops.orphan_payments(p, a).collect()) == [2, 3, 3]


def test_hot_key_join_equals_plain_join(spark):
    a = spark.createDataFrame([agreement(f"A{i}", asset=("CAR", "FLEET")[i % 2]) for i in range(20)] + [agreement("Z", asset=None)], AGREEMENTS)
    rows = [payment(i, "A0") for i in range(500)] + [payment(1000 + i, f"A{i % 25}") for i in range(200)]
    rows += [payment(5000, None), payment(5001, "Z")]
    p = spark.createDataFrame(rows, PAYMENTS)
    assert find_hot_keys(p, "agreement_id") [:1] == ["A0"]
    for how in ("inner", "left", "left_semi", "left_anti"):
        split = join_splitting_hot_keys(p, a.select("agreement_id", "asset_type"), "agreement_id", how)
        plain = p.join(a.select("agreement_id", "asset_type"), "agreement_id", how)
        assert sorted(map(repr, split.collect())) == sorted(map(repr, plain.select(*split.columns).collect())), how


def test_approx_quantiles_rank_within_one_percent(spark):
    folder = table_folder("sf0.01")
    p = spark.read.parquet(f"{folder}/loan_payments.parquet")
    a = spark.read.parquet(f"{folder}/loan_agreements.parquet")
    approx = {r.asset_type: r for r in ops.approx_payment_quantiles(p, a).collect()}
    values = (p.join(a.select("agreement_id", "asset_type"), "agreement_id")
              .where(F.col("amount_paid").isNotNull()).select("asset_type", "amount_paid").collect())
    groups: dict = {}
    for r in values:
        groups.setdefault(r.asset_type, []).append(r.amount_paid)
    assert set(groups) <= set(approx)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert approx[key].payment_count == n
        for q, got in ((0.5, approx[key].p50), (0.9, approx[key].p90), (0.99, approx[key].p99)):
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (key, q)


def test_agreement_payment_summary_includes_unpaid(spark):
    a = spark.createDataFrame([agreement("A"), agreement("B")], AGREEMENTS)
    p = spark.createDataFrame([payment(1, "A", late=True), payment(1, "A", late=True), payment(2, "A", amount=None)], PAYMENTS)
    out = {r.agreement_id: tuple(r)[2:] for r in ops.agreement_payment_summary(a, p).collect()}
    assert out == {"A": (3, Decimal("20.00"), 2, D), "B": (0, Decimal("0.00"), 0, None)}


def test_salted_hot_join_equals_plain_join(spark, monkeypatch):
    from leaseflow.operators import skew

    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    dim = spark.createDataFrame([("K", i) for i in range(5)] + [("J", 9)], "k string, v int")
    big = spark.createDataFrame([("K", i) for i in range(300)] + [("J", 1), (None, 2), ("Z", 3)], "k string, n int")
    for how in ("inner", "left", "left_semi", "left_anti"):
        split = skew.join_splitting_hot_keys(big, dim, "k", how)
        plain = big.join(dim, "k", how)
        assert sorted(map(repr, split.collect())) == sorted(map(repr, plain.select(*split.columns).collect())), how


def test_sampled_hot_key_detection_finds_a_third(spark):
    df = spark.range(0, 300_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.format_string("K%d", "id")).alias("k")
    )
    assert find_hot_keys(df, "k", sample_rows=20_000) == ["HOT"]


def test_payment_schedule_gaps(spark):
    a = spark.createDataFrame(
        [("G", "C1", "CAR", dt.date(2023, 1, 15), dt.date(2023, 6, 30), Decimal("1.00"), "EUR", "active"),
         ("OUT", "C2", "CAR", dt.date(2023, 1, 1), dt.date(2023, 3, 1), Decimal("1.00"), "EUR", "Active"),
         ("FULL", "C3", "CAR", dt.date(2023, 1, 1), dt.date(2023, 2, 1), Decimal("1.00"), "EUR", "active"),
         ("SHUT", "C4", "CAR", dt.date(2023, 1, 1), dt.date(2023, 2, 1), Decimal("1.00"), "EUR", "closed")],
        AGREEMENTS,
    )
    p = spark.createDataFrame(
        [payment(1, "G", dt.date(2023, 2, 3)), payment(2, "G", dt.date(2023, 2, 20)), payment(3, "G", dt.date(2023, 4, 1)),
         payment(4, "G", dt.date(2023, 8, 1)), payment(5, "OUT", dt.date(2022, 12, 31)),
         payment(6, "FULL", dt.date(2023, 1, 9)), payment(7, "FULL", dt.date(2023, 2, 9))],
        PAYMENTS,
    )
    out = {r.agreement_id: tuple(r)[2:] for r in ops.payment_schedule_gaps(a, p, as_of=dt.date(2024, 1, 1)).collect()}
    assert out == {"G": (6, 2, 4), "OUT": (3, 0, 3)}
