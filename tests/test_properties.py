"""Laws of cleaning and scoring over generated agreement rows."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leaseflow.operators import cleaning, exposure
from tests.rows import RAW_AGREEMENT_SCHEMA

texts = st.one_of(st.none(), st.sampled_from(["", " ", "NA", "x"]), st.text(max_size=6))
dates = st.one_of(
    st.none(),
    st.sampled_from(["2022-01-15", "2022/01/15", "15/01/2022", "01/02/2022", "2023-02-30", "not-a-date", " 2021-3-4 "]),
    st.dates().map(str),
)
payments = st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6, allow_nan=False).map(lambda v: round(v, 2)))
rows = st.lists(
    st.tuples(
        st.sampled_from(["LN-1", "LN-2", "LN-3"]),
        st.one_of(st.none(), st.sampled_from(["C1", "C2", "", "c1"])),
        st.one_of(st.none(), st.sampled_from(["CAR", "FLEET", "Car", "EQUIPMENT"])),
        dates,
        dates,
        payments,
        st.one_of(st.none(), st.sampled_from(["EUR", "eur", " usd", "GBP"])),
        st.one_of(st.none(), st.sampled_from(["active", "ACTIVE", "Active ", "closed"]), texts),
    ),
    max_size=30,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def canonical(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@SETTINGS
@given(data=rows)
def test_cleaning_laws(spark, data):
    raw = spark.createDataFrame(data, RAW_AGREEMENT_SCHEMA)
    cleaned = cleaning.clean_agreements(raw)
    assert cleaned.count() == len(data)
    assert canonical(cleaning.clean_agreements(cleaned)) == canonical(cleaned)
    flags = [F.col(c).isNull() for c in cleaning.error_flag_columns(cleaned)]
    assert cleaned.where(flags[0] | flags[1] | flags[2]).count() == 0
    assert cleaned.where(F.col("customer_id").isNull()).count() == 0


@SETTINGS
@given(data=rows)
def test_scores_add_up_and_ignore_partitioning(spark, data):
    cleaned = cleaning.clean_agreements(spark.createDataFrame(data, RAW_AGREEMENT_SCHEMA))
    scores = exposure.risk_scores(cleaned)
    counted = [
        r[5] for r in data
        if r[7] is not None and r[7].lower() == "active" and r[5] is not None and not math.isnan(r[5])
    ]
    total = scores.agg(F.sum("total_exposure"), F.sum("agreement_count")).first()
    assert (total[1] or 0) == len(counted)
    assert math.isclose(total[0] or 0.0, sum(counted), abs_tol=1e-6)
    assert scores.count() == len({(r[1] if r[1] is not None else "UNKNOWN") for r in data})
    one = exposure.risk_scores(cleaned.repartition(1))
    seven = exposure.risk_scores(cleaned.repartition(7))
    assert canonical(one) == canonical(seven)
