"""CSV exports read back unchanged; delivered exports of any width and with line breaks load."""

from __future__ import annotations

import os

import pytest

from leaseflow.schemas import AGREEMENT_FIELDS
from leaseflow.sources.export import read_export_csv


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_wide_export_with_line_breaks(spark, scratch, ansi):
    # A made-up delivery: 62 further columns first, one of them holding a line break.
    names = [f"extra_{i}" for i in range(62)] + list(AGREEMENT_FIELDS)
    values = ['"two\nlines, ""quoted"""'] + ["x"] * 61 + ["LN-1", "C1", "CAR", "2023-01-01", "2024-01-01", "450.00", "EUR", "active"]
    with open(os.path.join(scratch, "wide.csv"), "w") as handle:
        handle.write(",".join(names) + "\n" + ",".join(values) + "\n")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = read_export_csv(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert [(r.agreement_id, r.status, str(r.monthly_payment)) for r in rows] == [("LN-1", "active", "450.00")]
