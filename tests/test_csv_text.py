"""CSV files cut into splits at any place give the records that reading them at once gives."""

from __future__ import annotations

import csv
import os
import random

import pytest

from leaseflow.schemas import AGREEMENT_FIELDS
from leaseflow.sources.csv_text import read_csv_records
from leaseflow.sources.export import read_export_csv


def made_up_records(number: int) -> list[list[str]]:
    """Records invented for these tests, with quotes, commas and many line breaks."""
    draw = random.Random(7)
    parts = ["a", "é", ",", '"', "\n", "\r\n", "\n\n", "long text ", "x" * 40]
    return [[str(n), "".join(draw.choices(parts, k=draw.randint(0, 12))), draw.choice(["", "plain"])] for n in range(number)]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def write(path: str, records: list[list[str]], line_end: str, mark: str = "") -> None:
    with open(path, "w", newline="", encoding="utf-8") as handle:
        handle.write(mark)
        csv.writer(handle, lineterminator=line_end).writerows(records)


def test_splits_give_the_same_records(spark, scratch, small_splits):
    records = made_up_records(300)
    write(os.path.join(scratch, "a.csv"), records, "\n", "\ufeff")
    write(os.path.join(scratch, "b.csv"), records[:150], "\r\n")
    write(os.path.join(scratch, "c.csv"), [["0", "one field over many splits\n" * 50, ""]], "\n")
    frame = read_csv_records(spark, scratch)
    assert frame.rdd.getNumPartitions() > 20
    found = {}
    for row in frame.collect():
        found.setdefault(os.path.basename(row["file"]), []).append([value or "" for value in row["values"]])
    by_number = lambda rows: sorted(rows, key=lambda row: int(row[0]))
    assert by_number(found["a.csv"]) == records and by_number(found["b.csv"]) == records[:150]
    assert found["c.csv"] == [["0", "one field over many splits\n" * 50, ""]]


def test_export_of_several_splits(spark, scratch, small_splits):
    rows = [[f"LN-{n}", "C1", "CAR", "2023-01-01", "2024-01-01", str(n), "EUR", "active", "remark,\n" * (n % 9)] for n in range(200)]
    write(os.path.join(scratch, "x.csv"), [[*AGREEMENT_FIELDS, "remarks"], *rows], "\r\n")
    found = read_export_csv(spark, scratch).collect()
    assert sorted((r.agreement_id, int(r.monthly_payment)) for r in found) == sorted((row[0], int(row[5])) for row in rows)


def test_unclosed_quote_fails(spark, scratch):
    write(os.path.join(scratch, "x.csv"), [list(AGREEMENT_FIELDS)], "\n")
    with open(os.path.join(scratch, "x.csv"), "a") as handle:
        handle.write('LN-1,"C1\nLN-2,C2\n')
    with pytest.raises(Exception, match="unexpected end of data"):
        read_export_csv(spark, scratch).collect()
