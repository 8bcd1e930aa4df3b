"""CSV files stored as text: exact values, columns by name, malformed files refused."""

from __future__ import annotations

from decimal import Decimal

import pytest

from leaseflow.plans.ledger_queries import load_export_documents as stored_documents
from leaseflow.schemas import AGREEMENT_FIELDS
from leaseflow.sources.documents import load_export_documents
from tests.conftest import table_folder

HEADER = ",".join(AGREEMENT_FIELDS)
SCHEMA = "file_name string, content string"


def load(spark, *contents):
    frame = spark.createDataFrame([(f"f{i}", c) for i, c in enumerate(contents)], SCHEMA)
    return [tuple(r) for r in load_export_documents(frame).collect()]


def test_values_are_exact_and_columns_found_by_name(spark):
    # Made-up records.
    mixed = (
        "\ufeffstatus,extra_1,remarks," + ",".join(AGREEMENT_FIELDS[:7]) + "\r\n\r\n"
        'active,x,"say ""hi"",\r\nthen C:\\new ",L1,NA,CAR,2020-01-01,2021-01-01," 12.50 ",EUR\r\n'
        '"",,  ,L2'
    )
    plain = f"{HEADER}\nL3,C1,CAR,a,b,7,eur,closed\nL3,C1,CAR,a,b,7,eur,closed\n"
    assert sorted(load(spark, mixed, plain, None, "", HEADER), key=str) == [
        ("f0", "L1", None, "CAR", "2020-01-01", "2021-01-01", Decimal("12.50"), "EUR", "active", 'say "hi",\r\nthen C:\\new '),
        ("f0", "L2", None, None, None, None, None, None, None, "  "),
        *[("f1", "L3", "C1", "CAR", "a", "b", Decimal("7.00"), "eur", "closed", None)] * 2,
    ]


def test_lone_carriage_returns_belong_to_their_value(spark):
    # Made-up records; only LF and CRLF end a record.
    content = f'{HEADER}\r\nL1,C\r1,"CAR\r",a,b,1,"E\r\nUR",act\rive\r\nL2,\r,,,,,,"x\ue000\r"'
    assert sorted(load(spark, content), key=str) == [
        ("f0", "L1", "C\r1", "CAR\r", "a", "b", Decimal("1.00"), "E\r\nUR", "act\rive", None),
        ("f0", "L2", "\r", None, None, None, None, None, "x\ue000\r", None),
    ]


@pytest.mark.parametrize(
    "content", [f"{HEADER}\n1,2,3,4,5,6,7,8,9", f'{HEADER}\n"L1,2', "agreement_id,status\nL1,active", f"{HEADER}\nL1,,,,,abc,,"]
)
def test_malformed_files_fail(spark, content):
    with pytest.raises(Exception):
        load(spark, content)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_files_load(spark, folder):
    assert stored_documents(spark, table_folder(folder)).count() > 0
