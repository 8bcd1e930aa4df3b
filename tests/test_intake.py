"""Intake of delivered files: outcomes, tables, and runs that are repeated, stopped or fed bit by bit."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from leaseflow.operators.cleaning import any_error, clean_agreements
from leaseflow.plans.ledger_queries import delivered_files_intake
from leaseflow.schemas import AGREEMENT_FIELDS
from leaseflow.sources import intake
from leaseflow.sources.documents import load_export_documents
from leaseflow.tables import read_table
from tests.conftest import table_folder

HEADER = ",".join(AGREEMENT_FIELDS)
GOOD = "L1,C1,CAR,2020-01-01,2021-01-01,10,eur,Active"
NOON = dt.datetime(2024, 5, 1, 12, 0, 0, 123456)

# Made-up files: name, content, outcome, records, flagged records.
FILES = [
    ("sound", f"{HEADER}\n{GOOD}\n{GOOD}\nL2,,CAR,,2021-01-01,-5,EUR,active\n", "loaded", 3, 1),
    ("missing payment", f"{HEADER}\nL3,C1,CAR,2020-01-01,2021-01-01,NA,EUR,active", "loaded", 1, 0),
    ("nothing", None, "empty", 0, 0),
    ("no text", "", "empty", 0, 0),
    ("header", f"\ufeff{HEADER}\r\n\r\n", "empty", 0, 0),
    ("short header", "agreement_id,status\n", "empty", 0, 0),
    ("open quote", f'{HEADER}\n{GOOD}\n"L4,C1', "rejected", 0, 0),
    ("open header", '"agreement_id,status', "rejected", 0, 0),
    ("no column", "agreement_id,status\nL5,active", "rejected", 0, 0),
    ("long record", f"{HEADER}\n{GOOD}\n{GOOD},more", "rejected", 0, 0),
    ("bad payment", f"{HEADER}\n{GOOD}\nL6,C1,CAR,2020-01-01,2021-01-01,ten,EUR,active", "rejected", 0, 0),
]


def delivered(spark, files=FILES):
    rows = [(name, NOON, content, "clash") for name, content, *_ in files]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp, content string, reason string")


def state(spark, root):
    tables = intake.read_register(spark, root), intake.read_rejected(spark, root), intake.read_records(spark, root)
    return [sorted(map(tuple, table.collect()), key=str) for table in tables]


def test_every_file_gets_its_outcome(spark, scratch):
    intake.take_in(delivered(spark), scratch)
    register, rejected, records = state(spark, scratch)
    assert [row[:5] for row in register] == sorted((name, NOON, *rest) for name, _, *rest in FILES)
    assert all((row[5] is not None) == (row[2] == "rejected") for row in register)
    assert [row[:3] for row in rejected] == sorted((n, NOON, c) for n, c, outcome, *_ in FILES if outcome == "rejected")
    assert [row[:2] for row in records] == [("missing payment", "L3"), ("sound", "L1"), ("sound", "L1"), ("sound", "L2")]
    assert records[3][2] == "UNKNOWN" and records[3][-3:] == (True, False, True)


def test_files_in_bits_and_repeated_runs_leave_the_same(spark, scratch):
    intake.take_in(delivered(spark), f"{scratch}/once")
    for upto in (0, 2, 2, 7, len(FILES), len(FILES)):
        intake.take_in(delivered(spark, FILES[:upto]), f"{scratch}/bits")
    assert state(spark, f"{scratch}/bits") == state(spark, f"{scratch}/once")


@pytest.mark.parametrize("table", ["register", "rejected", "records"])
def test_a_stopped_run_is_made_up_for(spark, scratch, monkeypatch, table):
    intake.take_in(delivered(spark), f"{scratch}/once")
    intake.take_in(delivered(spark, FILES[:1]), f"{scratch}/stopped")
    before = state(spark, f"{scratch}/stopped")
    write = DataFrameWriter.parquet

    def stop(writer, path, *args, **options):
        if f"/stopped/{table}/" in path:
            raise InterruptedError
        write(writer, path, *args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(InterruptedError):
            intake.take_in(delivered(spark), f"{scratch}/stopped")
    assert state(spark, f"{scratch}/stopped") == before
    intake.take_in(delivered(spark), f"{scratch}/stopped")
    assert state(spark, f"{scratch}/stopped") == state(spark, f"{scratch}/once")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_files_match_loading_them_at_once(spark, folder):
    path = table_folder(folder)
    documents = read_table(spark, path, "export_documents")
    cleaned = clean_agreements(load_export_documents(documents))
    counts = cleaned.groupBy("file_name").agg(F.count("*").alias("n"), F.count_if(any_error(cleaned)).alias("flagged"))
    expected = {r.file_name: (r.n, r.flagged) for r in counts.collect()}
    received = {r.file_name: r.received_at for r in documents.select("file_name", "received_at").collect()}
    for _ in range(2):
        register = delivered_files_intake(spark, path).collect()
        assert {r.file_name: r.received_at for r in register} == received and len(register) == len(received)
        assert {r.file_name: (r.records, r.flagged_records) for r in register if r.outcome == "loaded"} == expected
        assert {r.outcome for r in register} <= {"loaded", "empty"}
