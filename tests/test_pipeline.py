"""The batch pipeline, the CSV reader and the current-state merge."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from leaseflow.operators import cleaning
from leaseflow.operators.versions import RECENCY, current_agreements
from leaseflow.plans import pipeline
from leaseflow.plans.cleaning_queries import clean_agreements, read_agreement_export
from leaseflow.schemas import CLEANED_EXPORT
from leaseflow.sources.export import read_export_csv
from leaseflow.sources.keyed_table import KeyedLatestTable
from tests.conftest import table_folder


def _write(path, text):
    with open(path, "w") as handle:
        handle.write(text)


def test_csv_binds_by_header_name_and_nulls_tokens(spark, scratch):
    src = os.path.join(scratch, "exports")
    os.makedirs(src)
    _write(os.path.join(src, "a.csv"),
           "agreement_id,customer_id,asset_type,start_date,end_date,monthly_payment,currency,status\n"
           "LN-1,C1,CAR,2022-01-01,2025-01-01, 450.00 ,EUR,active\n")
    _write(os.path.join(src, "b.csv"),
           "status,currency,monthly_payment,end_date,start_date,asset_type,customer_id,agreement_id\n"
           "closed,usd,NaN,2024-01-01,2021/01/01,FLEET,NA,LN-2\n")
    out = {r.agreement_id: r for r in read_export_csv(spark, src).collect()}
    assert out["LN-1"].monthly_payment == pytest.approx(450.0) and out["LN-1"].customer_id == "C1"
    assert out["LN-2"].customer_id is None and out["LN-2"].monthly_payment is None
    assert out["LN-2"].status == "closed" and out["LN-2"].start_date == "2021/01/01"
    assert out["LN-2"].export_file.endswith("b.csv")


def test_csv_with_non_numeric_payment_fails(spark, scratch):
    src = os.path.join(scratch, "bad")
    os.makedirs(src)
    _write(os.path.join(src, "a.csv"),
           "agreement_id,customer_id,asset_type,start_date,end_date,monthly_payment,currency,status\n"
           "LN-1,C1,CAR,2022-01-01,2025-01-01,abc,EUR,active\n")
    with pytest.raises(Exception, match="not a number"):
        read_export_csv(spark, src).collect()


def _snapshot(df):
    return sorted(map(repr, df.collect()))


def test_pipeline_rerun_gives_same_outputs(spark, scratch):
    folder = table_folder("odd")
    outputs = pipeline.PipelineOutputs(os.path.join(scratch, "out"))
    first = pipeline.run_pipeline(spark, outputs, export=read_agreement_export(spark, folder))
    before = (_snapshot(first.processed), _snapshot(first.risk_scores), _snapshot(first.summary))
    with open(glob_one(outputs.run_summary)) as handle:
        summary_text = handle.read()
    second = pipeline.run_pipeline(spark, outputs, export=read_agreement_export(spark, folder))
    assert (_snapshot(second.processed), _snapshot(second.risk_scores), _snapshot(second.summary)) == before
    with open(glob_one(outputs.run_summary)) as handle:
        assert handle.read() == summary_text
    assert summary_text.startswith("Agreement cleaning run\nAgreement rows cleaned: ")
    exported = spark.read.option("header", True).csv(outputs.asset_type_export)
    assert exported.count() == second.processed.count()


def glob_one(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    merged = os.path.join(folder, "_merged_for_test.txt")
    with open(merged, "w") as out:
        for p in parts:
            with open(os.path.join(folder, p)) as handle:
                out.write(handle.read())
    return merged


def test_pipeline_seeds_from_csv(spark, scratch):
    src = os.path.join(scratch, "csv")
    os.makedirs(src)
    _write(os.path.join(src, "a.csv"),
           "agreement_id,customer_id,asset_type,start_date,end_date,monthly_payment,currency,status\n"
           "LN-1,C1,CAR,2022-01-01,2025-01-01,450.00,eur,ACTIVE\nLN-2,,CAR,bad,2025-01-01,-1,EUR,active\n")
    outputs = pipeline.PipelineOutputs(os.path.join(scratch, "out"))
    result = pipeline.run_pipeline(spark, outputs, csv_path=src)
    assert spark.read.parquet(outputs.raw_agreements).count() == 2
    scores = {r.customer_id: r.agreement_count for r in result.risk_scores.collect()}
    assert scores == {"C1": 1, "UNKNOWN": 1}


def test_upsert_is_order_and_replay_independent(spark, scratch):
    folder = table_folder("odd")
    cleaned = clean_agreements(spark, folder).cache()
    files = [r[0] for r in cleaned.select("export_file").distinct().collect()]
    random.Random(7).shuffle(files)
    groups = [files[i::4] for i in range(4)]
    table = KeyedLatestTable(os.path.join(scratch, "current"), "agreement_id", RECENCY, CLEANED_EXPORT)
    expected = _snapshot(current_agreements(cleaned))
    for i, group in enumerate(groups + groups[:1]):
        table.apply(cleaned.where(F.col("export_file").isin(group)), batch_id=i)
        if i == 1:
            table.compact(spark, 1)
    table.apply(cleaned.where(F.col("export_file").isin(groups[2])), batch_id=2)
    merged = table.read(spark).select(*current_agreements(cleaned).columns)
    assert _snapshot(merged) == expected
    assert merged.count() == cleaned.select("agreement_id").distinct().count()
    table.compact(spark, 4)
    assert _snapshot(table.read(spark).select(*current_agreements(cleaned).columns)) == expected
    cleaned.unpersist()


def test_late_line_never_overwrites_newer(spark):
    import datetime as dt

    rows = [("LN-1", "C1", "CAR", "2022-01-01", "2025-01-01", 1.0, "EUR", "closed", "f2", 3, dt.datetime(2023, 5, 1)),
            ("LN-1", "C1", "CAR", "2022-01-01", "2025-01-01", 1.0, "EUR", "active", "f9", 1, dt.datetime(2023, 1, 1))]
    schema = ("agreement_id string, customer_id string, asset_type string, start_date string, end_date string, "
              "monthly_payment double, currency string, status string, export_file string, line_no int, exported_at timestamp")
    current = current_agreements(cleaning.clean_agreements(spark.createDataFrame(rows, schema))).first()
    assert current.status == "closed"


def test_csv_round_trip_with_reordered_files(spark, scratch):
    raw = spark.read.parquet(os.path.join(table_folder("sf0.01"), "agreement_export.parquet"))
    options = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    src = os.path.join(scratch, "exports")
    half = raw.where(F.col("line_no") % 2 == 0)
    raw.exceptAll(half).repartition(3).write.options(**options).csv(os.path.join(src, "plain"))
    half.select(*reversed(raw.columns)).repartition(2).write.options(**options).csv(os.path.join(src, "reordered"))
    got = read_export_csv(spark, os.path.join(src, "*"))
    expected = read_agreement_export(spark, table_folder("sf0.01"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_csv_file_without_header_fails(spark, scratch):
    src = os.path.join(scratch, "noheader")
    os.makedirs(src)
    _write(os.path.join(src, "a.csv"),
           "agreement_id,customer_id,asset_type,start_date,end_date,monthly_payment,currency,status\n"
           "LN-1,C1,CAR,2022-01-01,2025-01-01,1.00,EUR,active\n")
    _write(os.path.join(src, "b.csv"), "LN-2,C2,CAR,2022-01-01,2025-01-01,2.00,EUR,active\n")
    with pytest.raises(Exception, match="no header line"):
        read_export_csv(spark, src).collect()


def test_csv_header_with_byte_order_mark_and_quotes(spark, scratch):
    src = os.path.join(scratch, "bom")
    os.makedirs(src)
    _write(os.path.join(src, "a.csv"),
           "\ufeff\"agreement_id\",\"customer_id\",asset_type,start_date,end_date,monthly_payment,currency,status\r\n"
           "LN-1,C1,CAR,2022-01-01,2025-01-01,1.00,EUR,active\r\n")
    row = read_export_csv(spark, src).first()
    assert (row.agreement_id, row.customer_id, row.status) == ("LN-1", "C1", "active")


def test_quarantine_split_writes_both_tables_once(spark):
    folder = table_folder("odd")
    quarantined = pipeline.quarantine_flagged_agreements(spark, folder)
    outputs = pipeline.outputs_for(spark, folder)
    valid = spark.read.parquet(outputs.valid_agreements)
    cleaned = clean_agreements(spark, folder)
    assert valid.count() + quarantined.count() == cleaned.count()
    assert quarantined.where(~(F.col("has_date_error") | F.col("has_date_logic_error") | F.col("has_payment_error"))).count() == 0
    assert valid.where(F.col("has_date_error") | F.col("has_date_logic_error") | F.col("has_payment_error")).count() == 0
    assert valid.unionByName(quarantined).exceptAll(cleaned).count() == 0


def test_run_summary_file_lists_every_score_in_customer_order(spark):
    from leaseflow.plans.exposure_queries import risk_scoring_job

    folder = table_folder("odd")
    counts = dict(pipeline.run_summary(spark, folder).collect())
    with open(glob_one(pipeline.outputs_for(spark, folder).run_summary)) as handle:
        text = handle.read().splitlines()
    assert text[1] == f"Agreement rows cleaned: {counts['total_records']}"
    start = text.index("Exposure by customer:") + 2
    ids = [line.split()[0] for line in text[start:]]
    expected = sorted(r.customer_id for r in risk_scoring_job(spark, folder).collect())
    assert ids == expected
