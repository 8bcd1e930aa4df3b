"""Streams: files arriving over several runs, a replayed batch, and the batch result at the end."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from leaseflow.operators import cleaning, exposure
from leaseflow.operators import payments as payment_ops
from leaseflow.operators.versions import current_agreements
from leaseflow.sources.export import normalise_export
from leaseflow.streaming import jobs
from leaseflow.streaming.sources import export_stream, payment_stream
from tests.conftest import table_folder

CHUNKS = 4


def split_into_files(table_file: str, target: str) -> list[str]:
    """Cut a stored table into CHUNKS files, keeping the stored row order."""
    table = pq.read_table(table_file)
    size = -(-table.num_rows // CHUNKS)
    os.makedirs(target, exist_ok=True)
    staging = target.rstrip("/") + "-staging"
    os.makedirs(staging, exist_ok=True)
    names = []
    for i in range(CHUNKS):
        name = f"part-{i}.parquet"
        pq.write_table(table.slice(i * size, size), os.path.join(staging, name))
        names.append((os.path.join(staging, name), os.path.join(target, name)))
    return names


def arrive(names):
    """Move staged files into the watched folder, as a landing job would."""
    for staged, final in names:
        os.rename(staged, final)


def forget_last_commit(checkpoint: str) -> None:
    """Act as if the query stopped after writing its last batch but before committing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def run(start, stream, paths, *extra, compact_every=None):
    options = {} if compact_every is None else {"compact_every": compact_every}
    query = start(stream, *extra, paths, **options) if extra else start(stream, paths, **options)
    query.awaitTermination()
    assert query.exception() is None


def rows(df):
    return sorted(map(repr, df.collect()))


EXPORT_JOBS = {
    "clean": (jobs.start_clean_export, jobs.clean_export_result, lambda c: c),
    "errors": (jobs.start_error_summary, jobs.error_summary_result, cleaning.error_summary),
    "scores": (jobs.start_risk_scores, jobs.risk_scores_result, lambda c: exposure.risk_scores(c, ignore_case=False)),
    "upsert": (jobs.start_upsert_agreements, jobs.upsert_agreements_result, current_agreements),
}


@pytest.mark.parametrize("name", sorted(EXPORT_JOBS))
def test_export_stream_restarts_exactly(spark, scratch, name):
    export_stream_case(spark, scratch, name, None)


@pytest.mark.parametrize("name", ["errors", "scores", "upsert"])
def test_export_stream_with_compaction(spark, scratch, name):
    export_stream_case(spark, scratch, name, 1)


def export_stream_case(spark, scratch, name, compact_every):
    start, result, batch = EXPORT_JOBS[name]
    src = os.path.join(scratch, "src")
    names = split_into_files(os.path.join(table_folder("odd"), "agreement_export.parquet"), src)
    paths = jobs.StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    arrive(names[:2])
    run(start, export_stream(spark, src, max_files_per_trigger=1), paths, compact_every=compact_every)
    if name != "clean":
        forget_last_commit(paths.checkpoint)
    arrive(names[2:])
    run(start, export_stream(spark, src, max_files_per_trigger=1), paths, compact_every=compact_every)
    run(start, export_stream(spark, src, max_files_per_trigger=1), paths, compact_every=compact_every)
    expected = batch(cleaning.clean_agreements(normalise_export(spark.read.parquet(src))))
    got = result(spark, paths)
    assert rows(got.select(*expected.columns)) == rows(expected)


PAYMENT_JOBS = {
    "dedup": (jobs.start_dedup_payments, jobs.dedup_payments_result, None),
    "late": (jobs.start_late_payment_rate, jobs.late_payment_rate_result, payment_ops.late_payment_rate),
    "last": (jobs.start_customer_last_payment, jobs.customer_last_payment_result, None),
}


@pytest.mark.parametrize("name", sorted(PAYMENT_JOBS))
def test_payment_stream_restarts_exactly(spark, scratch, name):
    payment_stream_case(spark, scratch, name, None)


@pytest.mark.parametrize("name", ["late", "last"])
def test_payment_stream_with_compaction(spark, scratch, name):
    payment_stream_case(spark, scratch, name, 2)


def payment_stream_case(spark, scratch, name, compact_every):
    start, result, _ = PAYMENT_JOBS[name]
    folder = table_folder("odd")
    agreements = spark.read.parquet(os.path.join(folder, "loan_agreements.parquet"))
    src = os.path.join(scratch, "src")
    names = split_into_files(os.path.join(folder, "loan_payments.parquet"), src)
    paths = jobs.StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    extra = () if name == "dedup" else (agreements,)
    arrive(names[:3])
    options = {} if name == "dedup" else {"compact_every": compact_every}
    run(start, payment_stream(spark, src, max_files_per_trigger=1), paths, *extra, **options)
    if name != "dedup":
        forget_last_commit(paths.checkpoint)
    arrive(names[3:])
    run(start, payment_stream(spark, src, max_files_per_trigger=1), paths, *extra, **options)
    payments = spark.read.parquet(src)
    if name == "dedup":
        expected = payment_ops.distinct_payments(payments)
    elif name == "late":
        expected = payment_ops.late_payment_rate(payments, agreements)
    else:
        expected = payment_ops.customer_last_payment(agreements, payments)
    got = result(spark, paths)
    assert rows(got.select(*expected.columns)) == rows(expected)

