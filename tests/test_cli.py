"""The command-line runner writes a query's result."""

from __future__ import annotations

import os

import pytest

from leaseflow.__main__ import main, resolve
from leaseflow.plans.customer_queries import corporate_exposure
from tests.conftest import table_folder


def test_runner_writes_the_query_result(spark, scratch):
    out = os.path.join(scratch, "corporate")
    main(["customer_queries:corporate_exposure", table_folder("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    expected = corporate_exposure(spark, table_folder("sf0.001"))
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_runner_names_need_a_module_and_function():
    with pytest.raises(SystemExit):
        resolve("corporate_exposure")
    assert resolve("streaming.queries:stream_error_summary").__name__ == "stream_error_summary"
