"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("borrowers", "loan_agreements", "agreement_export", "loan_payments", "balance_currencies", "exchange_rates")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    """A folder of test tables below ``TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("leaseflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    )
    existing = SparkSession.getActiveSession()
    session = existing or builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.stop()
        session = builder.config(
            "spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp")
        ).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
