"""Intake of delivered export files.

Every file is loaded once. Broken files are set aside with their content, and a register
keeps what became of each file. All three tables grow by one sub-folder per run that
finds new files:

- ``register``: one row per file with its outcome (``loaded``, ``empty`` or ``rejected``),
- ``rejected``: the content of rejected files and the reason,
- ``records``: the cleaned records of loaded files.

The records are written last. A run counts only once they are complete, so one that was
stopped leaves nothing that later runs or readers take into account, and its files are
taken in again. Two runs must not work on the same tables at the same time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaseflow.functions.text import null_if_missing, trim_whitespace
from leaseflow.operators.cleaning import any_error, clean_agreements
from leaseflow.schemas import CLEANED_EXPORT, EXPORT_LINEAGE_FIELDS, FLAG_COLUMNS, MONEY
from leaseflow.sources.documents import DOCUMENT_FIELDS, document_records, parsed_rows
from leaseflow.storage import list_subfolders

REGISTER = "file_name string, received_at timestamp, outcome string, records bigint, flagged_records bigint, reason string"
REJECTED = "file_name string, received_at timestamp, content string, reason string"
RECORDS = T.StructType(
    [T.StructField("file_name", T.StringType())]
    + [f for f in CLEANED_EXPORT.fields if f.name not in (*EXPORT_LINEAGE_FIELDS, *FLAG_COLUMNS)]
    + [T.StructField("remarks", T.StringType())]
    + [T.StructField(name, T.BooleanType()) for name in FLAG_COLUMNS]
)

#: Lists of new files with so many names or fewer are broadcast to find their contents.
MAX_BROADCAST_NAMES = 100_000


def _read(spark: SparkSession, root: str, table: str, schema: str | T.StructType) -> DataFrame:
    """The rows of ``table`` that complete runs have written."""
    runs = [name for name, complete in list_subfolders(spark, f"{root}/records") if complete]
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{table}/{run}" for run in runs])


def read_register(spark: SparkSession, root: str) -> DataFrame:
    """One row per file taken in so far."""
    return _read(spark, root, "register", REGISTER)


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Rejected files with their content and the reason."""
    return _read(spark, root, "rejected", REJECTED)


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned records of all loaded files, copies kept."""
    return _read(spark, root, "records", RECORDS)


def _records_and_end(name: str, content: str | None, received: str) -> Iterator[tuple]:
    """The records of one file, then a row with its time of receipt and what was wrong with it."""
    problem = None
    try:
        for record in document_records(name, content):
            yield *record, None, None
    except ValueError as error:
        problem = str(error)
    yield name, *[None] * len(DOCUMENT_FIELDS), received, problem


def _cleaned(documents: DataFrame) -> DataFrame:
    """Cleaned records with the ``problem`` of those that cannot be loaded, and one end row per file."""
    received = F.unix_micros(F.col("received_at").cast("timestamp")).cast("string")
    columns = ["file_name", *DOCUMENT_FIELDS, "received", "problem"]
    rows = parsed_rows(documents.select("file_name", "content", received), _records_and_end, columns)
    payment = null_if_missing("monthly_payment")
    money = trim_whitespace(payment).try_cast(MONEY)
    no_number = F.when(payment.isNotNull() & money.isNull(), F.concat(F.lit("monthly_payment is not a number: "), payment))
    fields = [(money if name == "monthly_payment" else null_if_missing(name)).alias(name) for name in DOCUMENT_FIELDS]
    return clean_agreements(
        rows.select("file_name", *fields, "received", F.coalesce("problem", no_number).alias("problem"))
    )


def _outcomes(rows: DataFrame) -> DataFrame:
    """The register's row for each file; counts are added up per task before the shuffle."""
    is_record = F.col("received").isNull()
    files = rows.groupBy("file_name").agg(
        F.timestamp_micros(F.max("received").cast("bigint")).alias("received_at"),
        F.count_if(is_record).alias("records"),
        F.count_if(is_record & any_error(rows)).alias("flagged_records"),
        F.min("problem").alias("reason"),
    )
    outcome = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("records") == 0, "empty").otherwise("loaded")
    counts = [F.when(F.col("reason").isNull(), F.col(n)).otherwise(0).alias(n) for n in ("records", "flagged_records")]
    return files.select("file_name", "received_at", outcome.alias("outcome"), *counts, "reason")


def _not_registered(documents: DataFrame, register: DataFrame) -> DataFrame:
    """The documents whose names are new; only names are compared, contents stay where they are."""
    names = documents.select("file_name").join(register.select("file_name"), "file_name", "left_anti").checkpoint()
    few = names.count() <= MAX_BROADCAST_NAMES
    return documents.join(F.broadcast(names) if few else names, "file_name", "left_semi")


def take_in(documents: DataFrame, root: str) -> None:
    """Take in the files of ``documents`` that the register below ``root`` lacks.

    ``documents`` has ``file_name`` (unique, never null), ``received_at`` and ``content``.
    A file is loaded whole or not at all: an unclosed quote, a record longer than the
    header, a missing column or a payment that is no number rejects it, and other files
    go on. Files without a data record are ``empty``. A name that is registered is not
    read again, whatever its content is by then.
    """
    spark = documents.sparkSession
    documents = _not_registered(documents.select("file_name", "received_at", "content"), read_register(spark, root))
    if documents.isEmpty():
        return
    run = uuid.uuid4().hex
    rows = _cleaned(documents).checkpoint()
    _outcomes(rows).write.parquet(f"{root}/register/{run}")
    register = spark.read.schema(REGISTER).parquet(f"{root}/register/{run}")
    broken = register.where("outcome = 'rejected'").select("file_name", "reason")
    rejected = documents.join(broken, "file_name").select("file_name", "received_at", "content", "reason")
    rejected.write.parquet(f"{root}/rejected/{run}")
    loaded = rows.where("received IS NULL").join(broken, "file_name", "left_anti")
    loaded.select(*RECORDS.fieldNames()).write.parquet(f"{root}/records/{run}")
