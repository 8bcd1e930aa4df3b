"""Legacy CSV exports whose files are stored as text, one row per delivered file."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseflow.functions.text import null_if_missing, parse_money
from leaseflow.schemas import AGREEMENT_FIELDS, MONEY
from leaseflow.sources.csv_text import CsvError, read_csv_text

DOCUMENT_FIELDS = (*AGREEMENT_FIELDS, "remarks")
_ROWS_AT_ONCE = 10_000


def document_records(name: str, content: str | None) -> Iterator[tuple]:
    """``name`` and the texts of ``DOCUMENT_FIELDS`` for every data record of one file.

    Fields are found by the names in the first record, wherever they stand. A file with
    an unclosed quote, a record longer than its header or records without a column for an
    agreement field raises an error that names the file. A header alone gives no records.
    """
    positions, width, missing = None, 0, set()
    try:
        for line, record in read_csv_text((content or "").removeprefix("\ufeff")):
            if positions is None:
                missing = set(AGREEMENT_FIELDS) - set(record)
                positions, width = [record.index(f) if f in record else None for f in DOCUMENT_FIELDS], len(record)
                continue
            if missing:
                raise ValueError(f"no column {', '.join(sorted(missing))}")
            if len(record) > width:
                raise ValueError(f"line {line} has more fields than the header")
            yield (name, *[record[p] if p is not None and p < len(record) else None for p in positions])
    except (CsvError, ValueError) as error:
        raise ValueError(f"malformed export {name}: {error}") from error


def parsed_rows(documents: DataFrame, rows_of: Callable[..., Iterator[tuple]], columns: Sequence[str]) -> DataFrame:
    """The rows that ``rows_of`` makes of the values of each document, as text ``columns``.

    Files are parsed where they lie, without a shuffle, and rows leave in blocks, so a
    long file is never held as rows all at once.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for values in zip(*(batch[name] for name in batch.columns)):
                for row in rows_of(*values):
                    rows.append(row)
                    if len(rows) == _ROWS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=columns, dtype="object")
                        rows = []
        yield pd.DataFrame(rows, columns=columns, dtype="object")

    return documents.mapInPandas(parse, ", ".join(f"{name} string" for name in columns))


def load_export_documents(documents: DataFrame) -> DataFrame:
    """All records of the files in ``content``, with missing tokens as null and payments as money."""
    records = parsed_rows(documents.select("file_name", "content"), document_records, ["file_name", *DOCUMENT_FIELDS])
    fields = [null_if_missing(name).alias(name) for name in DOCUMENT_FIELDS if name != "monthly_payment"]
    fields.insert(AGREEMENT_FIELDS.index("monthly_payment"), parse_money(null_if_missing("monthly_payment"), MONEY).alias("monthly_payment"))
    return records.select(F.col("file_name"), *fields)
