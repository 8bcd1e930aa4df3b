"""Reading the legacy agreement export.

The export holds every business field as raw text. Reading it nulls the
missing-value tokens, reads the payment as money (failing the job on text that
is not a number) and leaves dates as text for the cleaning step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaseflow.functions.text import MISSING_TOKENS, null_if_missing, parse_money
from leaseflow.schemas import AGREEMENT_FIELDS, EXPORT_LINEAGE_FIELDS, MONEY
from leaseflow.sources.csv_text import read_csv_records


def normalise_export(raw: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Export lines with missing tokens as null and ``monthly_payment`` as ``DECIMAL(12,2)``.

    Columns are taken by name. Lineage columns (file, line, extraction time) are
    kept when present. Nothing is dropped or deduplicated.
    """
    out = []
    for name in AGREEMENT_FIELDS:
        value = null_if_missing(name, tokens)
        if name == "monthly_payment":
            value = parse_money(value, MONEY)
        out.append(value.alias(name))
    out += [F.col(c) for c in EXPORT_LINEAGE_FIELDS if c in raw.columns]
    return raw.select(*out)


# Most files whose header rows are broadcast to the tasks reading their records.
MAX_BROADCAST_FILES = 50_000


def read_export_csv(
    spark: SparkSession,
    path: str,
    *,
    tokens: tuple[str, ...] = MISSING_TOKENS,
    source_file_column: str | None = "export_file",
) -> DataFrame:
    """Read export CSV files (a file, folder or glob) binding columns by header name.

    Files may have any number of columns in any order, and quoted fields may hold
    commas, doubled quotes and line breaks; large files are read by several tasks. A
    record containing all eight agreement field names is its file's header, and every
    other record's values are taken from the positions that their names have there. A
    file without a header, or with a quote that is never closed, fails the job instead
    of losing its rows. When the files carry no ``export_file`` column, the source file
    name is recorded in it.
    """
    rows = read_csv_records(spark, path).select(F.col("values").alias("_values"), F.col("file").alias("_file"))
    names = F.transform("_values", F.btrim)
    is_header = F.size(F.array_intersect(names, F.array(*map(F.lit, AGREEMENT_FIELDS)))) == len(AGREEMENT_FIELDS)
    # Written out, so that a shuffle join can split the records of a large file.
    headers = rows.where(is_header).groupBy("_file").agg(F.first(names).alias("_header")).checkpoint()
    if headers.count() <= MAX_BROADCAST_FILES:
        headers = F.broadcast(headers)
    rows = rows.where(~is_header).join(headers, "_file", "left")
    missing = F.raise_error(F.concat(F.lit("CSV file has no header line: "), F.col("_file")))
    header = F.when(F.col("_header").isNull(), missing).otherwise(F.col("_header"))

    def field(name: str):
        position = F.array_position(header, F.lit(name)).cast("int")
        return F.when(position > 0, F.try_element_at(F.col("_values"), position))

    present = list(AGREEMENT_FIELDS) + list(EXPORT_LINEAGE_FIELDS)
    out = rows.select(*[field(name).alias(name) for name in present], "_file")
    if source_file_column:
        out = out.withColumn(source_file_column, F.coalesce(F.col(source_file_column), F.col("_file")))
    out = out.drop("_file")
    out = out.withColumn("line_no", F.col("line_no").try_cast(T.IntegerType())).withColumn(
        "exported_at", F.col("exported_at").try_cast(T.TimestampType())
    )
    return normalise_export(out, tokens)
