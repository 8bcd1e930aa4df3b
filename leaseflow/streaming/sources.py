"""Streaming readers of the export and payment feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaseflow.schemas import PAYMENTS, RAW_EXPORT
from leaseflow.storage import is_file

ANY_AGE = "100000d"


def _file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None):
    """Stream the files of folder ``path``; a single file is streamed from its folder by name.

    Files count whatever their age: by default Spark ignores those dated over a week
    before the newest. The list of files seen so far then grows with the feed; a
    ``cleanSource`` option that archives processed files keeps their folder small.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def export_stream(
    spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw export lines as they land in Parquet files at ``path``, in stored order per file."""
    return _file_stream(spark, path, RAW_EXPORT, max_files_per_trigger)


def payment_stream(
    spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Payment records as they land in Parquet files at ``path``."""
    return _file_stream(spark, path, PAYMENTS, max_files_per_trigger)
