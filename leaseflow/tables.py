"""Access to the stored portfolio tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaseflow.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table by name with its declared schema.

    Parquet binds columns by name, so extra or reordered columns in the files do
    not shift values, and giving the schema spares reading file footers to
    infer it. Tables without a declared schema are read as they are.
    """
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(folder, name))
    return spark.read.schema(schema).parquet(table_path(folder, name))
