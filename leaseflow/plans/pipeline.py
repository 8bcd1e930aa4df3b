"""The agreement batch pipeline and its steps: seed, extract, clean, score, load.

Every output is replaced as a whole, so a rerun, or a rerun after a stop part
way, leaves each output as one complete run would. The cleaned rows are
written once and read back from the shared folder before the other outputs
are derived from them: the lineage is cut, lost executors recompute nothing
upstream, and all outputs see the same rows. The outputs are not written as
one transaction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseflow.operators import cleaning, exposure, reports
from leaseflow.operators.versions import CURRENT_STATE_COLUMNS, RECENCY
from leaseflow.plans.cleaning_queries import clean_agreements, read_agreement_export
from leaseflow.plans.sql_parts import CLEANED_EXPORT_SQL, EXPORT_ROWS_SQL
from leaseflow.schemas import AGREEMENTS, CLEANED_EXPORT
from leaseflow.sources import sinks
from leaseflow.sources.database import extract_stored_table
from leaseflow.sources.export import read_export_csv
from leaseflow.sources.keyed_table import KeyedLatestTable
from leaseflow.storage import output_dir, path_exists
from leaseflow.tables import table_path

PROCESSED_SCHEMA = CLEANED_EXPORT


@dataclass
class PipelineOutputs:
    """Where one pipeline run writes, all below one root folder."""

    root: str

    @property
    def raw_agreements(self) -> str:
        return f"{self.root}/tables/raw_agreements"

    @property
    def processed_agreements(self) -> str:
        return f"{self.root}/tables/processed_agreements"

    @property
    def risk_scores(self) -> str:
        return f"{self.root}/tables/risk_scores"

    @property
    def agreement_split(self) -> str:
        return f"{self.root}/tables/agreement_split"

    @property
    def valid_agreements(self) -> str:
        return f"{self.agreement_split}/quarantined=false"

    @property
    def quarantined_agreements(self) -> str:
        return f"{self.agreement_split}/quarantined=true"

    @property
    def asset_type_export(self) -> str:
        return f"{self.root}/exports/agreements_by_asset_type"

    @property
    def run_summary(self) -> str:
        return f"{self.root}/reports/run_summary_txt"

    @property
    def current_agreements(self) -> str:
        return f"{self.root}/tables/current_agreements"


def outputs_for(spark: SparkSession, folder: str) -> PipelineOutputs:
    return PipelineOutputs(output_dir(spark, folder))


@dataclass
class PipelineResult:
    processed: DataFrame
    risk_scores: DataFrame
    summary: DataFrame


def flag_counts(cleaned: DataFrame) -> DataFrame:
    """``(metric, value)``: ``total_records`` then the rows carrying each error flag, one aggregate."""
    flags = cleaning.error_flag_columns(cleaned)
    row = cleaned.agg(
        F.count(F.lit(1)).alias("total_records"),
        *[F.count_if(F.col(c).cast("boolean")).alias(c) for c in flags],
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in row.columns])
    return row.select(F.inline(pairs))


def write_run_summary(counts: DataFrame, scores: DataFrame, path: str) -> None:
    """Text summary: record and flag counts, then every score row ordered by customer."""
    values = [(r["metric"], r["value"]) for r in counts.collect()]
    total = dict(values).get("total_records", 0)
    head = ["Agreement cleaning run", f"Agreement rows cleaned: {total}", "", "Rows carrying each flag:"]
    head += [f"  {k}: {v}" for k, v in values if k != "total_records"]
    head += ["", "Exposure by customer:"]
    header, body = reports.text_table_lines(scores, ["customer_id"], first_line_no=len(head) + 2)
    fixed = [("summary", i + 1, t) for i, t in enumerate(head)] + [("summary", len(head) + 1, header)]
    lines = reports.fixed_lines(scores.sparkSession, fixed).select("line_no", "line").unionByName(body)
    sinks.write_placed_lines(lines, path)


def run_pipeline(
    spark: SparkSession,
    outputs: PipelineOutputs,
    *,
    export: DataFrame | None = None,
    csv_path: str | None = None,
) -> PipelineResult:
    """Seed (only from files), extract, clean, score, then write table, export and summary.

    ``export`` is already-read export lines; ``csv_path`` names export files,
    which are first loaded into the ``raw_agreements`` table and read from
    there. One of the two must be given.
    """
    if csv_path is not None:
        sinks.overwrite_table(read_export_csv(spark, csv_path), outputs.raw_agreements)
        export = spark.read.parquet(outputs.raw_agreements)
    if export is None:
        raise ValueError("give export rows or a csv_path")
    sinks.overwrite_table(cleaning.clean_agreements(export), outputs.processed_agreements)
    processed = spark.read.parquet(outputs.processed_agreements)
    sinks.overwrite_table(exposure.risk_scores(processed, ignore_case=False), outputs.risk_scores)
    scores = spark.read.parquet(outputs.risk_scores)
    sinks.export_partitioned_csv(processed, outputs.asset_type_export, "asset_type")
    counts = flag_counts(processed)
    write_run_summary(counts, scores, outputs.run_summary)
    return PipelineResult(processed, scores, counts)


def seed_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace ``raw_agreements`` with the export lines; returns the table's content."""
    outputs = outputs_for(spark, folder)
    sinks.overwrite_table(read_agreement_export(spark, folder), outputs.raw_agreements)
    return spark.read.parquet(outputs.raw_agreements)


def overwrite_processed_agreements(spark: SparkSession, folder: str) -> DataFrame:
    """Replace ``processed_agreements`` with the cleaned export; returns the table's content."""
    outputs = outputs_for(spark, folder)
    sinks.overwrite_table(clean_agreements(spark, folder), outputs.processed_agreements)
    return spark.read.parquet(outputs.processed_agreements)


def quarantine_flagged_agreements(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and flagged cleaned rows to two tables; returns the quarantine table.

    One pass: the cleaned rows are written once, partitioned by whether any error
    flag is set, which yields the valid table (``quarantined=false``) and the
    quarantine table (``quarantined=true``) side by side. A rerun replaces both.
    """
    outputs = outputs_for(spark, folder)
    cleaned = clean_agreements(spark, folder)
    flagged = cleaned.withColumn("quarantined", cleaning.any_error(cleaned))
    writer = flagged.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("quarantined").parquet(outputs.agreement_split)
    for table in (outputs.valid_agreements, outputs.quarantined_agreements):
        if not path_exists(spark, table):
            spark.createDataFrame([], PROCESSED_SCHEMA).write.parquet(table)
    return spark.read.schema(PROCESSED_SCHEMA).parquet(outputs.quarantined_agreements)


def export_by_asset_type(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows as CSV, one sub-folder per asset type; returns the rows read back."""
    outputs = outputs_for(spark, folder)
    sinks.export_partitioned_csv(clean_agreements(spark, folder), outputs.asset_type_export, "asset_type")
    return sinks.read_partitioned_csv(spark, outputs.asset_type_export, PROCESSED_SCHEMA)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Record and flag counts of a cleaning run, with the text summary and scores written.

    The export is cleaned once: one aggregation by customer gathers both the
    exposure sums and the row and flag counts, and the run totals are the sums
    of those per-customer counts. The per-customer table has one row per
    customer, so it is kept for its two uses instead of cleaning twice.
    """
    outputs = outputs_for(spark, folder)
    cleaned = clean_agreements(spark, folder)
    flags = cleaning.error_flag_columns(cleaned)
    counted = (F.col("status") == F.lit("active")) & F.col("monthly_payment").isNotNull()
    payment = F.when(counted, F.col("monthly_payment"))
    per_customer = cleaned.groupBy("customer_id").agg(
        F.sum(payment).alias("_total"),
        F.count(payment).alias("agreement_count"),
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c)).alias(c) for c in flags],
    ).persist()
    total = F.coalesce(F.col("_total"), F.lit(0).cast(per_customer.schema["_total"].dataType))
    scores = per_customer.select(
        "customer_id",
        total.alias("total_exposure"),
        "agreement_count",
        F.when(F.col("agreement_count") > 0, total.cast("double") / F.col("agreement_count"))
        .otherwise(F.lit(0.0))
        .alias("avg_exposure"),
    )
    sums = per_customer.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_records"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in flags],
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in sums.columns])
    counts = spark.createDataFrame(sums.select(F.inline(pairs)).collect(), "metric string, value bigint")
    write_run_summary(counts, scores, outputs.run_summary)
    per_customer.unpersist()
    return counts


def agreement_etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job over the stored export; returns the processed table."""
    result = run_pipeline(spark, outputs_for(spark, folder), export=read_agreement_export(spark, folder))
    return result.processed


def extract_raw_agreements(spark: SparkSession, folder: str) -> DataFrame:
    """The whole agreements table, unchanged, read in parallel."""
    return extract_stored_table(spark, table_path(folder, "loan_agreements"), AGREEMENTS.fieldNames())


def agreement_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the cleaned export into the current-state agreements table; returns that table."""
    table = KeyedLatestTable(
        outputs_for(spark, folder).current_agreements, "agreement_id", RECENCY, CLEANED_EXPORT
    )
    table.apply(clean_agreements(spark, folder), batch_id=0)
    return table.read(spark).select(*CURRENT_STATE_COLUMNS)


RAW_AGREEMENTS_SQL = EXPORT_ROWS_SQL

PROCESSED_AGREEMENTS_SQL = CLEANED_EXPORT_SQL

QUARANTINED_AGREEMENTS_SQL = f"""
SELECT * FROM ({CLEANED_EXPORT_SQL}) c
WHERE has_date_error OR has_date_logic_error OR has_payment_error
"""

RUN_SUMMARY_SQL = f"""
WITH c AS ({CLEANED_EXPORT_SQL})
SELECT 'total_records' AS metric, count(*) AS value FROM c
UNION ALL SELECT 'has_date_error', count(*) FILTER (WHERE has_date_error) FROM c
UNION ALL SELECT 'has_date_logic_error', count(*) FILTER (WHERE has_date_logic_error) FROM c
UNION ALL SELECT 'has_payment_error', count(*) FILTER (WHERE has_payment_error) FROM c
"""

CURRENT_AGREEMENTS_SQL = f"""
SELECT agreement_id, customer_id, asset_type, start_date, end_date, monthly_payment, currency,
       status, exported_at, has_date_error, has_date_logic_error, has_payment_error
FROM (SELECT *, row_number() OVER (PARTITION BY agreement_id
                                   ORDER BY exported_at DESC, export_file DESC, line_no DESC) AS rn
      FROM ({CLEANED_EXPORT_SQL}) c) r
WHERE rn = 1
"""

EXTRACTED_AGREEMENTS_SQL = "SELECT * FROM loan_agreements"
