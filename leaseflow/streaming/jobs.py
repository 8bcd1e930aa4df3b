"""Streaming jobs: cleaning, running counts and scores, upserts and payment dedup.

Each ``start_*`` function starts a query and returns it; ``trigger`` defaults
to processing everything available and then stopping, and any other trigger
keeps the query running. Each ``*_result`` function reads the current result.

Running results are kept as a ``BatchLog`` of per-batch partial aggregates:
a micro-batch writes its partial into the partition of its batch id (a replay
overwrites it), and every ``compact_every`` batches the log is compacted so
reading the result costs one small aggregate over a snapshot and recent batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leaseflow.operators import cleaning, exposure
from leaseflow.operators.payments import _rate_half_up, payment_stats_per_agreement
from leaseflow.operators.versions import CURRENT_STATE_COLUMNS, RECENCY
from leaseflow.schemas import CLEANED_EXPORT, FLAG_COLUMNS
from leaseflow.sources.batch_log import BatchLog
from leaseflow.sources.export import normalise_export
from leaseflow.sources.keyed_table import KeyedLatestTable

AVAILABLE_NOW = {"availableNow": True}
COMPACT_EVERY = 50


@dataclass
class StreamPaths:
    """Output and progress folders of one streaming job."""

    output: str
    checkpoint: str


def _start(writer, paths: StreamPaths, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", paths.checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def _cleaned(raw_lines: DataFrame) -> DataFrame:
    return cleaning.clean_agreements(normalise_export(raw_lines))


def _log_batches(log: BatchLog, partial_of, compact_every: int):
    """A ``foreachBatch`` function writing each batch's partial and compacting periodically."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        log.write(partial_of(batch), batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            log.compact(batch.sparkSession, batch_id)

    return each_batch


# --- cleaned lines, appended -------------------------------------------------


def start_clean_export(raw_lines: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Append every arriving export line, cleaned and flagged, to a Parquet table."""
    writer = _cleaned(raw_lines).writeStream.format("parquet").option("path", paths.output).outputMode("append")
    return _start(writer, paths, trigger)


def clean_export_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The appended table; its metadata log keeps only committed files."""
    return spark.read.parquet(paths.output)


# --- running error counts ----------------------------------------------------


def _error_log(paths: StreamPaths) -> BatchLog:
    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("flag").agg(F.sum("error_count").cast("bigint").alias("error_count"))

    return BatchLog(paths.output, combine, "flag string, error_count bigint")


def start_error_summary(
    raw_lines: DataFrame, paths: StreamPaths, trigger: dict | None = None, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keep per-batch error flag counts; their sum is the running count per flag."""
    each = _log_batches(_error_log(paths), lambda b: cleaning.error_summary(_cleaned(b)), compact_every)
    return _start(raw_lines.writeStream.foreachBatch(each), paths, trigger)


def error_summary_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    totals = _error_log(paths).read(spark)
    known = spark.createDataFrame([(f,) for f in FLAG_COLUMNS], "flag string")
    return known.join(totals, "flag", "full").select(
        "flag", F.coalesce("error_count", F.lit(0)).cast("bigint").alias("error_count")
    )


# --- running exposure scores -------------------------------------------------


def _score_log(paths: StreamPaths) -> BatchLog:
    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("customer_id").agg(
            F.sum("total").cast("decimal(38,2)").alias("total"), F.sum("counted").cast("bigint").alias("counted")
        )

    return BatchLog(paths.output, combine, "customer_id string, total decimal(38,2), counted bigint")


def _score_partial(batch: DataFrame) -> DataFrame:
    scores = exposure.risk_scores(_cleaned(batch), ignore_case=False)
    return scores.select(
        "customer_id",
        F.col("total_exposure").cast("decimal(38,2)").alias("total"),
        F.col("agreement_count").alias("counted"),
    )


def start_risk_scores(
    raw_lines: DataFrame, paths: StreamPaths, trigger: dict | None = None, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keep per-batch exposure totals and counts per cleaned customer id."""
    each = _log_batches(_score_log(paths), _score_partial, compact_every)
    return _start(raw_lines.writeStream.foreachBatch(each), paths, trigger)


def risk_scores_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    totals = _score_log(paths).read(spark)
    return totals.select(
        "customer_id",
        F.col("total").cast("decimal(22,2)").alias("total_exposure"),
        F.col("counted").alias("agreement_count"),
        F.when(F.col("counted") > 0, F.col("total").cast("double") / F.col("counted"))
        .otherwise(F.lit(0.0))
        .alias("avg_exposure"),
    )


# --- current-state upsert ----------------------------------------------------


def _current_table(paths: StreamPaths) -> KeyedLatestTable:
    return KeyedLatestTable(paths.output, "agreement_id", RECENCY, CLEANED_EXPORT)


def start_upsert_agreements(
    raw_lines: DataFrame, paths: StreamPaths, trigger: dict | None = None, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Merge each batch of cleaned lines into the keyed current-state table, newest extract winning."""
    table = _current_table(paths)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.apply(_cleaned(batch), batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            table.compact(batch.sparkSession, batch_id)

    return _start(raw_lines.writeStream.foreachBatch(each_batch), paths, trigger)


def upsert_agreements_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _current_table(paths).read(spark).select(*CURRENT_STATE_COLUMNS)


# --- payment de-duplication --------------------------------------------------


def start_dedup_payments(payments: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Append each payment once; re-deliveries are dropped whenever they arrive.

    The ids seen so far live in the streaming state store (one entry per payment).
    No watermark is used: with one, Spark would also drop records arriving later
    than the watermark, and a payment recorded late must still be passed on once.
    """
    writer = (
        payments.dropDuplicates(["payment_id"])
        .writeStream.format("parquet")
        .option("path", paths.output)
        .outputMode("append")
    )
    return _start(writer, paths, trigger)


def dedup_payments_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.output)


# --- running late-payment rate ----------------------------------------------


def _late_log(paths: StreamPaths) -> BatchLog:
    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("asset_type").agg(
            F.sum("payments").cast("bigint").alias("payments"), F.sum("late").cast("bigint").alias("late")
        )

    return BatchLog(paths.output, combine, "asset_type string, payments bigint, late bigint")


def start_late_payment_rate(
    payments: DataFrame,
    agreements: DataFrame,
    paths: StreamPaths,
    trigger: dict | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep per-batch payment and late counts per asset type.

    Each batch is first reduced to one row per agreement, so the join with the
    fixed agreements table sees no hot key, then grouped by asset type.
    """
    dims = agreements.select("agreement_id", "asset_type")

    def partial(batch: DataFrame) -> DataFrame:
        stats = payment_stats_per_agreement(batch, ("payment_count", "late_count"))
        return (
            stats.join(dims, "agreement_id")
            .groupBy("asset_type")
            .agg(F.sum("payment_count").alias("payments"), F.sum("late_count").alias("late"))
        )

    each = _log_batches(_late_log(paths), partial, compact_every)
    return _start(payments.writeStream.foreachBatch(each), paths, trigger)


def late_payment_rate_result(spark: SparkSession, paths: StreamPaths, min_payments: int = 100) -> DataFrame:
    totals = _late_log(paths).read(spark)
    return totals.where(F.col("payments") > min_payments).select(
        "asset_type", _rate_half_up("late", "payments").alias("late_payment_rate")
    )


# --- running last payment per customer --------------------------------------


def _last_log(paths: StreamPaths) -> BatchLog:
    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("customer_id").agg(
            F.max("last_payment_date").alias("last_payment_date"),
            F.sum("payment_count").cast("bigint").alias("payment_count"),
        )

    return BatchLog(paths.output, combine, "customer_id string, last_payment_date date, payment_count bigint")


def start_customer_last_payment(
    payments: DataFrame,
    agreements: DataFrame,
    paths: StreamPaths,
    trigger: dict | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep per-batch latest payment date and payment count per customer."""
    dims = agreements.select("agreement_id", "customer_id")

    def partial(batch: DataFrame) -> DataFrame:
        stats = payment_stats_per_agreement(batch, ("payment_count", "last_payment_date"))
        return (
            stats.join(dims, "agreement_id")
            .groupBy("customer_id")
            .agg(F.max("last_payment_date").alias("last_payment_date"), F.sum("payment_count").alias("payment_count"))
        )

    each = _log_batches(_last_log(paths), partial, compact_every)
    return _start(payments.writeStream.foreachBatch(each), paths, trigger)


def customer_last_payment_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _last_log(paths).read(spark)
