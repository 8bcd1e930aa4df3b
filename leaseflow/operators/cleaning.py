"""Agreement cleaning: normalise codes, parse dates, fill ids and flag bad rows.

Rows are never dropped. Each problem becomes a non-null boolean ``has_*_error``
column so that consumers decide what to do with flagged rows. Every step is a
narrow projection: the whole chain compiles into one whole-stage-codegen stage
with no shuffle, so it scales with the number of input partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseflow.functions.dates import DATE_PATTERNS, parse_date, parse_time

UNKNOWN_CUSTOMER = "UNKNOWN"
DATE_COLUMNS = ("start_date", "end_date")


def normalise_currency(df: DataFrame) -> DataFrame:
    """Upper-case ``currency``; no trimming, null stays null."""
    return df.withColumn("currency", F.upper("currency"))


def normalise_status(df: DataFrame) -> DataFrame:
    """Lower-case ``status``; no trimming, so ``'Active '`` becomes ``'active '``."""
    return df.withColumn("status", F.lower("status"))


def _parsed_dates(df: DataFrame, patterns: tuple[str, ...], keep_time: bool = False) -> dict:
    """Expressions turning the date columns into DATE, or into times of day if these are kept; others are left out."""
    types = dict(df.dtypes)
    updates = {}
    for name in DATE_COLUMNS:
        kind = types[name]
        if kind == "date" or keep_time and kind == "timestamp_ntz":
            continue
        if keep_time:
            updates[name] = F.col(name).cast("timestamp_ntz") if kind == "timestamp" else parse_time(name, patterns)
        elif kind.startswith("timestamp"):
            updates[name] = F.to_date(name)
        else:
            updates[name] = parse_date(name, patterns)
    return updates


def parse_dates(df: DataFrame, patterns: tuple[str, ...] = DATE_PATTERNS, *, keep_time: bool = False) -> DataFrame:
    """Turn ``start_date`` and ``end_date`` into DATE columns.

    Text is parsed with the first matching layout in ``patterns``; failures are
    null. Columns that are already dates pass through, timestamps lose their time.
    With ``keep_time`` the time of day stays: the columns become timestamps without a
    time zone, at midnight where the text has no time.
    """
    updates = _parsed_dates(df, patterns, keep_time)
    return df.withColumns(updates) if updates else df


def flag_date_errors(df: DataFrame, *, keep_time: bool = False) -> DataFrame:
    """``has_date_error``: either date is missing or could not be parsed."""
    df = parse_dates(df, keep_time=keep_time)
    return df.withColumn(
        "has_date_error", F.col("start_date").isNull() | F.col("end_date").isNull()
    )


def flag_date_logic_errors(df: DataFrame, *, keep_time: bool = False) -> DataFrame:
    """``has_date_logic_error``: both dates exist and the end is on or before the start, to the second with ``keep_time``."""
    df = parse_dates(df, keep_time=keep_time)
    return df.withColumn(
        "has_date_logic_error",
        F.coalesce(F.col("end_date") <= F.col("start_date"), F.lit(False)),
    )


def flag_payment_errors(df: DataFrame) -> DataFrame:
    """``has_payment_error``: payment is zero or negative. A missing payment is not flagged."""
    return df.withColumn(
        "has_payment_error", F.coalesce(F.col("monthly_payment") <= 0, F.lit(False))
    )


def fill_customer_id(df: DataFrame, placeholder: str = UNKNOWN_CUSTOMER) -> DataFrame:
    """Replace a null ``customer_id`` with ``placeholder``; other values are kept as they are."""
    return df.withColumn("customer_id", F.coalesce(F.col("customer_id"), F.lit(placeholder)))


def _payment_without_nan(df: DataFrame) -> dict:
    """Floating payments: NaN means missing, as it does for decimal input."""
    if dict(df.dtypes).get("monthly_payment") in ("double", "float"):
        payment = F.col("monthly_payment")
        return {"monthly_payment": F.when(~F.isnan(payment), payment)}
    return {}


def clean_agreements(
    df: DataFrame | None = None,
    *,
    csv_path: str | None = None,
    spark: SparkSession | None = None,
    patterns: tuple[str, ...] = DATE_PATTERNS,
    keep_time: bool = False,
) -> DataFrame:
    """Clean agreement rows and append the three error flags, keeping every row.

    Steps: upper-case currency, lower-case status, parse dates, fill missing
    customer ids, then flag date errors, date-logic errors and payment errors,
    exactly as the single-step functions of this module do. ``keep_time`` keeps times of
    day, so an agreement from 09:00 to 17:00 is no date-logic error. Extra columns are
    carried through. ``df`` wins over ``csv_path``; with neither, a
    ``ValueError`` is raised. Cleaning an already cleaned frame changes nothing.

    The steps are built as two projections rather than a chain of ten, which
    keeps planning cheap; Spark compiles both into one stage either way.
    """
    if df is None:
        if csv_path is None:
            raise ValueError("either df or csv_path must be given")
        from leaseflow.sources.export import read_export_csv

        df = read_export_csv(spark or SparkSession.active(), csv_path)
    normalised = df.withColumns(
        {
            **_payment_without_nan(df),
            "currency": F.upper("currency"),
            "status": F.lower("status"),
            **_parsed_dates(df, patterns, keep_time),
            "customer_id": F.coalesce(F.col("customer_id"), F.lit(UNKNOWN_CUSTOMER)),
        }
    )
    start, end, payment = F.col("start_date"), F.col("end_date"), F.col("monthly_payment")
    return normalised.withColumns(
        {
            "has_date_error": start.isNull() | end.isNull(),
            "has_date_logic_error": F.coalesce(end <= start, F.lit(False)),
            "has_payment_error": F.coalesce(payment <= 0, F.lit(False)),
        }
    )


def error_flag_columns(df: DataFrame) -> list[str]:
    """Columns named ``has_*_error``, in column order."""
    return [c for c in df.columns if c.startswith("has_") and c.endswith("_error")]


def error_summary(df: DataFrame) -> DataFrame:
    """One row ``(flag, error_count)`` per ``has_*_error`` column, in column order.

    A single global aggregate: every task counts its own rows and only one row
    per task is shuffled. Any further ``has_*_error`` column is counted too.
    """
    flags = error_flag_columns(df)
    spark = df.sparkSession
    if not flags:
        return spark.createDataFrame([], "flag string, error_count bigint")
    counts = df.agg(*[F.count_if(F.col(c).cast("boolean")).alias(c) for c in flags])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("flag"), F.col(c).alias("error_count")) for c in flags]
    )
    return counts.select(F.inline(pairs))


def error_counts_by_asset_type(df: DataFrame) -> DataFrame:
    """Rows and rows per error flag for each ``asset_type`` as stored (null is one group)."""
    return df.groupBy("asset_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("has_date_error").alias("date_errors"),
        F.count_if("has_date_logic_error").alias("date_logic_errors"),
        F.count_if("has_payment_error").alias("payment_errors"),
    )


def any_error(df: DataFrame) -> Column:
    """Column that is true when any ``has_*_error`` flag of the row is true, never null."""
    bad = F.lit(False)
    for c in error_flag_columns(df):
        bad = bad | F.coalesce(F.col(c).cast("boolean"), F.lit(False))
    return bad


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: rows with no error flag and rows with at least one.

    Every row lands in exactly one of the two, copies included.
    """
    bad = any_error(df)
    return df.where(~bad), df.where(bad)
