"""Versions of agreements across export files: newest-wins state and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leaseflow.schemas import AGREEMENT_FIELDS, FLAG_COLUMNS

# Order deciding which line of an agreement is current: newest extraction, then the
# greater file name, then the greater line number.
RECENCY = ("exported_at", "export_file", "line_no")

CURRENT_STATE_COLUMNS = (*AGREEMENT_FIELDS, "exported_at", *FLAG_COLUMNS)


def latest_per_key(
    df: DataFrame,
    key: str = "agreement_id",
    order: tuple[str, ...] = RECENCY,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """The row with the greatest ``order`` per ``key``.

    ``max_by`` is an ordinary aggregate: each task keeps one candidate per key
    before the shuffle, so a key with millions of lines costs one row per task,
    and the result does not depend on the order in which lines arrive. Equal
    orders only occur for exact copies, so any of them is the same row.
    """
    keep = [c for c in (columns or df.columns) if c != key]
    ranking = F.struct(*[F.col(c) for c in order])
    latest = F.max_by(F.struct(*[F.col(c) for c in keep]), ranking)
    return df.groupBy(key).agg(latest.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in keep])


def current_agreements(cleaned_lines: DataFrame) -> DataFrame:
    """Current state of every agreement from cleaned export lines, newest extract winning."""
    needed = tuple(dict.fromkeys((*CURRENT_STATE_COLUMNS, *RECENCY)))
    return latest_per_key(cleaned_lines, "agreement_id", RECENCY, needed).select(*CURRENT_STATE_COLUMNS)


def conflicting_agreement_versions(raw_export: DataFrame) -> DataFrame:
    """Agreements whose exported lines disagree in any business field (raw text, null = null).

    Versions are counted with one distinct aggregate on the struct of the eight
    fields, next to the line count and the first and last extraction time.
    """
    version = F.struct(*[F.col(c) for c in AGREEMENT_FIELDS[1:]])
    return (
        raw_export.groupBy("agreement_id")
        .agg(
            F.count_distinct(version).alias("version_count"),
            F.count(F.lit(1)).alias("line_count"),
            F.min("exported_at").alias("first_exported_at"),
            F.max("exported_at").alias("last_exported_at"),
        )
        .where(F.col("version_count") > 1)
    )


def agreement_history(cleaned_lines: DataFrame) -> DataFrame:
    """Every version of every agreement with the period in which it held.

    Of lines extracted at the same time the one with the greatest file and line number
    counts. A version lasts until the extraction of the first line with other values;
    ``valid_to`` is null for the latest. Arrival order and copies change nothing.
    """
    values = F.struct(*AGREEMENT_FIELDS)
    lines = cleaned_lines.groupBy("agreement_id", F.col("exported_at").alias("valid_from")).agg(
        F.max_by(values, F.struct("export_file", "line_no")).alias("version")
    )
    in_time = Window.partitionBy("agreement_id").orderBy("valid_from")
    earlier = F.lag("version").over(in_time)
    changes = lines.withColumn("same", F.col("version").eqNullSafe(earlier)).where("not same")
    periods = changes.withColumn("valid_to", F.lead("valid_from").over(in_time))
    return periods.select("version.*", "valid_from", "valid_to")


def reconcile_agreements(current: DataFrame, system: DataFrame) -> DataFrame:
    """Every agreement and field on which two tables of cleaned agreements disagree.

    One row per differing field, with both values as text. An agreement that only one
    table has gives a single row for its id.
    """
    side = lambda frame, name: frame.select(F.col("agreement_id").alias(f"{name}_id"), F.struct(*AGREEMENT_FIELDS).alias(name))
    both = side(current, "export").join(side(system, "system"), F.col("export_id") == F.col("system_id"), "full")
    pair = lambda field: F.struct(
        F.lit(field).alias("field"),
        F.col(f"export.{field}").cast("string").alias("export_value"),
        F.col(f"system.{field}").cast("string").alias("system_value"),
    )
    fields = F.array(*[pair(field) for field in AGREEMENT_FIELDS[1:]])
    one_sided = F.col("export").isNull() | F.col("system").isNull()
    differing = F.filter(fields, lambda f: ~f["export_value"].eqNullSafe(f["system_value"]))
    found = F.when(one_sided, F.array(pair("agreement_id"))).otherwise(differing)
    return both.select(F.coalesce("export_id", "system_id").alias("agreement_id"), F.inline(found))
