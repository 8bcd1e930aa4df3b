"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a third
of a table would leave one task with a third of the work. Where a join cannot
be preceded by an aggregation, the rows of such hot keys are split off and
joined against a broadcast copy of the matching dimension rows (or, when those
are too many to broadcast, spread over several salted tasks), while the rest of
the data takes an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds about this share of an average shuffle partition's rows, or
# more. At most 2 * partitions / share keys are reported, which bounds what is collected
# and broadcast.
HOT_PARTITION_SHARE = 0.5

# Most dimension rows of hot keys that are broadcast; above it the hot rows are salted.
MAX_BROADCAST_ROWS = 100_000

# Number of tasks the rows of the hot keys are spread over when salted.
SALTS = 64

# Rows sampled to find hot keys, whatever the size of the table.
HOT_KEY_SAMPLE_ROWS = 1_000_000


def hot_key_share(df: DataFrame) -> float:
    """The share of all rows from which a key is hot, at most 1 %."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(0.01, HOT_PARTITION_SHARE / partitions)


def find_hot_keys(
    df: DataFrame,
    key: str,
    *,
    share: float | None = None,
    sample_rows: int = HOT_KEY_SAMPLE_ROWS,
    seed: int = 7,
) -> list:
    """Non-null keys holding about ``share`` of the rows of ``df`` or more.

    Keys are counted in a sample of about ``sample_rows`` rows, so finding them
    costs one scan of the key column and an aggregate of the sample. A key is
    reported when its sampled count exceeds half of what ``share`` would give;
    with a million sampled rows a key holding 1 % is found with near certainty.
    The split join is exact for any list of keys, so a missed or extra key
    changes only how the work is spread, never the result. At most
    ``2 / share`` keys are returned.
    """
    share = share or hot_key_share(df)
    total = df.count()
    if total == 0:
        return []
    fraction = min(1.0, sample_rows / total)
    keys = df.select(key).where(F.col(key).isNotNull())
    if fraction < 1.0:
        keys = keys.sample(fraction=fraction, seed=seed)
    threshold = share * total * fraction / 2
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    limit = int(2 / share) + 1
    rows = counts.where(F.col("_n") > F.lit(threshold)).select(key).limit(limit).collect()
    return [r[0] for r in rows]


def join_splitting_hot_keys(
    big: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    *,
    hot_keys: list | None = None,
    share: float | None = None,
) -> DataFrame:
    """``big.join(dim, key, how)`` with the rows of hot keys kept off a single task.

    The dimension rows of the hot keys are counted first. Within
    ``MAX_BROADCAST_ROWS`` (a keyed dimension such as agreements has one row per
    hot key) they are broadcast; beyond it the hot rows of ``big`` are spread
    over ``SALTS`` salt values and the matching dimension rows are repeated once
    per salt. ``how`` may be inner, left, left_semi or left_anti: each key's rows
    are joined on one side of the split only, so the union equals the plain join.
    Rows with a null key match nothing: they are kept or dropped without a join.
    """
    nulls = big.where(F.col(key).isNull())
    big = big.where(F.col(key).isNotNull())
    hot = find_hot_keys(big, key, share=share) if hot_keys is None else hot_keys
    keep_columns = how in ("left_semi", "semi", "left_anti", "anti")

    def tidy(df: DataFrame) -> DataFrame:
        return df.select(*big.columns) if keep_columns else df

    def with_nulls(df: DataFrame) -> DataFrame:
        if how in ("left", "left_outer", "leftouter"):
            return df.unionByName(nulls, allowMissingColumns=True)
        return df.unionByName(nulls) if how in ("left_anti", "anti") else df

    if not hot:
        return with_nulls(tidy(big.join(dim, key, how)))
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    hot_dim = dim.where(is_hot)
    if hot_dim.count() <= MAX_BROADCAST_ROWS:
        hot_part = big.where(is_hot).join(F.broadcast(hot_dim), key, how)
    else:
        hot_part = _salted_join(big.where(is_hot), hot_dim, key, how)
    cold_part = big.where(~is_hot).join(dim.where(~is_hot), key, how)
    return with_nulls(tidy(hot_part.unionByName(cold_part)))


def _salted_join(big: DataFrame, dim: DataFrame, key: str, how: str, salts: int = SALTS) -> DataFrame:
    """Join on ``(key, salt)``: each big row takes a salt from its place in its partition,
    so that equal rows spread too, and
    every dimension row is repeated once per salt, so a key's rows spread over ``salts`` tasks."""
    salt = F.pmod(F.monotonically_increasing_id(), F.lit(salts)).cast("int")
    salted_big = big.withColumn("_salt", salt)
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_dim, [key, "_salt"], how).drop("_salt")
