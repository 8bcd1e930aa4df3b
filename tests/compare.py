"""Order-insensitive comparison of Spark results with results of another engine."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from tests.conftest import TABLES


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else "NaN"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in records)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_result, other_result) -> None:
    s_cols, s_rows = spark_result
    o_cols, o_rows = other_result
    assert list(s_cols) == list(o_cols), f"columns differ: {s_cols} vs {o_cols}"
    left, right = rows_of(s_rows), rows_of(o_rows)
    if left != right:
        only_left = list((left - right).items())[:5]
        only_right = list((right - left).items())[:5]
        raise AssertionError(
            f"{sum(left.values())} vs {sum(right.values())} rows; "
            f"only in Spark: {only_left}; only in SQL: {only_right}"
        )
