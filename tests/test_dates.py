"""Shape-guarded date parsing gives exactly the result of trying every layout."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from leaseflow.functions.dates import DATE_PATTERNS, layout_shape, parse_date, parse_date_unguarded

MONTHS = ["Jan", "Feb", "Sep", "Sept", "January", "February", "jan", "MAR", "Foo", "Mai"]
SEPARATORS = ["-", "/", " ", "", ".", "T", ", "]


def candidates(count: int, seed: int = 11) -> list[str]:
    """Date-like and junk texts: valid days, impossible days, swapped orders, signs, times, words."""
    rnd = random.Random(seed)

    def num(lo, hi, pad=False):
        v = rnd.randint(lo, hi)
        return f"{v:02d}" if pad and rnd.random() < 0.5 else str(v)

    out = []
    for _ in range(count):
        kind = rnd.randrange(8)
        y, m, d = num(1, 12999), num(0, 14, True), num(0, 32, True)
        s1, s2 = rnd.choice(SEPARATORS), rnd.choice(SEPARATORS)
        if kind == 0:
            text = f"{y}{s1}{m}{s2}{d}"
        elif kind == 1:
            text = f"{m}{s1}{d}{s2}{y}"
        elif kind == 2:
            text = f"{d} {rnd.choice(MONTHS)} {y}"
        elif kind == 3:
            text = f"{rnd.choice(MONTHS)} {d}, {y}"
        elif kind == 4:
            text = f"{y}-{m}-{d}{rnd.choice(['T', ' '])}{num(0, 25)}:{num(0, 61, True)}" + rnd.choice(["", f":{num(0, 61, True)}", ":x"])
        elif kind == 5:
            text = f"{rnd.choice(['+', '-', ''])}{num(1000, 9999)}{num(1, 12, True)}{num(1, 31, True)}"
        elif kind == 6:
            text = rnd.choice(["not-a-date", "", "2022-01-15 junk", "2023-02-30", " 2022-01-15 ", "2024-02-29", "2023-02-29", "\t2022-1-5\n"])
        else:
            text = "".join(rnd.choice("0123456789-/ :TJanFeb,") for _ in range(rnd.randint(1, 14)))
        out.append(text)
    return out


def test_guarded_parse_equals_trying_every_layout(spark):
    df = spark.createDataFrame([(t,) for t in candidates(4000)], "s string")
    both = df.select("s", parse_date("s").alias("g"), parse_date_unguarded("s").alias("u"))
    mismatches = both.where(~F.col("g").eqNullSafe(F.col("u"))).select(
        "s", F.col("g").cast("string"), F.col("u").cast("string")
    )
    assert mismatches.count() == 0, mismatches.take(10)
    assert both.where(F.col("g").isNotNull()).count() > 500


def test_shapes_are_anchored():
    for p in DATE_PATTERNS:
        shape = layout_shape(p)
        assert shape.startswith("^") and shape.endswith("$")


def test_custom_layout_list(spark):
    df = spark.createDataFrame([("15.01.2022",), ("2022-01-15",)], "s string")
    out = [r.d for r in df.select(parse_date("s", ("d.M.yyyy",)).alias("d")).collect()]
    assert str(out[0]) == "2022-01-15" and out[1] is None
    assert df.select(F.count("s")).first()[0] == 2


def test_sql_text_form_equals_column_form(spark):
    df = spark.createDataFrame([(t,) for t in candidates(1500, seed=5)], "s string")
    both = df.select(parse_date("s").alias("by_name"), parse_date(F.col("s")).alias("by_column"))
    assert both.where(~F.col("by_name").eqNullSafe(F.col("by_column"))).count() == 0


def test_missing_tokens_by_name_and_by_column(spark):
    from leaseflow.functions.text import MISSING_TOKENS, null_if_missing

    df = spark.createDataFrame([(t,) for t in [*MISSING_TOKENS, "na", " NA", "x", None, "it's", "a\\b"]], "s string")
    out = df.select(null_if_missing("s").alias("a"), null_if_missing(F.col("s")).alias("b")).collect()
    assert all(r.a == r.b for r in out)
    assert sum(r.a is None for r in out) == len(MISSING_TOKENS) + 1
