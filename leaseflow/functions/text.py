"""Expressions for raw text fields: missing tokens, trimming, money and balances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaseflow.schemas import MONEY

# Field texts that a CSV export writes for a missing value; matched exactly and case-sensitively.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "<NA>", "#N/A")

# Characters removed from both ends of a field before it is read as a number or date.
WHITESPACE = " \t\n\r\f\v"

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_string(value: str) -> str:
    """``value`` as a Spark SQL string literal; quotes, backslashes and control characters escaped."""
    out = []
    for ch in value:
        if ch in "\\'":
            out.append("\\" + ch)
        elif ord(ch) < 0x20:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def sql_name(name: str) -> str:
    """``name`` as a quoted Spark SQL column reference."""
    return "`" + name.replace("`", "``") + "`"


def null_if_missing(c: str | Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The field as text, or null when it is exactly one of the missing-value tokens.

    Given a column name, the test is built as one SQL expression, so creating
    it costs one call into the JVM rather than one per token.
    """
    if isinstance(c, str):
        text = f"CAST({sql_name(c)} AS STRING)"
        listed = ", ".join(sql_string(t) for t in tokens)
        return F.expr(f"CASE WHEN {text} IN ({listed}) THEN NULL ELSE {text} END")
    return F.when(c.isin(*tokens), F.lit(None).cast(T.StringType())).otherwise(c)


def trim_whitespace(c: str | Column) -> Column:
    """Strip white space (not only blanks) from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_money(c: str | Column, money_type: T.DecimalType = MONEY) -> Column:
    """Read trimmed text as money, rounding half-up to the type's scale.

    Null stays null. Any other text that is not a number fails the job rather
    than becoming a null that later checks would silently let through.
    """
    col = _col(c)
    value = trim_whitespace(col).try_cast(money_type)
    return (
        F.when(col.isNull(), F.lit(None).cast(money_type))
        .when(
            value.isNull(),
            F.raise_error(F.concat(F.lit("monthly_payment is not a number: '"), col, F.lit("'"))),
        )
        .otherwise(value)
    )


def parse_balance(c: str | Column) -> Column:
    """Read a free-text balance as a double; anything that is not a plain number is 0.0."""
    text = trim_whitespace(_col(c))
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast(T.DoubleType()))
    return F.coalesce(value, F.lit(0.0))
