"""Date parsing with an ordered list of layouts, one chosen per value."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaseflow.functions.text import WHITESPACE, sql_name, sql_string, trim_whitespace

# Accepted date layouts, tried in this order; the first that reads the whole text as a real
# day wins. Month-first comes before day-first, so 01/02/2022 is 2 January.
DATE_PATTERNS = (
    "yyyy-M-d",
    "yyyy-M-d'T'H:mm[:ss]",
    "yyyy-M-d H:mm[:ss]",
    "yyyy/M/d",
    "yyyyMMdd",
    "M/d/yyyy",
    "d/M/yyyy",
    "d MMM yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
)


# Layouts whose readings of ``ISO_DAY`` text equal Spark's date cast.
ISO_LAYOUTS = ("yyyy-M-d", "yyyy-MM-dd")
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def layout_shape(pattern: str) -> str:
    """A regular expression matching every text ``pattern`` could parse, and usually little more.

    Numeric fields, or several in a row, become digit runs (years may carry a sign), month names become
    runs of non-digits, quoted text and other characters stay literal, and
    optional sections become optional groups.
    """
    out, i = ["^"], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "'":
            end = pattern.index("'", i + 1)
            out.append(re.escape(pattern[i + 1 : end]) if end > i + 1 else "'")
            i = end + 1
        elif ch == "[":
            out.append("(?:")
            i += 1
        elif ch == "]":
            out.append(")?")
            i += 1
        elif ch.isalpha():
            j = i
            while j < len(pattern) and pattern[j] == ch:
                j += 1
            if out[-1].endswith(r"\d+") and not (ch in "MLE" and j - i >= 3):
                pass  # fields that touch share one run: several would be tried in every split
            elif ch in "MLE" and j - i >= 3:
                out.append(r"[^\s\d]+")
            elif ch in "yuY":
                out.append(r"[+-]?\d+")
            else:
                out.append(r"\d+")
            i = j
        else:
            out.append(re.escape(ch))
            i += 1
    out.append("$")
    return "".join(out)


def parse_date(c: str | Column, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """Text to DATE with the first matching layout; unparseable or impossible days give null.

    ``try_to_date`` rejects trailing text and impossible days such as 30 February
    and never throws under ANSI mode, but each failed attempt costs a Java
    exception. Each layout is therefore only tried on text of its shape, so a
    value normally costs one regular-expression test per layout and one parse.
    """
    if isinstance(c, str):
        return F.expr(parse_date_sql(c, patterns))
    text = trim_whitespace(c)
    attempts = [F.when(text.rlike(layout_shape(p)), F.try_to_date(text, p)) for p in patterns]
    if patterns and patterns[0] in ISO_LAYOUTS:
        # Text of exactly ten characters in ISO form is read by Spark's built-in date cast,
        # which gives the first layout's result without a formatter; impossible days are
        # null there too and fall through to the remaining layouts as before.
        iso = F.when(text.rlike(ISO_DAY), text.try_cast(T.DateType()))
        attempts = [iso, *attempts]
    return F.coalesce(*attempts)


def parse_date_sql(name: str, patterns: tuple[str, ...] = DATE_PATTERNS) -> str:
    """The expression of ``parse_date`` for column ``name`` as Spark SQL text.

    Building it as one expression costs one call into the JVM instead of several
    per layout.
    """
    text = f"btrim(CAST({sql_name(name)} AS STRING), {sql_string(WHITESPACE)})"
    attempts = [
        f"CASE WHEN {text} RLIKE {sql_string(layout_shape(p))} THEN try_to_date({text}, {sql_string(p)}) END"
        for p in patterns
    ]
    if patterns and patterns[0] in ISO_LAYOUTS:
        attempts.insert(0, f"CASE WHEN {text} RLIKE {sql_string(ISO_DAY)} THEN try_cast({text} AS DATE) END")
    return f"coalesce({', '.join(attempts)})"


def parse_time(c: str | Column, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """Text to a date with its time of day, without a time zone; midnight where the text has no time.

    The layouts decide whether a text is a real day and time, as in ``parse_date``.
    """
    text = trim_whitespace(F.col(c) if isinstance(c, str) else c)
    part = lambda group: F.coalesce(F.nullif(F.regexp_extract(text, r"[T ](\d+):(\d+)(?::(\d+))?$", group), F.lit("")).cast("int"), F.lit(0))
    time = F.make_dt_interval(F.lit(0), part(1), part(2), part(3).cast("decimal(18,6)"))
    return parse_date(c, patterns).cast("timestamp_ntz") + time


def parse_date_unguarded(c: str | Column, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """The same parse without shape tests: every layout is attempted in turn."""
    text = trim_whitespace(F.col(c) if isinstance(c, str) else c)
    return F.coalesce(*[F.try_to_date(text, p) for p in patterns])
