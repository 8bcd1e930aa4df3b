"""When the instalments of an agreement fall due.

They are due on the start date and every month after it, on the month's last day where
the month is too short, as long as that day is before the end date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def instalments_before(start: Column, limit: Column) -> Column:
    """Number of instalments due from ``start`` up to, not including, ``limit``; 0 if a date is null."""
    months = (F.year(limit) - F.year(start)) * 12 + F.month(limit) - F.month(start)
    # All earlier months are due; the one of the limit only if its day comes before it.
    due = months + (F.add_months(start, months) < limit).cast("int")
    return F.greatest(F.coalesce(due, F.lit(0)), F.lit(0))


def due_date(start: Column, number: Column) -> Column:
    """Day on which instalment ``number`` (from 0) is due."""
    return F.add_months(start, number.cast("int"))
