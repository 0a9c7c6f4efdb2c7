"""Ratios and calendar-month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is zero or null."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def month_number(date: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return F.year(date) * 12 + F.month(date)


def months_apart(end: Column | str, start: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of month."""
    return month_number(end) - month_number(start)


def month_sequence(start: Column, end: Column) -> Column:
    """Return month start dates from the month of ``start`` through ``end``, or null if empty."""
    months = months_apart(end, start)
    first_month = F.trunc(start, "month")
    return F.when(
        months >= 0,
        F.transform(
            F.sequence(F.lit(0), months), lambda n: F.add_months(first_month, n)
        ),
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
