"""Indicator columns. Null handling varies and is documented on each function."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def equals_flag(value: Column, expected: object) -> Column:
    """Return 1 if the value equals ``expected``, otherwise 0. Null input returns 0."""
    return value.eqNullSafe(expected).cast("int")


def threshold_flag(value: Column, threshold: float, *, inclusive: bool) -> Column:
    """Return 1 above ``threshold`` (or at it if ``inclusive``), else 0. Null input returns 0."""
    return F.when(value >= threshold if inclusive else value > threshold, 1).otherwise(
        0
    )


def range_flag(value: Column, low: float, high: float) -> Column:
    """Return whether the value is within the inclusive range. Null input returns false."""
    return F.coalesce(value.between(low, high), F.lit(False))


def pattern_flag(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``. Null input returns null."""
    return text.rlike(rf"^(?:{pattern})\z")
