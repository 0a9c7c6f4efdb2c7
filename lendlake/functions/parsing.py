"""Parse numbers and dates from feed strings, returning null for unparseable values.

Each cast is validated with a regex. Spark's built-in casts are too permissive for feeds (``NaN``,
``1d``, ``0x1p3``), differ between ANSI modes and incur exception overhead on every invalid value.
Common formats are checked first as a fast path.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
INTEGER_PATTERN = r"^\s*+[+-]?+\d++\.?+\d*+\s*+\z"
DATE_PREFIX_PATTERN = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}"

COMMON_NUMBER_PATTERN = r"^-?+\d{1,37}+(?!\d)\.?+\d*+\z"
COMMON_DATE_PATTERN = r"^[12]\d{3}-\d\d-\d\d\z"

# Values below this magnitude also fit in a 32-bit float.
NUMBER_LIMIT = 1e38


def lenient_float(text: Column) -> Column:
    """Parse a decimal string as a double, allowing a sign, exponent and surrounding whitespace."""
    value = text.try_cast("double")
    in_range = text.rlike(NUMBER_PATTERN) & (F.abs(value) < NUMBER_LIMIT)
    return F.when(text.rlike(COMMON_NUMBER_PATTERN) | in_range, value)


def lenient_int(text: Column) -> Column:
    """Parse an integer, truncating toward zero (``-4.9`` becomes -4). Null on 32-bit overflow.

    Most feed values are integers, so the cast runs first: a value that round-trips to the input
    string skips the regex. Empty strings and words, which sort after the digits, are filtered out
    before the cast.
    """
    candidate = F.when((text != "") & (text < ":"), text)
    int_value = F.substring_index(candidate, ".", 1).try_cast("int")
    is_valid = (int_value.cast("string") == text) | (
        int_value.isNotNull() & text.rlike(INTEGER_PATTERN)
    )
    return F.when(is_valid, int_value)


def parse_decimal_lenient(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal, rounding half away from zero, without converting through a double.

    Uncommon formats that round to zero are replaced with zero before the cast, because rescaling
    a value like ``1e-999999999`` exactly would hang.
    """
    dtype = f"decimal({precision},{scale})"
    rounds_to_zero = F.abs(text.try_cast("double")) < 10.0 ** -(scale + 1)
    sanitized = F.when(text.rlike(COMMON_NUMBER_PATTERN), text).when(
        text.rlike(NUMBER_PATTERN), F.when(rounds_to_zero, "0").otherwise(text)
    )
    return sanitized.try_cast(dtype)


def leading_int(text: Column) -> Column:
    """The integer before the first space: the years in ``12 Years 3 Months``."""
    return lenient_int(F.substring_index(text, " ", 1))


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date. Zero padding is optional and trailing text is ignored."""
    prefix = F.regexp_substr(text, F.lit(DATE_PREFIX_PATTERN))
    return (
        F.when(text.rlike(COMMON_DATE_PATTERN), text).otherwise(prefix).try_cast("date")
    )


def coerce_date(text: Column, date_formats: Sequence[str]) -> Column:
    """Parse the entire string as a date using the first matching format, such as ``dd/MM/yyyy``.

    Each format contains ``yyyy``, ``MM`` and ``dd`` exactly once, plus literal separators. The
    result does not depend on the session's time parser policy.
    """
    return F.coalesce(
        *[_parse_padded_date(text, date_format) for date_format in date_formats]
    )


def extract_date_text(text: Column) -> Column:
    """Return the substring before the space or ``T`` that separates the date from the time."""
    return F.substring_index(F.substring_index(text, " ", 1), "T", 1)


def parse_date_with_format(text: Column, date_format: str) -> Column:
    """Parse a date like :func:`coerce_date`, but with one format and an optional trailing time.

    If the format has separators, zero padding is optional for the day and month.
    """
    day_month_pattern = r"(\d\d)" if date_format.isalpha() else r"(\d\d?)"
    pattern = re.sub(
        "yyyy|MM|dd",
        lambda match: r"(\d{4})" if "y" in match[0] else day_month_pattern,
        re.escape(date_format),
    )
    groups = [
        re.findall("yyyy|MM|dd", date_format).index(part) + 1
        for part in ("yyyy", "MM", "dd")
    ]
    date_text = extract_date_text(text)
    reordered = F.regexp_replace(
        date_text, rf"^{pattern}\z", "${}-${}-${}".format(*groups)
    )
    return parse_date(F.when(date_text.rlike(rf"^{pattern}\z"), reordered))


def _parse_padded_date(text: Column, date_format: str) -> Column:
    pattern = "".join(
        r"\d" if char in "yMd" else rf"\Q{char}\E" for char in date_format
    )
    parts = [
        F.substring(text, date_format.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    ]
    return F.when(text.rlike(rf"^{pattern}\z"), parse_date(F.concat_ws("-", *parts)))
