"""Type inference for strings. A column gets the narrowest type compatible with all its values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.functions.parsing import lenient_float

TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean", "string")
NUMERIC_TYPES, DAY_TYPES = TYPES[:3], TYPES[3:5]

_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of compatible ``TYPES``; aggregate with ``bit_and`` for a whole column.

    Missing values are compatible with every type and return null.
    """
    int_value = F.when(text.rlike(r"^[+-]?+\d++\z"), text.try_cast("bigint"))
    temporal_mask = F.when(F.length(text) == 10, _type_mask(*DAY_TYPES)).otherwise(
        _type_mask("timestamp")
    )
    return (
        F.when(int_value.between(-(2**31), 2**31 - 1), _type_mask(*NUMERIC_TYPES))
        .when(int_value.isNotNull(), _type_mask("bigint", "double"))
        .when(lenient_float(text).isNotNull(), _type_mask("double"))
        .when(parse_timestamp_date(text).isNotNull(), temporal_mask)
        .when(text.rlike(r"(?i)^(?:true|false)\z"), _type_mask("boolean"))
        .when(text != "", _type_mask())
    )


def narrowest_type(mask: Column) -> Column:
    """Return the first type set in ``mask``, defaulting to string for a column with no values."""
    candidates = [
        F.when(mask.bitwiseAND(1 << bit) > 0, name) for bit, name in enumerate(TYPES)
    ]
    return F.coalesce(*candidates, F.lit("string"))


def parse_timestamp_date(text: Column) -> Column:
    """Parse the date part of a timestamp string, returning null if the string is invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), F.substring(text, 1, 10)).try_cast(
        "date"
    )


def cast_text(text: Column, type_name: str) -> Column:
    """Cast a string to a compatible type. Timestamps have no time zone, matching the input."""
    return text.try_cast("timestamp_ntz" if type_name == "timestamp" else type_name)


def _type_mask(*type_names: str) -> int:
    return sum(1 << TYPES.index(name) for name in (*type_names, "string"))
