"""String cleaning helpers for feeds. Nulls are preserved unless documented otherwise."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, since CSV cannot distinguish them from missing values."""
    return F.when(text != "", text)


def ensure_prefix(text: Column, prefix: str) -> Column:
    """Prepend ``prefix`` unless the string already starts with it (case-sensitive)."""
    return F.when(text.startswith(prefix), text).otherwise(
        F.concat(F.lit(prefix), text)
    )


def strip_chars(text: Column, chars: str) -> Column:
    """Remove all occurrences of each of ``chars``, e.g. removing ``_`` turns ``2_5`` to ``25``."""
    for char in chars:
        text = F.replace(text, F.lit(char))
    return text


def truncate_at(text: Column, delimiter: str) -> Column:
    """Return the substring before the first ``delimiter``, e.g. ``2`` for ``2_5`` and ``_``."""
    return F.substring_index(text, delimiter, 1)


def default_if_null(text: Column, default: str) -> Column:
    """Fill null or empty strings. Apply before parsing so unparseable values still become null."""
    return F.coalesce(empty_to_null(text), F.lit(default))


def replace_sentinel(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a sentinel; substring matches are left unchanged."""
    result = text
    for sentinel, replacement in replacements.items():
        result = F.when(text == sentinel, replacement).otherwise(result)
    return result


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so non-ASCII characters cannot case-fold into an ASCII name."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def pack_texts(columns: Sequence[Column]) -> Column:
    """Concatenate string columns into a compact, collision-free composite key.

    Nulls and empty strings are treated as equal. Separators in the data are escaped to preserve
    field boundaries.
    """
    escape, separator = F.lit("\\"), F.lit("|")
    escaped = [
        F.replace(F.replace(text, escape, F.lit("\\\\")), separator, F.lit("\\|"))
        for text in columns
    ]
    return F.array_join(F.array(*escaped), "|", "")
