"""Column expressions for parsing and validating individual CSV lines.

A valid field either contains no quotes or is fully quoted, with inner quotes escaped by doubling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep the regex engine from overflowing the stack on long lines.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"({_QUOTED_TEXT})"|([^",]*+))'
_VALID_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\z"

# Only the first N quotes and the last are tested as stray quotes, which keeps the cost linear.
_MAX_CANDIDATE_QUOTES = 256


def is_malformed(line: Column) -> Column:
    """Return whether a line's quoting makes it invalid as a standalone record."""
    return line.contains('"') & ~line.rlike(_VALID_RECORD)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it is malformed."""
    newline_delimited = F.regexp_replace(
        F.concat(F.lit(","), line), f",{_FIELD}", "\n$1$2"
    )
    unquoted = F.replace(F.substr(newline_delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_RECORD), F.split(unquoted, "\n")
    )


def split_record(record: Column) -> Column:
    """Split a valid, possibly multiline record into fields. Slower than :func:`split_fields`."""

    def unquote(field: Column) -> Column:
        return F.replace(
            F.regexp_replace(field, r'^,"?|"\z', ""), F.lit('""'), F.lit('"')
        )

    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",{_FIELD}"), 0)
    return F.transform(fields, unquote)


def field_count(line: Column) -> Column:
    """Return the number of fields in a line, or null if it is malformed."""
    outside_quotes = F.regexp_replace(line, '"[^"]*+"', "")
    return F.when(~line.contains('"'), _count(line, ",") + 1).when(
        line.rlike(_VALID_RECORD), _count(outside_quotes, ",") + 1
    )


def has_odd_quotes(line: Column) -> Column:
    """Return whether the quote count is odd, as required to start or end a multiline record."""
    return _count(line, '"') % 2 == 1


def is_record_with_stray_quote(line: Column, num_fields: int) -> Column:
    """Return whether removing one quote leaves a valid record with ``num_fields`` fields."""
    quote_count = _count(line, '"')

    def is_valid_without_quote(quote_index: Column) -> Column:
        parts = [
            F.call_function("substring_index", line, F.lit('"'), count)
            for count in (quote_index, quote_index - quote_count - 1)
        ]
        return field_count(F.concat(*parts)).eqNullSafe(num_fields)

    candidates = F.sequence(
        F.lit(1), F.least(quote_count, F.lit(_MAX_CANDIDATE_QUOTES))
    )
    return F.exists(
        F.array_union(candidates, F.array(quote_count)), is_valid_without_quote
    )


def _count(line: Column, character: str) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(character)))
