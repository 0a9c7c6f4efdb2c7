"""Declarative cleaning specs that define how each column is parsed, validated and stored.

The batch and streaming jobs, the quarantine and the quality reports share one spec, so they all
use the same definition of a valid row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.text import empty_to_null
from lendlake.operators.rows import (
    select_allowed_columns,
    conform_schema,
    filter_by_rules,
    replace_existing_columns,
)

Expression = Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """A feed column. ``read`` parses its raw string, and ``rule`` validates the parsed value."""

    name: str
    dtype: str = "string"
    read: Expression = empty_to_null
    rule: Expression | None = None


@dataclass(frozen=True)
class DerivedColumn:
    """A column computed from the parsed fields and any preceding derived columns."""

    name: str
    dtype: str
    compute: Callable[[], Column]


@dataclass(frozen=True)
class CleaningSpec:
    """The bronze-to-silver transformation for a feed.

    Rules and derived columns use the parsed values before they are cast to ``dtype``: 6.5 late
    payments count as more than six even though 6 is stored. A field without a rule may be absent
    from the feed. Unknown columns pass through unchanged unless ``closed`` is set.
    """

    fields: tuple[Field, ...]
    derived: tuple[DerivedColumn, ...] = ()
    closed: bool = False

    @cached_property
    def types(self) -> dict[str, str]:
        return {column.name: column.dtype for column in (*self.fields, *self.derived)}

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @cached_property
    def values(self) -> dict[str, Column]:
        """Expressions that parse each field from its bronze string column."""
        return {field.name: field.read(F.col(field.name)) for field in self.fields}

    @cached_property
    def verdicts(self) -> dict[str, Column]:
        """Rule results for a bronze row: true if valid, false if out of range, null if missing."""
        return {name: rule(self.values[name]) for name, rule in self._rules.items()}

    @cached_property
    def accepts(self) -> Column:
        """Whether a bronze row passes every validation rule. Never null."""
        return F.coalesce(
            reduce(and_, self.verdicts.values(), F.lit(True)), F.lit(False)
        )

    def apply(self, bronze_df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, cast to the schema. Does not deduplicate.

        Fields without a rule are parsed after filtering, so they are only parsed for valid rows.
        """
        validated_cols = {
            name: value for name, value in self.values.items() if name in self._rules
        }
        other_cols = {
            name: value
            for name, value in self.values.items()
            if name not in validated_cols
        }
        valid_df = replace_existing_columns(
            filter_by_rules(bronze_df.withColumns(validated_cols), self._checks),
            other_cols,
        )
        for name, value in self._derivations.items():
            valid_df = valid_df.withColumn(name, value)
        valid_df = conform_schema(valid_df, self.types)
        passthrough_cols = (
            []
            if self.closed
            else [name for name in bronze_df.columns if name not in self.types]
        )
        return select_allowed_columns(valid_df, [*self.types, *passthrough_cols])

    @cached_property
    def _rules(self) -> dict[str, Expression]:
        return {field.name: field.rule for field in self.fields if field.rule}

    @cached_property
    def _checks(self) -> list[Column]:
        return [rule(F.col(name)) for name, rule in self._rules.items()]

    @cached_property
    def _derivations(self) -> dict[str, Column]:
        return {column.name: column.compute() for column in self.derived}


def at_least(low: float) -> Expression:
    return lambda value: value >= low


def above(low: float) -> Expression:
    return lambda value: value > low


def within(low: float, high: float) -> Expression:
    return lambda value: value.between(low, high)
