"""Narrow transformations: filters, projections and reshaping that need no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Filter = Callable[[DataFrame], DataFrame]


def quoted(name: str) -> str:
    """Quote and escape a column name, such as one from a file header, for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for conditions on columns that are expensive to compute.

    Spark pushes a filter below the projection by inlining the column expressions, which would parse
    each cell once per comparison and again for the output. Generators are not pushed down, so this
    explodes a one-element array for each matching row.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def filter_by_rules(df: DataFrame, rules: Iterable[Column]) -> DataFrame:
    """Keep the rows that satisfy every rule. A rule that evaluates to null fails."""
    rules = list(rules)
    return filter_without_pushdown(df, reduce(and_, rules)) if rules else df


def replace_existing_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Replace the ``columns`` that exist in ``df``, preserving order. Others are ignored."""
    existing = set(df.columns)
    return df.withColumns(
        {name: value for name, value in columns.items() if name in existing}
    )


def conform_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to ``types``. Integer casts truncate toward zero and return null on overflow."""
    casts = {
        name: F.expr(f"try_cast({quoted(name)} AS {types[name]})")
        for name, dtype in df.dtypes
        if types.get(name, dtype) != dtype
    }
    return df.withColumns(casts)


def select_allowed_columns(df: DataFrame, allowlist: Sequence[str]) -> DataFrame:
    """Select only allowlisted columns, so that PII cannot leak under a new column name."""
    existing = set(df.columns)
    return df.selectExpr(*[quoted(name) for name in allowlist if name in existing])


def cells(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    id_columns: Sequence[str] = (),
    dtype: str = "string",
) -> DataFrame:
    """Unpivot to one row per cell: ``id_columns``, ``column_name`` and ``value`` cast to ``dtype``.

    In long format, a single small aggregate handles any number of columns.
    """
    names = [quoted(name) for name in (df.columns if columns is None else columns)]
    typed = df.selectExpr(
        *id_columns, *[f"CAST({name} AS {dtype}) AS {name}" for name in names]
    )
    return typed.unpivot(list(id_columns), None, "column_name", "value")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as a leading ``tag_column``.

    A union breaks whole-stage codegen, so aggregate the output of :func:`cells` before the union.
    """
    return union_all(
        df.select(F.lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )
