"""Infer a column's date format from all of its values.

A single value such as ``01/02/2024`` could be day-first or month-first, so the format that parses
the most values is chosen. Values are grouped first, so each distinct string is parsed once per format.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.parsing import parse_date_with_format, extract_date_text
from lendlake.operators.rows import cells, quoted, union_all, union_tagged
from lendlake.sources.literals import create_literal_table

# Candidate formats, in tie-breaking order.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "MM-dd-yyyy",
    "dd-MM-yyyy",
    "dd.MM.yyyy",
    "yyyyMMdd",
)

_COLUMN_KEYS = ["feed", "column_name"]
_DATE_LIKE_PATTERN = r"^\d[\d./-]{7,9}+(?:[ T]|\z)"


def infer_date_formats(
    tables: Mapping[str, DataFrame], formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return the inferred format (``layout``) and its date coverage for each ``feed`` and column.

    ``layout`` is null if no value matches any format. ``ambiguous`` is true if another format matches
    as many values. ``undated_rows`` counts all values that do not match, including nulls.
    """
    value = F.col("value")
    date_text = F.when(value.rlike(_DATE_LIKE_PATTERN), extract_date_text(value)).alias(
        "text"
    )
    counts_by_feed = {
        feed: cells(df).groupBy("column_name", date_text).count()
        for feed, df in tables.items()
    }
    zero_counts = [
        (feed, name, 0) for feed, df in tables.items() for name in df.columns
    ]
    spark = next(iter(tables.values())).sparkSession
    all_columns_df = create_literal_table(
        spark, zero_counts, "feed string, column_name string, count long"
    )

    parsed_dates = F.array(
        *[parse_date_with_format(F.col("text"), fmt) for fmt in formats]
    )
    format_stats_df = (
        union_all([union_tagged(counts_by_feed, "feed"), all_columns_df])
        .select(
            *_COLUMN_KEYS, "count", F.posexplode(parsed_dates).alias("candidate", "day")
        )
        .groupBy(*_COLUMN_KEYS, "candidate")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.expr("sum(IF(day IS NULL, 0, count)) AS dated_rows"),
            F.expr("sum(IF(day IS NULL, count, 0)) AS undated_rows"),
        )
    )
    stat_columns = ("first_date", "last_date", "dated_rows")
    candidate_stats = F.struct("undated_rows", "candidate", *stat_columns)
    best = F.get("ranked", 0)
    second_best = F.get("ranked", 1)
    has_match = best["dated_rows"] > 0
    return (
        format_stats_df.groupBy(*_COLUMN_KEYS)
        .agg(F.sort_array(F.collect_list(candidate_stats)).alias("ranked"))
        .select(
            *_COLUMN_KEYS,
            F.when(has_match, F.get(F.lit(list(formats)), best["candidate"])).alias(
                "layout"
            ),
            (
                has_match & best["dated_rows"].eqNullSafe(second_best["dated_rows"])
            ).alias("ambiguous"),
            *[best[name].alias(name) for name in (*stat_columns, "undated_rows")],
        )
    )


def parse_date_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``columns`` as dates, each with its inferred format. Values that do not match become null."""

    def parse_column(name: str, fmt: str | None) -> Column:
        return parse_date_with_format(
            F.col(quoted(name)).cast("string"), fmt or DATE_FORMATS[0]
        )

    inferred = (
        infer_date_formats({"": df.selectExpr(*map(quoted, columns))}).collect()
        if columns
        else []
    )
    return df.withColumns(
        {row.column_name: parse_column(row.column_name, row.layout) for row in inferred}
    )
