"""Column-level profiling. The profiling functions take a mapping of feed name to DataFrame.

Profiling covers all raw rows, without date filtering or deduplication.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.parsing import lenient_float, parse_date
from lendlake.operators.ranking import interpolated_quantiles
from lendlake.operators.rows import cells, quoted, union_tagged
from lendlake.runtime import materialize, scratch_table
from lendlake.sources.feeds import SNAPSHOT_DATE
from lendlake.sources.literals import create_literal_table
from lendlake.sources.snapshots import in_months

Tables = Mapping[str, DataFrame]

# Strings that spreadsheets and dataframe libraries write for a missing value.
NULL_SENTINELS = (
    "",
    "#N/A N/A",
    "#N/A",
    "#NA",
    "<NA>",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "NaN",
    "nan",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
)

PII_COLUMNS = ("name", "full_name", "ssn")
COLUMN = ("feed", "column_name")
QUARTILES = {"p25": Fraction(1, 4), "p50": Fraction(1, 2), "p75": Fraction(3, 4)}

# Ordered from narrowest to widest. A column takes the widest kind or type among its values.
KINDS = ("empty", "integer", "decimal", "text")
TYPES = ("int", "bigint", "double", "string")

# Fast path for the most common case: integers short enough to be in range without parsing.
_SHORT_INTEGER_PATTERN = r"^[+-]?+\d{1,37}+\z"

_HEAD_ROWS = 1000


def blank_to_null(text: Column) -> Column:
    return F.when(~text.isin(*NULL_SENTINELS), text)


def compute_value_frequencies(tables: Tables) -> DataFrame:
    """Return the ``frequency`` of each string ``value``, including null, per ``feed`` and ``column_name``."""
    counts_by_feed = {
        feed: cells(df)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("frequency"))
        for feed, df in tables.items()
    }
    return union_tagged(counts_by_feed, "feed")


def show_samples(tables: Tables, num_rows: int = 5) -> None:
    """Print the first rows of each table, with names and social security numbers masked."""
    for feed, df in tables.items():
        pii_columns = [name for name in df.columns if name.lower() in PII_COLUMNS]
        masks = {name: F.when(F.col(name).isNotNull(), "***") for name in pii_columns}
        print(feed)
        df.limit(num_rows).withColumns(masks).show(num_rows)


def profile_tables(tables: Tables) -> DataFrame:
    """Return a full profile with one row per column, from a single scan of the tables.

    Numeric statistics are null for text columns, and vice versa. The intermediate value counts
    contain PII, so their files are deleted before returning.
    """
    has_value = blank_to_null(F.col("value")).isNotNull()
    with scratch_table(compute_value_frequencies(tables)) as frequencies_df:
        stats_df = frequencies_df.groupBy(*COLUMN).agg(
            F.sum("frequency").alias("row_count"),
            F.max(_kind_rank(F.col("value"))).alias("kind"),
            F.sum(F.when(has_value, 0).otherwise(F.col("frequency"))).alias(
                "blank_cells"
            ),
        )
        profile_df = (
            _with_column_metadata(stats_df, tables)
            .join(
                _compute_numeric_stats(frequencies_df).drop("value_count"),
                list(COLUMN),
                "left",
            )
            .join(
                _compute_text_stats(frequencies_df).drop("value_count"),
                list(COLUMN),
                "left",
            )
        )
        return create_literal_table(
            profile_df.sparkSession, profile_df.collect(), profile_df.schema
        )


def profile_columns(tables: Tables) -> DataFrame:
    """Return each column's position, kind and blank count, with its table's shape and total blanks.

    A single non-numeric value makes a column ``text``. Columns of empty tables are still listed.
    """
    kind_rank = _kind_rank(F.col("value"))
    aggs = [
        F.count("*").alias("row_count"),
        F.max("kind").alias("kind"),
        F.count_if(F.col("kind") == KINDS.index("empty")).alias("blank_cells"),
    ]
    stats_by_feed = {
        feed: cells(df).withColumn("kind", kind_rank).groupBy("column_name").agg(*aggs)
        for feed, df in tables.items()
    }
    return _with_column_metadata(union_tagged(stats_by_feed, "feed"), tables)


def describe_numeric(tables: Tables) -> DataFrame:
    """Return the exact count, mean, sample standard deviation, min, max and quartiles of numeric columns."""
    return _compute_numeric_stats(
        compute_value_frequencies(_drop_known_text_columns(tables))
    )


def describe_text(tables: Tables) -> DataFrame:
    """Return the count, exact distinct count and most frequent value of each ``text`` column.

    Ties are broken by taking the smallest value.
    """
    return _compute_text_stats(compute_value_frequencies(tables))


def compute_date_coverage(tables: Tables) -> DataFrame:
    """Return each table's ``snapshot_date`` range and its row counts with and without a valid date.

    Tables without that column are skipped.
    """
    coverage_by_feed = {
        feed: df.select(
            parse_date(F.col(SNAPSHOT_DATE).cast("string")).alias("day")
        ).agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("day").alias("dated_rows"),
            (F.count("*") - F.count("day")).alias("undated_rows"),
        )
        for feed, df in tables.items()
        if SNAPSHOT_DATE in map(str.lower, df.columns)
    }
    if coverage_by_feed:
        return union_tagged(coverage_by_feed, "feed")
    schema = "feed string, first_date date, last_date date, dated_rows bigint, undated_rows bigint"
    return create_literal_table(next(iter(tables.values())).sparkSession, [], schema)


def infer_monthly_types(tables: Tables, months: Sequence[date]) -> DataFrame:
    """Infer each column's type per month and across the whole feed.

    Where the two differ, a reader that infers the schema month by month would see schema drift.
    """
    max_rank = F.max(_type_rank(F.col("value"))).alias("rank")
    ranks_by_feed = {}
    for feed, df in tables.items():
        dated_df = df.withColumn(SNAPSHOT_DATE, parse_date(F.col(SNAPSHOT_DATE)))
        monthly_df = dated_df.withColumn(
            SNAPSHOT_DATE, F.when(in_months(months), F.col(SNAPSHOT_DATE))
        )
        unpivoted_df = cells(
            monthly_df,
            [name for name in df.columns if name != SNAPSHOT_DATE],
            [SNAPSHOT_DATE],
        )
        ranks_by_feed[feed] = unpivoted_df.groupBy("column_name", SNAPSHOT_DATE).agg(
            max_rank
        )

    def get_type_name(rank: Column) -> Column:
        return F.coalesce(F.get(F.lit(list(TYPES)), rank), F.lit("string"))

    return (
        union_tagged(ranks_by_feed, "feed")
        .select(
            *COLUMN,
            SNAPSHOT_DATE,
            get_type_name(F.col("rank")).alias("inferred_type"),
            get_type_name(F.max("rank").over(Window.partitionBy(*COLUMN))).alias(
                "feed_type"
            ),
        )
        .filter(F.col(SNAPSHOT_DATE).isNotNull())
        .withColumn("differs", F.col("inferred_type") != F.col("feed_type"))
    )


def _with_column_metadata(stats_df: DataFrame, tables: Tables) -> DataFrame:
    metadata_df = create_literal_table(
        stats_df.sparkSession,
        [
            (feed, name, position, len(df.columns))
            for feed, df in tables.items()
            for position, name in enumerate(df.columns, 1)
        ],
        "feed string, column_name string, position int, column_count int",
    )
    return (
        metadata_df.join(stats_df, list(COLUMN), "left")
        .fillna(0)
        .select(
            *COLUMN,
            "position",
            "row_count",
            "column_count",
            F.get(F.lit(list(KINDS)), F.col("kind")).alias("kind"),
            "blank_cells",
            F.sum("blank_cells")
            .over(Window.partitionBy("feed"))
            .alias("feed_blank_cells"),
        )
    )


def _compute_numeric_stats(frequencies_df: DataFrame) -> DataFrame:
    """Compute summary statistics for numeric columns from their value frequencies.

    Moments are computed around the median to preserve precision for large values with low variance.
    Each distinct string is parsed once, and only the parsed values are materialized. The broadcast
    DataFrames have one row per column.
    """
    non_blank_df = frequencies_df.filter(blank_to_null(F.col("value")).isNotNull())
    numeric_df = materialize(
        non_blank_df.withColumn("value", lenient_float(F.col("value")))
    )
    text_columns_df = (
        numeric_df.filter(F.col("value").isNull()).select(*COLUMN).distinct()
    )
    numeric_df = numeric_df.join(
        F.broadcast(text_columns_df), list(COLUMN), "left_anti"
    )
    quartiles_df = interpolated_quantiles(numeric_df, COLUMN, QUARTILES)
    moments_df = (
        numeric_df.join(F.broadcast(quartiles_df), list(COLUMN))
        .groupBy(*COLUMN, *QUARTILES)
        .agg(
            F.sum("frequency").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.expr("sum(frequency * (value - p50)) AS offset"),
            F.expr("sum(frequency * (value - p50) * (value - p50)) AS squares"),
        )
    )
    return moments_df.selectExpr(
        *COLUMN,
        "value_count",
        "p50 + offset / value_count AS mean",
        "sqrt(try_divide(squares - offset * offset / value_count, value_count - 1)) AS std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def _compute_text_stats(frequencies_df: DataFrame) -> DataFrame:
    return (
        frequencies_df.filter(blank_to_null(F.col("value")).isNotNull())
        .groupBy(*COLUMN)
        .agg(
            F.max(_kind_rank(F.col("value"))).alias("kind"),
            F.sum("frequency").alias("value_count"),
            F.count("*").alias("distinct_count"),
            F.expr("min(struct(-frequency AS rarity, value)).value AS top_value"),
            F.max("frequency").alias("top_count"),
        )
        .filter(F.col("kind") == KINDS.index("text"))
        .drop("kind")
    )


def _drop_known_text_columns(tables: Tables) -> Tables:
    """Drop columns with text in their first rows, to avoid counting IDs, names and dates.

    One text value is enough to classify a column. The remaining columns are still checked on all rows.
    """
    sample_df = union_tagged(
        {feed: cells(df.limit(_HEAD_ROWS)) for feed, df in tables.items()}, "feed"
    )
    is_text = _kind_rank(F.col("value")) == KINDS.index("text")
    text_columns = set(
        map(tuple, sample_df.filter(is_text).select(*COLUMN).distinct().collect())
    )
    pruned_tables = {
        feed: df.selectExpr(*columns)
        for feed, df in tables.items()
        if (
            columns := [
                quoted(name) for name in df.columns if (feed, name) not in text_columns
            ]
        )
    }
    return pruned_tables or {feed: df.limit(0) for feed, df in tables.items()}


def _kind_rank(text: Column) -> Column:
    empty, integer, decimal, non_numeric = range(len(KINDS))
    return (
        F.when(text.rlike(_SHORT_INTEGER_PATTERN), integer)
        .when(blank_to_null(text).isNull(), empty)
        .when(lenient_float(text).isNull(), non_numeric)
        .when(text.rlike("[.eE]"), decimal)
        .otherwise(integer)
    )


def _type_rank(text: Column) -> Column:
    """Return the value's type as an index into ``TYPES``, or null for a missing value, which fits any type."""
    int32, int64, double, string = range(len(TYPES))
    int_value = F.when(text.rlike(r"^[+-]?+\d++\z"), text.try_cast("bigint"))
    return (
        F.when(text.rlike(r"^-?+\d{1,9}+\z"), int32)
        .when(int_value.between(-(2**31), 2**31 - 1), int32)
        .when(int_value.isNotNull(), int64)
        .when(lenient_float(text).isNotNull(), double)
        .when(text != "", string)
    )
