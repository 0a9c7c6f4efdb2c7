"""Value frequencies: exact counts, and sketch-based approximations for large datasets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.arithmetic import ratio
from lendlake.operators.ranking import with_running_totals
from lendlake.operators.rows import union_tagged
from lendlake.operators.sketches import find_frequent_values
from lendlake.profiling.columns import COLUMN, Tables, compute_value_frequencies
from lendlake.sources.feeds import CUSTOMER_ID, SNAPSHOT_DATE
from lendlake.sources.snapshots import in_months

CUSTOMER_SKETCH_SCHEMA = (
    f"feed string, {SNAPSHOT_DATE} date, row_count bigint, sketch binary"
)

# 2 ** 14 registers: 8 KiB per sketch and a standard error below 1%.
DISTINCT_SKETCH_BITS = 14


def value_counts(tables: Tables) -> DataFrame:
    """Return the count, share and rank of each distinct non-empty value in each column.

    Values are ranked by descending count, then by value. Free-text columns can have nearly one
    distinct value per row, so ranking uses range partitions rather than one task per column.
    """
    counts_df = (
        compute_value_frequencies(tables)
        .filter(F.col("value") != "")
        .withColumn("place", F.lit(1))
    )
    ranked_df = with_running_totals(
        counts_df, COLUMN, [F.desc("frequency"), "value"], ["place", "frequency"]
    )
    return ranked_df.select(
        *COLUMN,
        "value",
        F.col("frequency").alias("row_count"),
        ratio("frequency", "frequency_total").alias("share"),
        F.col("place_upto").cast("int").alias("position"),
    )


def find_dominant_values(tables: Tables, min_share: float = 0.015) -> DataFrame:
    """Find values that make up roughly ``min_share`` or more of the non-empty values per feed and column."""
    return union_tagged(
        {feed: find_frequent_values(df, min_share) for feed, df in tables.items()},
        "feed",
    )


def customer_sketches(tables: Tables) -> DataFrame:
    """Return the count and a HyperLogLog sketch of non-null customer IDs per ingested feed and month."""
    ids_df = union_tagged(
        {feed: df.select(CUSTOMER_ID, SNAPSHOT_DATE) for feed, df in tables.items()},
        "feed",
    )
    return (
        ids_df.groupBy("feed", SNAPSHOT_DATE)
        .agg(
            F.count(CUSTOMER_ID).alias("row_count"),
            F.hll_sketch_agg(CUSTOMER_ID, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .filter(F.col("row_count") > 0)
    )


def estimate_customers_by_month(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts using only the sketches."""
    cumulative_window = Window.partitionBy("feed").orderBy(SNAPSHOT_DATE)
    return sketches_df.select(
        "feed",
        SNAPSHOT_DATE,
        "row_count",
        F.hll_sketch_estimate("sketch").alias("month_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "customers_to_date"
        ),
    )


def estimate_distinct_customers(
    sketches_df: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Estimate the number of distinct ``customers`` per feed across the given months."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches_df.filter(in_months(months))
        .groupBy("feed")
        .agg(estimate.alias("customers"))
    )
