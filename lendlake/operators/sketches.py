"""Fixed-size column sketches, for data too large to count or sort exactly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.rows import quoted

# Partial sketches are first merged into this many buckets, so no single task merges them all.
LANES = 256

# The size of a KLL quantile sketch. Its rank error is below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

# Counters per column. Keeps the frequency error below 0.2% of the column's value count.
MAX_TRACKED_VALUES = 1500


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the ``percentiles`` of each column. Every estimate is a value from that column."""
    sketches = _sketch_columns(
        df,
        {name: f"CAST({quoted(name)} AS double)" for name in columns},
        f"kll_sketch_agg_double(@, {QUANTILE_SKETCH_SIZE})",
        f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})",
    )
    entries = ", ".join(
        f"{percentile}, kll_sketch_get_quantile_double(sketch, {percentile / 100}D)"
        for percentile in percentiles
    )
    return sketches.selectExpr(
        "column_name", "value_count", f"explode(map({entries})) AS (percent, value)"
    ).select("column_name", "percent", "value_count", "value")


def find_frequent_values(df: DataFrame, min_support: float) -> DataFrame:
    """Find values estimated to fill at least ``min_support`` of a column's non-empty cells.

    Values are compared as strings, in a single pass.
    """
    sketches = _sketch_columns(
        df,
        {name: f"nullif(CAST({quoted(name)} AS string), '')" for name in df.columns},
        f"approx_top_k_accumulate(@, {MAX_TRACKED_VALUES})",
        f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES})",
    )
    # Request one extra item because the sketch also counts nulls.
    top_k_sql = f"approx_top_k_estimate(sketch, {int(1 / min_support) + 2})"
    return (
        sketches.selectExpr("*", f"inline({top_k_sql}) AS (value, estimated_count)")
        .filter(F.col("value").isNotNull())
        .filter(F.col("estimated_count") >= F.col("value_count") * min_support)
        .select("column_name", "value", "value_count", "estimated_count")
    )


def _sketch_columns(
    df: DataFrame, exprs: Mapping[str, str], build_sql: str, merge_sql: str
) -> DataFrame:
    """Return the ``column_name``, exact ``value_count`` and ``sketch`` of each non-empty column.

    ``exprs`` maps names to SQL expressions. ``build_sql`` is a SQL aggregate with ``@`` as the
    column placeholder.
    """
    names = list(map(quoted, exprs))
    summaries = [
        F.expr(
            f"struct(count({name}) AS n, {build_sql.replace('@', name)} AS sketch) AS {name}"
        )
        for name in names
    ]
    bucket_sql = f"spark_partition_id() % {LANES} AS _lane"
    return (
        df.selectExpr(
            bucket_sql,
            *[f"{sql} AS {name}" for name, sql in zip(names, exprs.values())],
        )
        .groupBy("_lane")
        .agg(*summaries)
        .unpivot("_lane", None, "column_name", "summary")
        .select("column_name", "summary.*")
        .filter(F.col("n") > 0)
        .groupBy("column_name")
        .agg(F.sum("n").alias("value_count"), F.expr(merge_sql).alias("sketch"))
    )
