"""Exact running totals, ranks and quantiles over groups too large for one task.

A window over a month or a column would sort that whole group in a single task. Instead, rows are
range-partitioned, each range is summed, and each range's window is offset by the sum of the
preceding ranges. Callers first aggregate to one row per distinct value, so very frequent values
do not cause skew.

Group keys must have low cardinality, like columns or months. Use a window for many small groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.runtime import materialize


def compute_histogram(
    df: DataFrame, groups: Sequence[str], column: str = "value"
) -> DataFrame:
    """Count the ``frequency`` of each distinct non-null value per group."""
    return (
        df.groupBy(*groups, column)
        .agg(F.count(column).alias("frequency"))
        .filter(F.col("frequency") > 0)
    )


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total ``w_upto`` and group total ``w_total`` for each weight ``w``.

    Ties on ``order_by`` are accumulated in arbitrary order. The group columns must not be null.
    """
    return _accumulate_within_ranges(
        _partition_by_range(df, groups, order_by, weights), groups, order_by, weights
    )


def step_quantiles(
    counts: DataFrame, groups: Sequence[str], shares: Mapping[str, Fraction]
) -> DataFrame:
    """Compute discrete quantiles from the output of :func:`compute_histogram`.

    Each quantile is the smallest value whose cumulative relative frequency reaches its share.
    """
    ranks = {
        name: _ceil_rank_sql("frequency_total", share) for name, share in shares.items()
    }
    return _get_values_at_ranks(counts, groups, ranks).drop("frequency_total")


def interpolated_quantiles(
    counts: DataFrame, groups: Sequence[str], shares: Mapping[str, Fraction]
) -> DataFrame:
    """Compute linearly interpolated quantiles from the output of :func:`compute_histogram`.

    Each is at zero-based position ``share * (n - 1)``, so the lower quartile of 1, 2, 3, 4 is 1.75.
    """
    ranks = {}
    quantiles = []
    last_index = "(frequency_total - 1)"
    for name, share in shares.items():
        numer = f"({last_index} * {share.numerator})"
        denom = share.denominator
        low, high = f"{name}_low", f"{name}_high"
        ranks[low], ranks[high] = (
            f"{numer} DIV {denom} + 1",
            f"{_ceil_rank_sql(last_index, share)} + 1",
        )
        quantiles.append(
            f"{low} + ({high} - {low}) * ({numer} % {denom} / {denom}) AS {name}"
        )
    return _get_values_at_ranks(counts, groups, ranks).selectExpr(*groups, *quantiles)


def get_first_n_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last, numbered in ``position``.

    Each task keeps only its own top ``n`` rows, which avoids a full sort.
    """
    ascending = [F.col(name).asc_nulls_last() for name in order_by]
    position = F.row_number().over(Window.orderBy(*ascending))
    return df.orderBy(*ascending).limit(n).select(position.alias("position"), "*")


def _ceil_rank_sql(count: str, share: Fraction) -> str:
    """Build SQL for ``ceil(count * share)``, using integer arithmetic to avoid off-by-one ranks."""
    return f"({count} * {share.numerator} + {share.denominator - 1}) DIV {share.denominator}"


def _partition_by_range(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """Range-partition the rows and add each range's ID, ``w_before``, ``w_within`` and ``w_total``.

    Range bounds are sampled, so the partitioned rows are materialized before being read twice.
    The sums have at most one row per shuffle partition plus one per group, and are broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(*groups, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*groups)
    offsets = {}
    for weight in weights:
        range_sum = F.col(f"{weight}_within")
        offsets[f"{weight}_before"] = (
            F.sum(range_sum).over(group_window.orderBy("_range")) - range_sum
        )
        offsets[f"{weight}_total"] = F.sum(range_sum).over(group_window)
    sums = (
        partitioned.groupBy(*groups, "_range")
        .agg(*[F.sum(weight).alias(f"{weight}_within") for weight in weights])
        .withColumns(offsets)
    )
    return partitioned.join(F.broadcast(sums), [*groups, "_range"])


def _accumulate_within_ranges(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*groups, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        f"{w}_upto": F.col(f"{w}_before") + F.sum(w).over(running_window)
        for w in weights
    }
    temp_columns = [
        f"{weight}_{suffix}" for weight in weights for suffix in ("before", "within")
    ]
    return df.withColumns(totals).drop("_range", *temp_columns)


def _get_values_at_ranks(
    counts: DataFrame, groups: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return one row per group with the value at each rank, sorting only ranges containing one."""
    in_range = " OR ".join(
        f"{rank} - frequency_before BETWEEN 1 AND frequency_within"
        for rank in ranks.values()
    )
    matching_ranges = _partition_by_range(
        counts, groups, ["value"], ["frequency"]
    ).filter(in_range)
    aggregations = [
        F.expr(f"min(IF(frequency_upto >= {rank}, value, NULL)) AS {name}")
        for name, rank in ranks.items()
    ]
    return (
        _accumulate_within_ranges(matching_ranges, groups, ["value"], ["frequency"])
        .groupBy(*groups, "frequency_total")
        .agg(*aggregations)
    )
