"""Second moments of every pair of columns, in one pass and one small shuffle.

With 39 columns there are 780 pairs, far more aggregates than Spark can generate code for. Each task
instead multiplies its Arrow batches as matrices and emits one row per pair, and Spark merges these
partial aggregates with the parallel algorithm of Chan, Golub and LeVeque (1979).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.rows import filter_without_pushdown, quoted

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTIAL_MOMENTS_SCHEMA = (
    "a bigint, b bigint, rows bigint, mean_a double, mean_b double,"
    " squares_a double, squares_b double, products double"
)

# A ratio of centred to raw sum of squares this small indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-6


def compute_pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute centred sums for column indices ``a <= b`` over the rows where both are non-null.

    Returns ``rows``, ``mean_a``, ``mean_b``, ``squares_a``, ``squares_b`` and ``products``. A
    column that is constant on those rows has a sum of squares of exactly zero. Pairs without rows
    are omitted.
    """
    partials = df.selectExpr(*map(quoted, columns)).mapInArrow(
        _compute_partition_moments, _PARTIAL_MOMENTS_SCHEMA
    )
    pair_window = Window.partitionBy("a", "b")
    count = F.col("rows")
    # Shift the partition means by the largest partition's mean to keep the deltas small.
    origins = {
        f"origin_{side}": F.max_by(f"mean_{side}", count).over(pair_window)
        for side in "ab"
    }

    def delta(side: str) -> Column:
        return F.col(f"mean_{side}") - F.col(f"origin_{side}")

    def merge_means(side: str) -> Column:
        return F.max(f"origin_{side}") + F.sum(count * delta(side)) / F.sum(count)

    def merge_centred_sums(sum_column: str, x: str, y: str) -> Column:
        correction = F.sum(count * delta(x)) * F.sum(count * delta(y)) / F.sum(count)
        return F.sum(sum_column) + (F.sum(count * delta(x) * delta(y)) - correction)

    return (
        partials.withColumns(origins)
        .groupBy("a", "b")
        .agg(
            F.sum(count).alias("rows"),
            merge_means("a").alias("mean_a"),
            merge_means("b").alias("mean_b"),
            merge_centred_sums("squares_a", "a", "a").alias("squares_a"),
            merge_centred_sums("squares_b", "b", "b").alias("squares_b"),
            merge_centred_sums("products", "a", "b").alias("products"),
        )
    )


def compute_covariance_matrix(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, means and sample covariance matrix of rows with no nulls in ``columns``."""
    n_cols, n_rows = len(columns), 0
    means = np.zeros(n_cols)
    products = np.zeros((n_cols, n_cols))
    is_complete = F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    )
    for pair in compute_pairwise_moments(
        filter_without_pushdown(df, is_complete), columns
    ).collect():
        n_rows, means[pair.a] = pair.rows, pair.mean_a
        products[pair.a, pair.b] = products[pair.b, pair.a] = pair.products
    return n_rows, means, products / max(n_rows - 1, 1)


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge the moments of a partition's batches into one row per column pair.

    Matrix entry ``[a, b]`` describes column ``a`` on the rows where ``b`` is also non-null.
    """
    counts = means = squares = products = 0.0
    for batch in batches:
        columns = batch.columns
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in columns], float
        )
        batch_counts, batch_means, batch_squares, batch_products = (
            _compute_batch_moments(values)
        )
        weight = batch_counts / np.maximum(counts + batch_counts, 1)
        delta = batch_means - means
        squares = squares + batch_squares + delta * delta * counts * weight
        products = products + batch_products + delta * delta.T * counts * weight
        counts = counts + batch_counts
        means = means + delta * weight
    if np.any(counts):
        a, b = np.nonzero(np.triu(counts))
        matrices = (
            counts.astype("int64"),
            means,
            means.T,
            squares,
            squares.T,
            products,
        )
        names = [field.split()[0] for field in _PARTIAL_MOMENTS_SCHEMA.split(",")]
        yield pa.record_batch([a, b, *[matrix[a, b] for matrix in matrices]], names)


def _compute_batch_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute a batch's moments. ``values`` has shape ``(n_cols, n_rows)``, with NaN for null."""
    present = ~np.isnan(values)
    mask = present.astype(float)
    counts = mask @ mask.T
    origin = (np.nansum(values, axis=1) / np.maximum(np.diag(counts), 1))[:, None]
    shifted = np.where(present, values - origin, 0.0)
    sums = shifted @ mask.T
    raw_squares = (shifted * shifted) @ mask.T
    offsets = sums / np.maximum(counts, 1)
    means = origin + offsets
    squares = raw_squares - sums * offsets
    products = shifted @ shifted.T - sums * offsets.T

    is_unstable = (squares <= raw_squares * _CANCELLATION_THRESHOLD) & (counts > 0)
    for a, b in zip(*np.nonzero(np.triu(is_unstable | is_unstable.T))):
        pair = values[[a, b]][:, present[a] & present[b]]
        deviations = pair - pair[:, :1]
        means[a, b], means[b, a] = pair[:, 0] + deviations.mean(axis=1)
        deviations -= deviations.mean(axis=1, keepdims=True)
        squares[a, b], squares[b, a] = (deviations * deviations).sum(axis=1)
        products[a, b] = products[b, a] = deviations[0] @ deviations[1]
    return counts, means, squares, products
