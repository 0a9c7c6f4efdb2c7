"""Feature drift (population stability index) and redundancy (pairwise correlation) metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.moments import compute_pairwise_moments
from lendlake.operators.ranking import step_quantiles
from lendlake.operators.rows import cells, union_all
from lendlake.runtime import materialize
from lendlake.sources.feeds import SNAPSHOT_DATE
from lendlake.sources.literals import create_literal_table

# Additive smoothing for bin counts, to avoid log(0) on empty bins.
SMOOTHING = 0.5


def compute_psi(
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
    baseline_cutoff: date,
    num_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index (PSI) per feature for each month after the baseline.

    Bins are the exact baseline quantiles, plus one for nulls. Each table is scanned once to count
    value frequencies. The bin edges have one row per feature, so they are safe to broadcast.
    """
    month = F.when(F.col(SNAPSHOT_DATE) >= baseline_cutoff, F.col(SNAPSHOT_DATE))
    counts_df = materialize(
        union_all(
            cells(
                df.withColumn(SNAPSHOT_DATE, month), features, [SNAPSHOT_DATE], "double"
            )
            .groupBy(F.col("column_name").alias("feature"), SNAPSHOT_DATE, "value")
            .agg(F.count("*").alias("frequency"))
            for df, features in tables
        )
    )
    in_baseline = F.col(SNAPSHOT_DATE).isNull()
    probabilities = {f"cut_{k}": Fraction(k, num_bins) for k in range(1, num_bins)}
    bin_edges_df = step_quantiles(
        counts_df.filter(in_baseline & F.col("value").isNotNull()).drop(SNAPSHOT_DATE),
        ["feature"],
        probabilities,
    )

    bin_index_sql = " + ".join(f"CAST({edge} < value AS int)" for edge in probabilities)
    bin_counts_sql = ", ".join(
        f"sum(IF(bin = {index}, frequency, 0))" for index in range(num_bins + 1)
    )
    distributions_df = (
        counts_df.join(F.broadcast(bin_edges_df), "feature")
        .withColumn("bin", F.expr(f"coalesce({bin_index_sql}, {num_bins})"))
        .groupBy("feature", SNAPSHOT_DATE)
        .agg(
            F.sum("frequency").alias("row_count"),
            F.expr(f"array({bin_counts_sql}) AS bin_rows"),
        )
        .withColumn(
            "now",
            F.transform(
                "bin_rows",
                lambda count: (count + SMOOTHING)
                / (F.col("row_count") + SMOOTHING * (num_bins + 1)),
            ),
        )
    )
    baseline = F.max(F.when(in_baseline, F.col("now"))).over(
        Window.partitionBy("feature")
    )
    terms = F.zip_with(
        "now",
        "base",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    psi = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    return (
        distributions_df.withColumn("base", baseline)
        .filter(~in_baseline)
        .select("feature", SNAPSHOT_DATE, "row_count", psi.alias("psi"))
    )


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over rows where both are non-null.

    The result is null if there are fewer than two such rows or either feature is constant on them.
    """
    names = sorted(features)
    pairs_df = create_literal_table(
        df.sparkSession,
        [(a, b, names[a], names[b]) for b in range(len(names)) for a in range(b)],
        "a bigint, b bigint, feature_a string, feature_b string",
    )
    coefficient = F.col("products") / F.sqrt("squares_a") / F.sqrt("squares_b")
    clamped = F.least(F.greatest(coefficient, F.lit(-1.0)), F.lit(1.0))
    has_variance = (F.col("squares_a") > 0) & (F.col("squares_b") > 0)
    return pairs_df.join(
        compute_pairwise_moments(df, names), ["a", "b"], "left"
    ).select(
        "feature_a",
        "feature_b",
        F.coalesce("rows", F.lit(0)).alias("pair_rows"),
        F.when(has_variance, clamped).alias("correlation"),
    )
