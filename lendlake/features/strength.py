"""Predictive power metrics for features and risk scores. Inputs have one ``label`` per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.features.stability import SMOOTHING
from lendlake.functions.arithmetic import months_apart, ratio
from lendlake.operators.ranking import with_running_totals
from lendlake.operators.rows import cells


def compute_information_values(
    labelled_df: DataFrame, features: Sequence[str], num_bins: int = 5
) -> DataFrame:
    """Compute each feature's information value using exact quantile bins plus a null bin.

    The p-quantile is below a value exactly when at least a fraction p of the rows are, so bins
    are derived from the count of smaller values without looking up bin edges.
    """
    counts_df = (
        cells(labelled_df, features, ["label"], "double")
        .groupBy(F.col("column_name").alias("feature"), "value")
        .agg(*_class_counts(), F.count("value").alias("filled"))
    )
    bin_index_sql = (
        f"IF(value IS NULL, NULL, (filled_upto - filled) * {num_bins} DIV filled_total)"
    )
    feature_window = Window.partitionBy("feature")
    good_share = F.col("good_share")
    bad_share = F.col("bad_share")

    def smoothed_share(count_column: str) -> Column:
        total = F.sum(count_column).over(feature_window) + SMOOTHING * F.count(
            "*"
        ).over(feature_window)
        return (F.col(count_column) + SMOOTHING) / total

    return (
        with_running_totals(counts_df, ["feature"], ["value"], ["filled"])
        .groupBy("feature", F.expr(bin_index_sql).alias("bin"))
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .withColumns(
            {"bad_share": smoothed_share("bad"), "good_share": smoothed_share("good")}
        )
        .groupBy("feature")
        .agg(
            F.count("*").cast("int").alias("bins"),
            F.expr("sum(IF(bin IS NULL, bad + good, 0)) AS null_rows"),
            F.sum((good_share - bad_share) * F.log(good_share / bad_share)).alias(
                "information_value"
            ),
        )
    )


def compute_segment_bad_rates(
    labelled_df: DataFrame, segments: Sequence[str]
) -> DataFrame:
    """Compute a bad rate cube over ``segments``; ``rolled_up`` is a bitmask of omitted segments.

    Loans are pre-aggregated at the finest grain, and subtotals are computed from those counts.
    """
    return (
        labelled_df.groupBy(*segments)
        .agg(*_class_counts())
        .cube(*segments)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.expr("sum(bad + good) AS loans"),
            F.sum("bad").alias("bad_loans"),
        )
        .select("rolled_up", *segments, "loans", "bad_loans")
        .withColumn("bad_rate", ratio("bad_loans", "loans"))
    )


def summarize_feature_staleness(
    labelled_df: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Compute loan counts and bad rates by source and feature age (``months_old``) at loan start.

    Features are joined with no age limit, so this shows how much a model relies on stale data.
    ``months_old`` is null when the source had no record as of loan start.
    """
    ages = [
        months_apart("loan_start_date", f"{name}_date").alias(name) for name in sources
    ]
    total_loans = F.sum("loans").over(Window.partitionBy("source"))
    return (
        labelled_df.select("label", *ages)
        .unpivot("label", None, "source", "months_old")
        .groupBy("source", "months_old")
        .agg(F.count("*").alias("loans"), F.sum("label").alias("bad_loans"))
        .withColumns(
            {
                "share": ratio("loans", total_loans),
                "bad_rate": ratio("bad_loans", "loans"),
            }
        )
    )


def compute_auc_and_ks(
    labelled_df: DataFrame, group_columns: Sequence[str], score_column: str
) -> DataFrame:
    """Compute the exact AUC and Kolmogorov-Smirnov statistic per group; higher scores are riskier.

    Running totals avoid a pairwise join: a bad loan outranks good loans with lower scores and ties
    with those at the same score. Both metrics are null for single-class groups. Rows with a null
    score are excluded.
    """
    counts_df = (
        labelled_df.filter(F.col(score_column).isNotNull())
        .groupBy(*group_columns, score_column)
        .agg(*_class_counts())
    )
    bad_cdf = ratio("bad_upto", "bad_total")
    good_cdf = ratio("good_upto", "good_total")
    mann_whitney_u = F.sum(F.col("bad") * (F.col("good_upto") - F.col("good") / 2))
    return (
        with_running_totals(counts_df, group_columns, [score_column], ["bad", "good"])
        .groupBy(*group_columns)
        .agg(
            F.expr("sum(bad + good) AS loans"),
            F.sum("bad").alias("bad_loans"),
            ratio(mann_whitney_u, F.sum("bad").cast("double") * F.sum("good")).alias(
                "auc"
            ),
            F.max(F.abs(bad_cdf - good_cdf)).alias("ks"),
        )
    )


def _class_counts() -> list[Column]:
    return [F.expr("count_if(label = 1) AS bad"), F.expr("count_if(label = 0) AS good")]
