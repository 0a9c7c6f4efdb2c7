"""Features and summaries derived from a single silver table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.arithmetic import month_number, ratio
from lendlake.functions.text import ascii_lower
from lendlake.operators.joins import skew_join
from lendlake.operators.ranking import compute_histogram, with_running_totals
from lendlake.runtime import materialize
from lendlake.sources.feeds import (
    CUSTOMER_ID,
    CUSTOMER_MONTH_KEY,
    SNAPSHOT_DATE,
    WEB_FEATURES,
)


def compute_trailing_means(clickstream: DataFrame, window_months: int = 6) -> DataFrame:
    """Compute feature means over the ``window_months`` calendar months ending at each customer-month.

    All rows are weighted equally. Rows are pre-aggregated by month, so the window holds one row per
    month even for the hot key shared by all anonymous visitors.
    """
    monthly_totals = (
        clickstream.filter(F.col(CUSTOMER_ID).isNotNull())
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(
            F.count("*").alias("rows"),
            *[F.expr(f"sum({name}) AS {name}_sum") for name in WEB_FEATURES],
            *[F.expr(f"count({name}) AS {name}_count") for name in WEB_FEATURES],
        )
        .withColumn("month", month_number(SNAPSHOT_DATE))
    )
    over_clause = f"OVER (PARTITION BY {CUSTOMER_ID} ORDER BY month RANGE {window_months - 1} PRECEDING)"
    return monthly_totals.selectExpr(
        *CUSTOMER_MONTH_KEY,
        f"sum(rows) {over_clause} AS window_rows",
        f"CAST(count(*) {over_clause} AS int) AS months_seen",
        *[
            f"try_divide(sum({name}_sum) {over_clause}, sum({name}_count) {over_clause}) AS {name}_mean"
            for name in WEB_FEATURES
        ],
    )


def occupation_history(attributes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer occupations; current rows have a null ``valid_to``.

    A version stays valid until a different occupation is observed, even across missing months.
    """
    history_window = Window.partitionBy(CUSTOMER_ID).orderBy(SNAPSHOT_DATE)
    monthly_occupations = (
        attributes.dropna(subset=[CUSTOMER_ID, "occupation"])
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(F.max("occupation").alias("occupation"))
        .withColumns(
            {
                "changed": ~F.lag("occupation")
                .over(history_window)
                .eqNullSafe(F.col("occupation")),
                "remaining": F.count("*").over(
                    history_window.rowsBetween(0, Window.unboundedFollowing)
                ),
            }
        )
    )
    months_observed = F.col("remaining") - F.lead("remaining", default=0).over(
        history_window
    )
    return monthly_occupations.filter("changed").select(
        CUSTOMER_ID,
        F.col(SNAPSHOT_DATE).alias("valid_from"),
        F.lead(SNAPSHOT_DATE).over(history_window).alias("valid_to"),
        "occupation",
        F.row_number().over(history_window).alias("version"),
        months_observed.cast("int").alias("months_observed"),
    )


def compute_affordability(financials: DataFrame) -> DataFrame:
    """Compute each row's debt-to-income ratio, its exact monthly percentile, and EMI-to-salary."""
    ratios = materialize(
        financials.select(
            *CUSTOMER_MONTH_KEY,
            _burden_ratio("outstanding_debt", "annual_income").alias("debt_to_income"),
            _burden_ratio("total_emi_per_month", "monthly_inhand_salary").alias(
                "emi_to_salary"
            ),
        )
    )
    join_keys = [SNAPSHOT_DATE, "debt_to_income"]
    counts = compute_histogram(ratios, [SNAPSHOT_DATE], "debt_to_income")
    percentiles = with_running_totals(
        counts, [SNAPSHOT_DATE], ["debt_to_income"], ["frequency"]
    ).select(
        *join_keys, ratio("frequency_upto", "frequency_total").alias("debt_percentile")
    )
    return skew_join(ratios, percentiles, join_keys, "left")


def loan_type_summary(financials: DataFrame) -> DataFrame:
    """Summarise rows, customers, late-payer rate and mean interest rate by month and loan type."""
    items = F.split(ascii_lower(F.col("type_of_loan")), ",")
    loan_types = F.array_distinct(F.transform(items, lambda item: F.trim(item)))
    return (
        financials.withColumn("loan_type", F.explode(loan_types))
        .filter(F.col("loan_type") != "")
        .groupBy(SNAPSHOT_DATE, "loan_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(CUSTOMER_ID).alias("customers"),
            F.avg("frequent_late_payer").alias("late_payer_rate"),
            F.avg("interest_rate").alias("mean_interest_rate"),
        )
    )


def _burden_ratio(amount_col: str, income_col: str) -> Column:
    return F.when(F.col(income_col) > 0, ratio(amount_col, income_col))
