"""Loan panel transformations shared by the credit analyses.

A loan may have multiple rows per month. They are aggregated to one before any window function is
applied, so a window partition holds at most one row per month of the loan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendlake.operators.versions import deduplicate_by_key
from lendlake.sources.feeds import LOAN_MONTH_KEY, SNAPSHOT_DATE

# Loans are repaid in this many monthly installments.
LOAN_TERM_MONTHS = 10


def drop_null_loan_ids(loans: DataFrame) -> DataFrame:
    return loans.filter(F.col("loan_id").isNotNull())


def filter_started_before(loans: DataFrame, cutoff: date | str) -> DataFrame:
    """Keep loans originated strictly before ``cutoff``; null start dates are excluded."""
    return loans.filter(F.col("loan_start_date") < F.lit(cutoff).cast("date"))


def vintage() -> Column:
    """Return the loan's origination month."""
    return F.trunc("loan_start_date", "month").alias("vintage")


def aggregate_monthly_max(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate to one row per loan and month, taking the maximum of each of ``columns``."""
    max_exprs = [F.max(name).alias(name) for name in columns]
    return drop_null_loan_ids(loans).groupBy(*LOAN_MONTH_KEY).agg(*max_exprs)


def deduplicate_loan_months(loans: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Keep the highest row by ``order_cols`` per loan-month, with only the key and those columns."""
    return deduplicate_by_key(
        drop_null_loan_ids(loans).select(*LOAN_MONTH_KEY, *order_cols),
        LOAN_MONTH_KEY,
        order_cols,
    )


def loan_history_window() -> WindowSpec:
    return Window.partitionBy("loan_id").orderBy(SNAPSHOT_DATE)


def is_consecutive_month() -> Column:
    """Return whether the loan was observed exactly one month earlier; null in its first month."""
    return F.lag(SNAPSHOT_DATE).over(loan_history_window()) == F.add_months(
        SNAPSHOT_DATE, -1
    )
