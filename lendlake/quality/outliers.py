"""Outlier detection for values that pass validation, such as thousands of bank accounts."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.ranking import compute_histogram, step_quantiles
from lendlake.operators.rows import cells
from lendlake.sources.feeds import CUSTOMER_MONTH_KEY, SNAPSHOT_DATE

# Financial columns with no upper bound in the validation rules.
UNBOUNDED_COLUMNS = (
    "annual_income",
    "num_bank_accounts",
    "num_credit_card",
    "num_of_loan",
    "num_of_delayed_payment",
    "num_credit_inquiries",
    "total_emi_per_month",
)


def find_extreme_outliers(
    silver_df: DataFrame,
    columns: Sequence[str] = UNBOUNDED_COLUMNS,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Find values more than ``iqr_multiplier`` times the IQR outside their month's quartiles.

    The quartiles are exact. They take one row per column and month, so are safe to broadcast.
    """
    group_cols = [SNAPSHOT_DATE, "column_name"]
    values_df = cells(silver_df, columns, CUSTOMER_MONTH_KEY, "double")
    quartiles_df = step_quantiles(
        compute_histogram(values_df, group_cols),
        group_cols,
        {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = iqr_multiplier * (q3 - q1)
    side = F.when(value < q1 - margin, "low").when(value > q3 + margin, "high")
    return (
        values_df.join(F.broadcast(quartiles_df), group_cols)
        .select(
            *CUSTOMER_MONTH_KEY, "column_name", "value", "q1", "q3", side.alias("side")
        )
        .filter(F.col("side").isNotNull())
    )
