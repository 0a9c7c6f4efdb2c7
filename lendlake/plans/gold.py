"""Gold layer: the wide feature table and the loan labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.flags import threshold_flag
from lendlake.operators.joins import spine_left_join
from lendlake.plans.silver import CLEANING_SPECS, get_feature_columns
from lendlake.sources.feeds import (
    ARRIVAL_COLUMNS,
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_ID,
    CUSTOMER_MONTH_KEY,
    FINANCIALS,
    SNAPSHOT_DATE,
)

# Default label definition: a loan is bad if it is at least BAD_DPD days past due at month on book LABEL_MOB.
BAD_DPD = 30
LABEL_MOB = 6

FEATURE_TYPES = {
    name: CLEANING_SPECS[feed].types[name]
    for feed in (CLICKSTREAM, FINANCIALS, ATTRIBUTES)
    for name in get_feature_columns(feed)
}
NUMERIC_FEATURES = tuple(
    name for name, dtype in FEATURE_TYPES.items() if dtype != "string"
)

FEATURE_STORE_SCHEMA = ", ".join(
    [
        f"{CUSTOMER_ID} string",
        f"{SNAPSHOT_DATE} date",
        *map(" ".join, FEATURE_TYPES.items()),
    ]
)
LABEL_STORE_SCHEMA = f"loan_id string, {CUSTOMER_ID} string, {SNAPSHOT_DATE} date, label int, dpd_threshold int, mob int"


def gold_feature_store(
    clickstream_df: DataFrame,
    financials_df: DataFrame,
    attributes_df: DataFrame,
    *,
    keys: Sequence[str] = CUSTOMER_MONTH_KEY,
    skewed: bool = True,
) -> DataFrame:
    """Left join silver clickstream rows to the financials and attributes of the same customer-month.

    Values are not imputed or forward-filled: a right table's columns are null where it has no match.
    Duplicate keys in a right table produce one row per match. The arrival metadata columns that
    merged corrections add to silver are dropped.
    """
    right_dfs = {
        FINANCIALS.name: financials_df.drop(*ARRIVAL_COLUMNS),
        ATTRIBUTES.name: attributes_df.drop(*ARRIVAL_COLUMNS),
    }
    return spine_left_join(
        clickstream_df.drop(*ARRIVAL_COLUMNS), right_dfs, keys, skewed=skewed
    )


def delinquent(dpd: int = BAD_DPD) -> Column:
    """Return 1 for silver loan rows that are at least ``dpd`` days past due, otherwise 0."""
    return threshold_flag(F.col("dpd"), dpd, inclusive=True)


def gold_label_store(
    loans_df: DataFrame,
    dpd: int = BAD_DPD,
    mob: int = LABEL_MOB,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Label each silver loan row at month on book ``mob``, passing through the ``carry`` columns.

    Only that month is considered, so loans with no observation in it get no label.
    """
    return loans_df.filter(F.col("mob") == mob).select(
        "loan_id",
        CUSTOMER_ID,
        SNAPSHOT_DATE,
        delinquent(dpd).alias("label"),
        F.lit(dpd).alias("dpd_threshold"),
        "mob",
        *carry,
    )
