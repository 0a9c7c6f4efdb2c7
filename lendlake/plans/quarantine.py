"""Quarantine rows that fail silver validation so that they can be corrected at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.text import empty_to_null
from lendlake.operators.rows import (
    select_allowed_columns,
    filter_without_pushdown,
    replace_existing_columns,
)
from lendlake.plans.silver import CLEANING_SPECS, repaired_id
from lendlake.sources.feeds import CUSTOMER_ID, SNAPSHOT_DATE, Feed


def quarantine_schema(feed: Feed) -> str:
    projected_feed = Feed(
        feed.name, tuple(field.name for field in CLEANING_SPECS[feed].fields)
    )
    return f"{projected_feed.bronze_schema}, failed_rules string, failed_count int"


def rejected_rows(feed: Feed, bronze_df: DataFrame) -> DataFrame:
    """Return the bronze rows that fail validation, with raw values and a normalized customer ID.

    ``failed_rules`` is a sorted, comma-separated list of the failing columns. Only columns declared
    in silver are kept, so the quarantine contains no more PII than silver does.
    """
    spec = CLEANING_SPECS[feed]
    columns = [field.name for field in spec.fields]
    failure_exprs = [
        F.when(~F.coalesce(is_valid, F.lit(False)), name)
        for name, is_valid in sorted(spec.verdicts.items())
    ]
    checked_df = select_allowed_columns(bronze_df, columns).withColumn(
        "failed_rules", F.concat_ws(",", *failure_exprs)
    )
    raw_values = {
        name: empty_to_null(F.col(name)) for name in columns if name != SNAPSHOT_DATE
    }
    return replace_existing_columns(
        filter_without_pushdown(checked_df, F.col("failed_rules") != ""),
        {**raw_values, CUSTOMER_ID: repaired_id(F.col(CUSTOMER_ID))},
    ).withColumn("failed_count", F.size(F.split("failed_rules", ",")))
