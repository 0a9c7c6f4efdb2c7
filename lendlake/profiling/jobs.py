"""Profiling jobs on a folder of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.months import Period
from lendlake.operators.sketches import approximate_quantiles
from lendlake.plans.gold import NUMERIC_FEATURES
from lendlake.plans.job_support import init_job
from lendlake.plans.layers import Layers
from lendlake.plans.silver import repaired_id
from lendlake.profiling import columns, frequencies, validity
from lendlake.runtime import run_concurrently
from lendlake.sources.csv_files import read_feed
from lendlake.sources.feeds import (
    ALL_FEEDS,
    ATTRIBUTES,
    CUSTOMER_ID,
    FEATURE_FEEDS,
    FINANCIALS,
    LOANS,
    Feed,
)
from lendlake.sources.tables import InputTables

CATEGORICAL_COLUMNS = {
    ATTRIBUTES: ["occupation"],
    FINANCIALS: [
        "credit_mix",
        "payment_of_min_amount",
        "payment_behaviour",
        "type_of_loan",
    ],
}
REPORTED_PERCENTS = (1, 25, 50, 75, 99)


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types and blanks of each raw feed, and print five sample rows."""
    raw_dfs = _read_raw_feeds(spark, data_dir, ALL_FEEDS)
    columns.show_samples(raw_dfs)
    return columns.profile_columns(raw_dfs)


def feed_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profile, numeric summary and text summary of every raw column in one scan."""
    return columns.profile_tables(_read_raw_feeds(spark, data_dir, ALL_FEEDS))


def feed_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every numeric column in the four raw feeds."""
    return columns.describe_numeric(_read_raw_feeds(spark, data_dir, ALL_FEEDS))


def feed_text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and the mode of every text column in all feeds except the clickstream."""
    return columns.describe_text(
        _read_raw_feeds(spark, data_dir, (ATTRIBUTES, FINANCIALS, LOANS))
    )


def feed_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw feed's date range and the number of rows without a parseable date."""
    return columns.compute_date_coverage(_read_raw_feeds(spark, data_dir, ALL_FEEDS))


def monthly_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type per month and flag mismatches with the feed-level type."""
    return columns.infer_monthly_types(
        _read_raw_feeds(spark, data_dir, FEATURE_FEEDS), Period.of(spark).months
    )


def attribute_validity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add flags for a plausible age and a well-formed SSN to every raw customer profile."""
    return validity.with_validity_flags(InputTables(spark, data_dir).raw(ATTRIBUTES))


def attribute_validity_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid ages and SSNs, and null cells, in the flagged profiles."""
    return validity.summarise_validity(attribute_validity_flags(spark, data_dir))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the raw categorical columns to expose placeholders and typos."""
    tables = InputTables(spark, data_dir)
    raw_dfs = {
        feed.name: tables.raw(feed).select(names)
        for feed, names in CATEGORICAL_COLUMNS.items()
    }
    return frequencies.value_counts(raw_dfs).drop("feed")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values per raw column: all with a share of at least 2%, none below 1%."""
    return frequencies.find_dominant_values(_read_raw_feeds(spark, data_dir, ALL_FEEDS))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of every numeric feature-store column, within 0.1% rank error."""
    features_df = Layers(spark, data_dir).feature_store()
    return approximate_quantiles(features_df, NUMERIC_FEATURES, REPORTED_PERCENTS)


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customer sketches per feed and month, and estimate distinct counts from them."""
    layers, mart = init_job(spark, data_dir, output_dir)
    bronze_dfs = {
        feed.name: layers.bronze(feed).withColumn(
            CUSTOMER_ID, repaired_id(F.col(CUSTOMER_ID))
        )
        for feed in ALL_FEEDS
    }
    store = mart.store(
        "summaries/customer_sketches", frequencies.CUSTOMER_SKETCH_SCHEMA
    )
    store.replace(frequencies.customer_sketches(bronze_dfs), layers.months)
    return frequencies.estimate_customers_by_month(store.read())


def _read_raw_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> dict[str, DataFrame]:
    """Read the feeds without enforcing a schema, so that profiling sees their actual columns."""
    tables = InputTables(spark, data_dir)

    def read(feed: Feed) -> tuple[str, DataFrame]:
        return feed.name, read_feed(spark, feed, tables.location(feed))

    return dict(run_concurrently(spark, read, feeds))
