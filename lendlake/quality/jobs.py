"""Data-quality jobs on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.plans.layers import Layers
from lendlake.quality import customers, loans, losses, outliers
from lendlake.sources.feeds import (
    ALL_FEEDS,
    ATTRIBUTES,
    CLICKSTREAM,
    FEATURE_FEEDS,
    FINANCIALS,
    LOANS,
)


def dropped_snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why bronze drops rows, and recover their dates where a fallback format matches."""
    layers = Layers(spark, data_dir)
    return losses.find_dropped_dates(
        {feed.name: layers.raw(feed) for feed in ALL_FEEDS}, layers.months
    )


def financial_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the financial rows that fail each rule per month, and those failing only that rule."""
    return losses.count_rule_failures(
        FINANCIALS, Layers(spark, data_dir).bronze(FINANCIALS)
    )


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values nulled by failed casts in rows that pass silver validation."""
    layers = Layers(spark, data_dir)
    return losses.count_cast_failures(
        {feed: layers.bronze(feed) for feed in (CLICKSTREAM, FINANCIALS)}
    )


def gold_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly join coverage to explain nulls and extra rows in the feature store."""
    layers = Layers(spark, data_dir)
    return losses.compute_join_coverage(
        {feed: layers.raw(feed) for feed in FEATURE_FEEDS}, layers.months
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer-month keys per feature feed, including collisions from id repair."""
    layers = Layers(spark, data_dir)
    return customers.find_duplicate_keys(
        {feed.name: layers.bronze(feed) for feed in FEATURE_FEEDS}
    )


def feed_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by the feeds they appear in, e.g. to find borrowers missing from gold."""
    layers = Layers(spark, data_dir)
    return customers.count_customer_overlap(
        {feed.name: layers.silver(feed) for feed in ALL_FEEDS}
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids by shared SSN, using the raw feed because silver drops SSNs."""
    return customers.identity_clusters(Layers(spark, data_dir).raw(ATTRIBUTES))


def loan_panel_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans whose monthly history has gaps, duplicates or inconsistencies."""
    return loans.find_panel_errors(Layers(spark, data_dir).silver(LOANS))


def loan_arrears_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan months whose overdue amount does not reconcile with the previous month."""
    return loans.find_arrears_mismatches(Layers(spark, data_dir).silver(LOANS))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled loans per vintage, and unlabelled loans by reason."""
    layers = Layers(spark, data_dir)
    return loans.label_coverage(layers.silver(LOANS), layers.period)


def financial_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid financial values that are extreme outliers relative to their month's quartiles."""
    return outliers.find_extreme_outliers(Layers(spark, data_dir).silver(FINANCIALS))
