"""Feature jobs over an input directory. Jobs that write a table read it back and return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.credit.panel import vintage
from lendlake.features import derived, point_in_time, stability, strength
from lendlake.plans.freshness import (
    FORWARD_FILLED_STORE,
    OCCUPATION_TABLE,
    SERVING_TABLE,
    TRAINING_TABLE,
)
from lendlake.plans.gold import NUMERIC_FEATURES
from lendlake.plans.job_support import init_job
from lendlake.plans.layers import Layers
from lendlake.plans.refresh import read_or_build_table, publish_derived, store_derived
from lendlake.sources.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    FEATURE_FEEDS,
    FINANCIALS,
    LOANS,
    WEB_FEATURES,
    Feed,
)

MONITORED_FINANCIALS = (
    "annual_income",
    "interest_rate",
    "outstanding_debt",
    "credit_utilization_ratio",
)
SEGMENTS = ("occupation", "credit_mix", "frequent_late_payer")


def labelled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the training table: each loan's label with its features as of loan start."""
    return publish_derived(*init_job(spark, data_dir, output_dir), TRAINING_TABLE)


def features_carried_forward(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all clickstream rows by month, with forward-filled financials and attributes."""
    layers, mart = init_job(spark, data_dir, output_dir)
    features_df = point_in_time.features_carried_forward(
        *map(layers.silver, (CLICKSTREAM, FINANCIALS, ATTRIBUTES))
    )
    return store_derived(layers, mart, FORWARD_FILLED_STORE, features_df)


def latest_customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the serving table with the latest feature row for each customer."""
    return publish_derived(*init_job(spark, data_dir, output_dir), SERVING_TABLE)


def occupation_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each customer's occupation history with validity periods (SCD Type 2)."""
    return publish_derived(*init_job(spark, data_dir, output_dir), OCCUPATION_TABLE)


def clickstream_trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each customer's clickstream features over the trailing six calendar months."""
    return derived.compute_trailing_means(Layers(spark, data_dir).silver(CLICKSTREAM))


def affordability_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute debt and installment ratios per customer-month, with a monthly debt ratio rank."""
    return derived.compute_affordability(Layers(spark, data_dir).silver(FINANCIALS))


def loan_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize holders by loan type and month, from the free-text loan list in financials."""
    return derived.loan_type_summary(Layers(spark, data_dir).silver(FINANCIALS))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly drift (PSI) against the training year."""
    layers = Layers(spark, data_dir)
    tables = [
        (layers.silver(CLICKSTREAM), WEB_FEATURES),
        (layers.silver(FINANCIALS), MONITORED_FINANCIALS),
    ]
    return stability.compute_psi(tables, layers.period.cutoff)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between all numeric feature-store columns to find redundant features."""
    return stability.compute_correlations(
        Layers(spark, data_dir).feature_store(), NUMERIC_FEATURES
    )


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information value of each numeric feature as of loan start."""
    return strength.compute_information_values(
        load_training_table(Layers(spark, data_dir)), NUMERIC_FEATURES
    )


def feature_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source's feature age at loan start, with the bad rate at each age."""
    sources = [feed.name for feed in FEATURE_FEEDS]
    return strength.summarize_feature_staleness(
        load_training_table(Layers(spark, data_dir)), sources
    )


def bad_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bad rate cube over occupation, credit mix and late-payer flag at loan start."""
    labelled_df = _join_labels_with_features(
        Layers(spark, data_dir), FINANCIALS, ATTRIBUTES
    )
    return strength.compute_segment_bad_rates(labelled_df, SEGMENTS)


def risk_ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the interest rate as a risk score per monthly vintage, as a baseline for models."""
    labelled_df = _join_labels_with_features(Layers(spark, data_dir), FINANCIALS)
    return strength.compute_auc_and_ks(
        labelled_df.select("*", vintage()), ["vintage"], "interest_rate"
    )


def load_training_table(layers: Layers) -> DataFrame:
    """Read the datamart's published training table if fresh; otherwise build it from silver."""
    return read_or_build_table(layers, TRAINING_TABLE)


def _join_labels_with_features(layers: Layers, *feeds: Feed) -> DataFrame:
    """Join labels to loan-start features from ``feeds`` only, to avoid reading the other feeds."""
    labels_df = point_in_time.build_loan_labels(layers.silver(LOANS))
    silver = {feed: layers.silver(feed) for feed in feeds}
    return point_in_time.with_known(labels_df, silver, "loan_start_date")
