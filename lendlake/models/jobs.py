"""Modelling jobs on a folder of input tables. Models are saved under ``models`` in the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.credit.panel import filter_started_before
from lendlake.features.jobs import load_training_table
from lendlake.models import behaviour, scorecard, scoring, search, unusual
from lendlake.plans.freshness import (
    DEFAULT_MODEL,
    LOAN_SCORES_TABLE,
    SCORECARD,
    SCORES_TABLE,
    TRAINING_TABLE,
)
from lendlake.plans.gold import NUMERIC_FEATURES
from lendlake.plans.job_support import init_job
from lendlake.plans.layers import Layers
from lendlake.plans.refresh import publish_scores, get_silver_origin
from lendlake.runtime import materialize
from lendlake.sources.feeds import ATTRIBUTES, CLICKSTREAM, CUSTOMER_ID, FINANCIALS
from lendlake.sources.literals import create_literal_table


def default_scorecard_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an explainable logistic model on completed loans, save it and return its weights.

    Returns an empty DataFrame and saves nothing unless both good and bad loans are present.
    """
    layers, mart = init_job(spark, data_dir, output_dir)
    completed_df = filter_started_before(
        load_training_table(layers), layers.period.cutoff
    )
    training_df = materialize(completed_df.select("label", *NUMERIC_FEATURES))
    model = scorecard.fit_scorecard(training_df, NUMERIC_FEATURES)
    if model is None:
        weights_df = create_literal_table(spark, [], scorecard.SCORECARD_SCHEMA)
    else:
        path = mart.path_of(SCORECARD)
        model.save(spark, path, get_silver_origin(layers, mart, TRAINING_TABLE))
        weights_df = scorecard.read_scorecard_table(spark, path)
    return weights_df.select("term", "mean", "std", "weight")


def customer_risk_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the scorecard, then return every customer's score and top reason codes."""
    layers, mart = init_job(spark, data_dir, output_dir)
    if default_scorecard_fit(spark, data_dir, mart.root).isEmpty():
        empty_df = create_literal_table(spark, [], f"{CUSTOMER_ID} string")
        return scoring.score_with_reasons(empty_df, scorecard.Scorecard(0.0))
    return publish_scores(layers, mart, SCORES_TABLE, mart.path_of(SCORECARD))


def default_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on completed loans, then score all out-of-time loans with the saved model."""
    layers, mart = init_job(spark, data_dir, output_dir)
    columns = ["loan_id", CUSTOMER_ID, "label", "loan_start_date", *NUMERIC_FEATURES]
    loans_df = materialize(load_training_table(layers).select(*columns))
    path = mart.path_of(DEFAULT_MODEL)
    completed_df = filter_started_before(loans_df, layers.period.cutoff)
    model = scorecard.fit_default_model(completed_df, NUMERIC_FEATURES)
    model.save(spark, path, get_silver_origin(layers, mart, TRAINING_TABLE))
    return publish_scores(layers, mart, LOAN_SCORES_TABLE, path, loans_df)


def default_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model families, feature sets and hyperparameters with walk-forward validation."""
    return search.compare_models(load_training_table(Layers(spark, data_dir)))


def clickstream_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by their average web activity, and save the centres."""
    layers, mart = init_job(spark, data_dir, output_dir)
    segmentation = behaviour.segment_customers(layers.silver(CLICKSTREAM))
    mart.publish("models/segment_centres", segmentation.centres.coalesce(1))
    return segmentation.members


def clickstream_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of the twenty web-activity features."""
    return behaviour.compute_principal_components(
        Layers(spark, data_dir).silver(CLICKSTREAM)
    )


def unusual_profile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer-month for anomalies: individually valid, jointly implausible values."""
    layers = Layers(spark, data_dir)
    return unusual.score_profile_anomalies(
        layers.silver(FINANCIALS), layers.silver(ATTRIBUTES)
    )
